"""Built-in licence catalogue of full texts and one-line notices, keyed by SPDX identifier.

Long licences are stored as digests. `shelfwise.llm.licenses.read_license_files` loads other texts.
"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Published texts of the short licences, plus the standard headers for Apache-2.0 and MPL-2.0.
LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n{_ISC_DISCLAIMER}",
    "MIT": f"{_MIT_GRANT}, {_MIT_CONDITION}\n{_MIT_DISCLAIMER}",
    "MIT-0": f"{_MIT_GRANT}.\n{_MIT_DISCLAIMER}",
    "MPL-2.0": _MPL_HEADER,
}

# Output of `with_canonical_digest` for the published texts in tests/llm/full_licenses. The second
# digest, where present, is for the text without its "how to apply" appendix.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe",
    ],
    "CC-BY-4.0": ["b1f7b9a312d91e0883adab82aaadf8ba7e6282c2397dc6b566b432b66c6e2845"],
    "CC-BY-SA-4.0": [
        "c13d5d81018a474bf4c83631e172a0213bcfa790bb0506e0354b30509dfc0bfb"
    ],
    "CC0-1.0": ["adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a"],
    "GPL-2.0": [
        "7184d26d84b872ba4d2f7f785abf2f2e9fa24bb587420a49515d6d61713c52bb",
        "c96bbd300040e473c5c8c1406c85b75af765d5f4035156ef4962ce0c62ac5faa",
    ],
    "GPL-3.0": [
        "bd7328918ecee5d4124586097537cc86fbe5616cd6c36107d0bee228d12898bc",
        "4671d5b2b1066ae8112f48b114054efb01163ffef85367f8994fbc430d73ecd9",
    ],
    "LGPL-2.1": [
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ],
    "LGPL-3.0": ["cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45"],
    "MPL-2.0": ["8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b"],
    "Unlicense": ["e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229"],
}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Available under",
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License"],
    "BSD-3-Clause": ["New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MIT-0": ["MIT No Attribution"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
_GNU_FAMILIES = {
    "AGPL": ("Affero", [3]),
    "GPL": ("", [2, 3]),
    "LGPL": ("Lesser", [2.1, 3]),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) for each full text, with and without a title, and each notice."""
    texts = [(ALL_RIGHTS_RESERVED, "All rights reserved."), *LICENSE_TEXTS.items()]
    for identifier, names in _build_license_names().items():
        texts.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        for name in (identifier, f"{identifier} License", *names):
            for title in (name, f"the {name}"):
                texts += [
                    (identifier, f"{prefix} {title}") for prefix in _NOTICE_PREFIXES
                ]
                if identifier in LICENSE_TEXTS:
                    texts.append((identifier, f"{title}\n{LICENSE_TEXTS[identifier]}"))
    return texts


def _build_license_names() -> dict[str, list[str]]:
    names = dict(_LICENSE_NAMES)
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version in versions:
            title = f"GNU {qualifier} General Public License"
            aliases = [f"{title}, version {version}", f"{title} v{version:.1f}"]
            names[f"{family}-{version:.1f}"] = [*aliases, f"{family}v{version}"]
    for code in _CC_LICENSES:
        title = (
            f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, code.split('-')))} 4.0"
        )
        names[f"CC-{code}-4.0"] = [title, f"a {title} International License"]
    return names
