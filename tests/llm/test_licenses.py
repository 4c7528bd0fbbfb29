import hashlib
import textwrap
from pathlib import Path

from shelfwise.llm import queries
from shelfwise.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from shelfwise.llm.licenses import read_license_files, scan_licenses
from tests.llm.corpus import collect_by_id, make_documents_df, get_physical_plan, prose

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]


def test_license_match_depends_only_on_normalized_text(spark):
    # The copyright holders are fictional.
    respelled_mit = MIT.replace("sublicense", "sub-licence").replace(" and ", " & ")
    bulleted_bsd = (
        BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER", "OWNER")
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2019 A. Person\r\n\r\n{MIT.upper()}",
            "MIT",
        ),
        (
            textwrap.indent(
                textwrap.fill(respelled_mit, 23, break_long_words=False), "// "
            ),
            "MIT",
        ),
        (f"© Some Company\nAll rights reserved.\n\n{bulleted_bsd}", "BSD-3-Clause"),
        (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (BSD.replace("the copyright holder", "Example Labs, Inc."), "BSD-3-Clause"),
        (MIT.replace("is hereby", "is not hereby"), None),
        (MIT[:-40], None),
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    for doc_id, (_, name) in enumerate(cases):
        assert (actual[doc_id].license, actual[doc_id].is_license_text) == (
            name,
            bool(name),
        )


def test_recognizes_full_text_of_long_licenses(spark, tmp_path):
    cases = []
    for file in Path(__file__).with_name("full_licenses").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases += [
            (text, file.stem),
            (textwrap.indent((terms + end).upper(), "# "), file.stem),
        ]
        # This modified license text is synthetic test data.
        cases.append((text.replace(" is ", " is not "), None))
    documents_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    licenses_df = queries.document_licenses(spark, str(tmp_path)).filter(
        "is_license_text"
    )
    actual = {row.doc_id: row.license for row in licenses_df.collect()}
    assert len(actual) == 20
    assert actual == {doc_id: name for doc_id, (_, name) in enumerate(cases) if name}


def test_handles_edge_case_rows_and_license_notices(spark):
    notices = (
        f"{prose(50_000, 1)}\nreleased under the MIT licence!\nLicensed under CC BY 4.0"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, notices),
        (3, notices),
        (None, "All rights reserved."),
    ]
    rows.append((4, "Not released under the MIT License."))
    documents_df = make_documents_df(
        spark, rows, ["license", "digest", "line", "version"]
    )
    licenses_df = scan_licenses(documents_df)
    actual = collect_by_id(licenses_df)
    assert licenses_df.count() == 5
    assert (
        actual[1][1:]
        == actual[2][1:]
        == (None, [], False, hashlib.sha256().hexdigest())
    )
    assert actual[3][1:4] == ("MIT", ["CC-BY-4.0", "MIT"], False)
    assert (actual[None].license, actual[4].license) == (ALL_RIGHTS_RESERVED, None)
    assert (
        actual[4].digest
        == hashlib.sha256(b"not released under the mit license").hexdigest()
    )
    assert scan_licenses(documents_df.limit(0)).count() == 0


def test_reads_license_catalog_from_files(spark, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text("Do as you\nplease.")
    (tmp_path / "Blank.txt").write_text("...")
    documents_df = make_documents_df(
        spark, [(1, "DO AS YOU PLEASE"), (2, ""), (3, MIT)]
    )
    actual = collect_by_id(
        scan_licenses(documents_df, read_license_files(spark, str(tmp_path)))
    )
    assert [actual[n].license for n in (1, 2, 3)] == ["Example-1.0", None, None]


def test_detects_sample_notices_without_python_udfs(spark, corpus_dir, sample_table):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    licenses_df = queries.document_licenses(spark, corpus_dir)
    actual = collect_by_id(licenses_df)
    for document in sample_table("documents"):
        expected = {
            notices[line] for line in document["text"].split("\n") if line in notices
        }
        assert actual[document["doc_id"]].licenses == sorted(expected)
    assert "Python" not in get_physical_plan(
        licenses_df
    ) and "Arrow" not in get_physical_plan(licenses_df)
