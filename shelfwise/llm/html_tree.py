"""A lenient HTML parser that builds a tree of element and text nodes.

Inline markup such as ``<b>`` does not create a node: its text is merged into the surrounding text
node. Common cases of malformed HTML are repaired as in browsers, and parsing takes linear time.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

TEXT = "#text"

# HTML element categories: void (no content), raw text (content is not markup) and inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or ID keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Class names with these prefixes describe the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")


@dataclass(slots=True)
class Node:
    """An element, or a text node with its link counts. ``parent`` indexes into the node list."""

    tag: str
    parent: int
    is_furniture: bool = False
    is_declared_content: bool = False
    text: str = ""
    links: int = 0
    link_chars: int = 0


def parse_html(page: str) -> list[Node]:
    """Parse a page into nodes in document order. The first is the body, which is its own parent."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            builder.close(name)
        elif name not in _RAW_TEXT_END:
            builder.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).start()
    builder.add_text(page[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", 0)]
        self._blocks = [0]
        self._open: list[str] = []
        self._open_count: Counter[str] = Counter()
        self._muted_from: int | None = None
        self._run: list[str] = []
        self._links = self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if self._muted_from is None:
            text = _decode_references(raw_text)
            self._run.append(text)
            if self._open_count["a"]:
                self._link_chars += len(" ".join(text.split()))

    def open(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            self._run.append(" " if name in ("br", "hr") else "")
            return
        is_boilerplate, is_declared_content = _classify_element(name, attributes)
        if name in _INLINE_TAGS:
            if name == "a":
                self.close("a")
                self._links += 1
            if is_boilerplate and self._muted_from is None:
                self._muted_from = len(self._open)
        else:
            self.end_run()
            while (
                tag := self.nodes[self._blocks[-1]].tag
            ) == "p" or tag in _IMPLIED_END_TAGS.get(name, ()):
                self.close(tag)
            if name in ("html", "body") or name == "svg" and attributes.endswith("/"):
                return
            self.nodes.append(
                Node(name, self._blocks[-1], is_boilerplate, is_declared_content)
            )
            self._blocks.append(len(self.nodes) - 1)
        self._open.append(name)
        self._open_count[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and any unclosed descendants."""
        if name == "br" or name == "p" and not self._open_count[name]:
            self._run.append(" ")
        closed_tag = None
        while self._open_count[name] and closed_tag != name:
            closed_tag = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS:
                self.end_run()
                self._blocks.pop()
            if self._muted_from == len(self._open):
                self._muted_from = None

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            link_stats = {"links": self._links, "link_chars": self._link_chars}
            self.nodes.append(Node(TEXT, self._blocks[-1], text=text, **link_stats))
        self._run, self._links, self._link_chars = [], 0, 0


def _classify_element(tag: str, attribute_text: str) -> tuple[bool, bool]:
    """Return (is_boilerplate, is_content) based on an element's tag and attributes."""
    if not attribute_text:
        return tag in _BOILERPLATE_TAGS, tag in ("article", "main")
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attrs.get("role", "").lower()
    words = (
        word.lower().rstrip("0123456789")
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        if not name.startswith(_LAYOUT_PREFIXES)
        for word in _NAME_PART.findall(name)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or bool(_INVISIBLE.search(attrs.get("style", "")))
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_content = {tag, role} & {"article", "main"} or attrs.get(
        "itemprop"
    ) == "articleBody"
    return is_boilerplate, bool(is_content)


def _decode_references(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
