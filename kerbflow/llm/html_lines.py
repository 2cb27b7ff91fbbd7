"""Single-pass HTML parser that extracts a page's visible text as one line per block."""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class PageRegion(IntEnum):
    """The region a line belongs to according to the markup. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """A block's text, tag name and page region."""

    text: str
    block: str
    zone: PageRegion


# HTML elements that do not break a line, have no end tag, or have an optional end tag.
_INLINE_ELEMENTS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAG_ELEMENTS = set("dd dt li option p td th tr".split())

# Elements, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ad|advert|advertisement|banner|breadcrumb|comment"
    r"|complementary|consent|contentinfo|cookie|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|share|sidebar|social|sponsored)s?(?![a-z])"
)
_PAGE_HEADER_PATTERN = re.compile(
    r"(?<![a-z_-])(?:(?:site|page|main)[_-])?header(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def extract_lines(markup: str) -> list[Line]:
    """Return lines in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated: an unclosed element ends with its parent, an unmatched end tag is
    ignored, and an unterminated comment or script consumes the rest of the page.
    """
    parser, position = _LineParser(), 0
    for tag in _MARKUP_PATTERN.finditer(markup):
        parser.add(markup[position : tag.start()])
        position = tag.end()
        if tag["closes"]:
            parser.close(tag["name"].lower())
        elif tag["name"]:
            parser.open(tag["name"].lower(), tag["attributes"])
    parser.add(markup[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Collects lines while tracking the tag name, block and region of each open element."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack = [("", "", PageRegion.UNMARKED)]
        self.depths: Counter[str] = Counter()
        self.parts: list[str] = []
        self.only_links = True

    def add(self, text: str) -> None:
        if text:
            self.only_links &= self.depths["a"] > 0 or text.isspace()
            self.parts.append(html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text)))

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, block, region = self.stack[-1]
            is_menu_entry = self.only_links and region == PageRegion.UNMARKED
            self.lines.append(
                Line(text, block, PageRegion.FURNITURE if is_menu_entry else region)
            )
        self.parts, self.only_links = [], True

    def open(self, name: str, attributes: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.end_line()
            block = self.stack[-1][1]
            if (
                block in _OPTIONAL_END_TAG_ELEMENTS
                and block in (name, "p")
                and name != "br"
            ):
                self.close(block)
        if name in _VOID_ELEMENTS or name == "svg" and attributes.endswith("/"):
            return
        _, block, parent_region = self.stack[-1]
        region = _classify_region(name, attributes, parent_region)
        if region != parent_region:
            self.end_line()
        self.stack.append((name, block if name in _INLINE_ELEMENTS else name, region))
        self.depths[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.end_line()
        target_depth = self.depths[name] - 1
        while 0 <= target_depth < self.depths[name]:
            if self.stack[-1][1:] != self.stack[-2][1:]:
                self.end_line()
            self.depths[self.stack.pop()[0]] -= 1


def _classify_region(
    name: str, attributes: str, parent_region: PageRegion
) -> PageRegion:
    """Classify an element's region. Only a ``main`` tag or role overrides a boilerplate parent."""
    parsed_attrs = dict(
        _ATTRIBUTE_PATTERN.findall(_CAMEL_CASE_BOUNDARY.sub("-", attributes).lower())
    )
    if name == "main" or "main" in parsed_attrs.get("role", ""):
        return max(parent_region, PageRegion.MAIN)
    if parent_region == PageRegion.FURNITURE or name in ("html", "body"):
        return parent_region
    labels = " ".join(
        parsed_attrs[key] for key in ("class", "id", "role") if key in parsed_attrs
    )
    if (
        name in _BOILERPLATE_ELEMENTS
        or _BOILERPLATE_PATTERN.search(labels)
        or (
            parent_region == PageRegion.UNMARKED
            and _PAGE_HEADER_PATTERN.search(f"{name} {labels}")
        )
        or "hidden" in parsed_attrs
        or _HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", ""))
    ):
        return PageRegion.FURNITURE
    return PageRegion.ARTICLE if name == "article" else parent_region
