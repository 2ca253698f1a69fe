"""Strip the markup from an HTML page, producing one line per block of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset("body div main article section td center".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select label svg canvas object audio video template".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hr pre blockquote ul ol li dl dt dd table caption tr th figure figcaption details summary "
    "address fieldset nav menu header footer aside form dialog".split()
)
# Elements with an optional end tag, and the start tags that implicitly close them. Any block closes a `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}
# Keywords in an element's class, id or role that mark it as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination header masthead banner footer contentinfo "
    "copyright sidebar aside complementary widget related recommended notice alert cookie cookies consent popup modal "
    "dialog ad ads advert adverts advertisement sponsor sponsored promo newsletter subscribe signup login search share "
    "social comment comments reply replies".split()
)
# A class with one of these prefixes, such as `has-sidebar`, describes the element's state rather than its role.
_MODIFIER_KEYWORDS = frozenset("has with without no is tag category".split())

_MARKUP_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MAX_LINK_DENSITY = 0.7
_MIN_WRAPPED_CHARS = 160


@dataclass(eq=False)
class Section:
    """A section of the page layout. `is_marked` is true within an `article` or `main` element."""

    parent: "Section | None" = None
    is_marked: bool = False
    is_article: bool = False


class Line(NamedTuple):
    """A block of text. `own_chars` counts its characters outside links, and is 0 if it is mostly links."""

    text: str
    own_chars: int
    is_title: bool
    section: Section


class _Cover(NamedTuple):
    """A boilerplate element. `place` is its tag's offset; `outer` links to its `depth` - 1 boilerplate ancestors."""

    place: int
    depth: int
    outer: "_Cover | None"


class _Element(NamedTuple):
    name: str
    block: str
    section: Section
    in_link: bool = False
    hidden_by: str | None = None
    cover: _Cover | None = None


def strip_markup(html: str) -> list[Line]:
    """Extract the text lines of a page, excluding scripts, styles, comments and boilerplate elements.

    Names can cause false positives, such as a form around the whole page or the class `content-sidebar-wrap`. If no
    title or article remains, the title's ancestors are treated as plain wrappers, provided they hold most of the text.
    """
    lines, ancestor = _read(html, wrappers=set())
    if ancestor is None or any(
        line.is_title or line.section.is_marked for line in lines if line.own_chars
    ):
        return lines
    wrappers = set()
    while ancestor:
        wrappers.add(ancestor.place)
        ancestor = ancestor.outer
    unwrapped, _ = _read(html, wrappers)
    return (
        unwrapped
        if _count_body_chars(unwrapped)
        >= max(2 * _count_body_chars(lines), _MIN_WRAPPED_CHARS)
        else lines
    )


def _count_body_chars(lines: list[Line]) -> int:
    return sum(line.own_chars for line in lines if not line.is_title)


def _read(html: str, wrappers: set[int]) -> tuple[list[Line], _Cover | None]:
    """Parse a page, returning its lines and the boilerplate ancestors of the least deeply nested hidden title.

    Tags at the offsets in `wrappers` are not treated as boilerplate.
    """
    parser, offset = _LineParser(wrappers), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > offset:
            parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["closing"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"], markup.start())
    parser.add_text(html[offset:])
    return parser.finish(), parser.title_cover


def _classify_boilerplate(name: str, attributes: str, in_code: bool) -> str | None:
    """Return the keyword or tag name that marks an element as boilerplate or hidden, or None if there is none.

    Heading ids are ignored as they only repeat the heading text, and classes in code as they only highlight syntax.
    """
    if name in ("html", "body", "main"):
        return None
    keys_to_check = (
        ()
        if in_code
        else ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
    )
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key == "hidden" or (
            key == "style" and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            return "hidden"
        if key in keys_to_check:
            for label in value.split():
                words = re.findall(
                    "[a-z]+", f"{_CAMEL_CASE_BOUNDARY.sub(' ', label)} {label}".lower()
                )
                if (matches := _BOILERPLATE_KEYWORDS.intersection(words)) and words[
                    0
                ] not in _MODIFIER_KEYWORDS:
                    return min(matches)
    return name if name in _BOILERPLATE_TAGS else None


class _LineParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags, and collects text into lines."""

    def __init__(self, wrappers: set[int]):
        self.title_cover: _Cover | None = None
        self._wrappers = wrappers
        self._open = [_Element("", "", Section())]
        self._open_names: Counter[str] = Counter()
        self._lines: list[tuple[Line, bool]] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if self._open[-1].hidden_by:
            return
        text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._open[-1].in_link:
            self._link_chars += len(" ".join(text.split())) + 1

    def open(self, name: str, attributes: str, offset: int) -> None:
        if name == "br":
            self._break_line()
        elif name in _BLOCK_TAGS:
            self._end_line()
            while (
                block := self._open[-1].block
            ) == "p" or name in _IMPLICITLY_CLOSED_BY.get(block, ()):
                self.close(block)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(self._child(name, attributes, offset))
            self._open_names[name] += 1
        # At equal boilerplate depth, prefer the later title, since the site name comes first.
        if (
            name == "h1"
            and (ancestor := self._open[-1].cover)
            and ancestor.depth <= (self.title_cover or ancestor).depth
        ):
            self.title_cover = ancestor

    def close(self, name: str) -> None:
        target_count = max(self._open_names[name] - 1, 0)
        while self._open_names[name] > target_count:
            if self._open[-1].name in _BLOCK_TAGS:
                self._end_line()
            self._open_names[self._open.pop().name] -= 1

    def finish(self) -> list[Line]:
        """Return the lines, treating a layout element that wraps a single block as a paragraph of its parent."""
        self._end_line()
        line_counts = Counter(line.section for line, _ in self._lines)
        return [
            (
                line._replace(section=line.section.parent)
                if may_be_wrapped and line_counts[line.section] == 1
                else line
            )
            for line, may_be_wrapped in self._lines
        ]

    def _child(self, name: str, attributes: str, offset: int) -> _Element:
        _, block, section, in_link, hidden_by, boilerplate = self._open[-1]
        # An article ends an unclosed menu, and the article's own header may contain its title.
        if (name == "main" and hidden_by != "hidden") or (
            name == "article" and hidden_by in ("nav", "header", "form")
        ):
            hidden_by = boilerplate = None
        elif name == "h1" and hidden_by == "header" and section.is_article:
            hidden_by = boilerplate = None
        if name in _LAYOUT_TAGS and not section.is_article:
            section = Section(
                section,
                section.is_marked or name in ("article", "main"),
                name == "article",
            )
        in_link = in_link or (name == "a" and "href" in attributes.lower())
        kind = _classify_boilerplate(
            name, attributes, in_code=block == "pre" or self._open_names["code"] > 0
        )
        if kind and offset not in self._wrappers:
            hidden_by = hidden_by or kind
            boilerplate = _Cover(
                offset, boilerplate.depth + 1 if boilerplate else 1, boilerplate
            )
        return _Element(
            name,
            name if name in _BLOCK_TAGS else block,
            section,
            in_link,
            hidden_by,
            boilerplate,
        )

    def _break_line(self) -> None:
        """Treat a single `br` as whitespace and two consecutive ones as the end of the block."""
        if self._after_break:
            self._end_line()
        self._parts.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, block, section, *_ = self._open[-1]
            link_chars = 0 if block == "h1" and section.is_marked else self._link_chars
            non_link_chars = (
                len(text) - link_chars
                if link_chars <= _MAX_LINK_DENSITY * len(text)
                else 0
            )
            is_nested = self._open_names["div"] + self._open_names["section"] > 1
            may_be_wrapped = (
                is_nested or block in ("div", "td")
            ) and section.parent.is_marked == section.is_marked
            self._lines.append(
                (Line(text, non_link_chars, block == "h1", section), may_be_wrapped)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False
