"""Strip HTML markup to produce one line of text per block element. Accepts malformed input."""

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML tag groups: void elements, layout containers, and all block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article body center div html main section td".split())
_BLOCK_TAGS = CONTAINER_TAGS | set(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form menu nav object select video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"""\b(?:ads?|advert\w*|adsbygoogle|banner|breadcrumbs?|comments?|commentlist|consent|cookies?
      |copyright|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter
      |notices?|pager|pagination|popup|promo|recommended|related|replies|reply|share|sharing|side
      |sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)\b""",
    re.VERBOSE,
)
# Class/id patterns that distinguish a page header from an article header.
_PAGE_HEADER = re.compile(r"(?<!\S)(?:site.|page.)?header\b")
_STORY_HEADER = re.compile(r"\b(?:article|entry|post|story)\W+header\b")
# Class names such as "has-sidebar" or "tag-social" describe content and don't mark boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|not|tag|with|without)[-_]\S*"
)
_NAME_SEPARATOR = re.compile(r"[_0-9]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its content statistics, excluding nested boilerplate."""

    tag: str
    parent: "Element | None" = None
    is_furniture: bool = False
    has_article: bool = False
    in_article: bool = False
    has_title: bool = False
    has_own_title: bool = False
    lines: int = 0
    chars: int = 0


@dataclass(frozen=True, slots=True)
class Line:
    """A block's text, its number of non-link characters, and its enclosing block element."""

    text: str
    plain_chars: int
    element: Element


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return the page's text lines and its elements, with parents before their children."""
    parser, offset = _LineParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[offset:])
    parser.end_line()
    for element in reversed(parser.elements[1:]):
        if not element.is_furniture:
            element.parent.lines += element.lines
            element.parent.chars += element.chars
            element.parent.has_article |= element.has_article
            element.parent.has_title |= element.has_title
    return parser.lines, parser.elements


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._blocks = [self._current]
        self._open: Counter[str] = Counter()
        self._inline_furniture = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._inline_furniture:
            self._parts.append(text := _unescape(text))
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._current.tag,
            self._blocks[-1].tag,
        ):
            self.close(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        self._current = _classify_element(tag, attributes, self._current)
        self.elements.append(self._current)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(self._current)
        else:
            self._inline_furniture += self._current.is_furniture

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self.end_line()
                self._blocks.pop()
            else:
                self._inline_furniture -= closed.is_furniture

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._blocks[-1]
            plain_chars = max(len(text) - self._link_chars, 0)
            self.lines.append(Line(text, plain_chars, block))
            block.lines += 1
            block.chars += plain_chars
        self._parts, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str, parent: Element) -> Element:
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_header = tag == "header"
    is_article = tag in ("article", "main")
    if attributes and tag not in ("html", "body", "main"):
        pairs = _ATTRIBUTE.findall(attributes)
        attr_values = {name.lower(): value.strip("\"'") for name, value in pairs}
        # Ignore heading and anchor ids, which are usually generated from the element's text.
        element_id = (
            "" if re.fullmatch("h[1-6]|a|span", tag) else attr_values.get("id", "")
        )
        names = _DESCRIPTIVE_NAME.sub(
            "", f"{attr_values.get('class', '')} {element_id}"
        )
        names = _NAME_SEPARATOR.sub(" ", names).lower()
        is_header = (
            is_header or _PAGE_HEADER.search(names)
        ) and not _STORY_HEADER.search(names)
        is_boilerplate |= bool(
            _BOILERPLATE_NAME.search(names)
            or attr_values.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attr_values
            or _HIDDEN_STYLE.search(attr_values.get("style", ""))
        )
        is_article |= (
            attr_values.get("role") == "main"
            or attr_values.get("itemprop") == "articleBody"
        )
    is_boilerplate |= bool(is_header) and not parent.in_article
    parent.has_own_title |= tag == "h1"
    in_article = is_article or parent.in_article
    return Element(
        tag, parent, is_boilerplate, is_article, in_article, tag in ("h1", "main")
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python won't parse integers with thousands of digits, which aren't valid code points anyway.
        return html.unescape(
            re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )
