"""Web page parsing: extract URL components, the declared language and lines of text."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""

# HTML tag categories: void elements, non-visible text, prose, and blocks that start a new line.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "iframe noscript object script select style svg template textarea title".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hr html main menu nav ol section summary table tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

# Tags, roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment"
    " comments complementary consent contentinfo cookie cookies dialog footer form header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related share"
    " sidebar social sponsor sponsored subscribe".split()
)
# Boilerplate keywords that also appear on elements wrapping an entire article.
_WRAPPER_KEYWORDS = {"comments", "footer", "header", "menu", "nav", "sidebar"}
# Tokens of modifier classes, such as "has-sidebar" or "tag-social", which do not mark boilerplate.
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Content levels: how strongly the markup identifies an element as the page's main content.
UNDECLARED, MAIN, ARTICLE = 0, 1, 2


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no host."""
    return coalesce(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_path(url: Column | str) -> Column:
    """Return the URL's path and query without the fragment, or an empty string if absent."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def extract_declared_language(html: Column | str) -> Column:
    """Return the root element's language code without its region, or null if none is declared."""
    return nullif(lower(regexp_extract(html, _HTML_LANG_PATTERN, 1)), lit(""))


class Line(NamedTuple):
    """A block of text. ``furniture`` is true if the markup identifies it as boilerplate.

    ``prose_in`` is the container id for a paragraph, heading or list item, and 0 for other lines
    and those directly in the body. ``declared`` is true for lines inside an article element.
    """

    text: str
    furniture: bool
    prose_in: int
    declared: bool


def page_lines(html: bytes) -> list[Line]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html.decode("utf-8-sig", errors="replace"))
    parser.close()
    parser.end_line()
    elements = [el for _, el, _ in parser.lines]
    # Ignore markers from wrappers around the article's title, such as "content-sidebar-wrap".
    title_markers = (
        el.marks for el in elements if el.content == ARTICLE and el.block == "h1"
    )
    ignored_markers = (
        min(title_markers, key=len, default=frozenset()) & _WRAPPER_KEYWORDS
    )
    max_level = max(
        (el.content for el in elements if el.marks <= ignored_markers),
        default=UNDECLARED,
    )
    return [
        Line(
            text,
            bool(el.marks - ignored_markers)
            or el.content < max_level
            or (only_links and el.content != ARTICLE),
            el.prose_in,
            el.content == ARTICLE,
        )
        for text, el, only_links in parser.lines
    ]


class _OpenElement(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    container: int = 0
    prose_in: int = 0
    content: int = UNDECLARED
    marks: frozenset[str] = frozenset()
    unseen: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, _OpenElement, bool]] = []
        self._places = [_OpenElement()]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while self._places[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._places[-1].block)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._places.append(
                self._enter(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            if self._places[-1].tag in _BLOCK_TAGS:
                self.end_line()
            self._open[self._places.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._places[-1].unseen:
            self._pieces.append(data)
            if self._only_links and not self._open["a"]:
                self._only_links = not any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class rejects most of these."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            only_links = self._only_links and any(map(str.isalnum, text))
            self.lines.append((text, self._places[-1], only_links))
        self._pieces, self._only_links = [], True

    def _enter(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        _, block, container_id, prose_in, level, markers, is_hidden = self._places[-1]
        own_markers = _find_boilerplate_markers(tag, attributes) - (
            {"header"} if level else set()
        )
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            is_hidden = is_hidden or bool(own_markers)
            return _OpenElement(
                tag, block, container_id, prose_in, level, markers, is_hidden
            )

        if tag == "main" or attributes.get("role") == "main":
            level, markers = max(level, MAIN), frozenset()
        elif tag == "article":
            # Some sites wrap their whole page in one form.
            level = ARTICLE
            markers = markers - {"form"} | own_markers
        elif tag not in ("html", "body"):
            markers |= own_markers
        if tag not in _PROSE_TAGS and tag not in ("html", "body"):
            container_id = self._containers = self._containers + 1
        prose_in = container_id if tag in _PROSE_TAGS or tag == "article" else 0
        return _OpenElement(tag, tag, container_id, prose_in, level, markers, is_hidden)


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    keywords = {tag}
    for attribute in attributes.keys() & {"class", "id", "role"}:
        for name in attributes[attribute].split():
            tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
            if not tokens & _MODIFIER_KEYWORDS:
                keywords |= tokens
    return keywords & _BOILERPLATE_KEYWORDS


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
