"""Split an HTML page into blocks of visible text in linear time, even if the markup is malformed."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Bit flags for blocks and elements. CHROME is boilerplate; WRAPPED is likely boilerplate, unless it turns out to
# enclose the whole page. A LINK block is mostly link text, and LINKS is also set if it contains several links.
CHROME, WRAPPED, ARTICLE, MAIN, LINK, LINKS, TITLE = (1 << bit for bit in range(7))

# Raw elements hold no page text, block elements end the current block, and containers can hold several blocks.
RAW_ELEMENTS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "template",
    "svg",
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_ELEMENTS = frozenset(
    "article aside body center details dialog div footer form header html main nav section td".split()
)
BLOCK_ELEMENTS = CONTAINER_ELEMENTS | frozenset(
    "address blockquote br caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary "
    "table th tr ul".split()
)
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer label menu nav select".split()
)

# Keywords in class names, ids and roles that indicate boilerplate. WRAPPER_KEYWORDS may also name a whole-page wrapper.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr modal newsletter "
    "notice pager pagination popup promo recommended related replies reply responses share sharing signup social "
    "sponsor sponsored subscribe teaser teasers trending".split()
)
WRAPPER_KEYWORDS = frozenset(
    "aside banner header login masthead menu nav navbar navigation rail search side sidebar toolbar topbar "
    "widget".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
RAW_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in RAW_ELEMENTS
}


class Page(NamedTuple):
    """A parsed page: the text, flags (``marks``) and container path id (``homes``) of each block.

    ``containers`` holds each container's block range and tag name, innermost first. Blocks share a path id if their
    immediate containers have the same tag, class and parent path id.
    """

    texts: list[str]
    marks: list[int]
    homes: list[int]
    containers: list[tuple[int, int, str]]


class _Element(NamedTuple):
    name: str
    marks: int
    home: int
    first_block: int
    nearest_block_element: int


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references, collapsing whitespace and dropping empty blocks."""
    parser = _PageParser()
    position = 0
    while tag := MARKUP_PATTERN.search(html, position):
        if tag.start() > position:
            parser.add_text(html[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name not in RAW_END_TAG_PATTERNS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = RAW_END_TAG_PATTERNS[name].search(html, position).end()
    parser.add_text(html[position:])
    parser.unwind(0)
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page([], [], [], [])
        self.stack = [_Element("html", 0, 0, 0, 0)]
        self.homes: dict[tuple, int] = {}
        self.depths: dict[str, list[int]] = defaultdict(list, html=[0])
        self.pieces: list[tuple[str, int]] = []

    def add_text(self, text: str) -> None:
        self.pieces.append((unescape(text), self.stack[-1].marks))

    def open(self, name: str, raw_attrs: str) -> None:
        is_block = name in BLOCK_ELEMENTS
        if is_block:
            self.end_block()
            block_depth = self.stack[-1].nearest_block_element
            outer = self.stack[block_depth].name
            if (outer == "p" and name != "br") or (
                outer == name and name in ("li", "dd", "dt", "td", "th", "tr")
            ):
                self.unwind(block_depth)
        if name not in VOID_ELEMENTS:
            parent = self.stack[-1]
            attrs = {
                key: value.strip("\"'")
                for key, value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
            }
            own_flags = _element_flags(name, attrs, parent.marks)
            # An ancestor of the main content is a page wrapper, even if its name suggested boilerplate.
            inherited_flags = (
                parent.marks & ~WRAPPED if own_flags & MAIN else parent.marks
            )
            block_depth = len(self.stack) if is_block else parent.nearest_block_element
            path_id = parent.home
            if name in CONTAINER_ELEMENTS:
                path_id = self.homes.setdefault(
                    (path_id, name, attrs.get("class")), len(self.homes) + 1
                )
            self.depths[name].append(len(self.stack))
            self.stack.append(
                _Element(
                    name,
                    own_flags | inherited_flags,
                    path_id,
                    len(self.page.texts),
                    block_depth,
                )
            )

    def close(self, name: str) -> None:
        depth = self.depths[name][-1] if self.depths[name] else 0
        if name in BLOCK_ELEMENTS:
            self.end_block()
        if depth and (
            name in BLOCK_ELEMENTS
            or name == "a"
            or depth > self.stack[-1].nearest_block_element
        ):
            self.unwind(depth)

    def unwind(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack[-1]
            if element.name in CONTAINER_ELEMENTS:
                self.end_block()
                if element.first_block < len(self.page.texts):
                    self.page.containers.append(
                        (element.first_block, len(self.page.texts), element.name)
                    )
            self.depths[self.stack.pop().name].pop()

    def end_block(self) -> None:
        pieces, self.pieces = self.pieces, []
        visible = [(text, flags) for text, flags in pieces if not text.isspace()]
        if not visible:
            return
        # Strip inline boilerplate, such as a button, from blocks that also contain other text.
        if content := [piece for piece in visible if not piece[1] & CHROME]:
            visible, pieces = content, [
                piece for piece in pieces if not piece[1] & CHROME
            ]
        if text := " ".join("".join(text for text, _ in pieces).split()):
            link_lengths = [len(piece) for piece, flags in visible if flags & LINK]
            flags = visible[0][1] & ~LINK
            if 3 * sum(link_lengths) > 2 * len(text):
                flags |= LINK | LINKS if len(link_lengths) > 1 else LINK
            self.page.texts.append(text)
            self.page.marks.append(flags)
            self.page.homes.append(self.stack[-1].home)


def _element_flags(name: str, attrs: dict[str, str], parent_flags: int) -> int:
    """Return the flags that an element adds to those inherited from its parent."""
    if name in ("html", "body"):
        return 0
    tokens = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        if attrs
        else []
    )
    skip_prefixes = ("has-", "with-", "no-", "tag-", "category-")
    words = {
        word
        for token in tokens
        if not token.startswith(skip_prefixes)
        for word in re.findall("[a-z]+", token)
    }
    if name == "main" or attrs.get("role") == "main":
        return MAIN
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or name in BOILERPLATE_ELEMENTS or words & BOILERPLATE_KEYWORDS:
        return CHROME
    if (
        name == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    if name == "header":
        words.add("header")
    if parent_flags & (ARTICLE | MAIN) or words & {"article", "entry", "post"}:
        words.discard("header")
    if name == "form" or words & WRAPPER_KEYWORDS:
        return WRAPPED
    if name == "h1":
        return TITLE
    return LINK if name == "a" and "href" in attrs else 0
