"""Split an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Block elements whose content is treated as a sibling of the surrounding paragraphs.
_TEXT_FLOW_TAGS = frozenset("blockquote dl figure ol ul".split())
# Void elements, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and words in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_ARTICLE_NAME = re.compile(
    r"article|main|(article|entry|main|post|story)[-_]*(body|content|text)"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Container(NamedTuple):
    """A block element. ``kind`` is its tag and class signature, which other elements may share."""

    number: int = 0
    kind: str = ""
    depth: int = 0


class Element(NamedTuple):
    """An open element and the context it inherits from its ancestors."""

    tag: str = ""
    # The innermost block element's tag, its container and the parent container.
    block: str = ""
    inner: Container = Container()
    outer: Container = Container()
    # The ID of the innermost element marked as boilerplate, or 0 if there is none.
    furniture: int = 0
    # The depth of the innermost element marked as the article, or 0 if there is none.
    article_depth: int = 0
    in_article_header: bool = False
    in_link: bool = False
    unseen: bool = False

    @property
    def depth(self) -> int:
        return self.inner.depth

    @property
    def in_article(self) -> bool:
        return self.article_depth > 0


@dataclass(eq=False)
class Block:
    text: str
    link_density: float
    element: Element
    # The depth of the lowest common block-level ancestor of this block and the previous one.
    shared_depth: int

    @property
    def plain_length(self) -> int:
        """The number of characters outside links."""
        return round(len(self.text) * (1 - self.link_density))


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    # HTMLParser raises on unknown "<![" sections, which browsers treat as comments, and on
    # character references with thousands of digits, so sanitise both first.
    html = _OVERLONG_REFERENCE.sub("&#xFFFD;", html.replace("<![", "<! ["))
    parser = _BlockParser()
    # The trailing newline flushes pending text, so only a truncated tag can remain buffered.
    parser.feed(html + "\n")
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags: Counter[str] = Counter()
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._owner = self._open[0]
        self._link_length = self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            element_id = next(self._numbers)
            is_nested = self._open_tags[tag] > 0
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, dict(attrs), element_id, is_nested
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        length = len(data.strip())
        if element.unseen or not (length or self._pieces):
            return
        if not self._pieces:
            self._owner = element
        self._pieces.append(data)
        self._link_length += length if element.in_link else 0
        self._after_break &= not length

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            link_density = min(self._link_length / len(text), 1)
            self.blocks.append(
                Block(text, link_density, self._owner, self._shared_depth)
            )
            self._pieces, self._link_length, self._shared_depth = (
                [],
                0,
                self._owner.depth,
            )


def _create_child_element(
    parent: Element,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
    is_nested: bool,
) -> Element:
    """Build the element for a start tag, inheriting context from ``parent``."""
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    is_article = tag in ("article", "main")
    is_hidden = False
    belongs_to_article = parent.in_article
    if attributes and tag not in ("html", "body", "main"):
        for name in " ".join(
            attributes.get(attr) or "" for attr in _NAMING_ATTRIBUTES
        ).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            is_article |= bool(_ARTICLE_NAME.fullmatch(name.lower()))
            belongs_to_article |= bool(words & _ARTICLE_WORDS)
            boilerplate_markers |= (
                set() if words & _MODIFIER_WORDS else words & _BOILERPLATE_WORDS
            )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )

    # An article's own header contains its headline, and a nested article is treated as a comment.
    is_article_header = boilerplate_markers == {"header"} and belongs_to_article
    is_boilerplate = (bool(boilerplate_markers) and not is_article_header) or (
        tag == "article" and is_nested
    )
    block_context = parent.block, parent.inner, parent.outer
    if tag in _TEXT_FLOW_TAGS:
        block_context = tag, parent.inner, parent.inner
    elif tag in _BLOCK_TAGS:
        # A div or td without a class gets a unique kind, so it never matches another container.
        kind = f"{tag}.{attributes.get('class') or (element_id if tag in ('div', 'td') else '')}"
        block_context = tag, Container(element_id, kind, parent.depth + 1), parent.inner
    return Element(
        tag,
        *block_context,
        furniture=(
            element_id if is_boilerplate else 0 if tag == "main" else parent.furniture
        ),
        article_depth=parent.depth + 1 if is_article else parent.article_depth,
        in_article_header=parent.in_article_header or is_article_header,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        unseen=parent.unseen or is_hidden or tag in _INVISIBLE_TAGS,
    )
