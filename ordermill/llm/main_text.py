"""Main text extraction from HTML by two-pass block classification (based on Pomikálek, 2011).

The context-free first pass labels each block by its link density, length and stop-word density, and
by whether the markup identifies it as boilerplate. That leaves many short blocks undecided, such as
headings, one-line paragraphs and captions. The context-sensitive second pass labels those from
their nearest labelled neighbours. No shuffle is needed: each page is processed by the task that
reads it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, SparkSession

from ordermill.llm.html_blocks import Block, Container, Element, split_blocks
from ordermill.llm.workers import apply_text_udf

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i if in is it its not of on
    or she that the their they this to was we were which will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    ist mit nach nicht oder sich sie sind um und von war wie wird zu
    à au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une
    al como con del el este las lo los más no para pero por su sus una y
    """.split())

_PUNCTUATION = ".,;:!?¡¿()\"'«»„“”‘’"
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Tags that contain body text, as opposed to layout tags.
_TEXT_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())

# Comment section headings, in the same languages as the stop words.
_COMMENTS = r"(comments?|kommentare?|commentaires?|comentarios?)"
_REPLIES = r"(repl(y|ies)|responses?|antwort(en)?|réponses?|respuestas?)"
_COMMENTS_HEADING = re.compile(
    rf"\d+ ({_COMMENTS}|{_REPLIES})|{_COMMENTS} ?\(\d+\)|(?P<bare>{_COMMENTS}):?"
    r"|(readers?['’]?|user) comments|leave a (comment|reply)|leserkommentare",
    re.IGNORECASE,
)

# Score multiplier for text under a headline or inside article markup when locating the article.
_ARTICLE_WEIGHT = 4


class Label(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    UNDECIDED = auto()
    # Excluded based on the markup. Ignored when labelling neighbouring blocks.
    FURNITURE = auto()


class Neighbour(NamedTuple):
    """The nearest labelled block on one side, and the depth of the lowest common ancestor.

    The default values represent the page boundary.
    """

    label: Label = Label.BOILERPLATE
    element: Element = Element()
    shared_depth: int = -1


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short: int = 70
    long: int = 200
    least_stop_density: float = 0.15
    most_link_density: float = 0.5

    def extract(self, html: str) -> str:
        """Return the text of the content blocks in document order, separated by blank lines."""
        blocks = split_blocks(html)
        labels = resolve_labels(blocks, self.classify(blocks))
        return "\n\n".join(
            b.text for b, label in zip(blocks, labels) if label is Label.CONTENT
        )

    def classify(self, blocks: list[Block]) -> list[Label]:
        """Assign an initial label to each block (first pass)."""
        comments = _find_comment_sections(blocks, self.short)
        eligible = _find_article_region(
            blocks, [b for b in _drop_marked_boilerplate(blocks) if b not in comments]
        )
        labels = [
            self._label(block) if block in eligible else Label.FURNITURE
            for block in blocks
        ]
        if Label.CONTENT in labels:
            return labels
        # A short article has no content block to seed the second pass, so use its longest block.
        undecided = [
            block for block, label in zip(blocks, labels) if label is Label.UNDECIDED
        ]
        body_blocks = [
            block for block in undecided if block.element.block not in _HEADINGS
        ]
        longest = max(body_blocks, key=lambda block: block.plain_length, default=None)
        return [
            Label.CONTENT if b is longest else label for b, label in zip(blocks, labels)
        ]

    def _label(self, block: Block) -> Label:
        tag = block.element.block
        if block.link_density > self.most_link_density:
            # Linked headlines and inline links in prose are not navigation.
            is_sentence = (
                tag == "p" and block.link_density < 0.9 and self._is_prose(block)
            )
            return Label.UNDECIDED if is_sentence or tag == "h1" else Label.BOILERPLATE
        is_long = len(block.text) >= (
            self.short if block.element.in_article else self.long
        )
        return Label.CONTENT if is_long and self._is_prose(block) else Label.UNDECIDED

    def _is_prose(self, block: Block) -> bool:
        words = block.text.lower().split()
        num_stop_words = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        )
        return num_stop_words >= self.least_stop_density * len(words)


def resolve_labels(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Label undecided blocks based on their nearest labelled neighbours (second pass)."""
    depths = [block.shared_depth for block in blocks]
    before = _find_labelled_neighbours(blocks, labels, depths)
    after = _find_labelled_neighbours(blocks[::-1], labels[::-1], [0, *depths[:0:-1]])[
        ::-1
    ]
    return [
        _infer_label(block, *neighbours) if label is Label.UNDECIDED else label
        for block, label, *neighbours in zip(blocks, labels, before, after)
    ]


def _find_labelled_neighbours(
    blocks: list[Block], labels: list[Label], depths: list[int]
) -> list[Neighbour]:
    nearest, neighbours = Neighbour(), []
    for block, label, depth in zip(blocks, labels, depths):
        if depth < nearest.shared_depth:
            nearest = nearest._replace(shared_depth=depth)
        neighbours.append(nearest)
        if label in (Label.CONTENT, Label.BOILERPLATE):
            nearest = Neighbour(label, block.element, block.element.depth)
    return neighbours


def _infer_label(block: Block, before: Neighbour, after: Neighbour) -> Label:
    """Infer a block's label from its neighbours, using DOM proximity and tags if they disagree."""
    element = block.element
    is_logo = block.link_density and not (
        element.in_article or after.label is Label.CONTENT
    )
    if element.block == "h1" and not is_logo:
        return Label.CONTENT
    if element.in_article:
        # Inside article markup, treat a missing neighbour as content at the article boundary.
        boundary = Neighbour(Label.CONTENT, element, element.article_depth)
        before, after = (
            boundary if side == Neighbour() else side for side in (before, after)
        )
    if before.label is after.label:
        return before.label
    content, boilerplate = (
        (before, after) if before.label is Label.CONTENT else (after, before)
    )
    if boilerplate.shared_depth > content.shared_depth:
        return Label.BOILERPLATE
    if element.block in _HEADINGS and boilerplate.shared_depth == content.shared_depth:
        return after.label
    shares_parent = content.shared_depth >= content.element.depth - 1
    is_text = element.block in _TEXT_TAGS | _HEADINGS | {content.element.block}
    return (
        Label.CONTENT
        if element.in_article or (shares_parent and is_text)
        else Label.BOILERPLATE
    )


def _drop_marked_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks that the markup identifies as boilerplate."""
    lengths: Counter[int] = Counter()
    for block in blocks:
        lengths[block.element.furniture] += block.plain_length
    # A form or layout element containing the headline and most of the text is a wrapper; keep it.
    wrappers = {0} | {
        headline.element.furniture
        for headline, next_block in pairwise(blocks)
        if headline.element.block == "h1"
        and headline.element.furniture == next_block.element.furniture
        and lengths[headline.element.furniture] > _ARTICLE_WEIGHT * lengths[0]
    }
    return [
        block
        for block in blocks
        if block.element.furniture in wrappers
        and (block.element.block in _HEADINGS or not block.element.in_article_header)
    ]


def _find_comment_sections(blocks: list[Block], min_body_length: int) -> set[Block]:
    """Return the blocks that belong to comment sections.

    A section starts at a heading such as "3 comments" and runs to the next higher-level heading or
    the end of the parent element. The heading must come after a block of at least
    ``min_body_length`` characters, which excludes comment counts directly under the headline.

    A bare "Comments" heading could also be a section of the article, so it only matches if it opens
    an element outside article markup and is the first heading of its level.
    """
    comments: set[Block] = set()
    seen_levels: set[str] = set()
    heading, seen_body = None, False
    for block in blocks:
        element = block.element
        is_heading = element.block in _HEADINGS
        is_higher_level = heading and is_heading and element.block < heading.block
        if is_higher_level or (heading and block.shared_depth < heading.outer.depth):
            heading = None
        if (
            not heading
            and is_heading
            and element.block != "h1"
            and not block.link_density
        ):
            match = _COMMENTS_HEADING.fullmatch(block.text)
            opens_element = block.shared_depth < element.outer.depth
            is_standalone = (
                opens_element
                and not element.in_article
                and element.block not in seen_levels
            )
            if match and seen_body and (is_standalone or not match["bare"]):
                heading = element
            seen_levels.add(element.block)
        if heading:
            comments.add(block)
        elif element.block == "h1":
            seen_body = False
        else:
            seen_body |= block.plain_length >= min_body_length and not (
                is_heading or element.furniture
            )
    return comments


def _find_article_region(blocks: list[Block], candidates: list[Block]) -> set[Block]:
    """Return the candidates in the smallest element containing the main content and its headline.

    This excludes comments and sidebars, which per-block features cannot distinguish from the
    article.
    """
    if not candidates:
        return set()
    main_container, main_blocks = _find_main_content(candidates)
    start, stop = blocks.index(main_blocks[0]), blocks.index(main_blocks[-1]) + 1
    headline = _find_headline(candidates[: candidates.index(main_blocks[0]) + 1])
    # A headline just above the article markup is included, but its surrounding blocks are not.
    if headline and headline.element.in_article == main_blocks[0].element.in_article:
        start = blocks.index(headline)
    container_depth = blocks[start].element.article_depth or main_container.depth
    depth = min(
        [container_depth, *(block.shared_depth for block in blocks[start + 1 : stop])]
    )
    while start > 0 and blocks[start].shared_depth >= depth:
        start -= 1
    while stop < len(blocks) and blocks[stop].shared_depth >= depth:
        stop += 1
    if start > 0 and blocks[start - 1] is headline:
        start -= 1
    return set(blocks[start:stop]).intersection(candidates)


def _find_main_content(blocks: list[Block]) -> tuple[Container, list[Block]]:
    """Return the container with the most direct text, and all blocks in containers of its kind."""
    if any(
        block.element.block == "h1" and block.element.in_article for block in blocks
    ):
        blocks = [block for block in blocks if block.element.in_article]
    # Attribute a paragraph to its parent element, but text between line breaks to its own element.
    counts = Counter(
        container for b in blocks for container in (b.element.inner, b.element.outer)
    )
    containers = {
        b: b.element.inner if counts[b.element.inner] > 1 else b.element.outer
        for b in blocks
    }
    with_headline = {
        containers[b] for prev, b in pairwise(blocks) if prev.element.block == "h1"
    }
    scores: Counter[Container] = Counter()
    for block, container in containers.items():
        num_signals = block.element.in_article + (container in with_headline)
        scores[container] += block.plain_length * _ARTICLE_WEIGHT**num_signals
    [(main_container, _)] = scores.most_common(1)
    return main_container, [
        b for b in blocks if containers[b].kind == main_container.kind
    ]


def _find_headline(leading_blocks: list[Block]) -> Block | None:
    """Return the last ``h1`` in ``leading_blocks``, which ends with the first main content block.

    Returns None if there is no ``h1``, or if the content starts with its own heading and a
    navigation block separates it from the ``h1``.
    """
    has_own_heading = leading_blocks[-1].element.block in _HEADINGS
    for block in reversed(leading_blocks):
        if block.element.block == "h1":
            return block
        if (
            has_own_heading
            and block.link_density > 0.5
            and not block.element.in_article
        ):
            break
    return None


def extract_main_text(
    spark: SparkSession, html: Column | str = "html", rules: BlockRules = BlockRules()
) -> Column:
    """Extract the main text of each full page. Null, empty and boilerplate-only pages return "".

    Malformed HTML is parsed leniently, and truncated pages return the text that is available.
    """
    return apply_text_udf(
        spark, lambda page: (rules.extract(page),), "text string", html
    )["text"]
