"""Extract the main text of web pages with two-pass, rule-based block classification.

The method follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
The first pass classifies each block by length, link density and stop-word density. The second gives
each ambiguous block the label of its nearest content or boilerplate neighbour in the DOM tree.
Explicit markup hints (a menu, an advert, the article) are trusted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.batches import derive_columns
from tripmart.llm.documents import text_or_empty
from tripmart.llm.html_blocks import HEADINGS, IN_ARTICLE, UNMARKED, Block, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his i in is it not of on or she that the
    their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nach nicht
    sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por si su sus una y
    """.split())

# Elements used for body text rather than layout.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre".split())


class BlockLabel(Enum):
    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    LIKELY = "reads like prose, but too short to be sure"
    UNCLEAR = "says nothing about itself"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    min_stop_density: float = 0.08
    prose_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text``: the content blocks, joined by blank lines.

    Each row is processed independently and in full, so duplicates are kept and there is no shuffle.
    Null HTML and pages without content produce an empty string. An existing ``text`` column is
    overwritten; all other columns pass through.
    """

    def extract_batch(documents: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, rules) for html in documents.to_pylist()]]

    pages = pages.drop("text").withColumn("html", text_or_empty("html"))
    return derive_columns(pages, "html", extract_batch, "text string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = _filter_eligible_blocks(split_blocks(html))
    labels = [classify_block(block, rules) for block in blocks]
    article_range = _infer_article_range(blocks, labels)
    blocks, labels = (
        blocks[article_range],
        _propagate_labels(blocks, labels)[article_range],
    )
    return "\n\n".join(
        b.text for b, label in zip(blocks, labels) if label is BlockLabel.CONTENT
    )


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass)."""
    if block.link_density > rules.max_link_density:
        return BlockLabel.BOILERPLATE
    if block.place.tag == "h1":
        return BlockLabel.LIKELY
    if len(block.text) < rules.short_length:
        return BlockLabel.UNCLEAR
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= rules.prose_stop_density
        and len(block.text) >= rules.long_length
    ):
        return BlockLabel.CONTENT
    if stop_density >= rules.min_stop_density:
        return BlockLabel.LIKELY
    # Tables, code and other languages also lack stop words, but can be part of an article.
    has_content_markup = block.place.mark != UNMARKED or block.place.tag in _PROSE_TAGS
    return BlockLabel.UNCLEAR if has_content_markup else BlockLabel.BOILERPLATE


def _filter_eligible_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Drop blocks marked up as boilerplate and, if the article is marked, all blocks outside it."""
    allowed_containers = {None, _find_page_wrapper(blocks)}
    allowed_mask = [
        block.place.furniture in allowed_containers or _is_title(block)
        for block in blocks
    ]
    marks = [
        b.place.mark
        for b, is_allowed in zip(blocks, allowed_mask)
        if is_allowed and b.link_density < 1
    ]
    best_mark = max(marks, default=UNMARKED)
    eligible, shared_depth = [], 0
    for block, is_allowed in zip(blocks, allowed_mask):
        shared_depth = min(shared_depth, block.shared_depth)
        if is_allowed and block.place.mark >= best_mark:
            eligible.append(
                Block(block.text, block.link_density, block.place, shared_depth)
            )
            shared_depth = block.place.depth
    return eligible


def _is_title(block: Block) -> bool:
    return block.place.tag == "h1" and block.place.mark == IN_ARTICLE


def _find_page_wrapper(blocks: Sequence[Block]) -> tuple[str, int] | None:
    """Find an element that looks like boilerplate but wraps the headline and most of the text."""
    container = next(
        (block.place.furniture for block in blocks if block.place.tag == "h1"), None
    )
    if container is None or container[0] in ("header", "nav"):
        return None
    container_length = sum(
        len(block.text) for block in blocks if block.place.furniture == container
    )
    return (
        container
        if 2 * container_length > sum(len(block.text) for block in blocks)
        else None
    )


def _infer_article_range(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> slice:
    """Infer the slice of blocks that forms the article when the page does not mark one.

    Uses the lowest common ancestor of the headline and the next content block. If it contains most
    of the content, other prose is assumed to be comments and notices. Otherwise, keeps all blocks.
    """
    content_indices = [
        i for i, label in enumerate(labels) if label is BlockLabel.CONTENT
    ]
    headline_indices = [
        i for i in range(max(content_indices, default=0)) if blocks[i].place.tag == "h1"
    ]
    if not headline_indices or blocks[0].place.mark == IN_ARTICLE:
        return slice(None)
    headline_index = headline_indices[-1]
    body_start = next(i for i in content_indices if i > headline_index)
    ancestor_depth = min(
        block.shared_depth for block in blocks[headline_index + 1 : body_start + 1]
    )
    boundaries = [
        i for i, block in enumerate(blocks) if block.shared_depth < ancestor_depth
    ]
    start = max((i for i in boundaries if i <= headline_index), default=0)
    end = min((i for i in boundaries if i > headline_index), default=len(blocks))
    length_margin = sum(
        len(blocks[i].text) * (1 if start <= i < end else -1) for i in content_indices
    )
    return slice(start, end) if length_margin >= 0 else slice(None)


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[BlockLabel]:
    """Label ambiguous blocks from their neighbours (second pass).

    If the page has no ``CONTENT`` blocks, ``LIKELY`` blocks are promoted to ``CONTENT`` first.
    """
    if BlockLabel.CONTENT not in labels:
        labels = [
            BlockLabel.CONTENT if label is BlockLabel.LIKELY else label
            for label in labels
        ]
    shared_depths = [block.shared_depth for block in blocks] + [0]
    preceding = _find_labelled_neighbours(zip(blocks, labels, shared_depths))
    following = _find_labelled_neighbours(
        zip(blocks[::-1], labels[::-1], shared_depths[::-1])
    )[::-1]
    return [
        (
            label
            if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE)
            else _label_from_neighbours(block, label, neighbours)
        )
        for block, label, *neighbours in zip(blocks, labels, preceding, following)
    ]


def _find_labelled_neighbours(
    labelled_blocks: Iterable[tuple[Block, BlockLabel, int]],
) -> list[tuple[BlockLabel, int, int]]:
    """Find the nearest preceding content or boilerplate neighbour of each block.

    Returns the neighbour's label and depth, and the depth of their lowest common ancestor. The page
    boundary is treated as boilerplate.
    """
    neighbours = []
    neighbour_label = BlockLabel.BOILERPLATE
    neighbour_depth = 0
    shared_depth = 0
    for block, label, depth_shared_with_previous in labelled_blocks:
        shared_depth = min(shared_depth, depth_shared_with_previous)
        neighbours.append((neighbour_label, neighbour_depth, shared_depth))
        if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            neighbour_label = label
            neighbour_depth = block.place.depth
            shared_depth = block.place.depth
    return neighbours


def _label_from_neighbours(
    block: Block, label: BlockLabel, neighbours: Iterable[tuple[BlockLabel, int, int]]
) -> BlockLabel:
    """Return the label of the neighbour that shares the deepest ancestor with the block.

    A marked article counts as a content neighbour of all its descendants. Otherwise a content label
    propagates beyond its parent element only to headings and likely prose.
    """
    dom_context = block.place
    allows_distant_content = label is BlockLabel.LIKELY or dom_context.tag in HEADINGS
    content_depth = dom_context.mark_depth if dom_context.mark != UNMARKED else -2
    boilerplate_depth = -1
    for neighbour_label, neighbour_depth, shared_depth in neighbours:
        if neighbour_label is BlockLabel.BOILERPLATE:
            boilerplate_depth = max(boilerplate_depth, shared_depth)
        elif allows_distant_content or shared_depth >= neighbour_depth - 1:
            content_depth = max(content_depth, shared_depth)
    content_wins_ties = dom_context.mark != UNMARKED or dom_context.tag in _PROSE_TAGS
    return (
        BlockLabel.CONTENT
        if content_depth + content_wins_ties > boilerplate_depth
        else BlockLabel.BOILERPLATE
    )
