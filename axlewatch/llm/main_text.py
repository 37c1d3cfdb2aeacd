"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
Both passes see every block of a page and use its markup as an extra signal: a block is promoted one
class inside a marked-up article and demoted one class outside it. This keeps an article's tables
and short closing lines even though they do not look like prose.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from axlewatch.llm.batches import as_list, slice_batches
from axlewatch.llm.html_blocks import ARTICLE, Block, parse_blocks
from axlewatch.llm.page_zones import BESIDE, FURNITURE, assign_zones
from axlewatch.llm.text import text_or_empty

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

# Function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his in is it not of on or she that the
    their they this to was we were which will with you
    als auch auf das dem den der des die ein eine einer für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los más no para por se su una y
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of a block.

    If less than ``known_share`` of the text in a page's longer blocks reaches ``low_stop_density``,
    the language is assumed to be unsupported and only length and link density are used.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.7
    known_share: float = 0.4
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one line per block.

    Null, empty or boilerplate-only HTML yields an empty string. Long or malformed HTML is parsed in
    full. Rows are processed independently, so there is no shuffle and duplicates are preserved.
    Null ids and URLs pass through, other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [main_text(html, rules) for html in as_list(batch["html"])]
            yield batch.set_column(2, "text", pa.array(texts, batch["html"].type))

    html_df = pages.select("page_id", "url", text_or_empty("html"))
    return html_df.mapInArrow(
        extract_batches, html_df.withColumnRenamed("html", "text").schema
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the content blocks of one page in document order, joined by newlines."""
    blocks = assign_zones(parse_blocks(html), rules.short_length)
    keep_mask = classify_by_context(blocks, classify_blocks(blocks, rules))
    return "\n".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def classify_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[str]:
    """Label each block by its own link density, length, stop-word density and zone."""
    labels = [_classify_by_structure(block, rules) for block in blocks]
    candidates = {i: blocks[i] for i, label in enumerate(labels) if label is None}
    densities = {
        i: _stop_word_density(block.text, rules) for i, block in candidates.items()
    }
    lengths = {i: len(block.text) for i, block in candidates.items()}
    known_chars = sum(
        lengths[i] for i in candidates if densities[i] >= rules.low_stop_density
    )
    is_known_language = known_chars >= rules.known_share * sum(lengths.values())

    for i, block in candidates.items():
        density = densities[i] if is_known_language else rules.high_stop_density
        is_prose = (
            density >= rules.high_stop_density and len(block.text) > rules.long_length
        )
        rank = (density >= rules.low_stop_density) + is_prose
        rank += (block.zone == ARTICLE) - (block.zone == BESIDE)
        labels[i] = (BAD, NEARLY_GOOD, GOOD)[min(max(rank, 0), 2)]
    if GOOD not in labels:
        for i, block in candidates.items():
            if labels[i] == NEARLY_GOOD and block.zone != BESIDE:
                labels[i] = GOOD
    return labels


def classify_by_context(blocks: Sequence[Block], labels: Sequence[str]) -> list[bool]:
    """Return a keep flag per block, resolving undecided ones from their nearest decided neighbours.

    Labels do not propagate across an article boundary. Inside the article, it counts as ``GOOD``.
    """
    keep_mask = [False] * len(blocks)
    for in_article, boundary_label in ((True, GOOD), (False, BAD)):
        indices = [
            i for i, block in enumerate(blocks) if (block.zone == ARTICLE) == in_article
        ]
        resolved = _resolve_undecided_blocks(
            [blocks[i] for i in indices], [labels[i] for i in indices], boundary_label
        )
        for index, keep in zip(indices, resolved, strict=True):
            keep_mask[index] = keep
    return keep_mask


def _classify_by_structure(block: Block, rules: BlockRules) -> str | None:
    """Label a block by zone, link density and length, or return None if stop words must decide."""
    in_article = block.zone == ARTICLE
    link_limit = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.zone == FURNITURE:
        return BAD
    if block.link_chars > link_limit * len(block.text):
        return SHORT if in_article and (block.heading or block.is_paragraph) else BAD
    return SHORT if len(block.text) < rules.short_length else None


def _stop_word_density(text: str, rules: BlockRules) -> float:
    words = text.lower().split()
    return sum(map(rules.stop_words.__contains__, words)) / len(words)


def _resolve_undecided_blocks(
    blocks: Sequence[Block], labels: Sequence[str], boundary_label: str
) -> Iterator[bool]:
    """Run the second pass on the blocks on one side of an article boundary.

    One good neighbour is enough for a nearly good block, a block in the article or in a container
    with good text, or a heading above such text. Any other short block needs content on both sides.
    """
    good_blocks = (
        block for block, label in zip(blocks, labels, strict=True) if label == GOOD
    )
    good_containers = {block.box for block in good_blocks if block.box}
    decided_neighbours = _find_neighbour_labels(labels, (GOOD, BAD), boundary_label)
    non_short_neighbours = _find_neighbour_labels(
        labels, (GOOD, NEARLY_GOOD, BAD), boundary_label
    )
    for block, label, decided, non_short in zip(
        blocks, labels, decided_neighbours, non_short_neighbours, strict=True
    ):
        if label in (GOOD, BAD):
            yield label == GOOD
        elif (
            label == NEARLY_GOOD
            or block.zone == ARTICLE
            or block.box in good_containers
        ):
            yield GOOD in decided
        else:
            yield GOOD in decided and BAD not in (
                non_short[1:] if block.heading else non_short
            )


def _find_neighbour_labels(
    labels: Sequence[str], targets: Sequence[str], boundary_label: str
) -> list[tuple[str, str]]:
    """Return the nearest preceding and following label in ``targets`` for each block."""

    def find_preceding(sequence: Sequence[str]) -> list[str]:
        filled = [boundary_label]
        for label in sequence:
            filled.append(label if label in targets else filled[-1])
        return filled[:-1]

    return list(
        zip(find_preceding(labels), reversed(find_preceding(labels[::-1])), strict=True)
    )
