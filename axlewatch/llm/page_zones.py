"""Assign each block of a page to a zone based on the page's markup.

Class names are only hints: ``sidebar-right`` may name a sidebar, or a layout that has one. The
element with the highest main-content score is therefore never boilerplate, whatever its class name.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from axlewatch.llm.html_blocks import ARTICLE, MAIN, PLAIN, Block, Suspect

# Additional zones: boilerplate such as menus and ads, and anything else outside a marked-up article.
FURNITURE, BESIDE = "furniture", "beside"

# Main-content score multiplier, applied once for having a title and once for being an article.
_EMPHASIS = 4

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?((readers?'? )?comments?|replies|leave a (comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)[ :(\d)]*",
    re.IGNORECASE,
)


def assign_zones(blocks: Sequence[Block], min_prose_length: int) -> list[Block]:
    """Mark each block as boilerplate, inside or outside the article, or plain if there is none."""
    exemptions = _find_boilerplate_exemptions(blocks, min_prose_length)
    classified = (
        b if b.suspect in exemptions else b._replace(zone=FURNITURE) for b in blocks
    )
    blocks = list(_mark_comment_sections(classified))
    article_indices = _find_article_indices(blocks)
    default_zone = BESIDE if article_indices else PLAIN
    for i, block in enumerate(blocks):
        zone = ARTICLE if i in article_indices else default_zone
        if block.zone not in (FURNITURE, zone):
            blocks[i] = block._replace(zone=zone)
    return blocks


def _size(blocks: Iterable[Block]) -> int:
    return sum(
        len(block.text) - block.link_chars for block in blocks if not block.heading
    )


def _find_boilerplate_exemptions(
    blocks: Sequence[Block], min_prose_length: int
) -> set[Suspect | None]:
    """Return suspect elements that wrap the main content, plus ambiguous ones with article prose."""
    blocks_by_suspect = defaultdict(list)
    for block in blocks:
        blocks_by_suspect[block.suspect].append(block)

    def has_prose(suspect: Suspect) -> bool:
        return any(
            _size([block]) >= min_prose_length for block in blocks_by_suspect[suspect]
        )

    def score_content(suspect: Suspect | None) -> float:
        has_title = any(block.heading == 1 for block in blocks_by_suspect[suspect])
        if suspect and suspect.needs_title and not (has_title and has_prose(suspect)):
            return 0
        n_signals = has_title + any(
            block.zone == ARTICLE for block in blocks_by_suspect[suspect]
        )
        return (
            _size(blocks_by_suspect[suspect])
            * (suspect.credit if suspect else 1)
            * _EMPHASIS**n_signals
        )

    exemptions = {None}
    wrapper = max(
        [None, *(s for s in blocks_by_suspect if s and s.credit)], key=score_content
    )
    while wrapper:
        exemptions.add(wrapper)
        wrapper = wrapper.outer
    for suspect in sorted(
        (s for s in blocks_by_suspect if s and s.is_vague), key=lambda s: s.number
    ):
        in_content = blocks_by_suspect[suspect][0].zone in (ARTICLE, MAIN)
        if in_content and suspect.outer in exemptions and has_prose(suspect):
            exemptions.add(suspect)
    return exemptions


def _mark_comment_sections(blocks: Iterable[Block]) -> Iterator[Block]:
    """Mark sections that start with a reader comments heading as boilerplate.

    A section ends at the next heading of the same or a higher level, at the end of the enclosing
    article, or at the start of the first article.
    """
    heading, seen_article = None, False
    for block in blocks:
        if heading and block.zone != FURNITURE:
            leaves_article = heading.zone == ARTICLE != block.zone
            enters_article = block.zone == ARTICLE and not seen_article
            if leaves_article or enters_article or 0 < block.heading <= heading.heading:
                heading = None
        if not heading and block.heading > 1 and block.zone != FURNITURE:
            heading = block if _COMMENTS_HEADING_PATTERN.fullmatch(block.text) else None
        seen_article |= block.zone == ARTICLE
        yield block._replace(zone=FURNITURE) if heading else block


def _find_article_indices(blocks: Sequence[Block]) -> set[int]:
    """Return the block indices of the marked-up article, falling back to the main column.

    If those blocks have no title, the nearest preceding one is included. Articles are treated as
    teasers if both the page's title and most of its text are outside them.
    """
    content = {i: block for i, block in enumerate(blocks) if block.zone != FURNITURE}
    title_indices = [i for i, block in content.items() if block.heading == 1]
    for zones in ((ARTICLE,), (ARTICLE, MAIN)):
        zone_indices = {i for i, block in content.items() if block.zone in zones}
        if not zone_indices.isdisjoint(title_indices):
            return zone_indices
        is_under_half = 2 * _size(map(content.get, zone_indices)) < _size(
            content.values()
        )
        if zone_indices and not (title_indices and is_under_half):
            first_index = min(zone_indices)
            return zone_indices.union(
                [i for i in title_indices if i < first_index][-1:]
            )
    return set()
