"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A line's ratio is its number of non-link characters per tag. The ratios are smoothed with a Gaussian kernel and split
into two clusters, and consecutive lines in the upper cluster form the content regions. The block containing most of
their text is the article body. The selection is expanded to that block's boundaries to retain low-ratio lines such as
headings, lists and one-word paragraphs. The headline only helps select the block. The content regions determine how far
the article extends beyond it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.html_lines import (
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    Block,
    Line,
    Page,
    parse_page,
)
from shelfcast.llm.tasks import with_text_columns

SIGMA = 1.0

_ROOT_TAGS = frozenset({"", "html", "body"})
_SECTION_TAGS = frozenset({"div", "section"})
_WRAPPER_TAGS = _SECTION_TAGS | {"article", "form"}
# Layout-only blocks, whose text belongs to the enclosing block.
_LAYOUT_TAGS = frozenset(
    "caption dl ol section table tbody td tfoot th thead tr ul".split()
)
_LEAD_LINES = 3
_LINK_DENSITY_THRESHOLD = 0.6
_WRAPPER_SHARE = 0.3


def with_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add or replace ``text``: the article extracted from the full ``html``, one block per line, whitespace collapsed.

    ``sigma`` is the smoothing width, in lines. Null, empty and boilerplate-only pages produce an empty string.
    Malformed HTML is parsed on a best-effort basis. Rows are processed independently, and other columns are preserved.
    """
    return with_text_columns(
        pages, "html", _extract_main_text_batch, gaussian_kernel(sigma), "text string"
    )


def extract_main_text(html: str, kernel: np.ndarray) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    lines, eligible = page.lines, _eligible_lines(page)
    headline = _find_headline(page, eligible)
    eligible = _filter_to_article_element(lines, eligible, headline)
    if not eligible:
        return ""

    ratios = np.zeros(len(lines))
    ratios[eligible] = [lines[i].plain_characters / lines[i].tags for i in eligible]
    smoothed = smooth(ratios, kernel)
    threshold = cluster_threshold(smoothed[eligible])
    in_region = (smoothed >= threshold).tolist()

    groups = _group_similar_siblings(lines, eligible)
    body = _find_body_block(lines, eligible, groups, in_region, headline)
    article_blocks = _find_article_blocks(page, eligible, body, headline)
    selected = {i for i in eligible if _is_body_text(lines[i].block, article_blocks)}
    if continuations := _find_continuation_blocks(
        page,
        groups,
        in_region,
        (ratios >= threshold).tolist(),
        body,
        article_blocks,
        selected,
    ):
        selected.update(
            i for i in eligible if _is_body_text(lines[i].block, continuations)
        )
    first, last = min(selected), max(selected)
    # Other blocks between the article's lines must be dense without smoothing and have no links, which excludes ads.
    with_links = {
        line.block.container for line in lines if line.plain_characters < len(line.text)
    }
    embedded = (
        i
        for i in range(first, last)
        if ratios[i] >= threshold and lines[i].block.container not in with_links
    )
    return "\n".join(
        lines[i].text for i in sorted(selected.union(embedded).intersection(eligible))
    )


def gaussian_kernel(sigma: float) -> np.ndarray:
    """Return a Gaussian kernel truncated at three standard deviations and normalized to sum to 1."""
    radius = int(np.ceil(3 * sigma))
    weights = np.exp(-((np.arange(-radius, radius + 1) / sigma) ** 2) / 2)
    return weights / weights.sum()


def smooth(ratios: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the weighted moving average of ``ratios``, zero-padded at the page boundaries."""
    return np.convolve(ratios, kernel)[len(kernel) // 2 :][: len(ratios)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split, with the lower centroid fixed at zero.

    Fixing that centroid allows a page with no boilerplate to form a single cluster.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1))
    ]


def _eligible_lines(page: Page) -> list[int]:
    """Return the indices of lines that are neither link lists nor marked as boilerplate (menus, ads, comments)."""
    lines = page.lines
    prose_cumsum = [
        0,
        *accumulate(
            line.plain_characters * (line.block.tag not in HEADING_TAGS)
            for line in lines
        ),
    ]
    h1_cumsum = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    hints: dict[Block | None, str] = {None: ""}
    for block in page.blocks:
        hint = block.hint
        # Some sites wrap the whole page in a form, or name a wrapper after the sidebar beside the article.
        if (
            hint
            and block.tag in _WRAPPER_TAGS
            and block.total(h1_cumsum)
            and block.size > 2
        ):
            hint = (
                ""
                if block.total(prose_cumsum) > _WRAPPER_SHARE * prose_cumsum[-1]
                else hint
            )
        if (
            hint == HEADER
            and block.parent.tag in _ROOT_TAGS
            and block.tag not in HEADING_TAGS
        ):
            hint = FURNITURE
        hints[block] = (
            FURNITURE
            if hints[block.parent] == FURNITURE
            else hint or hints[block.parent]
        )

    def is_eligible(line: Line) -> bool:
        if line.block.tag in HEADING_TAGS:
            return hints[line.block] != FURNITURE
        # A paragraph with a single link counts as prose if it has any non-link words.
        max_link_density = (
            0.98
            if line.block.tag == "p" and line.tags <= 3
            else _LINK_DENSITY_THRESHOLD
        )
        return not hints[line.block] and line.plain_characters > (
            1 - max_link_density
        ) * len(line.text)

    return [i for i, line in enumerate(lines) if is_eligible(line)]


def _find_headline(page: Page, eligible: list[int]) -> Line | None:
    """Return the longest heading that covers much of the page title, or is an ``h1`` other than a logo link."""
    headings = [
        page.lines[i] for i in eligible if page.lines[i].block.tag in HEADING_TAGS
    ]
    title_matches = [
        line
        for line in headings
        if line.text in page.title and 3 * len(line.text) > len(page.title)
    ]
    h1_lines = [line for line in headings if line.block.tag == "h1"]
    candidates = title_matches + [
        line for line in h1_lines if line.plain_characters or line.block.article
    ]
    return max(
        candidates,
        key=lambda line: (line.block.article is not None, len(line.text)),
        default=None,
    )


def _filter_to_article_element(
    lines: list[Line], eligible: list[int], headline: Line | None
) -> list[int]:
    """Filter to the ``article`` element containing the headline, if any. Nested articles are treated as comments."""
    if headline is None:
        return [i for i in eligible if lines[i].block.article] or eligible
    article_indices = [
        i for i in eligible if lines[i].block.article is headline.block.article
    ]
    return article_indices if headline.block.article else eligible


def _find_body_block(
    lines: list[Line],
    eligible: list[int],
    groups: dict[int, Block],
    in_region: list[bool],
    headline: Line | None,
) -> Block:
    """Return the largest block in the sibling group with the most content-region text.

    A group that starts at the headline is weighted higher. Each comment or teaser forms its own group, so even many of
    them cannot outscore an article.
    """
    indices_by_group: dict[Block, list[int]] = defaultdict(list)
    scores: Counter[Block] = Counter()
    for i in eligible:
        indices_by_group[groups[i]].append(i)
        scores[groups[i]] += lines[i].plain_characters * in_region[i]
    if headline is not None:
        following = [
            i
            for i in eligible
            if i >= headline.block.end_line and lines[i].block.tag not in HEADING_TAGS
        ]
        first_content_group = next((groups[i] for i in following if in_region[i]), None)
        headline_groups = {
            groups[i]
            for i in following
            if lines[i].block.container is headline.block.container
        }
        if first_content_group is not None and not headline_groups:
            scores[first_content_group] *= 2
        for lead_group in headline_groups or {groups[i] for i in following[:1]}:
            lengths = [
                lines[i].plain_characters for i in following if groups[i] is lead_group
            ]
            scores[lead_group] = headline.plain_characters + sum(lengths) * (
                8 if len(lengths) > 1 else 3
            )
    block_lengths: Counter[Block] = Counter()
    for i in indices_by_group[max(scores, key=scores.get)]:
        block_lengths[lines[i].block.container] += lines[i].plain_characters
    return max(block_lengths, key=block_lengths.get)


def _group_similar_siblings(lines: list[Line], eligible: list[int]) -> dict[int, Block]:
    """Group paragraph-only sibling blocks by tag and class, and map each line index to its group's first block.

    A block with any other content, such as an author name or a reply link, forms its own group.
    """
    paragraph_counts: Counter[Block] = Counter()
    for i in eligible:
        block = lines[i].block
        paragraph_counts[block.container] += (
            block.container is not block or block.size == 1
        )
    groups, first_by_key = {}, {}
    for block, count in paragraph_counts.items():
        outer = block
        while outer.parent is not None and outer.parent.size == block.size:
            outer = outer.parent
        can_group = (
            count == block.size
            and outer.tag in _SECTION_TAGS
            and outer.parent.tag not in _ROOT_TAGS
        )
        groups[block] = (
            first_by_key.setdefault((outer.parent, outer.tag, outer.classes), block)
            if can_group
            else block
        )
    return {i: groups[lines[i].block.container] for i in eligible}


def _find_article_blocks(
    page: Page, eligible: list[int], body: Block, headline: Line | None
) -> set[Block]:
    """Return the blocks that make up the article: the body, similar sibling sections, and the headline and lead."""
    eligible_flags = np.zeros(len(page.lines) + 1, int)
    eligible_flags[1:][eligible] = 1
    prefix_sums = np.cumsum(eligible_flags)
    children = defaultdict(list)
    for block in page.blocks:
        if block.total(prefix_sums):
            children[block.parent].append(block)

    article_blocks, outer = {body}, body
    if body.article not in (None, body):
        article_blocks = {
            block for block in page.blocks if block.article is body.article
        }
    elif body is not body.article and not (headline and body.holds(headline.block)):
        while outer.parent is not None and outer.parent.total(
            prefix_sums
        ) == outer.total(prefix_sums):
            outer = outer.parent
        if (parent := outer.parent) is not None:
            similar_sections = [
                block
                for block in children[parent]
                if _is_similar_section(block, outer, children)
            ]
            article_blocks.update(_with_descendants(similar_sections, children))
            has_paragraphs = any(
                block.container is parent for block in children[parent]
            )
            if has_paragraphs and parent.tag not in _ROOT_TAGS:
                article_blocks.add(parent)
    if headline is not None:
        # Include the headline and any lead between it and the body, even if they are in separate blocks.
        lead = eligible[
            prefix_sums[headline.block.first_line] : prefix_sums[
                min(b.first_line for b in article_blocks)
            ]
        ]
        if body.holds(headline.block):
            article_blocks.add(headline.block)
        elif len(lead) <= _LEAD_LINES:
            article_blocks.update(
                page.lines[i].block
                for i in lead
                if page.lines[i].block.tag in HEADING_TAGS | {"p"}
            )
    return article_blocks


def _find_continuation_blocks(
    page: Page,
    groups: dict[int, Block],
    in_region: list[bool],
    is_dense: list[bool],
    body: Block,
    article_blocks: set[Block],
    selected: set[int],
) -> set[Block]:
    """Return additional content blocks that continue the ``selected`` lines, such as body text after a lead.

    A block qualifies if it lies within ``article_blocks``, or if it is the next content after the selected lines and
    either extends their content region or contains more text than they do.
    """
    lines = page.lines
    start = 0 if body.article else min(selected)
    last = max(selected)
    indices_by_group: dict[Block, list[int]] = defaultdict(list)
    for i, group in groups.items():
        if i >= start and i not in selected and group.article is body.article:
            indices_by_group[group].append(i)
    content = {
        group: idxs
        for group, idxs in indices_by_group.items()
        if any(in_region[i] or is_dense[i] for i in idxs)
    }
    if not content:
        return set()

    boilerplate = (
        set()
        if body.article
        else _find_boilerplate_blocks(page, groups, is_dense, body)
    )
    end = max(
        (block.end_line for block in article_blocks if block.tag not in _ROOT_TAGS),
        default=0,
    )
    next_group = next(
        (
            group
            for group, idxs in content.items()
            if idxs[-1] > last and group not in boilerplate
        ),
        None,
    )
    selected_length = sum(lines[i].plain_characters for i in selected)
    continuations = set()
    for group, idxs in content.items():
        is_longer = sum(lines[i].plain_characters for i in idxs) > selected_length
        is_contiguous = (
            group is next_group
            and sum(in_region[i] for i in idxs) > 1
            and all(in_region[last : idxs[0] + 1])
        )
        # Treat a single non-paragraph line as an ad or fine print whose smoothed ratio is inflated by its neighbours.
        is_noise = (
            len(idxs) == 1
            and lines[idxs[0]].block is group
            and not (body.article and is_dense[idxs[0]])
        )
        is_within = idxs[0] < end and not is_noise and group not in boilerplate
        if (
            is_within
            or group is next_group
            and (is_longer or is_contiguous)
            and group.tag in _SECTION_TAGS | {"main"}
        ):
            continuations.update(lines[i].block.container for i in idxs)
    return continuations


def _find_boilerplate_blocks(
    page: Page, eligible: Container[int], is_dense: list[bool], body: Block
) -> set[Block]:
    """Detect comment and ad blocks by their structure.

    They start or end with a label (a name or link) and have a single paragraph or siblings with the same tag and class.
    """
    is_label = [
        not is_dense[i]
        and not line.block.hint
        and (i not in eligible or line.block.container is line.block)
        for i, line in enumerate(page.lines)
    ]
    label_cumsum = [0, *accumulate(is_label)]
    candidates = (
        block for block in page.blocks if block.size > 1 and not block.holds(body)
    )
    labeled = [
        block
        for block in candidates
        if is_label[block.first_line] or is_label[block.end_line - 1]
    ]
    labeled = [block for block in labeled if block.total(label_cumsum) < block.size]
    sibling_counts = Counter(
        (block.parent, block.tag, block.classes) for block in labeled
    )
    boilerplate = {
        block
        for block in labeled
        if sibling_counts[block.parent, block.tag, block.classes] > 1
    }
    boilerplate.update(
        block for block in labeled if block.size - block.total(label_cumsum) == 1
    )
    for block in page.blocks:
        if block.parent in boilerplate:
            boilerplate.add(block)
    return boilerplate


def _is_similar_section(
    block: Block, body: Block, children: dict[Block, list[Block]]
) -> bool:
    """Return whether a sibling matches the structure of ``body``. Without a class, both must hold plain paragraphs."""
    if (
        block is body
        or (block.tag, block.classes) != (body.tag, body.classes)
        or block.tag not in _SECTION_TAGS
    ):
        return False
    nested = [*children[block], *children[body]]
    is_plain = all(
        child.container is not child or child.tag in _LAYOUT_TAGS for child in nested
    )
    is_similar = bool(children[block]) == bool(children[body]) and (
        block.parent.tag not in _ROOT_TAGS or not nested
    )
    return bool(block.classes) or is_plain and is_similar


def _with_descendants(
    blocks: list[Block], children: dict[Block, list[Block]]
) -> list[Block]:
    result = list(blocks)
    for parent in result:
        result += children.get(parent, ())
    return result


def _is_body_text(block: Block, article_blocks: set[Block]) -> bool:
    """Return whether ``block`` is in ``article_blocks`` or nested in one through only paragraphs, lists and tables."""
    while block not in article_blocks and (
        block.container is not block or block.tag in _LAYOUT_TAGS
    ):
        block = block.parent
    return block in article_blocks


def _extract_main_text_batch(kernel: np.ndarray, pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            [
                extract_main_text(html, kernel)
                for html in pages.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )
    }
