"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Parse the page into lines. Link text and text marked up as boilerplate, such as menus, ads
   and comments, do not count towards text length.
2. Smooth each line's text-to-tag ratio over its neighbours with a Gaussian kernel.
3. Find the threshold between dense lines and the rest with two-means clustering.
4. Expand the dense region to the element that contains most of it, to retain the article's
   headings, lists and short paragraphs.
5. Merge in adjacent dense regions under the same headline, along with all text between the
   headline and the body.

Pages are independent of each other, so this is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, groupby, takewhile

import numpy as np
from pyspark.sql import DataFrame

from aisleseat.llm.batches import map_texts
from aisleseat.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, parse_lines

# Weights applied to text when the article is certainly, or probably, elsewhere on the page.
_SURELY_ELSEWHERE, _LIKELY_ELSEWHERE = 1e-6, 0.2
# An element with the headline, a few lines and this fraction of the text is likely the article.
_BODY_SHARE = 0.15
# A line is a paragraph if its size reaches this fraction of the threshold, regardless of tags.
_PARAGRAPH_SHARE = 0.5
# Minimum link density for a line to count as a menu entry.
_MENU_LINK_SHARE = 0.7
# Minimum number of links for a prose block to count as a menu.
_MENU_LINKS = 3
_SUBHEADINGS = HEADINGS - {"h1"}
_PROSE_TAGS = HEADINGS | {
    "p",
    "blockquote",
    "pre",
    "td",
    "th",
    "dd",
    "dt",
    "figcaption",
    "caption",
}
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"((\d+ )?((readers?|users?)['’]?s? )?(comments|commentaires|kommentare|comentarios)"
    r"|\d+ (comment|replies|reply|responses?)|leave a (comment|reply))[\s\d():]*",
    re.IGNORECASE,
)


def extract_text(
    pages: DataFrame,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
    sigma: float = 1.0,
) -> DataFrame:
    """Return ``keep_cols`` and the page's main ``text`` for every row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a line feed. The text is empty if the page is null, empty or all boilerplate. Malformed
    markup is parsed on a best-effort basis. ``sigma`` is the smoothing width, in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract(html: bytes) -> str:
        return extract_main_text(html.decode("utf-8-sig", errors="replace"), sigma)

    return pages.select(
        *keep_cols, map_texts(html_col, extract, "string").alias("text")
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines, blocks = parse_lines(html)
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    usable = [line.block not in boilerplate and _is_prose(line) for line in lines]
    for i in _find_comment_lines(lines, blocks):
        usable[i] = False
    if not any(usable):
        return ""

    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 1) for line in lines], float)
        * usable
    )
    tag_counts = np.array([max(line.tags, 1) for line in lines])
    sizes = _discount_line_sizes(char_counts, lines, usable, blocks)
    ratios = gaussian_smooth(sizes / tag_counts, sigma)
    threshold = min(two_means_threshold(ratios), ratios[usable].max())
    is_dense = (ratios >= threshold) & usable
    article = _find_article_element(blocks, _totals(lines, sizes * is_dense, blocks))
    selected = _lines_within(article, lines, blocks, usable, is_dense)

    if article.tag != "article" and article is not blocks[0]:
        weights = sizes / np.maximum(char_counts, 1)
        restored_sizes = np.where(
            weights > 2 * _SURELY_ELSEWHERE, char_counts * weights.max(), sizes
        )
        # Use unsmoothed ratios, or any short line next to the article would count as dense.
        is_dense_raw = sizes / tag_counts >= threshold
        is_paragraph = restored_sizes >= _PARAGRAPH_SHARE * threshold
        continuation, unrelated = _classify_adjacent_lines(
            article, lines, blocks, usable, is_dense_raw, is_paragraph
        )
        if continuation:
            is_content = np.isin(np.arange(len(lines)), [*selected, *continuation])
            usable = [
                is_usable and i not in unrelated for i, is_usable in enumerate(usable)
            ]
            article = _find_common_ancestor([*selected, *continuation], lines, blocks)
            selected = _lines_within(article, lines, blocks, usable, is_content)
    return "\n".join(
        lines[i].text for i in _prepend_headline(lines, blocks, usable, selected)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalising the weights at the edges."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split with the least squared error."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    upper_counts = len(sorted_values) - lower_counts
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / upper_counts - prefix_sums[
        :-1
    ] / lower_counts
    return sorted_values[np.argmax(lower_counts * upper_counts * mean_diffs**2) + 1]


def _is_prose(line: Line) -> bool:
    if line.block.tag in _PROSE_TAGS and line.links < _MENU_LINKS:
        return line.text != ""
    return line.link_chars < _MENU_LINK_SHARE * len(line.text)


def _discount_line_sizes(
    sizes: np.ndarray,
    lines: Sequence[Line],
    usable: Sequence[bool],
    blocks: Sequence[Element],
) -> np.ndarray:
    """Down-weight line sizes where the markup indicates that the article is elsewhere."""
    declared = np.array([line.block.declared for line in lines])
    is_headline = np.array([line.block.tag == "h1" for line in lines]) & usable
    is_linked_heading = np.array(
        [line.block.tag in HEADINGS and line.links > 0 for line in lines]
    )
    trust_markup = (is_headline & declared).any() or not (
        is_headline | is_linked_heading & declared
    ).any()
    sizes = np.where(
        declared,
        sizes,
        sizes * (_SURELY_ELSEWHERE if trust_markup else _LIKELY_ELSEWHERE),
    )

    block_sizes, line_counts, headline_counts = (
        _totals(lines, values, blocks) for values in (sizes, usable, is_headline)
    )
    size_threshold = _BODY_SHARE * sizes.sum()
    candidates = [
        block
        for block in blocks[1:]
        if headline_counts[block]
        if block.tag == "article"
        or line_counts[block] > 2
        and block_sizes[block] > size_threshold
    ]
    innermost = set(candidates) - {block.parent for block in candidates}
    if not innermost:
        return sizes
    body = max(
        (block for block in candidates if block in innermost), key=block_sizes.get
    )
    is_certain = body.tag == "article" and len(innermost) == 1
    body_blocks = _find_descendants({body}, blocks)
    discount = _SURELY_ELSEWHERE if is_certain else _LIKELY_ELSEWHERE
    return sizes * [1 if line.block in body_blocks else discount for line in lines]


def _totals(
    lines: Sequence[Line], values: Iterable[float], blocks: Sequence[Element]
) -> Counter[Element]:
    """Sum per-line values for each block, including the lines of its descendants."""
    totals: Counter[Element] = Counter()
    for line, value in zip(lines, values):
        totals[line.block] += value
    for block in reversed(blocks[1:]):
        totals[block.parent] += totals[block]
    return totals


def _find_descendants(roots: set[Element], blocks: Sequence[Element]) -> set[Element]:
    descendants = set(roots)
    for block in blocks:
        if block.parent in descendants:
            descendants.add(block)
    return descendants


def _find_boilerplate_blocks(
    lines: Sequence[Line], blocks: Sequence[Element]
) -> set[Element]:
    """Return suspect blocks and their descendants, exempting blocks that wrap the article.

    A wrapper contains the headline and most of the text. On a page without a headline, the declared
    content region is used as the landmark instead, provided there is exactly one.
    """
    char_counts = _totals(
        lines, (len(line.text) - line.link_chars for line in lines), blocks
    )
    main_blocks = _find_descendants(
        {block for block in blocks if block.tag == "main"}, blocks
    )
    is_landmark = [
        line.block.tag == "h1" or line.block in main_blocks for line in lines
    ]
    declared_roots = {
        block for block in blocks if block.declared and not block.parent.declared
    }
    if not any(is_landmark) and len(declared_roots) == 1:
        main_blocks = _find_descendants(declared_roots, blocks)
        is_landmark = [line.block in main_blocks for line in lines]
    landmark_counts = _totals(lines, is_landmark, blocks)

    def wraps_article(block: Element) -> bool:
        has_all_landmarks = (
            0 < landmark_counts[block] == landmark_counts[blocks[0]]
            and block not in main_blocks
        )
        return (
            block.tag != "header"
            and has_all_landmarks
            and 2 * char_counts[block] > char_counts[blocks[0]]
        )

    return _find_descendants(
        {b for b in blocks if b.suspect and not wraps_article(b)}, blocks
    )


def _find_comment_lines(
    lines: Sequence[Line], blocks: Sequence[Element]
) -> Iterator[int]:
    """Yield the indices of lines in comment sections.

    A section runs from a heading such as "3 comments" to the end of its parent element, or to the
    next sibling heading of the same or a higher level.
    """
    last_index: Counter[Element] = Counter(
        {line.block: i for i, line in enumerate(lines)}
    )
    for block in reversed(blocks[1:]):
        last_index[block.parent] = max(last_index[block.parent], last_index[block])

    heading = None
    for i, line in enumerate(lines):
        block = line.block
        if heading:
            is_sibling_heading = (
                block.tag in HEADINGS and block.parent is heading.parent
            )
            if (
                i > last_index[heading.parent]
                or is_sibling_heading
                and block.tag <= heading.tag
            ):
                heading = None
        if (
            not heading
            and block.tag in _SUBHEADINGS
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            heading = block
        if heading:
            yield i


def _find_article_element(
    blocks: Sequence[Element], dense_sizes: Counter[Element]
) -> Element:
    """Return the innermost container with most of the dense text, skipping article fragments.

    A container is a fragment if it is inside an article, is a section, or has a sibling with the
    same tag and classes.
    """
    candidates = [
        block for block in blocks if 2 * dense_sizes[block] > dense_sizes[blocks[0]]
    ]
    for block in reversed(candidates):
        if block.tag == "article":
            return block

    parents = {block.parent for block in blocks}
    signature_counts = Counter(
        (block.parent, block.tag, block.classes) for block in blocks
    )
    dense_signature_counts = Counter(
        (b.parent, b.tag, b.classes) for b in blocks if dense_sizes[b]
    )
    prose_parents = {
        block.parent for block in blocks if block.tag == "p" and block.declared
    }
    for block in reversed(candidates):
        signature = (block.parent, block.tag, block.classes)
        has_similar_sibling = (
            signature_counts if block.classes else dense_signature_counts
        )[signature] > 1
        is_nested = block.parent is not blocks[0]
        is_fragment = (
            has_similar_sibling
            or is_nested
            and (block.tag == "section" or block.parent in prose_parents)
        )
        is_group = block in parents or block.declared and not block.parent.declared
        if block.tag in CONTAINERS and is_group and not is_fragment:
            return block
    return blocks[0]


def _lines_within(
    article: Element,
    lines: Sequence[Line],
    blocks: Sequence[Element],
    usable: Sequence[bool],
    is_dense: np.ndarray,
) -> list[int]:
    """Return an element's usable line indices, limited to its dense region if it spans the page."""
    article_blocks = _find_descendants({article}, blocks)
    selected = [
        i
        for i in compress(range(len(lines)), usable)
        if lines[i].block in article_blocks
    ]
    in_article = [line.block in article_blocks for line in lines if line.text]
    wraps_page = (
        all(in_article) and len(in_article) > len(selected) and not article.declared
    )
    return (
        _expand_dense_region(lines, selected, is_dense)
        if wraps_page or article is blocks[0]
        else selected
    )


def _classify_adjacent_lines(
    article: Element,
    lines: Sequence[Line],
    blocks: Sequence[Element],
    usable: Sequence[bool],
    is_dense: np.ndarray,
    is_paragraph: np.ndarray,
) -> tuple[list[int], set[int]]:
    """Return the indices of continuation lines and unrelated lines around ``article``.

    An element continues the article if it has a dense line or a run of paragraphs. One paragraph is
    enough inside a declared content region, or inside an element that wraps both headline and
    article. Text under another headline, other articles and comment-style threads are unrelated.
    """
    article_blocks = _find_descendants({article}, blocks)
    article_indices = [
        i for i, line in enumerate(lines) if line.block in article_blocks
    ]
    headlines = [
        i for i, line in enumerate(lines) if usable[i] and line.block.tag == "h1"
    ]
    body_start = next((i for i in article_indices if is_dense[i]), article_indices[-1])
    start = min(
        max((i for i in headlines if i <= body_start), default=0), article_indices[0]
    )
    stop = min((i for i in headlines if i > article_indices[-1]), default=len(lines))
    other_blocks = (
        _find_descendants({block for block in blocks if block.tag == "article"}, blocks)
        - article_blocks
    )
    unrelated = {i for i, line in enumerate(lines) if line.block in other_blocks}
    unrelated.update(range(start), range(stop, len(lines)))

    article_line_counts = _totals(
        lines, (line.block in article_blocks for line in lines), blocks
    )
    subtree_roots = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        subtree_roots[block] = (
            block if article_line_counts[block.parent] else subtree_roots[block.parent]
        )

    wrapper = (
        _find_common_ancestor([start, *article_indices], lines, blocks)
        if start in headlines
        else article
    )
    wrapped_blocks = _find_descendants({wrapper} - {blocks[0]}, blocks)

    continuation = []
    for side in (
        range(start, article_indices[0]),
        range(article_indices[-1] + 1, stop),
    ):
        for _, group in groupby(side, lambda i: subtree_roots[lines[i].block]):
            indices = [i for i in group if usable[i] and i not in unrelated]
            containers = Counter(
                _find_container(lines[i].block) for i in indices if is_paragraph[i]
            )
            short_line_blocks = {lines[i].block for i in indices if not is_paragraph[i]}
            in_content = any(
                container.declared or container in wrapped_blocks
                for container in containers
            )
            if (
                len(containers) > 1
                and short_line_blocks.issuperset(containers)
                and indices[0] > article_indices[-1]
            ):
                unrelated.update(indices)
            elif (
                in_content
                or is_dense[indices].any()
                or len(containers) == 1 < containers.total()
            ):
                continuation += indices
    return continuation, unrelated


def _find_container(block: Element) -> Element:
    """Return a block's innermost container, skipping sections since they only subdivide a text."""
    while block.tag not in CONTAINERS or block.tag == "section":
        block = block.parent
    return block


def _find_common_ancestor(
    indices: Sequence[int], lines: Sequence[Line], blocks: Sequence[Element]
) -> Element:
    endpoint_counts = _totals(
        [lines[min(indices)], lines[max(indices)]], (1, 1), blocks
    )
    return next(block for block in reversed(blocks) if endpoint_counts[block] == 2)


def _expand_dense_region(
    lines: Sequence[Line], indices: list[int], is_dense: np.ndarray
) -> list[int]:
    """Extend the span of dense lines to adjacent lines in matching containers.

    Used when no element bounds the article.
    """

    def get_container_key(i: int) -> object:
        block = lines[i].block
        while block.tag not in CONTAINERS:
            block = block.parent
        return (block.parent, block.tag, block.classes) if block.classes else block

    first, last = np.flatnonzero(is_dense)[[0, -1]]
    before = takewhile(
        lambda i: get_container_key(i) == get_container_key(first),
        indices[indices.index(first) :: -1],
    )
    after = takewhile(
        lambda i: get_container_key(i) == get_container_key(last),
        indices[indices.index(last) :],
    )
    start, stop = min(before), max(after)
    return [i for i in indices if start <= i <= stop]


def _prepend_headline(
    lines: Sequence[Line],
    blocks: Sequence[Element],
    usable: Sequence[bool],
    selected: list[int],
) -> list[int]:
    """Prepend the nearest preceding headline and the lead text if the body has no headline.

    A headline that is separated from the body by a menu, or precedes a body with its own heading,
    is treated as the site name and skipped, unless both are in the same declared content region.
    """
    first = selected[0]
    headlines = [i for i in range(first) if usable[i] and lines[i].block.tag == "h1"]
    if not headlines or any(lines[i].block.tag == "h1" for i in selected):
        return selected
    lead = range(headlines[-1], first)
    has_menu = sum(lines[i].links for i in lead if not usable[i]) >= _MENU_LINKS
    is_separate = has_menu or lines[first].block.tag in HEADINGS
    if (
        is_separate
        and not _find_common_ancestor([lead[0], first], lines, blocks).declared
    ):
        return selected
    return [*(i for i in lead if usable[i]), *selected]
