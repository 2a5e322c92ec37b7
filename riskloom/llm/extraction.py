"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each page block is a graph node whose source or sink capacity is its log-odds of being content. The log-odds combine
a classifier over the block's text and enclosing tags and names with whether the block is in the page's main region.
Smoothness edges connect each block to its neighbours in reading order and to siblings with the same names, with
higher weights for blocks that are closer in the DOM tree. As a result, an isolated link or ambiguously named section
inside an article is kept, while a sentence inside a menu is dropped.

The classifier needs no manual labels: it is trained on pages whose markup identifies the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.expressions import literal
from riskloom.llm.chunks import map_chunks
from riskloom.llm.corpus import repartition_if_small
from riskloom.llm.logistic import fit_logistic
from riskloom.llm.min_cut import label_by_min_cut
from riskloom.llm.page_blocks import Block, Element, parse_page_blocks
from riskloom.llm.page_names import (
    ARTICLE_WORDS,
    HEADER_WORDS,
    BoilerplateLevel,
    tokenise_names,
    classify_boilerplate,
)
from riskloom.operators.frames import aggregate

TRAINING_PAGES = 2000
# Prior weights for the intercept, text length, link density and sentence ending, followed by one weight per
# BoilerplateSignals field.
PRIOR_WEIGHTS = (-1.5, 0.5, -5.0, 1.0, -12.0, -10.0, -3.5, -7.25, -10.0)
# Log-odds added to a block in an explicitly marked article region, in an inferred region, or outside the region.
MARKED, LIKELY, OUTSIDE = 4.0, 3.0, -5.0
# Cap the text score so it is never decisive on its own: long comments and notices resemble articles.
MAX_TEXT_LOG_ODDS = 3.0
SMOOTHNESS = 3.0

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Lines that commonly start a comment section.
_COMMENTS = r"(?:comments?|responses?|replies|kommentare?|commentaires?|comentarios?)"
_COMMENT_SECTION_START = re.compile(
    rf"\d+ {_COMMENTS}|{_COMMENTS} ?\(\d+\)|(?:leave|add|post) a (?:comment|reply)|(?P<bare>(?:reader )?comments)",
    re.I,
)


class BoilerplateSignals(NamedTuple):
    """Structural signals that a block is boilerplate. The first four are inherited from its enclosing elements."""

    furniture_tag: bool = False
    named: bool = False
    hinted: bool = False
    article_header: bool = False
    among_comments: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the block is clearly boilerplate: usable as a training label and excluded from region detection."""
        return self.furniture_tag or self.named or self.among_comments


def _get_element_names(element: Element) -> str:
    return (
        ""
        if element.tag in ("html", "body") or element.tag in _HEADINGS
        else element.names
    )


def _get_element_name_tokens(element: Element) -> frozenset[str]:
    return (
        tokenise_names(names) if (names := _get_element_names(element)) else frozenset()
    )


def _compute_element_signals(
    blocks: list[Block], elements: list[Element]
) -> tuple[dict[Element, BoilerplateSignals], set[Element]]:
    """Return each element's boilerplate signals and the set of elements within an article tag.

    Elements that wrap the article are not treated as boilerplate, regardless of their names.
    """
    char_counts = Counter()
    contains_h1 = {element for element in elements if element.tag == "h1"}
    article_wrappers = set()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element in contains_h1:
            contains_h1.add(element.parent)
        if (
            element in article_wrappers
            or element.tag == "main"
            or (element.tag == "article" and element in contains_h1)
        ):
            article_wrappers |= {element, element.parent}

    signals = {elements[0]: BoilerplateSignals()}
    in_article = set()
    in_article_tag = set()
    for element in elements[1:]:
        parent = element.parent
        tag = element.tag
        name_tokens = _get_element_name_tokens(element)
        wrapper_threshold = (
            0.25
            if element in article_wrappers
            else 0.5 if element in contains_h1 else 1
        )
        wraps_page = char_counts[element] > wrapper_threshold * char_counts[elements[0]]
        name_level = (
            classify_boilerplate(tag, element.names)
            if name_tokens and not wraps_page
            else BoilerplateLevel.NONE
        )
        has_boilerplate_tag = not wraps_page and (
            tag in _BOILERPLATE_TAGS or (tag == "article" and parent in in_article_tag)
        )
        is_header = tag == "header" or bool(name_tokens & HEADER_WORDS)
        parent_signals = signals[parent]
        signals[element] = BoilerplateSignals(
            parent_signals.furniture_tag
            or has_boilerplate_tag
            or (is_header and parent not in in_article),
            parent_signals.named or name_level == BoilerplateLevel.NAMED,
            parent_signals.hinted
            or (
                name_level == BoilerplateLevel.HINTED and tag not in ("article", "main")
            ),
            (parent_signals.article_header or is_header) and tag not in _HEADINGS,
        )
        if (
            parent in in_article
            or tag in ("article", "main")
            or name_tokens & ARTICLE_WORDS
        ):
            in_article.add(element)
        if parent in in_article_tag or tag == "article":
            in_article_tag.add(element)
    return signals, in_article_tag


def compute_block_signals(
    blocks: list[Block], elements: list[Element]
) -> list[BoilerplateSignals]:
    """Return the boilerplate signals for each block.

    A comment section starts at a marker line after body text and ends at a heading of the same or a higher level.
    """
    element_signals, in_article_tag = _compute_element_signals(blocks, elements)
    block_signals = []
    seen_body_text = False
    comment_heading_tag = ""
    for block in blocks:
        signals = element_signals[block.element]
        tag = block.element.box.tag
        if tag in _HEADINGS and tag <= comment_heading_tag:
            comment_heading_tag = ""
        is_plain_text = not any(signals) and block.link_share < 0.5
        if (
            seen_body_text
            and is_plain_text
            and (marker := _COMMENT_SECTION_START.fullmatch(block.text.rstrip(":")))
        ):
            # An article may have its own section titled "Comments".
            if not (marker["bare"] and block.element in in_article_tag):
                comment_heading_tag = tag if tag in _HEADINGS else "h2"
        seen_body_text = tag != "h1" and (
            seen_body_text or (is_plain_text and _ends_sentence(block))
        )
        block_signals.append(
            signals._replace(among_comments=True) if comment_heading_tag else signals
        )
    return block_signals


def _find_article_elements(
    blocks: list[Block], elements: list[Element]
) -> tuple[set[Element], bool]:
    """Return the elements of the region with the most body text, and whether it is marked up as the article."""
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        parent_article = enclosing_article[element.parent]
        has_article_hint = element.tag == "main" or (
            element.tag != "p" and _get_element_name_tokens(element) & ARTICLE_WORDS
        )
        starts_article = element.tag == "article" or (
            has_article_hint
            and (parent_article is None or parent_article.tag != "article")
        )
        enclosing_article[element] = element if starts_article else parent_article

    # Attribute text to its paragraph's parent, unless it sits directly in a container alongside other blocks.
    text_scores, title_containers = defaultdict(float), set()
    block_counts = Counter(
        element
        for block in blocks
        for element in (block.element.box, block.element.box.parent)
    )
    for block in blocks:
        box = block.element.box
        container = (
            box
            if block_counts[box] > 1 or box.tag in ("article", "main", "body", "td", "")
            else box.parent
        )
        for element, weight in ((container, 1.0), (container.parent, 0.5)):
            text_scores[element or container] += (
                weight * len(block.text) * (1 - block.link_share)
            )
        if box.tag == "h1" and block.link_share < 0.5:
            title_containers |= {container, enclosing_article[container] or container}

    def score_candidate(element: Element) -> float:
        article = enclosing_article[element]
        has_title = element in title_containers or article in title_containers
        return (
            text_scores[element]
            * (4 if has_title else 1)
            * (1 if not article else 4 if article.tag == "article" else 2)
        )

    best_candidate = max(text_scores, key=score_candidate)
    root = enclosing_article[best_candidate] or best_candidate
    article_elements = {root}
    for element in elements[1:]:
        is_matching_sibling = element.parent is root.parent and (
            element.tag,
            element.names,
        ) == (root.tag, root.names)
        if element.parent in article_elements or (
            is_matching_sibling
            and root not in title_containers
            and (root.names or root.tag == "section")
        ):
            article_elements.add(element)
    return article_elements, root.tag in ("article", "main")


def compute_region_log_odds(
    blocks: list[Block],
    elements: list[Element],
    block_signals: list[BoilerplateSignals],
) -> list[float]:
    """Return each block's content log-odds based on whether it is inside the page's main region."""
    candidate_blocks = [
        block
        for block, signals in zip(blocks, block_signals, strict=True)
        if not signals.is_furniture
    ]
    if not candidate_blocks:
        return [OUTSIDE] * len(blocks)
    article_elements, is_marked = _find_article_elements(candidate_blocks, elements)
    titles = [
        block.element
        for block in candidate_blocks
        if block.element.box.tag == "h1" and block.link_share < 0.5
    ]
    if titles and article_elements.isdisjoint(titles):
        article_elements.add(titles[-1])
    article_log_odds = MARKED if is_marked else LIKELY
    return [
        article_log_odds if block.element in article_elements else OUTSIDE
        for block in blocks
    ]


def _ends_sentence(block: Block) -> bool:
    return block.text.endswith((".", "!", "?", "。", "…"))


def extract_text_features(block: Block) -> tuple[float, ...]:
    """Return the classifier's text features, bucketed so there are fewer than 200 distinct feature vectors."""
    length_bucket = min((len(block.text) // 6).bit_length(), 7)
    return (
        1.0,
        float(length_bucket),
        round(block.link_share, 1),
        float(_ends_sentence(block)),
    )


def _tree_distance(left: Element, right: Element, max_distance: int = 12) -> int:
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_index_by_key: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        box = block.element.box
        if i:
            yield i - 1, i, SMOOTHNESS / max(
                _tree_distance(blocks[i - 1].element.box, box), 2
            )
        sibling_key = box.parent, box.tag, box.names
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], i, SMOOTHNESS / 6
        last_index_by_key[sibling_key] = i


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks in document order, one per line."""
    blocks, elements = parse_page_blocks(html)
    block_signals = compute_block_signals(blocks, elements)
    signal_weights = weights[-len(BoilerplateSignals._fields) :]
    log_odds = [
        region_score
        + min(sum(map(mul, weights, extract_text_features(block))), MAX_TEXT_LOG_ODDS)
        + sum(map(mul, signal_weights, signals))
        for block, signals, region_score in zip(
            blocks,
            block_signals,
            compute_region_log_odds(blocks, elements, block_signals),
            strict=True,
        )
    ]
    edges = (
        (src, dst, round(100 * weight))
        for src, dst, weight in _build_smoothness_edges(blocks)
    )
    labels = label_by_min_cut([round(100 * score) for score in log_odds], edges)
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def fit_block_classifier(
    pages: DataFrame, training_pages: int = TRAINING_PAGES
) -> list[float]:
    """Fit the weights for :func:`extract_text_features` and :class:`BoilerplateSignals`.

    Trains on a hash-based sample of about ``training_pages`` pages.
    """

    def build_training_examples(chunk: pa.RecordBatch) -> tuple:
        features, labels, sample_weights = [], [], []
        for html in chunk.column("text").to_pylist():
            blocks, elements = parse_page_blocks(html)
            block_signals = compute_block_signals(blocks, elements)
            if MARKED in (
                region_scores := compute_region_log_odds(
                    blocks, elements, block_signals
                )
            ):
                # Skip link-heavy and weakly flagged blocks inside an article, since their labels are ambiguous.
                examples = [
                    (block, signals, is_content)
                    for block, signals, region_score in zip(
                        blocks, block_signals, region_scores, strict=True
                    )
                    if not (
                        is_content := region_score == MARKED
                        and not signals.is_furniture
                    )
                    or (block.link_share < 0.5 and not any(signals))
                ]
                features += (
                    (*extract_text_features(block), *map(float, signals))
                    for block, signals, _ in examples
                )
                labels += (is_content for _, _, is_content in examples)
                sample_weights += (1 / len(examples) for _ in examples)
        return features, labels, sample_weights

    fraction = training_pages / max(pages.count(), 1)
    sample = pages.filter(
        f"pmod(xxhash64(page_id, html), {2**40}L) < {literal(fraction * 2.0**40)}"
    )
    schema = "x array<double>, is_content boolean, share double"
    training_df = map_chunks(
        repartition_if_small(sample.selectExpr("coalesce(html, '') AS text")),
        build_training_examples,
        schema,
    )
    aggregations = {
        "content": "round(sum(share * int(is_content)), 6)",
        "blocks": "round(sum(share), 6)",
    }
    grouped_rows = sorted(aggregate(training_df, ["x"], aggregations).collect())
    matrix = np.array(
        [[*row.x, row.content, row.blocks] for row in grouped_rows]
    ).reshape(-1, len(PRIOR_WEIGHTS) + 2)
    # Each page has a total weight of 1. Pages from one site are highly correlated, so cap the overall weight at 100.
    counts = matrix[:, -2:] * min(100 / max(matrix[:, -1].sum(), 1), 1)
    # Fit the text weights separately first, since they must also work on pages with no boilerplate signals.
    split_indices = [-len(BoilerplateSignals._fields)]
    (text_features, signal_features), priors = np.split(
        matrix[:, :-2], split_indices, axis=1
    ), np.split(np.array(PRIOR_WEIGHTS), split_indices)
    text_weights = fit_logistic(text_features, *counts.T, priors[0], 1.0)
    return [
        *text_weights.tolist(),
        *fit_logistic(
            signal_features, *counts.T, priors[1], 1.0, text_features @ text_weights
        ).tolist(),
    ]


def extract_main_text(
    pages: DataFrame, training_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    The text is empty for null, empty and boilerplate-only pages. Null ids, null urls and duplicate rows pass
    through, and other columns are ignored. Only the classifier's counts are shuffled.
    """
    weights = fit_block_classifier(pages, training_pages)

    def extract_chunk(chunk: pa.RecordBatch) -> tuple:
        texts = [
            extract_page_text(html, weights)
            for html in chunk.column("text").to_pylist()
        ]
        return chunk.column("page_id"), chunk.column("url"), texts

    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "coalesce(html, '') AS text"
    )
    return map_chunks(
        repartition_if_small(html_df),
        extract_chunk,
        "page_id long, url string, text string",
    )
