"""Detect exact, truncated or edited benchmark items in documents, using only Spark SQL.

1. Candidate generation: compute a SimHash for every document window and look it up in a Hamming index of the item
   windows, which returns all matches within the radius. Windows are sized to the shortest searched item. A window
   spanning a long item would fall outside any useful radius as soon as that item was truncated or edited.
2. Verification: rescan the candidate documents. A span matches if it contains enough of the item's shingles,
   weighted by inverse frequency among the items so that common phrasing contributes little.

Shorter items, such as "Yes", would cause false positives in ordinary prose, so they only match whole lines.

Case and punctuation are ignored. In scripts written without spaces, each character is treated as a word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.expressions import literal
from riskloom.llm.corpus import DOC_KEY, select_keyed_text
from riskloom.llm.joins import join_lookup, broadcast_if_small, exclude_documents
from riskloom.llm.simhash import (
    HammingConfig,
    compute_window_fingerprints,
    join_within_radius,
)
from riskloom.operators.frames import aggregate, union_all
from riskloom.runtime import create_local_df, store

# Longer items are split into overlapping passages of this length, so partial copies are also detected.
PASSAGE_WORDS = 64
SHINGLE_WORDS = 3
# Span length as a multiple of passage length, to allow for inserted words.
SPAN_LENGTH_FACTOR = 2
# Long documents are searched in overlapping sections.
SECTION_WORDS = 3072

# The Unicode blocks of Thai and Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = literal(
    f"(?:[a-z0-9]++|[{_LETTER}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[{_LETTER}]"
)
_MATCH_COLUMNS = "doc_key struct<doc_id: bigint, digest: bigint>, item_id long, first_word int, similarity double"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Hamming search settings for candidate generation and the similarity threshold for verification."""

    hamming: HammingConfig = HammingConfig()
    min_similarity: float = 0.5
    # Items with fewer words only match whole lines.
    min_item_words: int = 5

    @property
    def window_words(self) -> int:
        """SimHash window size in words.

        Word substitutions that preserve half of an item's shingles leave five consecutive words intact. Below that
        threshold, only three are guaranteed.
        """
        return max(
            min(5, self.min_item_words) if self.min_similarity >= 0.5 else 0,
            SHINGLE_WORDS,
        )


def _tokenise(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {_WORD}, 0)"


def _shingles(words: str) -> str:
    starts = f"sequence(1, greatest(size({words}) - {SHINGLE_WORDS - 1}, 1))"
    return f"array_distinct(transform({starts}, at -> array_join(slice({words}, at, {SHINGLE_WORDS}), ' ')))"


def _build_passages(items: DataFrame) -> DataFrame:
    """Split items into passages, each with its ``words`` and inverse-frequency-weighted ``shingles``."""
    last_start = f"greatest(size(words) - {PASSAGE_WORDS}, 0)"
    stride = PASSAGE_WORDS // 2
    passages = store(
        items.selectExpr(
            "*", f"explode(sequence(0, {last_start} + {stride - 1}, {stride})) AS start"
        )
        .selectExpr(
            "item_id",
            f"slice(words, least(start, {last_start}) + 1, {PASSAGE_WORDS}) AS words",
        )
        .distinct()
        .selectExpr("xxhash64(item_id, words) AS passage", "*")
    )
    occurrences = passages.selectExpr(
        "passage", f"explode({_shingles('words')}) AS shingle"
    )
    shingle_weights = aggregate(occurrences, ["shingle"], {"weight": "1 / count(*)"})
    weighted = join_lookup(occurrences, shingle_weights, "shingle")
    shingles = aggregate(
        weighted,
        ["passage"],
        {"shingles": "sort_array(collect_list(struct(shingle, weight)))"},
    )
    return store(passages.join(shingles, "passage"))


def _find_candidates(
    texts: DataFrame, passages: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return, per ``doc_key``, the ``passages`` with a window within the Hamming radius of a document window."""
    passage_windows = compute_window_fingerprints(
        passages.select("passage", "words"), config.window_words
    )
    doc_windows = compute_window_fingerprints(
        texts.selectExpr("doc_key", f"{_tokenise('text')} AS words"),
        config.window_words,
    )
    passage_windows = passage_windows.select("passage", "fingerprint").distinct()
    matches = join_within_radius(
        doc_windows.select("doc_key", "fingerprint"), passage_windows, config.hamming
    )
    return aggregate(
        matches.select("doc_key", "passage").distinct(),
        ["doc_key"],
        {"passages": "collect_list(passage)"},
    )


def _split_candidate_sections(
    texts: DataFrame, passages: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per document ``section`` and candidate ``passage``, with the section's item shingle ``hits``."""
    padded_length = SECTION_WORDS + SPAN_LENGTH_FACTOR * PASSAGE_WORDS
    shingle_expr = f"concat_ws(' ', {', '.join(f'get(words, at + {offset})' for offset in range(SHINGLE_WORDS))})"
    shingles = (
        texts.join(candidates, "doc_key", "left_semi")
        .selectExpr("doc_key", f"{_tokenise('text')} AS words")
        .selectExpr(
            "*", f"explode(sequence(0, size(words), {SECTION_WORDS})) AS section"
        )
        .selectExpr(
            "doc_key", "section", f"slice(words, section + 1, {padded_length}) AS words"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0))) AS at",
        )
        .selectExpr("doc_key", "section", "at", f"{shingle_expr} AS shingle")
    )
    hits = join_lookup(
        shingles,
        passages.selectExpr("explode(shingles.shingle) AS shingle").distinct(),
        "shingle",
    )
    sections = aggregate(
        hits,
        ["doc_key", "section"],
        {"hits": "sort_array(collect_set(struct(at, shingle)))"},
    )
    return sections.join(candidates, "doc_key").selectExpr(
        *sections.columns, "explode(passages) AS passage"
    )


def _find_span_matches(
    texts: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    passages = _build_passages(items)
    min_similarity = config.min_similarity
    sections = _split_candidate_sections(
        texts, passages, broadcast_if_small(_find_candidates(texts, passages, config))
    )
    total_expr = (
        "aggregate(shingles, 0D, (so_far, entry) -> so_far + entry.weight) AS total"
    )
    weights_expr = "map_from_entries(shingles) AS weights"
    passage_weights = passages.selectExpr(
        "passage", "item_id", total_expr, weights_expr, "size(words) AS n_words"
    )

    def weighted_containment(hits: str) -> str:
        matched_shingles = f"sort_array(array_distinct({hits}.shingle))"
        return f"round(aggregate({matched_shingles}, 0D, (so_far, shingle) -> so_far + weights[shingle]) / total, 9)"

    span_length = f"{SPAN_LENGTH_FACTOR} * n_words"
    span_hits = f"filter(slice(own, place + 1, {span_length}), hit -> hit.at + {SHINGLE_WORDS} <= start + {span_length})"
    return (
        join_lookup(sections, passage_weights, "passage")
        .selectExpr("*", "filter(hits, hit -> weights[hit.shingle] IS NOT NULL) AS own")
        .filter(f"{weighted_containment('own')} >= {literal(min_similarity)}")
        .selectExpr("*", "posexplode(own.at) AS (place, start)")
        .filter(f"start < {SECTION_WORDS}")
        .selectExpr(
            "doc_key",
            "item_id",
            "section + start AS first_word",
            f"{weighted_containment(span_hits)} AS similarity",
        )
        .filter(f"similarity >= {literal(min_similarity)}")
    )


def _find_line_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    lines = texts.selectExpr("doc_key", r"explode(split(text, '\n')) AS line")
    lines = lines.selectExpr("doc_key", f"xxhash64({_tokenise('line')}) AS wording")
    matches = join_lookup(
        lines,
        items.selectExpr("item_id", "xxhash64(words) AS wording").distinct(),
        "wording",
    )
    return matches.selectExpr("doc_key", "item_id", "1D AS similarity").distinct()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find occurrences of benchmark items (``item_id``, ``text``) in documents.

    Returns ``doc_key``, ``item_id``, ``first_word`` (the span's zero-based word offset) and ``similarity`` (the
    weighted fraction of the item's shingles in the span). Spans may overlap. A short item matching a whole line has
    similarity 1 and a null ``first_word``. Items without words never match, duplicate items count once, and items
    without an id match with a null id. The number of corpus scans is independent of the benchmark size.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{_tokenise('text')} AS words"
    )
    texts = select_keyed_text(docs)
    is_long = f"size(words) >= {max(config.min_item_words, SHINGLE_WORDS)}"
    match_dfs = [create_local_df(docs.sparkSession, [], _MATCH_COLUMNS)]
    if not (long_items := items.filter(is_long)).isEmpty():
        match_dfs.append(_find_span_matches(texts, long_items, config))
    if not (
        short_items := items.filter(f"size(words) > 0 AND NOT {is_long}")
    ).isEmpty():
        match_dfs.append(_find_line_matches(texts, short_items))
    return store(union_all(match_dfs))


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Score each input row for benchmark contamination.

    Returns ``doc_key``, ``contaminated``, the matched item count ``n_items``, and the ``similarity`` (0 if nothing
    matches) and ``item_id`` of the best match. Ties are broken by the smallest item id.
    """
    aggregations = {
        "n_items": "count(DISTINCT struct(item_id))",
        "similarity": "max(similarity)",
        "item_id": "min(struct(-similarity, item_id)).item_id",
    }
    doc_scores = broadcast_if_small(
        aggregate(
            find_benchmark_matches(docs, benchmark, config), ["doc_key"], aggregations
        )
    )
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc_key")
        .join(doc_scores, "doc_key", "left")
        .selectExpr(
            "doc_key",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(similarity, 0) AS similarity",
            "item_id",
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that match any benchmark item."""
    return exclude_documents(
        docs,
        find_benchmark_matches(docs, benchmark, config).select("doc_key").distinct(),
    )
