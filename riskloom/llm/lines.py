"""Line-level deduplication by exact match and edit distance. Spark SQL only.

Near-duplicates are found with a segment-partition join (Li et al., 2011). If a line is split into ``max_edits + 1``
segments, at least one appears intact in any line within ``max_edits`` edits. Each line is therefore indexed by its
length and segments, and probes for lines of equal or slightly smaller length with the few substrings that could match.

Templated lines share segments without being near-duplicates, which skews their buckets. Removing the aligned segment
from two near-duplicates keeps them near-duplicates, so an oversized bucket is partitioned again on the remaining text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskloom.functions.expressions import array, literal
from riskloom.llm.corpus import DOC_KEY, WORD, select_keyed_text
from riskloom.llm.edit_distance import banded_levenshtein, common_prefix_length
from riskloom.llm.joins import join_lookup, broadcast_if_small, with_partner
from riskloom.operators.frames import aggregate, with_columns, union_all
from riskloom.runtime import store

MAX_EDITS = 2
# Shorter lines must match exactly, since two edits could turn them into an unrelated line.
MIN_CHARS = 20
TILE_ROWS = 500
# A bucket is partitioned again if its unmatched lines fill more than this many tiles.
MAX_BUCKET_TILES = 2

_TRIM_CHARS = " \t\r\x0b\x0c"
# Trimming scans the whole line, so skip it when there is nothing to trim.
_IS_PADDED = " OR ".join(
    f"{side}with(line, {literal(char)})"
    for side in ("starts", "ends")
    for char in _TRIM_CHARS
)
_TRIMMED = f"IF({_IS_PADDED}, btrim(line, {literal(_TRIM_CHARS)}), line) AS line"


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per trimmed ``line``, with its position ``place`` as the sort key."""
    exploded = texts.selectExpr(
        "doc_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return exploded.selectExpr("struct(doc_key, line_no) AS place", _TRIMMED)


def _build_probes(max_edits: int) -> list[tuple[str, int, str, str]]:
    """Return each probe's target length, segment index, substring start and substring size for a text of ``n_chars``.

    The text's own segments come first. In some alignment, an intact segment has no more edits than segments on either
    side of it, which bounds its shift relative to both ends.
    """
    n_segments = max_edits + 1

    def build_probe(
        length_diff: int, segment: int, shift: int
    ) -> tuple[str, int, str, str]:
        length = f"(n_chars - {length_diff})"
        start, stop = (
            f"int({length} * {boundary}L DIV {n_segments})"
            for boundary in (segment, segment + 1)
        )
        return length, segment, f"{start} + {shift + 1}", f"{stop} - {start}"

    shifted_probes = [
        (length_diff, segment, shift)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, shift) != (0, 0)
    ]
    return [
        build_probe(*probe)
        for probe in [
            *((0, segment, 0) for segment in range(n_segments)),
            *shifted_probes,
        ]
    ]


def _buckets(text_column: str, max_edits: int) -> str:
    """Build a SQL array expression with the bucket key of each probe for a text of length ``n_chars``."""
    return array(
        f"xxhash64({length}, {segment}, substr({text_column}, {start}, {size}))"
        for length, segment, start, size in _build_probes(max_edits)
    )


def _remove_probe_substring(text_column: str, max_edits: int) -> str:
    """Build a SQL expression that removes the ``probe`` substring from a text of length ``n_chars``."""
    removal_exprs = (
        f"overlay({text_column}, '', {start}, {size})"
        for _, _, start, size in _build_probes(max_edits)
    )
    return f"elt(probe + 1, {', '.join(removal_exprs)})"


def _filter_colliding_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that contain a segment and at least one other entry."""
    colliding = (
        aggregate(entries, ["bucket"], {"met": "count(*) > 1 AND max(is_segment)"})
        .filter("met")
        .select("bucket")
    )
    return join_lookup(entries, colliding, "bucket")


def _build_bucket_members(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return one row per ``line`` and colliding ``bucket``, with the ``probe`` that produced the bucket key."""
    entries = distinct_lines.selectExpr(
        "place", "posexplode(buckets) AS (probe, bucket)"
    )
    entries = store(
        _filter_colliding_buckets(
            entries.selectExpr("*", f"probe <= {max_edits} AS is_segment")
        )
    )

    # Re-read only the lines with a collision. One edit flips at most four bits of the bigram parity signature.
    line_numbers = aggregate(
        entries.select("place.*"), ["doc_key"], {"wanted": "collect_set(line_no)"}
    )
    selected_lines = r"transform(array(split(text, '\n')), lines -> transform(wanted, at -> struct(at, lines[at])))[0]"
    flip_bit = "(odd, at) -> odd ^ shiftleft(1L, hash(substr(wide, at, 8)))"
    bigram_xor = f"aggregate(sequence(1, length(wide), 4), 0L, {flip_bit})"
    parity = f"transform(array(encode(line, 'UTF-32')), wide -> {bigram_xor})[0]"
    lines = (
        texts.join(broadcast_if_small(line_numbers), "doc_key")
        .selectExpr("doc_key", f"inline({selected_lines}) AS (line_no, line)")
        .selectExpr("struct(doc_key, line_no) AS place", _TRIMMED)
        .selectExpr("*", f"{parity} AS parity")
    )
    return store(entries.join(lines, "place"))


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets on each line's ``rest`` after removing the segment, prefix and suffix common to its bucket."""
    remainders = with_columns(
        members, {"rest": _remove_probe_substring("rest", max_edits)}
    ).drop("probe")
    # The common prefix of a bucket's lexicographic min and max is shared by every text in the bucket.
    bounds = {"first": "min(rest)", "last": "max(rest)", "fewest": "min(length(rest))"}
    bounds |= {
        "first_reversed": "min(reverse(rest))",
        "last_reversed": "max(reverse(rest))",
    }
    affix_lengths = aggregate(remainders, ["bucket"], bounds).selectExpr(
        "bucket",
        "fewest",
        f"{common_prefix_length('first', 'last')} AS head",
        f"{common_prefix_length('first_reversed', 'last_reversed')} AS tail",
    )
    strip_expr = "substr(rest, head + 1, length(rest) - least(head + tail, fewest))"
    stripped = with_columns(
        with_columns(
            join_lookup(remainders, affix_lengths, "bucket"), {"rest": strip_expr}
        ),
        {"n_chars": "length(rest)"},
    )
    stripped = store(stripped.select(*remainders.columns).distinct())
    entries = stripped.selectExpr(
        "*", f"posexplode({_buckets('rest', max_edits)}) AS (probe, part)"
    )
    sub_bucket_columns = {
        "bucket": "xxhash64(bucket, part)",
        "is_segment": f"is_segment AND probe <= {max_edits}",
    }
    return store(
        _filter_colliding_buckets(
            with_columns(entries, sub_bucket_columns).drop("part")
        )
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int, tile_rows: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is within ``max_edits`` edits of an earlier one."""
    is_candidate = (
        "other_place < place AND (is_segment OR other_is_segment) "
        f"AND bit_count(parity ^ other_parity) <= {4 * max_edits}"
    )
    is_match = f"IF({is_candidate}, {banded_levenshtein('line', 'other_line', max_edits)}, NULL) <= {max_edits}"
    matches: list[DataFrame] = []

    def append_matches(later: DataFrame, earlier: DataFrame) -> None:
        sides = (
            side.select("bucket", "place", "is_segment", "line", "parity")
            for side in (later, earlier)
        )
        matches.append(store(with_partner(*sides, "place", is_match, tile_rows)))

    members = _build_bucket_members(texts, distinct_lines, max_edits).selectExpr(
        "*", "line AS rest", "length(line) AS n_chars"
    )
    # Each pass shortens the remainders. Buckets with one too short to segment again fall back to the tiled join.
    is_oversized = f"count(*) > {MAX_BUCKET_TILES * tile_rows} AND min(n_chars) > {2 * max_edits + 1}"
    while True:
        # Matching against a bucket's first line takes linear time. Only unmatched lines are compared with the rest.
        first_lines = aggregate(
            members, ["bucket"], {"place": "min(place)", "is_first": "count(*) > 0"}
        )
        flagged = members.join(
            broadcast_if_small(first_lines), ["bucket", "place"], "left"
        )
        later_lines = flagged.filter("is_first IS NULL").drop("is_first")
        append_matches(later_lines, flagged.filter("is_first"))
        unmatched = later_lines.join(
            broadcast_if_small(union_all(matches)), "place", "left_anti"
        )

        oversized = store(
            aggregate(unmatched, ["bucket"], {"is_crowded": is_oversized}).filter(
                "is_crowded"
            )
        )
        if oversized.isEmpty():
            append_matches(unmatched, later_lines)
            return union_all(matches)
        unmatched, later_lines = (
            join_lookup(side, oversized, "bucket", "left")
            for side in (unmatched, later_lines)
        )
        append_matches(
            unmatched.filter("is_crowded IS NULL"),
            later_lines.filter("is_crowded IS NULL"),
        )
        members = _split_buckets(
            later_lines.filter("is_crowded").drop("is_crowded"), max_edits
        )


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_key``, 0-based ``line_no`` and an ``exact`` flag for each line that duplicates an earlier one.

    Lines are split on line feeds and trimmed before comparison. Blank lines are never duplicates. A near-duplicate
    match requires at least ``min_chars`` characters in both lines. Lines are compared against the original input,
    ordered by ``doc_key`` and position, so a null id sorts first. Identical input rows do not match each other.
    """
    texts = select_keyed_text(docs)
    indexed = (
        _explode_lines(texts)
        .selectExpr("*", "length(line) AS n_chars")
        .selectExpr(
            "place",
            "IF(n_chars > 0, struct(xxhash64(line) AS high, hash(line) AS low), NULL) AS content",
            f"IF(n_chars >= {max(min_chars, max_edits + 1)}, {_buckets('line', max_edits)}, NULL) AS buckets",
        )
    )
    lines = store(indexed).filter("content IS NOT NULL")
    duplicate_groups = aggregate(
        lines, ["content"], {"first": "min(place)", "copies": "count(*)"}
    ).filter("copies > 1")
    joined = join_lookup(lines, duplicate_groups.drop("copies"), "content", "left")
    exact_duplicates = joined.filter("place > first").selectExpr(
        "place.*", "true AS exact"
    )
    near_duplicates = _find_near_duplicate_lines(
        texts, joined.filter("first IS NULL OR place = first"), max_edits, tile_rows
    )
    return exact_duplicates.union(
        near_duplicates.selectExpr("place.*", "false")
    ).distinct()


def _apply_line_removals(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    removals = {
        "gone": "sort_array(collect_list(line_no))",
        "n_exact": "count_if(exact)",
    }
    removals = broadcast_if_small(aggregate(duplicates, ["doc_key"], removals))
    # Rebuild the text from the slices between consecutive removed lines.
    slice_between = "(before, after) -> slice(lines, before + 2, after - before - 1)"
    slices = f"zip_with(array_prepend(gone, -1), array_append(gone, size(lines)), {slice_between})"
    cleaned_text = rf"transform(array(split(doc.text, '\n')), lines -> array_join(flatten({slices}), '\n'))[0]"
    return (
        docs.selectExpr("struct(*) AS doc", f"{DOC_KEY} AS doc_key").join(
            removals, "doc_key", "left"
        )
        # Exploding a single-element array stops a downstream filter from evaluating the text expression again.
        .selectExpr(
            "*", f"explode(array(IF(gone IS NULL, doc.text, {cleaned_text}))) AS text"
        )
    )


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_key``, deduplicated ``text``, and counts of exact and near-duplicate lines removed.

    See :func:`find_duplicate_lines` for the matching rules. Null texts and texts without duplicates are unchanged.
    """
    return _apply_line_removals(
        docs, find_duplicate_lines(docs, max_edits, min_chars, tile_rows)
    ).selectExpr(
        "doc_key",
        "text",
        "coalesce(n_exact, 0) AS n_exact_lines",
        "coalesce(array_size(gone) - n_exact, 0) AS n_near_lines",
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines, drop documents that lose all their words, and update ``n_chars`` if present."""
    deduplicated = _apply_line_removals(
        docs, find_duplicate_lines(docs, max_edits, min_chars)
    ).filter(f"gone IS NULL OR text RLIKE {WORD}")
    columns = {name: col("doc")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("gone").isNull(), columns["n_chars"]).otherwise(
            length
        )
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )
