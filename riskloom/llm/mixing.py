"""Source mixing to target weights, using Efraimidis-Spirakis sampling within each source. Spark SQL only.

Each source gets a word budget, which is allocated to full epochs first. The remainder is filled with documents ordered
by an exponential key divided by their quality, which gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.expressions import finite_or_null, literal, quote_identifier
from riskloom.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    WORD,
    exponential_draw,
    select_keyed_text,
)
from riskloom.llm.joins import join_lookup, broadcast_if_small
from riskloom.llm.ordering import with_running_totals
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

# Floor for missing or low quality scores, so that those documents can still be sampled.
MIN_QUALITY = 0.05

_PROSE_WORD = literal(
    rf"(?<![^{WHITE_SPACE}])\p{{L}}[\p{{Ll}}\p{{Lo}}\p{{M}}]*+[.,;:?!]?(?![^{WHITE_SPACE}])"
)


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = aggregate(
            weights.selectExpr("struct(source) AS pool", "weight"),
            ["pool"],
            {"weight": "max(weight)"},
        )
        weight_expr = "double(weight)"
        sources = sources.join(source_weights, "pool", "left")
    else:
        with_null_flag = sources.selectExpr("*", "pool.source IS NULL AS unnamed")
        sources = with_running_totals(
            with_null_flag, [], ["unnamed", "pool"], {"rank": "1"}
        )
        weight_expr = f"{literal([float(weight) for weight in weights])}[int((rank - 1) % {len(weights)})]"
    return sources.selectExpr(
        "pool", "source_size", f"greatest({finite_or_null(weight_expr)}, 0D) AS weight"
    )


def compute_source_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source_size`` and ``weight``, using water-filling.

    Allocating the budget by weight, capping sources and redistributing the excess converges to one level of words
    per unit weight for all uncapped sources. Sources reach their caps in order of size per unit weight, and the level
    is the maximum that any prefix of capped sources leaves for the rest.
    """
    cap = f"{literal(float(max_epochs))} * source_size"
    budget = (
        total_epochs * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    )
    active_sources = sources.filter("weight > 0").selectExpr(
        "source_size", "weight", "source_size / weight AS depth"
    )
    total_weight = active_sources.selectExpr("coalesce(sum(weight), 0D)").first()[0]
    running_totals = with_running_totals(
        active_sources, [], ["depth", "weight"], {"caps": cap, "weights": "weight"}
    )
    level_expr = f"try_divide({literal(float(budget))} - (caps - {cap}), {literal(total_weight)} - (weights - weight))"
    level = running_totals.selectExpr(f"coalesce(max({level_expr}), 0D)").first()[0]
    return sources.selectExpr("*", f"least({cap}, {literal(level)} * weight) AS target")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    quality_column: str | None = None,
    seed: int = 1,
) -> DataFrame:
    """Compute how many copies of each document the mix includes. ``docs`` must have a ``source`` column.

    ``weights`` is either a table of ``source`` and ``weight``, where missing sources get zero weight, or a sequence
    cycled over the sources in code point order. Null is treated as its own source and sorts last. The total budget is
    ``total_epochs`` times the corpus word count, and each source is capped at ``max_epochs`` times its own. Document
    quality defaults to the fraction of words that look like prose.

    Returns one row per document: ``doc_key``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the
    sampled word count ``taken``. Documents are never split, so each source is within half a document of its target.
    Documents without words are never sampled. Duplicate rows each count towards the document's size and are each
    included ``copies`` times. Ties on the sampling key are broken by ``doc_key``.
    """
    input_quality = (
        f"double({quote_identifier(quality_column)})"
        if quality_column
        else "double(NULL)"
    )
    quality = (
        finite_or_null("given")
        if quality_column
        else f"try_divide(regexp_count(text, {_PROSE_WORD}), size)"
    )
    rows = select_keyed_text(
        docs, "struct(string(source) AS source) AS pool", f"{input_quality} AS given"
    ).selectExpr(
        "doc_key",
        "pool",
        f"regexp_count(text, {WORD}) AS size",
        f"greatest({quality}, {MIN_QUALITY}D) AS quality",
    )
    doc_stats = aggregate(
        rows, ["doc_key", "pool"], {"size": "sum(size)", "quality": "max(quality)"}
    )
    doc_stats = store(
        doc_stats.selectExpr(
            "doc_key", "pool", "size", f"{exponential_draw(seed)} / quality AS turn"
        )
    )

    sources = store(aggregate(doc_stats, ["pool"], {"source_size": "sum(size)"}))
    targets = compute_source_targets(
        store(_with_source_weights(sources, weights)), total_epochs, max_epochs
    )
    running_totals = with_running_totals(
        doc_stats, ["pool"], ["turn", "doc_key"], {"reached": "size"}
    )
    full_epochs = "floor(try_divide(target, source_size))"
    in_partial_epoch = f"reached - size / 2 <= target - {full_epochs} * source_size"
    return join_lookup(running_totals, targets, "pool").selectExpr(
        "doc_key",
        "pool.source",
        "size",
        "source_size",
        "target",
        f"IF(size = 0, 0, int({full_epochs}) + int({in_partial_epoch})) AS copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as planned, numbering the copies in a 1-based ``epoch`` column that replaces any existing one."""
    copy_counts = broadcast_if_small(
        plan.filter("copies > 0").selectExpr(
            "struct(doc_key, source) AS planned", "copies"
        )
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS doc",
        f"struct({DOC_KEY} AS doc_key, string(source) AS source) AS planned",
    )
    doc_columns = (
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    )
    return keyed_docs.join(copy_counts, "planned").select(
        *doc_columns, expr("explode(sequence(1, copies)) AS epoch")
    )
