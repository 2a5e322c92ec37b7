"""Helpers for reading a corpus, building document keys and tokenising text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import literal
from riskloom.sources import files
from riskloom.sources.tables import table_path

DOC_KEY = (
    "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(coalesce(text, '')))"
)
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = literal(f"[^{WHITE_SPACE}]+")

# Spark's minimum file split size, which applies even when cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files. Larger inputs are returned unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 0 < len(paths) < parallelism:
        if (
            sum(files.size_in_bytes(spark, path) for path in paths)
            < parallelism * _MIN_SPLIT_BYTES
        ):
            return df.repartition(parallelism)
    return df


def select_keyed_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_key``, ``text`` (with nulls replaced by empty strings) and any extra expressions."""
    return repartition_if_small(
        docs.selectExpr(
            f"{DOC_KEY} AS doc_key", "coalesce(text, '') AS text", *extra_exprs
        )
    )


def normalised_words(text: str) -> str:
    """Return SQL that extracts lowercase alphanumeric tokens, for comparisons that ignore case and punctuation."""
    token_pattern = literal(r"[\p{L}\p{M}\p{N}]+")
    return f"regexp_extract_all(lower({text}), {token_pattern}, 0)"


def exponential_draw(seed: int) -> str:
    """Return SQL for a standard exponential variate.

    The value depends only on ``seed`` and ``doc_key``, so it is deterministic across retries and reruns.
    """
    return (
        f"-ln((shiftrightunsigned(xxhash64({seed}L, doc_key), 12) + 0.5D) / {2**52}L)"
    )
