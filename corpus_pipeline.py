"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``. The data directory must contain the ``documents``, ``labels``
and ``benchmark`` Parquet tables, and the output directory must not already exist.

Every stage passes extra columns through regardless of name, never truncates text, treats null text as empty, keeps or
drops duplicate rows together, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import jobs, lines, mixing, quality, versions
from riskloom.llm.corpus import read_corpus_table
from riskloom.runtime import cleanup_scratch, release, store
from riskloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards the high-quality examples.

    Documents with no words are dropped. Ties in the sampling key are broken by ascending id.
    """
    return quality.filter_resampled(docs, jobs.read_high_quality_ids(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that contain only duplicate lines.

    Documents are ordered by ascending id, nulls first. Blank lines and documents with no words are kept.
    """
    return lines.remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, matching before or after line deduplication.

    Documents with no words never match. Non-null ids take precedence over null ids.
    """
    return versions.deduplicate_across_versions(
        docs, read_corpus_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item before or after line deduplication.

    Documents and benchmark items with no words never match.
    """
    originals, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return versions.decontaminate_across_versions(docs, originals, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per ``epoch`` in which it is sampled for the training mix.

    Null is treated as a separate source, documents with no words are excluded, and ties are broken by ascending id.
    """
    return mixing.apply_mix(docs, jobs.plan_training_mix(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for a data directory, materializing each stage as Parquet in the shared directory.

    See :mod:`riskloom.llm` and each operator for the handling of nulls, empty text, duplicate rows and extra columns.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Parse command-line arguments, run the pipeline and write the training mix."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
