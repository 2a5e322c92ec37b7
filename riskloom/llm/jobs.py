"""Jobs that run the operators with their production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import (
    decontamination,
    extraction,
    lines,
    mixing,
    near_duplicates,
    quality,
    quality_rules,
    substrings,
    surrogates,
    toxicity,
)
from riskloom.llm.corpus import WORD, read_corpus_table
from riskloom.llm.joins import broadcast_if_small

SECRET_CONFIG_KEY = "spark.riskloom.surrogateSecret"

# Sample size for importance resampling, as a percentage of the documents.
SAMPLE_PERCENT = 80

# Training mix: weights cycled over the sources, the total budget in corpus epochs, and the per-source epoch cap.
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_EPOCHS = 1.5
MAX_SOURCE_EPOCHS = 2.0

# Selects the 20% holdout set, whose toxicity labels are never used for training.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _replace_key_with_doc_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("doc_key.doc_id", "* EXCEPT (doc_key)")


def read_high_quality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix for ``docs`` with the production weights and epoch limits."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, TOTAL_EPOCHS, MAX_SOURCE_EPOCHS)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the high-quality examples and flag an 80% sample."""
    docs = _read_documents(spark, data_dir)
    return _replace_key_with_doc_id(
        quality.resample(
            docs,
            read_high_quality_ids(spark, data_dir),
            docs.count() * SAMPLE_PERCENT // 100,
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio against the high-quality examples, and quality filter result."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    reference_docs = docs.join(
        broadcast_if_small(read_high_quality_ids(spark, data_dir)),
        "doc_id",
        "left_semi",
    )
    return _replace_key_with_doc_id(quality_rules.apply_rules(docs, reference_docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item it matches best."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return _replace_key_with_doc_id(
        decontamination.score_contamination(_read_documents(spark, data_dir), benchmark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of words sampled."""
    plan = _replace_key_with_doc_id(plan_training_mix(_read_documents(spark, data_dir)))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, keyed by the session's ``SECRET_CONFIG_KEY`` value if set."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    replaced = surrogates.replace_personal_data(
        _read_documents(spark, data_dir), secret.encode() if secret else None
    )
    return _replace_key_with_doc_id(replaced).selectExpr(
        "*", "size(kinds) AS n_replaced", "size(kinds) > 0 AS has_pii"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (five-word shingles, similarity threshold 0.75) and flag which ones to keep."""
    return _replace_key_with_doc_id(
        near_duplicates.find_near_duplicate_groups(_read_documents(spark, data_dir))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 50-word spans; return each document's word counts and a hash of the remaining words."""
    deduplicated = _replace_key_with_doc_id(
        substrings.remove_repeated_spans(_read_documents(spark, data_dir))
    )
    digest = f"sha2(array_join(regexp_extract_all(text, {WORD}, 0), ' '), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", digest)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, one block per line, and add its character count."""
    extracted = extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, and count the removed lines per document.

    Lines shorter than 20 characters are deduplicated by exact match only.
    """
    return _replace_key_with_doc_id(
        lines.deduplicate_lines(_read_documents(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability with a model trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = _replace_key_with_doc_id(
        toxicity.fit_toxicity_model(
            docs, labels.filter(f"NOT {HOLDOUT_CONDITION}")
        ).score(docs)
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(passages) AS n_passages",
    )
