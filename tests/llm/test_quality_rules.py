"""Tests for quality rules against a Python reference and on held-out low-quality text. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from riskloom.llm import jobs
from riskloom.llm.quality_rules import QUALITY_METRICS, QualityRules, apply_rules
from tests.llm.support import collect_by_id, make_corpus, generate_words
from tests.support import assert_same_rows, to_pandas, run_reference_sql

RNG = random.Random(11)
CLEAN_TEXTS = [
    " ".join(generate_words(RNG, RNG.randint(50, 300))).capitalize() + "."
    for _ in range(240)
]
LOW_QUALITY_TEXTS = [
    corrupt(generate_words(RNG, 150))
    for corrupt in ("$$$ ".join, " | ".join, lambda words: "!! ".join(words).upper())
    for _ in range(20)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "x",
    "a a a a",
    "a b",
    "c a b",
    "c d",
    "one two three\none two three\n\n\none two three\r\n#<é> 😀\x1f|\x0bz",
    " ".join(["a b c"] * 2 + generate_words(RNG, 44)),
    " ".join([*map(str, range(25)), *"abcde" * 5]),
    " ".join([*map(str, range(24)), *"abcde" * 5, "a"]),
    " ".join(generate_words(RNG, 70_000)),
]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(line.strip(" \t\x0b\x0c\r")) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def buckets(text):
    data = text.encode()
    ngrams = (
        data[i : i + order]
        for order in QualityRules.orders
        for i in range(len(data) - order + 1)
    )
    return [
        int.from_bytes(b"\x01" + ngram) * 0x9E3779B97F4A7C15 % 2**64
        >> 64 - QualityRules.bucket_bits
        for ngram in ngrams
    ]


@pytest.fixture(scope="module")
def judged(spark):
    return collect_by_id(
        apply_rules(
            make_corpus(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS),
            make_corpus(spark, CLEAN_TEXTS[:120]),
        )
    )


def test_all_rows_match_reference(judged):
    texts = [text or "" for text in CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS]
    features = list(map(buckets, texts))
    raw_counts, trusted_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (features, features[:120])
    )
    raw_total = raw_counts.total() + 2**QualityRules.bucket_bits / 2
    trusted_total = trusted_counts.total() + QualityRules.prior_ngrams

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 0.5) / raw_total
        return math.log(
            (trusted_counts[bucket] + QualityRules.prior_ngrams * raw_prob)
            / trusted_total
            / raw_prob
        )

    for doc_id, (text, doc_buckets) in enumerate(zip(texts, features, strict=True)):
        row, expected, mean_log_ratio = (
            judged[doc_id],
            measures(text),
            sum(map(log_ratio, doc_buckets)) / max(len(doc_buckets), 1),
        )
        base_failed = expected[0] < 50 or 2 * expected[4] > expected[0]
        assert tuple(
            row[name] for name in QUALITY_METRICS
        ) == expected and row.log_ratio == pytest.approx(mean_log_ratio, abs=1e-6)
        assert (row.base_failed, row.kept) == (
            base_failed,
            not base_failed and mean_log_ratio >= QualityRules.min_log_ratio,
        )


def test_keeps_held_out_clean_text_and_drops_low_quality_text_passing_base_rules(
    judged,
):
    assert all(judged[doc_id].kept for doc_id in range(120, 240))
    assert not any(
        judged[doc_id].kept or judged[doc_id].base_failed for doc_id in range(240, 300)
    )


def test_results_are_independent_of_partitioning(spark, judged):
    docs = make_corpus(
        spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
    ).repartition(7)
    trusted = make_corpus(spark, CLEAN_TEXTS[:120]).repartition(2)
    assert collect_by_id(apply_rules(docs, trusted)) == judged


@pytest.mark.parametrize("trusted", [[], CLEAN_TEXTS[:20]])
def test_keeps_all_clean_documents_with_little_or_no_trusted_text(spark, trusted):
    assert (
        apply_rules(make_corpus(spark, CLEAN_TEXTS), make_corpus(spark, trusted))
        .where("NOT kept")
        .isEmpty()
    )


def test_job_matches_reference_sql_and_quality_labels(spark, sample_dir):
    result = to_pandas(jobs.quality_verdicts(spark, sample_dir))
    assert_same_rows(
        result, run_reference_sql("document_measures", sample_dir), ["doc_id"]
    )
    labelled = result[~result.base_failed].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (labelled.kept == (labelled.quality == 1)).all()
