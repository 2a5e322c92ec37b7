"""Tests for importance resampling on synthetic clean and deliberately corrupted text."""

import math
import random
from collections import Counter

import pytest

from riskloom.llm.corpus import DOC_KEY
from riskloom.llm.quality import NUM_BUCKETS, gumbel_top_k, hash_features, resample
from tests.llm.support import collect_by_id, make_corpus, generate_words


def test_keeps_unlabelled_clean_text_and_drops_low_quality_text(spark):
    rng = random.Random(10)
    clean = [generate_words(rng, rng.choice([2, 30, 200, 900])) for _ in range(150)]
    low_quality = [
        [f"{word.upper()}!!" for word in generate_words(rng, 80)] for _ in range(8)
    ]
    low_quality += [
        [word for word in generate_words(rng, 5) for _ in range(30)] for _ in range(8)
    ]
    results = collect_by_id(
        resample(
            make_corpus(spark, [*clean, *low_quality, "", None]),
            spark.range(50).toDF("doc_id"),
        )
    )
    assert [results[doc_id].kept for doc_id in range(168)] == [True] * 150 + [
        False
    ] * 18


def test_keeps_all_in_distribution_documents_unless_k_is_set(spark):
    rng = random.Random(11)
    docs = make_corpus(spark, [generate_words(rng, 100) for _ in range(60)])
    target = spark.range(20).toDF("doc_id")
    assert resample(docs, target).filter("kept").count() == 60
    assert resample(docs, target, k=25).filter("kept").count() == 25


def test_sampling_keys_and_selection_match_reference(spark):
    rng = random.Random(12)
    texts = [
        rng.choice([" ", "! "]).join(generate_words(rng, rng.randint(1, 200)))
        for _ in range(50)
    ]
    docs = make_corpus(spark, texts + texts[:3])
    features = [
        hash_features([text.encode()], NUM_BUCKETS)[0].ravel().tolist()
        for text in texts
    ]
    raw_counts, target_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (features, features[:15])
    )
    hashes = dict(docs.selectExpr("doc_id", f"xxhash64(0L, {DOC_KEY})").collect())
    target_fraction = target_counts.total() / raw_counts.total()

    expected_keys = []
    for doc_id, doc_buckets in enumerate(features + features[:3]):
        log_ratio_sum = sum(
            math.log(
                (target_counts[bucket] + 5) / (raw_counts[bucket] * target_fraction + 5)
            )
            for bucket in doc_buckets
        )
        expected_keys.append(
            128 * log_ratio_sum / (len(doc_buckets) / 3 + 8)
            - math.log(-math.log(hashes[doc_id] % 2**64 / 2**64))
        )
    results = collect_by_id(resample(docs, spark.range(15).toDF("doc_id"), k=20))
    assert [results[doc_id].sampling_key for doc_id in range(53)] == pytest.approx(
        expected_keys, abs=1e-3
    )
    assert [results[doc_id].kept for doc_id in range(53)] == [
        key >= sorted(expected_keys)[-20] for key in expected_keys
    ]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'' AS text")
    weights = docs.selectExpr(
        f"{DOC_KEY} AS doc_key", f"(doc_id % 2) * {math.log(3)}D AS log_weight"
    )
    num_sampled, num_high_weight = (
        gumbel_top_k(weights, 1000)
        .filter("kept")
        .selectExpr("count(*)", "count_if(log_weight > 0)")
        .first()
    )
    assert num_sampled == 1000 and 700 < num_high_weight < 800
