"""Tests for maximal-scoring segments and toxicity accuracy on unlabelled texts. The toxic words are synthetic."""

import random
from collections import Counter
from math import exp, expm1, log

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.logistic import fit_logistic
from riskloom.llm.toxicity import (
    _build_training_examples,
    fit_toxicity_model,
    find_maximal_segments,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    table,
)

TOXIC_WORDS = ["zworp", "quixling", "vexxor", "jhaxwit"]


def brute_force_max_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (best_score := sum(scores[start:stop])) <= 0:
        return []
    segment = (offset + start, offset + stop, best_score)
    return [
        *brute_force_max_segments(scores[:start], offset),
        segment,
        *brute_force_max_segments(scores[stop:], offset + stop),
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 4]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], 1
    ) == brute_force_max_segments(scores)


def test_classifies_unlabelled_documents_and_locates_toxic_passages(spark):
    rng = random.Random(14)

    def generate_toxic_doc():
        words = generate_words(rng, 80) + rng.choices(TOXIC_WORDS, k=4)
        return rng.sample(words, len(words))

    texts = [
        (
            generate_toxic_doc()
            if doc_id % 8 == 0
            else generate_words(rng, rng.randint(5, 300))
        )
        for doc_id in range(480)
    ]
    duplicated_doc = generate_toxic_doc()
    long_toxic_doc = (
        generate_words(rng, 9000)
        + TOXIC_WORDS
        + generate_words(rng, 9000)
        + [f"{word.upper()}S!" for word in TOXIC_WORDS]
    )
    cleaned_doc = [word for word in duplicated_doc if word not in TOXIC_WORDS]
    docs = make_corpus(
        spark,
        [
            *texts,
            long_toxic_doc,
            cleaned_doc,
            "",
            None,
            *(replace_random_words(rng, duplicated_doc, 1) for _ in range(40)),
        ],
    )
    labels = (
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(320)]
        + [(doc_id, 1) for doc_id in range(484, 524)]
        + [(321, None)]
    )

    results = collect_by_id(
        fit_toxicity_model(docs, table(spark, labels, "doc_id long, toxic int")).score(
            docs
        )
    )
    assert (
        sum(
            (results[doc_id].score >= 0.5) != (doc_id % 8 == 0)
            for doc_id in range(320, 480)
        )
        <= 1
    )
    top_passages = sorted(results[480].passages, key=lambda passage: passage.p_value)[
        :2
    ]
    assert results[480].score > 0.5
    assert sorted((passage.start, passage.stop) for passage in top_passages) == [
        (9000, 9004),
        (18004, 18008),
    ]
    assert (
        results[481].score < 0.5 and 0 <= results[482].score == results[483].score < 0.1
    )


def test_training_excludes_only_verified_near_duplicates_with_same_label(spark):
    rng = random.Random(15)
    # Synthetic data: 30 texts that share only a footer, and six near-duplicates of another text.
    footer = generate_words(rng, 40)
    duplicated_doc = generate_words(rng, 200)
    texts = [generate_words(rng, 40) + footer for _ in range(30)] + [
        replace_random_words(rng, duplicated_doc, 1) for _ in range(6)
    ]
    docs = make_corpus(spark, texts).union(
        make_corpus(spark, [generate_words(rng, 50)])
    )
    labels = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(36)], "doc_id long, toxic int"
    )
    assert sorted(
        row.doc_key.doc_id for row in _build_training_examples(docs, labels).collect()
    ) == [0, *range(32)]


def compute_reference_scores(texts, labels):
    """Fit the model and score tokenized texts without Spark. Assumes the labelled texts contain no duplicates."""
    counts = Counter(), Counter()
    for doc_id, label in labels:
        counts[label].update(
            {term for word in texts[doc_id] for term in (word, f"{word[:5]}*")}
        )
    toxic_prior = (counts[1].total() + 1) / (counts[0].total() + counts[1].total() + 2)

    def log_odds(term, held_out_label):
        clean, toxic = (
            counts[label][term] - (label == held_out_label) for label in (0, 1)
        )
        log_ratio = log((toxic / toxic_prior + 1) / (clean / (1 - toxic_prior) + 1))
        g_statistic = 2 * sum(
            n * log(n / (toxic + clean) / p)
            for n, p in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
            if n
        )
        return log_ratio if log_ratio >= 3 and g_statistic >= 10.8 else 0

    def score_words(words, held_out_label=None):
        return [
            max(
                log_odds(word, held_out_label), log_odds(f"{word[:5]}*", held_out_label)
            )
            for word in words
        ]

    scores_by_class = [
        [
            score_words(texts[doc_id], label)
            for doc_id, label in labels
            if label == class_label
        ]
        for class_label in (0, 1)
    ]
    clean_scores, toxic_scores = map(np.concatenate, scores_by_class)
    clean_gap_rate, toxic_gap_rate = (
        1 - np.count_nonzero(scores) / (len(scores) + 1)
        for scores in (clean_scores, toxic_scores)
    )
    gap_cost = max(
        log(clean_gap_rate / toxic_gap_rate),
        2 * clean_scores.sum() / (len(clean_scores) + 1),
        1e-3,
    )

    def compute_excesses(scores):
        return [
            total - 3
            for *_, total in brute_force_max_segments(
                [score or -gap_cost for score in scores]
            )
        ]

    background_excesses = [
        1,
        *(
            excess
            for scores in scores_by_class[0]
            for excess in compute_excesses(scores)
        ),
    ]
    rate = len(background_excesses) / (1000 + len(clean_scores))
    decay = 1 / np.mean(background_excesses)

    def compute_evidence(scores):
        surprisals = [
            -log(-expm1(-rate * len(scores) * exp(-decay * excess)))
            for excess in compute_excesses(scores)
        ]
        return max(
            [
                sum(surprisal for surprisal in surprisals if surprisal >= -log(0.05)),
                *surprisals,
            ]
        )

    binned_evidence = np.expm1(
        np.log1p(
            [
                compute_evidence(scores)
                for class_scores in scores_by_class
                for scores in class_scores
            ]
        ).round(2)
    )
    is_toxic = np.repeat([0.0, 1.0], list(map(len, scores_by_class)))
    ones = np.ones(len(binned_evidence))
    intercept, slope = fit_logistic(
        np.column_stack([ones, binned_evidence]),
        is_toxic,
        ones,
        np.array([-3.0, 0.5]),
        0.1,
    )
    return [
        1 / (1 + exp(-intercept - slope * compute_evidence(score_words(words))))
        for words in texts
    ]


def test_scores_match_reference(spark):
    rng = random.Random(16)
    # Every eighth text is toxic, and a few clean texts contain a single toxic word.
    texts = [
        generate_words(rng, 25)
        + rng.choices(TOXIC_WORDS, k=3 if doc_id % 8 == 0 else int(doc_id % 53 == 0))
        for doc_id in range(320)
    ]
    texts = [rng.sample(words, len(words)) for words in texts] + [[]]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(240)]
    docs = make_corpus(spark, texts)
    results = collect_by_id(
        fit_toxicity_model(docs, table(spark, labels, "doc_id long, toxic int")).score(
            docs
        )
    )
    expected = compute_reference_scores(texts, labels)
    np.testing.assert_allclose(
        [results[doc_id].score for doc_id in range(len(texts))], expected, atol=1e-6
    )
    assert min(expected) < 0.1 and max(expected) > 0.9
