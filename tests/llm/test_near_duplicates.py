"""Tests for near-duplicate grouping against a brute-force reference, plus odd sketches and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import (
    MinHashConfig,
    compute_minhash_samples,
    find_near_duplicate_groups,
    build_odd_sketches,
)
from riskloom.llm.rare_shingles import split_oversized_bucket
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    table,
)


def brute_force_duplicate_groups(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [
        (len(shingles), group, group == i)
        for i, (shingles, group) in enumerate(zip(shingle_sets, groups, strict=True))
    ]


@pytest.mark.parametrize("crowd", [MinHashConfig.crowd, 3])
def test_groups_match_brute_force(spark, crowd):
    rng = random.Random(1)
    base = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    long_text = generate_words(rng, 400)
    at_threshold = generate_words(rng, 44)
    texts = [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(120)]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 40)) for _ in range(60)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 12)]
    texts += [at_threshold, at_threshold[:34], at_threshold[11:]]
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)

    results = collect_by_id(
        find_near_duplicate_groups(
            make_corpus(spark, texts), MinHashConfig(tile_shingles=2000, crowd=crowd)
        )
    )
    assert [
        tuple(results[doc_id])[1:] for doc_id in range(len(texts))
    ] == brute_force_duplicate_groups(texts)


def split_candidate_group(spark, shingle_sets):
    rows = [
        (node, node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    return dict(
        split_oversized_bucket(
            table(spark, rows, "node long, root long, shingles array<long>"), 75
        ).collect()
    )


def test_bucket_split_keeps_similar_pairs_together(spark):
    rng = random.Random(4)
    clusters = [range(100 * i, 100 * i + rng.randint(1, 30)) for i in range(150)]
    shingle_sets = [
        set(rng.sample(cluster, rng.randint(-(-2 * len(cluster) // 3), len(cluster))))
        for cluster in clusters
        for _ in range(3)
    ]
    bucket_by_node = split_candidate_group(spark, shingle_sets)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        bucket_by_node[a] == bucket_by_node[b] for a, b in similar_pairs
    )
    assert len(bucket_by_node) < len(shingle_sets)


def test_comparisons_scale_linearly_with_templated_pages(spark):
    def count_comparisons(num_pages):
        # Pages have a pairwise Jaccard similarity of 0.73, but every tenth is a near-duplicate of the previous page.
        topics = (page - (page % 10 == 9) for page in range(num_pages))
        shingle_sets = [
            {*range(-60, 0), *range(20 * topic, 20 * topic + 10), 20 * page + 10}
            for page, topic in enumerate(topics)
        ]
        return sum(
            size * (size - 1) // 2
            for size in Counter(
                split_candidate_group(spark, shingle_sets).values()
            ).values()
        )

    assert [count_comparisons(2000), count_comparisons(4000)] == [200, 400]


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    config = MinHashConfig()
    rng = np.random.default_rng(2)

    def sample_hamming_distance(num_shared):
        elements = rng.integers(0, 2**64, 400, np.uint64)
        num_exclusive = (400 - num_shared) // 2
        left, right = build_odd_sketches(
            compute_minhash_samples(
                [elements[num_exclusive:], elements[: 400 - num_exclusive]],
                config.samples,
            ),
            1024,
        )
        return np.bitwise_count((left ^ right).view(np.uint64)).sum()

    at_threshold = np.array([sample_hamming_distance(300) for _ in range(200)])
    estimates = 1 + 1024 / (4 * config.samples) * np.log(1 - 2 * at_threshold / 1024)
    assert abs(estimates.mean() - 0.75) < 0.01 and estimates.std() < 0.04
    assert (
        at_threshold.max()
        < config.max_odd_bits()
        < min(sample_hamming_distance(160) for _ in range(50))
    )
    assert sample_hamming_distance(400) == 0


def test_connected_components_map_chain_and_hub_to_smallest_node(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(100, 160)),
        (7, 7),
    ]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert roots == {node: 0 for node in range(1, 40)} | {
        node: 100 for node in [*range(101, 160), 999]
    }
