"""Tests for benchmark contamination detection, SimHash fingerprints and exact block index lookups."""

import random
from collections import Counter

import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import DecontaminationConfig, score_contamination
from riskloom.llm.lines import remove_duplicate_lines
from riskloom.llm.simhash import (
    HammingConfig,
    compute_window_fingerprints,
    join_within_radius,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    table,
)


def make_benchmark(spark, items):
    return table(
        spark,
        [(i, item and " ".join(item)) for i, item in enumerate(items)],
        "item_id long, text string",
    )


@pytest.mark.parametrize("width", [3, 5])
def test_fingerprint_is_bitwise_majority_of_window_hashes(spark, width):
    words_df = table(
        spark,
        [([word + "xyz" for word in generate_words(random.Random(6), 110)],)],
        "words array<string>",
    )
    hashes = words_df.selectExpr("transform(words, word -> xxhash64(word, 0))").first()[
        0
    ]
    windows = compute_window_fingerprints(words_df, width).collect()
    assert len(windows) == 111 - width
    for window in windows:
        window_hashes = hashes[window.at : window.at + width]
        bits = (
            2 * sum(value >> bit & 1 for value in window_hashes) > width
            for bit in range(64)
        )
        assert window.fingerprint % 2**64 == sum(
            is_set << bit for bit, is_set in enumerate(bits)
        )


def test_hamming_radius_join_matches_brute_force(spark):
    rng = random.Random(7)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = (rng.sample(range(64), rng.randint(6, 12)) for _ in range(900))
    queries = [
        rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]

    def make_df(fingerprints, id_column):
        rows = [(i, value - 2**63) for i, value in enumerate(fingerprints)]
        return table(spark, rows, f"{id_column} int, fingerprint long")

    actual = join_within_radius(
        make_df(queries, "window"),
        make_df(indexed, "item"),
        HammingConfig(radius=9, blocks=5),
    )
    expected = {
        (w, i)
        for w, left in enumerate(queries)
        for i, right in enumerate(indexed)
        if (left ^ right).bit_count() <= 9
    }
    assert {(row.window, row.item) for row in actual.collect()} == expected


def test_detects_verbatim_items_at_any_length_and_offset(spark):
    rng = random.Random(8)
    items = [generate_words(rng, length) for length in [*range(12, 70), 200]]
    texts = [
        generate_words(rng, i % 9) + item + generate_words(rng, i % 4)
        for i, item in enumerate(items)
    ]
    cross_section_text = (
        generate_words(rng, decontamination.SECTION_WORDS - 20)
        + items[40]
        + generate_words(rng, 50)
    )
    texts += [
        cross_section_text,
        "!! ".join(items[5]).upper(),
        items[-1][60:170],
        items[3] + items[9],
    ]
    clean_texts = [
        generate_words(rng, 300),
        rng.sample(items[30], 42),
        items[30][:12] + generate_words(rng, 40),
        "",
        None,
    ]

    actual = collect_by_id(
        score_contamination(
            make_corpus(spark, texts + clean_texts), make_benchmark(spark, items)
        )
    )
    assert [actual[i].item_id for i in range(len(texts))] == [
        *range(len(items)),
        40,
        5,
        len(items) - 1,
        3,
    ]
    assert {actual[i].similarity for i in range(len(texts))} == {1.0} and actual[
        len(texts) - 1
    ].n_items == 2
    assert not any(actual[len(texts) + i].contaminated for i in range(len(clean_texts)))


def test_detects_edited_and_short_items_and_ignores_trivial_items(spark):
    rng = random.Random(9)
    items = [generate_words(rng, 40) for _ in range(60)]
    texts = [
        generate_words(rng, 20)
        + replace_random_words(rng, item, 1)
        + generate_words(rng, 20)
        for item in items
    ]
    short_item = generate_words(rng, 5)
    docs = make_corpus(spark, [*texts, ["so", *short_item], "yes yes indeed"])
    actual = collect_by_id(
        score_contamination(
            docs, make_benchmark(spark, [*items, short_item, ["yes"], None])
        )
    )
    assert (
        sum(
            actual[i].item_id == i and 0.9 < actual[i].similarity < 1 for i in range(60)
        )
        == 60
    )
    assert actual[60].contaminated and not actual[61].contaminated


def test_matches_very_short_items_by_whole_line_and_unspaced_items_by_character(spark):
    question = "渡船在黎明时分离开了码头，它在冬季的风暴到来之前会带着哪些货物回来？"
    texts = [
        "Quiz\n who wrote DON QUIXOTE \nmore",
        "Nobody asked who wrote Don Quixote here.",
        f"请问{question}谢谢",
    ]
    texts += [question.replace("黎明", "傍晚"), "码头在冬季很冷，渡船不会回来。"]
    items = make_benchmark(spark, [["Who wrote Don Quixote?"], [question], ["?"]])
    actual = collect_by_id(score_contamination(make_corpus(spark, texts), items))
    assert [actual[i].item_id for i in range(5)] == [0, None, 1, 1, None]


def test_drops_contaminated_documents_after_deduplication_removes_middle_line(spark):
    rng = random.Random(10)
    # Synthetic three-line items whose middle lines already appear in the first document.
    items = [
        [" ".join(generate_words(rng, length)) for length in (20, 18, 20)]
        for _ in range(20)
    ]
    texts = [
        [" ".join(generate_words(rng, 30)), *item, " ".join(generate_words(rng, 30))]
        for item in items
    ]
    docs = remove_duplicate_lines(
        make_corpus(spark, map("\n".join, [[item[1] for item in items], *texts]))
    )
    deduplicated_texts = {row.doc_id: row.text for row in docs.collect()}
    assert all(
        f"{item[0]}\n{item[2]}" in deduplicated_texts[i]
        for i, item in enumerate(items, 1)
    )
    assert [
        row.doc_id
        for row in decontamination.decontaminate(
            docs, make_benchmark(spark, items)
        ).collect()
    ] == [0]


def shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(min_similarity=0.3)]
)
def test_edited_item_detection_matches_brute_force_window_scan(spark, search):
    rng = random.Random(11)
    # Synthetic items, half sharing a prefix, embedded with substitutions, insertions, truncation or large gaps.
    prefix = generate_words(rng, 6)
    items = [
        prefix * (i % 2) + generate_words(rng, rng.randint(9, 58)) for i in range(24)
    ]
    texts = [
        generate_words(rng, decontamination.SECTION_WORDS - 5)
        + replace_random_words(rng, items[0], 1)
    ]
    for item in items:
        mid = len(item) // 2
        variants = [
            ["xx" if i % step == 2 else word for i, word in enumerate(item)]
            for step in (4, 6, 8, 10)
        ]
        variants += [
            item[:mid] + generate_words(rng, gap) + item[mid:]
            for gap in (3, len(item) + 4, 150)
        ]
        variants += [
            replace_random_words(rng, item, 2),
            item[: mid + 1],
            item[mid - 1 :],
        ]
        texts += [
            generate_words(rng, rng.randint(0, 9))
            + variant
            + generate_words(rng, rng.randint(0, 9))
            for variant in variants
        ]

    shingle_counts = Counter(shingle for item in items for shingle in shingles(item))
    expected = {}
    for item_id, item in enumerate(items):
        item_shingles = shingles(item)
        for doc_id, text in enumerate(texts):
            if item_shingles & shingles(text):
                overlaps = (
                    item_shingles & shingles(text[i : i + 2 * len(item)])
                    for i in range(len(text))
                )
                best_score = max(
                    sum(1 / shingle_counts[shingle] for shingle in overlap)
                    for overlap in overlaps
                )
                expected[doc_id, item_id] = round(
                    best_score
                    / sum(1 / shingle_counts[shingle] for shingle in item_shingles),
                    9,
                )

    matches = decontamination.find_benchmark_matches(
        make_corpus(spark, texts), make_benchmark(spark, items), search
    ).collect()
    actual = {
        (row.doc_key.doc_id, row.item_id): row.similarity
        for row in sorted(matches, key=lambda row: row.similarity)
    }
    assert actual == pytest.approx(
        {
            pair: best_score
            for pair, best_score in expected.items()
            if best_score >= search.min_similarity
        }
    )
