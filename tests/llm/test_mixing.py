"""Tests comparing data mixing with a reference implementation of capped budget allocation."""

import math
import random

import pytest

from riskloom.llm.corpus import DOC_KEY
from riskloom.llm.mixing import apply_mix, plan_mix
from tests.llm.support import DOCUMENT_SCHEMA, table


def allocate_budget(sizes, weights, budget):
    targets = {}
    while True:
        uncapped = [name for name in sizes if name not in targets]
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if budget_per_weight * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | {
                name: budget_per_weight * weights[name] for name in uncapped
            }
        targets |= newly_capped


def test_source_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(12)
    doc_counts = {"B": 400, "a": 5, "src10": 60, "src2": 90, "é": 3, None: 70}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, " w\t" * rng.randint(0, 40), source) for i, source in enumerate(sources)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    plan = plan_mix(docs, (3, 1, 2), 1.5, 2)
    plan_rows = plan.collect()

    sizes = {
        name: sum(len(text.split()) for _, text, source in rows if source == name)
        for name in doc_counts
    }
    targets = allocate_budget(
        sizes,
        dict(zip(doc_counts, [3, 1, 2, 3, 1, 2], strict=True)),
        1.5 * sum(sizes.values()),
    )
    for name, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == name]
        assert all(
            row.source_size == sizes[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert {
            row.copies - target // sizes[name] for row in source_rows if row.size
        } <= {0, 1}
    assert max(row.copies for row in plan_rows) == 2
    assert set(plan_mix(docs.repartition(7), (3, 1, 2), 1.5, 2).collect()) == set(
        plan_rows
    )
    epochs = sorted(
        (row.doc_key.doc_id, epoch + 1)
        for row in plan_rows
        for epoch in range(row.copies)
    )
    assert (
        sorted((row.doc_id, row.epoch) for row in apply_mix(docs, plan).collect())
        == epochs
    )


def test_copy_counts_match_sequential_scan_by_sampling_key(spark):
    rng = random.Random(13)
    rows = [
        (i, "w " * rng.randint(1, 30), rng.choice("aabc"), rng.uniform(0.1, 1))
        for i in range(200)
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, merit double")
    hashes = dict(docs.selectExpr("doc_id", f"xxhash64(1L, {DOC_KEY})").collect())
    sizes = {
        name: sum(len(row[1].split()) for row in rows if row[2] == name)
        for name in "abc"
    }

    expected = {}
    for name, target in allocate_budget(
        sizes, {"a": 3, "b": 1, "c": 2}, 1.5 * sum(sizes.values())
    ).items():
        full_epochs, remaining_budget = divmod(target, sizes[name])
        ranked = sorted(
            (-math.log(hashes[row[0]] % 2**64 / 2**64) / row[3], row)
            for row in rows
            if row[2] == name
        )
        for _, (doc_id, text, *_) in ranked:
            expected[doc_id] = full_epochs + (len(text.split()) / 2 <= remaining_budget)
            remaining_budget -= len(text.split())
    assert {
        row.doc_key.doc_id: row.copies
        for row in plan_mix(docs, (3, 1, 2), 1.5, 2, "merit").collect()
    } == expected


def test_sampling_prefers_high_quality_documents_and_excludes_unlisted_sources(spark):
    rows = [
        (i, "one two", "web" if i < 2000 else "mail", 0.9 if i % 2 else 0.1)
        for i in range(2100)
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, size double")
    weights = table(spark, [("web", 1)], "source string, weight int")
    sampled_ids = [
        row.doc_key.doc_id
        for row in plan_mix(docs, weights, 0.1, quality_column="size").collect()
        if row.copies
    ]
    assert len(sampled_ids) == 210 and max(sampled_ids) < 2000
    assert 0.82 < sum(doc_id % 2 for doc_id in sampled_ids) / 210 < 0.96
