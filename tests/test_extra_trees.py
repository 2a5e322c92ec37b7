"""Tests for extremely randomised trees against a recursive reference implementation with the same random draws."""

import math
from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import extra_trees as growing
from riskloom.models.design import FeatureTable
from riskloom.models.encoding import FeatureEncoder, Scaling
from riskloom.models.extra_trees import ForestParams, extra_trees, pack_features
from tests.support import to_pandas, physical_plan

FOREST = ForestParams(trees=5, max_depth=3, min_leaf_rows=25)


@pytest.fixture(scope="module")
def people(spark):
    features_df = spark.range(0, 700, 1, 3).selectExpr(
        "id",
        "rand(1) AS a",
        "floor(rand(10) * 4) AS b",
        "char(97 + floor(rand(20) * 4)) AS kind",
        "char(97 + floor(rand(30) * 5)) AS place",
    )
    return features_df.selectExpr(
        "*", "int(rand(40) < 0.1 + 0.4 * a + IF(kind = 'a', 0.4, 0)) AS y"
    )


def build_unscaled_design(df):
    return FeatureEncoder(
        FeatureTable.pack(df, "id", "y", "IF(id < 100, 'holdout', 'fit')")
    ).design(Scaling.NONE)


@pytest.mark.parametrize("left_out", [(), ("a", "b")])
def test_scores_match_recursive_reference(spark, people, left_out):
    design = build_unscaled_design(people.drop(*left_out))
    batch = design.rows.orderBy("id").toArrow().combine_chunks().to_batches()[0]
    x = design.layout.matrix(batch)[:, 1:]
    y = batch["target"].to_numpy()
    is_train = batch["id"].to_numpy() >= 100
    nodes_df = spark.range(FOREST.trees * FOREST.span)
    node_features_df = nodes_df.selectExpr(
        "int(id)", f"explode(sequence(0, {x.shape[1] - 1})) AS f"
    )
    hashes = to_pandas(
        node_features_df.selectExpr(
            "xxhash64(42, id, f) AS lot", "xxhash64(42, id, f, 'threshold') AS cut"
        )
    )
    feature_hashes, threshold_hashes = (
        hashes[name].to_numpy().reshape(-1, x.shape[1]) for name in hashes
    )

    def weighted_gini(mask):
        return mask.sum() * 2 * y[mask].mean() * (1 - y[mask].mean())

    def predict_subtree(offset, node, in_node):
        train_mask, splits = in_node & is_train, []
        for feature in np.argsort(feature_hashes[offset + node])[
            : math.isqrt(x.shape[1])
        ]:
            low = x[train_mask, feature].min()
            high = x[train_mask, feature].max()
            right = x[:, feature] > low + (high - low) * (
                int(threshold_hashes[offset + node, feature]) % 2**64 / 2**64
            )
            if (
                min((train_mask & right).sum(), (train_mask & ~right).sum())
                >= FOREST.min_leaf_rows
            ):
                splits.append(right)
        if not splits or node >= 2**FOREST.max_depth:
            return in_node * y[train_mask].mean()
        right = min(
            splits,
            key=lambda split: weighted_gini(train_mask & split)
            + weighted_gini(train_mask & ~split),
        )
        return predict_subtree(offset, 2 * node, in_node & ~right) + predict_subtree(
            offset, 2 * node + 1, in_node & right
        )

    expected = np.mean(
        [
            predict_subtree(tree * FOREST.span, 1, np.ones(len(y), bool))
            for tree in range(FOREST.trees)
        ],
        0,
    )
    scores_df = extra_trees(design, FOREST).scores
    np.testing.assert_allclose(
        to_pandas(scores_df).sort_values("id").score, expected, atol=1e-11
    )
    assert len(set(expected)) > 10 and "Python" not in physical_plan(scores_df)


def test_predicts_base_rate_when_too_few_rows_to_split_and_rejects_invalid_input(
    people,
):
    design = build_unscaled_design(people.where("id < 259"))
    scores = to_pandas(extra_trees(design).scores)
    np.testing.assert_allclose(
        scores.score, scores.target[scores.split_name == "fit"].mean()
    )
    with pytest.raises(ValueError, match="no fit rows"):
        extra_trees(replace(design, rows=design.rows.where("id < 100")))
    with pytest.raises(ValueError, match="nodes"):
        ForestParams(max_depth=20)


def test_indicators_are_bit_packed_and_split_correctly_across_words(spark):
    df = spark.range(100, 7100).selectExpr(
        "id", "string(100 + id % 140) AS firm", "int(id % 140 = 127) AS y"
    )
    design = build_unscaled_design(df)
    for row_id, _, bits in (
        pack_features(design.rows, design, "id").where("id < 240").collect()
    ):
        assert (
            len(bits) == 3
            and sum(word % 2**64 << 64 * i for i, word in enumerate(bits))
            == 1 << row_id % 140
        )
    scores = to_pandas(
        extra_trees(
            design, ForestParams(trees=100, max_depth=1, min_leaf_rows=50)
        ).scores
    )
    assert scores.score.mean() == pytest.approx(1 / 140)
    assert (
        scores.score[scores.target == 1].min()
        > 2 * scores.score[scores.target == 0].max()
    )


def test_indicator_node_counts_are_exact_without_tree_traversal(
    people, monkeypatch, setting
):
    design = build_unscaled_design(people.drop("a", "b"))
    descend = growing._descend
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    monkeypatch.setattr(
        growing, "_descend", lambda *args: pytest.fail("rows descended the trees")
    )
    nodes_df, levels = growing.grow_forest(design, FOREST)

    root_rows_df = pack_features(design.observations(), design, "events").selectExpr(
        "*", FOREST.roots
    )
    expected = (
        to_pandas(descend(root_rows_df, levels, design, FOREST, "inner"))
        .groupby("node")
        .events.agg(["size", "sum"])
    )
    actual = to_pandas(nodes_df).set_index("node").loc[expected.index]
    assert (
        len(levels) == 3
        and len(expected) > 5
        and (actual.to_numpy() == expected.to_numpy()).all()
    )
