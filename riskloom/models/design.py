"""Model input formats: raw features packed into arrays, and the encoded design matrix."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.expressions import array, literal, map_codes, quote_identifier
from riskloom.operators.batches import as_matrix, get_parent_row_indices
from riskloom.operators.categories import MISSING, OTHER_RARE
from riskloom.operators.frames import (
    with_columns,
    double_array_expr,
    numeric_columns,
    string_array_expr,
    string_columns,
)
from riskloom.runtime import repartition_and_checkpoint, collect_bounded

# The 'fit' split is used for training and 'holdout' for evaluation; 'test' rows are unlabelled.
FIT, HOLDOUT, TEST = "fit", "holdout", "test"
IS_FIT = f"split_name = {literal(FIT)}"
# Capped because a model's levels are held on the driver and serialised with every task.
MAX_LEVELS = 100_000
# Placeholder indicators for a design matrix with only numeric features.
NO_INDICATORS = "array(-1)"


@dataclass(frozen=True)
class FeatureTable:
    """One row per applicant: key, ``split_name``, ``target`` and the arrays ``numbers`` and ``labels``.

    Using two arrays instead of hundreds of columns keeps downstream query plans small.
    """

    rows: DataFrame
    key: str
    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def pack(
        cls, df: DataFrame, key: str, target: str, split: str = literal(FIT)
    ) -> FeatureTable:
        """Pack numeric and string features into arrays and checkpoint. ``split`` assigns each labelled row's split."""
        numeric_cols = numeric_columns(df, [key, target])
        text_cols = string_columns(df, [key, target])
        rows = df.selectExpr(
            key,
            f"IF({quote_identifier(target)} IS NULL, {literal(TEST)}, {split}) AS split_name",
            f"int({quote_identifier(target)}) AS target",
            f"{double_array_expr(numeric_cols)} AS numbers",
            f"{string_array_expr(text_cols)} AS labels",
        )
        return cls(
            repartition_and_checkpoint(rows), key, tuple(numeric_cols), tuple(text_cols)
        )

    def holding_out(self, condition: str) -> FeatureTable:
        """Return a copy with splits reassigned so that labelled rows matching ``condition`` form the holdout."""
        split_expr = f"IF(target IS NULL, {literal(TEST)}, IF({condition}, {literal(HOLDOUT)}, {literal(FIT)}))"
        return replace(self, rows=with_columns(self.rows, {"split_name": split_expr}))


class Level(NamedTuple):
    """A one-hot encoded category, with its row and event counts in the training data."""

    feature: str
    label: str
    n: int
    events: int


def collect_levels(
    pooled_counts: DataFrame, features: Sequence[str]
) -> tuple[Level, ...]:
    """Collect levels from pooled category counts, sorted by the given feature order and then by code point."""
    rows = collect_bounded(
        pooled_counts, MAX_LEVELS, "indicator levels; raise min_category_rows"
    )
    levels = (Level(row.feature, row.category, row.n, row.events) for row in rows)
    return tuple(
        sorted(levels, key=lambda level: (features.index(level.feature), level.label))
    )


def level_index_array_expr(
    labels: Sequence[str],
    features: Sequence[str],
    levels: Sequence[Level],
    unseen: Sequence[tuple[str, str]] = (),
) -> str:
    """Return SQL mapping each label to its level index, defaulting to the rare level. ``unseen`` labels map to -1."""
    index_exprs = []
    for label, feature in zip(labels, features, strict=True):
        indices = {
            level.label: idx
            for idx, level in enumerate(levels)
            if level.feature == feature
        }
        mapping = {
            category: -1
            for unseen_feature, category in unseen
            if unseen_feature == feature
        } | indices
        index_exprs.append(
            map_codes(
                f"coalesce({label}, {literal(MISSING)})",
                mapping,
                indices.get(OTHER_RARE, -1),
            )
        )
    return f"CAST({array(index_exprs)} AS array<int>)"


@dataclass(frozen=True)
class DesignLayout:
    """Column layout of a design matrix: the intercept, the numeric features, then one indicator per level."""

    numeric: tuple[str, ...] = ()
    levels: tuple[Level, ...] = ()

    @property
    def terms(self) -> list[tuple[str, str]]:
        """The (feature, level) of each column after the intercept; the level is empty for numeric features."""
        return [(name, "") for name in self.numeric] + [
            (level.feature, level.label) for level in self.levels
        ]

    @property
    def features(self) -> list[str]:
        """The distinct input features, in column order."""
        return list(dict.fromkeys(feature for feature, _ in self.terms))

    def columns(self, features: Collection[str] | None = None) -> tuple[int, ...]:
        """Return the column indices of the intercept and the given features (all features by default)."""
        indices = (
            idx
            for idx, (feature, _) in enumerate(self.terms, 1)
            if features is None or feature in features
        )
        return (0, *indices)

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build a dense design matrix from a batch's ``numbers`` and ``indicators`` arrays."""
        level_offset = 1 + len(self.numeric)
        design = np.zeros((batch.num_rows, level_offset + len(self.levels)))
        design[:, 0] = 1.0
        if self.numeric:
            design[:, 1:level_offset] = as_matrix(batch, "numbers", len(self.numeric))
        if self.levels:
            indicators = batch.column("indicators")
            row_indices = get_parent_row_indices(indicators)
            level_indices = indicators.flatten().to_numpy()
            design[
                row_indices[level_indices >= 0],
                level_offset + level_indices[level_indices >= 0],
            ] = 1.0
        return design


@dataclass(frozen=True)
class DesignMatrix:
    """Encoded rows: key, ``split_name``, ``target``, imputed ``numbers`` and the active ``indicators``."""

    rows: DataFrame
    key: str
    layout: DesignLayout

    @property
    def identity(self) -> list[str]:
        """The columns returned alongside every score."""
        return [self.key, "split_name", "target"]

    def observations(self, *extra_exprs: str) -> DataFrame:
        """Return the training rows in the format that linear models expect."""
        return self.rows.filter(IS_FIT).selectExpr(
            "numbers", "indicators", "1 AS n", "target AS events", *extra_exprs
        )

    def vectors(self) -> DataFrame:
        """Return all rows with a ``features`` vector and a ``label`` for Spark ML. Indicators are encoded sparsely."""
        numeric_vector = array_to_vector(col("numbers"))
        rows = self.rows.withColumn("label", expr("double(target)"))
        if not self.layout.levels:
            return rows.select(
                *self.identity, "label", numeric_vector.alias("features")
            )
        dense_col = numeric_vector.alias(
            "dense", metadata={"ml_attr": {"num_attrs": len(self.layout.numeric)}}
        )
        rows = rows.select(
            *self.identity,
            "label",
            dense_col,
            expr("CAST(indicators AS array<string>) AS levels"),
        )
        vocabulary = [str(idx) for idx in range(len(self.layout.levels))]
        rows = CountVectorizerModel.from_vocabulary(
            vocabulary, "levels", "sparse"
        ).transform(rows)
        input_cols = ["dense", "sparse"] if self.layout.numeric else ["sparse"]
        rows = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            rows
        )
        metadata = {"ml_attr": {"num_attrs": len(self.layout.terms)}}
        return rows.select(*self.identity, "label", "features").withMetadata(
            "features", metadata
        )
