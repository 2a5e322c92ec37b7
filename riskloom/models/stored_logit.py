"""A logistic regression model persisted with its preprocessing parameters, for scoring in another session."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import (
    array,
    literal,
    logistic,
    quote_identifier,
    total,
)
from riskloom.models.design import DesignLayout
from riskloom.models.encoding import FeatureEncoder
from riskloom.operators.categories import MISSING, OTHER_RARE
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    map_positions_to_features,
    require_columns,
    string_array_expr,
)
from riskloom.operators.joins import join_lookup
from riskloom.runtime import create_local_df
from riskloom.sources import files
from riskloom.sources.tables import MissingInputError

# Acts as a commit marker: written last and deleted on overwrite, so a model without it is incomplete.
_METADATA_FILE = "_MODEL.json"
_CATEGORIES_SCHEMA = "feature string, category string, coefficient double"


class NumericFeature(NamedTuple):
    """A numeric feature's imputation value, scaling parameters and coefficient on the standardised scale."""

    feature: str
    fill_value: float
    center: float
    spread: float
    coefficient: float


@dataclass(frozen=True)
class StoredLogit:
    """A model's intercept, numeric and categorical features, and coefficient for each category seen in training.

    Categories are stored in a DataFrame because the number of rare ones grows with the data. A feature's rare
    categories share one coefficient; unseen categories contribute nothing to the score.
    """

    intercept: float
    numbers: Sequence[NumericFeature]
    texts: Sequence[str]
    categories: DataFrame

    @classmethod
    def of(
        cls, encoder: FeatureEncoder, layout: DesignLayout, coefficients: np.ndarray
    ) -> StoredLogit:
        """Build a model from an encoder and the coefficients fitted on its standardised design matrix."""
        coefficients_by_term = dict(
            zip(layout.terms, coefficients[1:].tolist(), strict=True)
        )
        numeric_stats = (
            encoder.numbers.select(*NumericFeature._fields[:-1]).collect()
            if layout.numeric
            else []
        )
        numeric_features = [
            NumericFeature(*row, coefficients_by_term[row.feature, ""])
            for row in sorted(numeric_stats)
        ]

        level_rows = (
            (
                level.feature,
                level.label,
                coefficients_by_term[level.feature, level.label],
            )
            for level in layout.levels
        )
        levels_df = create_local_df(
            encoder.labels.sparkSession, level_rows, _CATEGORIES_SCHEMA
        )
        rare_df = levels_df.filter(f"category = {literal(OTHER_RARE)}").selectExpr(
            "feature", "coefficient AS shared"
        )
        observed_df = encoder.labels.selectExpr(
            "feature", f"coalesce(category, {literal(MISSING)}) AS category"
        ).distinct()
        observed_df = observed_df.join(
            broadcast(levels_df), ["feature", "category"], "left"
        )
        observed_df = observed_df.join(broadcast(rare_df), "feature", "left")
        categories_df = observed_df.selectExpr(
            "feature", "category", "coalesce(coefficient, shared) AS coefficient"
        )
        return cls(
            float(coefficients[0]), numeric_features, encoder.table.text, categories_df
        )

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting its contents."""
        self.categories.write.mode("overwrite").parquet(model_dir)
        numeric_features = [feature._asdict() for feature in self.numbers]
        metadata_json = json.dumps(
            {
                "intercept": self.intercept,
                "numbers": numeric_features,
                "texts": self.texts,
            },
            indent=1,
        )
        files.write_text(
            self.categories.sparkSession, f"{model_dir}/{_METADATA_FILE}", metadata_json
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StoredLogit:
        """Load the model from ``model_dir``. Raise ``MissingInputError`` if it is missing or partially written."""
        metadata_path = f"{model_dir}/{_METADATA_FILE}"
        try:
            metadata = json.loads(
                files.read_text(spark, metadata_path)
                if files.exists(spark, metadata_path)
                else ""
            )
        except json.JSONDecodeError:
            raise MissingInputError(
                f"there is no complete model at {model_dir}; train one first"
            ) from None
        numeric_features = [NumericFeature(**fields) for fields in metadata["numbers"]]
        categories_df = spark.read.schema(_CATEGORIES_SCHEMA).parquet(str(model_dir))
        return cls(
            metadata["intercept"], numeric_features, metadata["texts"], categories_df
        )

    def score(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``key_cols``, which must uniquely identify each row, and the predicted probability as ``score``."""
        numeric_cols = [numeric_feature.feature for numeric_feature in self.numbers]
        require_columns(df, [*numeric_cols, *self.texts], "the table of model inputs")
        term_template = "(coalesce(double({}), {}) - {}) / {} * {}"
        numeric_terms = [
            term_template.format(quote_identifier(feature), *map(literal, params))
            for feature, *params in self.numbers
        ]
        numeric_margin_expr = total([literal(self.intercept), *numeric_terms])

        labels_df = df.selectExpr(
            *key_cols,
            f"{numeric_margin_expr} AS of_numbers",
            f"{string_array_expr(self.texts)} AS labels",
        )
        labels_df = labels_df.selectExpr(
            *key_cols, "of_numbers", "posexplode_outer(labels) AS (position, category)"
        )
        labels_df = map_positions_to_features(
            with_columns(labels_df, {"slot": "position"}).fillna(MISSING, ["category"]),
            self.texts,
        )
        # Sum in a fixed order so that a row's score does not depend on which other rows are scored with it.
        category_terms_expr = array(
            f"max(IF(slot = {idx}, coefficient, NULL))"
            for idx in range(len(self.texts))
        )
        margin_expr = f"aggregate({category_terms_expr}, of_numbers, (sum, term) -> sum + coalesce(term, 0D))"
        joined_df = join_lookup(labels_df, self.categories, ["feature", "category"])
        return aggregate(
            joined_df, [*key_cols, "of_numbers"], {"score": logistic(margin_expr)}
        ).drop("of_numbers")
