"""Fit imputation values, scaling statistics and category levels on the training rows, and apply them to all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import array, flag, literal
from riskloom.models.design import (
    IS_FIT,
    DesignMatrix,
    FeatureTable,
    DesignLayout,
    collect_levels,
    level_index_array_expr,
)
from riskloom.operators.batches import as_matrix, map_batches
from riskloom.operators.categories import (
    MISSING,
    count_categories,
    count_array_categories,
    pool_rare_categories,
    with_totals,
)
from riskloom.operators.distribution import (
    FEATURE_KEY,
    count_array_values,
    event_weight_exprs,
    compute_percentiles,
)
from riskloom.operators.frames import (
    aggregate,
    posexplode_array,
    with_columns,
    map_positions_to_features,
    string_array_expr,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import with_row_number
from riskloom.runtime import checkpoint, repartition_and_checkpoint, run_concurrently

# Categories with fewer training rows than this share one indicator.
MIN_CATEGORY_ROWS = 50
# Row count at which a category's default rate and the overall default rate get equal weight.
SMOOTHING = 20.0
# Maximum number of unseen categories to inline in an expression; above this, a join is used.
LISTED_UNSEEN = 4096


class Scaling(Enum):
    """Scaling method for imputed numeric features: the statistics to subtract and to divide by."""

    NONE = (None, None)
    STANDARD = ("center", "spread")
    MAX_ABS = (None, "max_abs")


def compute_imputed_statistics(counts: DataFrame) -> DataFrame:
    """Compute each non-constant feature's median and its statistics after median imputation.

    Sums are centred on the median, which lies within one standard deviation of the mean and so keeps
    them numerically stable.
    """
    medians = compute_percentiles(counts, FEATURE_KEY, {"fill_value": 50})
    imputation_exprs = {
        "filled": "coalesce(value, fill_value)",
        "deviation": "filled - fill_value",
    }

    def varies_expr(condition: str) -> str:
        return (
            f"min(IF({condition}, filled, NULL)) < max(IF({condition}, filled, NULL))"
        )

    sums = aggregate(
        with_columns(counts.join(broadcast(medians), "feature"), imputation_exprs),
        ["feature", "fill_value"],
        {
            "forms": "count(*)",
            "train_filled": "sum(IF(value IS NULL, n, 0))",
            "size": "double(sum(n))",
            "event_count": "double(sum(events))",
            "shift": "sum(n * deviation) / sum(n)",
            "event_deviations": "sum(events * deviation)",
            "raw_squares": "sum(n * deviation * deviation)",
            "largest": "max(abs(filled))",
            "varies": varies_expr("TRUE"),
            "varies_in_class": f"coalesce({varies_expr('events > 0')} OR {varies_expr('events < n')}, FALSE)",
        },
    )
    return sums.filter("forms > 1").selectExpr(
        "feature",
        "fill_value",
        "train_filled",
        "fill_value + shift AS center",
        "raw_squares - size * shift * shift AS total_squares",
        "IF(varies, sqrt(total_squares / size), 1D) AS spread",
        "IF(largest > 0, largest, 1D) AS max_abs",
        "event_deviations - event_count * shift AS event_excess",
        "size",
        "event_count",
        "varies_in_class",
    )


def count_fit_categories(table: FeatureTable) -> DataFrame:
    """Count training rows ``n`` (possibly zero) and ``events`` for every category of the table's text features."""
    return count_array_categories(
        table.rows,
        "labels",
        table.text,
        {"n": flag(IS_FIT), "events": f"IF({IS_FIT}, target, 0)"},
    )


def drop_constant_features(counts: DataFrame) -> DataFrame:
    """Filter :func:`count_fit_categories` output to categories seen in training, for features with more than one."""
    return with_totals(counts.filter("n > 0"), []).filter("levels > 1").drop("levels")


class FeatureEncoder:
    """Imputes, scales and one-hot encodes features using training-row statistics. Constant features are dropped."""

    def __init__(self, table: FeatureTable):
        self.table = table
        fit_jobs = {
            "numbers": self._learn_numbers,
            "labels": lambda: count_fit_categories(table),
        }
        self.numbers, self._all_labels = run_concurrently(
            table.rows.sparkSession, fit_jobs
        ).values()
        self.labels = drop_constant_features(self._all_labels)
        rows = self.numbers.collect() if self.numbers is not None else []
        self._statistics: list[Row] = sorted(
            rows, key=lambda row: table.numeric.index(row.feature)
        )

    def _learn_numbers(self) -> DataFrame | None:
        if not self.table.numeric:
            return None
        # The order of the counts affects floating-point rounding in the scales, and so how equivalent features rank.
        fit_rows = self.table.rows.filter(IS_FIT)
        counts = count_array_values(
            fit_rows,
            "numbers",
            self.table.numeric,
            event_weight_exprs("target"),
            tally=False,
        )
        return checkpoint(compute_imputed_statistics(counts))

    @property
    def numeric(self) -> tuple[str, ...]:
        """The retained numeric features, in table order."""
        return tuple(row.feature for row in self._statistics)

    def scaled_numbers(self, scaling: Scaling) -> str:
        """Return SQL for the array of retained numeric features, imputed and scaled."""
        if not self._statistics:
            return "CAST(array() AS array<double>)"

        def statistic_expr(statistic: str | None, default: str = "") -> str:
            return (
                f"{literal([row[statistic] for row in self._statistics])}[kept]"
                if statistic
                else default
            )

        positions = literal([self.table.numeric.index(name) for name in self.numeric])
        offset_stat, scale_stat = scaling.value
        imputed = f"coalesce(numbers[position], {statistic_expr('fill_value')})"
        scaled = f"({imputed} - {statistic_expr(offset_stat, '0D')}) / {statistic_expr(scale_stat, '1D')}"
        return f"transform({positions}, (position, kept) -> {scaled})"

    def _unseen(self) -> DataFrame:
        counts = with_columns(
            self._all_labels, {"category": f"coalesce(category, {literal(MISSING)})"}
        )
        return (
            aggregate(counts, ["feature", "category"], {"n": "sum(n)"})
            .filter("n = 0")
            .drop("n")
        )

    def _clear_unseen(self, rows: DataFrame) -> DataFrame:
        """Clear the indicators of unseen categories with a join, for when there are too many to inline."""
        key = self.table.key
        labels = posexplode_array(
            self.table.rows.filter(f"NOT {IS_FIT}"), "labels", [key]
        ).selectExpr(
            key,
            "position",
            "position AS slot",
            f"coalesce(value, {literal(MISSING)}) AS category",
        )
        matched = join_lookup(
            map_positions_to_features(labels, self.table.text),
            self._unseen(),
            ["feature", "category"],
            "inner",
        )
        flagged_rows = join_lookup(
            rows, aggregate(matched, [key], {"unseen": "collect_list(slot)"}), [key]
        )
        indicators_expr = "transform(indicators, (level, slot) -> IF(array_contains(unseen, slot), -1, level))"
        return with_columns(flagged_rows, {"indicators": indicators_expr}).drop(
            "unseen"
        )

    def _with_indicators(
        self, numbers: str, min_rows: int, unseen_as_rare: bool
    ) -> DesignMatrix:
        table = self.table
        levels = collect_levels(pool_rare_categories(self.labels, min_rows), table.text)
        unseen = [] if unseen_as_rare else self._unseen().take(LISTED_UNSEEN + 1)
        labels = [f"labels[{slot}]" for slot in range(len(table.text))]
        indicators = level_index_array_expr(
            labels, table.text, levels, unseen if len(unseen) <= LISTED_UNSEEN else ()
        )
        rows = with_columns(
            table.rows, {"numbers": numbers, "indicators": indicators}
        ).drop("labels")
        if len(unseen) > LISTED_UNSEEN:
            rows = self._clear_unseen(rows)
        return DesignMatrix(rows, table.key, DesignLayout(self.numeric, levels))

    def encoded(
        self,
        scaling: Scaling,
        min_rows: int = MIN_CATEGORY_ROWS,
        unseen_as_rare: bool = False,
    ) -> DesignMatrix:
        """Encode all rows. Null text becomes 'Missing'; unseen categories set no indicator unless treated as rare."""
        return self._with_indicators(
            self.scaled_numbers(scaling), min_rows, unseen_as_rare
        )

    def design(
        self,
        scaling: Scaling,
        min_rows: int = MIN_CATEGORY_ROWS,
        unseen_as_rare: bool = False,
    ) -> DesignMatrix:
        """Return the :meth:`encoded` rows, checkpointed for models that make multiple passes."""
        design = self.encoded(scaling, min_rows, unseen_as_rare)
        return replace(design, rows=repartition_and_checkpoint(design.rows))

    def packed(
        self,
        scaling: Scaling,
        min_rows: int = MIN_CATEGORY_ROWS,
        unseen_as_rare: bool = False,
    ) -> DesignMatrix:
        """Return :meth:`design` with ``numbers`` packed as bytes, for models that only read it as a matrix.

        Values are imputed and scaled per batch, and later passes avoid per-element conversion.
        """
        width = len(self.table.numeric)
        positions = np.array(list(map(self.table.numeric.index, self.numeric)), int)
        fill_values, offsets, scales = (
            (
                np.array([row[statistic] for row in self._statistics], float)
                if statistic
                else default
            )
            for statistic, default in zip(
                ("fill_value", *scaling.value), (None, 0.0, 1.0), strict=True
            )
        )

        def impute_and_scale(batch: pa.RecordBatch) -> np.ndarray:
            values = as_matrix(batch, "numbers", width)
            is_null = np.asarray(batch.column("numbers").flatten().is_null()).reshape(
                values.shape
            )
            return (
                np.where(
                    is_null.take(positions, 1), fill_values, values.take(positions, 1)
                )
                - offsets
            ) / scales

        raw = self._with_indicators("numbers", min_rows, unseen_as_rare)
        rows = map_batches(
            raw.rows,
            raw.rows.drop("numbers").columns,
            "numbers",
            impute_and_scale,
            packed=True,
        )
        return replace(raw, rows=repartition_and_checkpoint(rows))


def fit_category_codes(
    train: DataFrame, columns: Sequence[str], min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Assign each training category a zero-based ``ordinal_code`` and ``onehot_index``, in code point order.

    Categories with fewer than ``min_rows`` rows share the last one-hot index.
    """
    counts = count_categories(train, columns, null_as=MISSING)
    counts = with_totals(
        with_columns(counts, {"frequent": f"int(n >= {min_rows})"}), ["frequent"]
    )
    exploded = with_columns(
        counts,
        {
            "among_frequent": "explode(IF(frequent = 1, array(FALSE, TRUE), array(FALSE)))"
        },
    )
    return aggregate(
        with_row_number(exploded, ["feature", "among_frequent"], ["category"]),
        ["feature", "category"],
        {
            "ordinal_code": "int(max(IF(among_frequent, NULL, row_rank - 1)))",
            "onehot_index": "int(min(IF(among_frequent, row_rank - 1, frequent_total)))",
        },
    )


def apply_category_codes(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Return one row of codes per input row and text column; unseen categories get -1 and a null one-hot index."""
    labels = map_positions_to_features(
        posexplode_array(df, string_array_expr(columns), keep), columns
    )
    encoded = join_lookup(
        with_columns(labels, {"category": f"coalesce(value, {literal(MISSING)})"}),
        codes,
        ["feature", "category"],
    )
    return encoded.selectExpr(
        *keep, "feature", "coalesce(ordinal_code, -1) AS ordinal_code", "onehot_index"
    )


def target_encode(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    folds: int,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return one row per input row and text column, with its category's smoothed out-of-fold event rate.

    ``df`` has ``target`` and ``fold``, both null for new rows. Each row is encoded from the labelled rows outside
    its fold. Out-of-fold sums are stored as arrays: index 0 is used for new rows, and index k for rows in fold k.
    """
    labels = map_positions_to_features(
        posexplode_array(df, string_array_expr(columns), [*keep, "fold", "target"]),
        columns,
    )
    labels = with_columns(labels, {"category": f"coalesce(value, {literal(MISSING)})"})

    def out_of_fold_expr(agg_template: str) -> str:
        return array(
            agg_template.format(f"IF(fold <> {fold}, target, NULL)")
            for fold in range(folds + 1)
        )

    priors = df.selectExpr(out_of_fold_expr("avg({})")).first()[0]
    agg_exprs = {
        "sizes": out_of_fold_expr("count({})"),
        "events": out_of_fold_expr("sum({})"),
    }
    out_of_fold_counts = aggregate(
        labels.filter("fold IS NOT NULL"), ["feature", "category"], agg_exprs
    )
    fold_subscript = "[coalesce(fold, 0)]"
    return join_lookup(labels, out_of_fold_counts, ["feature", "category"]).selectExpr(
        *keep,
        "feature",
        "category",
        "fold",
        f"coalesce(sizes{fold_subscript}, 0) AS donor_rows",
        f"coalesce(events{fold_subscript}, 0) AS donor_defaults",
        f"{literal(float(smoothing))} AS smoothing",
        f"(donor_defaults + smoothing * double({literal(priors)}{fold_subscript})) / (donor_rows + smoothing) AS encoded",
    )
