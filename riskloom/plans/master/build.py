"""Build the master table by joining applicants to their history summaries.

Each history is aggregated to one row per customer before the join, which prevents fan-out and join skew.
The aggregations leave the summaries partitioned by customer, and the applicants are shuffled once to be
co-partitioned with them, so all six joins run in one stage. History tables that are bucketed by customer
need no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import (
    null_count,
    quote_identifier,
    safe_divide,
    row_summary_exprs,
)
from riskloom.operators.frames import with_columns
from riskloom.plans.master.applications import all_applicants, labelled_applicants
from riskloom.plans.master.histories import HISTORIES, HistorySpec
from riskloom.sources.schemas import CUSTOMER_KEY, EXTERNAL_SCORES, TARGET
from riskloom.sources.tables import RawTables, Tables

# Nulls are filled with 0 in summary columns whose name contains one of these, since no history means a zero count.
COUNT_LIKE_TOKENS = ("_count", "_sum", "_flag", "has_")

MODEL_FEATURES = {
    **{
        f"ml_ext_source_{name}": sql
        for name, sql in row_summary_exprs(EXTERNAL_SCORES).items()
    },
    "ml_credit_income_ratio": "app_credit_income_ratio",
    "ml_annuity_income_ratio": "app_annuity_income_ratio",
    "ml_goods_credit_ratio": "app_goods_credit_ratio",
    "ml_annuity_credit_ratio": safe_divide("amt_annuity", "amt_credit"),
}


def _pack_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = ", ".join(
        quote_identifier(column) for column in df.columns if column != CUSTOMER_KEY
    )
    return df.selectExpr(CUSTOMER_KEY, f"struct({fields}) AS {struct_name}")


def _unpack_field_expr(struct_expr: str, field: str) -> str:
    is_count_like = any(token in field for token in COUNT_LIKE_TOKENS)
    return (
        f"coalesce({struct_expr}.{field}, 0) AS {field}"
        if is_count_like
        else f"{struct_expr}.{field} AS {field}"
    )


def with_summaries(
    applicants: DataFrame, summaries: Mapping[HistorySpec, Sequence[DataFrame]]
) -> DataFrame:
    """Left-join each history's :meth:`~HistorySpec.summaries` to the applicants and add its presence flag.

    Each side is packed into one struct for the joins, so it is copied as a block rather than column by column.
    """
    master = _pack_struct(applicants, "applicant")
    select_exprs = [CUSTOMER_KEY, "applicant.*"]
    for history, (summary, *hot_key_summaries) in summaries.items():
        struct_expr = f"{history.prefix}summary"
        master = master.join(
            _pack_struct(summary, struct_expr).hint("merge"), CUSTOMER_KEY, "left"
        )
        for hot_key_summary in hot_key_summaries:
            master = master.join(
                broadcast(_pack_struct(hot_key_summary, f"pooled_{struct_expr}")),
                CUSTOMER_KEY,
                "left",
            )
            struct_expr = f"coalesce({struct_expr}, pooled_{struct_expr})"
        select_exprs += [
            _unpack_field_expr(struct_expr, name)
            for name in summary.columns
            if name != CUSTOMER_KEY
        ]
        select_exprs.append(
            f"int({struct_expr}.{summary.columns[1]} IS NOT NULL) AS {history.flag}"
        )
    return master.selectExpr(*select_exprs)


def with_histories(
    applicants: DataFrame, tables: Tables, histories: Iterable[HistorySpec]
) -> DataFrame:
    """Add the summary columns and presence flags of the given histories to the applicants."""
    return with_summaries(
        applicants, {history: history.summaries(tables) for history in histories}
    )


def build_full_master(tables: Tables) -> DataFrame:
    """Build the master table for all applicants, labelled and unlabelled."""
    return with_histories(all_applicants(tables), tables, HISTORIES.values())


def training_master(tables: Tables) -> DataFrame:
    """Build the master table for the labelled applicants."""
    return with_histories(labelled_applicants(tables), tables, HISTORIES.values())


def select_training_columns(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Select the key, target and given columns of the training master table, reading only the required histories."""
    output_columns = list(dict.fromkeys([CUSTOMER_KEY, TARGET, *columns]))
    applicants = labelled_applicants(tables)
    required_histories = [
        h
        for h in HISTORIES.values()
        if any(name.startswith((h.prefix, h.flag)) for name in output_columns)
    ]
    base_df = applicants.select(
        *(name for name in output_columns if name in applicants.columns)
    )
    return with_histories(base_df, tables, required_histories).select(*output_columns)


def with_model_features(master: DataFrame) -> DataFrame:
    """Add external score statistics, ratios, and the per-row missing-value count and rate to the master table."""
    features_df = with_columns(master, MODEL_FEATURES)
    input_columns = [
        name for name in features_df.columns if name not in (CUSTOMER_KEY, TARGET)
    ]
    missing_value_exprs = {
        "ml_missing_count": null_count(input_columns),
        "ml_missing_rate": f"ml_missing_count / {len(input_columns)}",
    }
    return with_columns(features_df, missing_value_exprs)


def customer_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table, with one row per applicant and 271 columns."""
    return build_full_master(RawTables(spark, data_dir))


def model_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``ml_`` features added to the master table for model training."""
    features_df = with_model_features(customer_master_build(spark, data_dir))
    return features_df.select(
        CUSTOMER_KEY,
        "is_train",
        TARGET,
        *(name for name in features_df.columns if name.startswith("ml_")),
    )
