"""Review cases for analysts: the champion model's score, plus red flags that explain a case and can escalate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from riskloom.evaluation.discrimination import build_leaderboard
from riskloom.evaluation.thresholds import AUTO_APPROVE, compute_band_cutoffs, decision
from riskloom.functions.expressions import flag, literal, round_for_comparison, total
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ranking import with_row_number
from riskloom.plans.governance.tables import read_scores
from riskloom.plans.master.applications import all_applicants
from riskloom.plans.master.build import with_histories
from riskloom.plans.master.histories import HISTORIES
from riskloom.runtime import run_concurrently, store
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables, Tables

# A red flag is raised when a master column exceeds its threshold. Any severe flag forces a strict review.
SEVERE_FLAGS = {
    "card_over_limit": ("cc_utilization_mean", 1.0),
    "often_refused": ("prev_refusal_rate", 0.5),
    "often_late": ("inst_late_payment_rate", 0.5),
}
RED_FLAGS = {**SEVERE_FLAGS, "high_burden": ("app_annuity_income_ratio", 0.2)}
HIGH_PRIORITY_FLAGS = 2

_FLAG_HISTORIES = (
    "credit_card_balance",
    "previous_application",
    "installments_payments",
)
_IS_STRICT = "score_band = 'STRICT_REVIEW_OR_REJECT'"


def compute_red_flags(tables: Tables) -> DataFrame:
    """Return each applicant's comma-separated ``red_flags``, ``flag_count`` and ``is_severe`` indicator."""
    applicants = all_applicants(tables).select(
        CUSTOMER_KEY, "is_train", "app_annuity_income_ratio"
    )
    master = with_histories(
        applicants, tables, [HISTORIES[name] for name in _FLAG_HISTORIES]
    )
    conditions = {
        name: f"{round_for_comparison(column)} > {literal(threshold)}"
        for name, (column, threshold) in RED_FLAGS.items()
    }
    flag_names_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return master.selectExpr(
        CUSTOMER_KEY,
        "is_train",
        f"concat_ws(',', {flag_names_sql}) AS red_flags",
        f"{total([flag(condition) for condition in conditions.values()])} AS flag_count",
        f"{total([flag(conditions[name]) for name in SEVERE_FLAGS])} > 0 AS is_severe",
    )


def assign_champion_bands(scores: DataFrame) -> DataFrame:
    """Return the champion's scores with a ``score_band`` based on validation cut-offs. Empty if there is no champion."""
    champion = build_leaderboard(scores).filter("league_rank = 1").first()
    champion_scores = scores.filter(
        f"model_id = {literal(champion and champion.model_id)}"
    )
    band_expr = "'UNSCORED'"
    if cutoffs := compute_band_cutoffs(
        champion_scores.filter("split_name = 'validation'")
    ).first():
        thresholds = cutoffs.strict_cutoff, cutoffs.review_cutoff
        band_expr = f"IF(score IS NULL, {band_expr}, {decision(*(f'score >= {literal(threshold)}' for threshold in thresholds))})"
    return champion_scores.selectExpr(
        CUSTOMER_KEY, "split_name", TARGET, "score", f"{band_expr} AS score_band"
    )


def route_cases(cases: DataFrame) -> DataFrame:
    """Add ``route`` and ``high_priority`` based on red flags and score band. Unscored cases are never fast-tracked."""
    route_expr = f"""CASE
        WHEN is_severe OR {_IS_STRICT} THEN 'STRICT_REVIEW'
        WHEN score_band = {literal(AUTO_APPROVE)} THEN 'FAST_TRACK'
        ELSE 'STANDARD_REVIEW'
    END"""
    filled_cases = cases.fillna({"score_band": "UNSCORED", "flag_count": 0})
    return with_columns(
        filled_cases,
        {
            "route": route_expr,
            "high_priority": f"{_IS_STRICT} AND flag_count >= {HIGH_PRIORITY_FLAGS}",
        },
    )


def summarise_route_outcomes(cases: DataFrame) -> DataFrame:
    """Compute the customer count, default rate and share of all defaults per route from labelled, routed cases."""
    aggregations = {
        "customers": "count(*)",
        "defaults": f"count_if({TARGET} = 1)",
        "default_rate": f"avg({TARGET})",
    }
    return with_columns(
        aggregate(cases, ["route"], aggregations),
        {"default_share": "try_divide(defaults, sum(defaults) OVER ())"},
    )


def red_flag_review_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the review case list: each test applicant's score, red flags, route and queue position within the route.

    Writes the list, plus the per-route outcomes of applying the same rules to the champion's validation split.
    """
    reports = Reports(spark, output_dir)
    tasks = {
        "flags": lambda: store(compute_red_flags(RawTables(spark, data_dir))),
        "bands": lambda: assign_champion_bands(read_scores(spark, data_dir)),
    }
    flags, bands = run_concurrently(spark, tasks).values()
    validation_cases = bands.filter("split_name = 'validation'").join(
        flags.hint("merge"), CUSTOMER_KEY, "left"
    )
    reports.csv(
        "validation_routes", summarise_route_outcomes(route_cases(validation_cases))
    )

    test_cases = flags.filter("is_train = 0").join(
        bands.filter("split_name = 'test'").hint("merge"), CUSTOMER_KEY, "left"
    )
    ranked_cases = with_row_number(
        route_cases(test_cases), ["route"], [desc_nulls_last("score"), CUSTOMER_KEY]
    )
    columns = (
        CUSTOMER_KEY,
        "score",
        "score_band",
        "red_flags",
        "flag_count",
        "route",
        "high_priority",
    )
    return reports.keep(
        "review_cases",
        ranked_cases.selectExpr(*columns, "bigint(row_rank) AS queue_position"),
    )
