"""Build the risk dashboard datasets: customer table, KPIs, segment pages and heat maps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.binning import bin_right_closed
from riskloom.functions.expressions import literal, round_for_comparison
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    explode_records,
    union_all,
)
from riskloom.plans.diagnostics.risk import write_interactions
from riskloom.plans.diagnostics.segments import (
    AFFORDABILITY_BANDS,
    PASSTHROUGH_CATEGORIES,
    CREDIT_HISTORY_BANDS,
    PAYMENT_BANDS,
    SIGNAL_BANDS,
    SIGNAL_SCORES,
    build_diagnostic_dataset_from_raw,
)
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import TARGET


class Signal(NamedTuple):
    """Binning spec for a risk signal: upper bin edges and an optional has-history flag column."""

    edges: Sequence[float]
    history: str | None = None

    def band(self, column: str) -> str:
        """Return a SQL expression that bins a master column into '1', '2', ..., 'No history' or 'Missing'."""
        labels = [str(number) for number in range(1, len(self.edges) + 2)]
        band_expr = bin_right_closed(
            round_for_comparison(column), self.edges, labels, "Missing"
        )
        return (
            f"IF({self.history} = 0, 'No history', {band_expr})"
            if self.history
            else band_expr
        )


CORE_SIGNALS = {
    "app_credit_income_ratio": Signal([1, 2, 4, 6, 10]),
    "app_annuity_income_ratio": Signal([0.1, 0.2, 0.3, 0.4, 0.6]),
    "prev_refusal_rate": Signal([0, 0.25, 0.5, 0.75], "has_previous_application"),
    "inst_late_payment_rate": Signal([0, 0.05, 0.2, 0.5], "has_installment_history"),
    "cc_utilization_mean": Signal([0, 0.3, 0.7, 1], "has_credit_card_history"),
}
# Segment variables shown on each dashboard page.
PAGES = {
    "profile": (
        "diag_age_group",
        *(f"diag_{name}" for name in PASSTHROUGH_CATEGORIES),
        "diag_occupation_group",
    ),
    "affordability": tuple(AFFORDABILITY_BANDS),
    "credit_history": tuple(CREDIT_HISTORY_BANDS),
    "payment": tuple(PAYMENT_BANDS),
    "risk": tuple(SIGNAL_SCORES),
}

_AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity")
_INCIDENT_COLUMNS = {
    "late": "inst_late_payment_count",
    "overdue": "bureau_overdue_loan_count",
    "refusal": "prev_refused_count",
}
_SHARE_CONDITIONS = {
    **{name: f"{column} > 0" for name, column in _INCIDENT_COLUMNS.items()},
    "high_risk": f"diag_risk_signal_group = {literal(SIGNAL_BANDS.labels[2])}",
    "very_high_risk": f"diag_risk_signal_group = {literal(SIGNAL_BANDS.labels[3])}",
}
_DEFAULT_RATE_AGGS = {
    "customers": "count(*)",
    "defaults": f"count_if({TARGET} = 1)",
    "default_rate": f"try_divide(count_if({TARGET} = 1), count(*))",
}
_PROFILE_AGGS = {
    "avg_credit": "avg(amt_credit)",
    "avg_annuity": "avg(amt_annuity)",
    **{
        f"{name}_share": f"try_divide(count_if({condition}), count(*))"
        for name, condition in _SHARE_CONDITIONS.items()
    },
}


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled applicant with the target, amounts, segments, core signals and their bands."""
    history_flags = [
        signal.history for signal in CORE_SIGNALS.values() if signal.history
    ]
    dataset = build_diagnostic_dataset_from_raw(
        spark,
        data_dir,
        [*_AMOUNT_COLUMNS, *_INCIDENT_COLUMNS.values(), *CORE_SIGNALS, *history_flags],
    )
    return with_columns(
        dataset,
        {f"{name}_band": signal.band(name) for name, signal in CORE_SIGNALS.items()},
    )


def headline_figures(customers: DataFrame) -> DataFrame:
    """Compute KPIs for the portfolio and for each core signal band from a materialised customer table."""
    band_records = (
        {"signal": literal(name), "band": f"{name}_band"} for name in CORE_SIGNALS
    )
    band_kpis = aggregate(
        explode_records(customers, ["*"], band_records),
        ["signal", "band"],
        _DEFAULT_RATE_AGGS | _PROFILE_AGGS,
    )
    portfolio_kpis = checkpoint(
        aggregate(
            customers,
            [],
            {"signal": "'portfolio'", "band": "'All'"}
            | _DEFAULT_RATE_AGGS
            | _PROFILE_AGGS,
        )
    )
    risk_index_expr = f"try_divide(default_rate, double({literal(portfolio_kpis.first().default_rate)})) AS risk_index"
    return union_all([band_kpis, portfolio_kpis]).selectExpr(
        "signal", "band", *_DEFAULT_RATE_AGGS, risk_index_expr, *_PROFILE_AGGS
    )


def _write_pages(customers: DataFrame, reports: Reports) -> None:
    segment_records = (
        {"page": literal(page), "variable": literal(name), "segment": f"string({name})"}
        for page, names in PAGES.items()
        for name in names
    )
    default_rates = checkpoint(
        aggregate(
            explode_records(customers, [TARGET], segment_records),
            ["page", "variable", "segment"],
            _DEFAULT_RATE_AGGS,
        )
    )
    for page in PAGES:
        reports.csv(
            f"{page}_page",
            default_rates.filter(f"page = '{page}'")
            .drop("page")
            .orderBy("variable", "segment"),
        )


def dashboard_data_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the risk dashboard datasets and return the KPIs for the portfolio and each signal band.

    The customer table is written first and is the source for the KPIs, segment pages and heat maps.
    """
    reports = Reports(spark, output_dir)
    customers = reports.parquet("dashboard_customers", customer_table(spark, data_dir))
    tasks = {
        "figures": lambda: reports.keep(
            "headline_figures", headline_figures(customers).orderBy("signal", "band")
        ),
        "pages": partial(_write_pages, customers, reports),
        "heat_maps": partial(write_interactions, customers, reports),
    }
    return run_concurrently(spark, tasks)["figures"]
