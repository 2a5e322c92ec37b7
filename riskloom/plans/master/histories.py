"""Aggregate each of the six history tables to one row per customer.

All metrics use partial aggregation before the shuffle, so a hot key (a pooled account with a large share of
the rows) reaches its reducer as one row per task, or one per loan where distinct loans are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import clip, literal, safe_divide
from riskloom.operators.frames import Expressions, aggregate, with_columns
from riskloom.sources.schemas import (
    CUSTOMER_KEY,
    MISSING_DATE_SENTINEL,
    BUREAU_LOAN_KEY,
    PREVIOUS_LOAN_KEY,
)
from riskloom.sources.tables import RawTables, Tables

# Previous application date columns that hold the missing-date sentinel until the date is known.
SCHEDULE_DATES = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
IS_LATE = "days_entry_payment > days_instalment"
IS_UNDERPAID = "amt_payment < amt_instalment"
UTILIZATION = safe_divide("amt_balance", "amt_credit_limit_actual")

# Past dates are negative offsets, so the most recent is the maximum.
_AGG_TEMPLATES = {
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "max": "max({})",
    "min": "min({})",
    "recent": "max({})",
    "oldest": "min({})",
}


def _statistics(name: str, stats: str, of: str | None = None) -> dict[str, str]:
    return {
        f"{name}_{stat}": _AGG_TEMPLATES[stat].format(of or name)
        for stat in stats.split()
    }


def _status_count_exprs(
    column: str, statuses: list[str], suffix: str
) -> dict[str, str]:
    return {
        f"{status.lower().replace(' ', '_')}_{suffix}": f"count_if({column} = {literal(status)})"
        for status in statuses
    }


def _aggregate_by_customer(
    df: DataFrame, prefix: str, aggregations: Expressions, **ratios: tuple[str, str]
) -> DataFrame:
    """Compute the aggregations and (numerator, denominator) ratios per non-null customer key, as prefixed columns."""
    exprs = {
        **aggregations,
        **{
            name: safe_divide(aggregations[num], aggregations[denom])
            for name, (num, denom) in ratios.items()
        },
    }
    prefixed_exprs = {prefix + name: sql for name, sql in exprs.items()}
    return aggregate(
        df.filter(f"{CUSTOMER_KEY} IS NOT NULL"), [CUSTOMER_KEY], prefixed_exprs
    )


def summarise_bureau(tables: Tables) -> DataFrame:
    """Aggregate credit bureau loans per customer: counts by status, arrears, amounts and debt ratios."""
    aggregations = {
        "loan_count": "count(*)",
        **_status_count_exprs(
            "credit_active", ["Active", "Closed", "Bad debt"], "count"
        ),
        "overdue_loan_count": "count_if(credit_day_overdue > 0 OR amt_credit_sum_overdue > 0)",
        **_statistics("credit_day_overdue", "max mean"),
        **_statistics("days_credit", "recent oldest"),
        "enddate_future_count": "count_if(days_credit_enddate > 0)",
        **_statistics("amt_credit_sum", "sum mean max"),
        **_statistics("amt_debt", "sum mean", of="amt_credit_sum_debt"),
        **_statistics("amt_overdue", "sum max", of="amt_credit_sum_overdue"),
        **_statistics("credit_prolong", "sum", of="cnt_credit_prolong"),
        **_statistics(
            "debt_credit_ratio",
            "mean max",
            of=safe_divide("amt_credit_sum_debt", "amt_credit_sum"),
        ),
    }
    return _aggregate_by_customer(
        tables["bureau"],
        "bureau_",
        aggregations,
        active_rate=("active_count", "loan_count"),
        overdue_rate=("overdue_loan_count", "loan_count"),
        debt_to_credit_sum_ratio=("amt_debt_sum", "amt_credit_sum_sum"),
    )


# Monthly statuses '1' to '5' are increasing delinquency levels; closed, unknown and all other codes map to 0.
_DELINQUENCY_LEVEL = "IF(status IN ('1', '2', '3', '4', '5'), int(status), 0)"
# Maps each bureau balance metric to (aggregate expression, function that merges its partial results).
_BALANCE_AGGREGATIONS = {
    "month_count": ("count(months_balance)", "sum"),
    "months_balance_min": ("min(months_balance)", "min"),
    "months_balance_max": ("max(months_balance)", "max"),
    "overdue_month_count": (f"count_if({_DELINQUENCY_LEVEL} >= 1)", "sum"),
    "bad_status_month_count": (f"count_if({_DELINQUENCY_LEVEL} = 5)", "sum"),
    "max_status": (f"max({_DELINQUENCY_LEVEL})", "max"),
}


def _aggregate_balances_by(key: str, balances: DataFrame) -> DataFrame:
    return aggregate(
        balances,
        [key],
        {
            f"bb_{name}": agg_expr
            for name, (agg_expr, _) in _BALANCE_AGGREGATIONS.items()
        },
    )


def aggregate_balances_by_loan(balances: DataFrame) -> DataFrame:
    """Pre-aggregate monthly balances per bureau loan, reducing the rows before the join to customers."""
    return _aggregate_balances_by(BUREAU_LOAN_KEY, balances)


def merge_balances(partials: DataFrame) -> DataFrame:
    """Merge partial balance aggregates (per-loan results or earlier summaries) into one row per customer."""
    return _aggregate_by_customer(
        partials,
        "bb_",
        {
            name: f"{merge_func}(bb_{name})"
            for name, (_, merge_func) in _BALANCE_AGGREGATIONS.items()
        },
        overdue_month_rate=("overdue_month_count", "month_count"),
        bad_status_month_rate=("bad_status_month_count", "month_count"),
    )


def summarise_bureau_balance(tables: Tables) -> DataFrame:
    """Aggregate monthly bureau loan statuses per customer: months observed and months in arrears."""
    if CUSTOMER_KEY in tables["bureau_balance"].columns:
        return merge_balances(
            _aggregate_balances_by(CUSTOMER_KEY, tables["bureau_balance"])
        )
    loan_to_customer = (
        tables["bureau"].select(BUREAU_LOAN_KEY, CUSTOMER_KEY).hint("merge")
    )
    return merge_balances(
        aggregate_balances_by_loan(tables["bureau_balance"]).join(
            loan_to_customer, BUREAU_LOAN_KEY
        )
    )


def summarise_previous_applications(tables: Tables) -> DataFrame:
    """Aggregate previous applications to this lender per customer: outcomes, amounts, recency and sentinel dates."""
    aggregations = {
        "app_count": "count(*)",
        **_status_count_exprs(
            "name_contract_status",
            ["Approved", "Refused", "Canceled", "Unused offer"],
            "count",
        ),
        "zero_application_count": "count_if(coalesce(amt_application, 0) = 0)",
        "zero_credit_count": "count_if(coalesce(amt_credit, 0) = 0)",
        **_statistics("amt_application", "sum mean max"),
        **_statistics("amt_credit", "sum mean max"),
        **_statistics("amt_annuity", "mean"),
        **_statistics("days_decision", "recent oldest mean"),
        **_statistics(
            "credit_application_ratio",
            "mean",
            of=safe_divide("amt_credit", "amt_application"),
        ),
        **{
            f"{column}_{MISSING_DATE_SENTINEL}_flag_count": f"count_if({column} = {MISSING_DATE_SENTINEL})"
            for column in SCHEDULE_DATES
        },
    }
    return _aggregate_by_customer(
        tables["previous_application"],
        "prev_",
        aggregations,
        approval_rate=("approved_count", "app_count"),
        refusal_rate=("refused_count", "app_count"),
        canceled_rate=("canceled_count", "app_count"),
    )


_MONTHLY_AGGREGATIONS = {
    "month_count": "count(months_balance)",
    "prev_count": f"count(DISTINCT {PREVIOUS_LOAN_KEY})",
    **_statistics("months_balance", "recent oldest"),
}
_DPD_AGGREGATIONS = {
    "dpd_month_count": "count_if(sk_dpd > 0)",
    "dpd_def_month_count": "count_if(sk_dpd_def > 0)",
    **_statistics("sk_dpd", "max mean"),
    **_statistics("sk_dpd_def", "max mean"),
}


def summarise_pos_cash(tables: Tables) -> DataFrame:
    """Aggregate monthly POS and cash loan records per customer: statuses, days past due and remaining instalments."""
    aggregations = {
        **_MONTHLY_AGGREGATIONS,
        **_status_count_exprs(
            "name_contract_status", ["Active", "Completed", "Demand"], "month_count"
        ),
        **_DPD_AGGREGATIONS,
        **_statistics("cnt_instalment", "mean max"),
        **_statistics("cnt_instalment_future", "mean min"),
        "future_gt_total_count": "count_if(cnt_instalment_future > cnt_instalment)",
    }
    return _aggregate_by_customer(
        tables["pos_cash_balance"],
        "pos_",
        aggregations,
        dpd_month_rate=("dpd_month_count", "month_count"),
        dpd_def_month_rate=("dpd_def_month_count", "month_count"),
    )


def summarise_installments(tables: Tables) -> DataFrame:
    """Aggregate instalments per customer: late, early, partial and missing payments, and amounts paid versus due."""
    payments = with_columns(
        tables["installments_payments"],
        {"delay": "bigint(days_entry_payment) - days_instalment"},
    )
    aggregations = {
        "payment_count": "count(num_instalment_number)",
        "prev_count": f"count(DISTINCT {PREVIOUS_LOAN_KEY})",
        "late_payment_count": f"count_if({IS_LATE})",
        "underpayment_count": f"count_if({IS_UNDERPAID})",
        "payment_missing_count": "count_if(days_entry_payment IS NULL)",
        **_statistics("days_late_positive", "sum mean", of=clip("delay", low=0)),
        "days_late_positive_max": f"try_cast(max({clip('delay', low=0)}) AS int)",
        **_statistics("days_early_positive", "mean", of=clip("-delay", low=0)),
        **_statistics("amt_instalment", "sum mean"),
        **_statistics("amt_payment", "sum mean"),
        **_statistics(
            "payment_ratio", "mean min", of=safe_divide("amt_payment", "amt_instalment")
        ),
    }
    return _aggregate_by_customer(
        payments,
        "inst_",
        aggregations,
        late_payment_rate=("late_payment_count", "payment_count"),
        underpayment_rate=("underpayment_count", "payment_count"),
        total_payment_ratio=("amt_payment_sum", "amt_instalment_sum"),
    )


def summarise_credit_cards(tables: Tables) -> DataFrame:
    """Aggregate monthly credit card records per customer: balances, utilization, drawings, payments and days past due."""
    aggregations = {
        **_MONTHLY_AGGREGATIONS,
        **_status_count_exprs(
            "name_contract_status", ["Active", "Completed"], "month_count"
        ),
        "zero_limit_month_count": "count_if(coalesce(amt_credit_limit_actual, 0) = 0)",
        "utilization_gt_1_month_count": f"count_if({UTILIZATION} > 1)",
        "negative_balance_month_count": "count_if(amt_balance < 0)",
        **_statistics("amt_balance", "mean max sum"),
        **_statistics("credit_limit", "mean max", of="amt_credit_limit_actual"),
        **_statistics("utilization", "mean max", of=UTILIZATION),
        **_statistics("drawings_current", "sum mean", of="amt_drawings_current"),
        **_statistics("payment_current", "sum mean", of="amt_payment_current"),
        **_statistics("total_receivable", "mean max", of="amt_total_receivable"),
        **_DPD_AGGREGATIONS,
    }
    return _aggregate_by_customer(
        tables["credit_card_balance"],
        "cc_",
        aggregations,
        zero_limit_month_rate=("zero_limit_month_count", "month_count"),
        utilization_gt_1_month_rate=("utilization_gt_1_month_count", "month_count"),
        dpd_month_rate=("dpd_month_count", "month_count"),
    )


class HistorySpec(NamedTuple):
    """A history table's aggregation function, column prefix, presence flag and expected unique key.

    The first metric column of a summary is a count, so it is never null.
    """

    summarise: Callable[[Tables], DataFrame]
    prefix: str
    flag: str
    record_key: tuple[str, ...]

    def summaries(self, tables: Tables) -> list[DataFrame]:
        """Return a single summary or, for a bucketed table, one for the buckets and one for its few hot keys, if any."""
        table_name = next(
            name for name, history in HISTORIES.items() if history == self
        )
        parts = tables.parts(table_name) if isinstance(tables, RawTables) else None
        return (
            [self.summarise({table_name: part}) for part in parts if part]
            if parts
            else [self.summarise(tables)]
        )


HISTORIES = {
    "bureau": HistorySpec(
        summarise_bureau, "bureau_", "has_bureau_history", (BUREAU_LOAN_KEY,)
    ),
    "bureau_balance": HistorySpec(
        summarise_bureau_balance,
        "bb_",
        "has_bureau_balance_history",
        (BUREAU_LOAN_KEY, "months_balance"),
    ),
    "previous_application": HistorySpec(
        summarise_previous_applications,
        "prev_",
        "has_previous_application",
        (PREVIOUS_LOAN_KEY,),
    ),
    "pos_cash_balance": HistorySpec(
        summarise_pos_cash,
        "pos_",
        "has_pos_cash_history",
        (PREVIOUS_LOAN_KEY, "months_balance"),
    ),
    "installments_payments": HistorySpec(
        summarise_installments,
        "inst_",
        "has_installment_history",
        (PREVIOUS_LOAN_KEY, "num_instalment_number"),
    ),
    "credit_card_balance": HistorySpec(
        summarise_credit_cards,
        "cc_",
        "has_credit_card_history",
        (PREVIOUS_LOAN_KEY, "months_balance"),
    ),
}


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features from credit bureau loans (loans from other lenders)."""
    return summarise_bureau(RawTables(spark, data_dir))


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer delinquency features from monthly bureau balances."""
    return summarise_bureau_balance(RawTables(spark, data_dir))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features from previous applications."""
    return summarise_previous_applications(RawTables(spark, data_dir))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features from point-of-sale (POS) and cash loans."""
    return summarise_pos_cash(RawTables(spark, data_dir))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features from instalment payments."""
    return summarise_installments(RawTables(spark, data_dir))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features from credit card balances."""
    return summarise_credit_cards(RawTables(spark, data_dir))
