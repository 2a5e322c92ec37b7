"""Tests on small synthetic tables, with expected values computed by hand from the business rules."""

import pandas as pd
import pytest

from riskloom.evaluation.thresholds import build_threshold_table, with_error_rates
from riskloom.models.encoding import FeatureEncoder, Scaling
from riskloom.operators.distribution import count_column_values
from riskloom.plans.descriptive.tables import (
    profile_continuous_features,
    with_percentages_and_range,
)
from riskloom.plans.diagnostics import segments
from riskloom.plans.diagnostics.comparison import compare_models
from riskloom.plans.master.build import with_histories
from riskloom.plans.master.histories import HISTORIES
from riskloom.runtime import create_local_df
from riskloom.sources.schemas import SCHEMAS, to_ddl

# In each history table, customer 1 has four rows and customer 2 has one row with only the IDs populated.
INPUT_COLUMNS = {
    "bureau": {
        "sk_id_bureau": [10, 11, 12, 13, 20],
        "credit_active": ["Active", "active", "Closed", "Bad debt"],
        "days_credit": [-100, -900, -400, None],
        "credit_day_overdue": [0, 30, None, 0],
        "days_credit_enddate": [200, 0, -5, None],
        "cnt_credit_prolong": [1, 2, None, 0],
        "amt_credit_sum": [1000, 0, 500, None],
        "amt_credit_sum_debt": [250, 50, 375, None],
        "amt_credit_sum_overdue": [0, 0, 40, None],
    },
    "bureau_balance": {
        "sk_id_bureau": [10, 10, 11, 11, 20, 99],
        "months_balance": [-1, -2, -7, None, None, -3],
        "status": ["1", "C", "1 ", "5", None, "5"],
    },
    "previous_application": {
        "sk_id_prev": [1, 2, 3, 4, 5],
        "name_contract_status": ["Approved", "Refused", "Refused", "Unused offer"],
        "amt_application": [100, 0, 200, None],
        "amt_credit": [120, 60, 0, 20],
        "days_decision": [-10, -20, -60, None],
        "days_first_due": [365243, 365243, -3, None],
    },
    "pos_cash_balance": {
        "sk_id_prev": [1, 1, 1, 2, 5],
        "months_balance": [-1, -1, None, None],
        "name_contract_status": ["Active", "Active", "Demand", "Completed"],
        "cnt_instalment": [12, 12, 6, None],
        "cnt_instalment_future": [13, 12, 2, 5],
        "sk_dpd": [5, 5, 2, 0],
        "sk_dpd_def": [0, 3, None, 0],
    },
    "installments_payments": {
        "sk_id_prev": [1, 1, 1, 2, 5],
        "num_instalment_number": [1, 2, 3, 1],
        "days_instalment": [-90, -60, -30, -30],
        "days_entry_payment": [-84, -63, None, -30],
        "amt_instalment": [100, 100, 100, 0],
        "amt_payment": [50, 150, None, 10],
    },
    "credit_card_balance": {
        "sk_id_prev": [7, 7, 7, 7, 8],
        "months_balance": [-1, -2, -3, -4],
        "amt_balance": [150, 100, -10, 60],
        "amt_credit_limit_actual": [100, 100, 0, None],
        "amt_payment_current": [20, None, None, 10],
        "sk_dpd": [0, 9, 0, None],
    },
}
# Expected aggregates as (customer 1, customer 2), keyed by column name without the history prefix.
EXPECTED = {
    "bureau": {
        "loan_count": (4, 1),
        "active_count": (1, 0),
        "bad_debt_count": (1, 0),
        "overdue_loan_count": (2, 0),
        "enddate_future_count": (1, 0),
        "credit_day_overdue_mean": (10, None),
        "days_credit_recent": (-100, None),
        "days_credit_oldest": (-900, None),
        "amt_credit_sum_sum": (1500, 0),
        "amt_credit_sum_mean": (500, None),
        "credit_prolong_sum": (3, 0),
        "debt_credit_ratio_mean": (0.5, None),
        "debt_credit_ratio_max": (0.75, None),
        "overdue_rate": (0.5, 0),
        "debt_to_credit_sum_ratio": (0.45, None),
    },
    "bureau_balance": {
        "month_count": (3, 0),
        "months_balance_min": (-7, None),
        "months_balance_max": (-1, None),
        "overdue_month_count": (2, 0),
        "bad_status_month_count": (1, 0),
        "max_status": (5, 0),
        "overdue_month_rate": (2 / 3, None),
    },
    "previous_application": {
        "app_count": (4, 1),
        "unused_offer_count": (1, 0),
        "zero_application_count": (2, 1),
        "zero_credit_count": (1, 1),
        "amt_application_mean": (100, None),
        "amt_credit_sum": (200, 0),
        "days_decision_recent": (-10, None),
        "days_decision_mean": (-30, None),
        "credit_application_ratio_mean": (0.6, None),
        "days_first_due_365243_flag_count": (2, 0),
        "approval_rate": (0.25, 0),
        "refusal_rate": (0.5, 0),
    },
    "pos_cash_balance": {
        "month_count": (2, 0),
        "prev_count": (2, 1),
        "demand_month_count": (1, 0),
        "sk_dpd_mean": (3, None),
        "sk_dpd_def_mean": (1, None),
        "cnt_instalment_mean": (10, None),
        "cnt_instalment_future_min": (2, None),
        "future_gt_total_count": (1, 0),
        "dpd_month_rate": (1.5, None),
        "dpd_def_month_rate": (0.5, None),
    },
    "installments_payments": {
        "payment_count": (4, 0),
        "prev_count": (2, 1),
        "payment_missing_count": (1, 1),
        "days_late_positive_sum": (6, 0),
        "days_late_positive_mean": (2, None),
        "days_early_positive_mean": (1, None),
        "amt_payment_mean": (70, None),
        "payment_ratio_mean": (1, None),
        "payment_ratio_min": (0.5, None),
        "late_payment_rate": (0.25, None),
        "underpayment_rate": (0.25, None),
        "total_payment_ratio": (0.7, None),
    },
    "credit_card_balance": {
        "month_count": (4, 0),
        "zero_limit_month_count": (2, 1),
        "utilization_gt_1_month_count": (1, 0),
        "negative_balance_month_count": (1, 0),
        "amt_balance_sum": (300, 0),
        "utilization_mean": (1.25, None),
        "utilization_max": (1.5, None),
        "payment_current_mean": (15, None),
        "sk_dpd_mean": (3, None),
        "zero_limit_month_rate": (0.5, None),
        "dpd_month_rate": (0.25, None),
    },
}
BANDS = {
    bands.column: bands
    for group in (
        segments.AFFORDABILITY_BANDS,
        segments.CREDIT_HISTORY_BANDS,
        segments.PAYMENT_BANDS,
    )
    for bands in (segments.AGE_BANDS, *group.values())
}
BAND_BOUNDARY_CASES = {
    "app_age_years": {
        30: "1. <=30",
        30.01: "2. 31-40",
        60: "4. 51-60",
        60.01: "5. 61+",
        None: "Unknown",
    },
    "bureau_active_count": {
        0: "0 active",
        1: "1 active",
        3: "2-3 active",
        4: ">3 active",
    },
    "bureau_debt_to_credit_sum_ratio": {
        -1: "No bureau debt",
        0.25: "<=25%",
        1: "50%-100%",
        1.01: ">100%",
    },
    "prev_refusal_rate": {
        0: "0% refusal",
        0.25: "<=25% refusal",
        0.5: "25%-50% refusal",
        0.51: ">50% refusal",
    },
    "inst_late_payment_rate": {
        None: "No late payment",
        0.1: "Late <=10%",
        0.1 + 0.2: "Late 10%-30%",
        0.4: "Late >30%",
    },
    "inst_payment_ratio_mean": {
        0.8: "<80% paid",
        1: "80%-100% paid",
        1.05: "Full/near full paid",
        None: "Unknown",
    },
    "cc_utilization_mean": {
        0: "Zero/no utilization",
        0.7: "30%-70%",
        1: "70%-100%",
        1.01: ">100%",
        None: "Unknown",
    },
}


@pytest.fixture(scope="module")
def tables(spark):
    def build_table(name, data):
        columns = [
            {"sk_id_curr": [1, 1, 1, 1, 2], **data}.get(column, [])
            for column in SCHEMAS[name]
        ]
        rows = (
            [values[i] if i < len(values) else None for values in columns]
            for i in range(6)
        )
        return create_local_df(spark, rows, to_ddl(SCHEMAS[name]))

    return {name: build_table(name, data) for name, data in INPUT_COLUMNS.items()}


@pytest.mark.parametrize("name", HISTORIES)
def test_history_aggregates(tables, name):
    history = HISTORIES[name]
    customers = history.summarise(tables).orderBy("sk_id_curr").collect()
    assert [row.sk_id_curr for row in customers] == [1, 2]
    for metric, expected in EXPECTED[name].items():
        assert tuple(
            row[history.prefix + metric] for row in customers
        ) == pytest.approx(expected), metric


def test_master_nulls_are_zero_filled_by_column_name(spark, tables):
    master_df = with_histories(
        spark.range(2, 4).toDF("sk_id_curr"), tables, [HISTORIES["bureau"]]
    )
    filled_cols = [
        "bureau_loan_count",
        "bureau_amt_credit_sum_mean",
        "bureau_debt_to_credit_sum_ratio",
    ]
    nullable_cols = ["bureau_active_rate", "bureau_amt_debt_mean"]
    rows = (
        master_df.orderBy("sk_id_curr")
        .select("has_bureau_history", *filled_cols, *nullable_cols)
        .collect()
    )
    assert rows == [(1, 1, 0, 0, 0, None), (0, 0, 0, 0, None, None)]


@pytest.mark.parametrize("column", BAND_BOUNDARY_CASES)
def test_segment_upper_bounds_are_inclusive(spark, column):
    bands = BANDS[column]
    rows = [*((value, 1) for value in BAND_BOUNDARY_CASES[column]), (0.0, 0)]
    df = create_local_df(
        spark, rows, f"{column} double, {bands.history or 'unused'} int"
    )
    *labels, no_history_label = (
        row[0] for row in df.selectExpr(bands.expression()).collect()
    )
    assert labels == list(BAND_BOUNDARY_CASES[column].values())
    assert bands.history is None or no_history_label not in labels


def test_error_rates(spark):
    rows = [
        ("m", *pair)
        for pair in [(1, 0.9), (1, 0.2), (0, 0.6), (0, 0.1), (0, 0.1), (0, 0.4)]
    ]
    scores_df = create_local_df(
        spark, rows, "model_id string, target int, score double"
    )
    actual = with_error_rates(build_threshold_table(scores_df, [50], [])).first()
    assert (actual.false_positive_rate, actual.false_negative_rate) == (0.25, 0.5)


def test_continuous_feature_percentages_and_range(spark):
    df = create_local_df(
        spark,
        [(value,) for value in (0, 0, 2, 3, 4, 5, 6, 100, None, None)],
        "x double",
    )
    actual = with_percentages_and_range(
        profile_continuous_features(count_column_values(df, ["x"]))
    ).first()
    assert (
        actual.missing_pct,
        actual.zero_pct,
        actual.outlier_pct,
        actual.value_range,
    ) == (20, 25, 12.5, 100)
