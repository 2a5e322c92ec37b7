"""Build the diagnostic dataset: business segments and warning signals for labelled applicants.

Bins are right-closed. History ratios are rounded to 9 decimal places before comparison, so that floating-point
summation order cannot move an applicant into a different bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.binning import bin_right_closed
from riskloom.functions.expressions import flag, literal, round_for_comparison, total
from riskloom.operators.categories import get_most_frequent_values
from riskloom.operators.frames import with_columns
from riskloom.plans.master.build import select_training_columns
from riskloom.runtime import store
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables

UNKNOWN = "Unknown"
TOP_OCCUPATIONS = 10

# Segment label for applicants with no history, keyed by the has-history flag column.
NO_HISTORY_LABELS = {
    "has_bureau_history": "No bureau history",
    "has_previous_application": "No previous application",
    "has_installment_history": "No installment history",
    "has_credit_card_history": "No credit card history",
    "has_pos_cash_history": "No POS/CASH history",
}


class Bands(NamedTuple):
    """Binning spec for a master column. The optional ``history`` flag distinguishes no history from a clean history."""

    column: str
    edges: Sequence[float]
    labels: Sequence[str]
    history: str | None = None
    missing: str = UNKNOWN

    def expression(self) -> str:
        if self.history is None:
            return bin_right_closed(self.column, self.edges, self.labels, self.missing)
        band_expr = bin_right_closed(
            round_for_comparison(self.column), self.edges, self.labels, self.missing
        )
        return f"IF({self.history} = 0, {literal(NO_HISTORY_LABELS[self.history])}, {band_expr})"


AGE_BANDS = Bands(
    "app_age_years",
    [30, 40, 50, 60],
    ["1. <=30", "2. 31-40", "3. 41-50", "4. 51-60", "5. 61+"],
)
PASSTHROUGH_CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_education_type",
    "name_family_status",
)
AFFORDABILITY_BANDS = {
    "diag_credit_income_group": Bands(
        "app_credit_income_ratio",
        [1, 2, 4, 6],
        ["1. <=1x", "2. 1x-2x", "3. 2x-4x", "4. 4x-6x", "5. >6x"],
    ),
    "diag_annuity_income_group": Bands(
        "app_annuity_income_ratio",
        [0.1, 0.2, 0.3, 0.4, 0.6],
        ["1. <=10%", "2. 10-20%", "3. 20-30%", "4. 30-40%", "5. 40-60%", "6. 60%+"],
    ),
}
CREDIT_HISTORY_BANDS = {
    "diag_bureau_active_loan_group": Bands(
        "bureau_active_count",
        [0, 1, 3],
        ["0 active", "1 active", "2-3 active", ">3 active"],
        "has_bureau_history",
    ),
    "diag_bureau_overdue_group": Bands(
        "bureau_overdue_loan_count",
        [0, 1],
        ["No overdue", "1 overdue loan", ">=2 overdue loans"],
        "has_bureau_history",
    ),
    "diag_bureau_debt_credit_group": Bands(
        "bureau_debt_to_credit_sum_ratio",
        [0, 0.25, 0.5, 1],
        ["No bureau debt", "<=25%", "25%-50%", "50%-100%", ">100%"],
        "has_bureau_history",
    ),
    "diag_previous_refusal_group": Bands(
        "prev_refusal_rate",
        [0, 0.25, 0.5],
        ["0% refusal", "<=25% refusal", "25%-50% refusal", ">50% refusal"],
        "has_previous_application",
        missing="0% refusal",
    ),
}
PAYMENT_BANDS = {
    "diag_late_payment_group": Bands(
        "inst_late_payment_rate",
        [0, 0.1, 0.3],
        ["No late payment", "Late <=10%", "Late 10%-30%", "Late >30%"],
        "has_installment_history",
        missing="No late payment",
    ),
    "diag_underpayment_group": Bands(
        "inst_underpayment_rate",
        [0, 0.1, 0.3],
        ["No underpayment", "Underpay <=10%", "Underpay 10%-30%", "Underpay >30%"],
        "has_installment_history",
        missing="No underpayment",
    ),
    "diag_payment_ratio_group": Bands(
        "inst_payment_ratio_mean",
        [0.8, 1, 1.05],
        ["<80% paid", "80%-100% paid", "Full/near full paid", ">105% paid"],
        "has_installment_history",
    ),
    "diag_cc_utilization_group": Bands(
        "cc_utilization_mean",
        [0, 0.3, 0.7, 1],
        ["Zero/no utilization", "<=30%", "30%-70%", "70%-100%", ">100%"],
        "has_credit_card_history",
    ),
    "diag_pos_dpd_group": Bands(
        "pos_dpd_month_count",
        [0],
        ["No POS DPD", "Has POS DPD"],
        "has_pos_cash_history",
    ),
}

# Twelve warning rules grouped into three scores. Each rule maps a master column to a condition worth one point.
WARNING_SIGNALS = {
    "diag_affordability_signal_score": {
        "app_credit_income_ratio": "{0} > 2 AND {0} <= 6",
        "app_annuity_income_ratio": "{0} > 0.2",
    },
    "diag_credit_history_signal_score": {
        "has_bureau_history": "{0} = 0",
        "bureau_active_count": "{0} > 3",
        "bureau_overdue_loan_count": "{0} > 0",
        "bureau_debt_to_credit_sum_ratio": "{0} > 0.5",
        "prev_refusal_rate": "{0} > 0.25",
    },
    "diag_payment_behavior_signal_score": {
        "inst_late_payment_rate": "{0} > 0.1",
        "inst_underpayment_rate": "{0} > 0.1",
        "inst_payment_ratio_mean": "{0} < 1",
        "cc_utilization_mean": "{0} > 0.7",
        "pos_dpd_month_count": "{0} > 0",
    },
}
SIGNAL_BANDS = Bands(
    "diag_risk_signal_score",
    [1, 3, 5],
    ["1. Low signal", "2. Medium signal", "3. High signal", "4. Very high signal"],
)
INTERACTIONS = {
    "diag_int_affordability_late": (
        "diag_credit_income_group",
        "diag_late_payment_group",
    ),
    "diag_int_refusal_overdue": (
        "diag_previous_refusal_group",
        "diag_bureau_overdue_group",
    ),
    "diag_int_payment_cc": ("diag_payment_ratio_group", "diag_cc_utilization_group"),
}


def _band_input_columns(bands: Mapping[str, Bands]) -> list[str]:
    return [
        name for band in bands.values() for name in (band.column, band.history) if name
    ]


def _band_label_exprs(bands: Mapping[str, Bands]) -> dict[str, str]:
    return {name: band.expression() for name, band in bands.items()}


_PROFILE_INPUTS = [
    AGE_BANDS.column,
    *PASSTHROUGH_CATEGORIES,
    "occupation_type",
    *_band_input_columns(AFFORDABILITY_BANDS),
]
SIGNAL_INPUTS = [column for rules in WARNING_SIGNALS.values() for column in rules]
DIAGNOSTIC_INPUTS = list(
    dict.fromkeys(
        [
            *_PROFILE_INPUTS,
            *_band_input_columns(CREDIT_HISTORY_BANDS),
            *_band_input_columns(PAYMENT_BANDS),
            *SIGNAL_INPUTS,
        ]
    )
)

SIGNAL_SCORES = {
    **{
        score: total(
            [
                flag(condition.format(round_for_comparison(column)))
                for column, condition in rules.items()
            ]
        )
        for score, rules in WARNING_SIGNALS.items()
    },
    "diag_risk_signal_score": total(list(WARNING_SIGNALS)),
    "diag_risk_signal_group": SIGNAL_BANDS.expression(),
}


def _profile_label_exprs(master: DataFrame) -> dict[str, str]:
    occupation_expr = f"coalesce(occupation_type, {literal(UNKNOWN)})"
    top_occupations = literal(
        get_most_frequent_values(master, occupation_expr, TOP_OCCUPATIONS)
    )
    return {
        "diag_age_group": AGE_BANDS.expression(),
        **{
            f"diag_{name}": f"coalesce({name}, {literal(UNKNOWN)})"
            for name in PASSTHROUGH_CATEGORIES
        },
        "diag_occupation_group": f"IF(array_contains({top_occupations}, {occupation_expr}), {occupation_expr}, 'Other')",
        **_band_label_exprs(AFFORDABILITY_BANDS),
    }


def _assign_segments(
    master: DataFrame, profile_exprs: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    segment_exprs = {
        **profile_exprs,
        **_band_label_exprs(CREDIT_HISTORY_BANDS),
        **_band_label_exprs(PAYMENT_BANDS),
        **SIGNAL_SCORES,
    }
    interaction_exprs = {
        name: f"concat({first}, ' | ', {second})"
        for name, (first, second) in INTERACTIONS.items()
    }
    inputs = master.select(
        *dict.fromkeys([CUSTOMER_KEY, TARGET, *DIAGNOSTIC_INPUTS, *keep])
    )
    return with_columns(inputs, {**segment_exprs, **interaction_exprs}).select(
        CUSTOMER_KEY, TARGET, *segment_exprs, *interaction_exprs, *keep
    )


def diagnostic_dataset(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the key, target, segment, signal and ``keep`` columns for a materialised training master table."""
    return _assign_segments(master, _profile_label_exprs(master), keep)


def build_diagnostic_dataset_from_raw(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the diagnostic dataset as one query plan over the raw tables, using only the required master columns."""
    tables = RawTables(spark, data_dir)
    master = select_training_columns(tables, [*DIAGNOSTIC_INPUTS, *keep])
    return _assign_segments(
        master, _profile_label_exprs(tables["application_train"]), keep
    )


def materialise_diagnostic_dataset(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build and materialise the diagnostic dataset for jobs that scan it multiple times."""
    return store(build_diagnostic_dataset_from_raw(spark, data_dir, keep))


def applicant_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labelled applicants by age, occupation and affordability."""
    master = select_training_columns(RawTables(spark, data_dir), _PROFILE_INPUTS)
    profile_exprs = _profile_label_exprs(master)
    return with_columns(master, profile_exprs).select(CUSTOMER_KEY, *profile_exprs)


def _assign_bands(
    spark: SparkSession, data_dir: str, bands: Mapping[str, Bands]
) -> DataFrame:
    master = select_training_columns(
        RawTables(spark, data_dir), _band_input_columns(bands)
    )
    return with_columns(master, _band_label_exprs(bands)).select(CUSTOMER_KEY, *bands)


def credit_history_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labelled applicants by active and overdue bureau loans, debt-to-credit ratio and previous refusals."""
    return _assign_bands(spark, data_dir, CREDIT_HISTORY_BANDS)


def payment_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labelled applicants by late payments, underpayments, credit card utilisation and POS delinquency."""
    return _assign_bands(spark, data_dir, PAYMENT_BANDS)


def with_signal_scores(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the signal inputs and ``columns`` from the training master table and add the warning signal scores."""
    return with_columns(
        select_training_columns(RawTables(spark, data_dir), [*SIGNAL_INPUTS, *columns]),
        SIGNAL_SCORES,
    )


def risk_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled applicant against the twelve interpretable warning rules."""
    return with_signal_scores(spark, data_dir).select(CUSTOMER_KEY, *SIGNAL_SCORES)
