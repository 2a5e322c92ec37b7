"""Business rules for data quality checks on the raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.functions.expressions import literal, null_count
from riskloom.operators.profiling import Rule
from riskloom.plans.master.applications import APPLICATION_FEATURES
from riskloom.plans.master.histories import (
    IS_LATE,
    IS_UNDERPAID,
    SCHEDULE_DATES,
    UTILIZATION,
)
from riskloom.sources.schemas import (
    MISSING_DATE_SENTINEL,
    UNKNOWN_CATEGORY_CODE,
    columns_with_prefix,
)

_VALUE_PREDICATES = {
    "negative": "< 0",
    "zero": "= 0",
    "missing": "IS NULL",
    str(MISSING_DATE_SENTINEL): f"= {MISSING_DATE_SENTINEL}",
}

_AGE = APPLICATION_FEATURES["app_age_years"]
_CREDIT_TO_INCOME = APPLICATION_FEATURES["app_credit_income_ratio"]
_ANNUITY_TO_INCOME = APPLICATION_FEATURES["app_annuity_income_ratio"]
_IS_EMPLOYMENT_SENTINEL = f"days_employed = {MISSING_DATE_SENTINEL}"
_IS_UNKNOWN_GENDER = f"code_gender = {literal(UNKNOWN_CATEGORY_CODE)}"


def _build_column_rules(
    predicate_name: str, columns: Iterable[str], severity: str = "review"
) -> list[Rule]:
    return [
        Rule(
            f"{column}_{predicate_name}",
            f"{column} {_VALUE_PREDICATES[predicate_name]}",
            severity,
        )
        for column in columns
    ]


_DPD_RULES = [
    *_build_column_rules("negative", ["sk_dpd", "sk_dpd_def"]),
    Rule("def_over_dpd", "sk_dpd_def > sk_dpd"),
]

HISTORY_RULES = {
    "bureau": [
        *_build_column_rules(
            "negative", ["credit_day_overdue", *columns_with_prefix("bureau", "amt_")]
        ),
        Rule("debt_over_credit", "amt_credit_sum_debt > amt_credit_sum"),
        Rule("bad_debt", "credit_active = 'Bad debt'"),
    ],
    "previous_application": [
        *_build_column_rules(
            "negative", columns_with_prefix("previous_application", "amt_")
        ),
        *_build_column_rules(
            "zero", columns_with_prefix("previous_application", "amt_")
        ),
        *_build_column_rules(str(MISSING_DATE_SENTINEL), SCHEDULE_DATES, "high"),
    ],
    "pos_cash_balance": [
        *_build_column_rules("negative", ["cnt_instalment"]),
        Rule("future_over_total", "cnt_instalment_future > cnt_instalment"),
        *_DPD_RULES,
    ],
    "installments_payments": [
        *_build_column_rules("missing", ["days_entry_payment", "amt_payment"]),
        *_build_column_rules(
            "negative", columns_with_prefix("installments_payments", "amt_")
        ),
        *_build_column_rules(
            "zero", columns_with_prefix("installments_payments", "amt_")
        ),
        Rule("late", IS_LATE, "signal"),
        Rule("underpaid", IS_UNDERPAID, "signal"),
    ],
    "credit_card_balance": [
        *_build_column_rules("negative", ["amt_balance", "amt_total_receivable"]),
        *_build_column_rules("zero", ["amt_credit_limit_actual"]),
        Rule(
            "balance_without_limit", "amt_balance > 0 AND amt_credit_limit_actual = 0"
        ),
        Rule("over_limit", f"{UTILIZATION} > 1"),
        *_DPD_RULES,
    ],
}

APPLICATION_RULES = [
    Rule("employment_sentinel", _IS_EMPLOYMENT_SENTINEL, "high"),
    Rule("credit_over_10x", f"{_CREDIT_TO_INCOME} > 10", "high"),
    Rule("credit_over_20x", f"{_CREDIT_TO_INCOME} > 20", "high"),
    Rule("annuity_over_half", f"{_ANNUITY_TO_INCOME} > 0.5D", "high"),
    Rule("annuity_over_monthly_income", "amt_annuity > amt_income_total / 12", "high"),
    Rule("income_zero", "amt_income_total = 0", "high"),
    Rule("credit_zero", "amt_credit = 0", "high"),
    Rule("age_under_21", f"{_AGE} < 21"),
    Rule("age_over_69", f"{_AGE} > 69"),
    Rule(
        "employment_positive",
        f"days_employed > 0 AND days_employed <> {MISSING_DATE_SENTINEL}",
    ),
    Rule("goods_over_credit", "amt_goods_price > amt_credit"),
]

# Predicates that match the rows affected by each cleaning rule.
CLEANING_RULES = {
    "application_train": [
        Rule("days_employed_sentinel", _IS_EMPLOYMENT_SENTINEL),
        Rule("gender_xna", _IS_UNKNOWN_GENDER),
        Rule("annuity_missing", "amt_annuity IS NULL"),
        Rule(
            "property_missing",
            null_count(
                [
                    "entrances_avg",
                    "elevators_avg",
                    "apartments_avg",
                    "livingarea_avg",
                    "wallsmaterial_mode",
                ]
            )
            + " > 0",
        ),
    ],
    "previous_application": [
        Rule(f"{column}_sentinel", f"{column} = {MISSING_DATE_SENTINEL}")
        for column in SCHEDULE_DATES
    ],
    "credit_card_balance": [Rule("zero_credit_limit", "amt_credit_limit_actual = 0")],
}


def build_special_value_rules(
    income_p99: float | None, income_p999: float | None
) -> list[Rule]:
    """Build rules that flag sentinel values and extreme incomes in applications."""
    return [
        Rule(f"days_employed_{MISSING_DATE_SENTINEL}", _IS_EMPLOYMENT_SENTINEL),
        Rule("code_gender_xna", _IS_UNKNOWN_GENDER),
        Rule(
            "organization_type_xna",
            f"organization_type = {literal(UNKNOWN_CATEGORY_CODE)}",
        ),
        Rule("family_status_unknown", "name_family_status = 'Unknown'"),
        Rule("annuity_missing", "amt_annuity IS NULL"),
        Rule("income_zero", "amt_income_total = 0"),
        Rule("income_above_p99", f"amt_income_total > {literal(income_p99)}"),
        Rule("income_above_p999", f"amt_income_total > {literal(income_p999)}"),
    ]
