"""Declared schemas of the lender's tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

CUSTOMER_KEY = "sk_id_curr"
BUREAU_LOAN_KEY = "sk_id_bureau"
PREVIOUS_LOAN_KEY = "sk_id_prev"
ID_COLUMNS = (CUSTOMER_KEY, BUREAU_LOAN_KEY, PREVIOUS_LOAN_KEY)
TARGET = "target"

# Sentinel values that source systems use for a missing date (as a day offset) and an unknown category.
MISSING_DATE_SENTINEL = 365243
UNKNOWN_CATEGORY_CODE = "XNA"

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Measures of the building the applicant lives in; each has an average, a mode and a median column.
BUILDING_MEASURES = (
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
)


def _columns_of_type(data_type: str, names: str | Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


_APPLICATION_SCHEMA = {
    CUSTOMER_KEY: "bigint",
    TARGET: "int",
    **_columns_of_type(
        "string", "name_contract_type code_gender flag_own_car flag_own_realty"
    ),
    "cnt_children": "int",
    **_columns_of_type(
        "double", "amt_income_total amt_credit amt_annuity amt_goods_price"
    ),
    **_columns_of_type(
        "string", "name_type_suite name_income_type name_education_type"
    ),
    **_columns_of_type("string", "name_family_status name_housing_type"),
    "region_population_relative": "double",
    **_columns_of_type(
        "int", "days_birth days_employed days_registration days_id_publish"
    ),
    "own_car_age": "double",
    **_columns_of_type(
        "int",
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    "occupation_type": "string",
    "cnt_fam_members": "double",
    **_columns_of_type("int", "region_rating_client region_rating_client_w_city"),
    "weekday_appr_process_start": "string",
    "hour_appr_process_start": "int",
    **_columns_of_type(
        "int",
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    **_columns_of_type(
        "int", "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"
    ),
    "organization_type": "string",
    **_columns_of_type("double", EXTERNAL_SCORES),
    **_columns_of_type(
        "double",
        (
            f"{name}_{stat}"
            for stat in ("avg", "mode", "medi")
            for name in BUILDING_MEASURES
        ),
    ),
    **_columns_of_type("string", "fondkapremont_mode housetype_mode"),
    "totalarea_mode": "double",
    **_columns_of_type("string", "wallsmaterial_mode emergencystate_mode"),
    **_columns_of_type(
        "double",
        (
            f"{kind}_{days}_cnt_social_circle"
            for days in (30, 60)
            for kind in ("obs", "def")
        ),
    ),
    "days_last_phone_change": "int",
    **_columns_of_type("int", (f"flag_document_{number}" for number in range(2, 22))),
    **_columns_of_type(
        "double",
        (
            f"amt_req_credit_bureau_{period}"
            for period in "hour day week mon qrt year".split()
        ),
    ),
}

RAW_SCHEMAS: dict[str, dict[str, str]] = {
    "application_train": _APPLICATION_SCHEMA,
    "application_test": {
        name: data_type
        for name, data_type in _APPLICATION_SCHEMA.items()
        if name != TARGET
    },
    "bureau": {
        **_columns_of_type("bigint", (BUREAU_LOAN_KEY, CUSTOMER_KEY)),
        **_columns_of_type("string", "credit_active credit_type"),
        **_columns_of_type(
            "int",
            "days_credit credit_day_overdue days_credit_enddate cnt_credit_prolong",
        ),
        **_columns_of_type(
            "double", "amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue"
        ),
    },
    "bureau_balance": {
        BUREAU_LOAN_KEY: "bigint",
        "months_balance": "int",
        "status": "string",
    },
    "previous_application": {
        **_columns_of_type("bigint", (PREVIOUS_LOAN_KEY, CUSTOMER_KEY)),
        **_columns_of_type(
            "string", "name_contract_type name_contract_status name_cash_loan_purpose"
        ),
        **_columns_of_type("double", "amt_application amt_credit amt_annuity"),
        **_columns_of_type(
            "int",
            "days_decision days_first_drawing days_first_due days_last_due_1st_version",
        ),
        **_columns_of_type("int", "days_last_due days_termination"),
    },
    "pos_cash_balance": {
        **_columns_of_type("bigint", (PREVIOUS_LOAN_KEY, CUSTOMER_KEY)),
        "months_balance": "int",
        **_columns_of_type("double", "cnt_instalment cnt_instalment_future"),
        "name_contract_status": "string",
        **_columns_of_type("int", "sk_dpd sk_dpd_def"),
    },
    "installments_payments": {
        **_columns_of_type("bigint", (PREVIOUS_LOAN_KEY, CUSTOMER_KEY)),
        **_columns_of_type(
            "int",
            "num_instalment_version num_instalment_number days_instalment days_entry_payment",
        ),
        **_columns_of_type("double", "amt_instalment amt_payment"),
    },
    "credit_card_balance": {
        **_columns_of_type("bigint", (PREVIOUS_LOAN_KEY, CUSTOMER_KEY)),
        "months_balance": "int",
        **_columns_of_type(
            "double", "amt_balance amt_credit_limit_actual amt_drawings_current"
        ),
        **_columns_of_type("double", "amt_payment_current amt_total_receivable"),
        "name_contract_status": "string",
        **_columns_of_type("int", "sk_dpd sk_dpd_def"),
    },
}
RAW_TABLES = tuple(RAW_SCHEMAS)

SCHEMAS: dict[str, dict[str, str]] = {
    **RAW_SCHEMAS,
    "model_scores": {
        CUSTOMER_KEY: "bigint",
        "model_id": "string",
        "split_name": "string",
        TARGET: "int",
        "score": "double",
    },
    "bureau_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
}

# History tables that contain the customer key.
CUSTOMER_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def columns_with_prefix(table: str, *prefixes: str) -> list[str]:
    """Return the table's column names that start with any of the prefixes."""
    return [name for name in SCHEMAS[table] if name.startswith(prefixes)]
