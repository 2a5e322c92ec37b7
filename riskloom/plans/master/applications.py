"""Application cleaning and features: sentinel values, missing-value flags, ages and affordability ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import (
    flag,
    literal,
    null_count,
    safe_divide,
    years_ago,
)
from riskloom.operators.frames import with_columns, union_all
from riskloom.sources.schemas import (
    BUILDING_MEASURES,
    CUSTOMER_KEY,
    MISSING_DATE_SENTINEL,
    UNKNOWN_CATEGORY_CODE,
    TARGET,
)
from riskloom.sources.tables import RawTables, Tables

# Property columns included in each applicant's missing-value count.
PROPERTY_COLUMNS = (
    *(f"{measure}_avg" for measure in BUILDING_MEASURES),
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)

PLACEHOLDER_TO_NULL_EXPRS = {
    "code_gender": f"nullif(code_gender, {literal(UNKNOWN_CATEGORY_CODE)})",
    "days_employed": f"nullif(days_employed, {MISSING_DATE_SENTINEL})",
}

# Feature expressions evaluated against the raw application columns.
APPLICATION_FEATURES = {
    "code_gender_unknown_flag": flag(f"code_gender = {literal(UNKNOWN_CATEGORY_CODE)}"),
    "days_employed_anom_flag": flag(f"days_employed = {MISSING_DATE_SENTINEL}"),
    "app_property_missing_count": null_count(PROPERTY_COLUMNS),
    "app_property_missing_ratio": f"{null_count(PROPERTY_COLUMNS)} / {len(PROPERTY_COLUMNS)}",
    "app_property_any_missing_flag": flag(f"{null_count(PROPERTY_COLUMNS)} > 0"),
    "app_own_car_age_missing_flag": flag("own_car_age IS NULL"),
    "app_age_years": years_ago("days_birth"),
    "app_employed_years": years_ago(PLACEHOLDER_TO_NULL_EXPRS["days_employed"]),
    "app_registration_years": years_ago("days_registration"),
    "app_id_publish_years": years_ago("days_id_publish"),
    "app_last_phone_change_years": years_ago("days_last_phone_change"),
    "app_credit_income_ratio": safe_divide("amt_credit", "amt_income_total"),
    "app_annuity_income_ratio": safe_divide("amt_annuity", "amt_income_total"),
    "app_goods_credit_ratio": safe_divide("amt_goods_price", "amt_credit"),
    "app_income_per_person": safe_divide("amt_income_total", "cnt_fam_members"),
    "app_children_ratio": safe_divide("cnt_children", "cnt_fam_members"),
}


def clean_applications(
    train_df: DataFrame, test_df: DataFrame | None = None
) -> DataFrame:
    """Union the training and optional test applications with an ``is_train`` flag, then clean them and add features."""
    dfs = [train_df.selectExpr("*", "1 AS is_train")]
    if test_df is not None:
        dfs.append(test_df.drop(TARGET).selectExpr("*", "0 AS is_train"))
    return with_columns(
        union_all(dfs), {**PLACEHOLDER_TO_NULL_EXPRS, **APPLICATION_FEATURES}
    )


def labelled_applicants(tables: Tables) -> DataFrame:
    """Return the cleaned training (labelled) applications."""
    return clean_applications(tables["application_train"])


def all_applicants(tables: Tables) -> DataFrame:
    """Return the cleaned training and test applications."""
    return clean_applications(tables["application_train"], tables["application_test"])


def application_base_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and derived application columns for every applicant."""
    applicants = all_applicants(RawTables(spark, data_dir))
    return applicants.select(
        CUSTOMER_KEY,
        "is_train",
        TARGET,
        *PLACEHOLDER_TO_NULL_EXPRS,
        *APPLICATION_FEATURES,
    )
