"""Explanatory logistic regressions that estimate each segment's effect on default, controlling for the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from riskloom.evaluation.discrimination import compute_model_metrics
from riskloom.functions.binning import bin_right_closed, bin_left_closed
from riskloom.functions.expressions import flag, map_codes
from riskloom.functions.tails import chi_square_p_value
from riskloom.models.inference import INTERCEPT, LogitStudy, SegmentDesign
from riskloom.operators.categories import MISSING
from riskloom.operators.correlation import compute_vif
from riskloom.operators.distribution import collect_column_percentiles
from riskloom.operators.frames import with_columns
from riskloom.plans.diagnostics.segments import (
    AFFORDABILITY_BANDS,
    CREDIT_HISTORY_BANDS,
    PAYMENT_BANDS,
    materialise_diagnostic_dataset,
)
from riskloom.plans.master.build import select_training_columns
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, EXTERNAL_SCORES, TARGET
from riskloom.sources.tables import RawTables

# Reference level of each explanatory variable. Order matters: the model specs below slice by position.
REFERENCE_LEVELS = {
    "diag_age_group": "3. 41-50",
    "diag_name_contract_type": "Cash loans",
    "diag_name_income_type": "Working",
    "diag_name_education_type": "Secondary / secondary special",
    "diag_credit_income_group": "1. <=1x",
    "diag_annuity_income_group": "1. <=10%",
    "diag_bureau_debt_credit_group": "No bureau debt",
    "diag_previous_refusal_group": "0% refusal",
    "diag_late_payment_group": "No late payment",
    "diag_cc_utilization_group": "No credit card history",
    "diag_underpayment_group": "No underpayment",
}
_VARIABLES = tuple(REFERENCE_LEVELS)
CORE_VARIABLES = _VARIABLES[:10]
MODEL_SPECS = {
    "profile": _VARIABLES[:4],
    "affordability": _VARIABLES[4:6],
    "credit_history": _VARIABLES[6:8],
    "payment": _VARIABLES[8:10],
    "core": CORE_VARIABLES,
    "core_underpayment": _VARIABLES,
}

# Binary indicators added by the largest nested models, and the master columns they are derived from.
NESTED_INDICATORS = {
    "burdened_and_late": "app_annuity_income_ratio > 0.2 AND inst_late_payment_rate > 0.1",
    "bureau_balance_known": "has_bureau_balance_history = 1",
    "bureau_balance_overdue": "bb_overdue_month_count > 0",
}
_NESTED_INPUTS = (
    "app_annuity_income_ratio",
    "inst_late_payment_rate",
    "has_bureau_balance_history",
    "bb_overdue_month_count",
)
# Nested model name -> (parent model, block of added variables).
NESTED_BLOCKS = {
    "M1": ("M0", (*MODEL_SPECS["profile"], "diag_occupation_group")),
    "M2": ("M1", tuple(AFFORDABILITY_BANDS)),
    "M3": ("M2", tuple(CREDIT_HISTORY_BANDS)),
    "M4": ("M3", tuple(PAYMENT_BANDS)),
    "M5": ("M4", ("burdened_and_late",)),
    "M4_bb": ("M4", ("bureau_balance_known", "bureau_balance_overdue")),
}

VIF_FEATURES = (
    "amt_credit",
    "amt_goods_price",
    "amt_annuity",
    "app_age_years",
    "app_credit_income_ratio",
    "app_annuity_income_ratio",
    "bureau_loan_count",
    "bureau_active_count",
    "bureau_debt_to_credit_sum_ratio",
    "prev_refusal_rate",
    "inst_late_payment_rate",
    "inst_underpayment_rate",
    "inst_payment_ratio_mean",
    "pos_dpd_month_rate",
    "cc_utilization_mean",
)
MODERATE_VIF, HIGH_VIF = 5, 10


def build_explanatory_design(dataset: DataFrame) -> SegmentDesign:
    """Dummy-encode the eleven explanatory variables of the diagnostic dataset."""
    return SegmentDesign(dataset, TARGET, REFERENCE_LEVELS)


def write_dummy_inflation(design: SegmentDesign, reports: Reports) -> DataFrame:
    """Return the VIF and risk level of each core model dummy variable, and write those rated Moderate or High."""
    risk_level_expr = bin_left_closed(
        "vif", [MODERATE_VIF, HIGH_VIF], ["Low", "Moderate", "High"], missing="High"
    )
    vif_df = with_columns(
        design.dummy_inflation(CORE_VARIABLES), {"vif_risk_level": risk_level_expr}
    )
    reports.csv("high_vif_indicators", vif_df.filter("vif_risk_level <> 'Low'"))
    return vif_df


def _fit_logit_study(spark: SparkSession, data_dir: str) -> LogitStudy:
    return build_explanatory_design(
        materialise_diagnostic_dataset(spark, data_dir)
    ).fit(MODEL_SPECS)


def logit_design_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the explanatory variables' levels and whether each is estimable, and write the design matrix rank."""
    design = build_explanatory_design(materialise_diagnostic_dataset(spark, data_dir))
    Reports(spark, output_dir).csv("design_rank", design.rank_report())
    return design.audit()


def logit_fit_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fit statistics for the six explanatory models and write their convergence status and errors."""
    fit_stats = _fit_logit_study(spark, data_dir).fit_statistics()
    Reports(spark, output_dir).csv(
        "logit_fit_status", fit_stats.select("model_spec", "converged", "error")
    )
    return fit_stats.drop("converged", "error")


def logit_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's default odds ratio relative to its reference level, with robust confidence intervals."""
    study = _fit_logit_study(spark, data_dir)
    return study.odds_ratios(study.robust_covariances())


def logit_wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a joint Wald test for each segment variable, controlling for the model's other variables."""
    study = _fit_logit_study(spark, data_dir)
    return study.wald_tests(study.robust_covariances())


def logit_marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's average marginal effect on default probability relative to its reference level."""
    return _fit_logit_study(spark, data_dir).marginal_effects()


def segment_dummy_vif(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each dummy variable in the core model."""
    design = build_explanatory_design(materialise_diagnostic_dataset(spark, data_dir))
    return write_dummy_inflation(design, Reports(spark, output_dir))


def continuous_feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VIF of 15 continuous risk features and flag collinear ones to drop or group."""
    vif_df = compute_vif(
        select_training_columns(RawTables(spark, data_dir), VIF_FEATURES), VIF_FEATURES
    )
    return with_columns(
        vif_df, {"decision": f"IF(vif < {MODERATE_VIF}, 'ok', 'review/drop_or_group')"}
    )


def nested_logit_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a likelihood-ratio test of each nested model against its parent.

    Also writes every model's in-sample metrics and odds ratios.
    """
    dataset = materialise_diagnostic_dataset(spark, data_dir, keep=_NESTED_INPUTS)
    dataset = with_columns(
        dataset,
        {name: flag(condition) for name, condition in NESTED_INDICATORS.items()},
    )
    model_specs = {"M0": ()}
    for name, (parent, block) in NESTED_BLOCKS.items():
        model_specs[name] = (*model_specs[parent], *block)
    preferred_levels = {**REFERENCE_LEVELS, **dict.fromkeys(NESTED_INDICATORS, "0")}
    reference_levels = {
        variable: preferred_levels.get(variable)
        for _, block in NESTED_BLOCKS.values()
        for variable in block
    }
    study = SegmentDesign(
        dataset, TARGET, reference_levels, unpooled=NESTED_INDICATORS
    ).fit(model_specs)

    metric_columns = [
        "model_id",
        "roc_auc",
        "pr_auc",
        "log_loss",
        "brier",
        "lift_top_10",
    ]
    Reports(spark, output_dir).keep_all(
        {
            "nested_model_metrics": lambda: compute_model_metrics(
                study.scores(CUSTOMER_KEY)
            ).select(*metric_columns),
            "nested_odds_ratios": lambda: study.odds_ratios(study.covariances()),
        }
    )
    fit_stats = study.fit_statistics()
    parent_stats = fit_stats.selectExpr(
        "model_spec AS parent",
        "log_likelihood AS parent_fit",
        "parameter_count AS parent_size",
    )
    parent = map_codes(
        "model_spec", {name: parent for name, (parent, _) in NESTED_BLOCKS.items()}
    )
    comparison = (
        with_columns(fit_stats, {"parent": parent})
        .join(broadcast(parent_stats), "parent", "left")
        .selectExpr(
            "model_spec AS model_name",
            "parameter_count",
            "log_likelihood",
            "aic",
            "mcfadden_r2",
            "2 * (log_likelihood - parent_fit) AS lr_chi2",
            "parameter_count - parent_size AS lr_df",
        )
    )
    return with_columns(
        comparison, {"lr_p_value": chi_square_p_value("abs(lr_chi2)", "lr_df")}
    )


def external_score_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the core model's odds ratios with and without the external credit score quintiles."""
    dataset = materialise_diagnostic_dataset(spark, data_dir, keep=EXTERNAL_SCORES)
    edges = collect_column_percentiles(dataset, EXTERNAL_SCORES, [20, 40, 60, 80])
    quintile_exprs = {
        name: bin_right_closed(
            name, edges[name], ["Q1", "Q2", "Q3", "Q4", "Q5"], MISSING
        )
        for name in EXTERNAL_SCORES
    }
    reference_levels = {
        **{name: REFERENCE_LEVELS[name] for name in CORE_VARIABLES},
        **dict.fromkeys(quintile_exprs, "Q5"),
    }
    design = SegmentDesign(
        with_columns(dataset, quintile_exprs), TARGET, reference_levels
    )
    study = design.fit({"core": CORE_VARIABLES, "extended": tuple(reference_levels)})

    odds_ratios = study.odds_ratios(study.covariances()).filter(
        col("variable") != INTERCEPT
    )
    core_odds_ratios = odds_ratios.filter("model_spec = 'core'").selectExpr(
        "variable", "level", "odds_ratio AS core_odds_ratio"
    )
    comparison = odds_ratios.filter("model_spec = 'extended'").join(
        broadcast(core_odds_ratios), ["variable", "level"], "left"
    )
    return comparison.select(
        "variable",
        "level",
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "p_value",
        "core_odds_ratio",
    )
