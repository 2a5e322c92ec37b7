"""Compare feature sets and model families by default prediction performance on the holdout set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.discrimination import with_likelihood_tests
from riskloom.evaluation.scores import CURVE_EPSILON, clip_probability
from riskloom.functions.expressions import map_codes
from riskloom.models.boosting import BoostingRecipe, boosted_trees
from riskloom.models.codes import encode
from riskloom.models.design import (
    FIT,
    HOLDOUT,
    DesignMatrix,
    FeatureTable,
    DesignLayout,
)
from riskloom.models.encoding import FeatureEncoder, Scaling
from riskloom.models.extra_trees import ForestParams, extra_trees
from riskloom.models.linear import LinearSpec, fit_linear, score_linear_models
from riskloom.models.losses import CLOGLOG, LEAST_SQUARES, PROBIT
from riskloom.models.trees import random_forest
from riskloom.models.trials import (
    ScoredModel,
    Trial,
    build_comparison_table,
    compare_models_on_holdout,
    collect_holdout_metrics_by_model,
    holdout_metrics,
)
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.sampling import stratified_split_expr
from riskloom.plans.diagnostics.segments import (
    AFFORDABILITY_BANDS,
    CREDIT_HISTORY_BANDS,
    INTERACTIONS,
    PAYMENT_BANDS,
    materialise_diagnostic_dataset,
)
from riskloom.runtime import checkpoint, repartition_and_checkpoint
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET

HOLDOUT_PCT = 25

FEATURE_BLOCKS = {
    "profile": (
        "diag_age_group",
        "diag_code_gender",
        "diag_name_contract_type",
        "diag_name_income_type",
        "diag_name_education_type",
        "diag_occupation_group",
    ),
    "affordability": tuple(AFFORDABILITY_BANDS),
    "credit_history": tuple(CREDIT_HISTORY_BANDS),
    "payment": tuple(PAYMENT_BANDS),
}
MAIN_EFFECTS = tuple(feature for block in FEATURE_BLOCKS.values() for feature in block)


def build_holdout_feature_table(dataset: DataFrame) -> FeatureTable:
    """Build a feature table of all segments and interactions with a stratified 25% holdout split."""
    split_expr = stratified_split_expr(
        dataset, CUSTOMER_KEY, TARGET, {HOLDOUT: HOLDOUT_PCT}, FIT
    )
    return FeatureTable.pack(
        dataset.select(CUSTOMER_KEY, TARGET, *MAIN_EFFECTS, *INTERACTIONS),
        CUSTOMER_KEY,
        TARGET,
        split_expr,
    )


def build_holdout_design(dataset: DataFrame) -> DesignMatrix:
    """One-hot encode all segments and interactions, fitting the encoder on the stratified 75% training split."""
    return FeatureEncoder(build_holdout_feature_table(dataset)).design(Scaling.NONE)


def specifications(layout: DesignLayout) -> dict[str, LinearSpec]:
    """Return eight logistic regression specs that vary the feature set and class weighting."""
    return {
        "null_baseline": LinearSpec(layout.columns(())),
        **{
            name: LinearSpec(layout.columns(block))
            for name, block in FEATURE_BLOCKS.items()
        },
        "full": LinearSpec(layout.columns(MAIN_EFFECTS)),
        "full_interactions": LinearSpec(layout.columns()),
        "full_balanced": LinearSpec(layout.columns(MAIN_EFFECTS), balanced=True),
    }


def families(layout: DesignLayout) -> dict[str, LinearSpec]:
    """Return specs for a null baseline and eight binary-response model families on the same features."""
    columns = layout.columns()
    return {
        "null_baseline": LinearSpec(layout.columns(())),
        "linear_probability": LinearSpec(columns, LEAST_SQUARES),
        "logit": LinearSpec(columns),
        "probit": LinearSpec(columns, PROBIT),
        "cloglog": LinearSpec(columns, CLOGLOG),
        "ridge": LinearSpec(columns, l2=1.0),
        "lasso": LinearSpec(columns, l1=1.0),
        "elastic_net": LinearSpec(columns, l1=0.5, l2=0.5),
        "weighted_ridge": LinearSpec(columns, l2=1.0, balanced=True),
    }


def compare_models(
    design: DesignMatrix, specs: Mapping[str, LinearSpec], reports: Reports, name: str
) -> DataFrame:
    """Fit the models together, write their holdout comparison under ``name``, and return all scores."""
    pattern_counts = aggregate(
        design.observations(),
        ["indicators"],
        {"n": "count(*)", "events": "sum(events)"},
    )
    fits = fit_linear(repartition_and_checkpoint(pattern_counts), design.layout, specs)
    scores = checkpoint(
        with_columns(
            score_linear_models(design, fits),
            {"score": clip_probability("score", CURVE_EPSILON)},
        )
    )

    metrics_by_model = collect_holdout_metrics_by_model(scores)
    trials = [
        Trial(
            model,
            metrics_by_model.get(model, {}),
            ScoredModel(scores, converged=fits.converged(model)),
            fits.errors.get(model),
        )
        for model in specs
    ]
    parameter_count_expr = map_codes(
        "model_id", {model: len(spec.columns) for model, spec in specs.items()}
    )
    comparison = with_columns(
        build_comparison_table(reports.spark, trials).drop("seconds"),
        {"parameter_count": parameter_count_expr},
    )
    reports.csv(name, with_likelihood_tests(comparison))
    return scores


def _select_model_scores(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "model_id AS model_name", CUSTOMER_KEY, "split_name", "target", "score"
    )


def specification_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score labelled applicants with the eight model specifications and write the holdout comparison."""
    design = build_holdout_design(materialise_diagnostic_dataset(spark, data_dir))
    reports = Reports(spark, output_dir)
    return _select_model_scores(
        compare_models(
            design, specifications(design.layout), reports, "specification_comparison"
        )
    )


def model_family_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score labelled applicants with each model family and write the holdout comparison."""
    design = build_holdout_design(materialise_diagnostic_dataset(spark, data_dir))
    reports = Reports(spark, output_dir)
    return _select_model_scores(
        compare_models(
            design, families(design.layout), reports, "model_family_comparison"
        )
    )


def extra_trees_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestParams = ForestParams(),
) -> DataFrame:
    """Score labelled applicants with extremely randomised trees on the segments as a non-linear benchmark.

    Also writes the holdout metrics.
    """
    scores = checkpoint(
        extra_trees(
            build_holdout_design(materialise_diagnostic_dataset(spark, data_dir)),
            forest,
        ).scores
    )
    Reports(spark, output_dir).csv("holdout_metrics", holdout_metrics(scores))
    return scores


def segment_algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics of tree ensembles and ridge logistic regression on the segment features."""
    feature_table = build_holdout_feature_table(
        materialise_diagnostic_dataset(spark, data_dir)
    )
    design = FeatureEncoder(feature_table).design(Scaling.NONE)
    encoded = encode(feature_table)

    def train_ridge() -> ScoredModel:
        fits = fit_linear(
            design.observations(),
            design.layout,
            {"ridge": families(design.layout)["ridge"]},
        )
        return ScoredModel(
            score_linear_models(design, fits), converged=fits.converged("ridge")
        )

    trainers = {
        "ridge": train_ridge,
        "random_forest": partial(random_forest, encoded, trees=120, min_leaf_rows=80),
        "boosted_trees": partial(
            boosted_trees, encoded, BoostingRecipe(learning_rate=0.05, max_trees=180)
        ),
        "extra_trees": partial(extra_trees, design),
    }
    return compare_models_on_holdout(spark, trainers)
