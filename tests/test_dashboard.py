"""Tests that the dashboard tables and the review case list match the reference SQL and are mutually consistent."""

import pandas as pd
import pytest

from riskloom.plans.diagnostics.dashboard import (
    PAGES,
    dashboard_data_run,
    headline_figures,
)
from riskloom.plans.governance.cases import (
    assign_champion_bands,
    red_flag_review_cases,
    route_cases,
)
from riskloom.plans.governance.tables import read_scores
from riskloom.runtime import create_local_df
from tests.portfolio import LABELLED
from tests.support import assert_same_rows, read_report, run_reference_sql, covers_jobs


@covers_jobs(dashboard_data_run)
def test_dashboard_tables_cover_the_same_customers(
    spark, typed_result, output, portfolio, defined
):
    expected = run_reference_sql("headline_figures", portfolio)
    assert (typed_result.schema.names, typed_result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(typed_result, expected)
    assert (
        len(read_report(output, "headline_figures")) == len(expected)
        and len(list(output.glob("interaction_*"))) == 12
    )

    customers = pd.read_parquet(output / "dashboard_customers.parquet")
    assert_same_rows(customers, defined("diagnostic_dataset"), ["sk_id_curr"])
    for page, variables in PAGES.items():
        totals = (
            read_report(output, f"{page}_page")
            .groupby("variable")[["customers", "defaults"]]
            .sum()
        )
        assert set(totals.index) == set(variables) and (
            totals == [LABELLED, customers.target.sum()]
        ).all(axis=None)

    empty_df = spark.read.parquet(f"{output}/dashboard_customers.parquet").limit(0)
    assert headline_figures(empty_df).collect() == [
        ("portfolio", "All", 0, 0, *[None] * 9)
    ]


@covers_jobs(red_flag_review_cases)
def test_review_cases_and_validation_routes(
    typed_result, result, output, portfolio, defined
):
    expected = run_reference_sql("red_flag_review_cases", portfolio)
    assert (typed_result.schema.names, typed_result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected, ["sk_id_curr"])
    assert result.route.nunique() == 3 and result.flag_count.max() > 1
    assert len(read_report(output, "review_cases")) == len(result)

    [champion] = defined("model_league_table").query("league_rank == 1").model_id
    scores = pd.read_parquet(f"{portfolio}/model_scores.parquet")
    validation_scores = scores[
        (scores.model_id == champion) & (scores.split_name == "validation")
    ]
    routes = read_report(output, "validation_routes")
    assert (routes.customers.sum(), routes.defaults.sum()) == (
        len(validation_scores),
        validation_scores.target.sum(),
    )
    assert routes.default_share.sum() == pytest.approx(1)


def test_severe_flag_overrides_good_score_and_unscored_cases_are_not_fast_tracked(
    spark, portfolio
):
    cases = {
        ("AUTO_APPROVE", True, 3): ("STRICT_REVIEW", False),
        ("AUTO_APPROVE", False, 1): ("FAST_TRACK", False),
        ("STRICT_REVIEW_OR_REJECT", True, 2): ("STRICT_REVIEW", True),
        ("STRICT_REVIEW_OR_REJECT", False, 1): ("STRICT_REVIEW", False),
        (None, False, 0): ("STANDARD_REVIEW", False),
    }
    cases_df = create_local_df(
        spark, cases, "score_band string, is_severe boolean, flag_count int"
    )
    assert route_cases(cases_df).select("route", "high_priority").collect() == list(
        cases.values()
    )
    assert assign_champion_bands(
        read_scores(spark, portfolio).where("target IS NULL")
    ).isEmpty()
