"""Command-line interface with one subcommand per end-to-end job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.stored_logit import StoredLogit
from riskloom.plans.descriptive.runs import (
    build_and_describe,
    feature_correlation_report,
)
from riskloom.plans.diagnostics.dashboard import dashboard_data_run
from riskloom.plans.diagnostics.study import diagnostic_study_run
from riskloom.plans.governance.cases import red_flag_review_cases
from riskloom.plans.governance.report import (
    model_evaluation_report,
    model_governance_report,
)
from riskloom.plans.master.layout import bucketed_master_build
from riskloom.plans.quality.runs import data_quality_audit, deep_quality_review
from riskloom.plans.quality.understanding import data_understanding_report
from riskloom.plans.scoring.benchmark import scoring_benchmark_run
from riskloom.plans.scoring.candidates import BOOSTING_RECIPES, train_scoring_model
from riskloom.plans.scoring.ensemble import (
    out_of_fold_ensemble_run,
    review_prioritization_run,
)
from riskloom.plans.scoring.leading import leading_boosting_run
from riskloom.plans.scoring.sensitive import sensitive_feature_audit
from riskloom.runtime import cleanup_scratch
from riskloom.session import build_session
from riskloom.sources.bureau_lines import bureau_csv_ingest
from riskloom.sources.inference import land_undeclared
from riskloom.sources.landing import land_deliveries
from riskloom.sources.tables import RawTables, read_stream, read_table
from riskloom.streaming.applications import append_scores, read_application_stream
from riskloom.streaming.bureau_balance import (
    balance_features_table,
    maintain_balance_features,
)
from riskloom.streaming.decisions import append_decisions, load_or_create_cutoffs
from riskloom.streaming.payments import maintain_payment_checks
from riskloom.streaming.snapshots import SnapshotTable

BATCH_JOBS = {
    "land": land_deliveries,
    "land-undeclared": land_undeclared,
    "bucket": bucketed_master_build,
    "ingest-bureau": bureau_csv_ingest,
    "overview": data_understanding_report,
    "audit": data_quality_audit,
    "review": deep_quality_review,
    "build": build_and_describe,
    "correlate": feature_correlation_report,
    "diagnose": diagnostic_study_run,
    "dashboard": dashboard_data_run,
    "score": scoring_benchmark_run,
    "boost": leading_boosting_run,
    "train": train_scoring_model,
    "ensemble": out_of_fold_ensemble_run,
    "prioritize": review_prioritization_run,
    "audit-sensitive": sensitive_feature_audit,
    "evaluate": model_evaluation_report,
    "govern": model_governance_report,
    "cases": red_flag_review_cases,
}
STREAMING_JOBS = {
    "stream-balances": maintain_balance_features,
    "stream-payments": maintain_payment_checks,
    "stream-decisions": append_decisions,
    "stream-applications": append_scores,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Consumer-credit risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in {**BATCH_JOBS, **STREAMING_JOBS}.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        if name != "stream-payments":
            subparser.add_argument(
                "--data",
                required=True,
                help="folder of the input tables or CSV deliveries",
            )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for results; a rerun replaces or resumes them",
        )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--inbox", required=True, help="folder in which Parquet files arrive"
            )
            subparser.add_argument(
                "--every", help="keep polling at this interval, such as '1 minute'"
            )
    subparsers.choices["build"].add_argument(
        "--skip-master", action="store_true", help="describe the stored master"
    )
    for name in ("land", "land-undeclared"):
        subparsers.choices[name].add_argument(
            "--charset",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="encoding if not UTF-8",
        )
    subparsers.choices["land"].add_argument(
        "--single-line",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="no record spans lines, which saves a scan",
    )
    subparsers.choices["bucket"].add_argument(
        "--buckets", type=int, help="by default, the number of shuffle partitions"
    )
    subparsers.choices["stream-applications"].add_argument(
        "--model", required=True, help="folder of a stored model"
    )
    subparsers.choices["score"].add_argument(
        "--recipes",
        nargs="+",
        default=["standard"],
        choices=BOOSTING_RECIPES,
        help="boosting recipes to enter",
    )
    return parser


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "stream-balances":
        statuses = read_stream(spark, args.inbox, "bureau_balance")
        table = balance_features_table(spark, args.output)
        query = maintain_balance_features(
            statuses, read_table(spark, args.data, "bureau"), table, args.every
        )
    elif args.command == "stream-payments":
        payments = read_stream(spark, args.inbox, "installments_payments")
        query = maintain_payment_checks(
            payments, SnapshotTable(spark, args.output), args.every
        )
    elif args.command == "stream-applications":
        model = StoredLogit.load(spark, args.model)
        histories = RawTables(spark, args.data)
        applications = read_application_stream(spark, args.inbox)
        query = append_scores(applications, histories, model, args.output, args.every)
    else:
        scores = read_stream(spark, args.inbox, "model_scores")
        cutoffs = load_or_create_cutoffs(
            read_table(spark, args.data, "model_scores"), args.output
        )
        query = append_decisions(scores, cutoffs, args.output, args.every)
    query.awaitTermination()


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Dispatch a parsed command to its job. Batch jobs return their primary DataFrame."""
    if args.command in STREAMING_JOBS:
        return _run_streaming_job(spark, args)
    if args.command == "build":
        return build_and_describe(spark, args.data, args.output, args.skip_master)
    if args.command == "land":
        charsets = dict(args.charset)
        return land_deliveries(
            spark, args.data, args.output, charsets, single_line=args.single_line
        )
    if args.command == "land-undeclared":
        return land_undeclared(spark, args.data, args.output, dict(args.charset))
    if args.command == "bucket":
        return bucketed_master_build(spark, args.data, args.output, args.buckets)
    if args.command == "score":
        recipes = {name: BOOSTING_RECIPES[name] for name in args.recipes}
        return scoring_benchmark_run(spark, args.data, args.output, recipes)
    return BATCH_JOBS[args.command](spark, args.data, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session and show the first rows of the result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            if (result := run_command(spark, args)) is not None:
                result.show()
        finally:
            cleanup_scratch(spark)
