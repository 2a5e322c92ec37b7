"""Route new applicants to approval or review as their scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from riskloom.evaluation.thresholds import compute_band_cutoffs, decision
from riskloom.functions.expressions import finite_or_null
from riskloom.operators.frames import with_columns
from riskloom.operators.joins import fits_broadcast
from riskloom.sources.schemas import CUSTOMER_KEY
from riskloom.streaming.snapshots import SnapshotTable, start


def load_or_create_cutoffs(scores: DataFrame, folder: str) -> DataFrame:
    """Load each model's cutoffs, computing them once from validation scores so restarts use the same policy."""
    table = SnapshotTable(scores.sparkSession, f"{folder}/cutoffs")
    if not table.versions():
        table.commit(
            compute_band_cutoffs(scores.filter("split_name = 'validation'")), 0
        )
    return table.read()


def route(scores: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Assign a decision to each new applicant's score. Rows missing a score or cutoffs are marked UNSCORED."""
    new_scores = with_columns(
        scores.filter("split_name = 'test'"), {"score": finite_or_null("score")}
    )
    decision_expr = decision("score >= strict_cutoff", "score >= review_cutoff")
    return new_scores.join(
        broadcast(cutoffs) if fits_broadcast(cutoffs) else cutoffs, "model_id", "left"
    ).selectExpr(
        "model_id",
        CUSTOMER_KEY,
        "score",
        "review_cutoff",
        "strict_cutoff",
        f"IF(score IS NULL OR strict_cutoff IS NULL, 'UNSCORED', {decision_expr}) AS decision",
    )


def append_decisions(
    scores: DataFrame, cutoffs: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the decisions for a stream of scores to a Parquet table with exactly-once semantics."""
    writer = (
        route(scores, cutoffs)
        .writeStream.format("parquet")
        .option("path", f"{folder}/decisions")
    )
    return start(writer, folder, every)


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decisions from all committed batches."""
    return spark.read.parquet(f"{folder}/decisions")
