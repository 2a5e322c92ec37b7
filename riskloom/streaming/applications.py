"""Score a stream of raw applications with a saved model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.stored_logit import StoredLogit
from riskloom.operators.joins import fits_broadcast
from riskloom.plans.master.applications import clean_applications
from riskloom.plans.master.build import with_model_features, with_summaries
from riskloom.plans.master.histories import HISTORIES
from riskloom.runtime import run_concurrently, release, store
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import Tables, read_stream
from riskloom.streaming.snapshots import start

_SCORES_SCHEMA = f"{CUSTOMER_KEY} bigint, score double, ml_missing_count int"


def read_application_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned applications from the ``application_train`` and ``application_test`` subdirectories.

    The subdirectory determines ``is_train``, which is a model feature. The target column is never read.
    """
    table_names = ("application_train", "application_test")
    streams = (
        read_stream(spark, f"{input_dir}/{name}", name, files_per_batch).drop(TARGET)
        for name in table_names
    )
    return clean_applications(*streams)


def append_scores(
    applications: DataFrame,
    histories: Tables,
    model: StoredLogit,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of applications with a saved model, and append each score to a Parquet table exactly once.

    Features use the same expressions as in training, and nothing is refitted. The static history tables are aggregated
    once per query start. A micro-batch small enough to broadcast filters these summaries to its customers with a semi
    join. Each micro-batch writes its own partition, which is overwritten if the batch is replayed after a failure.
    """
    summary_tasks = {
        history: partial(store, history.summarise(histories))
        for history in HISTORIES.values()
    }
    summaries = run_concurrently(applications.sparkSession, summary_tasks)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_summaries, customer_keys = summaries, batch_df.select(CUSTOMER_KEY)
        if fits_broadcast(customer_keys):
            batch_summaries = {
                history: df.join(broadcast(customer_keys), CUSTOMER_KEY, "left_semi")
                for history, df in batch_summaries.items()
            }
        master_df = with_summaries(
            batch_df, {history: [df] for history, df in batch_summaries.items()}
        )
        # Materialize all columns: pruning columns down to the batch makes the optimizer infer millions of constraints.
        features_df = store(with_model_features(master_df))
        scores_df = model.score(features_df, [CUSTOMER_KEY, "ml_missing_count"])
        scores_df.write.mode("overwrite").parquet(f"{folder}/scores/batch={batch_id}")
        release(features_df)

    return start(applications.writeStream.foreachBatch(score_batch), folder, every)


def read_application_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read each scored applicant's probability of default and missing feature count."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{folder}/scores").drop("batch")
