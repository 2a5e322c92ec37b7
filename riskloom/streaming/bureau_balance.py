"""Incrementally update each customer's bureau loan delinquency features from monthly status files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.joins import fits_broadcast
from riskloom.plans.master.histories import aggregate_balances_by_loan, merge_balances
from riskloom.sources.schemas import CUSTOMER_KEY, BUREAU_LOAN_KEY
from riskloom.streaming.snapshots import SnapshotTable, start


def balance_features_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the delinquency feature table stored in ``folder``, which reads as one row per customer."""
    return SnapshotTable(spark, folder, merge_balances)


def maintain_balance_features(
    statuses: DataFrame,
    bureau: DataFrame,
    table: SnapshotTable,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of monthly statuses into a :func:`balance_features_table`.

    The aggregates can be merged in any order, so late data is never dropped. The stored table is the only state.
    Each micro-batch is joined to the loan-to-customer mapping and appended as per-customer changes. The batch is
    broadcast if its measured size is small enough.
    """
    loan_customers = bureau.select(BUREAU_LOAN_KEY, CUSTOMER_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        loans = aggregate_balances_by_loan(batch_df).persist()
        try:
            joined_df = loan_customers.join(
                broadcast(loans) if fits_broadcast(loans) else loans.hint("merge"),
                BUREAU_LOAN_KEY,
            )
            table.append(merge_balances(joined_df), batch_id)
        finally:
            loans.unpersist()

    return start(statuses.writeStream.foreachBatch(merge_batch), table.folder, every)
