"""Running counts of problem payments per due period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.expressions import percent
from riskloom.operators.frames import aggregate, with_columns
from riskloom.plans.master.histories import IS_LATE, IS_UNDERPAID
from riskloom.streaming.snapshots import SnapshotTable, start

PERIOD_DAYS = 30


def payment_checks(payments: DataFrame) -> DataFrame:
    """Count late, underpaid, missing and zero payments per due period, for batch or streaming input."""
    counts = aggregate(
        with_columns(
            payments, {"due_period": f"int(floor(days_instalment / {PERIOD_DAYS}))"}
        ),
        ["due_period"],
        {
            "payment_rows": "count(*)",
            "late_rows": f"count_if({IS_LATE})",
            "underpaid_rows": f"count_if({IS_UNDERPAID})",
            "missing_date_rows": "count_if(days_entry_payment IS NULL)",
            "zero_instalment_rows": "count_if(amt_instalment = 0)",
            "zero_payment_rows": "count_if(amt_payment = 0)",
        },
    )
    return with_columns(
        counts,
        {
            f"{check}_pct": percent(f"{check}_rows", "payment_rows")
            for check in ("late", "underpaid")
        },
    )


def maintain_payment_checks(
    payments: DataFrame, table: SnapshotTable, every: str | None = None
) -> StreamingQuery:
    """Commit the running counts after each micro-batch of payments.

    There is no watermark because late-arriving payments must count however old their period is. The state holds
    one row per period, so it does not grow with the number of payments.
    """
    writer = (
        payment_checks(payments)
        .writeStream.outputMode("complete")
        .foreachBatch(table.commit)
    )
    return start(writer, table.folder, every)
