"""Ordered running totals that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.operators.frames import aggregate
from riskloom.runtime import store


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running total per group for each entry of ``value_exprs``, in ascending ``order_by`` order.

    Rows are range-partitioned into similar sizes, so a large group spans many partitions. Each partition is summed
    independently and offset by the totals of the preceding ones. ``df`` is read twice, and null keys form a group.
    """
    group_expr = f"struct({', '.join(group_by) or 0}) AS range_group"
    partitioned = store(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", group_expr, "spark_partition_id() AS range_id"
        )
    )
    range_keys = ["range_group", "range_id"]

    preceding_window = "PARTITION BY range_group ORDER BY range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = aggregate(
        partitioned,
        range_keys,
        {name: f"sum({expr})" for name, expr in value_exprs.items()},
    ).selectExpr(
        *range_keys,
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}_start"
            for name in value_exprs
        ),
    )
    running_window = f"PARTITION BY range_group, range_id ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    totals = (
        f"{name}_start + sum({expr}) OVER ({running_window}) AS {name}"
        for name, expr in value_exprs.items()
    )
    return partitioned.join(offsets, range_keys).selectExpr(*df.columns, *totals)
