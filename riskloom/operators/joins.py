"""Skew-resistant joins and audits of how a join affects a table's grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import literal, percent, quote_identifier, total
from riskloom.operators.frames import aggregate, aggregate_records, union_all
from riskloom.runtime import checkpoint, get_shuffle_partitions

BROADCAST_BYTES_CONF = "spark.riskloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class GrainError(RuntimeError):
    """Raised when a join changes, or would change, the row or key count of its base table."""


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether the table's estimated size in bytes is within the broadcast threshold."""
    size_exprs = [f"{16 * len(lookup_df.columns)}L"]
    for name, dtype in lookup_df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quote_identifier(name)}), 0)")
        elif (
            "string" in dtype
            or "binary" in dtype
            or ("struct<" in dtype and ("array<" in dtype or "map<" in dtype))
        ):
            size_exprs.append(
                f"2L * coalesce(octet_length(to_json({quote_identifier(name)})), 0)"
            )
        elif dtype.startswith("struct"):
            size_exprs.append(str(16 * dtype.count(":")))
        elif dtype.startswith(("array", "map")):
            size_exprs.append(f"12L * greatest(size({quote_identifier(name)}), 0)")
    estimated_bytes = lookup_df.selectExpr(
        f"coalesce(sum({total(size_exprs)}), 0)"
    ).first()[0]
    return estimated_bytes <= int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting keys that have more rows than an average shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = checkpoint(aggregate(df, on, {"key_rows": "count(*)"}))
    skew_threshold = (
        key_counts.selectExpr("coalesce(sum(key_rows), 0)").first()[0] // num_partitions
        + 1
    )
    # Fewer than `num_partitions` keys can exceed the threshold, which bounds the broadcast and lookup replication.
    skewed_keys = key_counts.filter(f"key_rows > {skew_threshold}").selectExpr(
        *on, f"ceil(key_rows / {skew_threshold}) AS pieces"
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            input_df.join(broadcast(skewed_keys), on, "left")
            .selectExpr("*", f"{salt_expr} AS salt")
            .drop("pieces")
        )

    hash_columns = ", ".join(
        quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salted_df = add_salt(df, f"pmod(xxhash64({hash_columns}), coalesce(pieces, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(pieces, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a many-to-one join against a lookup table with one row per key.

    The lookup is checkpointed first, then broadcast if its estimated size allows. Otherwise a shuffle join
    is used, salting keys with more rows than an average partition to spread them over several partitions.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, list(on), how)


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per non-null key, with one count column named after each table.

    These counts give the coverage and output size of any join on the key without running the join.
    """
    tagged_keys = union_all(
        table.selectExpr(key, f"{index} AS source")
        for index, table in enumerate(tables.values())
    )
    count_exprs = {
        name: f"count_if(source = {index})" for index, name in enumerate(tables)
    }
    return aggregate(tagged_keys.filter(f"{key} IS NOT NULL"), [key], count_exprs)


def audit_left_joins(
    base_df: DataFrame, sources: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report before/after row counts, key counts and coverage for left-joining each source to the base in order."""
    base_key_count = "count_if(base_rows > 0)"
    rows_before, records = "base_rows", []
    for name in sources:
        rows_after = f"{rows_before} * greatest({quote_identifier(name)}, 1)"
        matched_key_count = f"count_if(base_rows > 0 AND {quote_identifier(name)} > 0)"
        records.append(
            {
                "source_table": literal(name),
                "source_keys": f"count_if({quote_identifier(name)} > 0)",
                "rows_before": f"coalesce(sum({rows_before}), 0)",
                "rows_after": f"coalesce(sum({rows_after}), 0)",
                "unique_after": base_key_count,
                "matched_keys": matched_key_count,
                "coverage_pct": percent(matched_key_count, base_key_count),
            }
        )
        rows_before = rows_after
    return aggregate_records(
        count_rows_per_key({"base_rows": base_df, **sources}, key), [], records
    )


def require_same_grain(audit_df: DataFrame) -> None:
    """Raise :class:`GrainError` unless every join in an :func:`audit_left_joins` result leaves one row per key."""
    violation = audit_df.filter(
        "rows_after <> rows_before OR rows_after <> unique_after"
    ).first()
    if violation is not None:
        raise GrainError(
            f"joining {violation.source_table} to {violation.rows_before} rows "
            f"gives {violation.rows_after} rows for {violation.unique_after} keys"
        )
