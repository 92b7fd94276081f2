"""Union, anti join and skew-safe join helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

# Size limits for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20

# For larger lookup tables, hot keys are salted so that a task gets at most about this many rows per key.
ROWS_PER_SALT = 1_000_000
_MAX_SALTED_KEYS = 100_000


def union_by_name(dfs: Iterable[DataFrame], where: Column | None = None) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Duplicates and nulls are preserved. The ``where`` predicate is pushed down to every input scan.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned if where is None else unioned.filter(where)


def null_safe_anti_join(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on ``columns``, treating nulls as equal.

    Args:
        partitioner: Repartitions both sides on a subset of ``columns``; the result keeps that partitioning. By
            default rows are hash-partitioned on all of them, which scatters similar rows and hurts compression.
    """
    if partitioner:
        unioned = partitioner(
            union_by_name([left, right.select(*columns, lit(True).alias("is_other"))])
        )
        flagged = unioned.withColumn(
            "is_other", F.max("is_other").over(Window.partitionBy(*columns))
        )
        return flagged.filter(isnull("is_other")).drop("is_other")
    right = right.selectExpr(*(f"`{name}` AS `other_{name}`" for name in columns))
    return left.join(
        right,
        expr(" AND ".join(f"`{name}` <=> `other_{name}`" for name in columns)),
        "left_anti",
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a stored or materialized DataFrame and return whether it is small enough to broadcast."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(0).cast("bigint"))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``join_key``, to a stored or materialized ``lookup`` table.

    The lookup table is broadcast if it is small enough. Otherwise a salted join is used, which
    reads ``df`` twice: each hot key is split by a hash of ``spread_by`` into a number of buckets
    proportional to its row count, and the matching lookup rows are replicated to each bucket.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_key, how)
    salt_counts = df.groupBy(join_key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast(
        salt_counts.filter(col("salts") > 1)
        .orderBy(desc("salts"), join_key)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("salts", lit(1))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts").hint("merge"), [join_key, "salt"], how)
        .drop("salt")
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    # Upper bound: an element of a nested value takes at most four times the length of its string form.
    return 8 + 4 * coalesce(octet_length(value.cast("string")), lit(0))
