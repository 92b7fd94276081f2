"""Row numbering, top-n selection and sampling that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from shoptrail.functions.hashing import hash_bucket, random_sort_key
from shoptrail.functions.literals import array_literal
from shoptrail.session import materialize, materialize_as_parquet

SortKeys = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits and the partition id in the rest.
_ROW_BITS = 33
_MAX_SALTS = 1024


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    count: int


def add_global_row_number(
    df: DataFrame, sort_keys: SortKeys, name: str, first: int = 1, *, wide: bool = False
) -> NumberedRows:
    """Add consecutive row numbers ordered by ``sort_keys``, starting at ``first``.

    Rows are range-partitioned on the full sort key, so a skewed leading column is still
    spread across partitions. A row's number is its index within its partition plus the
    sizes of the preceding partitions. Range bounds are sampled, so the sorted rows are
    materialized to keep indices and sizes consistent. With ``wide``, they are stored as
    Parquet so that counting rows per partition reads only one column.
    """
    sorted_df = df.orderBy(*sort_keys).withColumn(name, monotonically_increasing_id())
    sorted_df = (
        materialize_as_parquet(sorted_df, "numbered")
        if wide
        else materialize(sorted_df)
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(accumulate(ordered_sizes, initial=first), "bigint")
    row_number = offsets[partition_id] + col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(
        sorted_df.withColumn(name, row_number), sum(partition_sizes.values())
    )


def rank_within_group(
    df: DataFrame, sort_keys: SortKeys, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 1. For small groups only, as each is sorted in a single task."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    )


def top_n_per_group(
    df: DataFrame,
    sort_keys: SortKeys,
    n: int,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Groups may be of any size.

    For a small ``n``, Spark applies a window group limit before the shuffle. Above its
    threshold, groups are salted first and each salt bucket is limited in parallel.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS)
        salted_df = df.withColumn("salt", hash_bucket(num_salts, *df.columns))
        df = (
            rank_within_group(salted_df, sort_keys, [*by, "salt"], name)
            .filter(col(name) <= n)
            .drop("salt")
        )
    if not by:
        return rank_within_group(df.orderBy(*sort_keys).limit(n), sort_keys, name=name)
    return rank_within_group(df, sort_keys, by, name).filter(col(name) <= n)


def sample_n_per_group(
    df: DataFrame, key: str, n: int, seed: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``n`` rows per group without replacement, or all rows of a smaller group.

    ``key`` must be unique within a group. The sample depends only on the keys and the seed.
    """
    sort_keys = [random_sort_key(seed, *by, key), key]
    return top_n_per_group(df, sort_keys, n, by, name="draw").drop("draw")
