"""Plain Parquet tables with an explicit schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.sources import files
from shoptrail.sources.schemas import Schema, to_ddl

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Partitioning:
    """The partition spec of a table.

    Attributes:
        column: Name of the partition column.
        kind: Spark SQL type of the partition column.
        derive: Builds the partition expression when the column is not part of the table schema.
    """

    column: str
    kind: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.derive() if self.derive else col(self.column)


@dataclass(frozen=True)
class ImmutableTable:
    """A write-once Parquet directory holding one output of a step or one segment of a ``VersionedTable``."""

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Partitioning | None = None

    def partition_path(self, value: str) -> str:
        """Return the path of a partition, or the table path if the table is unpartitioned."""
        return (
            f"{self.path}/{self.partitioning.column}={value}"
            if self.partitioning
            else self.path
        )

    def partition_names(self) -> list[str]:
        """Return the values of the existing partition directories as strings."""
        return [
            name.partition("=")[2] for name in files.list_names(self.spark, self.path)
        ]

    def is_complete(self) -> bool:
        """Return whether ``write`` completed successfully."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def write(self, rows: DataFrame, *, presorted: bool = False) -> None:
        """Write ``rows`` to a new directory. Set ``presorted`` if they are already clustered by partition."""
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            )
        )
        writer = rows.write
        if spec := self.partitioning:
            rows = rows.withColumn(spec.column, spec.value())
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            writer = (
                rows if presorted else rows.hint("rebalance", spec.column)
            ).write.partitionBy(spec.column)
        writer.option(_MARK_SUCCESS_CONF, True).parquet(self.path)


def read_partition_dirs(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read Parquet directories under ``base_path``, taking partition columns from ``column=value`` path parts."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", base_path)
        .parquet(*map(files.literal_path, paths))
    )


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
