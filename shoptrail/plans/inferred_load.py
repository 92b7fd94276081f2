"""CSV ingestion with schema inference.

The schema is inferred from the first file. Later files are appended by column position and never change a type:
a field that cannot be parsed as its column's type is stored as null, and its raw text is kept in ``rescued``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from shoptrail.operators.combining import union_by_name
from shoptrail.session import cached, run_concurrently
from shoptrail.sources import csv_exports, files
from shoptrail.sources.tables import create_string_df
from shoptrail.sources.versions import VersionedTable
from shoptrail.sources.warehouse import Warehouse

_COLUMN_METADATA_SCHEMA = {
    "position": "int",
    "column_name": "string",
    "column_type": "string",
}
_RESCUED_DATA_TYPE = "array<struct<position: int, column_name: string, text: string>>"


class InferredColumn(NamedTuple):
    """A column's 1-based position, verbatim header name and Spark SQL type."""

    position: int
    name: str
    kind: str

    @property
    def stored_as(self) -> str:
        """The physical column name, based on position because header names may be duplicated or missing."""
        return f"column_{self.position}"


class InferredTable:
    """A table with an inferred schema, stored under ``name`` in the warehouse's ``inferred`` layer."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = files.validate_path_component(name)

    def columns(self) -> list[InferredColumn]:
        """Return the columns ordered by position, or an empty list before the first load."""
        return sorted(
            map(
                InferredColumn._make,
                self._part("columns", _COLUMN_METADATA_SCHEMA).read().collect(),
            )
        )

    def load(self, paths: Sequence[str]) -> int:
        """Append files or directories in one atomic release and return the table's new row count.

        If the table does not exist, its schema is inferred from the file whose name sorts first.
        """
        paths = sorted(
            csv_exports.list_export_paths(self._warehouse.spark, paths),
            key=files.name_of,
        )
        if paths:
            with self._warehouse.release() as staging:
                InferredTable(staging, self._name)._append(paths)
        return self.read().count()

    def read(self) -> DataFrame:
        """Return the stored rows with the first file's header names, followed by rescued and file_name."""
        columns = self.columns()
        return (
            self._rows(columns)
            .read()
            .toDF(*(column.name for column in columns), "rescued", "file_name")
        )

    def set_aside(self) -> DataFrame:
        """Return file_name and line_text of the quarantined lines that do not split into the table's columns."""
        return self._set_aside().read()

    def profile(self) -> DataFrame:
        """Return loaded_rows and the non-null, distinct and rescued value counts per file and column."""
        columns = self.columns()
        values = array(*map(_to_canonical_string, columns)).cast("array<string>")
        unpivoted = (
            self._rows(columns)
            .read()
            .select("file_name", "rescued", posexplode(values).alias("place", "value"))
        )
        value_counts = unpivoted.groupBy("file_name", "place", "value").agg(
            count("*").alias("rows"),
            count_if(array_contains("rescued.position", col("place") + 1)).alias(
                "rescued"
            ),
        )
        column_index = explode(lit(list(range(len(columns)))).cast("array<int>")).alias(
            "place"
        )
        zero_counts = (
            self._files()
            .read()
            .select(
                "file_name", column_index, lit(0).alias("rows"), lit(0).alias("rescued")
            )
        )

        def lookup_by_index(values: list[str]) -> Column:
            return lit(values).cast("array<string>")[col("place")]

        per_column = union_by_name([value_counts, zero_counts]).groupBy(
            "file_name",
            (col("place") + 1).alias("position"),
            lookup_by_index([column.name for column in columns]).alias("column_name"),
            lookup_by_index([column.kind for column in columns]).alias("column_type"),
        )
        return per_column.agg(
            F.sum("rows").alias("loaded_rows"),
            F.sum(when(isnotnull("value"), col("rows")).otherwise(0)).alias("filled"),
            count("value").alias("distinct_values"),
            F.sum("rescued").alias("rescued"),
        )

    def _append(self, paths: Sequence[str]) -> None:
        spark = self._warehouse.spark
        metadata_table = self._part("columns", _COLUMN_METADATA_SCHEMA)
        if not metadata_table.exists():
            metadata_table.replace(
                csv_exports.infer_columns(csv_exports.read_lines(spark, paths[:1]))
            )
        columns = self.columns()
        lines = csv_exports.split_lines(
            csv_exports.read_lines(spark, paths), len(columns)
        ).filter("NOT is_skipped")
        parsed_columns = {
            column.stored_as: csv_exports.parse_field(column.position, column.kind)
            for column in columns
        }
        with cached(
            lines.withColumn("line_text", when(~col("is_complete"), col("line_text")))
        ) as lines:
            parsed_df = lines.filter("is_complete").withColumns(parsed_columns)
            parsed_df = parsed_df.withColumn(
                "rescued", array_compact(array(*map(_rescued_field, columns)))
            )
            run_concurrently(
                spark,
                lambda: self._rows(columns).append(parsed_df),
                lambda: self._set_aside().append(
                    lines.filter("NOT is_complete").hint("rebalance")
                ),
                lambda: self._files().append(
                    create_string_df(
                        spark, "file_name", list(map(files.name_of, paths))
                    )
                ),
            )

    def _rows(self, columns: Sequence[InferredColumn]) -> VersionedTable:
        schema = {column.stored_as: column.kind for column in columns}
        return self._part(
            "loaded", schema | {"rescued": _RESCUED_DATA_TYPE, "file_name": "string"}
        )

    def _set_aside(self) -> VersionedTable:
        return self._part("set_aside", {"file_name": "string", "line_text": "string"})

    def _files(self) -> VersionedTable:
        return self._part("files", {"file_name": "string"})

    def _part(self, subtable: str, schema: dict[str, str]) -> VersionedTable:
        return self._warehouse.table_at(f"inferred/{self._name}/{subtable}", schema)


def _rescued_field(column: InferredColumn) -> Column:
    raw_text = csv_exports.field_text(column.position)
    parse_failed = raw_text.isNotNull() & isnull(column.stored_as)
    metadata_fields = lit(column.position).alias("position"), lit(column.name).alias(
        "column_name"
    )
    return when(parse_failed, struct(*metadata_fields, raw_text.alias("text")))


def _to_canonical_string(column: InferredColumn) -> Column:
    """Cast to a string that preserves value equality in any time zone, treating -0.0 as 0.0."""
    value = col(column.stored_as)
    if column.kind == "timestamp":
        value = unix_micros(value)
    elif column.kind == "double":
        value += 0.0
    return value.cast("string")
