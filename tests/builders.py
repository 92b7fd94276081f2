"""Builders for small test inputs. All IDs, brands and sessions are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.cleaning import add_derived_columns
from shoptrail.operators.scaling import FEATURES
from shoptrail.settings import Settings
from shoptrail.sources import schemas
from shoptrail.sources.versions import VersionedTable

# November 2019, with a bot threshold low enough to reach with a few rows.
LOW_BOT_LIMIT_SETTINGS = Settings(date(2019, 11, 1), date(2019, 11, 30), max_events=5)

CSV_HEADER = ",".join(schemas.EVENT)

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def at(text: str) -> datetime:
    """Parse a string such as '11-03 09:00' as a UTC timestamp in 2019."""
    return datetime.fromisoformat(f"2019-{text}").replace(tzinfo=UTC)


def make_event(**overrides: object) -> dict:
    """Build a valid raw event, with optional field overrides."""
    return {
        "event_time": at("11-01 10:00"),
        "event_type": "view",
        "product_id": 10,
        "category_id": 1,
        "category_code": "home.audio.speaker",
        "brand": "acme",
        "price": 100.0,
        "user_id": 1,
        "user_session": "s1",
    } | overrides


def make_delivery(arrived_at: datetime, **overrides: object) -> dict:
    """Build a live feed delivery whose event time defaults to its arrival time."""
    return (
        make_event(
            event_time=arrived_at, delivery_id=0, batch_no=1, arrived_at=arrived_at
        )
        | overrides
    )


def make_csv_line(**overrides: object) -> str:
    """Build a valid CSV export line, with optional field overrides."""
    return ",".join(
        map(
            str, (make_event(event_time="2019-11-01 10:00:00 UTC") | overrides).values()
        )
    )


def write_export(path: Path, *lines: str) -> str:
    """Write a CSV export with a header and the given lines, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in (CSV_HEADER, *lines)), encoding="utf-8"
    )
    return str(path)


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: schemas.Schema
) -> pa.Table:
    """Build an Arrow table from rows given as mappings or positional sequences."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def write_parquet(
    path: Path, rows: Iterable[Mapping | Sequence], schema: schemas.Schema
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: schemas.Schema = schemas.EVENT,
) -> DataFrame:
    """Build a DataFrame from rows, using the raw event schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_clean_events_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with derived columns from events that are assumed to be clean."""
    return add_derived_columns(make_df(spark, events))


def make_buyers_df(spark: SparkSession, feature_matrix: np.ndarray) -> DataFrame:
    """Build a DataFrame of buyers with IDs 0, 1, ..., taking each buyer's six features from a matrix row."""
    schema = {"user_id": "bigint", **dict.fromkeys(FEATURES, "double")}
    return make_df(
        spark,
        (
            [user_id, *features]
            for user_id, features in enumerate(feature_matrix.tolist())
        ),
        schema,
    )


def data_files(table: VersionedTable) -> dict[Path, int]:
    """Map each Parquet file in the table's current version to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for folder in table.folders()
        for path in Path(folder).glob("*.parquet")
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
