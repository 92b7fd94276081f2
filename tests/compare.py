"""Helpers for comparing Spark results with reference SQL that DuckDB runs on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to within 1e-9."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"columns differ:\n{actual.schema}\nexpected:\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual[name], expected[name], rtol=1e-11, atol=1e-9, equal_nan=True
            )
            matches &= np.equal(actual[name].is_null(), expected[name].is_null())
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [left == right for left, right in zip(actual[name], expected[name])]
            )
        if not matches.all():
            first_mismatch = [int(matches.argmin())]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first in\n"
                f"{actual.take(first_mismatch).to_pylist()}\nexpected:\n{expected.take(first_mismatch).to_pylist()}"
            )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
