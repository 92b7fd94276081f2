"""Helpers for applying NumPy or Arrow functions to a DataFrame's text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.columns import sanitized_text, with_struct_fields

# Bytes of text a task processes at once. Peak memory is a small multiple of this, or of the longest text.
MAX_SLICE_BYTES = 4 << 20

ColumnBatch = Mapping[str, Sequence | np.ndarray | pa.Array]


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into balanced slices of at most ``slice_bytes`` of text plus one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // slice_bytes) + 1
        )[1:-1]
        row_bounds = np.unique(
            [0, *np.searchsorted(end_offsets, split_offsets, "right"), batch.num_rows]
        )
        for start, end in zip(row_bounds, row_bounds[1:]):
            yield batch.slice(start, end - start)


def add_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], ColumnBatch],
    schema: pa.Schema,
    *extra_inputs: Column,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``compute`` to slices of ``text`` and ``extra_inputs``.

    Only those input columns are serialized to the Python workers, and no shuffle is needed.
    """

    @arrow_udf(from_arrow_schema(schema))
    def compute_udf(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, inputs), slice_bytes
        ):
            yield pa.RecordBatch.from_pydict(compute(batch), schema).to_struct_array()

    return with_struct_fields(
        docs, compute_udf(struct(sanitized_text(), *extra_inputs)), schema.names
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and return the yielded columns as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, schema) for columns in compute(batches)
        )

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
