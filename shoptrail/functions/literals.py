"""Column expressions built from small Python collections."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, array_contains, coalesce, col, lit, split, when


def array_literal(values: Iterable[float | date], element_type: str) -> Column:
    """Build an array literal of numbers or dates, sent to the JVM in a single call regardless of length."""
    serialized = ",".join(map(str, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        f"array<{element_type}>"
    )


def is_date_in(date_col: Column, dates: Iterable[date]) -> Column:
    """Return whether a date is in ``dates``. Unlike ``isin``, this supports years before 1000."""
    return array_contains(array_literal(dates, "date"), date_col)


def translate(key_col: str, mapping: Mapping[int, object], data_type: str) -> Column:
    """Look up the integer column ``key_col`` in ``mapping``, returning null for missing keys."""
    cases = (when(col(key_col) == key, lit(value)) for key, value in mapping.items())
    return coalesce(*cases, lit(None)).cast(data_type)
