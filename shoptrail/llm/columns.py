"""Column expressions shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns listed in ``field_names``.

    The struct is expanded by a generator, so it is evaluated once even if downstream filters reference its fields.
    """
    replaced_names = {name.lower() for name in field_names}
    passthrough_columns = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_columns, inline(array(struct_col)))


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select the full row as a ``doc`` struct, plus ``text``, so computed columns cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"), "text")
