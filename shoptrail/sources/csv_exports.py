"""Strict parser for the shop's CSV exports that assigns a status to every line.

Spark's CSV reader silently drops blank lines, parses timestamps and numbers leniently,
and does not report why a line failed. The files are therefore read as splittable
text and validated with column expressions. Each line gets one of three statuses:

* ``skipped``: the header (first line of a file) or an empty line;
* ``malformed``: a field count other than nine, an unclosed quote, or an unparseable field;
* ``loaded``: any other line, with its values unmodified.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    concat,
    count,
    explode_outer,
    get,
    inline,
    left,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)

from shoptrail.session import new_scratch_path
from shoptrail.sources import files
from shoptrail.sources.schemas import EVENT

# Regex that a field of each data type must match, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC",
}

# A field is either double-quoted, with inner quotes escaped by doubling, or runs to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'

# File name prefix for copies of hidden files, which Spark would otherwise ignore.
_VISIBLE_COPY_PREFIX = "shoptrail-visible-copy-of-"


def list_export_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the given file paths, expanding each directory to the exports it contains.

    In a directory, names starting with '_' or '.' are skipped as markers or partial uploads, unless they end in '.csv'.

    Raises:
        FileNotFoundError: One of the paths does not exist.
    """
    if missing := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(f"nothing was read; missing: {', '.join(missing)}")
    export_paths = []
    for path in paths:
        if not files.is_directory(spark, path):
            export_paths.append(path)
            continue
        names = files.list_names(spark, path, hidden_too=True)
        export_paths += [
            f"{path}/{name}"
            for name in names
            if not files.is_hidden(name) or name.lower().endswith(".csv")
        ]
    return export_paths


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or directories as one row per line, with columns file_name, line_text and is_header."""

    def ensure_readable(path: str) -> str:
        if files.is_hidden(path):
            source_path = path
            path = f"{new_scratch_path(spark, 'hidden-export')}/{_VISIBLE_COPY_PREFIX}{files.name_of(path)}"
            files.copy(spark, source_path, path)
        return files.literal_path(path)

    return _add_line_metadata(
        spark.read.text(
            list(map(ensure_readable, list_export_paths(spark, paths))), lineSep="\n"
        )
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a directory, with the same schema as ``read_lines``.

    A file name containing glob characters makes Spark's file source read other files twice,
    so such a name fails the stream instead.
    """
    reader = spark.readStream.options(**files.stream_options(files_per_batch))
    file_name = col("file_name")
    glob_error = raise_error(
        concat(
            lit("a streamed file must not be named like a glob pattern: "), file_name
        )
    )
    validated_name = when(
        col("is_header") & file_name.rlike(files.GLOB_CHARACTERS), glob_error
    ).otherwise(file_name)
    return _add_line_metadata(reader.text(folder, lineSep="\n")).withColumn(
        "file_name", validated_name
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the nine typed event columns, a ``status`` and, for malformed lines, a ``reason``.

    The reason is ``field_count`` or the name of the first column that fails to parse.
    """
    columns = list(enumerate(EVENT.items(), start=1))
    parsed_df = split_lines(lines).withColumns(
        {name: parse_field(position, dtype) for position, (name, dtype) in columns}
    )
    parsed_df = parsed_df.withColumn(
        "price", when(F.abs("price") < float("inf"), col("price"))
    )
    reason = when(~col("is_complete"), "field_count")
    for position, (name, dtype) in columns:
        if dtype in TYPE_PATTERNS:
            reason = reason.when(
                field_text(position).isNotNull() & col(name).isNull(), name
            )
    status = (
        when(col("is_skipped"), "skipped")
        .when(col("reason").isNotNull(), "malformed")
        .otherwise("loaded")
    )
    return parsed_df.withColumn("reason", when(~col("is_skipped"), reason)).select(
        "file_name", "line_text", status.alias("status"), "reason", *EVENT
    )


def read_events(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the well-formed lines of the given files as events."""
    return (
        parse_lines(read_lines(spark, paths))
        .filter(col("status") == "loaded")
        .select(*EVENT)
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and check its compatibility with the declared type.

    Every nine-field line is scanned, so a single nonconforming value shows up as schema drift.
    """
    fields_df = split_lines(lines)
    profiles = [
        _column_profile(position, name, declared_type)
        for position, (name, declared_type) in enumerate(EVENT.items(), start=1)
    ]
    is_compatible = (
        (col("filled") == 0)
        | col("declared_type").isin(lit("string"), col("inferred_type"))
        | ((col("declared_type") == "double") & (col("inferred_type") == "bigint"))
    )
    return (
        fields_df.groupBy("file_name")
        .agg(array(*profiles).alias("columns"))
        .select("file_name", inline("columns"))
        .withColumn("fits", is_compatible)
        .drop("declared_type")
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer one file's schema (position, column_name, column_type) from its header and all its data lines."""
    header = lines.filter("is_header").select(_split_fields(col("line_text"))).first()
    if header is None or header[0] is None:
        raise ValueError("the file that is to fix the columns has no readable header")
    profiles = (
        _column_profile(position, name, "string")
        for position, name in enumerate(header[0], start=1)
    )
    profile_df = (
        split_lines(lines, len(header[0]))
        .agg(array(*profiles).alias("columns"))
        .select(inline("columns"))
    )
    return profile_df.select(
        "position", "column_name", col("inferred_type").alias("column_type")
    )


def split_lines(lines: DataFrame, num_fields: int = len(EVENT)) -> DataFrame:
    """Add is_skipped, is_complete (the line has ``num_fields`` fields) and a ``field_<n>`` column per field."""
    line = col("line_text")
    field_exprs = (
        when(col("is_complete"), nullif(get("fields", i), lit("")))
        for i in range(num_fields)
    )
    # The explode_outer generator blocks predicate pushdown. Without it, downstream filters
    # would be pushed below this point and re-split the line for every field they reference.
    return (
        lines.withColumn("is_skipped", col("is_header") | (line == ""))
        .withColumn(
            "fields",
            explode_outer(array(when(~col("is_skipped"), _split_fields(line)))),
        )
        .withColumn("is_complete", array_size("fields").eqNullSafe(num_fields))
        .withColumns(
            {
                f"field_{position}": expr
                for position, expr in enumerate(field_exprs, start=1)
            }
        )
        .drop("fields")
    )


def field_text(position: int) -> Column:
    """Return a raw ``split_lines`` field by 1-based position; null if empty or the line is skipped or incomplete."""
    return col(f"field_{position}")


def parse_field(position: int, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null if it is not a valid value of that type."""
    field = field_text(position)
    if dtype not in TYPE_PATTERNS:
        return field
    return when(field.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z"), field.try_cast(dtype))


def _column_profile(position: int, name: str, declared_type: str) -> Column:
    non_null_count = count(field_text(position))
    inferred_type = when(non_null_count == 0, "string")
    for dtype in TYPE_PATTERNS:
        inferred_type = inferred_type.when(
            count(parse_field(position, dtype)) == non_null_count, dtype
        )
    return struct(
        lit(position).alias("position"),
        lit(name).alias("column_name"),
        non_null_count.alias("filled"),
        inferred_type.otherwise("string").alias("inferred_type"),
        lit(declared_type).alias("declared_type"),
    )


def _add_line_metadata(text_df: DataFrame) -> DataFrame:
    # A task reads each file split in order, so the header is the first row of the
    # split at byte offset 0. This avoids both line numbering and a shuffle.
    is_split_start = arrow_udf(_differs_from_previous, "boolean").asNondeterministic()
    offset = col("_metadata.file_block_start")
    original_name = replace(col("_metadata.file_name"), lit(_VISIBLE_COPY_PREFIX))
    escaped_name = replace(original_name, lit("+"), lit("%2B"))
    line = col("value")
    return text_df.select(
        url_decode(escaped_name).alias("file_name"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        (is_split_start(xxhash64("_metadata.file_path", offset)) & (offset == 0)).alias(
            "is_header"
        ),
    )


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        differs = values != np.roll(values, 1)
        if len(values):
            differs[0], previous = values[0] != previous, values[-1]
        yield pa.array(differs)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, returning null if a quoted field does not end with its closing quote."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
