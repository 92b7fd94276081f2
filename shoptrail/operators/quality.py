"""Data quality rules and checks that work on any table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.exact import null_to_zero
from shoptrail.operators.combining import union_by_name

RULE_TYPES = ("not_null", "unique", "accepted_values")


@dataclass(frozen=True)
class QualityRule:
    """A constraint on one column. ``values`` holds the allowed values of an accepted_values rule."""

    table: str
    column: str
    kind: str
    values: tuple = ()

    def __post_init__(self) -> None:
        if self.kind not in RULE_TYPES:
            raise ValueError(f"unknown rule {self.kind!r}; choose from {RULE_TYPES}")


def not_null(table: str, *columns: str) -> list[QualityRule]:
    """Create a not_null rule for each column."""
    return [QualityRule(table, column, "not_null") for column in columns]


def primary_key(table: str, column: str) -> list[QualityRule]:
    """Create rules requiring a column to be non-null and unique."""
    return [
        QualityRule(table, column, "not_null"),
        QualityRule(table, column, "unique"),
    ]


def accepted_values(table: str, column: str, values: Iterable) -> list[QualityRule]:
    """Create a rule restricting a column to the given values or null."""
    return [QualityRule(table, column, "accepted_values", tuple(values))]


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the column name in ``failed_column``."""
    any_null = lit(False)
    for name in columns:
        any_null |= col(name).isNull()
    failed_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in columns))
    )
    return df.filter(any_null).select(
        explode(failed_columns).alias("failed_column"), "*"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return value and n_records for each non-null value that occurs more than once."""
    return _value_counts(df.filter(col(column).isNotNull()), column).filter(
        "n_records > 1"
    )


def find_unaccepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return value and n_records for each non-null value not in ``values``."""
    is_unaccepted = col(column).isNotNull() & ~col(column).isin(list(values))
    return _value_counts(df.filter(is_unaccepted), column)


def validate_primary_key(df: DataFrame, column: str) -> None:
    """Raise ValueError if the column contains nulls or duplicates."""
    violations = (
        _value_counts(df, column).filter("value IS NULL OR n_records > 1").take(1)
    )
    if violations:
        raise ValueError(
            f"{column} is no key: {violations[0].value!r} occurs {violations[0].n_records} times"
        )


def quality_report(
    tables: Mapping[str, DataFrame], rules: Sequence[QualityRule]
) -> DataFrame:
    """Evaluate every rule without stopping at the first failure.

    ``failures`` counts rows for not_null rules and distinct values for the other rule types.
    All not_null rules of a table share one scan.
    """
    results = []
    for table in dict.fromkeys(rule.table for rule in rules if rule.kind == "not_null"):
        null_checks = [
            _rule_result_struct(rule, count_if(col(rule.column).isNull()))
            for rule in rules
            if (rule.table, rule.kind) == (table, "not_null")
        ]
        results.append(tables[table].agg(array(*null_checks).alias("outcomes")))
    for rule in rules:
        if rule.kind != "not_null":
            failing_values = _find_failing_values(tables[rule.table], rule)
            results.append(
                failing_values.agg(
                    array(_rule_result_struct(rule, count("*"))).alias("outcomes")
                )
            )
    return (
        union_by_name(results)
        .select(inline("outcomes"))
        .withColumn("passed", col("failures") == 0)
    )


def table_row_counts(
    tables: Mapping[str, DataFrame], *, users: bool = False
) -> DataFrame:
    """Return table_name and row_count for each table.

    With ``users``, also count distinct user ids; the count is null for tables without user_id.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        agg_exprs = [lit(name).alias("table_name"), count("*").alias("row_count")]
        if users:
            user_count = (
                count_distinct("user_id") if "user_id" in df.columns else lit(None)
            )
            agg_exprs.append(user_count.cast("long").alias("users"))
        return df.agg(*agg_exprs)

    return union_by_name(count_rows(name, df) for name, df in tables.items())


def check_referential_integrity(
    fact: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return one row with counts of orphaned fact rows and unreferenced dimension rows.

    Both tables are reduced to one count per key in a single aggregation, so a heavily
    skewed key costs no more than any other.
    """
    tagged_keys = union_by_name(
        [
            fact.select(key, lit(1).alias("in_fact"), lit(0).alias("in_dimension")),
            dimension.select(
                key, lit(0).alias("in_fact"), lit(1).alias("in_dimension")
            ),
        ]
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.sum("in_fact").alias("facts"), F.sum("in_dimension").alias("members")
    )
    is_unmatched = col(key).isNull() | (col("facts") == 0) | (col("members") == 0)
    return key_counts.agg(
        null_to_zero(F.sum("facts")).alias("fact_rows"),
        null_to_zero(F.sum(when(is_unmatched, col("facts")))).alias("orphan_rows"),
        count_if(is_unmatched & (col("facts") > 0)).alias("orphan_keys"),
        null_to_zero(F.sum(when(is_unmatched, col("members")))).alias("unused_keys"),
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("n_records"))


def _find_failing_values(df: DataFrame, rule: QualityRule) -> DataFrame:
    if rule.kind == "unique":
        return find_duplicate_values(df, rule.column)
    return find_unaccepted_values(df, rule.column, rule.values)


def _rule_result_struct(rule: QualityRule, failure_count: Column) -> Column:
    return struct(
        lit(rule.table).alias("table_name"),
        lit(rule.column).alias("column_name"),
        lit(rule.kind).alias("rule"),
        failure_count.alias("failures"),
    )
