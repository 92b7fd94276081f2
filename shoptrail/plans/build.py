"""Full rebuild of the silver and gold layers, with data quality checks.

Each table is built from its stored upstream tables, and all are published atomically.
If the build fails at any point, readers still see the last complete release.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptrail.functions.dates import utc_date
from shoptrail.functions.exact import null_to_zero
from shoptrail.operators import cleaning, entities, quality, star
from shoptrail.operators.combining import union_by_name
from shoptrail.operators.quality import (
    QualityRule,
    accepted_values,
    not_null,
    primary_key,
)
from shoptrail.operators.reports import additive_measures, roll_up
from shoptrail.session import materialize, run_concurrently, short_lived_shuffles
from shoptrail.settings import EVENT_TYPES, Settings
from shoptrail.sources import files
from shoptrail.sources.warehouse import TABLES, Warehouse

log = logging.getLogger(__name__)

QUALITY_RULES = (
    *not_null("bronze_events_raw", "user_id", "product_id"),
    *accepted_values("bronze_events_raw", "event_type", EVENT_TYPES),
    *not_null("silver_events", "event_time", "user_id", "product_id", "price"),
    *accepted_values("silver_events", "event_type", EVENT_TYPES),
    *primary_key("silver_products", "product_id"),
    *primary_key("silver_users", "user_id"),
    *primary_key("dim_date", "date_id"),
    *primary_key("dim_product", "product_id"),
    *primary_key("dim_user", "user_id"),
    *not_null("fact_events", "event_sk", "user_id", "product_id"),
    *not_null("fact_purchases", "purchase_sk"),
    *primary_key("customer_features", "user_id"),
)

FACT_TABLES = ("fact_events", "fact_purchases")

# Maps each dimension to the foreign key that both fact tables use to reference it.
DIMENSION_KEYS = {
    "dim_user": "user_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
}

BUILT_TABLES = (
    "silver_events",
    "silver_products",
    "silver_users",
    *DIMENSION_KEYS,
    *FACT_TABLES,
    "customer_features",
)


def build_warehouse(
    warehouse: Warehouse, bronze: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild and validate all tables. Return table_name, layer, row_count and rules_failed.

    Rule failures are logged and recorded in the quality_report table, but do not fail the build.
    """
    with warehouse.release() as draft:
        tables = build_tables(draft, bronze, settings)
        report, row_counts = run_concurrently(
            draft.spark,
            lambda: run_quality_checks(draft, tables),
            lambda: materialize(quality.table_row_counts(tables)),
        )
    failure_counts = report.groupBy("table_name").agg(
        count_if(~col("passed")).cast("int").alias("failed")
    )
    layer = coalesce(
        *(when(col("table_name") == name, TABLES[name].layer) for name in tables)
    )
    return row_counts.join(failure_counts, "table_name", "left").select(
        "table_name",
        layer.alias("layer"),
        "row_count",
        null_to_zero("failed").alias("rules_failed"),
    )


def build_tables(
    warehouse: Warehouse, bronze: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Atomically publish the three silver and six gold tables. Return them and the bronze input, keyed by name."""
    if files.exists(warehouse.spark, warehouse.state_path("silver_events")):
        raise ValueError(
            f"the warehouse at {warehouse.root} is kept batch by batch; rebuild in another location"
        )
    with short_lived_shuffles(warehouse.spark), warehouse.release() as draft:
        return _write_tables(draft, bronze, settings)


def _write_tables(
    warehouse: Warehouse, bronze: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    events = build_silver_events(warehouse, bronze, settings)
    tables = {"bronze_events_raw": bronze, "silver_events": events}

    def publish(name: str, df: DataFrame) -> DataFrame:
        tables[name] = warehouse.publish(name, df, presorted=name in FACT_TABLES)
        log.info("built %s", name)
        return tables[name]

    def build_products() -> None:
        products = publish("silver_products", entities.product_summary(events))
        publish("dim_product", star.dim_product(products))

    def build_users() -> None:
        users = publish("silver_users", entities.user_summary(events))
        publish("dim_user", star.dim_user(users))
        publish(
            "customer_features", entities.customer_features(users, settings.last_day)
        )

    run_concurrently(
        warehouse.spark,
        build_products,
        build_users,
        lambda: publish("fact_events", star.fact_events(events)),
        lambda: publish("fact_purchases", star.fact_purchases(events)),
        lambda: publish(
            "dim_date",
            star.dim_date(warehouse.spark, settings.first_day, settings.last_day),
        ),
    )
    return {name: tables[name] for name in TABLES if name in tables}


def build_silver_events(
    warehouse: Warehouse, bronze: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the silver_events table with the clean events, and return the stored rows."""
    # Partitioning by time range serves both to deduplicate and to write each day from only a few tasks.
    events = cleaning.clean_events(bronze, settings.max_events, cleaning.by_time)
    return warehouse.publish("silver_events", events, presorted=True)


def publish_calendar(
    warehouse: Warehouse, bronze: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite dim_date and validate its primary key. Warn with a count of any valid events outside its date range."""
    with warehouse.release() as draft:
        calendar = draft.publish(
            "dim_date",
            star.dim_date(draft.spark, settings.first_day, settings.last_day),
        )
        quality.validate_primary_key(calendar, "date_id")
    in_range = utc_date("event_time").between(settings.first_day, settings.last_day)
    if (
        out_of_range_count := cleaning.filter_valid_events(bronze)
        .filter(~in_range)
        .count()
    ):
        log.warning(
            "%d valid events lie outside the calendar and will find no day in dim_date",
            out_of_range_count,
        )
    return calendar


def run_quality_checks(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Evaluate the rules, then publish and return the quality_report table."""
    report = warehouse.publish(
        "quality_report", quality.quality_report(tables, rules).hint("rebalance")
    )
    for rule in report.filter(~col("passed")).collect():
        log.warning(
            "%s.%s breaks %s: %d failures",
            rule.table_name,
            rule.column_name,
            rule.rule,
            rule.failures,
        )
    return report


def check_star_integrity(warehouse: Warehouse) -> DataFrame:
    """Check referential integrity, reporting unmatched keys for each stored fact and dimension pair."""
    tables = {name: warehouse.read(name) for name in (*FACT_TABLES, *DIMENSION_KEYS)}
    return union_by_name(
        quality.check_referential_integrity(
            tables[fact], tables[dimension], key
        ).select(lit(fact).alias("fact_table"), lit(dimension).alias("dimension"), "*")
        for fact in FACT_TABLES
        for dimension, key in DIMENSION_KEYS.items()
    )


def daily_tier_activity(warehouse: Warehouse) -> DataFrame:
    """Aggregate events, users, purchases and revenue per day and buyer tier from the stored star schema."""
    user_days = roll_up(warehouse.read("fact_events"), ["date_id", "user_id"])
    return (
        user_days.join(warehouse.read("dim_user"), "user_id")
        .groupBy("date_id", "buyer_segment")
        .agg(count("*").alias("users"), *additive_measures(user_days))
        .join(warehouse.read("dim_date"), "date_id", "left")
        .select(
            "date_id",
            "buyer_segment",
            "day_name",
            "events",
            "users",
            "purchases",
            "revenue",
        )
    )
