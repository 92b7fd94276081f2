"""Build each dashboard page as a single table.

A page shows several reports on the same events. Each function here aggregates the events
into one small rollup, materializes it, and derives all of the page's panels from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.operators import reports, segments, slicing
from shoptrail.operators.combining import union_by_name
from shoptrail.operators.ordering import rank_within_group
from shoptrail.operators.slicing import CUSTOMER_FILTERS, PRODUCT_FILTERS
from shoptrail.session import materialize
from shoptrail.sources import schemas


def build_overview_page(
    events: DataFrame, customers: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute daily revenue, funnel counts, top brands and top categories for every saved selection."""
    dimensions = [*PRODUCT_FILTERS, "event_date", "event_type"]
    rollup = reports.roll_up(
        slicing.with_segments(events, customers), [*dimensions, *CUSTOMER_FILTERS]
    )
    by = ["filter_id"]
    selected = materialize(
        reports.roll_up(
            slicing.events_by_selection(rollup, selections), by + dimensions
        )
    )

    daily_revenue = rank_within_group(
        reports.daily_revenue(selected, by), ["event_date"], by
    )
    funnel_steps = rank_within_group(
        reports.funnel_counts(selected, by), [desc("cnt"), "event_type"], by
    )
    panels = [
        _to_panel_rows(
            daily_revenue, "daily", "event_date", cnt="orders", revenue="revenue"
        ),
        _to_panel_rows(funnel_steps, "funnel", "event_type", cnt="cnt"),
        _to_panel_rows(
            reports.top_brands(selected, by=by), "brands", "brand", revenue="revenue"
        ),
        _to_panel_rows(
            reports.top_categories(selected, by=by),
            "categories",
            "category_level1",
            cnt="purchases",
        ),
    ]
    return union_by_name(panels)


def build_segments_page(
    customers: DataFrame, events: DataFrame, selections: DataFrame
) -> DataFrame:
    """Count customers per cluster and RFM segment, with cluster averages, for every saved selection."""
    selected = segments.unpivot_segments(
        slicing.customers_by_selection(customers, events, selections)
    )
    cluster_avgs = (
        when(col("scheme") == "cluster", avg_expr).alias(name)
        for name, avg_expr in segments.customer_avg_exprs().items()
    )
    return (
        selected.groupBy("filter_id", "scheme", "segment")
        .agg(count("*").alias("customers"), *cluster_avgs)
        .withColumnsRenamed({"scheme": "panel", "segment": "label"})
    )


def filter_options(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ranked options for all four filters."""
    rollup = _aggregate_by_brand_category(events)
    options_by_filter = {
        "brand": reports.brand_options(rollup),
        "category_level1": reports.category_options(rollup),
        **{name: _ranked_distribution(customers, name) for name in CUSTOMER_FILTERS},
    }
    return union_by_name(
        options.select(
            lit(name).alias("list_name"), "rank", col(name).alias("value"), "cnt"
        )
        for name, options in options_by_filter.items()
    )


def category_options_by_brand(events: DataFrame) -> DataFrame:
    """Return the category filter options for each selectable brand."""
    rollup = _aggregate_by_brand_category(events)
    # Safe to broadcast because a top-n list is bounded in size.
    selectable_brands = broadcast(reports.brand_options(rollup))
    return reports.category_options(
        rollup.join(selectable_brands, "brand", "left_semi"), by=["brand"]
    )


def business_summary(events: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Return KPIs, the top ``n`` brands and categories, and cluster sizes as one long-format table."""
    rollup = _aggregate_by_brand_category(events)
    kpis = reports.summary_kpis(events)
    kpi_structs = [
        struct(
            lit(rank).alias("rank"),
            lit(name).alias("kpi"),
            col(name).cast("double").alias("value"),
        )
        for rank, name in enumerate(kpis.columns, start=1)
    ]
    sections = [
        ("kpi", kpis.select(inline(array(*kpi_structs))), "kpi", "value"),
        ("brand", reports.top_brands(rollup, n), "brand", "revenue"),
        ("category", reports.top_categories(rollup, n), "category_level1", "purchases"),
        (
            "cluster",
            _ranked_distribution(customers, "cluster_label"),
            "cluster_label",
            "cnt",
        ),
    ]
    return union_by_name(
        df.select(
            lit(section).alias("section"),
            "rank",
            col(name_col).alias("name"),
            col(value_col).cast("double").alias("value"),
        )
        for section, df, name_col, value_col in sections
    )


def dashboard_cube(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute events, exact distinct users, purchases and revenue for every combination of the four filters.

    A plain cube with a distinct count would shuffle sixteen copies of every event.
    Instead, events are first aggregated to one row per user and product filter combination.
    Each user belongs to only one segment, so user counts are additive from then on.
    """
    segmented = slicing.with_segments(
        reports.roll_up(events, ["user_id", *PRODUCT_FILTERS]), customers
    )
    filters = [*PRODUCT_FILTERS, *CUSTOMER_FILTERS]
    per_user = reports.roll_up(
        slicing.explode_filter_combinations(segmented, PRODUCT_FILTERS),
        ["user_id", *filters],
    )
    measures = reports.additive_measures(per_user)
    per_segment = per_user.groupBy(*filters).agg(count("*").alias("users"), *measures)
    return (
        slicing.explode_filter_combinations(per_segment, CUSTOMER_FILTERS)
        .groupBy(*filters)
        .agg(F.sum("users").alias("users"), *measures)
        .select(*schemas.CUBE_CELL)
    )


def _aggregate_by_brand_category(events: DataFrame) -> DataFrame:
    """Aggregate events by brand and category and materialize the result."""
    return materialize(reports.roll_up(events, PRODUCT_FILTERS))


def _ranked_distribution(customers: DataFrame, segment: str) -> DataFrame:
    return rank_within_group(
        segments.count_by_segment(customers, segment), [desc("cnt"), segment]
    )


def _to_panel_rows(
    ranked_df: DataFrame, panel: str, label_col: str, **metric_cols: str
) -> DataFrame:
    return ranked_df.select(
        "filter_id",
        lit(panel).alias("panel"),
        col("rank").alias("position"),
        col(label_col).cast("string").alias("label"),
        *(col(source_col).alias(name) for name, source_col in metric_cols.items()),
    )
