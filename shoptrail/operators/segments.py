"""Customer segment reports: size, revenue, churn risk and segment migration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    try_divide,
)

from shoptrail.functions.exact import exact_sum, rounded_mean
from shoptrail.operators.ordering import rank_within_group, sample_n_per_group
from shoptrail.settings import SEED

# Default values: the cluster label for buyers without a cluster, and the segment for non-buyers.
UNLABELLED = "Unlabelled"
NO_SEGMENT = "None"


def join_cluster_labels(buyers: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join buyers to their cluster labels, dropping buyers without one."""
    return buyers.join(labels, "user_id")


def with_label_or_default(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join each user's cluster_label, defaulting to ``UNLABELLED``."""
    joined = df.join(labels.select("user_id", "cluster_label"), "user_id", "left")
    return joined.fillna({"cluster_label": UNLABELLED})


def unpivot_segments(customers: DataFrame) -> DataFrame:
    """Unpivot to two rows per customer, with columns ``scheme`` ('cluster' or 'rfm') and ``segment``."""
    schemes = stack(lit(2), lit("cluster"), "cluster_label", lit("rfm"), "rfm_segment")
    return customers.select("*", schemes.alias("scheme", "segment"))


def count_by_segment(customers: DataFrame, segment_col: str) -> DataFrame:
    """Count customers (cnt) per value of ``segment_col``, sorted by count descending."""
    return (
        customers.groupBy(segment_col)
        .agg(count("*").alias("cnt"))
        .orderBy(desc("cnt"), segment_col)
    )


def customer_avg_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the dashboard's customer averages, keyed by output column."""
    return {
        "avg_recency": rounded_mean("recency_days", 1),
        "avg_frequency": rounded_mean("frequency", 1),
        "avg_monetary": rounded_mean("monetary", 0),
        "avg_order_value": rounded_mean("avg_order_value", 0),
    }


def cluster_stats(customers: DataFrame) -> DataFrame:
    """Return the customer count and averages per cluster, sorted by average spend descending."""
    avg_exprs = (expr.alias(name) for name, expr in customer_avg_exprs().items())
    stats = customers.groupBy("cluster_label").agg(
        count("*").alias("customers"), *avg_exprs
    )
    return stats.orderBy(desc("avg_monetary"), "cluster_label")


def sample_customers(
    customers: DataFrame, n: int = 5000, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Sample ``n`` random customers per group, selecting the columns used by the scatter plot."""
    plot_df = customers.select(
        *by, "user_id", "recency_days", "monetary", "frequency", "cluster_label"
    )
    return sample_n_per_group(plot_df, "user_id", n, seed, by)


def revenue_share(customers: DataFrame) -> DataFrame:
    """Compute each segment's percentage of customers and of revenue within its scheme."""
    scheme_window = Window.partitionBy("scheme")
    by_segment = unpivot_segments(customers).groupBy("scheme", "segment")
    return by_segment.agg(
        count("*").alias("customers"), exact_sum("monetary").alias("revenue")
    ).withColumns(
        {
            "customer_pct": 100
            * col("customers")
            / F.sum("customers").over(scheme_window),
            "revenue_pct": try_divide(
                100 * col("revenue"), F.sum("revenue").over(scheme_window)
            ),
        }
    )


def churn_risk(customers: DataFrame, inactive_days: int = 14) -> DataFrame:
    """Rank each scheme's segments by the percentage of customers inactive for at least ``inactive_days``."""
    inactive_count = count_if(col("recency_days") >= inactive_days)
    by_segment = unpivot_segments(customers).groupBy("scheme", "segment")
    risk_df = by_segment.agg(
        count("*").alias("customers"),
        avg("recency_days").alias("avg_recency"),
        (100 * inactive_count / count("*")).alias("inactive_pct"),
    )
    return rank_within_group(risk_df, [desc("inactive_pct"), "segment"], by=["scheme"])


def segment_migration(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Count users per RFM segment transition, with each transition's share of the old segment."""
    old_segments = old_scores.select("user_id", col("rfm_segment").alias("old_segment"))
    new_segments = new_scores.select("user_id", col("rfm_segment").alias("new_segment"))
    return (
        old_segments.join(new_segments, "user_id", "full")
        .fillna(NO_SEGMENT)
        .groupBy("old_segment", "new_segment")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share",
            col("customers")
            / F.sum("customers").over(Window.partitionBy("old_segment")),
        )
    )
