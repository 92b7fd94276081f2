"""Schemas of all inputs and stored tables, as mappings of column name to Spark SQL type.

Explicit schemas avoid schema inference from file footers and keep empty tables readable.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


# Inputs

EVENT = {
    "event_time": "timestamp",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
DELIVERY = {
    "delivery_id": "bigint",
    "batch_no": "int",
    "arrived_at": "timestamp",
    **EVENT,
}
BUYER_LABEL = {"user_id": "bigint", "cluster_no": "int", "cluster_label": "string"}
USER_VECTOR = {"user_id": "bigint", "factors": "array<float>"}
PRODUCT_VECTOR = {"product_id": "bigint", "factors": "array<float>"}
USER_LOOKUP = {"request_id": "bigint", "requested_at": "timestamp", "user_id": "bigint"}
SELECTION = {
    "filter_id": "bigint",
    **_columns_of_type(
        "string", "brand", "category_level1", "cluster_label", "rfm_segment"
    ),
}

# Bronze layer

BRONZE_EVENT = {**EVENT, "file_name": "string"}
QUARANTINED_LINE = _columns_of_type("string", "file_name", "line_text", "reason")
LOADED_FILE = {
    "file_name": "string",
    **_columns_of_type("bigint", "loaded_rows", "malformed_lines", "skipped_lines"),
    **_columns_of_type("timestamp", "first_event_time", "last_event_time"),
}

# Silver layer

_EVENT_TYPE_FLAGS = _columns_of_type("int", "is_view", "is_cart", "is_purchase")
_EVENT_TYPE_TOTALS = _columns_of_type(
    "bigint", "total_views", "total_carts", "total_purchases"
)
_PRICE_STATS = _columns_of_type("double", "min_price", "max_price", "avg_price")
_PRODUCT_ATTRIBUTES = _columns_of_type(
    "string", "category_code", "category_level1", "category_level2", "brand"
)

CLEAN_EVENT = {
    **EVENT,
    "event_date": "date",
    "event_month": "timestamp",
    **_columns_of_type("int", "event_hour", "event_dow"),
    "is_weekend": "boolean",
    **_columns_of_type("string", "category_level1", "category_level2"),
    **_EVENT_TYPE_FLAGS,
}
REJECTED_EVENT = {**EVENT, "reason": "string"}
PRODUCT = {
    "product_id": "bigint",
    **_PRICE_STATS,
    **_PRODUCT_ATTRIBUTES,
    "total_events": "bigint",
    **_EVENT_TYPE_TOTALS,
}
USER = {
    "user_id": "bigint",
    **_columns_of_type("date", "first_seen_date", "last_seen_date"),
    **_columns_of_type("bigint", "active_days", "total_sessions", "total_events"),
    **_EVENT_TYPE_TOTALS,
    **_columns_of_type("double", "total_spent", "avg_order_value"),
}
USER_ACTIVITY = {
    "user_id": "bigint",
    "days": "array<date>",
    "sessions": "array<string>",
    "total_events": "bigint",
    **_EVENT_TYPE_TOTALS,
    "total_spent": "double",
}

# Gold layer

DIM_DATE = {
    "date_id": "int",
    "date_day": "date",
    **_columns_of_type("int", "year", "month", "day", "day_of_week"),
    **_columns_of_type("string", "day_name", "month_name"),
    "is_weekend": "boolean",
}
DIM_PRODUCT = {
    "product_id": "bigint",
    **_PRODUCT_ATTRIBUTES,
    **_PRICE_STATS,
    **_EVENT_TYPE_TOTALS,
}
PRODUCT_VERSION = {
    "product_id": "bigint",
    "version": "int",
    **_columns_of_type("string", "category_code", "brand"),
    **_columns_of_type("date", "valid_from", "valid_to"),
    "is_current": "boolean",
    "events": "bigint",
    **_columns_of_type("double", "min_price", "max_price"),
}
DIM_USER = {**USER, "buyer_segment": "string"}
FACT_EVENT = {
    **_columns_of_type("bigint", "event_sk", "user_id", "product_id"),
    "date_id": "int",
    "event_type": "string",
    "price": "double",
    **_EVENT_TYPE_FLAGS,
    "user_session": "string",
    "event_time": "timestamp",
}
FACT_PURCHASE = {
    **_columns_of_type("bigint", "purchase_sk", "user_id", "product_id"),
    "date_id": "int",
    "purchase_price": "double",
    "user_session": "string",
    "purchased_at": "timestamp",
}
CUSTOMER_FEATURES = {
    "user_id": "bigint",
    **_EVENT_TYPE_TOTALS,
    "total_spent": "double",
    **_columns_of_type("bigint", "active_days", "total_sessions"),
    **_columns_of_type(
        "double", "view_to_cart_rate", "cart_to_purchase_rate", "avg_order_value"
    ),
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "double",
    **_columns_of_type("date", "first_purchase_date", "last_purchase_date"),
}

# Model outputs and reports

_RFM_SCORES = {
    **_columns_of_type("int", "r_score", "f_score", "m_score", "rfm_score"),
    "rfm_segment": "string",
}

RFM_SEGMENT = {
    "user_id": "bigint",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "double",
    **_RFM_SCORES,
}
SEGMENTATION = {
    "user_id": "bigint",
    "cluster": "int",
    "cluster_label": "string",
    **_RFM_SCORES,
}
CLUSTER_COUNT_TRIAL = {
    "k": "int",
    "inertia": "double",
    "silhouette": "double",
    "is_best": "boolean",
}
FEATURE_IMPORTANCE = {
    "cluster_no": "int",
    **_columns_of_type("string", "feature", "cluster_label"),
    "customers": "bigint",
    "mean_abs_shap": "double",
}
RECOMMENDATION = {
    "user_id": "bigint",
    "product_id": "bigint",
    "rank": "int",
    "score": "double",
}
RECOMMENDER_TRIAL = {
    **_columns_of_type("int", "setting_no", "factors"),
    "regularisation": "double",
    "rounds": "int",
    **_columns_of_type("bigint", "seed", "users"),
    **_columns_of_type("double", "precision_at_k", "recall_at_k"),
    "is_best": "boolean",
}
RULE_RESULT = {
    **_columns_of_type("string", "table_name", "column_name", "rule"),
    "failures": "bigint",
    "passed": "boolean",
}
CUBE_CELL = {
    **_columns_of_type(
        "string", "brand", "category_level1", "cluster_label", "rfm_segment"
    ),
    **_columns_of_type("bigint", "events", "users", "purchases"),
    "revenue": "double",
}
USER_SKETCH = {
    "category_level1": "string",
    "event_date": "date",
    "events": "bigint",
    "users_sketch": "binary",
}
DAILY_REVENUE = {"event_date": "date", "revenue": "double", "orders": "bigint"}

# Streaming tables maintained from the live feed

REJECTED_DELIVERY = {**DELIVERY, "reason": "string"}
BOT_ALERT = {"user_id": "bigint", "initial_events": "bigint", "flagged_at": "timestamp"}
HOURLY_FUNNEL = {
    "window_start": "timestamp",
    "category_level1": "string",
    **_columns_of_type("bigint", "views", "carts", "purchases"),
    "revenue": "double",
}
CART_OUTCOME = {
    **_columns_of_type("bigint", "user_id", "product_id"),
    **_columns_of_type("timestamp", "carted_at", "purchased_at"),
    "abandoned": "boolean",
}
CLUSTER_REVENUE = {
    "event_date": "date",
    "cluster_label": "string",
    **_columns_of_type("bigint", "orders", "buyers"),
    "revenue": "double",
}
FEED_QUALITY = {
    "window_start": "timestamp",
    **_columns_of_type(
        "bigint",
        "deliveries",
        "null_user",
        "null_product",
        "bad_type",
        "invalid",
        "late",
    ),
}
