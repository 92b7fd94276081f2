"""Ad hoc SQL queries against the warehouse tables."""

import re
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptrail.operators.combining import skew_safe_join
from shoptrail.sources.warehouse import TABLES, Warehouse

# Views of fact tables joined to dim_product. In plain SQL, best sellers would skew that join and overload one task.
PRODUCT_VIEWS = {"product_events": "fact_events", "product_purchases": "fact_purchases"}

# Temp view names are shared by all warehouses in a Spark session.
_TEMP_VIEW_LOCK = threading.Lock()


def run_query(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL on a snapshot of the tables and ``PRODUCT_VIEWS``. ``:name`` parameters are bound, not interpolated."""
    warehouse = warehouse.snapshot()
    tokens = set(re.findall(r"\w+", query.lower()))
    with _TEMP_VIEW_LOCK:
        for name in tokens & {*TABLES, *PRODUCT_VIEWS}:
            table = warehouse.table(PRODUCT_VIEWS.get(name, name))
            if not table.exists():
                warehouse.spark.catalog.dropTempView(name)
                continue
            df = table.read()
            if name in PRODUCT_VIEWS:
                df = skew_safe_join(
                    df, warehouse.read("dim_product"), "product_id", spread_by="user_id"
                )
            df.createOrReplaceTempView(name)
        return warehouse.spark.sql(query, args=dict(parameters or {}))
