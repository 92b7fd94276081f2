"""Cross-filtering by brand, category, customer cluster and RFM segment.

``customers`` always has one row per segmented buyer, with user_id, cluster_label and
rfm_segment. Two modes are supported: a single ``Selection`` becomes simple predicates
that are pushed down to the scan, and a table of saved selections is evaluated in one pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

PRODUCT_FILTERS = ("brand", "category_level1")
CUSTOMER_FILTERS = ("cluster_label", "rfm_segment")


@dataclass(frozen=True)
class Selection:
    """The dashboard's four filters. None disables a filter; all active filters must match exactly."""

    brand: str | None = None
    category_level1: str | None = None
    cluster_label: str | None = None
    rfm_segment: str | None = None

    def uses(self, filters: Sequence[str]) -> bool:
        """Return whether any of the named filters is active."""
        return any(getattr(self, name) is not None for name in filters)

    def apply(self, df: DataFrame, filters: Sequence[str]) -> DataFrame:
        """Return the rows that match the named filters."""
        for name in filters:
            if (value := getattr(self, name)) is not None:
                df = df.filter(col(name) == value)
        return df


def slice_events(
    events: DataFrame, customers: DataFrame, selection: Selection
) -> DataFrame:
    """Filter events by a selection. Events from non-buyers are kept unless a customer filter is active."""
    events = selection.apply(events, PRODUCT_FILTERS)
    if not selection.uses(CUSTOMER_FILTERS):
        return events
    matching_customers = selection.apply(customers, CUSTOMER_FILTERS)
    return events.join(matching_customers, "user_id", "left_semi").select(
        *events.columns
    )


def slice_customers(
    customers: DataFrame, events: DataFrame, selection: Selection
) -> DataFrame:
    """Filter customers by a selection. Brand and category must match on the same event."""
    customers = selection.apply(customers, CUSTOMER_FILTERS)
    if not selection.uses(PRODUCT_FILTERS):
        return customers
    return customers.join(
        selection.apply(events, PRODUCT_FILTERS), "user_id", "left_semi"
    )


def with_segments(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the user's cluster_label and rfm_segment. Both are null for non-customers."""
    return events.join(
        customers.select("user_id", *CUSTOMER_FILTERS), "user_id", "left"
    )


def explode_filter_combinations(
    df: DataFrame, filters: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Explode each row into every combination of ``filters`` that it matches.

    Each filter is either set to the row's value or disabled (null), and can only be disabled
    if that value is null. The output columns replace the originals unless ``prefix`` is given.
    """
    combinations = []
    for active_flags in product((False, True), repeat=len(filters)):
        fields, is_possible = [], lit(True)
        for name, is_active in zip(filters, active_flags):
            fields.append(
                (col(name) if is_active else lit(None).cast("string")).alias(
                    prefix + name
                )
            )
            if is_active:
                is_possible &= col(name).isNotNull()
        combinations.append(struct(is_possible.alias("is_possible"), *fields))
    replaced_cols = {prefix + name for name in filters}
    passthrough_cols = [name for name in df.columns if name not in replaced_cols]
    return (
        df.select(*passthrough_cols, inline(array(*combinations)))
        .filter("is_possible")
        .drop("is_possible")
    )


def events_by_selection(
    segmented_events: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return each row from ``with_segments``, or its roll-up, once per matching saved selection.

    An "is null or equal" condition is not a join key and would compare every row with every
    selection. A row matches at most four product filter combinations, so it is exploded
    into those to allow an equi-join.
    """
    return _join_selections(
        explode_filter_combinations(segmented_events, PRODUCT_FILTERS, "set_"),
        selections,
    )


def customers_by_selection(
    customers: DataFrame, events: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return each customer once per matching saved selection."""
    exploded = explode_filter_combinations(
        events.select("user_id", *PRODUCT_FILTERS), PRODUCT_FILTERS, "set_"
    )
    key_cols = [f"set_{name}" for name in PRODUCT_FILTERS]
    selection_keys = _selection_join_keys(
        selections.dropna(how="all", subset=PRODUCT_FILTERS)
    )
    matched = (
        exploded.join(selection_keys, _product_filter_conditions(), "left_semi")
        .select("user_id", *key_cols)
        .distinct()
    )
    candidates = customers.join(matched, "user_id").unionByName(
        customers, allowMissingColumns=True
    )
    return _join_selections(candidates, selections)


def _selection_join_keys(selections: DataFrame) -> DataFrame:
    filter_cols = (
        col(name).alias(f"wanted_{name}") for name in PRODUCT_FILTERS + CUSTOMER_FILTERS
    )
    return selections.select("filter_id", *filter_cols)


def _product_filter_conditions() -> list[Column]:
    return [
        col(f"set_{name}").eqNullSafe(col(f"wanted_{name}")) for name in PRODUCT_FILTERS
    ]


def _join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    customer_conditions = [
        col(f"wanted_{name}").isNull() | (col(f"wanted_{name}") == col(name))
        for name in CUSTOMER_FILTERS
    ]
    output_cols = [name for name in df.columns if not name.startswith("set_")]
    return df.join(
        _selection_join_keys(selections),
        _product_filter_conditions() + customer_conditions,
    ).select("filter_id", *output_cols)
