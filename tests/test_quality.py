"""Tests for data quality rules and integrity checks, using tables that violate them."""

import pytest

from shoptrail.operators import quality
from shoptrail.plans.build import QUALITY_RULES
from tests.builders import make_df, collect_sorted


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, "open"), (1, "Open"), (1, "Open"), (2, None), (None, ""), (None, None)]
    return make_df(spark, rows, {"id": "bigint", "state": "string"})


def test_quality_report_evaluates_all_rules_including_on_empty_tables(orders):
    rules = [
        *quality.primary_key("orders", "id"),
        *quality.accepted_values("orders", "state", ["open"]),
        *quality.primary_key("none", "id"),
    ]
    assert collect_sorted(
        quality.quality_report({"orders": orders, "none": orders.limit(0)}, rules)
    ) == [
        ("none", "id", "not_null", 0, True),
        ("none", "id", "unique", 0, True),
        ("orders", "id", "not_null", 2, False),
        ("orders", "id", "unique", 1, False),
        ("orders", "state", "accepted_values", 2, False),
    ]


def test_finds_duplicate_unaccepted_and_null_values(orders):
    assert collect_sorted(quality.find_duplicate_values(orders, "id")) == [(1, 3)]
    assert collect_sorted(
        quality.find_unaccepted_values(orders, "state", ["open"])
    ) == [("", 1), ("Open", 2)]
    assert collect_sorted(quality.find_null_rows(orders, ["id", "state"])) == [
        ("id", None, None),
        ("id", None, ""),
        ("state", None, None),
        ("state", 2, None),
    ]


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_rejects_duplicate_or_null_primary_key(spark, ids):
    with pytest.raises(ValueError, match="id is no key"):
        quality.validate_primary_key(make_df(spark, zip(ids), {"id": "bigint"}), "id")


def test_referential_integrity_counts_orphans_and_unreferenced_rows(spark, orders):
    dimension_df = make_df(spark, zip([2, 7, 8]), {"id": "bigint"})
    assert collect_sorted(
        quality.check_referential_integrity(orders, dimension_df, "id")
    ) == [(6, 5, 2, 2)]


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="unknown rule"):
        quality.QualityRule("orders", "id", "positive")


def test_warehouse_quality_rules_are_unique():
    assert len(QUALITY_RULES) == len(set(QUALITY_RULES)) == 24
