"""Test event cleaning and the downstream tables and metrics against a hand-verified event log."""

from datetime import date

import pytest

from shoptrail.operators import cleaning, entities, reports, star
from shoptrail.operators.interactions import interaction_scores
from tests.builders import at, make_clean_events_df, make_event, make_df, collect_sorted

TOY_PRODUCT = {
    "product_id": 20,
    "category_id": 2,
    "category_code": "toys",
    "brand": "zeta",
    "price": 7.0,
}
NON_BUYER_FIELDS = {
    **TOY_PRODUCT,
    "event_time": at("11-30 08:00"),
    "user_id": 2,
    "user_session": "s3",
}

# User 1 has exactly five valid rows, user 2 has one, and user 9 has six identical rows.
DIRTY_EVENTS = [
    make_event(),
    make_event(brand=" acme "),
    make_event(event_time=at("11-01 10:05"), event_type="cart"),
    make_event(
        event_time=at("11-03 09:00"),
        event_type="purchase",
        brand=None,
        price=90.0,
        user_session="s2",
    ),
    make_event(**TOY_PRODUCT)
    | {
        "event_time": at("11-28 23:59:59"),
        "category_code": None,
        "brand": " ",
        "user_session": None,
    },
    make_event(**NON_BUYER_FIELDS),
    make_event(**NON_BUYER_FIELDS) | {"price": 0.0},
    make_event(**NON_BUYER_FIELDS) | {"price": float("nan"), "event_type": "View"},
    make_event(**NON_BUYER_FIELDS) | {"event_type": "wishlist"},
    make_event(**NON_BUYER_FIELDS) | {"user_id": None, "product_id": None},
    make_event(**NON_BUYER_FIELDS) | {"product_id": None},
    make_event(**NON_BUYER_FIELDS) | {"event_time": None},
    *[make_event(**TOY_PRODUCT, event_time=at("11-05"), user_id=9)] * 6,
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, DIRTY_EVENTS)


@pytest.fixture(scope="module")
def events(raw):
    return cleaning.clean_events(raw, max_events=5)


def test_each_row_is_valid_or_rejected_with_first_failed_check(raw):
    assert cleaning.filter_valid_events(raw).count() == 12
    reasons = [
        reason for (reason,) in collect_sorted(cleaning.rejected_events(raw), "reason")
    ]
    assert reasons == [
        "bad_price",
        "bad_price",
        "bad_type",
        "null_product",
        "null_time",
        "null_user",
    ]


def test_bot_detection_counts_duplicates_and_allows_users_at_threshold(raw):
    assert collect_sorted(
        cleaning.detect_bots(cleaning.filter_valid_events(raw), max_events=5)
    ) == [(9, 6)]
    assert collect_sorted(cleaning.summarize_bots(raw, max_events=5)) == [
        (9, 6, 0, 1, at("11-05"), at("11-05"))
    ]


def test_removes_bots_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.combining.MAX_BROADCAST_ROWS", 1)
    events_df = make_df(
        spark,
        [
            make_event(user_id=user_id)
            for user_id in range(1, 9)
            for _ in range(user_id)
        ],
    )
    bots_df = cleaning.detect_bots(events_df, max_events=2)
    for non_bot_df in (
        cleaning.remove_bots(events_df, bots_df),
        cleaning.remove_bots_by_user(events_df, bots_df, max_broadcast=1),
    ):
        assert non_bot_df.columns == events_df.columns
        assert collect_sorted(non_bot_df, "user_id") == [(1,), (2,), (2,)]


def test_deduplicates_after_normalisation(events):
    assert collect_sorted(
        events,
        "event_date",
        "event_dow",
        "is_weekend",
        "category_level1",
        "category_level2",
        "brand",
    ) == [
        (date(2019, 11, 1), 5, False, "home", "audio", "acme"),
        (date(2019, 11, 1), 5, False, "home", "audio", "acme"),
        (date(2019, 11, 3), 0, True, "home", "audio", "Unknown"),
        (date(2019, 11, 28), 4, False, "Unknown", "", "Unknown"),
        (date(2019, 11, 30), 6, True, "toys", "", "zeta"),
    ]


def test_audit_accounts_for_every_raw_row(raw):
    assert collect_sorted(cleaning.cleaning_audit(raw, max_events=5)) == [
        ("2019-11-01", 3, 0, 0, 1, 2, 0, 0),
        ("2019-11-03", 1, 0, 0, 0, 1, 1, 0),
        ("2019-11-05", 6, 0, 6, 0, 0, 0, 0),
        ("2019-11-28", 1, 0, 0, 0, 1, 1, 1),
        ("2019-11-30", 6, 5, 0, 0, 1, 0, 0),
        ("unknown", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_product_summary(events):
    assert collect_sorted(entities.product_summary(events)) == [
        (
            10,
            90.0,
            100.0,
            290 / 3,
            "home.audio.speaker",
            "home",
            "audio",
            "acme",
            3,
            1,
            1,
            1,
        ),
        (20, 7.0, 7.0, 7.0, "Unknown", "Unknown", "", "Unknown", 2, 2, 0, 0),
    ]


def test_product_attributes_use_most_frequent_combination(spark):
    category_brand_pairs = [
        ("a", "x"),
        ("a", "y"),
        ("a", "z"),
        ("b", "x"),
        ("c", "x"),
        ("d.e", "w"),
        ("d.e", "w"),
    ]
    events = make_clean_events_df(
        spark,
        [
            make_event(category_code=category, brand=brand)
            for category, brand in category_brand_pairs
        ],
    )
    assert collect_sorted(entities.product_attributes(events)) == [
        (10, "d.e", "d", "e", "w")
    ]


def test_recency_uses_latest_event_of_any_type(events):
    features = entities.customer_features(
        entities.user_summary(events), date(2019, 11, 30)
    )
    assert collect_sorted(features) == [
        (
            1,
            2,
            1,
            1,
            90.0,
            3,
            2,
            0.5,
            1.0,
            90.0,
            2,
            1,
            90.0,
            date(2019, 11, 1),
            date(2019, 11, 28),
        ),
        (
            2,
            1,
            0,
            0,
            0.0,
            1,
            1,
            0.0,
            0.0,
            0.0,
            0,
            0,
            0.0,
            date(2019, 11, 30),
            date(2019, 11, 30),
        ),
    ]


def test_buyer_tiers(spark):
    tiers = star.dim_user(
        make_df(spark, zip([0, 1, 2, 3, 9, 10]), {"total_purchases": "bigint"})
    )
    tier_names = [tier.split()[0] for _, tier in collect_sorted(tiers)]
    assert tier_names == [
        "Viewer",
        "Occasional",
        "Occasional",
        "Regular",
        "Regular",
        "Heavy",
    ]


def test_dim_date_includes_start_and_end_dates(spark):
    days = collect_sorted(star.dim_date(spark, date(2019, 11, 1), date(2019, 11, 30)))
    assert days[0] == (
        20191101,
        date(2019, 11, 1),
        2019,
        11,
        1,
        5,
        "Friday",
        "November",
        False,
    )
    assert (len(days), sum(day[-1] for day in days)) == (30, 9)


def test_reports_include_brands_without_revenue(events):
    assert collect_sorted(reports.headline_kpis(events)) == [(2, 1, 90.0, 20.0)]
    assert collect_sorted(reports.top_brands(events)) == [
        (1, "acme", 0.0),
        (2, "zeta", 0.0),
    ]


def test_interaction_weights_are_configurable(events):
    assert collect_sorted(interaction_scores(events)) == [
        (1, 10, 9),
        (1, 20, 1),
        (2, 20, 1),
    ]
    assert collect_sorted(interaction_scores(events, {"purchase": 2})) == [(1, 10, 2)]
