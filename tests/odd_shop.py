"""Generate small synthetic input tables that are deliberately full of edge cases."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from shoptrail.queries.shop import INPUT_SCHEMAS, EMBEDDING_DIM
from tests.builders import at, make_event, write_parquet

NAN, INFINITY = float("nan"), float("inf")

# Adjacent IDs at either end of the 64-bit range collide when cast to double.
USERS = [*range(-2, 38), 2**31, 2**63 - 1, 2**63 - 2, -(2**63) + 1]
PRODUCTS = [*range(-1, 14), 2**32 + 1, 2**63 - 1, 2**63 - 2]
BRANDS = [
    *["acme"] * 6,
    *(
        " acme",
        "acme\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}acme ",
        "\tacme",
        "ACME",
    ),
    *(
        "o'neil",
        'a "b", c',
        "back\\slash",
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "\N{FULLWIDTH TILDE}",
        "\N{SHOPPING TROLLEY}",
        "Unknown",
        " Unknown ",
        "unknown",
        "",
        " ",
        None,
    ),
]
CATEGORIES = [
    *["home.audio.speaker"] * 4,
    *(
        "home.garden",
        "toys",
        " toys\N{EM SPACE}",
        "HOME",
        ".lead",
        "a..b",
        "Unknown.x",
        "",
        None,
    ),
]
PRICES = [
    0.01,
    0.5,
    1.005,
    2.5,
    2.675,
    10.0,
    10.01,
    10.01,
    19.99,
    0.1 + 0.2,
    1e-4,
    123456789.25,
]
SESSIONS = ["s1", "s1", "s2", "s3", "S1", "s1 ", "", None]
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    at("10-31 23:59:59"),
    at("11-30 23:59:59.999999"),
    at("12-01 00:00"),
]
INVALID_FIELD_OVERRIDES = [
    *(
        {name: None}
        for name in ("event_time", "event_type", "product_id", "price", "user_id")
    ),
    *({"price": price} for price in (0.0, -0.0, -1.0, NAN, INFINITY, -INFINITY)),
    *({"event_type": event_type} for event_type in ("View", " view", "", "wishlist")),
    {"user_id": None, "product_id": None, "price": NAN},
]
SEGMENT_LABELS = {0: "VIP", 1: "Potential", 3: "At risk", 7: "Odd one", -1: "vip"}

# Users near the bot threshold: user_id -> (valid rows in the event log, valid rows per feed batch).
HIGH_ACTIVITY_USERS = {900: (1001, 1), 901: (1000, 0), 902: (998, 1), 903: (0, 400)}
BATCH_IDS = (0, 2, 5)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table as Parquet, populated with edge-case data."""
    rng = random.Random(seed)
    events = [_random_event(rng, _random_event_time(rng)) for _ in range(900)]
    events += [
        _random_event(rng, _random_event_time(rng)) | overrides
        for overrides in INVALID_FIELD_OVERRIDES * 2
    ]
    events += [_random_event(rng, event_time) for event_time in EDGE_CASE_TIMESTAMPS]
    events += rng.choices(events, k=80)
    for user_id, (count, _) in HIGH_ACTIVITY_USERS.items():
        user_events = [
            _random_event(rng, _random_event_time(rng)) | {"user_id": user_id}
            for _ in range(20)
        ]
        events += rng.choices(
            user_events
            + [
                make_event(
                    user_id=user_id,
                    product_id=user_id,
                    event_time=at(f"09-{user_id - 890}"),
                )
            ],
            k=count,
        )
    rng.shuffle(events)

    selections = product(
        ("acme", None),
        ("home", "", None),
        ("VIP", None),
        ("Lost", "Loyal Customers", None),
    )
    selections = [
        *selections,
        *(
            (brand, None, None, None)
            for brand in (None, "o'neil", "Unknown", " acme", "none")
        ),
    ]
    labelled_user_ids = rng.sample([*USERS, 900, 901, 555], 36)
    tables = {
        "bronze_events_raw": events,
        "event_feed": _generate_feed(rng, events),
        "buyer_labels": [
            (user_id, *rng.choice(list(SEGMENT_LABELS.items())))
            for user_id in labelled_user_ids
        ],
        "user_vectors": _generate_vectors(rng, rng.sample([*USERS, 900, 555], 30)),
        "product_vectors": _generate_vectors(
            rng, rng.sample([*PRODUCTS, *range(100, 106)], 22)
        ),
        "user_lookups": [
            (request_id, at("12-01"), rng.choice([*USERS, 555, None]))
            for request_id in range(60)
        ],
        "report_filters": [
            (filter_id, *selection) for filter_id, selection in enumerate(selections)
        ],
    }
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables[name], schema)


def write_empty_tables(output_dir: Path) -> None:
    """Write every input table as Parquet, with its schema but no rows."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)


def _random_event_time(rng: random.Random) -> datetime:
    if rng.random() < 0.02:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    day = rng.choices(
        ["11-01", "11-03", "11-16", "11-23", "11-24", "11-30"], [30, 30, 4, 2, 2, 1]
    )[0]
    return at(day) + timedelta(minutes=30 * rng.randrange(6))


def _random_event(rng: random.Random, event_time: datetime) -> dict:
    return {
        "event_time": event_time,
        "event_type": rng.choices(["view", "cart", "purchase"], [6, 3, 2])[0],
        "product_id": rng.choice([*PRODUCTS, *[1] * 9]),
        "category_id": rng.choice([2**62, 2**62 + 1, None]),
        "category_code": rng.choice(CATEGORIES),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
        "user_id": USERS[min(rng.randrange(len(USERS)), rng.randrange(len(USERS))) - 4],
        "user_session": rng.choice(SESSIONS),
    }


def _generate_feed(rng: random.Random, historical_events: list[dict]) -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    delays = [
        *[timedelta()] * 10,
        timedelta(hours=1),
        day,
        day + microsecond,
        8 * day,
        -day,
        -400 * day,
    ]
    feed: list[dict] = []
    for batch_index, batch_no in enumerate(BATCH_IDS):
        arrival_times = [
            at("12-01 22:00") + batch_index * day + timedelta(minutes=30 * step)
            for step in range(8)
        ]
        batch = [
            _random_event(rng, arrived_at - rng.choice(delays))
            | {"arrived_at": arrived_at}
            for arrived_at in arrival_times * 20
        ]
        edge_case_rows = [
            rng.choice(batch) | overrides for overrides in INVALID_FIELD_OVERRIDES
        ] + rng.choices(historical_events + feed + batch, k=60)
        edge_case_rows += [
            _random_event(rng, event_time) | {"event_type": event_type}
            for event_time in EDGE_CASE_TIMESTAMPS
            for event_type in ("cart", "purchase")
        ]
        for user_id, (_, count) in HIGH_ACTIVITY_USERS.items():
            edge_case_rows += rng.choices(
                [
                    _random_event(rng, arrival_times[0]) | {"user_id": user_id}
                    for _ in range(10)
                ],
                k=count,
            )
        edge_case_rows = [
            row | {"arrived_at": rng.choice(arrival_times)}
            for row in edge_case_rows
            if row["user_id"] != 901
        ]
        feed += [row | {"batch_no": batch_no} for row in batch + edge_case_rows]
    rng.shuffle(feed)
    return [row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(feed)]


def _generate_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    base_vector = [0.25] * EMBEDDING_DIM
    edge_case_vectors = [
        base_vector,
        base_vector,
        [0.0] * EMBEDDING_DIM,
        [],
        base_vector[1:],
    ]
    edge_case_vectors += [[value, *base_vector[1:]] for value in (None, NAN, -INFINITY)]
    random_vectors = [
        [rng.randint(-8, 8) / 8 for _ in range(EMBEDDING_DIM)] for _ in ids
    ]
    return list(zip(ids, edge_case_vectors + random_vectors))
