"""Tests for parsing and loading CSV exports. All lines are synthetic, and many are deliberately malformed."""

import csv
import io
import random

import pytest
from shoptrail.plans.inferred_load import InferredTable
from shoptrail.sources import csv_exports
from shoptrail.sources.schemas import EVENT
from tests.builders import (
    CSV_HEADER,
    at,
    make_csv_line,
    make_event,
    collect_sorted,
    write_export,
)

EXPECTED_REJECT_REASONS = {
    make_csv_line(): None,
    ",,,,,,,,": None,
    make_csv_line(price="-.5e1", user_id='"7"', product_id=-(2**63)): None,
    make_csv_line(event_type="wishlist", price=0): None,
    CSV_HEADER: "event_time",
    make_csv_line(event_time="2019-11-31 10:00:00 UTC"): "event_time",
    make_csv_line(event_time="2019-11-01 24:00:00 UTC"): "event_time",
    make_csv_line(event_time="2019-11-01 10:00:00"): "event_time",
    make_csv_line(product_id=2**63, price="n/a"): "product_id",
    make_csv_line(product_id=" 1"): "product_id",
    make_csv_line(category_id="1.1e18"): "category_id",
    make_csv_line(price="NaN"): "price",
    make_csv_line(price="1e999"): "price",
    make_csv_line(price="1.5d"): "price",
    make_csv_line(user_id="7.0"): "user_id",
    " ": "field_count",
    make_csv_line() + ",": "field_count",
    make_csv_line().rpartition(",")[0]: "field_count",
    make_csv_line(brand='"open'): "field_count",
    make_csv_line(user_session='"open'): "field_count",
}


@pytest.fixture
def exports(tmp_path):
    """Return a directory of four CSV files with five events, one malformed line and five skipped lines."""
    landing_dir = tmp_path / "landing"
    write_export(
        landing_dir / "a.csv",
        make_csv_line(user_id=1),
        "",
        make_csv_line(user_id=2, event_time="2019-11-02 00:00:00 UTC"),
    )
    write_export(
        landing_dir / "b [1]+%20.csv",
        make_csv_line(user_id=3),
        make_csv_line(user_id=3),
        "broken",
    )
    write_export(landing_dir / "c.csv")
    write_export(landing_dir / "d.csv", make_csv_line(user_id=1))
    return landing_dir


def test_parse_lines_assigns_status_and_reject_reason(spark, tmp_path):
    parsed_df = csv_exports.parse_lines(
        csv_exports.read_lines(
            spark, [write_export(tmp_path / "a.csv", *EXPECTED_REJECT_REASONS, "")]
        )
    )
    assert (
        dict(
            collect_sorted(
                parsed_df.filter("status != 'skipped'"), "line_text", "reason"
            )
        )
        == EXPECTED_REJECT_REASONS
    )
    assert collect_sorted(parsed_df.filter("status = 'skipped'"), "line_text") == [
        ("",),
        (CSV_HEADER,),
    ]


def test_read_events_round_trips_csv_writer_output(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    alphabet = 'ab,,"" \\\t#\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{SHOPPING TROLLEY}'
    words = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(600)] + [
        '",' * 20_000
    ]
    events = [
        make_event(user_id=n, brand=word or None, user_session=word[::-1] or None)
        for n, word in enumerate(words)
    ]
    csv.writer(buffer).writerows(
        [
            EVENT,
            *(
                (row | {"event_time": "2019-11-01 10:00:00 UTC"}).values()
                for row in events
            ),
        ]
    )
    (tmp_path / "a.csv").write_text(buffer.getvalue(), encoding="utf-8-sig", newline="")
    actual_df = csv_exports.read_events(spark, [str(tmp_path / "a.csv")])
    assert actual_df.orderBy("user_id").toArrow().to_pylist() == events


@pytest.mark.parametrize(
    "bytes_per_task", [1000, 10**8], ids=["split files", "files sharing a task"]
)
def test_read_events_skips_only_first_line_of_each_file(
    spark, tmp_path, set_conf, bytes_per_task
):
    set_conf("spark.sql.files.maxPartitionBytes", bytes_per_task)
    set_conf("spark.sql.files.openCostInBytes", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for file_index in range(12):
        (tmp_path / f"{file_index}.csv").write_text(
            "\n".join(make_csv_line(user_id=user_id) for user_id in range(28))
        )
    user_ids = collect_sorted(
        csv_exports.read_events(spark, [str(tmp_path)]), "user_id"
    )
    assert user_ids == [(user_id,) for user_id in range(1, 28) for _ in range(12)]


def test_single_mismatched_value_is_reported_as_schema_drift(spark, tmp_path):
    write_export(
        tmp_path / "a.csv",
        make_csv_line(price=3, brand=""),
        make_csv_line(price=4, brand="", user_id=2**63),
        "x,y",
    )
    write_export(tmp_path / "b.csv")
    profile_df = csv_exports.infer_schemas(
        csv_exports.read_lines(spark, [str(tmp_path)])
    )
    assert collect_sorted(
        profile_df.filter("file_name = 'a.csv' AND position IN (1, 6, 7, 8)").drop(
            "file_name"
        )
    ) == [
        (1, "event_time", 2, "timestamp", True),
        (6, "brand", 0, "string", True),
        (7, "price", 2, "bigint", True),
        (8, "user_id", 2, "double", False),
    ]
    assert (
        collect_sorted(
            profile_df.filter("file_name = 'b.csv'"), "filled", "inferred_type", "fits"
        )
        == [(0, "string", True)] * 9
    )


def test_schema_is_inferred_from_first_file_and_drifted_fields_are_rescued(
    warehouse, tmp_path
):
    contents = {
        "B.csv": 'id,"a,b",id\n1,x,0.0\n+1,,-0\n',
        "a.csv": 'other\nseven, x,n/a\n2,"open\n\n3\n',
        "c.csv": "x\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    table = InferredTable(warehouse, "things")
    assert (
        table.load([str(tmp_path / "a.csv"), str(tmp_path / "B.csv")])
        == table.load([str(tmp_path / "c.csv")])
        == 3
    )
    assert table.read().dtypes[:3] == [
        ("id", "bigint"),
        ("a,b", "string"),
        ("id", "double"),
    ]
    drifted_row = table.read().filter("file_name = 'a.csv'").first()
    assert drifted_row[:4] == (None, " x", None, [(1, "id", "seven"), (3, "id", "n/a")])
    assert collect_sorted(table.set_aside()) == [("a.csv", '2,"open'), ("a.csv", "3")]
    assert collect_sorted(
        table.profile().filter("position = 3").drop("position", "column_name")
    ) == [
        ("B.csv", "double", 2, 2, 1, 0),
        ("a.csv", "double", 1, 0, 0, 1),
        ("c.csv", "double", 0, 0, 0, 0),
    ]
