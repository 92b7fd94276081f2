"""Test the CLI end to end on synthetic data."""

import pytest

from shoptrail.cli import main
from shoptrail.sources import schemas
from tests.builders import at, make_delivery, collect_sorted, write_parquet

PERIOD_ARGS = (
    "--first-day",
    "2019-11-01",
    "--last-day",
    "2019-11-30",
    "--max-events",
    "9",
)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns stdout with spaces removed."""

    def run_command(*args):
        capsys.readouterr()
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_merge_compact_and_watch_feed_commands(run, warehouse, tmp_path):
    root = warehouse.root
    for batch_id, day in (("first", "11-01"), ("second", "11-02")):
        write_parquet(
            tmp_path / "feed" / f"{batch_id}.parquet",
            [make_delivery(at(day))],
            schemas.DELIVERY,
        )
        report = run(
            "merge",
            root,
            batch_id,
            tmp_path / "feed" / f"{batch_id}.parquet",
            *PERIOD_ARGS,
            "--follow",
            "dim_user",
        )
        assert f"|2019-{day}|0|1|1|0|0.0|0.0|true|" in report
    assert collect_sorted(warehouse.read("dim_user"), "active_days") == [(2,)]
    assert len(run("compact", root, "dim_user").splitlines()) == 1
    run("watch-feed", root, tmp_path / "feed", "feed_quality")
    assert collect_sorted(warehouse.read("feed_quality"), "deliveries") == [(1,), (1,)]


def test_analyse_writes_to_output_path(run, spark, small_dir, tmp_path):
    run("analyse", "top_brands", small_dir, "--output", tmp_path / "brands")
    assert spark.read.parquet(str(tmp_path / "brands")).count() == 10


def test_load_reports_missing_file(spark, warehouse, capsys):
    assert main(["load", warehouse.root, f"{warehouse.root}/gone.csv"], spark) == 1
    assert "gone.csv" in capsys.readouterr().err
