"""Tests for column expressions and array helpers."""

import random
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shoptrail.functions import dates, matrices
from shoptrail.functions.exact import exact_sum, rounded_mean, rounded_ratio
from shoptrail.functions.hashing import uniform, uniform_matrix
from shoptrail.functions.literals import array_literal, translate
from shoptrail.functions.text import SPACE_SEPARATORS, path_level, strip_or_default
from tests.builders import at, make_df, collect_sorted


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randrange(1, 10**9) for _ in range(5000)]
    amounts_df = make_df(spark, [(cent / 100,) for cent in cents], {"amount": "double"})
    totals = {
        amounts_df.repartition(num_partitions).agg(exact_sum("amount")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {sum(cents) / 100}


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_sum_keeps_precision_beyond_ten_trillion(spark, parts):
    amounts_df = spark.range(0, 20_000_001, numPartitions=parts).selectExpr(
        "500000.01D AS amount", "3000 AS times"
    )
    totals = amounts_df.agg(
        exact_sum("amount"), exact_sum("amount", times=col("times"))
    ).first()
    assert tuple(totals) == (
        20_000_001 * 50_000_001 / 100,
        3000 * 20_000_001 * 50_000_001 / 100,
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([], 0),
        ([None], 0),
        ([0.1, 0.2], 0.3),
        ([1e-12], 1e-12),
        ([9e12, 9e12], 18e12),
        ([9e13, 9e13], 18e13),
        ([1e300, 1.5], 1e300),
        ([1e308, 1.5], 1e308),
    ],
)
def test_exact_sum_handles_empty_null_and_extreme_values(spark, amounts, total):
    assert (
        make_df(spark, zip(amounts), {"amount": "double"})
        .agg(exact_sum("amount"))
        .first()[0]
        == total
    )


def test_rounded_ratio_rounds_half_up(spark):
    cases = [(cents, count) for cents in range(1, 6100) for count in (2, 6, 10, 14)]
    df = make_df(spark, cases, {"cents": "bigint", "count": "bigint"})
    actual_df = df.withColumn(
        "mean", rounded_ratio(col("cents") / 100, col("count"), 2)
    )
    assert collect_sorted(actual_df) == [
        (cents, count, float((Decimal(cents) / count).quantize(1, ROUND_HALF_UP) / 100))
        for cents, count in cases
    ]


def test_rounded_mean_rounds_negative_half_away_from_zero(spark):
    assert (
        make_df(spark, zip([-1, 0, 0, 0]), {"days": "int"})
        .agg(rounded_mean("days", 1))
        .first()[0]
        == -0.3
    )


def test_date_parts_use_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        at("11-03 00:00"),
        at("11-30 23:59:59.999999"),
    ]
    date_col = dates.utc_date("time")
    date_parts_df = make_df(spark, zip(timestamps), {"time": "timestamp"}).select(
        date_col,
        dates.utc_hour("time"),
        dates.day_of_week(date_col),
        dates.is_weekend(date_col),
        dates.date_key(date_col),
    )
    assert collect_sorted(date_parts_df) == [
        (date(1969, 12, 31), 23, 3, False, 19691231),
        (date(2019, 11, 3), 0, 0, True, 20191103),
        (date(2019, 11, 30), 23, 6, True, 20191130),
    ]


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert SPACE_SEPARATORS == "".join(
        char for char in characters if unicodedata.category(char) == "Zs"
    )


def test_strip_or_default_preserves_tabs_and_inner_spaces(spark):
    texts = [
        None,
        "",
        SPACE_SEPARATORS,
        " a b ",
        "\ta\t",
        *(f"{space}x{space} " for space in SPACE_SEPARATORS),
    ]
    df = make_df(spark, enumerate(texts), {"place": "int", "text": "string"})
    stripped = [
        text
        for _, text in collect_sorted(
            df.withColumn("text", strip_or_default("text", "?"))
        )
    ]
    assert stripped == ["?", "?", "?", "a b", "\ta\t", *"x" * len(SPACE_SEPARATORS)]


def test_missing_path_levels_are_empty(spark):
    paths_df = make_df(
        spark, zip([".lead", "a..c", "toys", "x.y.z"]), {"path": "string"}
    )
    levels_df = paths_df.select(path_level("path", 1), path_level("path", 2))
    assert collect_sorted(levels_df) == [
        ("", "lead"),
        ("a", ""),
        ("toys", ""),
        ("x", "y"),
    ]


def test_uniform_is_evenly_distributed_and_uncorrelated_across_seeds(spark):
    samples = (
        spark.range(50_000)
        .select(uniform(1, "id").alias("a"), uniform(2, "id").alias("b"))
        .toArrow()
    )
    assert np.histogram(samples["a"], bins=10, range=(0, 1))[0] == pytest.approx(
        [5000] * 10, rel=0.06
    )
    assert abs(np.corrcoef(samples["a"], samples["b"])[0, 1]) < 0.02


def test_literals_preserve_exact_values(spark):
    longs = [2**63 - 1, -(2**63)]
    doubles = [0.1 + 0.2, -1e-300]
    df = spark.range(1).select(
        array_literal(longs, "bigint"),
        array_literal(doubles, "double"),
        array_literal([], "int"),
    )
    assert tuple(df.first()) == (longs, doubles, [])
    assert collect_sorted(
        spark.range(2).select("id", translate("id", {1: "it's"}, "string"))
    ) == [(0, None), (1, "it's")]


@given(st.lists(st.integers(0, 5), min_size=1), st.data())
def test_binary_column_round_trip(counts, data):
    items = np.arange(sum(counts) * 3, dtype=np.float32).reshape(-1, 3)
    offset = data.draw(st.integers(0, len(counts)))
    column = matrices.to_binary(items, np.array(counts))[offset:]
    decoded_items, decoded_counts = matrices.from_binary(
        column, np.dtype((np.float32, (3,)))
    )
    assert decoded_items.tolist() == items[sum(counts[:offset]) :].tolist()
    assert decoded_counts.tolist() == counts[offset:]


def test_uniform_matrix_is_evenly_distributed_uncorrelated_and_deterministic_per_key():
    keys = np.arange(-25_000, 25_000)
    samples = np.hstack([uniform_matrix(seed, keys, 3) for seed in (0, 1)])
    assert np.histogram(samples, bins=10, range=(0, 1))[0] == pytest.approx(
        [30_000] * 10, rel=0.03
    )
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(6), abs=0.02)
    assert np.array_equal(uniform_matrix(0, keys[::-7], 3), samples[::-7, :3])


@pytest.mark.parametrize("rows", [0, 100])
def test_sum_over_batches_combines_partial_sums_above_max_partials(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(matrices, "_MAX_PARTIALS", 2)
    vectors_df = spark.range(0, rows, numPartitions=5).selectExpr(
        "array(1D, double(id)) AS vector"
    )
    total = matrices.sum_over_batches(
        vectors_df, lambda batch: matrices.to_matrix(batch["vector"]).sum(axis=0), (2,)
    )
    assert total.tolist() == [rows, sum(range(rows))]
