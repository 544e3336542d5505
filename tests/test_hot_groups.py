"""Test that skew-aware operators, which split large groups, match their unsplit equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, median, row_number

from nightsky.operators.background import estimate_exposure_background
from nightsky.operators.clipping import fit_sigma_clipped_line
from nightsky.operators.companions import connected_components
from nightsky.operators.hot_groups import find_hot_groups, group_median
from nightsky.operators.ids import with_new_ids
from nightsky.operators.nightly import with_nightly_rank
from nightsky.operators.ordered import (
    MAX_BLOCK_ROWS,
    two_sided_asof_join,
    assign_blocks,
    with_lag,
    with_row_number,
)
from nightsky.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.rows import image, append_table_files, create_df, split_into_tiles


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with duplicate times. Key 0 has half the rows; blocks range from empty to hundreds of rows."""
    rng = np.random.default_rng(1)
    n_rows = 3000
    columns = {
        "id": rng.permutation(n_rows) * 1000 - 500_000,
        "key": rng.integers(0, 40, n_rows) * (rng.random(n_rows) < 0.5),
        "time": np.round(rng.exponential(1, n_rows) ** 4 / 50, 4),
        "value": pa.array(rng.normal(size=n_rows), mask=rng.random(n_rows) < 0.1),
    }
    return spark.createDataFrame(pa.table(columns))


ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module", params=[MAX_BLOCK_ROWS, 50])
def blocked(events, request):
    return assign_blocks(events, ["key"], ORDER_COLUMNS, request.param)


def test_with_lag_matches_window_lag(events, blocked):
    expected_df = events.withColumn(
        "last_value",
        lag("value").over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS)),
    )
    assert_same_rows(with_lag(blocked, ["key"], ORDER_COLUMNS, ["value"]), expected_df)


def test_with_row_number_matches_window_row_number(events, blocked):
    expected_df = events.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert_same_rows(with_row_number(blocked, ["key"], ORDER_COLUMNS, "n"), expected_df)


def test_many_duplicate_timestamps_are_split_across_blocks(spark):
    n_rows = 3 * MAX_BLOCK_ROWS
    blocked_df = assign_blocks(
        spark.range(n_rows).selectExpr("id", "1 AS key", "0.5D AS time"),
        ["key"],
        ORDER_COLUMNS,
    )
    assert (
        blocked_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < MAX_BLOCK_ROWS
    )
    assert (
        with_lag(blocked_df, ["key"], ORDER_COLUMNS, ["id"])
        .filter("last_id = id - 1")
        .count()
        == n_rows - 1
    )


def test_nightly_rank_handles_integer_fractional_and_negative_sort_keys(events):
    df = events.dropna().selectExpr(
        "key AS nightid", "id AS objid", "if(id % 3 = 0, value, rint(value)) AS value"
    )
    expected_df = df.withColumn(
        "position",
        row_number().over(Window.partitionBy("nightid").orderBy("value", "objid")),
    )
    assert_same_rows(with_nightly_rank(df, col("value")), expected_df)


@pytest.mark.parametrize("limit", [MAX_BLOCK_ROWS, 20])
def test_two_sided_asof_join_matches_brute_force(events, limit):
    right_df = (
        events.filter("id % 7 = 0").groupBy("key", "time").agg(F.min("id").alias("id"))
    )
    left_df = events.filter("id % 3 = 0")
    right_rows = to_dicts(right_df)

    def find_nearest_id(left_row, min_or_max, compare):
        candidates = [
            row
            for row in right_rows
            if row["key"] == left_row["key"] and compare(row["time"], left_row["time"])
        ]
        return min_or_max(
            candidates, key=lambda row: row["time"], default={"id": None}
        )["id"]

    expected = [
        (
            row["id"],
            find_nearest_id(row, max, float.__le__),
            find_nearest_id(row, min, float.__gt__),
        )
        for row in to_dicts(left_df)
    ]
    joined_df = two_sided_asof_join(left_df, right_df, ["key"], "time", limit)
    assert to_sorted_tuples(
        joined_df.selectExpr("id", "before.id AS before", "after.id AS after")
    ) == sorted(expected)


@pytest.mark.parametrize("value", ["value", "rint(value)", "exp(20 * value)"])
def test_hot_group_median_is_exact(events, value):
    df = events.selectExpr("key", f"if(key = 7, NULL, {value}) AS value")
    expected_df = df.groupBy("key").agg(
        median("value").alias("median"), F.max("value").alias("top")
    )
    assert_same_rows(
        group_median(df, ["key"], "value", F.max("value").alias("top"), limit=30),
        expected_df,
        tolerance=0,
    )


def test_find_hot_groups_returns_only_groups_above_limit(events):
    assert find_hot_groups(events, ["key"], 3000) is None
    assert to_sorted_tuples(find_hot_groups(events, ["key"], 1000).keys) == [(0,)]


def test_new_ids_are_unique_and_independent_of_partitioning(events):
    first, second = (
        to_sorted_tuples(
            with_new_ids(events.repartition(n), "new", ["id"], 500), "new", "id"
        )
        for n in (2, 5)
    )
    assert first == second
    assert len({new_id for new_id, _ in first}) == len(first) and first[0][0] > 500


@pytest.mark.parametrize("limit", [10**6, 25])
def test_single_task_and_distributed_sigma_clipped_fits_match_brute_force(spark, limit):
    rng = np.random.default_rng(2)
    series = {}
    for key, size in enumerate([1, 12, 40, 300]):
        times = 2458800 + rng.random(size) * 90
        noise = rng.uniform(-0.1, 0.1, size)
        outbursts = rng.random(size) < 0.1
        series[key] = times, 15 + 0.01 * (times - 2458800) + noise - outbursts
    series[4] = np.full(30, 2458800.123), np.append(np.full(29, 15.1), 9)
    points = [
        {"key": key, "t": t, "y": v} for key in series for t, v in zip(*series[key])
    ]
    points = spark.createDataFrame(pa.Table.from_pylist(points))
    fits_df = fit_sigma_clipped_line(
        points, ["key"], find_hot_groups(points, ["key"], limit), 2.5, floor=0.05
    )
    assert_same_rows(
        fits_df,
        [
            {"key": key, **brute_force.clipped_line(*series[key], 2.5, 0.05)}
            for key in series
        ],
    )


@pytest.mark.parametrize("n_extremes", [10**6, 1])
def test_background_ignores_stars_masked_pixels_and_duplicate_or_malformed_tiles(
    spark, n_extremes
):
    star_field = np.random.default_rng(3).integers(90, 110, (20, 40)).astype(float)
    star_field[3, 4], star_field[9, 30], star_field[:, 7] = 60000, 400, np.nan
    at_clip_threshold = np.array([[0.0] * 9 + [10.0]])
    tiles = [
        *split_into_tiles(1, star_field) * 2,
        {"expid": 1, "tile_x": 9, "pixels": [1e6]},
        *split_into_tiles(2, np.full((16, 16), 0.1)),
        {"expid": 3, **image(at_clip_threshold)},
        {"expid": 4, **image(np.full((4, 4), np.nan))},
        {"expid": 5, "pixels": None},
    ]
    expected = [
        {"expid": expid, **brute_force.estimate_background(pixels.astype(np.float32))}
        for expid, pixels in {
            1: star_field,
            2: np.full(256, 0.1),
            3: at_clip_threshold,
        }.items()
    ]
    assert [(row["n_kept"], row["n_rounds"]) for row in expected] == [
        (778, 2),
        (256, 0),
        (10, 0),
    ]
    assert_same_rows(
        estimate_exposure_background(
            create_df(spark, "image_tiles", tiles), n_extremes=n_extremes
        ),
        expected,
    )


def test_large_frame_background_is_estimated_in_one_pass(spark, tmp_path, activity):
    rng = np.random.default_rng(4)
    frame = rng.normal(500, 7, (2048, 2048)) + rng.exponential(300, (2048, 2048)) * (
        rng.random(2048) < 0.01
    )
    frame = frame.astype(np.float32)
    tiles = frame.reshape(128, 16, 128, 16).swapaxes(1, 2).reshape(-1, 256)
    rows = [
        {"tile_x": n % 128, "tile_y": n // 128, "pixels": tile}
        for n, tile in enumerate(tiles)
    ]
    input_dir = append_table_files(
        tmp_path,
        image_tiles=[{"expid": 1, "width": 16, "height": 16, **row} for row in rows],
    )
    with activity() as metrics:
        result = to_dicts(
            estimate_exposure_background(read_table(spark, input_dir, "image_tiles"))
        )
    assert_same_rows(result, [{"expid": 1, **brute_force.estimate_background(frame)}])
    assert metrics.rows_read < 1.1 * len(rows) and metrics.rows_shuffled < 100


def test_connected_components_on_long_chain_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -6)]
    )
    labels_df = connected_components(
        spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node").alias("low"), count("*").alias("size")
    )
    assert to_sorted_tuples(components_df, "low", "size") == [
        (-6, 2),
        (0, 301),
        (1000, 200),
    ]
