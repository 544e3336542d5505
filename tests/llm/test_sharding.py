import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest

from nightsky.llm.sharding import assign_hilbert_shards, with_curve_index, write_shards
from tests.llm.corpus import assert_columns_preserved, documents, make_edge_case_rows


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"axis_{i}" for i in range(n_axes)]
    axis_exprs = [f"shiftright(id, {bits * i}) % {1 << bits}" for i in range(n_axes)]
    grid_df = (
        spark.range(1 << bits * n_axes)
        .selectExpr(f"array({', '.join(axis_exprs)})", *axis_exprs)
        .toDF("cell", *axes)
    )
    curve = sorted(
        with_curve_index(grid_df, axes, bits).collect(), key=lambda row: row.curve_index
    )
    assert [row.curve_index for row in curve] == list(range(1 << bits * n_axes))
    assert all(
        sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1
        for a, b in itertools.pairwise(curve)
    )


def test_shards_are_balanced_and_contiguous_with_skew_and_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), *((100 + i, "same") for i in range(300))],
        clashing=True,
    )
    rows = assign_hilbert_shards(
        docs_df, ("lang", "source", "n_chars", "a.b"), 7
    ).collect()
    rows.sort(key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in rows)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert [(row.shard, row.slot) for row in rows] == [
        (s, slot) for s in range(7) for slot in range(shard_sizes[s])
    ]
    assert all(a.curve_index <= b.curve_index for a, b in itertools.pairwise(rows))
    assert Counter(row[:-3] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert_columns_preserved(rows)


def test_parquet_statistics_allow_pruning_on_either_dimension(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "pow(id % 64, 3) AS score",
        "date_add(DATE'2020-01-01', int(id div 64)) AS day",
    )
    assert (
        write_shards(docs_df, str(tmp_path / "shards"), ("score", "day"), 16).count()
        == 4096
    )
    for column in (2, 3):
        files = (tmp_path / "shards").glob("shard=*/*.parquet")
        min_stats = [
            (
                pq.read_metadata(file).row_group(0).column(column).statistics.min,
                file.parent,
            )
            for file in files
        ]
        assert (
            len({shard for value, shard in min_stats if value == min(min_stats)[0]})
            == 4
        )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_fewer_rows_than_shards(spark, tmp_path, n_rows):
    docs_df = documents(spark, [(i, "text") for i in range(n_rows)])
    assert [
        row.slot
        for row in write_shards(
            docs_df, str(tmp_path / "shards"), ["source"], 8
        ).collect()
    ] == [0] * n_rows


@pytest.mark.parametrize("n_rows", [0, 4])
def test_handles_all_null_dimensions(spark, n_rows):
    docs_df = documents(spark, [(i, None, None) for i in range(n_rows)])
    sharded_df = assign_hilbert_shards(
        docs_df, ("lang", "source", "n_chars"), 2
    ).select("doc_id", "curve_index", "shard", "slot")
    assert sorted(sharded_df.collect()) == [
        (i, 0, i // 2, i % 2) for i in range(n_rows)
    ]
