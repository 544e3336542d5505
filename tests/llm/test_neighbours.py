import math

import numpy as np
import pytest

from nightsky.llm.neighbours import bisect_graph, build_index, build_knn_graph


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, vector int, partition int"
    return spark.createDataFrame([(*row, 0, 0) for row in rows], schema)


def make_clustered_points(count):
    rng = np.random.default_rng(0)
    return 3 * rng.normal(size=(32, 12))[rng.integers(32, size=count)] + rng.normal(
        size=(count, 12)
    )


def brute_force_knn(points, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest = [
            i for i in np.argsort(distances, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, 1)
        )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_points(2000)
    graph = build_knn_graph(points)
    partition_ids = bisect_graph(points, graph, 3)
    assert np.bincount(partition_ids).tolist() == [250] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_search_reaches_target_recall_with_few_probes(spark):
    points = make_clustered_points(4200)
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(embeddings_df, max_sample=1500)
    n_probes = index.probes_for_recall(10, 0.97)
    actual = (
        index.search(embeddings_df.filter("vec_id % 50 = 0"), 10, n_probes)
        .select("query_id", "vec_id")
        .collect()
    )
    expected = {
        (query_id, i)
        for query_id, _, i, _ in brute_force_knn(points, range(0, 4200, 50))
    }
    assert sum(index.sizes) == 4200 and n_probes <= len(index.sizes) / 4
    assert len(expected.intersection(map(tuple, actual))) >= 0.93 * len(expected)


def test_exhaustive_search_is_exact_with_duplicate_vectors_and_small_blocks(spark):
    points = make_clustered_points(600)
    points[::3] = points[0]
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(embeddings_df, block_bytes=2000)
    actual = (
        index.search(embeddings_df.filter("vec_id % 10 = 0"), 10, len(index.sizes))
        .drop("probe")
        .collect()
    )
    assert sorted(actual) == list(brute_force_knn(points, range(0, 600, 10)))


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (11, [1.0, 2.0]),
        (11, [1.0, 2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    index = build_index(embeddings_df)
    actual = (
        index.search(embeddings_df, 10, index.probes_for_recall(10, 0.9))
        .drop("probe")
        .collect()
    )
    assert sorted(actual) == [(10, 1, 11, 2.0), (10, 2, 11, 2.0), (11, 1, 10, 2.0)]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_search_handles_empty_single_row_and_identical_vectors(spark, count):
    embeddings_df = make_embeddings_df(spark, [(i, [1.0, 2.0]) for i in range(count)])
    index = build_index(embeddings_df)
    result_df = index.search(
        embeddings_df.filter("vec_id = 0"), 10, index.probes_for_recall(10, 0.9)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == list(range(1, count))[
        :10
    ]
