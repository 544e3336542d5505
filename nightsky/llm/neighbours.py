"""Approximate nearest neighbour search over learned partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a softmax classifier is
trained to predict a point's partition. Each row is assigned to its most probable partition. A query
probes its top partitions and ranks their rows by exact Euclidean distance. The number of probes is
tuned against a brute-force search.

Input tables have `vec_id` and `embedding` columns. A row is ignored if its id is null, or if its vector
is null, all zeros, has a null or non-finite component or does not have the most common dimension. Rows
with the same id are separate candidates but a single query. An empty table yields no neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number, size, xxhash64

from nightsky.llm.columns import array_literal_sql
from nightsky.llm.learning import Adam
from nightsky.sources.scratch import materialize, temporary_tables

_GRAPH_DEGREE = 10


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def likeliest(self, top_n: int) -> Column:
        """Return the `top_n` partitions for each `vector`, most probable first."""

        @arrow_udf("array<int>")
        def predict_partitions(vectors: pa.Array) -> pa.Array:
            ranked = np.argsort(
                -(_to_matrix(vectors) @ self.weights + self.bias), axis=1, kind="stable"
            )[:, :top_n]
            offsets = np.arange(len(ranked) + 1) * ranked.shape[1]
            return pa.ListArray.from_arrays(offsets, ranked.ravel().astype(np.int32))

        return predict_partitions("vector")


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned vector index.

    `rows` holds the indexed (vec_id, vector, partition) rows, `sizes` the row count of each
    partition, and `block_bytes` the limit on vector bytes per task.
    """

    rows: DataFrame
    sizes: list[int]
    router: Router
    block_bytes: int

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the `k` nearest other `vec_id`s for each `query_id`, searching its top `n_probes` partitions.

        `score` is the distance and `rank` is 1-based, with ties broken by the smaller id. `probe` is the
        1-based rank of the partition that held the row. Probing all partitions gives an exact search.
        """
        dim = len(self.router.weights)
        queries = _filter_valid_embeddings(queries).filter(size("vector") == dim)
        deduplicated_df = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        routed_df = materialize(
            deduplicated_df.withColumn("route", self.router.likeliest(n_probes))
        )
        probes_df = routed_df.selectExpr(
            "vec_id", "vector", "posexplode(route) AS (probe, partition)"
        )

        # Handle skew by salting: split each partition's rows and queries into blocks and compare every pair of blocks.
        rows_per_block = (
            min(self.block_bytes // (8 * dim), 2 * sum(self.sizes) // len(self.sizes))
            + 1
        )
        n_row_blocks, n_query_blocks = (
            f"{array_literal_sql(count // rows_per_block + 1 for count in counts)}[partition]"
            for counts in (self.sizes, _partition_sizes(probes_df, len(self.sizes)))
        )

        def group_by_block(
            df: DataFrame,
            salt_col: str,
            n_salts: str,
            replica_col: str,
            n_replicas: str,
        ):
            block_exprs = (
                f"pmod(xxhash64(vec_id), {n_salts}) AS {salt_col}",
                f"explode(sequence(0, {n_replicas} - 1)) AS {replica_col}",
            )
            return df.selectExpr("*", *block_exprs).groupBy(
                "partition", "row_block", "query_block"
            )

        def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _nearest_in_block(query_block, row_block, k)

        candidates_df = (
            group_by_block(
                probes_df, "query_block", n_query_blocks, "row_block", n_row_blocks
            )
            .cogroup(
                group_by_block(
                    self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
                )
            )
            .applyInArrow(
                rerank, "query_id bigint, vec_id bigint, score double, probe int"
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        top_k_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
        return top_k_df.selectExpr(
            "query_id", "rank", "vec_id", "score", "probe + 1 AS probe"
        )

    @temporary_tables()
    def probes_for_recall(
        self, k: int, target_recall: float, n_queries: int = 256
    ) -> int:
        """Return the fewest probes that reach `target_recall` at `k`, measured by exact search on `n_queries` rows.

        The result is also large enough for every query to have `k` other rows as candidates, if that many exist.
        """
        sample_df = (
            self.rows.orderBy(F.hash("vec_id"))
            .limit(n_queries)
            .withColumnRenamed("vector", "embedding")
        )
        probe_ranks = sorted(
            row.probe
            for row in self.search(sample_df, k, len(self.sizes))
            .select("probe")
            .collect()
        )
        min_probes = int(np.searchsorted(np.cumsum(sorted(self.sizes)), k + 1)) + 1
        return min(
            max(
                [
                    min_probes,
                    *probe_ranks[: math.ceil(target_recall * len(probe_ranks))],
                ]
            ),
            len(self.sizes),
        )


def build_index(
    embeddings: DataFrame,
    max_sample: int = 10_000,
    max_partitions: int = 256,
    block_bytes: int = 16 << 20,
) -> PartitionIndex:
    """Learn about sqrt(n_rows) / 2 partitions from at most `max_sample` rows, and assign every row to one."""
    vectors_df = _filter_valid_embeddings(embeddings)
    dim_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    dim, n_rows = dim_counts_df.orderBy(desc("count"), "length").first() or (1, 0)
    vectors_df = vectors_df.filter(size("vector") == dim)
    depth = int(
        math.log2(max(min(math.sqrt(n_rows) / 2, max_partitions, max_sample / 32), 1))
    )
    router = Router(np.zeros((dim, 1)), np.zeros(1))
    if depth:
        sample_df = (
            vectors_df.withColumn("draw", xxhash64("vec_id", "vector"))
            .orderBy("draw")
            .limit(max_sample)
        )
        router = _fit_router(
            _to_matrix(sample_df.repartition(1).toArrow().sort_by("draw")["vector"]),
            depth,
        )
    indexed_df = materialize(vectors_df.withColumn("partition", router.likeliest(1)[0]))
    return PartitionIndex(
        indexed_df, _partition_sizes(indexed_df, 2**depth), router, block_bytes
    )


def bisect_graph(points: np.ndarray, graph: np.ndarray, depth: int) -> np.ndarray:
    """Split a graph, given as adjacency lists, into 2^`depth` balanced partitions with a small edge cut.

    Each partition is bisected at the median of an approximate slow-mixing eigenvector of its random
    walk, computed by smoothing its first principal component along the edges.
    """
    assignments = np.zeros(len(points), int)
    node_ids = np.repeat(np.arange(len(points)), graph.shape[1])
    src = np.append(node_ids, graph)
    dst = np.append(graph, node_ids)
    for level in range(depth):
        same_partition = assignments[src] == assignments[dst]
        src = src[same_partition]
        dst = dst[same_partition]
        partition_indices = [
            np.flatnonzero(assignments == partition) for partition in range(2**level)
        ]
        eigenvector = np.zeros(len(points))
        for indices in partition_indices:
            centred = points[indices] - points[indices].mean(axis=0)
            eigenvector[indices] = np.linalg.svd(centred, full_matrices=False)[0][:, 0]
        degrees = np.bincount(src, minlength=len(points))
        for _ in range(20):
            eigenvector = (
                eigenvector + np.bincount(src, eigenvector[dst], len(points))
            ) / (1 + degrees)
        for indices in partition_indices:
            assignments[
                indices[
                    np.argsort(eigenvector[indices], kind="stable")[len(indices) // 2 :]
                ]
            ] += (2**level)
    return assignments


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    half_sq_norms = (points**2).sum(axis=1) / 2
    degree = min(_GRAPH_DEGREE, len(points) - 1)
    blocks = np.array_split(points, len(points) // 256 + 1)
    return np.vstack(
        [
            np.argpartition(half_sq_norms - block @ points.T, degree)[
                :, : degree + 1
            ].copy()
            for block in blocks
        ]
    )


def _fit_router(sample: np.ndarray, depth: int) -> Router:
    """Train the router on soft labels: the distribution of each point's neighbours over the partitions.

    This target matches what a query needs, which is to find the partitions that hold its neighbours.
    """
    centre = np.median(sample, axis=0)
    scale = np.abs(sample - centre).mean() or 1.0
    points = ((sample - centre) / scale).astype(np.float32)
    graph = build_knn_graph(points)
    one_hot = np.eye(2**depth, dtype=np.float32)[bisect_graph(points, graph, depth)]
    targets = sum(one_hot[neighbour] for neighbour in graph.T) / graph.shape[1]
    weights = np.zeros((points.shape[1], 2**depth), np.float32)
    bias = np.zeros(2**depth, np.float32)
    optimizer = Adam(weights, bias)
    rng = np.random.default_rng(0)
    for learning_rate in np.linspace(0.03, 0, 400):
        batch = rng.integers(len(points), size=1024)
        logits = points[batch] @ weights + bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        optimizer.step(
            [points[batch].T @ errors, errors.sum(axis=0)], float(learning_rate)
        )
    return Router(weights / scale, bias - centre / scale @ weights)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _partition_sizes(df: DataFrame, n_partitions: int) -> list[int]:
    counts = dict(df.groupBy("partition").count().collect())
    return [counts.get(partition, 0) for partition in range(n_partitions)]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest rows for each query within one pair of blocks.

    A matrix product shortlists candidates, with a tolerance for floating-point error. Exact
    distances are then computed from the vector differences.
    """
    query_indices = [np.zeros(0, int)]
    row_indices = [np.zeros(0, int)]
    scores = [np.zeros(0)]
    if queries.num_rows and rows.num_rows:
        row_vectors = _to_matrix(rows["vector"])
        row_ids = rows["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"])
        query_ids = queries["vec_id"].to_numpy()
        sq_norms = (row_vectors**2).sum(axis=1)
        kth = min(k, len(row_ids)) - 1
        tolerance = 1e-9 * (sq_norms.max() + (query_vectors**2).sum(axis=1))
        for start in range(0, len(query_vectors), 64):
            for i, approx_scores in enumerate(
                sq_norms - 2 * query_vectors[start : start + 64] @ row_vectors.T, start
            ):
                is_self = row_ids == query_ids[i]
                approx_scores[is_self] = np.inf
                candidates = np.flatnonzero(
                    ~is_self
                    & ~(
                        approx_scores
                        > np.partition(approx_scores, kth)[kth] + tolerance[i]
                    )
                )
                distances = np.sqrt(
                    ((row_vectors[candidates] - query_vectors[i]) ** 2).sum(axis=1)
                )
                top_k = np.lexsort((row_ids[candidates], distances))[:k]
                query_indices.append(np.full(len(top_k), i))
                row_indices.append(candidates[top_k])
                scores.append(distances[top_k])
    matched_queries = queries.select(["vec_id", "probe"]).take(
        np.concatenate(query_indices)
    )
    return pa.table(
        {
            "query_id": matched_queries["vec_id"],
            "vec_id": rows["vec_id"].take(np.concatenate(row_indices)),
            "score": np.concatenate(scores),
            "probe": matched_queries["probe"],
        }
    )
