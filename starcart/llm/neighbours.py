"""Approximate nearest neighbour search using shifted space-filling curves.

Vectors are sorted along several Hilbert curves using range partitioning. Neighbours that are far apart on one curve
stay close on another. Each query is compared with the blocks in its search window on every curve, and the top
candidates are merged by exact distance (Liao et al., "High Dimensional Similarity Search with Space Filling Curves",
ICDE 2001).

The required window size depends on the data: small for clustered vectors, but a sizeable fraction of the table for
vectors spread uniformly over many dimensions. It is therefore calibrated against brute-force search on sample queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from starcart.llm.hilbert import HilbertCurve
from starcart.llm.vectors import Vectors, sample_points, matrix, apply_embedding_udf
from starcart.operators.ranking import with_row_number
from starcart.workspace import store

_QUERIES_PER_BATCH = 32
_PAIRS_PER_BATCH = 1 << 14
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """The index uses `curves` Hilbert curves of `axes` dimensions each, fitted on at most `sample_rows` vectors.

    Search windows are sized to reach `recall` on at most `sample_queries` queries. Each task compares one block of
    `block_rows` or more vectors with one lane (salt bucket) of queries at a time. Each side is limited to about
    `tile_values` values.
    """

    curves: int = 8
    axes: int = 12
    recall: float = 0.95
    sample_rows: int = 4_096
    sample_queries: int = 200
    block_rows: int = 2_048
    tile_values: int = 1 << 22
    seed: int = 0

    def tiling(self, dimension: int, radius: int, num_queries: int) -> tuple[int, int]:
        """Return the number of rows per block and the number of lanes.

        A query is shuffled once per block it probes, so the block size grows with the window. A block is shuffled once
        per lane, so the lane count is limited to what its queries could fill, even if all are skewed towards it.
        """
        max_rows = max(self.tile_values // dimension, 1)
        block_rows = min(max(self.block_rows, radius // 4), max_rows)
        return block_rows, max(
            math.ceil(min(num_queries, block_rows + 2 * radius) / max_rows), 1
        )


class CurveIndex:
    """Index of all valid vectors and their `positions` on the curves. See `Vectors` for which rows are included."""

    def __init__(
        self, embeddings: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> None:
        self._settings = settings
        self._vectors = Vectors.of(embeddings)
        self._points = store(
            self._vectors.points.join(
                _compute_curve_positions(self._vectors, settings), "node"
            ),
            "curve_index",
        )

    def search(
        self, query_ids: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours for each `vec_id` in `query_ids`, excluding itself.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score` (exact Euclidean distance). Ties are broken
        by the smaller id. Queries without a valid vector return no rows, and repeated queries are deduplicated.
        Search windows extend `radius` positions on each side. By default, `radius_for` estimates the radius.
        """
        members = self._vectors.members.dropna()
        query_members = members.join(query_ids.select("vec_id"), "vec_id", "left_semi")
        queries = store(
            self._points.join(query_members, "node", "left_semi"), "queries"
        )
        radius = self.radius_for(queries, k) if radius is None else radius
        # Fetch k + 1 because a query's nearest match is its own vector, which other rows may share.
        candidates = _search_windows(
            self._points,
            queries,
            k + 1,
            max(radius, k),
            self._vectors.dimension,
            self._settings,
        )

        ids_per_node = _top_n_per_key(members, "node", ["vec_id"], k + 1).drop("rank")
        nearest = _top_n_per_key(
            candidates.join(ids_per_node, "node"), "query", ["score", "vec_id"], k + 1
        ).drop("rank", "node")
        pairs = query_members.select(
            col("vec_id").alias("query_id"), col("node").alias("query")
        ).join(store(nearest, "nearest"), "query")
        neighbours = pairs.filter(col("vec_id") != col("query_id"))
        return _top_n_per_key(neighbours, "query_id", ["score", "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def radius_for(self, queries: DataFrame, k: int) -> int:
        """Return the minimum radius that reaches the target recall on a sample of the indexed points in `queries`."""
        settings = self._settings
        dimension = self._vectors.dimension
        sample = sample_points(
            queries, queries.count(), settings.sample_queries, settings.seed
        )
        if not len(sample):
            return 0

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                query_idx, point_idx, distances = _find_k_nearest(
                    sample["embedding"], batch["embedding"], k + 1, dimension
                )
                query_positions, point_positions = (
                    matrix(rows["positions"], settings.curves, np.int64)
                    for rows in (sample, batch)
                )
                gaps = np.abs(
                    query_positions[query_idx] - point_positions[point_idx]
                ).min(axis=1)
                columns = [
                    sample["node"].to_numpy()[query_idx],
                    batch["node"].take(point_idx),
                    distances,
                    gaps,
                ]
                yield pa.record_batch(columns, ["query", "node", "score", "gap"])

        candidates = self._points.mapInArrow(
            search_brute_force, "query long, node long, score double, gap long"
        )
        ground_truth = _top_n_per_key(
            candidates.filter(col("query") != col("node")),
            "query",
            ["score", "node"],
            k,
        )
        gaps = [row.gap for row in ground_truth.select("gap").collect()]
        return int(np.quantile(gaps or [0], settings.recall, method="higher"))


def _compute_curve_positions(vectors: Vectors, settings: SearchSettings) -> DataFrame:
    """Return each `node` and its 1-based `positions`. Only the keys are sorted, to avoid shuffling the vectors."""
    sample = (
        vectors.sample(settings.sample_rows, settings.seed)
        if vectors.count
        else np.zeros((1, 1))
    )
    rng = np.random.default_rng(settings.seed)
    curves = [
        HilbertCurve.fit(sample, settings.axes, rng) for _ in range(settings.curves)
    ]

    def compute_keys(embeddings: np.ndarray) -> pa.Array:
        flat_keys = np.column_stack(
            [curve.keys(embeddings) for curve in curves]
        ).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_keys, len(curves)).cast(
            pa.list_(pa.int64())
        )

    keyed = vectors.points.select(
        "node",
        apply_embedding_udf(compute_keys, vectors.dimension, "array<bigint>").alias(
            "keys"
        ),
    )
    exploded = store(keyed, "curve_keys").select(
        "node", posexplode("keys").alias("curve", "key")
    )
    numbered = with_row_number(exploded, ["key", "node"], "position", within=["curve"])
    sorted_by_curve = sort_array(collect_list(struct("curve", "position")))
    return numbered.groupBy("node").agg(sorted_by_curve["position"].alias("positions"))


def _search_windows(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    radius: int,
    dimension: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return `query`, `node` and `score` for each query's `k` nearest points in the blocks its windows overlap."""
    block_rows, num_lanes = settings.tiling(dimension, radius, queries.count())

    def search_block(lane_queries: pa.Table, block: pa.Table) -> pa.Table:
        query_idx, point_idx, distances = _find_k_nearest(
            lane_queries["embedding"], block["embedding"], k, dimension
        )
        return pa.table(
            {
                "query": lane_queries["node"].take(query_idx),
                "node": block["node"].take(point_idx),
                "score": distances,
            }
        )

    curve_cols = [
        "node",
        "embedding",
        posexplode("positions").alias("curve", "position"),
    ]
    position = col("position")
    window_bounds = greatest(position - radius, lit(0)), least(
        position + radius, lit(points.count())
    )
    blocks = (
        points.select(curve_cols)
        .withColumn("block", floor(position / block_rows))
        .withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    )
    probes = (
        queries.select(curve_cols)
        .withColumn("lane", pmod(F.hash("node"), lit(num_lanes)))
        .withColumn(
            "block",
            explode(sequence(*[floor(bound / block_rows) for bound in window_bounds])),
        )
    )
    tile_keys = ["curve", "block", "lane"]
    tiles = probes.groupBy(tile_keys).cogroup(blocks.groupBy(tile_keys))
    candidates = tiles.applyInArrow(search_block, "query long, node long, score double")
    rank = dense_rank().over(Window.partitionBy("query").orderBy("score", "node"))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k)
        .drop("place")
        .distinct()
    )


def _top_n_per_key(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. Each task shuffles only its local top rows."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _find_k_nearest(
    queries: pa.Array, points: pa.Array, k: int, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and exact distances for each query's `k` nearest points, including ties."""
    query_matrix = matrix(queries, dimension)
    point_matrix = matrix(points, dimension)
    squared_norms = np.square(point_matrix).sum(axis=1)
    pairs = [np.zeros((0, 2), np.int64)]
    for start in range(
        0, len(query_matrix) if len(point_matrix) else 0, _QUERIES_PER_BATCH
    ):
        query_batch = query_matrix[start : start + _QUERIES_PER_BATCH]
        # Ranking by matrix product is subject to rounding error, so keep all points within tolerance of the k-th.
        products = -2 * query_batch @ point_matrix.T
        kth = min(k, len(point_matrix)) - 1
        cutoffs = np.partition(
            products + squared_norms * (1 + _ROUNDING_TOLERANCE), kth
        )[:, [kth]]
        cutoffs += (
            2 * _ROUNDING_TOLERANCE * np.square(query_batch).sum(axis=1, keepdims=True)
        )
        pairs.append(
            np.argwhere(products + squared_norms * (1 - _ROUNDING_TOLERANCE) <= cutoffs)
            + [start, 0]
        )

    query_idx, point_idx = np.concatenate(pairs).T
    distances = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        distances[chunk] = np.sqrt(
            np.square(
                query_matrix[query_idx[chunk]] - point_matrix[point_idx[chunk]]
            ).sum(axis=1)
        )
    return query_idx, point_idx, distances
