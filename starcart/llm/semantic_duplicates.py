"""Semantic deduplication: find near-duplicate embeddings within spherical k-means cells.

Based on Abbas et al., "SemDeDup" (2023). To avoid missing matches across cell boundaries, each vector is assigned to
its nearest cell and also searches every cell whose boundary is within half the match distance. If two matching vectors
are in different cells, at least one is that close to the boundary. Cells are compared in tiles of bounded size. Rather
than emitting pairs, a tile emits match counts and one edge per vector, enough to preserve its connected components.

The first pass probes the nearest few of those cells. The rest, the vector's far cells, can be a large share of all
cells, so the second pass shuffles the vector once per district (a range of consecutive cells) and searches only its
far cells there. For vectors spread uniformly over many dimensions, this pass is quadratic in the number of vectors.

A dense cluster of near-duplicates falls into one cell and pulls the centroid towards it. Any two vectors within half
the threshold angle of a centroid are guaranteed to match, so matches within this core are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from starcart.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    label_components,
    iter_batch_slices,
)
from starcart.llm.columns import wrap_rows_in_struct
from starcart.llm.vectors import Vectors, matrix, apply_embedding_udf, normalize_rows
from starcart.operators.components import find_component_roots
from starcart.workspace import store

_DOT_PRODUCTS_PER_BATCH = 1 << 19

# The second pass runs in batches that each shuffle about this many rows per vector, which bounds disk usage.
_REPLICAS_PER_PASS = 4

# Row indices within a tile: (queries, candidates).
_RowIndexPair = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CellSettings:
    """Similarity search settings. Two vectors match if their cosine similarity is at least `threshold`.

    The cell count is the square root of the vector count, capped at `max_cells`. Centroids are fitted in `iterations`
    steps on at most `sample_per_cell` vectors per cell and `sample_rows` in total. The first pass searches up to
    `probes` cells per vector, in tiles of about `tile_rows` candidates and `probes` times as many queries. Second-pass
    tiles hold about `far_tile_bytes` each of candidates and queries. Only `threshold` affects which matches are found;
    the other settings control how the work is partitioned.
    """

    threshold: float = 0.9
    probes: int = 8
    max_cells: int = 16_384
    sample_per_cell: int = 64
    sample_rows: int = 131_072
    iterations: int = 8
    tile_rows: int = 512
    seed: int = 0
    far_tile_bytes: int = 1 << 23


@dataclass(frozen=True)
class _CellIndex:
    """Cell centroids, grouped into districts of `per_district` consecutive cells targeting `district_rows` vectors."""

    centres: np.ndarray
    per_district: int
    district_rows: int

    @classmethod
    def fit(cls, vectors: Vectors, settings: CellSettings) -> _CellIndex:
        num_cells = min(round(vectors.count**0.5), settings.max_cells)
        sample = vectors.sample(
            min(num_cells * settings.sample_per_cell, settings.sample_rows),
            settings.seed,
        )
        centroids = spherical_k_means(
            normalize_rows(sample), num_cells, settings.iterations, settings.threshold
        )
        row_bytes = 4 * vectors.dimension + 8 * settings.probes + len(centroids) // 8
        district_rows = max(settings.far_tile_bytes // row_bytes, 1)
        return cls(
            centroids,
            math.ceil(len(centroids) / (vectors.count // district_rows + 1)) or 1,
            district_rows,
        )


def cluster_semantic_duplicates(
    embeddings: DataFrame, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return each `vec_id` with `n_links`, its match count, and `component_id`, the smallest id in its component.

    Identical vectors match each other. Invalid vectors, as defined by `Vectors`, match nothing. Duplicate ids produce
    one row, null ids are dropped, and empty input returns no rows.
    """
    vectors = Vectors.of(embeddings)
    index = _CellIndex.fit(vectors, settings)
    points = _with_cells(vectors, index, settings)
    probed_matches = store(
        _compare_cells(points, vectors.dimension, settings), "tile_reports"
    )
    matches = probed_matches.unionByName(
        store(_find_guaranteed_edges(points), "certain_links")
    )
    for far_matches in _compare_far_cells(points, vectors, index, settings):
        matches = matches.unionByName(store(far_matches, "far_reports"))
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = store(
        match_counts.join(
            find_component_roots(matches.select("node", "anchor")), "node", "left"
        ),
        "groups",
    )
    return vectors.members.join(components, "node", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("root", "node", "vec_id").alias("component_id"),
    )


def drop_semantic_duplicates(
    embeddings: DataFrame, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return the input rows, unchanged, whose id is null or the smallest in its connected component."""
    duplicates = cluster_semantic_duplicates(embeddings, settings).filter(
        col("vec_id") != col("component_id")
    )
    return (
        wrap_rows_in_struct(embeddings, vec_id=col("vec_id"))
        .join(duplicates, "vec_id", "anti")
        .select("row.*")
    )


def spherical_k_means(
    sample: np.ndarray, num_cells: int, iterations: int, prune_threshold: float
) -> np.ndarray:
    """Fit unit-norm centroids to randomly ordered unit vectors. The centroid of an empty cluster is left unchanged.

    A centroid whose cosine similarity to an earlier one is at least `prune_threshold` is dropped, since keeping both
    would only split a group of duplicates.
    """
    centroids = sample[:num_cells]
    for _ in range(iterations):
        is_distinct = np.ones(len(centroids), bool)
        for indices in _split_into_blocks(np.arange(len(centroids)), len(centroids)):
            is_distinct[indices] = ~np.tril(
                centroids[indices] @ centroids.T >= prune_threshold, indices[0] - 1
            ).any(axis=1)
        centroids = centroids[is_distinct]
        sums = np.zeros_like(centroids)
        for block in _split_into_blocks(sample, len(centroids)):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids[sums.any(axis=1)] = normalize_rows(sums[sums.any(axis=1)])
    return centroids


def _split_into_blocks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    block_size = max(_DOT_PRODUCTS_PER_BATCH // max(num_columns, 1), 1)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _masked_list_array(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(mask.sum(axis=1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.broadcast_to(values, mask.shape)[mask])


def _with_cells(
    vectors: Vectors, index: _CellIndex, settings: CellSettings
) -> DataFrame:
    """Add each point's probed `cells`, assigned cell first, and `is_central`, whether it is in that cell's core.

    `far_cells` is a bitmap of the remaining cells that the point must search, and `districts` lists their districts.
    """
    centroids = index.centres
    district_starts = np.arange(0, len(index.centres), index.per_district)
    num_probes = min(settings.probes, len(centroids))
    half_match_distance = (2 - 2 * settings.threshold) ** 0.5 / 2

    def assign_block(rows: np.ndarray) -> pa.Array:
        cosines = rows @ centroids.T
        assigned_cell = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[assigned_cell] @ centroids.T, 0) + 1e-12
        )
        in_range = (
            max_cosine[:, None] - cosines
            <= half_match_distance * centroid_distances + 1e-9
        )
        sort_key = np.where(in_range, -cosines, np.inf)
        np.put_along_axis(sort_key, assigned_cell[:, None], -np.inf, 1)
        nearest = np.argpartition(sort_key, num_probes - 1)[:, :num_probes]
        nearest = np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(sort_key, nearest, 1)), 1
        )
        is_far = in_range.copy()
        np.put_along_axis(is_far, nearest, False, 1)
        fields = {
            "cells": _masked_list_array(
                nearest, np.take_along_axis(in_range, nearest, 1)
            ),
            "is_central": max_cosine >= ((1 + settings.threshold) / 2) ** 0.5 + 1e-9,
            "far_cells": pa.array(
                [bits.tobytes() for bits in np.packbits(is_far, 1, "little")],
                pa.binary(),
            ),
            "districts": _masked_list_array(
                np.arange(len(district_starts)),
                np.logical_or.reduceat(is_far, district_starts, axis=1),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def assign_cells(rows: np.ndarray) -> pa.Array:
        return pa.concat_arrays(
            [
                assign_block(block)
                for block in _split_into_blocks(normalize_rows(rows), len(centroids))
            ]
        )

    schema = "struct<cells: array<bigint>, is_central: boolean, far_cells: binary, districts: array<bigint>>"
    assignment = apply_embedding_udf(assign_cells, vectors.dimension, schema)
    return store(
        vectors.points.withColumn("placed", assignment).select(
            *vectors.points.columns, "placed.*"
        ),
        "cells",
    )


def _find_guaranteed_edges(points: DataFrame) -> DataFrame:
    """Summarize the matches that need no dot product: between identical vectors and within each cell's core."""
    with_core = points.withColumn("core", when(col("is_central"), get("cells", 0)))
    # Small enough to broadcast: at most one row per cell.
    cores = (
        with_core.dropna(subset="core")
        .groupBy("core")
        .agg(F.sum("weight").alias("all"), F.min("node").alias("anchor"))
    )
    match_count = (coalesce("all", "weight") - 1).alias("links")
    return (
        with_core.join(broadcast(cores), "core", "left")
        .select("node", match_count, "anchor")
        .filter(col("links") > 0)
    )


def _compare_cells(
    points: DataFrame, dimension: int, settings: CellSettings
) -> DataFrame:
    """Summarize the matches in probed cells. Each cell's core and non-core candidates are tiled separately."""
    is_candidate = (col("choice") == 0) & (col("is_central") == col("is_core"))
    is_query = ~(is_candidate & col("is_core"))
    probes = points.drop("far_cells", "districts").select(
        "*", posexplode("cells").alias("choice", "cell")
    )
    probes = probes.withColumn("is_core", explode(lit([False, True])))
    # Small enough to broadcast: at most two rows per cell.
    bucket_counts = broadcast(
        probes.groupBy("cell", "is_core").agg(
            ceil(count_if(is_candidate) / settings.tile_rows).alias("parts"),
            ceil(count_if(is_query) / (settings.tile_rows * settings.probes)).alias(
                "lanes"
            ),
        )
    ).filter((col("parts") > 0) & (col("lanes") > 0))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _compare_tile(queries, candidates, dimension, settings)

    probes_with_counts = probes.join(bucket_counts, ["cell", "is_core"])
    query_df, candidate_df = (
        probes_with_counts.filter(condition).drop("choice", "is_central")
        for condition in (is_query, is_candidate)
    )
    return _compare_in_tiles(query_df, candidate_df, ["cell", "is_core"], compare)


def _compare_far_cells(
    points: DataFrame, vectors: Vectors, index: _CellIndex, settings: CellSettings
) -> Iterator[DataFrame]:
    """Yield summaries of the matches found only in far cells, in batches. Each district is tiled separately."""
    columns = ["embedding", "node", "weight", "cells", "far_cells"]
    dimension = vectors.dimension
    query_df = points.select(*columns, explode("districts").alias("district"))
    candidate_df = points.select(
        *columns, floor(get("cells", 0) / index.per_district).alias("district")
    )
    num_buckets = greatest(
        F.round(count("*") / index.district_rows).cast("long"), lit(1)
    )
    candidate_buckets = candidate_df.groupBy("district").agg(num_buckets.alias("parts"))
    # Small enough to collect and broadcast: at most one row per cell.
    bucket_counts = store(
        query_df.groupBy("district")
        .agg(num_buckets.alias("lanes"))
        .join(candidate_buckets, "district"),
        "districts",
    )
    districts = sorted(bucket_counts.collect())

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _compare_far_tile(queries, candidates, dimension, settings)

    shuffle_rows = np.array(
        [2 * index.district_rows * row.parts * row.lanes for row in districts], np.int64
    )
    for batch in iter_batch_slices(
        shuffle_rows,
        _REPLICAS_PER_PASS
        * max(vectors.count, _REPLICAS_PER_PASS * index.district_rows),
    ):
        batch_counts = broadcast(
            bucket_counts.filter(
                col("district").isin([row.district for row in districts[batch]])
            )
        )
        yield _compare_in_tiles(
            query_df.join(batch_counts, "district"),
            candidate_df.join(batch_counts, "district"),
            ["district"],
            compare,
        )


def _compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Hash each group's candidates into `parts` buckets and queries into `lanes` buckets, and compare all pairs."""

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def process_tile(tile: pa.Table) -> pa.Table:
        is_candidate = tile["is_resident"].to_numpy()
        return compare(tile.filter(~is_candidate), tile.filter(is_candidate))

    query_columns = {
        "part": explode_buckets("parts"),
        "lane": hash_bucket("lanes"),
        "is_resident": lit(False),
    }
    candidate_columns = {
        "part": hash_bucket("parts"),
        "lane": explode_buckets("lanes"),
        "is_resident": lit(True),
    }
    combined = queries.withColumns(query_columns).unionByName(
        candidates.withColumns(candidate_columns)
    )
    tiles = combined.drop("parts", "lanes").groupBy(*group_keys, "part", "lane")
    return tiles.applyInArrow(process_tile, "node long, links long, anchor long")


def _compare_tile(
    queries: pa.Table, candidates: pa.Table, dimension: int, settings: CellSettings
) -> pa.Table:
    """Compare every query with every candidate.

    Two vectors that probe each other's assigned cell are compared twice, so only the smaller node's query is counted.
    """
    tile = pa.concat_tables([candidates, queries])
    nodes = tile["node"].to_numpy()
    cells = matrix(tile["cells"], settings.probes, np.int32, padding=-1)

    def should_count(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return (nodes[query] < nodes[candidate]) | ~(
            cells[candidate] == cells[query, :1]
        ).any(axis=1)

    all_rows = np.arange(len(candidates), len(tile)), np.arange(len(candidates))
    return _summarize_matches(
        tile, [all_rows], should_count, dimension, settings.threshold
    )


def _compare_far_tile(
    queries: pa.Table, candidates: pa.Table, dimension: int, settings: CellSettings
) -> pa.Table:
    """Compare every query with the candidates in its far cells.

    If the candidate probes the query's assigned cell, the first pass has already found the match. If two vectors are in
    each other's far cells, only the smaller node's query is counted.
    """
    tile = pa.concat_tables([candidates, queries])
    nodes = tile["node"].to_numpy()
    cells = matrix(tile["cells"], settings.probes, np.int32, padding=-1)
    far_cells = get_bytes_and_offsets(tile["far_cells"].combine_chunks())[0].reshape(
        len(tile), -1
    )

    def is_far_cell(rows: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return (far_cells[rows, cell >> 3] >> (cell & 7)) & 1 == 1

    def should_count(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        already_found = (cells[candidate] == cells[query, :1]).any(axis=1)
        return ~already_found & (
            (nodes[query] < nodes[candidate]) | ~is_far_cell(candidate, cells[query, 0])
        )

    query_rows = np.arange(len(candidates), len(tile))
    candidate_cells = cells[: len(candidates), 0]
    comparisons = (
        (
            query_rows[is_far_cell(query_rows, cell)],
            np.flatnonzero(candidate_cells == cell),
        )
        for cell in np.unique(candidate_cells)
    )
    return _summarize_matches(
        tile, comparisons, should_count, dimension, settings.threshold
    )


def _summarize_matches(
    tile: pa.Table,
    comparisons: Iterable[_RowIndexPair],
    should_count: Callable[[np.ndarray, np.ndarray], np.ndarray],
    dimension: int,
    threshold: float,
) -> pa.Table:
    """Return each matched vector's number of matching rows and the smallest node in its component, within this tile.

    Each entry of `comparisons` pairs query rows with candidate rows. `should_count` selects the matches to count here.
    """
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    unit_vectors = normalize_rows(matrix(tile["embedding"], dimension))
    weights = tile["weight"].to_numpy()

    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for query_rows, candidate_rows in comparisons:
        candidate_matrix = unit_vectors[candidate_rows].T
        for block in _split_into_blocks(query_rows, len(candidate_rows)):
            query, candidate = np.divmod(
                np.flatnonzero(unit_vectors[block] @ candidate_matrix >= threshold),
                len(candidate_rows),
            )
            query = block[query]
            candidate = candidate_rows[candidate]
            if (is_counted := should_count(query, candidate)).any():
                query = query[is_counted]
                candidate = candidate[is_counted]
                np.add.at(match_counts, node_idx[query], weights[candidate])
                np.add.at(match_counts, node_idx[candidate], weights[query])
                roots = label_components(
                    len(nodes), roots[node_idx[query]], roots[node_idx[candidate]]
                )[roots]
    return pa.table(
        {"node": nodes, "links": match_counts, "anchor": nodes[roots]}
    ).filter(pa.array(match_counts > 0))
