"""Near-duplicate document detection using BagMinHash.

1. Compute a signature for each text in a single pass. Texts with identical shingle multisets are deduplicated.
2. Generate candidates by LSH banding. Comparing full signatures filters out pairs that only share boilerplate,
   leaving candidate groups of texts that are likely to be similar.
3. Verify each candidate group with exact weighted Jaccard similarity, so no edge is based on an estimate.

Both comparisons use `linking`, so buckets and candidate groups of any size are split rather than truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from starcart.llm.arrays import get_bytes_and_offsets
from starcart.llm.bag_minhash import (
    pairwise_signature_similarity,
    iter_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from starcart.llm.columns import sanitized_text, wrap_rows_in_struct
from starcart.llm.linking import Matcher, find_spanning_edges
from starcart.operators.components import find_component_roots
from starcart.workspace import store

_TILE_BYTES = 1 << 22


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Texts match if their weighted Jaccard similarity over shingles of `words` words is at least `threshold`.

    With the default bands, the false negative rate is about 2 in 10,000 at similarity 0.8, and under 1 in a million
    at 0.85. Each task compares about `tile_rows` documents at a time.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_rows: int = 256

    @property
    def components(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum signature similarity for a candidate pair: four standard errors below the threshold."""
        return (
            self.threshold
            - 4 * (self.threshold * (1 - self.threshold) / self.components) ** 0.5
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component of near duplicates.

    Matching ignores case and the amount of whitespace. A text shorter than one shingle only matches equal texts, and
    all null, empty and blank texts are considered equal. Rows that share an id are treated as one document with the
    union of their edges. Rows with a null id are not matched and get a null `class_id`. Empty input returns no rows.
    """
    ids = docs.select(col("doc_id").cast("long"))
    roots = _find_duplicate_roots(docs, settings).withColumnRenamed("node", "doc_id")
    return ids.join(roots, "doc_id", "left").select(
        "doc_id", coalesce("root", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, plus all rows with a null id. Rows are returned unchanged.

    Ties between rows that share the minimum id are broken by a hash of their values.
    """
    metadata = struct(
        *[col(f"`{name}`") for name in docs.columns if name != "text"]
    ).cast("string")
    keyed = wrap_rows_in_struct(
        docs.dropna(subset="doc_id"),
        node=col("doc_id").cast("long"),
        order=xxhash64("text", metadata),
    )
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("order"))
    deduplicated = (
        keyed.withColumn("place", row_number)
        .filter(col("place") == 1)
        .join(_find_duplicate_roots(docs, settings), "node", "anti")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _find_duplicate_roots(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return `node` and `root` for every id other than the minimum id of its cluster."""
    texts = docs.dropna(subset="doc_id").select(
        col("doc_id").cast("long").alias("node"), sanitized_text().alias("item")
    )
    signatures = store(_compute_minhash_signatures(texts, settings), "signatures")
    representatives = store(
        signatures.groupBy("bag", "signature").agg(
            F.min("node").alias("node"), F.max("bytes").alias("bytes")
        ),
        "originals",
    )
    exact_edges = signatures.select("bag", "node").join(
        representatives.select("bag", col("node").alias("anchor")), "bag"
    )
    verified_edges = _verify_candidates(
        _find_candidate_groups(representatives, settings), texts, settings
    )
    return find_component_roots(verified_edges.unionByName(exact_edges.drop("bag")))


def _compute_minhash_signatures(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            digests, signatures = [], []
            for bags in iter_shingle_bags(batch["item"], settings.words):
                digests += map(xxhash.xxh3_128_digest, bags.as_sets())
                signatures += map(bytes, compute_signatures(bags, settings.components))
            sizes = np.diff(get_bytes_and_offsets(batch["item"])[1])
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "bytes": sizes,
                    "bag": digests,
                    "signature": signatures,
                }
            )

    return texts.mapInArrow(
        hash_batches, "node long, bytes long, bag binary, signature binary"
    )


def _find_candidate_groups(
    representatives: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return `group`, `node` and `bytes` for texts whose signature matches that of at least one other text."""
    band_bytes = 2 * settings.band_size
    band_starts = range(1, settings.bands * band_bytes, band_bytes)
    band_keys = array(
        [
            xxhash64(lit(start), substring("signature", start, band_bytes))
            for start in band_starts
        ]
    )
    buckets = representatives.select(
        explode(band_keys).alias("group"),
        "node",
        lit(1 / settings.tile_rows).alias("load"),
    )
    matcher = Matcher(
        lambda packed: get_bytes_and_offsets(packed)[0]
        .view("<u2")
        .reshape(-1, settings.components),
        lambda signatures: pairwise_signature_similarity(signatures)
        >= settings.least_agreement,
    )
    items = representatives.select("node", col("signature").alias("item"))
    roots = find_component_roots(find_spanning_edges(buckets, items, matcher))
    members = roots.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    ).distinct()
    return members.join(representatives.select("node", "bytes"), "node")


def _verify_candidates(
    candidate_groups: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    load = least(
        greatest(col("bytes") / _TILE_BYTES, lit(1 / settings.tile_rows)), lit(0.5)
    )
    members = store(
        candidate_groups.select("group", "node", load.alias("load")), "families"
    )
    candidate_texts = store(
        texts.join(members, "node", "left_semi").distinct(), "family_texts"
    )
    matcher = Matcher(
        lambda items: [
            shingle_set
            for bags in iter_shingle_bags(items, settings.words)
            for shingle_set in bags.as_sets()
        ],
        lambda shingle_sets: pairwise_weighted_jaccard(shingle_sets)
        >= settings.threshold,
    )
    return find_spanning_edges(members, candidate_texts, matcher)
