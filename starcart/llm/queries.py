"""Queries that run each corpus operator on a directory of tables and summarize its output for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from starcart.llm.columns import text_bytes
from starcart.llm.languages import train_language_model, with_language
from starcart.llm.mixing import plan_mix, assign_cyclic_weights
from starcart.llm.near_duplicates import cluster_near_duplicates
from starcart.llm.neighbours import CurveIndex
from starcart.llm.packing import tokenize_and_split, assign_sequence_ids
from starcart.llm.personal_data import RECOGNIZERS, with_pii_spans
from starcart.llm.repeats import remove_repeated_substrings
from starcart.llm.semantic_duplicates import cluster_semantic_duplicates
from starcart.llm.sharding import SlotMapStore, record_size, with_shards
from starcart.llm.tables import read_corpus_table, read_documents
from starcart.llm.tokens import WordEncoder, resolve_tokenizer_path
from starcart.llm.toxicity import (
    DEFAULT_THRESHOLD,
    toxicity_score,
    train_toxicity_model,
)
from starcart.operators.ranking import with_row_number
from starcart.workspace import make_scratch_path, store

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 16


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return CurveIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words `taken` per document for a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    metrics = struct(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )
    return plan.select(
        inline(array_repeat(metrics, col("rows").cast("int"))), "source", "copies"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence manifest for all documents. See `build_sequence_manifest`."""
    return build_sequence_manifest(read_documents(spark, data_dir))


def build_sequence_manifest(docs: DataFrame) -> DataFrame:
    """Return one row per chunk of up to 2,048 tokens, with a checksum of its token ids. Each chunk is one sequence."""
    chunks = tokenize_and_split(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        encoder=WordEncoder,
    )
    manifest = chunks.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequence_ids(manifest).withColumn("offset", lit(0).cast("long"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a third of the documents are `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = with_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of `doc_id`, so any tool can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, with `kept` marking the cluster's representative."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a hash of those spans, and all spans as `kind:start:end`."""
    annotated = with_pii_spans(read_documents(spark, data_dir).select("doc_id", "text"))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return annotated.select(
        "doc_id",
        *[
            count_base_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its cluster. `kept` marks the representative."""
    clusters = cluster_semantic_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a `shard`, out of 16 balanced by byte size, and a 0-based position `slot` within it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = SlotMapStore(spark, make_scratch_path(spark, "slot_maps")).update(
        docs, NUM_SHARDS
    )
    sharded = with_shards(docs, slot_map).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    order_by = ["virtual_slot", "doc_id", "text_crc32", "size"]
    return with_row_number(
        store(sharded, "placed"), order_by, "position", within=["shard"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        (col("position") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
