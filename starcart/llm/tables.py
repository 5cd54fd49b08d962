"""Readers for the corpus tables, each stored in the data directory as a Parquet file or directory, NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.workspace import repartition_for_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioned for processing that is much more expensive than the scan."""
    return repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
