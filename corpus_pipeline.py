"""Build training sequences from raw documents: filter, deduplicate, mask PII, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the last
returns the `documents` schema. Intermediate results are materialized as Parquet tables on the cluster's shared
storage, so losing an executor recomputes at most part of one stage.

See each operator's docstring for how it handles nulls, duplicate rows and empty text. Extra columns pass through
every stage except the last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit

from starcart.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from starcart.llm.near_duplicates import drop_near_duplicates
from starcart.llm.packing import tokenize_and_split, build_training_sequences
from starcart.llm.personal_data import mask_pii
from starcart.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, TOKENIZER_FILENAME
from starcart.llm.tables import read_corpus_table, read_documents
from starcart.llm.tokens import WordEncoder, resolve_tokenizer_path
from starcart.llm.toxicity import drop_toxic, train_toxicity_model
from starcart.workspace import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Keep all if no model can be trained."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. No documents are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to approximate its target share. Repeated documents keep their id."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences with `token_ids` and their checksum."""
    chunks = tokenize_and_split(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        encoder=WordEncoder,
    )
    return build_training_sequences(chunks).withColumns(
        {"ids_crc32": crc32("token_ids"), "offset": lit(0).cast("long")}
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_people),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the corpus directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
