"""End-to-end tests of the corpus pipeline on handcrafted cases. All insults and addresses are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from starcart.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    build_sequence_manifest,
)
from starcart.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, make_df, collect_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def write_corpus(spark, data_dir, texts, toxic_ids):
    rows = [
        (doc_id, text, None, (None, "a", "b")[i % 3])
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs = documents(spark, rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts[::2]]
    make_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean = [(i, random_text(i, 80)) for i in range(100)] + [
        (100, None),
        (None, "no id"),
        (101, "write to x@y.test"),
    ]
    clean.append((102, f"{random_text(1, 80)} " * 2_000))
    toxic = [(i, f"{random_text(i, 40)} blockhead") for i in range(200, 230)]
    duplicates = [
        (300, random_text(1, 80)),
        (301, random_text(2, 79)),
        (302, ""),
        clean[3],
    ]
    data_dir = write_corpus(spark, tmp_path, clean + toxic + duplicates, dict(toxic))

    docs = source = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(docs := spark.read.parquet(f"{data_dir}/{name}"))
    filtered, deduplicated, masked, mixed, packed = results

    assert all(result.schema == source.schema for result in results[:-1])
    assert row_multiset(filtered, "doc_id", "text") == Counter(clean + duplicates)
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(clean)
    assert collect_rows(
        masked.exceptAll(deduplicated), "doc_id", "text", "n_chars"
    ) == [(101, "write to [EMAIL]", 16)]
    assert (
        row_multiset(mixed).keys() <= row_multiset(masked).keys()
        and max(row_multiset(mixed).values()) == 2
    )
    assert row_multiset(packed.filter("start = 0"), "doc_id") == row_multiset(
        mixed, "doc_id"
    )
    assert row_multiset(corpus_pipeline.run(spark, data_dir)) == row_multiset(packed)


def test_packed_sequences_preserve_all_token_ids(spark, tmp_path):
    texts = {1: random_text(1, 3_000), 2: random_text(2, 5), 3: None}
    docs = documents(spark, texts.items())
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))

    chunks = sorted(collect_rows(packed, "doc_id", "start", "token_ids"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    for doc_id, text in texts.items():
        actual = np.frombuffer(
            b"".join(ids for chunk_doc_id, _, ids in chunks if chunk_doc_id == doc_id),
            "<u4",
        ).tolist()
        assert actual == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
    manifest = build_sequence_manifest(docs)
    assert row_multiset(packed, *manifest.columns) == row_multiset(manifest)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})).isEmpty()
