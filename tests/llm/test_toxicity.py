"""Tests for the subsequence kernel (against brute force) and the toxicity model (on held-out text). Insults are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from starcart.llm import queries
from starcart.llm.string_kernel import SubsequenceKernel
from starcart.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, make_df, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ("nitwit", "blockhead", "dunce")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, f"{random_text(i, 6)} you {INSULTS[i % 3] if i < 45 else 'friend'}.")
        for i in range(300)
    ]
    labels = [(i, int(i < 45)) for i in range(300)] + [
        (None, 1),
        (1, 0),
        (50, None),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )


def score_texts(spark, model, texts):
    return dict(
        collect_rows(
            documents(spark, [(1, text) for text in texts]).select(
                "text", toxicity_score(model)
            )
        )
    )


def subsequence_vector(word):
    padded, weights = f" {word} ".encode(), Counter()
    for positions in combinations(range(len(padded)), 3):
        if (gap := positions[2] - positions[0] - 2) <= 2:
            weights[bytes(padded[pos] for pos in positions)] += 0.6**gap
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def test_kernel_matches_brute_force_subsequence_enumeration():
    words = [
        "a",
        "aaaaaa",
        "banana",
        "bandana",
        "nitwit",
        "niitwit",
        "straße",
        "x" * 80,
    ]
    features = [subsequence_vector(word) for word in words]
    gram_matrix = np.array(
        [
            [sum(left[key] * right.get(key, 0) for key in left) for right in features]
            for left in features
        ]
    )
    assert SubsequenceKernel().matrix(
        pa.array(words), pa.array(words[1:6])
    ) == pytest.approx(gram_matrix[:, 1:6] ** 2, 1e-5)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "NITWIT!",
        "nitwiit",
        "blockxhead",
        "bloock7head",
        "d.u.n.c.e",
        "what a  n i t w i t.",
        "oh,dunce",
    ]
    assert min(score_texts(spark, model, obfuscated).values()) >= 0.7


def test_detects_split_insults_within_but_not_across_documents(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                ["you du nce", "Du  NCE!", "what a blo\nckhead", "nit- wit"],
            ).values()
        )
        >= 0.7
    )
    fragments_df = make_df(
        spark, [("you du",), ("nce you",), ("du you nce",)], "text STRING"
    ).coalesce(1)
    assert drop_toxic(fragments_df, model).count() == 3


def test_adjacent_benign_words_are_not_flagged_as_split_insult(spark):
    rows = [
        (
            i,
            f"{random_text(i, 6)} {'blockhead' if i < 20 else ('block', 'head')[i % 2]}",
        )
        for i in range(120)
    ]
    model = train_toxicity_model(
        documents(spark, rows),
        make_df(spark, [(i, int(i < 20)) for i, _ in rows], LABELS_SCHEMA),
    )
    scores = score_texts(spark, model, ["block head", "blo ckhead"])
    assert scores["block head"] < 0.7 <= scores["blo ckhead"]


def test_model_without_splittable_insults_still_scores(spark):
    rows = [
        (i, f"{random_text(i % 20, 6)} {'x' if i < 20 else 'fine'}") for i in range(40)
    ]
    labels_df = make_df(spark, [(i, int(i < 20)) for i, _ in rows], LABELS_SCHEMA)
    model = train_toxicity_model(
        documents(spark, rows),
        labels_df,
        ToxicitySettings(landmarks=2, fit_words=1, refits=0),
    )
    scores = score_texts(spark, model, ["so x", "so fine"])
    assert not model.splits and scores["so fine"] < scores["so x"]


def test_clean_and_wordless_texts_score_below_threshold(spark, small_batches, model):
    clean_texts = [
        None,
        "",
        " ",
        "?!",
        "you friend",
        "a block of wood",
        "with",
        "中" * 100_000,
        random_text("new", 500),
    ]
    assert all(
        0 <= score < 0.7 for score in score_texts(spark, model, clean_texts).values()
    )
    assert (
        score_texts(spark, model, [None])[None]
        == score_texts(spark, model, ["?!"])["?!"]
        < 0.05
    )


def test_detects_insult_at_end_of_very_long_text(spark, model):
    clean_text = "you friend " * 200_000
    clean_rows = [(1, clean_text), (None, None), (3, "you"), (3, "you")]
    assert row_multiset(
        drop_toxic(documents(spark, [*clean_rows, (2, clean_text + "dunce")]), model)
    ) == row_multiset(documents(spark, clean_rows))
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)], [(2, 1), (3, 0)]])
def test_flags_nothing_when_either_class_has_no_training_words(spark, labels):
    docs_df = documents(spark, [(1, "dunce"), (2, "..."), (3, " ")])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA)),
        ).count()
        == 3
    )


def test_query_meets_recall_and_false_positive_targets_on_held_out_documents(
    spark, test_data
):
    labels_df = spark.read.parquet(f"{test_data}/sf0.1/labels.parquet")
    result = (
        queries.score_toxicity(spark, f"{test_data}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(result.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.03


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    baseline_df, flipped_df = (
        queries.score_toxicity(spark, data_dir) for data_dir in (corpus, str(tmp_path))
    )
    assert dict(collect_rows(baseline_df, "doc_id", "score")) == pytest.approx(
        dict(collect_rows(flipped_df, "doc_id", "score")), abs=1e-5
    )
