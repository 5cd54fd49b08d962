"""Test the byte-level language classifier against numerical gradients and held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from starcart.llm import queries
from starcart.llm.byte_network import ByteNetwork
from starcart.llm.languages import LanguageSettings, train_language_model, with_language
from starcart.llm.sampling import sample_training_data
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, collect_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ALPHABETS = {"aa": "abcdef", "bb": "defghi", "el": "αβγδε"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_text(i, 40, alphabet), lang)
        for i in range(20)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(None, None, "aa"), (50, "unlabelled", None), (51, "", "zz")]
    return train_language_model(
        documents(spark, rows, SCHEMA), LanguageSettings(steps=150)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3, (1, 3), 2, 4, seed=1)
    windows = rng.integers(6, size=(9, 5))
    labels = np.arange(5) % 3

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean(
            dtype=float
        )

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = loss()
        parameter[max_index] += 1e-3
        assert (loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        parameter[max_index] -= 1e-3


def test_classifies_full_text_and_marks_text_without_letters_undetermined(
    spark, small_batches, model
):
    mixed_text = random_text(1, 5_000, ALPHABETS["aa"]) + random_text(
        2, 50_000, ALPHABETS["bb"]
    )
    expected = {
        None: "und",
        "": "und",
        "12 😀 ...": "und",
        "αβγ": "el",
        "abba cab": "aa",
        mixed_text: "bb",
    }
    actual = collect_rows(
        with_language(documents(spark, [(None, text) for text in expected] * 2), model),
        "text",
        "language",
    )
    assert model.languages == list(ALPHABETS) and len(actual) == 2 * len(expected)
    assert {text: language["lang"] for text, language in actual} == expected
    assert all(
        0 <= language["score"] <= (language["lang"] != "und") for _, language in actual
    )
    assert collect_rows(
        with_language(documents(spark, [(1, None)]), model).select("language.*")
    ) == [("und", 0)]


@pytest.mark.parametrize("rows", [[], [(1, "words", None)]])
def test_predicts_undetermined_without_labelled_training_data(spark, rows):
    docs = documents(spark, rows, SCHEMA)
    undetermined = {"lang": "und", "score": 0}
    assert collect_rows(
        with_language(docs, train_language_model(docs)), "language"
    ) == [(undetermined,)] * len(rows)


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(i, f"text {i:05}", "rare" if i < 10 else "common") for i in range(3_000)]
    docs = documents(spark, rows, SCHEMA)
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = sample_training_data(docs, labels, 100, 10_000)
    assert (
        row_multiset(sample, "label")[("rare",)] == 10 and 80 <= sample.count() <= 100
    )
    assert row_multiset(sample) == row_multiset(
        sample_training_data(docs.repartition(5), labels, 100, 10_000)
    )
    assert sample_training_data(docs, labels, 100, 255).count() == 25


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    ground_truth = spark.read.parquet(f"{corpus}/documents.parquet")
    result = queries.identify_languages(spark, corpus).join(ground_truth, "doc_id")
    is_correct = [
        label == predicted
        for label, predicted in collect_rows(
            result.filter("held_out"), "lang", "lang_pred"
        )
    ]
    assert (
        len(is_correct) == pytest.approx(ground_truth.count() / 4, rel=0.1)
        and np.mean(is_correct) >= 0.98
    )
