"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample. For inference, tasks split each full text into overlapping fixed-length
windows, classify them in batches, and take the length-weighted mean of the probabilities. Only the sample is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starcart.llm.arrays import get_bytes_and_offsets, lengths_to_run_ids, concat_ranges
from starcart.llm.byte_network import Adam, ByteNetwork, extract_windows
from starcart.llm.columns import apply_text_udf
from starcart.llm.sampling import sample_training_data

UNDETERMINED = "und"

# Sized so that a batch's activations fit in one CPU core's cache.
_WINDOWS_PER_BATCH = 24


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for the language classifier.

    The training sample is capped at `sample_rows` texts and `sample_bytes` in total. `filters` is the count per width.
    """

    sample_rows: int = 6_000
    sample_bytes: int = 32 << 20
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters: int = 16
    embedding: int = 8
    steps: int = 1_500
    batch: int = 48
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork
    window: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        data, offsets = get_bytes_and_offsets(texts)
        stride = self.window - self.network.reach + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_ids = lengths_to_run_ids(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * stride
        ends = offsets[text_ids + 1]
        weights = np.minimum(ends - starts, stride) / np.diff(offsets)[text_ids]

        scores = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probabilities = self.network.probabilities(
                extract_windows(data, starts[batch], ends[batch], self.window)
            )
            np.add.at(scores, text_ids[batch], probabilities * weights[batch, None])
        predictions = [
            pa.array(self.languages).take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel | None:
    """Train a model to predict `lang` from `text`, skipping rows where either is null. Return None if none remain."""
    labels = docs.select("doc_id", "lang", col("lang").alias("label"))
    sample = (
        sample_training_data(docs, labels, settings.sample_rows, settings.sample_bytes)
        .toArrow()
        .sort_by("turn")
    )
    if not len(sample):
        return None
    languages, class_ids = np.unique(sample["label"].to_pylist(), return_inverse=True)
    data, offsets = get_bytes_and_offsets(sample["text"].combine_chunks())

    network = ByteNetwork(
        len(languages),
        settings.widths,
        settings.filters,
        settings.embedding,
        settings.seed,
    )
    optimizer = Adam(network.parameters)
    rng = np.random.default_rng(settings.seed)
    for step in range(settings.steps):
        text_ids = rng.integers(len(sample), size=settings.batch)
        # Truncate about a third of the windows to mimic short texts and the final window of each text.
        lengths = np.minimum(
            rng.integers(4, 3 * settings.window, settings.batch), settings.window
        )
        starts = rng.integers(
            offsets[text_ids],
            np.maximum(offsets[text_ids + 1] - lengths, offsets[text_ids]) + 1,
        )
        windows = extract_windows(
            data,
            starts,
            np.minimum(starts + lengths, offsets[text_ids + 1]),
            settings.window,
        )
        optimizer.step(
            network.gradients(windows, class_ids[text_ids]),
            settings.rate * (1 - step / settings.steps),
        )
    return LanguageModel(languages.tolist(), network, settings.window)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add or replace the `language` column, a struct of `lang` and `score` predicted from `text` only.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if `model` is None. Ties are
    broken alphabetically by language. Rows are classified independently, including duplicates.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    predicted = (
        apply_text_udf(model.predict, "struct<lang: string, score: double>")
        if model
        else unknown
    )
    return docs.withColumn(
        "language", when(col("text").rlike(r"\p{L}"), predicted).otherwise(unknown)
    )
