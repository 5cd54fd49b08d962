"""Toxicity scoring with a string-kernel support vector machine (SVM).

Each labelled text is a bag of words: a clean text contains no toxic words, and a toxic text contains at least one.
Word labels are inferred from text labels, following Andrews et al., "Support Vector Machines for Multiple-Instance
Learning" (NeurIPS 2002). A text's score is the maximum of its word scores, so clean content cannot dilute it.

The kernel tolerates inserted characters, as in `idiiot`. Letters separated by punctuation or spaces, as in `id.i.ot` or
`i d i o t`, are also scored as one word. So is a toxic word split in two, as in `id iot`, unless both halves are clean.

Spark counts and scores the words in the training sample; only the few thousand used for fitting are collected.
Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starcart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_batches,
)
from starcart.llm.columns import apply_text_udf
from starcart.llm.sampling import sample_training_data
from starcart.llm.string_kernel import KernelSVM, SubsequenceKernel, fit_svm
from starcart.llm.words import EncodedWords, dictionary_encode_words
from starcart.operators.dedup import deduplicate_by_rank
from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import store

DEFAULT_THRESHOLD = 0.7

# The margin assigned to a text with no words, and the slope of the sigmoid that maps margins to scores.
_CLEAN_MARGIN = -1.5
_SIGMOID_SLOPE = 2.5

# Misclassification costs for a toxic word and for all its obfuscations combined, relative to 1 for a clean word.
# Each cost scales with the word's document frequency, capped at _MIN_TRUSTED_COUNT.
_ORIGINAL_WORD_COST = 0.4
_OBFUSCATIONS_COST = 2.0
_MIN_TRUSTED_COUNT = 5

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_LONG_TOKEN_PATTERN = r"(\S{20})"
_STEM_LENGTH = 5
_TEXT_BYTES_PER_BATCH = 1 << 24


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The sample is capped at `sample_rows` labelled texts and `sample_bytes` in total.

    The SVM is first fitted on at most `fit_words` words per class. Each of the `refits` adds up to `fit_words` hard
    negatives: the clean words with the highest margins.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 80 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 256
    cost: float = 8.0
    refits: int = 2
    fit_words: int = 4_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier (`machine`) and the adjacent word pairs (`splits`) that are merged for scoring."""

    machine: KernelSVM
    splits: frozenset[tuple[str, str]]


class _WordOccurrences(NamedTuple):
    """Parallel index arrays: word `vocabulary[word[i]]` occurs in text `text[i]`."""

    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel | None:
    """Train a model from `labels`, which has columns `doc_id` and `toxic` (1 or 0).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Returns None unless
    the sample contains both clean words and words that are more common in toxic texts.
    """
    doc_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).alias("label"))
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    toxic_df, clean_df = _label_words(
        sample_training_data(
            texts, doc_labels, settings.sample_rows, settings.sample_bytes
        )
    )

    def collect_top_words(words: DataFrame, metric: Column) -> pa.Table:
        ranked = words.withColumn("figure", metric).orderBy(desc("figure"), "word")
        return ranked.limit(settings.fit_words).drop("figure").toArrow()

    toxic = collect_top_words(toxic_df, col("seen"))
    clean = collect_top_words(clean_df, col("seen"))
    if not len(toxic) or not len(clean):
        return None
    svm = _fit_word_classifier(toxic, clean, settings)
    for _ in range(settings.refits):
        hard_negatives = collect_top_words(clean_df, _word_margin(svm))
        clean = pa.concat_tables(
            [
                hard_negatives,
                clean.filter(~pc.field("word").isin(hard_negatives["word"])),
            ]
        )
        svm = _fit_word_classifier(toxic, clean, settings)
    return ToxicityModel(
        svm,
        _find_toxic_splits(toxic["word"][: settings.landmarks].to_pylist(), clean_df),
    )


def toxicity_score(model: ToxicityModel | None) -> Column:
    """Score each row's full `text` from 0 to 1. Null and empty texts score as clean; with no model, all score 0."""

    def score_texts(texts: pa.Array) -> pa.Array:
        margins = [
            _compute_max_margins(model, batch)
            for batch in iter_text_batches(texts, _TEXT_BYTES_PER_BATCH)
        ]
        return pa.array(1 / (1 + np.exp(-_SIGMOID_SLOPE * np.concatenate(margins))))

    return apply_text_udf(score_texts, "double") if model else lit(0.0)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Rows are scored independently and not deduplicated."""
    return docs.filter(toxicity_score(model) < threshold)


def _compute_max_margins(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    occurrences = _read(texts)
    max_margins = np.full(len(texts), _CLEAN_MARGIN)
    for vocabulary, text_ids, word_ids in (
        occurrences,
        _merge_split_words(occurrences, model.splits),
    ):
        np.maximum.at(
            max_margins, text_ids, model.machine.margins(vocabulary)[word_ids]
        )
    return max_margins


def _merge_split_words(
    occurrences: _WordOccurrences, splits: frozenset[tuple[str, str]]
) -> _WordOccurrences:
    """Return a merged word for each pair of adjacent words in a text that matches one of `splits`."""
    vocabulary, text_ids, word_ids = occurrences
    halves = pa.array(set(chain.from_iterable(splits)), vocabulary.type)
    is_half = pc.is_in(vocabulary, halves).to_numpy(zero_copy_only=False)[word_ids]
    starts = np.flatnonzero(
        is_half[:-1] & is_half[1:] & (text_ids[:-1] == text_ids[1:])
    )
    space = pa.scalar(" ", vocabulary.type)
    pairs = pc.binary_join_element_wise(
        vocabulary.take(word_ids[starts]), vocabulary.take(word_ids[starts + 1]), space
    )
    is_split = pc.is_in(
        pairs, pa.array(map(" ".join, splits), vocabulary.type)
    ).to_numpy(zero_copy_only=False)
    merged = pc.replace_substring(pairs.filter(is_split), " ", "").dictionary_encode()
    return _WordOccurrences(
        merged.dictionary, text_ids[starts[is_split]], merged.indices.to_numpy()
    )


def _read(texts: pa.Array) -> _WordOccurrences:
    """Tokenize texts into lowercase words. A token with inner punctuation yields its parts and their concatenation."""
    tokens = _merge_letter_runs(dictionary_encode_words(texts))
    parts = pc.utf8_trim(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), _NON_WORD_PATTERN, " "
        ),
        " ",
    )
    merged = pc.if_else(
        pc.match_substring(parts, " "), pc.replace_substring(parts, " ", ""), ""
    )
    expanded = pc.binary_join_element_wise(parts, merged, pa.scalar(" ", parts.type))
    forms = dictionary_encode_words(
        pc.replace_substring_regex(expanded, _LONG_TOKEN_PATTERN, r"\1 ")
    )
    per_token = pa.ListArray.from_arrays(
        lengths_to_offsets(forms.counts).astype(np.int32), forms.codes
    ).take(tokens.word)
    text_ids = np.repeat(tokens.text, per_token.value_lengths().to_numpy())
    return _WordOccurrences(forms.vocabulary, text_ids, per_token.flatten().to_numpy())


def _merge_letter_runs(tokens: EncodedWords) -> _WordOccurrences:
    """Add a token for each run of three or more single letters."""
    text_ids = np.repeat(np.arange(len(tokens.counts), dtype=np.int32), tokens.counts)
    is_letter = pc.match_substring_regex(tokens.vocabulary, r"^\PL?\pL\PL?$").to_numpy(
        zero_copy_only=False
    )
    letter_positions = np.flatnonzero(is_letter[tokens.codes])
    starts = find_run_starts(
        letter_positions - np.arange(len(letter_positions)), text_ids[letter_positions]
    )
    lengths = np.diff(starts, append=len(letter_positions))
    run_starts = letter_positions[starts[lengths >= 3]]
    lengths = lengths[lengths >= 3]
    run_letters = tokens.vocabulary.take(
        tokens.codes[concat_ranges(run_starts, lengths)]
    )
    runs = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), run_letters)
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, pc.binary_join(runs, pa.scalar("", tokens.vocabulary.type))]
    )
    new_codes = np.arange(len(tokens.vocabulary), len(vocabulary), dtype=np.int32)
    return _WordOccurrences(
        vocabulary,
        np.concatenate([text_ids, text_ids[run_starts]]),
        np.concatenate([tokens.codes, new_codes]),
    )


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    """Return the distinct words in each text."""
    word_lists = []
    for batch in iter_text_batches(texts, _TEXT_BYTES_PER_BATCH // 16):
        vocabulary, text_ids, word_ids = _read(batch)
        pairs = np.sort(text_ids.astype(np.int64) << 32 | word_ids)
        pairs = pairs[find_run_starts(pairs)]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        word_lists.append(
            pa.ListArray.from_arrays(offsets, vocabulary.take(pairs.astype(np.int32)))
        )
    return pa.concat_arrays(word_lists)


def _label_words(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sample's toxic and clean words, each `word` with its document frequency within that class (`seen`).

    Toxic words are those with a significant log-likelihood ratio, plus each toxic text's witness (top-scoring word).
    """
    # Near-duplicates usually share a bottom-k MinHash signature. Deduplicate on it so they do not inflate word counts.
    signature = F.slice(
        sort_array(transform("words", lambda word: xxhash64(word))), 1, 4
    )
    tokenized = sample.select(
        "turn",
        "label",
        apply_text_udf(_extract_distinct_words, "array<string>").alias("words"),
    )
    bags = store(
        deduplicate_by_rank(
            tokenized.withColumn("hashes", signature), ["hashes"], col("turn")
        ),
        "bags",
    )
    occurrences = bags.select("turn", "label", explode("words").alias("word"))
    class_counts = count_if("label").alias("toxic"), count_if(~col("label")).alias(
        "clean"
    )
    counts = store(
        occurrences.groupBy(
            "word", substring("word", 1, _STEM_LENGTH).alias("stem")
        ).agg(*class_counts),
        "words",
    )

    vocabulary_size, prior = counts.agg(
        count("*"), F.sum("toxic") / F.sum(col("toxic") + col("clean"))
    ).first()
    llr = _log_likelihood_ratio(col("toxic"), col("clean"), lit(prior))
    is_significant = llr > log(lit(vocabulary_size))
    # Pool counts by stem so that rare word forms get a small boost from words with the same prefix.
    stems = aggregate_for_skew_join(
        counts,
        "stem",
        support=log1p(
            _log_likelihood_ratio(F.sum("toxic"), F.sum("clean"), lit(prior))
        ),
    )
    candidates = counts.filter(llr > 0).join(stems, "stem")
    top_candidate = F.max(struct(llr + col("support"), "word", "toxic")).alias(
        "witness"
    )
    witnesses = (
        occurrences.filter("label")
        .join(candidates, "word")
        .groupBy("turn")
        .agg(top_candidate)
    )
    significant_words = counts.filter(is_significant).select("word", "toxic")
    toxic_df = witnesses.select("witness.word", "witness.toxic").union(
        significant_words
    )
    clean_df = counts.filter((col("clean") > 0) & ~is_significant).select(
        "word", "clean"
    )
    return toxic_df.distinct().toDF("word", "seen"), clean_df.toDF("word", "seen")


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, prior: Column) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against `prior`, or 0 unless the rate is well above it."""
    rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * log(rate / prior) + coalesce(
        n_clean * log((1 - rate) / (1 - prior)), lit(0.0)
    )
    return when(rate > (1 + prior) / 2, llr).otherwise(0.0)


def _find_toxic_splits(
    toxic_words: list[str], clean_df: DataFrame
) -> frozenset[tuple[str, str]]:
    """Return all two-way splits of `toxic_words`, excluding pairs of clean words, which may be adjacent by chance."""
    splits = {(word[:i], word[i:]) for word in toxic_words for i in range(1, len(word))}
    halves = pa.table({"word": pa.array(set(chain.from_iterable(splits)), pa.string())})
    halves_df = broadcast(clean_df.sparkSession.createDataFrame(halves))
    clean_halves = {
        row.word for row in clean_df.join(halves_df, "word", "left_semi").collect()
    }
    return frozenset(split for split in splits if not clean_halves.issuperset(split))


def _word_margin(svm: KernelSVM) -> Column:
    return apply_text_udf(lambda words: pa.array(svm.margins(words)), "double", "word")


def _fit_word_classifier(
    toxic: pa.Table, clean: pa.Table, settings: ToxicitySettings
) -> KernelSVM:
    """Fit an SVM on `toxic` words and their obfuscations versus `clean` words. The first words of each are landmarks.

    Rare words get a lower misclassification cost because they may come from a mislabelled text.
    """
    toxic_words = toxic["word"].to_pylist()
    clean_words = clean["word"].to_pylist()
    top_toxic = toxic_words[: settings.landmarks * 3 // 4]
    rng = np.random.default_rng(settings.seed)
    landmarks = (top_toxic + clean_words)[: settings.landmarks]
    obfuscations = [_generate_obfuscations(word, rng) for word in top_toxic]
    counts = np.array([len(variants) for variants in obfuscations])

    words = [*toxic_words, *chain.from_iterable(obfuscations), *clean_words]
    labels = np.repeat([1.0, -1.0], [len(words) - len(clean_words), len(clean_words)])
    toxic_weights, clean_weights = (
        np.minimum(table["seen"].to_numpy(), _MIN_TRUSTED_COUNT)
        for table in (toxic, clean)
    )
    obfuscation_weights = np.repeat(
        toxic_weights[: len(top_toxic)] / (counts + 1), counts
    )
    costs = np.concatenate(
        [
            _ORIGINAL_WORD_COST * toxic_weights,
            _OBFUSCATIONS_COST * obfuscation_weights,
            clean_weights,
        ]
    )
    return fit_svm(
        settings.kernel,
        pa.array(landmarks),
        pa.array(words),
        labels,
        settings.cost * costs,
    )


def _generate_obfuscations(word: str, rng: np.random.Generator) -> list[str]:
    """Return variants of `word` with a repeated letter, random letter or digit inserted at each interior position."""
    return [
        word[:i] + char + word[i:]
        for i in range(1, len(word))
        for char in (
            word[i],
            ascii_lowercase[rng.integers(26)],
            digits[rng.integers(10)],
        )
    ]
