"""Grade documents by ordinal regression on hashed text features (the cumulative-link model of McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to a grade: the probability of a grade
above ``j`` is ``sigmoid(score - thresholds[j])``. The model is fitted on a bounded sample of labelled documents and
applied to the full dataset in one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, struct, xxhash64

from aftercast.llm.arrays import (
    counts_to_offsets,
    count_values,
    flatten_to_bytes,
    splitmix64,
    counts_to_group_ids,
)
from aftercast.llm.texts import (
    with_small_arrow_batches,
    apply_text_udf,
    struct_array,
    text_or_empty,
)
from aftercast.llm.words import HashedWords
from aftercast.sources.scratch import materialise

SAMPLE_ROWS = 10_000

_BUCKET_BITS = 22
_STEM_BYTES = 5
# Stem density is per _DENSITY_WORDS words, smoothed by _PRIOR_WORDS so that one word cannot dominate a short text.
_DENSITY_WORDS, _PRIOR_WORDS = 200, 100
_STEM_SCALE = 2.0
# A text has hundreds of words but few layout features. Unscaled, the L1 penalty would shrink their weights too much.
_LAYOUT_SCALE = 8.0
_SHARE_STEPS = np.arange(1, 10) / 10
_ITERATIONS, _LEARNING_RATE = 250, 0.25
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """Sparse ordinal model: the buckets with non-zero weights, those weights, and the ascending grade thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _count_hash_buckets(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and count for each distinct hash bucket in each text."""
    keys, counts = count_values(
        (counts_to_group_ids(lengths) << _BUCKET_BITS)
        | (hashes >> 64 - _BUCKET_BITS).view(np.int64)
    )
    return keys >> _BUCKET_BITS, keys & (2**_BUCKET_BITS - 1), counts


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and value of every non-zero feature, with one row per text.

    The features are word presence, log-scaled stem density, relative frequency of word separators, the ratios of
    uppercase letters and of repeated bigrams in steps of 0.1, and a flag for texts with no words. Stems use density
    rather than presence because harmless words share them, and a long text contains a few such words by chance.
    """
    words = HashedWords(texts)
    row, bucket, _ = _count_hash_buckets(words.hashes, words.counts)
    features = [(row, bucket, np.ones(len(row)))]
    row, bucket, counts = _count_hash_buckets(
        splitmix64(words.stems(_STEM_BYTES)), words.counts
    )
    density = _DENSITY_WORDS * counts / (words.counts[row] + _PRIOR_WORDS)
    features.append((row, bucket, _STEM_SCALE * np.log1p(density)))
    row, bucket, counts = _count_hash_buckets(words.separators(), words.counts)
    features.append((row, bucket, _LAYOUT_SCALE * counts / words.counts[row]))

    bigrams, n_bigrams = words.ngrams(2)
    repeat_ratio = (
        n_bigrams
        - np.bincount(_count_hash_buckets(bigrams, n_bigrams)[0], minlength=len(texts))
    ) / np.maximum(n_bigrams, 1)
    data, offsets = flatten_to_bytes(texts)
    upper_ratio = np.diff(
        np.flatnonzero(data - ord("A") < 26).searchsorted(offsets)
    ) / np.maximum(np.diff(offsets), 1)
    ratio_flags = [
        ratio[:, None] >= _SHARE_STEPS for ratio in (repeat_ratio, upper_ratio)
    ]
    row, flag_idx = np.nonzero(np.column_stack([*ratio_flags, words.counts == 0]))
    features.append(
        (
            row,
            (splitmix64(flag_idx + 1) >> 64 - _BUCKET_BITS).view(np.int64),
            np.full(len(row), _LAYOUT_SCALE),
        )
    )
    return tuple(np.concatenate(column) for column in zip(*features))


def _extract_feature_lists(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in chunks:
        row, bucket, value = _features(texts)
        order = np.argsort(row, stable=True)
        offsets = counts_to_offsets(np.bincount(row, minlength=len(texts)))
        features = struct_array(
            bucket=bucket[order].astype(np.int32), value=value[order].astype(np.float32)
        )
        yield pa.ListArray.from_arrays(offsets.astype(np.int32), features)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first is used as is, the rest are log increments."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def likelihood_gradients(
    scores: np.ndarray, grades: np.ndarray, raw_thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood with respect to ``scores`` and ``raw_thresholds``."""
    cutpoints = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    cutpoint_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    threshold_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(raw_thresholds[1:])]
    )
    return (p_at_least + p_above - 1) / len(scores), threshold_grad / len(scores)


class _SampleMatrix:
    """Sparse matrix of the sample's features with a mean above ``least_mean``, stored in row blocks to save memory."""

    def __init__(self, features: pa.ChunkedArray, least_mean: float):
        blocks = [
            features[start : start + _BLOCK_ROWS]
            for start in range(0, len(features), _BLOCK_ROWS)
        ]
        totals = np.zeros(2**_BUCKET_BITS, np.float32)
        for _, bucket, value in map(self._cells, blocks):
            np.add.at(totals, bucket, value)
        is_selected = totals > least_mean * len(features)
        self.buckets = np.flatnonzero(is_selected)
        self._blocks = []
        for block in blocks:
            row, bucket, value = self._cells(block)
            mask = is_selected[bucket]
            column = self.buckets.searchsorted(bucket[mask]).astype(np.int32)
            self._blocks.append(
                (np.bincount(row[mask], minlength=len(block)), column, value[mask])
            )

    @staticmethod
    def _cells(block: pa.ChunkedArray) -> list[np.ndarray]:
        lists = block.combine_chunks()
        return [
            field.to_numpy()
            for field in (lists.value_parent_indices(), *lists.flatten().flatten())
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(
                np.append(weights.take(column) * value, 0),
                counts_to_offsets(counts)[:-1],
            )
            * (counts > 0)
            for counts, column, value in self._blocks
        ]
        return np.concatenate(sums)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(
                column,
                np.repeat(vector[start : start + _BLOCK_ROWS], counts) * value,
                len(self.buckets),
            )
            for start, (counts, column, value) in zip(
                range(0, len(vector), _BLOCK_ROWS), self._blocks
            )
        )


def _fit_ordinal_regression(
    features: pa.ChunkedArray, grades: np.ndarray, n_grades: int, l1_strength: float
) -> QualityModel:
    """Minimise the L1-penalised negative log-likelihood using full-batch proximal Adam."""
    penalty = l1_strength / np.sqrt(len(grades))
    # A feature's gradient is bounded by its mean, so features with a mean below the penalty would stay at zero anyway.
    matrix = _SampleMatrix(features, least_mean=penalty)
    buckets = matrix.buckets
    params, first_moment, second_moment = np.zeros((3, len(buckets) + n_grades - 1))
    weights = params[: len(buckets)]
    raw_thresholds = params[len(buckets) :]
    for iteration in range(1, _ITERATIONS + 1):
        score_grad, threshold_grad = likelihood_gradients(
            matrix.times(weights), grades, raw_thresholds
        )
        gradient = np.concatenate([matrix.transposed_times(score_grad), threshold_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - iteration / _ITERATIONS)
            / (np.sqrt(second_moment / (1 - 0.99**iteration)) + penalty)
        )
        params -= step_sizes * first_moment / (1 - 0.9**iteration)
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - penalty * step_sizes[: len(buckets)], 0
        )
    return QualityModel(
        buckets[weights != 0],
        weights[weights != 0],
        _to_ordered_thresholds(raw_thresholds),
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    sample_rows: int = SAMPLE_ROWS,
    l1_strength: float = 0.05,
) -> QualityModel:
    """Fit a quality model on at most ``sample_rows`` labelled documents, sampled by a hash of their id.

    ``ratings`` has a ``doc_id`` and a ``grade`` from 0 (worst) to ``n_grades - 1``. Null or out-of-range grades, null
    ids and ids with no matching document are ignored. Duplicate ids resolve to the lowest grade and the last text in
    byte order. With no labelled documents, the model gives every text the top grade. A larger ``l1_strength`` gives
    a sparser model.
    """
    valid_ratings = ratings.select("doc_id", "grade").filter(
        col("grade").between(0, n_grades - 1)
    )
    labels = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    grouped_texts = (
        with_small_arrow_batches(docs)
        .select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "grade")
    )
    features = apply_text_udf(
        _extract_feature_lists, "array<struct<bucket: int, value: float>>"
    ).alias("features")
    sorted_texts = materialise(
        grouped_texts.agg(F.max(text_or_empty()).alias("text"))
    ).orderBy("doc_id")
    sample = sorted_texts.select("grade", features).toArrow()
    if not len(sample):
        return QualityModel(
            np.empty(0, np.int64), np.empty(0), np.full(n_grades - 1, -np.inf)
        )
    model = _fit_ordinal_regression(
        sample["features"], sample["grade"].to_numpy(), n_grades, l1_strength
    )
    # Arrow's memory pool would otherwise retain the sample's memory for the lifetime of the application.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def _score_column(model: QualityModel) -> Column:
    def score_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(2**_BUCKET_BITS, np.float32)
        weights[model.buckets] = model.weights
        for texts in chunks:
            row, bucket, value = _features(texts)
            yield pa.array(
                np.bincount(row, weights[bucket] * value, len(texts)), pa.float64()
            )

    return apply_text_udf(score_chunks, "double")


def _tail_probability(score: Column, threshold: float) -> Column:
    return 1 / (1 + exp(float(threshold) - score))


def grade_documents(
    docs: DataFrame, model: QualityModel, least_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``docs`` with ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` added or replaced.

    ``tail_probability`` is the probability of ``least_grade`` or better, and ``kept`` is true when it is at least
    ``min_probability``. Every row is graded on its full text. Texts with no words, including null and empty texts,
    score zero unless the training sample contained such texts.
    """
    score = col("score")
    cutpoints = [-np.inf, *model.thresholds]
    return (
        with_small_arrow_batches(docs)
        .withColumn("score", _score_column(model))
        .withColumn(
            "expected_grade",
            sum(_tail_probability(score, threshold) for threshold in model.thresholds),
        )
        .withColumn(
            "tail_probability", _tail_probability(score, cutpoints[least_grade])
        )
        .withColumn("kept", col("tail_probability") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, least_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, with only their original columns."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        grade_documents(packed, model, least_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )
