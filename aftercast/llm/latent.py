"""Latent semantic analysis of TF-IDF passages, using a randomised SVD on Spark (Halko et al., 2011).

Terms are hashed into a fixed number of buckets, which bounds the size of every collected or broadcast matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, shiftrightunsigned

from aftercast.llm.arrays import count_values, counts_to_group_ids
from aftercast.llm.texts import valid_utf8_text, text_chunks
from aftercast.llm.words import HashedWords

TERM_BITS = 17

_OVERSAMPLING = 10
_TERM_BATCH_SIZE = 256


@dataclass(frozen=True)
class TermWeights:
    """Mapping from hash bucket to term id, with each term's IDF. Term 0 covers out-of-vocabulary words and has IDF 0.

    ``surprisal`` is the negative log of a term's relative frequency, with add-one smoothing over the buckets.
    """

    of_bucket: np.ndarray
    idf: np.ndarray
    surprisal: np.ndarray

    def of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term ids. The padding hash 0 falls in bucket 0, which is never in the vocabulary."""
        return self.of_bucket[word_hashes >> 64 - TERM_BITS]


def to_word_matrix(passages: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists of word hashes to a matrix with one row per passage."""
    return passages.flatten().to_numpy().view(np.uint64).reshape(len(passages), -1)


def sum_rows(matrix: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """For each row of ``term_ids``, sum the rows of ``matrix`` that it indexes."""
    total = np.zeros((len(term_ids), matrix.shape[1]), matrix.dtype)
    for column in term_ids.T:
        total += matrix.take(column, axis=0)
    return total


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


def compute_term_weights(passages: DataFrame, docs: DataFrame) -> TermWeights:
    """Build a vocabulary from the passages' ``words`` and weight each term by its frequency in ``docs``."""
    used_buckets = (
        passages.select(explode("words"))
        .select(shiftrightunsigned("col", 64 - TERM_BITS))
        .distinct()
    )
    buckets = np.union1d([0], used_buckets.toArrow()[0].to_numpy())
    bucket_to_term = np.zeros(2**TERM_BITS, np.int32)
    bucket_to_term[buckets] = np.arange(len(buckets))
    unweighted = TermWeights(bucket_to_term, *np.ones((2, len(buckets))))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count documents and occurrences per term. Term 0 counts all documents and all out-of-vocabulary words."""
        doc_freq, term_freq = np.zeros((2, len(buckets)), np.int64)
        for batch in batches:
            doc_freq[0] += len(batch)
            for chunk in text_chunks(batch["text"]):
                words = HashedWords(batch["text"][chunk])
                term_ids = unweighted.of(words.hashes)
                doc_term_keys, _ = count_values(
                    (counts_to_group_ids(words.counts) << TERM_BITS | term_ids)[
                        term_ids > 0
                    ]
                )
                doc_freq += np.bincount(
                    doc_term_keys & (2**TERM_BITS - 1), minlength=len(buckets)
                )
                term_freq += np.bincount(term_ids, minlength=len(buckets))
        yield pa.record_batch(
            {
                "term": np.flatnonzero(doc_freq),
                "n": doc_freq[doc_freq > 0],
                "uses": term_freq[doc_freq > 0],
            }
        )

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_terms, "term long, n long, uses long"
    )
    observed_terms, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("n", "uses").toArrow().columns
    )
    doc_freq, term_freq = (
        np.bincount(observed_terms, values, len(buckets)) for values in sums
    )
    idf = np.log((doc_freq[0] + 2) / (doc_freq + 1)).astype(np.float32)
    idf[0] = 0
    return TermWeights(
        bucket_to_term,
        idf,
        np.log((term_freq.sum() + 2**TERM_BITS) / (term_freq + 1)).astype(np.float32),
    )


def _multiply_by_gram_matrix(
    passages: DataFrame, terms: TermWeights, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``, where the rows of ``A`` are the passages' L2-normalized TF-IDF vectors."""
    weighted = terms.idf[:, None] * matrix

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids = terms.of(to_word_matrix(batch["words"]))
            term_freq = (term_ids[:, :, None] == term_ids[:, None, :]).sum(axis=2)
            squared_norms = (term_freq * terms.idf[term_ids] ** 2).sum(axis=1)
            product, total = (
                sum_rows(weighted, term_ids)
                / np.maximum(squared_norms, 1e-20)[:, None],
                0 * weighted,
            )
            for column in term_ids.T:
                np.add.at(total, column, product)
            total *= terms.idf[:, None]
            starts = np.arange(0, len(total), _TERM_BATCH_SIZE)
            yield pa.record_batch(
                {
                    "first": starts,
                    "sums": [
                        total[start : start + _TERM_BATCH_SIZE].ravel()
                        for start in starts
                    ],
                }
            )

    def sum_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "first": partials["first"][:1],
                "sums": [partials["sums"].to_numpy().sum()],
            }
        )

    schema = "first long, sums array<float>"
    sums = (
        passages.select("words")
        .mapInArrow(multiply_batches, schema)
        .groupBy("first")
        .applyInArrow(sum_partials, schema)
    )
    return np.concatenate(sums.toArrow().sort_by("first")["sums"].to_numpy()).reshape(
        matrix.shape
    )


def randomised_svd(
    passages: DataFrame, terms: TermWeights, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` leading singular values and right singular vectors of the passages' TF-IDF matrix."""
    random_matrix = np.random.default_rng(0).standard_normal(
        (len(terms.idf), rank + _OVERSAMPLING), np.float32
    )
    basis = np.linalg.qr(_multiply_by_gram_matrix(passages, terms, random_matrix)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _multiply_by_gram_matrix(passages, terms, basis)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]
