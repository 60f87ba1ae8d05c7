"""Detect verbatim and paraphrased benchmark items in a corpus.

Items and documents are split into overlapping passages. An inverted index finds all candidate pairs that share enough
words. Each pair is verified with an IDF-weighted longest common subsequence and by checking whether the document
contains the item's answer. Scattered words can match by chance, so a pair must also be a verbatim copy, have a high
local alignment score, or have a high cosine similarity in the TF-IDF latent space of the benchmark passages.

The corpus is scanned twice and never shuffled. A benchmark too large for one broadcast is searched one shard at a time.
Items with very few words, or in a script without spaces, are matched by substring search in one additional scan.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from aftercast.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges
from aftercast.llm.latent import (
    TermWeights,
    randomised_svd,
    sum_rows,
    normalize_rows,
    compute_term_weights,
    to_word_matrix,
)
from aftercast.llm.phrases import (
    PhraseIndex,
    has_unspaced_script,
    normalize_letters,
    weighted_length,
)
from aftercast.llm.postings import InvertedIndex
from aftercast.llm.texts import (
    with_small_arrow_batches,
    apply_text_udf,
    valid_utf8_text,
)
from aftercast.llm.words import HashedWords
from aftercast.sources.scratch import materialise

# Passages are sliding windows of 2 * _STRIDE words that start every _STRIDE words.
_STRIDE = 24
_FALLBACK_ANSWER_WORDS = 4
_COMPARISON_BATCH_SIZE = 256
# In shorter passages, a single rare word can dominate both the cosine similarity and the overlap.
_MIN_WORDS_FOR_COSINE = 12
# Alignment costs, in nats, for a match, a substitution and a gap (insertion or deletion).
_KEPT, _REPLACED, _SKIPPED = 1.0, 1.5, 3.0
_MATCH_SCHEMA = "struct<contaminated: boolean, overlap: double, answer_found: boolean, cosine: double, item_id: long>"
_SearchFn = Callable[[pa.Array], list[tuple | None]]


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for candidate generation and contamination thresholds.

    Overlap is the weighted fraction of a benchmark passage that appears in a document in the same order. A document is
    contaminated if the overlap reaches ``copied_overlap``. Reaching ``reworded_overlap`` is enough if the document also
    contains the answer or, for items without one, if the alignment score reaches ``least_alignment``. ``index_words``
    limits the size of each broadcast.

    Items with fewer than ``fewest_words`` words only match exactly, ignoring case, whitespace and punctuation. If they
    also have fewer than ``fewest_letters`` letters, they are skipped because a match could be coincidental.

    An overlap is discarded as coincidental only if it is not verbatim and reaches neither ``least_alignment`` (in nats)
    nor, for passages of at least twelve words, ``least_cosine``.
    """

    rank: int = 128
    least_cosine: float = 0.4
    copied_overlap: float = 0.7
    reworded_overlap: float = 0.4
    fewest_words: int = 5
    index_words: int = 2**20
    least_alignment: float = 30.0
    fewest_letters: int = 24


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Indexed benchmark passages, their latent vectors, and the term loadings used to embed other passages."""

    terms: TermWeights
    postings: InvertedIndex
    loadings: np.ndarray
    vectors: np.ndarray
    words: np.ndarray
    item_ids: list[int | None]
    answers: list[bytes]
    has_answer: list[bool]


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    answer = valid_utf8_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        valid_utf8_text().alias("text"),
        answer.alias("answer"),
    )
    return with_small_arrow_batches(items)


def build_benchmark_passages(benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """Split items into distinct passages with padded ``words``, the hashed ``answer`` and the minimum ``item_id``.

    If ``has_answer`` is false, the item's last words are used as a fallback answer.
    """

    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        words = HashedWords(texts)
        return np.split(words.hashes.view(np.int64), words.bounds[1:-1])

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "item_id": pa.int64(),
                "words": pa.list_(pa.int64()),
                "answer": pa.binary(),
            }
        )
        schema = schema.append(pa.field("has_answer", pa.bool_()))
        for batch in batches:
            rows = []
            for item_id, words, answer in zip(
                batch["item_id"], tokenize(batch["text"]), tokenize(batch["answer"])
            ):
                item = {
                    "item_id": item_id,
                    "answer": (
                        answer if len(answer) else words[-_FALLBACK_ANSWER_WORDS:]
                    ).tobytes(),
                }
                item["has_answer"] = len(answer) > 0
                last_start, padded = max(len(words) - 2 * _STRIDE, 0), np.pad(
                    words, (0, 2 * _STRIDE)
                )
                starts = (
                    [*range(0, last_start, _STRIDE), last_start]
                    if len(words) >= min_words
                    else []
                )
                rows += [
                    item | {"words": padded[start : start + 2 * _STRIDE]}
                    for start in starts
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    passages = _prepare_benchmark_items(benchmark).mapInArrow(
        split_into_passages,
        "item_id long, words array<long>, answer binary, has_answer boolean",
    )
    return passages.groupBy("words", "answer", "has_answer").agg(
        F.min("item_id").alias("item_id")
    )


def _shares(passages: np.ndarray, terms: TermWeights) -> np.ndarray:
    """Return each word's IDF weight as a fraction of its passage's total weight."""
    weights = terms.idf[terms.of(passages)].astype(np.float64)
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-20)


def _build_index(
    passages: DataFrame, docs: DataFrame, settings: DecontaminationConfig
) -> _BenchmarkIndex:
    terms = compute_term_weights(passages, docs)
    singular_values, singular_vectors = randomised_svd(passages, terms, settings.rank)
    loadings = terms.idf[:, None] * singular_vectors / singular_values
    passage_table = passages.toArrow()
    words = to_word_matrix(passage_table["words"].combine_chunks())
    latent_vectors = normalize_rows(sum_rows(loadings, terms.of(words)))
    postings = InvertedIndex(
        terms.of(words),
        _shares(words, terms),
        len(terms.idf),
        settings.reworded_overlap,
    )
    item_columns = (
        passage_table[name].to_pylist() for name in ("item_id", "answer", "has_answer")
    )
    return _BenchmarkIndex(
        terms, postings, loadings, latent_vectors, words, *item_columns
    )


def common_subsequence_weights(match_weights: np.ndarray) -> np.ndarray:
    """Return each pair's maximum common subsequence weight, where ``match_weights[pair, i, j]`` scores one match."""
    best = np.zeros(
        (len(match_weights), match_weights.shape[2] + 1), match_weights.dtype
    )
    for row in match_weights.transpose(1, 0, 2):
        best[:, 1:] = np.maximum.accumulate(
            np.maximum(best[:, 1:], best[:, :-1] + row), axis=1
        )
    return best[:, -1]


def _trim_padding(passages: np.ndarray) -> np.ndarray:
    """Drop the trailing columns that are padding in every passage."""
    return passages[:, : passages.any(axis=0).sum()]


def _compute_overlaps(
    passages: np.ndarray, regions: np.ndarray, terms: TermWeights, min_overlap: float
) -> np.ndarray:
    """Return the weighted fraction of each passage found in order in its region, or 0 if it cannot reach ``min_overlap``."""
    passages = _trim_padding(passages)
    weights = _shares(passages, terms)
    matches = passages[:, :, None] == regions[:, None, :]
    is_candidate = (weights * matches.any(axis=2)).sum(axis=1) >= min_overlap
    overlaps = np.zeros(len(passages))
    overlaps[is_candidate] = common_subsequence_weights(
        matches[is_candidate] * weights[is_candidate, :, None]
    )
    return overlaps.round(6)


def local_alignment_scores(match_scores: np.ndarray, gap_penalty: float) -> np.ndarray:
    """Return each pair's best local alignment score (Smith and Waterman, 1981) with a linear ``gap_penalty`` per word."""
    scores = np.zeros(
        (len(match_scores), match_scores.shape[2] + 1), match_scores.dtype
    )
    best = scores.copy()
    gap_costs = gap_penalty * np.arange(match_scores.shape[2], dtype=match_scores.dtype)
    for row in match_scores.transpose(1, 0, 2):
        candidate_scores = np.maximum(
            scores[:, 1:] - gap_penalty, scores[:, :-1] + row
        ).clip(0)
        scores[:, 1:] = (
            np.maximum.accumulate(candidate_scores + gap_costs, axis=1) - gap_costs
        )
        np.maximum(best, scores, out=best)
    return best.max(axis=1)


def _is_aligned(
    passages: np.ndarray, regions: np.ndarray, terms: TermWeights, min_score: float
) -> np.ndarray:
    """Return whether each passage appears verbatim in its region or aligns with a score of at least ``min_score``."""
    aligned = np.array(
        [
            passage[passage > 0].tobytes() in region.tobytes()
            for passage, region in zip(passages, regions)
        ],
        bool,
    )
    passages, regions = (
        _trim_padding(passages[~aligned])[:, :, None],
        regions[~aligned, None, :],
    )
    match_scores = np.where(
        (passages == regions) & (passages > 0),
        terms.surprisal[terms.of(passages)] - _KEPT,
        -_REPLACED,
    )
    aligned[~aligned] = local_alignment_scores(match_scores, _SKIPPED) >= min_score
    return aligned


def _get_context_regions(strides: np.ndarray, start_rows: np.ndarray) -> np.ndarray:
    """Return the document passages starting at ``start_rows``, with one stride of context on each side."""
    return strides[start_rows[:, None] + np.arange(-1, 3)].reshape(
        len(start_rows), 4 * _STRIDE
    )


def _find_overlapping_pairs(
    strides: np.ndarray,
    start_rows: np.ndarray,
    index: _BenchmarkIndex,
    min_overlap: float,
) -> Iterator[tuple]:
    """Yield batches of (document passage index, benchmark passage index, overlap) for pairs reaching ``min_overlap``."""
    for pairs in index.postings.candidates(
        _get_context_regions(index.terms.of(strides), start_rows)
    ):
        length_order = np.argsort(np.count_nonzero(index.words[pairs[1]], axis=1))
        for offset in range(0, len(length_order), _COMPARISON_BATCH_SIZE):
            doc_idx, benchmark_idx = (
                side[length_order[offset : offset + _COMPARISON_BATCH_SIZE]]
                for side in pairs
            )
            overlaps = _compute_overlaps(
                index.words[benchmark_idx],
                _get_context_regions(strides, start_rows[doc_idx]),
                index.terms,
                min_overlap,
            )
            if (meets_threshold := overlaps >= min_overlap).any():
                yield doc_idx[meets_threshold], benchmark_idx[
                    meets_threshold
                ], overlaps[meets_threshold]


def _match_sort_key(match: tuple) -> tuple:
    """Return a sort key consistent with Spark's ordering of match structs."""
    return match[:4], match[4] is not None, match[4]


def _find_best_matches(
    texts: pa.Array, index: _BenchmarkIndex, settings: DecontaminationConfig
) -> list[tuple | None]:
    words = HashedWords(texts)
    # Store one stride per row, padding each text with empty rows so a context region never spills into the next text.
    stride_counts = -(-words.counts // _STRIDE)
    first_rows = counts_to_offsets(stride_counts + 2) + 1
    strides = np.zeros((first_rows[-1], _STRIDE), np.uint64)
    strides.ravel()[
        concat_ranges(first_rows[:-1] * _STRIDE, words.counts)
    ] = words.hashes
    passage_counts = np.maximum(stride_counts - 1, np.minimum(stride_counts, 1))
    start_rows = concat_ranges(first_rows[:-1], passage_counts)
    text_ids = counts_to_group_ids(passage_counts)

    best_matches = {}
    for doc_idx, benchmark_idx, overlaps in _find_overlapping_pairs(
        strides, start_rows, index, settings.reworded_overlap
    ):
        regions = _get_context_regions(strides, start_rows[doc_idx])
        latent_vectors = normalize_rows(
            sum_rows(index.loadings, index.terms.of(regions[:, _STRIDE:-_STRIDE]))
        )
        cosines = np.einsum("ij,ij->i", latent_vectors, index.vectors[benchmark_idx])
        aligned = _is_aligned(
            index.words[benchmark_idx], regions, index.terms, settings.least_alignment
        )
        similar = (cosines >= settings.least_cosine) & (
            index.words[benchmark_idx, _MIN_WORDS_FOR_COSINE - 1] > 0
        )
        for pair in np.flatnonzero(aligned | similar):
            text_id, passage_id, overlap = (
                text_ids[doc_idx[pair]],
                benchmark_idx[pair],
                float(overlaps[pair]),
            )
            answer_found = (
                index.answers[passage_id]
                in words.hashes[
                    words.bounds[text_id] : words.bounds[text_id + 1]
                ].tobytes()
            )
            paraphrased = bool(aligned[pair]) and not index.has_answer[passage_id]
            contaminated = (
                answer_found or paraphrased or overlap >= settings.copied_overlap
            )
            match = (
                contaminated,
                overlap,
                answer_found,
                round(float(cosines[pair]), 4),
                index.item_ids[passage_id],
            )
            best_matches[text_id] = max(
                best_matches.get(text_id, match), match, key=_match_sort_key
            )
    return [best_matches.get(text_id) for text_id in range(len(texts))]


def _build_benchmark_phrases(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return ``letters``, ``answer`` and the minimum ``item_id`` of the distinct items that word-level search may miss."""

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, short_mask = (
                normalize_letters(batch["text"]),
                HashedWords(batch["text"]).counts < settings.fewest_words,
            )
            needs_exact_search = [
                (is_short or has_unspaced_script(phrase))
                and weighted_length(phrase) >= max(settings.fewest_letters, 1)
                for phrase, is_short in zip(letters.to_pylist(), short_mask.tolist())
            ]
            columns = {
                "item_id": batch["item_id"],
                "letters": letters,
                "answer": normalize_letters(batch["answer"]),
            }
            yield pa.record_batch(columns).filter(
                pa.array(needs_exact_search, pa.bool_())
            )

    phrases = _prepare_benchmark_items(benchmark).mapInArrow(
        extract_phrases, "item_id long, letters string, answer string"
    )
    return phrases.groupBy("letters", "answer").agg(F.min("item_id").alias("item_id"))


def _build_exact_search(phrases: DataFrame) -> _SearchFn:
    items_by_phrase = {}
    for letters, answer, item_id in phrases.collect():
        items_by_phrase.setdefault(letters.encode(), []).append((answer, item_id))
    phrase_index = PhraseIndex(items_by_phrase)

    def find_exact_matches(texts: pa.Array) -> list[tuple | None]:
        letters = normalize_letters(texts)
        best_matches = {}
        for text_id, phrase in set(phrase_index.find(letters)):
            for answer, item_id in items_by_phrase[phrase]:
                match = (True, 1.0, answer in letters[text_id].as_py(), None, item_id)
                best_matches[text_id] = max(
                    best_matches.get(text_id, match), match, key=_match_sort_key
                )
        return [best_matches.get(text_id) for text_id in range(len(texts))]

    return find_exact_matches


def _split_by_word_count(
    df: DataFrame, word_count: Column, max_words: int
) -> list[DataFrame]:
    """Hash-partition the rows into non-empty shards of roughly ``max_words`` words each."""
    df = materialise(df)
    num_shards = math.ceil((df.agg(F.sum(word_count)).first()[0] or 1) / max_words)
    shard_col = pmod(xxhash64(*df.drop("item_id").columns), lit(num_shards))
    return [
        df.filter(shard_col == shard_id)
        for (shard_id,) in df.select(shard_col).distinct().collect()
    ]


def _build_searches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> Iterator[_SearchFn]:
    """Yield one search function per benchmark shard, each small enough to broadcast."""
    passages = build_benchmark_passages(benchmark, settings.fewest_words)
    phrases = _build_benchmark_phrases(benchmark, settings)
    for shard in _split_by_word_count(
        passages, size("words") + length("answer") / 8, settings.index_words
    ):
        yield partial(
            _find_best_matches,
            index=_build_index(shard, docs, settings),
            settings=settings,
        )
    for shard in _split_by_word_count(
        phrases, octet_length(concat("letters", "answer")) / 4, settings.index_words
    ):
        yield _build_exact_search(shard)


def _best_match_column(search_fn: _SearchFn) -> Column:
    def search_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        bool_type, float_type = pa.bool_(), pa.float64()
        fields = {
            "contaminated": bool_type,
            "overlap": float_type,
            "answer_found": bool_type,
            "cosine": float_type,
            "item_id": pa.int64(),
        }
        for texts in chunks:
            yield pa.array(search_fn(texts), pa.struct(fields))

    return apply_text_udf(search_chunks, _MATCH_SCHEMA)


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct with its best ``match`` and a ``contaminated`` flag."""
    matched = docs.select(
        struct("*").alias("row"), lit(None).cast(_MATCH_SCHEMA).alias("match")
    )
    for shard_idx, search_fn in enumerate(_build_searches(docs, benchmark, settings)):
        matched = (materialise(matched) if shard_idx else matched).withColumn(
            "text", col("row.text")
        )
        matched = matched.select(
            "row", greatest("match", _best_match_column(search_fn)).alias("match")
        )
    return matched.withColumn(
        "contaminated", coalesce("match.contaminated", lit(False))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the details of the best match, if any, for each input row.

    The match columns are ``item_id``, ``overlap``, ``answer_found`` and ``cosine``. ``benchmark`` must have ``item_id``
    and ``text`` columns and may have an ``answer``. For items without an answer, ``answer_found`` refers to the item's
    last words, which a contaminated document need not contain. Identical items are reported under their smallest id;
    other ties go to the largest id. Null and empty texts never match on either side, duplicate rows are evaluated
    independently, and an empty benchmark flags no documents.
    """
    match_columns = (
        f"match.{name}" for name in ("item_id", "overlap", "answer_found", "cosine")
    )
    return _match_documents(docs.select("doc_id", "text"), benchmark, settings).select(
        "row.doc_id", "contaminated", *match_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return (
        _match_documents(docs, benchmark, settings)
        .filter(~col("contaminated"))
        .select("row.*")
    )
