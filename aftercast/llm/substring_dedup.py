"""Remove long substrings that occur more than once in a corpus, using sharded suffix arrays (after Lee et al., 2022).

A window is a substring of the minimum duplicate length. Comparing all pairs of shards would be quadratic, so windows
are first routed by their anchor (minimizer): the minimum hash of their shorter substrings. Equal windows have equal
anchors. Hashes are only used to find candidates; every removal is verified by comparing bytes.

1. Windows whose anchor occurs only once in the corpus cannot repeat and are filtered out.
2. Text chunks are partitioned into shards by their minimum remaining anchor, which tends to co-locate duplicates.
3. Each shard builds a suffix array and an LCP array to find the duplicates within it.
4. For anchors that span shards, each shard emits its distinct windows in suffix order. Merging these sorted runs
   by binary search finds the cross-shard duplicates.

Skewed anchors are salted in both shuffles: by chunk across shards, and by window content across merge groups.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aftercast.llm.arrays import (
    counts_to_offsets,
    flatten_to_bytes,
    splitmix64,
    concat_ranges,
    is_run_start,
)
from aftercast.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from aftercast.llm.texts import (
    with_small_arrow_batches,
    bind_once,
    text_chunks,
    text_key,
    text_or_empty,
)
from aftercast.operators.joins import skew_safe_join
from aftercast.sources.scratch import materialise

_CHUNK_KEY = ["text_key", "origin"]
_SEGMENT_SCHEMA = (
    "text_key binary, origin int, first long, count long, anchor long, occurrences long"
)
_PASSAGE_SCHEMA = "merge long, text_keys array<binary>, origins array<long>, sizes array<long>, data binary, windows binary"
_HASH_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window_bytes`` is the minimum duplicate length. The other fields tune task size and don't affect the result."""

    window_bytes: int = 400
    piece_bytes: int = 2**16
    shard_bytes: int = 2**19
    merge_windows: int = 2**17


@dataclass(frozen=True)
class _Passages:
    """Text passages concatenated into one buffer, each with its source text's key and its offset in that text."""

    data: np.ndarray
    text_keys: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def covering(
        self, windows: np.ndarray, window_bytes: int
    ) -> tuple["_Passages", np.ndarray]:
        """Return the passages covered by the windows, and each window's start offset in the new buffer."""
        sorted_windows = np.sort(windows)
        is_start = np.diff(sorted_windows, prepend=-window_bytes) >= window_bytes
        starts = sorted_windows[is_start]
        sizes = sorted_windows[np.roll(is_start, -1)] - starts + window_bytes
        source_idx = self.bounds.searchsorted(starts, "right") - 1
        origins = self.origins[source_idx] + starts - self.bounds[source_idx]
        offsets = counts_to_offsets(sizes)
        remapped = (
            windows + (offsets[:-1] - starts)[starts.searchsorted(windows, "right") - 1]
        )
        return (
            _Passages(
                self.data[concat_ranges(starts, sizes)],
                self.text_keys[source_idx],
                origins,
                offsets,
            ),
            remapped,
        )

    def places_of(self, windows: np.ndarray, window_bytes: int) -> dict:
        """Return a row with the byte ranges that the windows cover in their source texts."""
        return self.covering(windows, window_bytes)[0]._places()

    def sorted_run(self, windows: np.ndarray, window_bytes: int) -> dict:
        """Serialise the windows to a row, preserving their order and including only the bytes they cover."""
        passages, remapped = self.covering(windows, window_bytes)
        return passages._places() | {
            "data": passages.data.tobytes(),
            "windows": remapped.astype(np.int32).tobytes(),
        }

    def _places(self) -> dict:
        return {
            "text_keys": self.text_keys,
            "origins": self.origins,
            "sizes": np.diff(self.bounds),
        }


def _to_passage_table(rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Rows with a ``merge`` id are sorted runs to merge; the others are ranges to remove."""
    int_list = pa.list_(pa.int64())
    binary = pa.binary()
    columns = {
        "merge": pa.int64(),
        "text_keys": pa.list_(binary),
        "origins": int_list,
        "sizes": int_list,
    }
    return pa.Table.from_pylist(
        rows, pa.schema(columns | {"data": binary, "windows": binary})
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``width``, at most doubling it each time."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64) + 1
    for step, multiplier in zip(
        _doubling_steps(width), splitmix64(np.arange(1, 33)) | 1
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return splitmix64(hashes)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return runs of windows sharing an anchor: chunk index, first window, window count, anchor, anchor occurrences."""
    width = math.ceil(window_bytes / 3)
    anchors = hashes = _hash_substrings(data, width).view(np.int64)
    for step in _doubling_steps(window_bytes - width + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    is_start = is_run_start(anchors)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    chunk_idx = offsets.searchsorted(starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(anchors)),
            offsets[chunk_idx + 1] - window_bytes + 1,
        )
        - starts
    )
    chunk_idx, starts, counts = np.stack([chunk_idx, starts, counts])[:, counts > 0]
    hash_counts = counts + window_bytes - width
    is_anchor = hashes[concat_ranges(starts, hash_counts)] == np.repeat(
        anchors[starts], hash_counts
    )
    occurrences = np.diff(
        np.flatnonzero(is_anchor).searchsorted(counts_to_offsets(hash_counts))
    )
    return np.stack(
        [chunk_idx, starts - offsets[chunk_idx], counts, anchors[starts], occurrences]
    )


def _split_into_chunks(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    origins = sequence(
        lit(0), length("data") - config.window_bytes, lit(config.piece_bytes)
    )
    chunk_size = config.piece_bytes + config.window_bytes - 1

    def split_text(data: Column) -> Column:
        return transform(
            origins,
            lambda origin: struct(origin, substring(data, origin + 1, chunk_size)),
        )

    chunks = when(
        length("data") >= config.window_bytes, bind_once(col("data"), split_text)
    )
    return texts.select("text_key", inline(chunks)).toDF(*_CHUNK_KEY, "data")


def _build_segments(chunks: DataFrame, window_bytes: int) -> DataFrame:
    """Return one row per segment: a run of consecutive windows in a chunk that share an anchor."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for batch_slice in text_chunks(batch["data"], _HASH_BATCH_BYTES):
                runs.append(
                    _find_anchor_runs(
                        *flatten_to_bytes(batch["data"][batch_slice]), window_bytes
                    )
                )
                runs[-1][0] += batch_slice.start
            chunk_idx, *segment_columns = np.hstack(runs)
            columns = [
                *batch.select(_CHUNK_KEY).take(chunk_idx).columns,
                *segment_columns,
            ]
            yield pa.record_batch(
                columns, [*_CHUNK_KEY, "first", "count", "anchor", "occurrences"]
            )

    return with_small_arrow_batches(chunks).mapInArrow(find_segments, _SEGMENT_SCHEMA)


def _find_candidate_segments(segments: DataFrame) -> DataFrame:
    """Return the distinct segments whose anchor occurs more than once, even within one segment or a duplicate text."""
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("occurrences").alias("n")).filter("n > 1")
    )
    return (
        skew_safe_join(
            segments, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
        .drop("occurrences")
        .distinct()
    )


def _assign_shards(candidates: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Assign a shard to each chunk that has candidate segments."""
    size = F.sum("count") + config.window_bytes
    chunks = materialise(
        candidates.groupBy(*_CHUNK_KEY).agg(
            F.min("anchor").alias("anchor"), size.alias("size")
        )
    )
    n_shards = (chunks.agg(F.sum("size")).first()[0] or 0) // config.shard_bytes + 1
    salt_counts = chunks.groupBy("anchor").agg(
        ceil(2 * F.sum("size") / config.shard_bytes).alias("lanes")
    )
    shard = pmod(
        xxhash64("anchor", pmod(xxhash64(*_CHUNK_KEY), "lanes")), lit(n_shards)
    )
    return skew_safe_join(chunks, salt_counts, ["anchor"]).select(
        *_CHUNK_KEY, shard.alias("shard")
    )


def _find_cross_shard_anchors(
    sharded_segments: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the anchors that span shards, with their window count and number of salt buckets (``lanes``)."""
    spans_shards = (F.min("shard") < F.max("shard")).alias("spans_shards")
    anchors = (
        sharded_segments.groupBy("anchor")
        .agg(spans_shards, F.sum("count").alias("windows"))
        .filter("spans_shards")
    )
    return anchors.select(
        "anchor",
        "windows",
        ceil(2 * col("windows") / config.merge_windows).alias("lanes"),
    )


def _search_shard(shard: pa.Table, window_bytes: int, n_merges: int) -> pa.Table:
    data, offsets = flatten_to_bytes(shard["data"].combine_chunks())
    segments = shard["segments"].combine_chunks()
    first_windows, counts, anchors, salt_counts = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    chunks = _Passages(
        data, shard["text_key"].to_numpy(), shard["origin"].to_numpy(), offsets
    )
    starts = concat_ranges(
        offsets[segments.value_parent_indices().to_numpy()] + first_windows, counts
    )
    passages, starts = chunks.covering(starts, window_bytes)

    suffix_array = build_suffix_array(passages.data)
    content_ids = np.cumsum(build_lcp_array(passages.data, suffix_array) < window_bytes)
    segment_by_offset = np.full(len(suffix_array), -1, np.int32)
    segment_by_offset[starts] = np.repeat(np.arange(len(counts)), counts)
    is_window = segment_by_offset[suffix_array] >= 0
    windows = suffix_array[is_window]
    is_group_start = is_run_start(content_ids[is_window])
    rows = [
        passages.places_of(
            windows[~(is_group_start & np.roll(is_group_start, -1))], window_bytes
        )
    ]

    cross_shard_windows = windows[
        is_group_start & (salt_counts[segment_by_offset[windows]] > 0)
    ]
    segment_idx = segment_by_offset[cross_shard_windows]
    salts = (
        _hash_substrings(passages.data, window_bytes).view(np.int64)[
            cross_shard_windows
        ]
        % salt_counts[segment_idx]
    )
    merge_ids = splitmix64(anchors[segment_idx] + salts) % n_merges
    merge_order = np.argsort(merge_ids, stable=True)
    for run in np.split(
        merge_order, np.flatnonzero(is_run_start(merge_ids[merge_order]))
    )[1:]:
        rows.append(
            {
                "merge": int(merge_ids[run[0]]),
                **passages.sorted_run(cross_shard_windows[run], window_bytes),
            }
        )
    return _to_passage_table(rows)


def _merge_sorted_runs(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs batch by batch and yield duplicate ranges, carrying over only one copy of each window."""
    accumulated = []
    for batch in batches:
        runs = pa.concat_tables(
            [_to_passage_table(accumulated), pa.table(batch)],
            promote_options="permissive",
        )
        data, offsets = flatten_to_bytes(runs["data"].combine_chunks())
        list_columns = (
            runs[name].combine_chunks() for name in ("text_keys", "origins", "sizes")
        )
        text_keys, origins, sizes = (
            values.flatten().to_numpy(zero_copy_only=False) for values in list_columns
        )
        passages = _Passages(data, text_keys, origins, counts_to_offsets(sizes))
        windows = (
            np.frombuffer(run, np.int32) + offset
            for run, offset in zip(runs["windows"].to_pylist(), offsets)
        )
        merged, duplicates = merge_runs(data, windows, window_bytes)
        accumulated = [passages.sorted_run(merged, window_bytes)]
        yield from _to_passage_table(
            [passages.places_of(duplicates, window_bytes)]
        ).to_batches()


def _find_repeated_ranges(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the (``text_key``, ``start``, ``end``) byte ranges that together cover all repeated windows."""
    window_bytes = config.window_bytes
    chunks = _split_into_chunks(texts, config)
    candidates = materialise(
        _find_candidate_segments(materialise(_build_segments(chunks, window_bytes)))
    )
    sharded_segments = materialise(
        candidates.join(_assign_shards(candidates, config), _CHUNK_KEY)
    )
    cross_shard_anchors = materialise(
        _find_cross_shard_anchors(sharded_segments, config)
    )
    n_merges = (
        cross_shard_anchors.agg(F.sum("windows")).first()[0] or 0
    ) // config.merge_windows + 1

    segment = struct(
        "first", "count", "anchor", coalesce("lanes", lit(0)).alias("lanes")
    )
    annotated_segments = sharded_segments.join(cross_shard_anchors, "anchor", "left")
    chunk_segments = annotated_segments.groupBy(*_CHUNK_KEY).agg(
        F.min("shard").alias("shard"), collect_list(segment).alias("segments")
    )
    # Results are joined back on text_key, so two copies of a chunk are enough to detect all of its duplicates.
    copy_number = row_number().over(Window.partitionBy(*_CHUNK_KEY).orderBy("origin"))
    shards = (
        chunks.withColumn("copy", copy_number)
        .filter("copy <= 2")
        .join(chunk_segments, _CHUNK_KEY)
        .groupBy("shard")
    )
    shard_results = materialise(
        shards.applyInArrow(
            lambda shard: _search_shard(shard, window_bytes, n_merges), _PASSAGE_SCHEMA
        )
    )

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_sorted_runs(batches, window_bytes)

    merge_results = (
        shard_results.filter(col("merge").isNotNull())
        .groupBy("merge")
        .applyInArrow(merge_group, _PASSAGE_SCHEMA)
    )
    duplicates = shard_results.filter(col("merge").isNull()).union(merge_results)
    ranges = duplicates.select(
        inline(arrays_zip("text_keys", "origins", "sizes"))
    ).toDF("text_key", "start", "size")
    return ranges.select("text_key", "start", (col("start") + col("size")).alias("end"))


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted array of spans per text."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("text_key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list("range")).alias("spans"))
    )


def _remove_spans(data: Column) -> Column:
    remaining_parts = zip_with(
        concat(array(lit(0)), "spans.end"),
        concat("spans.start", array(length(data))),
        lambda start, end: substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    # Casting to string and back preserves the bytes, even if they are not valid UTF-8.
    return concat_ws("", remaining_parts).cast("binary")


def remove_repeated_strings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if a window covering it also occurs elsewhere in the input, in the same row or another one.
    Every occurrence is removed, so a duplicated row ends up empty unless it is shorter than a window. Spans are
    maximal, end-exclusive ranges of UTF-8 bytes and may split a multi-byte character. Null text is treated as empty,
    and empty input gives an empty result.
    """
    texts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        text_or_empty().cast("binary").alias("data"),
    )
    spans = materialise(_merge_overlapping_ranges(_find_repeated_ranges(texts, config)))
    texts_with_spans = texts.join(spans, "text_key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    kept_bytes = bind_once(col("data"), _remove_spans).alias("kept")
    return texts_with_spans.select(
        "doc_id", length("data").cast("long").alias("n_bytes"), "spans", kept_bytes
    )
