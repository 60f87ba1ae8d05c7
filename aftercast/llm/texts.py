"""Helpers for passing text to Python workers in size-bounded chunks and joining results back to their source rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from aftercast.llm.arrays import counts_to_offsets, is_run_start

# Vectorised code needs up to 100 bytes of working memory per byte of text.
CHUNK_BYTES = 2**19
_ROW_BYTES = 64

BATCH_BYTES = 2**21
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty(column))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda, and copies a whole binary column on each reference.
    """
    return transform(array(value), lambda x: func(x))[0]


def text_key(sha256: Column | None = None) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key. Pass the hex digest if it is already computed."""
    return unhex(
        substring(sha2(text_or_empty(), 256) if sha256 is None else sha256, 1, 32)
    )


def row_key(sha256: Column | None = None) -> Column:
    """Return a composite key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return struct("doc_id", text_key(sha256).alias("text_key"))


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``row_keys``."""
    packed = docs.select(
        row_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return packed.join(row_keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to ``BATCH_BYTES`` and return ``df`` unchanged.

    By default a batch holds 10,000 texts, and several copies of it accumulate in the executor's off-heap memory.
    """
    df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return df


def chunks_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to about ``target_size``, counting each size as at least one."""
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(np.maximum(sizes, 1))[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each. A text is never split across slices."""
    return chunks_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def apply_text_udf(
    func: Callable[[Iterable[pa.Array]], Iterable[pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to the text column. ``func`` receives a task's text chunks and yields one array per chunk."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[chunk]
            for texts in batches
            for chunk in text_chunks(texts, chunk_bytes)
        )

    # Mark the UDF nondeterministic so that Catalyst does not evaluate it once for a filter and again for the output.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        valid_utf8_text()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
