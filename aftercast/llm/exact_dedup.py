"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg, 1972), in pure Spark SQL.

Texts are split into fixed-size blocks. Sorting groups equal blocks together, and each block's id (``name``) is the
position of its first occurrence in sort order. Adjacent ids are then paired and assigned new ids in the same way,
halving each document until a single id remains. Two texts get the same final id if and only if they are equal: hashes
only determine which task sorts a block.

The text is shuffled once. Blocks too frequent for one task are salted across several buckets (``lanes``), and their
per-bucket ids are then merged.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from aftercast.llm.texts import filter_by_row_keys, bind_once, row_key, text_or_empty
from aftercast.operators.joins import skew_safe_join
from aftercast.sources.scratch import materialise

BLOCK_BYTES = 1024

# Bounds the broadcast table of hot keys: fewer than N keys can each account for more than 1/N of all blocks.
_MAX_SALT_BUCKETS = 2**18
# Even the longest possible text, split into one-byte blocks, reduces to a single id in fewer levels.
_MAX_LEVELS = 32
_NO_PARTNER = -1
_DOCUMENT_COLUMNS = ("doc_id", "digest", "n_blocks")


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    data = col("data")
    starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
    split_docs = docs.select(
        "doc_id", text_or_empty().cast("binary").alias("data")
    ).select(
        "doc_id",
        unhex(sha2(data, 256)).alias("digest"),
        size(starts).alias("n_blocks"),
        bind_once(
            data,
            lambda text_bytes: transform(
                starts, lambda start: substring(text_bytes, start, block_bytes)
            ),
        ).alias("blocks"),
    )
    return split_docs.select(
        *_DOCUMENT_COLUMNS,
        lit(1).alias("repeats"),
        posexplode_outer("blocks").alias("place", "content")
    )


def _with_salt_buckets(blocks: DataFrame, total_blocks: int) -> DataFrame:
    """Add each block's salt bucket count (``lanes``), sized so a bucket holds at most about a quarter of a task's rows."""
    max_buckets = min(
        4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )
    hashed = blocks.withColumn("route", xxhash64("content"))
    salt_counts = hashed.groupBy("route").agg(
        ceil(count("*") / (total_blocks // max_buckets + 1)).alias("lanes")
    )
    return hashed.join(
        broadcast(materialise(salt_counts.filter("lanes > 1"))), "route", "left"
    ).fillna(1, ["lanes"])


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Replace ``content`` with an integer id (``name``) that two rows share if and only if their contents are equal."""
    keys = ["content", "lane"]
    sorted_blocks = (
        blocks.withColumn(
            "lane",
            pmod(xxhash64("doc_id", "digest", "place", spark_partition_id()), "lanes"),
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("position", monotonically_increasing_id())
        .withColumn("name", F.min("position").over(Window.partitionBy(*keys)))
    )
    is_first_in_bucket = (col("lanes") > 1) & (col("position") == col("name"))
    passthrough_cols = [*_DOCUMENT_COLUMNS, "repeats", "place", "lanes"]
    with_ids = materialise(
        sorted_blocks.select(
            *passthrough_cols,
            "name",
            when(is_first_in_bucket, col("content")).alias("content")
        )
    )
    canonical_id = F.min("name").over(Window.partitionBy("content"))
    id_mapping = with_ids.filter(col("content").isNotNull()).select(
        "name", canonical_id.alias("shared_name")
    )
    return with_ids.join(id_mapping, "name", "left").select(
        *passthrough_cols, coalesce("shared_name", "name").alias("name")
    )


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Pair adjacent block ids. A pair is no more frequent than either half, so it needs no extra salt buckets."""
    is_left = col("place") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(is_left, _NO_PARTNER).otherwise(col("name")))
    return (
        blocks.groupBy(*_DOCUMENT_COLUMNS, shiftright("place", 1).alias("pair"))
        .agg(
            struct(left.alias("left"), right.alias("right")).alias("content"),
            F.sum(when(is_left, col("repeats"))).alias("repeats"),
            F.min("lanes").alias("lanes"),
        )
        .withColumnRenamed("pair", "place")
    )


def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, the SHA-256 ``digest``, ``identity`` and row count (``repeats``) per distinct id and text."""
    blocks = _blocks(docs, block_bytes)
    blocks_per_text = greatest(ceil(octet_length("text") / block_bytes), lit(1))
    total_blocks, max_blocks = docs.agg(
        F.sum(blocks_per_text), F.max(blocks_per_text)
    ).first()
    pending = _with_salt_buckets(blocks, total_blocks or 0)
    completed = []
    for level in range(((max_blocks or 1) - 1).bit_length() + 1):
        with_ids = _assign_content_ids(pending)
        is_complete = col("n_blocks") <= 2**level
        completed.append(
            with_ids.filter(is_complete).withColumn(
                "identity", col("name") * _MAX_LEVELS + level
            )
        )
        pending = _pair_adjacent_blocks(with_ids.filter(~is_complete))
    identities = reduce(DataFrame.union, completed)
    return materialise(
        identities.groupBy("doc_id", "digest", "identity").agg(
            F.sum("repeats").alias("repeats")
        )
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is kept: the one with the
    largest id (nulls sort lowest), and only one copy if that row is duplicated. Empty input gives an empty result.
    """
    identities = compute_text_identities(docs, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    exploded = skew_safe_join(identities, groups, ["identity"]).withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return exploded.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    deduplicated = find_exact_duplicates(docs, block_bytes).filter("kept")
    return filter_by_row_keys(
        docs, deduplicated.select(row_key(col("text_sha256")).alias("row_key"))
    )
