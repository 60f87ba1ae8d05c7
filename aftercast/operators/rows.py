"""Row operators: unions, top row per key, interval merging and global ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
)

from aftercast.sources.scratch import materialise

# Sorting this many rows with a few dozen columns takes about 100-200 MB.
ROWS_PER_RANGE = 400_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_cols`` of each key's greatest row by those columns, plus any ``extra_aggs``.

    Columns are compared lexicographically, with null as the smallest value. Unlike a ranking window, this
    partially aggregates each key before the shuffle, so hot keys do not cause skew.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("winner"), *extra_aggs
    )
    return max_rows.select(*keys, "winner.*", *max_rows.columns[len(keys) + 1 :])


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_micros: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge each key's time spans into runs in which no gap exceeds ``max_gap_micros``.

    A single task sorts all spans of a key, so callers should pre-aggregate to one span per time slot.
    The group size is then bounded by the number of slots, however many rows the key has.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = (
        unix_micros(start_col) - unix_micros(previous_max_end) > max_gap_micros
    )
    return (
        spans.withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *extra_aggs,
        )
        .drop("run")
    )


def repartition_for_sort(
    df: DataFrame, order_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Range-partition a DataFrame of up to ``max_rows`` rows so that each partition sorts without spilling."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(parallelism, max_rows // ROWS_PER_RANGE + 1), *order_cols
    )


def with_rank(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a zero-based global ``rank`` in a total order, without sorting all rows in a single partition."""
    partitioned_df = materialise(
        df.repartitionByRange(*order_cols).withColumn("range_id", spark_partition_id())
    )
    preceding_partitions = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce(F.sum("count").over(preceding_partitions), lit(0))
    offsets = (
        partitioned_df.groupBy("range_id")
        .count()
        .select("range_id", offset.alias("offset"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("range_id").orderBy(*order_cols)) - 1
    )
    return partitioned_df.join(offsets, "range_id").select(
        *df.columns, (col("offset") + local_rank).alias("rank")
    )
