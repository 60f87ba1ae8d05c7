"""Joins between two large inputs. Dimension joins rely on Spark's automatic broadcast threshold instead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.session import get_input_bytes

# Compressed input bytes per task for which the aggregate fits in memory, even at a 50x compression ratio.
HASHED_INPUT_BYTES = 8 * 2**20


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to an aggregated DataFrame so that neither side of the join is broadcast.

    Catalyst estimates from compressed sizes and would otherwise broadcast millions of forecasts. Use a shuffle hash
    join if the total input is small per partition, or else a sort-merge join, which is slower but can spill.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if get_input_bytes(df) <= num_partitions * HASHED_INPUT_BYTES
        else "merge"
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    adjacent: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Prepending a hash to the join key ensures both, even next to an
    aggregation on the same key. The hash alone also resolves most sort comparisons.

    Set ``adjacent`` to force a sort-merge join, so that rows with the same key are contiguous. The lookup columns
    then compress very well in a later shuffle.

    Set ``hot_keys=False`` if there is no skew, so that a side already aggregated by the key is not reshuffled.
    """
    if hot_keys:
        df, lookup_df = (
            side.withColumn("key_hash", F.hash(*on)) for side in (df, lookup_df)
        )
        on = ["key_hash", *on]
    return df.join(
        lookup_df.hint("merge") if adjacent else with_shuffle_hint(lookup_df),
        list(on),
        how,
    ).drop("key_hash")
