"""Running aggregates over ordered series, computed in blocks to scale to long series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    row_number,
    when,
)

from aftercast.functions.columns import ColumnOrName
from aftercast.operators.joins import with_shuffle_hint

_BLOCK_ROWS = 64


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Add ``earlier_max``, the maximum of ``value_col`` over the key's preceding rows, ordered by ``order_cols``.

    ``block`` splits the ordering into consecutive ranges, such as days. Each block is scanned separately and
    only its maximum is carried forward, so a hot key is not processed by a single task.
    """
    block_keys = [*keys, "series_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumn("series_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("series_block").rowsBetween(*preceding_frame)
    )
    carried_max_df = (
        df.groupBy(*block_keys)
        .agg(F.max(value_col).alias("block_max"))
        .select(
            *block_keys, F.max("block_max").over(preceding_blocks).alias("carried_max")
        )
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    return (
        df.join(with_shuffle_hint(carried_max_df), block_keys)
        .withColumn(
            "earlier_max",
            greatest("carried_max", F.max(value_col).over(preceding_rows)),
        )
        .drop("series_block", "carried_max")
    )


def with_exponential_moving_average(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``decayed_mean``, the exponential moving average of the key's preceding values, starting at 0.

    ``alpha`` is the smoothing factor, and all preceding rows contribute. The closed form of the recurrence overflows
    on long series, so each row folds the preceding values in its block and the results of the preceding blocks.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"the weight must be above 0 and at most 1, not {alpha}")
    row_decay = 1.0 - alpha

    def decayed_sum(values: Column, decay: float) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc * decay + x)

    series_window = Window.partitionBy(*keys).orderBy(order_col)
    block_window = Window.partitionBy(*keys, "series_block").orderBy(order_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    position = row_number().over(series_window) - 1
    block_step = col("block_step")
    weighted_value = col(value_col) * alpha
    block_result = when(
        block_step == _BLOCK_ROWS - 1, col("block_mean") * row_decay + weighted_value
    )
    carried_mean = decayed_sum(
        collect_list(block_result).over(series_window.rowsBetween(*preceding_frame)),
        row_decay**_BLOCK_ROWS,
    )
    return (
        df.withColumns(
            {
                "series_block": floor(position / _BLOCK_ROWS),
                "block_step": position % _BLOCK_ROWS,
            }
        )
        .withColumn(
            "block_mean",
            decayed_sum(
                collect_list(weighted_value).over(
                    block_window.rowsBetween(*preceding_frame)
                ),
                row_decay,
            ),
        )
        .withColumn(
            "decayed_mean",
            carried_mean * F.pow(lit(row_decay), block_step) + col("block_mean"),
        )
        .drop("series_block", "block_step", "block_mean")
    )
