"""A distributed Poisson block bootstrap that never gathers a group's blocks in one partition.

When sampling n of n blocks with replacement, each block's count is approximately Poisson(1) (Hanley and
MacGibbon, 2006). Each block therefore draws its weight for each resample independently, from a hash of
its key. Resampling takes a single aggregation and is deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    xxhash64,
)

from aftercast.functions.columns import alias_columns

# With this many resamples, the Monte Carlo error of the 2.5th and 97.5th percentiles is about 0.06 standard deviations.
RESAMPLES = 2000


def _poisson_draw(hash_value: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) sample, capped at 12 as larger values are negligibly rare."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum(
        (hash_value > int((probability - 0.5) * 2**64)).cast("int")
        for probability in cdf
    )


def bootstrap_ratio_interval(
    blocks: DataFrame,
    group_column: str,
    block_key: Sequence[str],
    numerator: str,
    denominator: str,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Return each group's confidence interval (``ci_low``, ``ci_high``) for the ratio of two sums over its blocks."""
    weight = _poisson_draw(xxhash64("seed", "resample"))
    ratio = try_divide(
        F.sum(col("times") * col(numerator)), F.sum(col("times") * col(denominator))
    )
    bounds = percentile("ratio", [(1 - confidence) / 2, (1 + confidence) / 2])
    return (
        blocks.select(
            group_column,
            numerator,
            denominator,
            xxhash64(group_column, *block_key).alias("seed"),
        )
        # Repartition explicitly: the input is small but is exploded next, so its size understates the work.
        .repartition(blocks.sparkSession.sparkContext.defaultParallelism, "seed")
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("times", weight)
        .groupBy(group_column, "resample")
        .agg(ratio.alias("ratio"))
        .groupBy(group_column)
        .agg(*alias_columns(ci_low=bounds[0], ci_high=bounds[1]))
    )
