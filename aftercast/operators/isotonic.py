"""Exact, distributed isotonic regression per group, using the pool adjacent violators algorithm (PAVA).

The result does not depend on the pooling order, so each task pools one range partition of the sorted
points and only the resulting blocks are merged per group. Blocks within a partition have strictly
increasing hit rates, which bounds their number at about n^(2/3) for n cases.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import last, lit, spark_partition_id

from aftercast.sources.scratch import materialise


def fit_isotonic_regression(
    points: DataFrame, group: str, x: str, cases: str, hits: str
) -> DataFrame:
    """Add ``fitted``, the least-squares hit rate constrained to be non-decreasing in ``x`` within each ``group``.

    ``points`` must have one row per group and x, with integer counts in ``cases`` and ``hits``.
    """
    columns = [group, x, cases, hits]

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x)
        blocks = []
        for group_key, start, case_count, hit_count in zip(
            *(pdf[name].tolist() for name in columns)
        ):
            while (
                blocks
                and blocks[-1][hits] * case_count >= hit_count * blocks[-1][cases]
            ):
                previous = blocks.pop()
                start = previous[x]
                case_count = case_count + previous[cases]
                hit_count = hit_count + previous[hits]
            blocks.append(
                {group: group_key, x: start, cases: case_count, hits: hit_count}
            )
        return pd.DataFrame(blocks)

    def fit_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
        pooled = pool_adjacent_violators(blocks)
        rates = (pooled[hits] / pooled[cases]).to_numpy()
        return blocks.assign(
            fitted=rates[pooled[x].searchsorted(blocks[x], side="right") - 1]
        )

    partitioned = materialise(
        points.repartitionByRange(group, x).withColumn("range_id", spark_partition_id())
    )
    blocks = partitioned.groupBy("range_id", group).applyInPandas(
        pool_adjacent_violators, partitioned.select(*columns).schema
    )
    fitted_schema = blocks.withColumn("fitted", lit(None).cast("double")).schema
    fitted_blocks = (
        blocks.groupBy(group)
        .applyInPandas(fit_blocks, fitted_schema)
        .select(group, x, "fitted")
    )
    forward_fill_window = Window.partitionBy("range_id", group).orderBy(x)
    return partitioned.join(fitted_blocks, [group, x], "left").select(
        *points.columns,
        last("fitted", ignorenulls=True).over(forward_fill_window).alias("fitted")
    )
