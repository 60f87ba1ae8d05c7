"""Storage layout of the raw KMA table: compaction and range reads by target time."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aftercast.functions.columns import sum_columns
from aftercast.functions.times import utc_year
from aftercast.schemas import INT, LONG, RAW_KMA_SCHEMA, fields_of, struct_of
from aftercast.session import run_concurrently
from aftercast.sources.inputs import read_table
from aftercast.sources.scratch import resolve_table_path
from aftercast.sources.tables import Table

YEARLY_KMA_SCHEMA = struct_of(**fields_of(RAW_KMA_SCHEMA), fcst_year=INT)
COMPACT_KMA_SCHEMA = struct_of(**fields_of(YEARLY_KMA_SCHEMA), copies=LONG)


def compact_raw_table(raw_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate raw rows, compact them into a table at ``path`` partitioned by target year, and return it.

    ``copies`` records how many times each row was loaded. The new files replace the old ones only after
    their total ``copies`` has been validated against the input.
    """
    if "copies" not in raw_df.columns:
        raw_df = raw_df.withColumn("copies", lit(1))

    def validate_row_counts(written_df: DataFrame) -> None:
        (expected,), (actual,) = run_concurrently(
            table.spark, *[df.agg(F.sum("copies")).first for df in (raw_df, written_df)]
        )
        if expected != actual:
            raise RuntimeError(
                f"compaction accounts for {actual} of {expected} rows; the old version stays"
            )

    table = Table(raw_df.sparkSession, path, COMPACT_KMA_SCHEMA, "fcst_year")
    deduplicated_df = raw_df.groupBy(*RAW_KMA_SCHEMA.names).agg(*sum_columns("copies"))
    table.rebuild(
        deduplicated_df.withColumn("fcst_year", utc_year("fcst_timestamp")),
        check=validate_row_counts,
    )
    return table.read()


def filter_by_target_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter a table partitioned by ``fcst_year`` to rows with ``start <= fcst_timestamp < end``.

    Spark cannot infer the years from the timestamp predicate, so an explicit year filter enables partition pruning.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("both ends of the range need a time zone")
    first_utc, last_utc = (
        ts.astimezone(timezone.utc) for ts in (start, end - timedelta(microseconds=1))
    )
    target_time = col("fcst_timestamp")
    return df.filter(
        col("fcst_year").between(first_utc.year, last_utc.year)
        & (target_time >= start)
        & (target_time < end)
    )


def kma_raw_compaction(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compact the raw KMA table, removing the duplicates left by at-least-once loads."""
    return compact_raw_table(
        read_table(spark, data_dir, "raw_kma"),
        resolve_table_path(spark, warehouse, "compact_kma"),
    )


def kma_target_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    start: datetime = datetime(2022, 1, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2022, 1, 2, tzinfo=timezone.utc),
    rebuild: bool = True,
) -> DataFrame:
    """Read the raw KMA rows for a range of target times from a copy partitioned by target year.

    If ``rebuild`` is false, the existing copy in the warehouse is read as is.
    """
    table = Table(
        spark,
        resolve_table_path(spark, warehouse, "kma_by_target_year"),
        YEARLY_KMA_SCHEMA,
        "fcst_year",
        gather=False,
    )
    if rebuild:
        table.rebuild(
            read_table(spark, data_dir, "raw_kma").withColumn(
                "fcst_year", utc_year("fcst_timestamp")
            )
        )
    return filter_by_target_range(table.read(), start, end)
