"""Incrementally load KMA, NWS and OWM files into the raw tables and the wide KMA table, recording metrics per run.

Each step derives its pending work from its own output table, so the next run completes an interrupted one.
"""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from aftercast.functions.times import DAY, utc_midnight, add_duration, utc_day
from aftercast.operators.rows import union_all
from aftercast.plans.ingest.ledger import RAW_FEEDS
from aftercast.plans.ingest.loading import FeedLoader
from aftercast.plans.raw.wide import KEY, WideTable
from aftercast.schemas import DATE, LONG, struct_of
from aftercast.session import create_local_df, run_concurrently
from aftercast.sources import kma
from aftercast.sources.inputs import read_table
from aftercast.sources.landing import list_landed
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import AppendTable

_COUNT_COLUMNS = [
    "new_files",
    *(f"{feed.provider}_rows" for feed in RAW_FEEDS),
    "wide_touched",
    "wide_rows",
]
RUN_METRICS_SCHEMA = struct_of(
    run_day=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG), wide_writes=LONG
)


class LoadCycle:
    """Manages the load cycle's warehouse tables. The wide table is bootstrapped from ``raw_kma`` in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str):
        self._spark = spark
        self._history = read_table(spark, data_dir, "raw_kma")
        self._loader = FeedLoader(spark, warehouse, RAW_FEEDS)
        self._wide = WideTable(spark, warehouse)
        self._figures = AppendTable(
            spark, f"{warehouse}/load_cycle_runs", RUN_METRICS_SCHEMA
        )

    def run(self, files: DataFrame, landing: str | None = None) -> None:
        """Load the pending files from the full listing ``files``. A no-op if nothing is pending or unfinished."""
        bootstrap_wide_table = partial(self._wide.build, self._history, batch="history")
        run_concurrently(
            self._spark,
            bootstrap_wide_table,
            partial(self._loader.load, files, landing),
        )
        self._wide.refresh(self._loader)
        last_logged = self._figures.batches()[-1:]
        if batches := list(
            takewhile(
                lambda batch: batch not in last_logged,
                reversed(self._loader.ledger.batches()),
            )
        ):
            self._log(batches, self._figures.read(last_logged))

    def figures(self) -> DataFrame:
        """Return the metrics of each run that loaded files, dated by the latest landing day of those files."""
        return self._figures.read().filter("new_files > 0").drop("wide_writes")

    def _log(self, batches: list[str], last_run: DataFrame) -> None:
        """Record metrics for ``batches``, updating the wide table's row count from the partitions rewritten since ``last_run``."""
        wide_table = self._wide.table
        wide_batches = self._wide.table.batches()
        prev_row_count, prev_write_count = last_run.select(
            "wide_rows", "wide_writes"
        ).first() or (0, 0)
        changed_partitions = wide_table.partitions(wide_batches[prev_write_count:])
        file_stats, *counts, partition_rows_after, partition_rows_before = (
            run_concurrently(
                self._spark,
                self._loader.ledger.attempts_in(batches)
                .agg(F.max("listed_day"), count("*"))
                .first,
                *(self._loader.rows(feed, batches).count for feed in RAW_FEEDS),
                self._loader.rows(kma.FORECASTS, batches).select(*KEY).distinct().count,
                wide_table.read(changed_partitions).count,
                wide_table.read(
                    changed_partitions, wide_batches[:prev_write_count]
                ).count,
            )
        )
        metrics = (
            *file_stats,
            *counts,
            prev_row_count + partition_rows_after - partition_rows_before,
            len(wide_batches),
        )
        self._figures.append(
            create_local_df(self._spark, [metrics], RUN_METRICS_SCHEMA), batches[0]
        )


def load_cycle_run(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the load cycle once over all new files and return the metrics of all runs so far. Works on any schedule."""
    cycle = LoadCycle(spark, data_dir, resolve_warehouse_folder(spark, warehouse))
    cycle.run(list_landed(spark, data_dir, landing, *RAW_FEEDS), landing)
    return cycle.figures()


def incremental_load_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Process a backlog by running the load cycle once per landing day, and return the metrics of each run."""
    cycle = LoadCycle(spark, data_dir, resolve_warehouse_folder(spark, warehouse))
    files = list_landed(spark, data_dir, landing, *RAW_FEEDS)
    landing_days = (
        union_all(feed.pending(files) for feed in RAW_FEEDS)
        .select(utc_day("landed_at"))
        .distinct()
    )
    for (day,) in sorted(landing_days.collect()):
        cycle.run(
            files.filter(col("landed_at") < add_duration(utc_midnight(lit(day)), DAY)),
            landing,
        )
    return cycle.figures()
