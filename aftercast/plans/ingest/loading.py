"""Load landed files into raw tables with exactly-once semantics."""

import logging
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    to_json,
    when,
)

from aftercast.functions.columns import max_columns, alias_columns, sum_columns
from aftercast.functions.paths import is_in_folder
from aftercast.functions.times import utc_day, utc_year
from aftercast.functions.values import parse_double
from aftercast.operators.rows import union_all
from aftercast.plans.ingest.ledger import Ledger
from aftercast.schemas import (
    DATE,
    LONG,
    RAW_KMA_SCHEMA,
    TIMESTAMP,
    double_fields,
    fields_of,
    struct_of,
)
from aftercast.session import cached
from aftercast.sources import kma, metno, nws, owm
from aftercast.sources.landing import (
    LANDED_DAY_COLUMN,
    Feed,
    list_landed,
    read_landed,
    stream_landed,
)
from aftercast.sources.scratch import (
    materialise,
    create_scratch_folder,
    resolve_table_path,
    resolve_warehouse_folder,
)
from aftercast.sources.tables import AppendTable, Table, generate_batch_id
from aftercast.streaming.runner import run_stream

_log = logging.getLogger(__name__)

_RECOVERY_PREFIX = "recovered-"
_ITEM_KEY = ["file_path", "item_index"]

# Maps KMA observation category codes to output column names.
OBSERVATION_CATEGORY_COLUMNS = {
    "T1H": "temp_c",
    "RN1": "precipitation_mm",
    "REH": "humidity_pct",
    "WSD": "wind_speed_ms",
    "VEC": "wind_dir_deg",
    "UUU": "ew_wind_ms",
    "VVV": "ns_wind_ms",
    "PTY": "precipitation_code",
}
KMA_OBSERVATIONS_SCHEMA = struct_of(
    nx=LONG,
    ny=LONG,
    observed_at=TIMESTAMP,
    **double_fields(*OBSERVATION_CATEGORY_COLUMNS.values()),
    files=LONG,
    observed_day=DATE,
)


class FeedLoader:
    """Loads ``feeds`` into the ``raw_<provider>`` tables of a warehouse folder.

    Rows become visible only after their batch is committed to the ledger. If a load fails before the
    commit, its files remain unprocessed and the next load retries them. Uncommitted rows are never read.
    """

    def __init__(self, spark: SparkSession, warehouse: str, feeds: Sequence[Feed]):
        self.feeds = feeds
        self.ledger = Ledger(spark, warehouse)
        self._spark = spark
        self._warehouse = warehouse

    def load_landed(self, data_dir: str, landing: str | None) -> None:
        """Load new files from a landing folder or table as a single batch."""
        self.load(list_landed(self._spark, data_dir, landing, *self.feeds), landing)

    def follow(
        self, data_dir: str, landing: str | None, every: str | None = None
    ) -> None:
        """Load files as they arrive, by streaming a landing table in bounded batches or polling a landing folder."""
        if not landing:
            checkpoint = "_".join(
                [
                    f"{self._warehouse}/checkpoints/landing_table",
                    *[f.provider for f in self.feeds],
                ]
            )
            file_stream = stream_landed(self._spark, data_dir)
            run_stream(
                file_stream,
                lambda files, _: self.load(files, whole_listing=False),
                checkpoint,
                every,
            )
        elif every:
            # The ledger tracks load progress, so the rate stream can use a temporary checkpoint.
            rate_stream = (
                self._spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            run_stream(
                rate_stream,
                lambda *_: self.load_landed(data_dir, landing),
                create_scratch_folder(self._spark),
                every,
            )
        else:
            self.load_landed(data_dir, landing)

    def load(
        self, files: DataFrame, landing: str | None = None, whole_listing: bool = True
    ) -> None:
        """Load the pending entries of ``files`` as a single batch. Writes nothing if none are pending.

        ``files`` is a full listing of landed files, or only new paths if ``whole_listing`` is false. File
        contents are read from the ``landing`` folder if given, otherwise from the rows themselves.
        """
        arrivals = self.ledger.arrivals(files, self.feeds, landing, whole_listing)
        batch = generate_batch_id()
        pending_feeds = [feed for feed in self.feeds if arrivals.counts[feed.provider]]
        if not pending_feeds:
            return
        with ExitStack() as cache_stack:
            parsed_dfs = [
                cache_stack.enter_context(cached(arrivals.attempt(feed)))
                for feed in pending_feeds
            ]
            outcomes = union_all(df.drop("rows") for df in parsed_dfs)
            agg_exprs = alias_columns(
                files=count("*"), invalid=count("reason"), rows=F.sum("rows_loaded")
            )
            provider_stats = outcomes.groupBy("provider").agg(*agg_exprs).collect()
            landed_day = utc_day("landed_at").alias(LANDED_DAY_COLUMN)
            append_tasks = [
                partial(
                    self._append,
                    feed,
                    df.select("file_path", landed_day, inline("rows")),
                    batch,
                )
                for feed, df in zip(pending_feeds, parsed_dfs)
                if any(
                    stats.rows
                    for stats in provider_stats
                    if stats.provider == feed.provider
                )
            ]
            if provider_stats:
                self.ledger.commit(arrivals, outcomes, batch, *append_tasks)
        for stats in provider_stats:
            _log.info(
                "%s: %d files handled, %d of them quarantined, %d rows loaded", *stats
            )

    def _append(self, feed: Feed, df: DataFrame, batch: str) -> None:
        recovery_batches = [
            batch_id
            for batch_id in self.ledger.batches()
            if batch_id.startswith(_RECOVERY_PREFIX)
        ]
        if recovery_batches and set(_ITEM_KEY) <= set(df.columns):
            df = df.join(self.rows(feed, recovery_batches), _ITEM_KEY, "left_anti")
        self._table(feed).append(df, batch)

    def recover(self, feed: Feed, items: DataFrame) -> None:
        """Commit any ``items`` not already stored. Later loads of their source files skip these items."""
        batch = _RECOVERY_PREFIX + generate_batch_id()
        self._table(feed).append(
            items.join(self.rows(feed), _ITEM_KEY, "left_anti"), batch
        )
        self.ledger.commit_without_files(batch)

    def rows(self, feed: Feed, batches: Collection[str] | None = None) -> DataFrame:
        """Return a feed's committed rows, optionally restricted to ``batches``."""
        return self.stored_rows(feed, batches).select(*feed.schema.names)

    def stored_rows(
        self, feed: Feed, batches: Collection[str] | None = None
    ) -> DataFrame:
        """Return the same data as ``rows``, including the partition column to allow partition pruning."""
        return self._table(feed).read(
            self.ledger.batches() if batches is None else batches
        )

    def file_states(self) -> DataFrame:
        """Return each processed file's attempt count, first and latest failure reason, and stored row count."""
        paths = union_all(self.rows(feed).select("file_path") for feed in self.feeds)
        states = self.ledger.entries().join(
            paths.groupBy("file_path").count(), "file_path", "left"
        )
        rows_stored = coalesce("count", lit(0)).alias("rows_stored")
        return states.select(
            "file_path", "provider", "first_reason", "attempts", "reason", rows_stored
        )

    def batches_missing_from(self, table: Table, feed: Feed) -> list[str]:
        """Return the committed batches with rows for ``feed`` that follow the last batch in ``table``, newest first.

        They can all be applied to the table in a single merge, using the newest batch ID.
        """
        applied_batches = set(table.batches())
        feed_batches = set(self._table(feed).batches())
        newer_batches = takewhile(
            lambda batch: batch not in applied_batches, reversed(self.ledger.batches())
        )
        return [batch for batch in newer_batches if batch in feed_batches]

    def _table(self, feed: Feed) -> AppendTable:
        path = f"{self._warehouse}/raw_{feed.provider}"
        schema = (
            struct_of(**fields_of(feed.schema), landed_day=DATE)
            if feed.partition == LANDED_DAY_COLUMN
            else feed.schema
        )
        return AppendTable(
            self._spark,
            path,
            schema,
            feed.partition,
            gather=False,
            cluster_by=feed.cluster_by,
        )


def pivot_observations(items: DataFrame) -> DataFrame:
    """Pivot to one row per grid cell and time, keeping the maximum numeric value of each KMA category."""
    category = col("category")
    value = col("value")
    measures = {
        name: F.max(when(category == code, value))
        for code, name in OBSERVATION_CATEGORY_COLUMNS.items()
    }
    return (
        items.withColumn("value", parse_double(col("obsr_value")))
        .groupBy("nx", "ny", "observed_at")
        .agg(*alias_columns(**measures, files=count_distinct("file_path")))
    )


def upsert_kma_observations(
    spark: SparkSession, loader: FeedLoader, path: str
) -> DataFrame:
    """Upsert the loader's new observation items into the table at ``path`` and return the table."""

    def merge_observations(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("nx", "ny", "observed_at", "observed_day")
        return grouped.agg(
            *max_columns(*OBSERVATION_CATEGORY_COLUMNS.values()), *sum_columns("files")
        )

    table = Table(spark, path, KMA_OBSERVATIONS_SCHEMA, "observed_day")
    if batches := loader.batches_missing_from(table, kma.OBSERVATION_FEED):
        observations = pivot_observations(loader.rows(kma.OBSERVATION_FEED, batches))
        table.merge(
            observations.withColumn("observed_day", utc_day("observed_at")),
            merge_observations,
            batches[0],
        )
    return table.read().drop("observed_day")


def backfill_skipped_items(files: DataFrame, warehouse: str) -> DataFrame:
    """Append the valid KMA items that follow an invalid item in their file, and quarantine the invalid ones.

    Returns all such valid items, including those that were already in the raw table.
    """
    spark = files.sparkSession
    path = col("file_path")
    folder = kma.FORECASTS.folder
    parsed_files = kma.with_typed_items(
        files.filter(is_in_folder(path, folder) | is_in_folder(path, f"{folder}/done"))
    )
    skipped_items = materialise(
        parsed_files.filter(col("first_bad_index").isNotNull())
        .select(path, "first_bad_index", inline(arrays_zip("items", "entries")))
        .select(
            path,
            "first_bad_index",
            "items.*",
            *alias_columns(good=kma.is_timed(col("items")), sent="entries"),
        )
        .filter(col("item_index") >= col("first_bad_index"))
    )
    invalid_df = skipped_items.filter(~col("good")).select(
        *_ITEM_KEY, to_json("sent").alias("item")
    )
    AppendTable(
        spark, f"{warehouse}/quarantined_items", invalid_df.schema
    ).append_unseen(invalid_df, generate_batch_id(), _ITEM_KEY)
    valid_df = skipped_items.filter("good").select(
        *_ITEM_KEY, "first_bad_index", *RAW_KMA_SCHEMA.names
    )
    FeedLoader(spark, warehouse, []).recover(
        kma.FORECASTS, valid_df.withColumn("fcst_year", utc_year("fcst_timestamp"))
    )
    return valid_df


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    landing: str | None,
    warehouse: str | None,
    *feeds: Feed,
) -> FeedLoader:
    """Load new files for ``feeds`` into a warehouse and return the loader for reading its tables."""
    loader = FeedLoader(spark, resolve_warehouse_folder(spark, warehouse), feeds)
    loader.load_landed(data_dir, landing)
    return loader


def kma_forecast_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
    on_bad_item: str = "keep_prefix",
) -> DataFrame:
    """Load pending KMA forecast files as long-format raw rows, by default up to each file's first invalid item."""
    feed = kma.build_forecast_feed(on_bad_item)
    return load_feeds(spark, data_dir, landing, warehouse, feed).rows(feed)


def nws_forecast_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load each valid pending NWS file as one nested raw row."""
    return load_feeds(spark, data_dir, landing, warehouse, nws.FORECASTS).rows(
        nws.FORECASTS
    )


def owm_response_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load each valid pending OWM file as one nested raw row, stored in measurement time order."""
    return load_feeds(spark, data_dir, landing, warehouse, owm.RESPONSES).rows(
        owm.RESPONSES
    )


def metno_forecast_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the time steps of pending MET Norway files, normalised to the standard measures."""
    return load_feeds(spark, data_dir, landing, warehouse, metno.FORECASTS).rows(
        metno.FORECASTS
    )


def kma_observation_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load pending KMA observation files and return the measurements per grid cell and time."""
    loader = load_feeds(spark, data_dir, landing, warehouse, kma.OBSERVATION_FEED)
    return upsert_kma_observations(
        spark, loader, resolve_table_path(spark, warehouse, "kma_observations")
    )


def kma_lost_item_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill and return the valid KMA items that a regular load skips because they follow an invalid item."""
    files = read_landed(
        spark,
        data_dir,
        landing,
        kma.FORECASTS,
        folders=[f"{kma.FORECASTS.folder}/done"],
    )
    return backfill_skipped_items(files, resolve_warehouse_folder(spark, warehouse))
