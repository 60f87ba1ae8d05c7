"""Ingestion ledger that tracks the processing status of each landed file.

Landed files are never moved or deleted. The ledger records which files have been processed and whether each
belongs in done/ or invalid/. The quarantine table keeps a copy of every failed file along with its errors.
A valid file is processed once, even if it is rewritten. A failed file is retried whenever it lands again.

Entries are partitioned by landing day, with a separate checksum of each day's file listing. A load reads only the
partitions whose listing has changed, so its cost does not grow with history.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from aftercast.functions.columns import alias_columns, all_not_null
from aftercast.functions.paths import path_in_subfolder
from aftercast.functions.times import utc_day
from aftercast.operators.rows import max_row_per_key, union_all
from aftercast.schemas import DATE, INT, LONG, STRING, TIMESTAMP, struct_of
from aftercast.session import cached, create_local_df, create_empty_df, run_concurrently
from aftercast.sources import kma, nws, owm
from aftercast.sources.faults import FAULTS_TYPE
from aftercast.sources.landing import (
    Feed,
    list_landed,
    compute_num_parse_tasks,
    read_landed,
    with_bodies,
)
from aftercast.sources.scratch import (
    materialise,
    resolve_table_path,
    resolve_warehouse_folder,
)
from aftercast.sources.tables import AppendTable, Table, generate_batch_id, store

RAW_FEEDS = (kma.FORECASTS, nws.FORECASTS, owm.RESPONSES)

_FILE_FIELDS = {
    "file_path": STRING,
    "load_number": LONG,
    "provider": STRING,
    "landed_at": TIMESTAMP,
    "reason": STRING,
}
# ``stored_items`` lists the items already loaded from a failed file, so that a retry does not duplicate them.
_ATTEMPT_FIELDS = {
    "attempts": INT,
    "first_reason": STRING,
    "stored_items": ArrayType(INT),
}
LEDGER_SCHEMA = struct_of(
    **_FILE_FIELDS,
    body_bytes=LONG,
    rows_loaded=LONG,
    new_path=STRING,
    **_ATTEMPT_FIELDS,
    listed_at=TIMESTAMP,
    listed_day=DATE,
)
QUARANTINE_SCHEMA = struct_of(**_FILE_FIELDS, body=STRING, faults=FAULTS_TYPE)
_LISTINGS_SCHEMA = struct_of(
    provider=STRING, listed_day=DATE, files=LONG, checksum=LONG
)


def parse_pending_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's pending files into ledger columns and ``rows``, keeping the body only for failed files.

    A failed kma forecast file is still marked as done, because its leading items are loaded.
    """
    has_error = col("reason").isNotNull()
    state = when(
        has_error & (feed.provider != kma.FORECASTS.provider), "invalid"
    ).otherwise("done")
    return feed.parse(feed.pending(files)).withColumns(
        {
            "body_bytes": octet_length("body").cast("bigint"),
            "body": when(has_error, col("body")),
            "new_path": path_in_subfolder(col("file_path"), state),
        }
    )


def compute_file_outcomes(
    files: DataFrame, feeds: Sequence[Feed] = RAW_FEEDS
) -> DataFrame:
    """Return the load outcome of each pending file in the feeds, without loading it."""
    return union_all(parse_pending_files(files, feed).drop("rows") for feed in feeds)


@dataclass(frozen=True)
class LandingScan:
    """The result of one scan of the landing area.

    ``files`` holds the files to process, each with any previous ledger entry in ``earlier``, and ``counts`` is their
    number per provider. Bodies are read from the ``landing`` directory if set, and otherwise from the rows.
    ``rewritten`` holds the entries of valid files that landed again, with the new landing time. ``listings`` holds
    the checksums that the next scan compares against.
    """

    files: DataFrame
    counts: Counter[str]
    landing: str | None
    rewritten: DataFrame
    listings: DataFrame

    def attempt(self, feed: Feed) -> DataFrame:
        """Parse a feed's files, excluding from ``rows`` any items loaded by previous attempts.

        Files are partitioned by count because size on disk is misleading: a feed's responses are stored together
        and can compress 100x, so a single input split may decompress to gigabytes.
        """
        num_tasks = compute_num_parse_tasks(
            self.files.sparkSession, self.counts[feed.provider]
        )
        parsed_files = parse_pending_files(
            with_bodies(self.files.filter(feed.is_pending()), self.landing, num_tasks),
            feed,
        )
        previous_items = "coalesce(earlier.stored_items, array())"
        has_items = "item_index" in feed.schema.names
        if has_items:
            parsed_files = parsed_files.withColumn(
                "rows",
                F.expr(
                    f"filter(rows, r -> NOT array_contains({previous_items}, r.item_index))"
                ),
            )
        all_items = (
            f"concat({previous_items}, coalesce(rows.item_index, array()))"
            if has_items
            else previous_items
        )
        column_exprs = {
            "attempts": "coalesce(earlier.attempts, 0) + 1",
            "first_reason": "coalesce(earlier.first_reason, reason)",
            "rows_loaded": f"size({previous_items}) + coalesce(array_size(rows), 0)",
            "stored_items": f"if(reason IS NULL, NULL, {all_items})",
            "listed_at": "landed_at",
        }
        return parsed_files.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("earlier")


class Ledger:
    """The ledger and quarantine tables in ``folder``. Writing a batch to the ledger commits it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._entries = AppendTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, "listed_day"
        )
        self._quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._listings = Table(spark, f"{folder}/ledger_listings", _LISTINGS_SCHEMA)

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return self._entries.batches()

    def entries(self, days: Collection | None = None) -> DataFrame:
        """Return the latest entry for each processed file, optionally reading only the partitions for ``days``."""
        entries = self._entries.read(partitions=days)
        return (
            max_row_per_key(entries, ["file_path"], LEDGER_SCHEMA.names[1:])
            if len(self.batches()) > 1
            else entries
        )

    def attempts_in(self, batches: Collection[str]) -> DataFrame:
        """Return the entries for files that were parsed in the given batches."""
        return self._entries.read(batches).filter("listed_at = landed_at")

    def quarantine(self) -> DataFrame:
        """Return the path, reason, faults and body of each file whose latest attempt failed."""
        failed_entries = self.entries().filter(all_not_null("reason"))
        return self._quarantine.read(self.batches()).join(
            failed_entries, ["file_path", "load_number"], "left_semi"
        )

    def arrivals(
        self,
        files: DataFrame,
        feeds: Sequence[Feed],
        landing: str | None,
        whole_listing: bool,
    ) -> LandingScan:
        """Find the feeds' pending files that are new or need a retry.

        ``files`` lists every landed file if ``whole_listing`` is set, and otherwise only a new delivery.
        Changes are detected by path and landing time alone, so previously processed bodies are not read again.
        """
        provider = coalesce(
            *[when(feed.is_pending(), feed.provider) for feed in feeds]
        ).alias("provider")
        file_metadata = files.select(
            "file_path",
            provider,
            *alias_columns(listed_at="landed_at", listed_day=utc_day("landed_at")),
        )
        file_metadata = file_metadata.filter(all_not_null("provider"))
        listing_aggs = alias_columns(
            files=count("*"), checksum=bit_xor(xxhash64("file_path", "listed_at"))
        )
        listings = file_metadata.groupBy("provider", "listed_day").agg(*listing_aggs)
        if not self.batches():
            new_files = files.withColumn("earlier", lit(None).cast(LEDGER_SCHEMA))
            listing_rows = listings.collect()
            counts = Counter()
            for listing in listing_rows:
                counts[listing.provider] += listing.files
            listings = create_local_df(
                self._spark, listing_rows, _LISTINGS_SCHEMA
            ).coalesce(1)
            return LandingScan(
                new_files,
                counts,
                landing,
                create_empty_df(self._spark, LEDGER_SCHEMA),
                listings,
            )

        changed_days, listings = self._changed_days(
            listings, [feed.provider for feed in feeds if whole_listing]
        )
        previous_entries = self.entries(changed_days).select(
            "file_path", struct(*LEDGER_SCHEMA.names).alias("earlier")
        )
        candidates = file_metadata.filter(col("listed_day").isin(changed_days)).join(
            previous_entries, "file_path", "left"
        )
        changed_files = materialise(
            candidates.filter("listed_at IS DISTINCT FROM earlier.listed_at")
        )
        was_valid = F.expr("earlier IS NOT NULL AND earlier.reason IS NULL")
        to_process = changed_files.filter(~was_valid)
        provider_aggs = alias_columns(
            files=count("*"), earliest=F.min(unix_micros("listed_at"))
        )
        provider_stats = to_process.groupBy("provider").agg(*provider_aggs).collect()
        counts = Counter({row.provider: row.files for row in provider_stats})
        earliest_micros = min(
            (row.earliest for row in provider_stats if row.earliest is not None),
            default=None,
        )
        # This predicate is pushed down to the table scan, which then skips bodies that landed earlier.
        recent_files = files.filter(
            col("landed_at") >= timestamp_micros(lit(earliest_micros).cast(LONG))
        )
        unprocessed_files = recent_files.join(
            to_process.select("file_path", "earlier"), "file_path"
        )
        updated_entry = (
            col("earlier").withField("listed_at", col("listed_at")).alias("entry")
        )
        return LandingScan(
            unprocessed_files,
            counts,
            landing,
            changed_files.filter(was_valid).select(updated_entry).select("entry.*"),
            listings,
        )

    def _changed_days(
        self, listings: DataFrame, fully_listed_providers: Collection[str]
    ) -> tuple[list[date], DataFrame]:
        """Return the days whose file listing changed since the last batch, and the current checksums for all days."""
        stored_listings = self._listings.read(batches=self.batches())
        previous, current = (
            {row[:2]: row[2:] for row in df.collect()}
            for df in (stored_listings, listings)
        )
        current = {
            key: stats
            for key, stats in previous.items()
            if key[0] not in fully_listed_providers
        } | current
        days = sorted({day for (_, day), _ in current.items() ^ previous.items()})
        return days, create_local_df(
            self._spark,
            [key + stats for key, stats in current.items()],
            _LISTINGS_SCHEMA,
        ).coalesce(1)

    def blocked(self, files: DataFrame) -> DataFrame:
        """Return the processed files whose destination path already exists in ``files``."""
        existing_paths = files.select(col("file_path").alias("new_path"))
        return (
            self.entries()
            .join(existing_paths, "new_path", "left_semi")
            .select("file_path", "new_path")
        )

    def commit(
        self,
        scan: LandingScan,
        attempts: DataFrame,
        batch: str,
        *writes: Callable[[], None],
    ) -> None:
        """Run the batch's ``writes`` and quarantine failed files, then append the ledger entries only if all succeed."""
        metadata_cols = {
            "load_number": lit(len(self.batches()) + 1),
            "listed_day": utc_day("listed_at"),
        }
        entries = union_all([attempts, scan.rewritten]).withColumns(metadata_cols)
        write_quarantine = partial(
            self._quarantine.append, entries.filter(all_not_null("reason")), batch
        )
        run_concurrently(
            self._spark,
            *writes,
            write_quarantine,
            partial(self._listings.replace, scan.listings, batch),
        )
        self._entries.append(entries, batch)

    def commit_without_files(self, batch: str) -> None:
        """Commit a batch of rows recovered from already processed files, without adding ledger entries."""
        self._entries.append(create_empty_df(self._spark, LEDGER_SCHEMA), batch)


def route_files(
    files: DataFrame,
    landing: str | None,
    folder: str,
    feeds: Sequence[Feed] = RAW_FEEDS,
) -> Ledger:
    """Record each pending file's new state once, without loading it, and persist any destination path conflicts."""
    ledger = Ledger(files.sparkSession, f"{folder}/routing")
    scan = ledger.arrivals(files, feeds, landing, whole_listing=True)
    attempts = union_all(
        scan.attempt(feed).drop("rows", "stored_items") for feed in feeds
    )
    with cached(attempts.withColumn("rows_loaded", lit(0))) as outcomes:
        ledger.commit(scan, outcomes, generate_batch_id())
    store(ledger.blocked(files), f"{folder}/routing/blocked_moves")
    return ledger


def summarize_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate ledger entries or file outcomes into file and byte counts per provider, landing day and outcome."""
    group_cols = alias_columns(
        landed_day=utc_day("landed_at"), outcome=coalesce("reason", lit("ok"))
    )
    return outcomes.groupBy("provider", *group_cols).agg(
        *alias_columns(
            files=count("*"),
            total_bytes=F.sum("body_bytes"),
            first_path=F.min("file_path"),
        )
    )


def explode_faults(quarantine: DataFrame) -> DataFrame:
    """Explode quarantined files into one row per fault."""
    faults = quarantine.select("file_path", "provider", inline("faults"))
    return faults.select(
        "file_path", "json_path", "provider", "reason", "found", "message"
    )


def landing_file_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Route each pending kma, nws and owm file to done/ or invalid/, and return its destination and any failure reason."""
    destinations = [
        f"{feed.folder}/{state}".lstrip("/")
        for feed in RAW_FEEDS
        for state in ("done", "invalid")
    ]
    files = list_landed(spark, data_dir, landing, *RAW_FEEDS, folders=destinations)
    ledger = route_files(files, landing, resolve_warehouse_folder(spark, warehouse))
    return ledger.entries().select("file_path", "provider", "reason", "new_path")


def landing_batch_report(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Report landed volume per provider and day, broken down by success or failure reason."""
    return summarize_daily_outcomes(
        compute_file_outcomes(read_landed(spark, data_dir, landing, *RAW_FEEDS))
    )


def landing_fault_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Report each invalid field or item in pending kma, nws and owm files. Failed files are quarantined, not loaded."""
    failed_files = compute_file_outcomes(
        read_landed(spark, data_dir, landing, *RAW_FEEDS)
    ).filter(all_not_null("reason"))
    return explode_faults(
        store(
            failed_files, resolve_table_path(spark, warehouse, "diagnosis/quarantine")
        )
    )
