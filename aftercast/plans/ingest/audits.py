"""Data quality checks on the landing area that detect capture job failures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    lag,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    substring_index,
    when,
)

from aftercast.functions.columns import alias_columns, evaluate_once, all_not_null
from aftercast.functions.paths import (
    KMA_FORECAST_LAYOUT,
    NWS_LAYOUT,
    OWM_LAYOUT,
    parse_file_name,
    file_state,
)
from aftercast.functions.times import (
    HOUR,
    KST,
    SECOND,
    elapsed_units,
    format_local_time,
    add_duration,
    truncate_timestamp,
)
from aftercast.functions.values import parse_integer
from aftercast.operators.joins import skew_safe_join
from aftercast.sources import kma, nws
from aftercast.sources.documents import ANY_OBJECT, with_parsed_json
from aftercast.sources.inputs import read_table
from aftercast.sources.landing import RECURSIVE_GLOB_SUFFIX, read_landed
from aftercast.sources.scratch import materialise, resolve_table_path
from aftercast.sources.tables import store

# A kma or nws response below this size is most likely an error message.
MIN_PAYLOAD_BYTES = 1000

# Maps the file name layout of each hourly capture job to its provider.
_HOURLY_LAYOUT_PROVIDERS = {
    KMA_FORECAST_LAYOUT.label: "kma",
    NWS_LAYOUT.label: "nws",
    OWM_LAYOUT.label: "owm",
}


def build_file_catalogue(files: DataFrame) -> DataFrame:
    """Return each file's state and the layout, place and capture time parsed from its name, without reading bodies."""
    path = col("file_path")
    return files.withColumn("name", evaluate_once(parse_file_name(path))).select(
        path,
        *alias_columns(
            state=file_state(path),
            layout=coalesce("name.layout", lit("unknown")),
            place="name.place",
            captured_at="name.captured_at",
            delay_s=elapsed_units("name.captured_at", "landed_at", SECOND),
        ),
    )


def find_missing_hours(catalogue: DataFrame) -> DataFrame:
    """Find the gaps between consecutive captured hours for each provider and place."""
    window = Window.partitionBy("provider", "place").orderBy("gap_end")
    return (
        catalogue.filter(col("layout").isin(*_HOURLY_LAYOUT_PROVIDERS))
        .select(
            *alias_columns(
                provider="layout",
                place="place",
                gap_end=truncate_timestamp("captured_at", HOUR),
            )
        )
        .replace(_HOURLY_LAYOUT_PROVIDERS, subset="provider")
        .distinct()
        .select(
            "provider",
            "place",
            add_duration(lag("gap_end").over(window), HOUR).alias("gap_start"),
            "gap_end",
        )
        .withColumn("missing_hours", elapsed_units("gap_start", "gap_end", HOUR))
        .filter(col("missing_hours") > 0)
    )


def find_short_payloads(
    files: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Find pending kma and nws files smaller than ``min_bytes`` and extract any error code."""
    path = col("file_path")
    provider = when(kma.FORECASTS.is_pending(), "kma").when(
        nws.FORECASTS.is_pending(), "nws"
    )
    short_files = files.withColumns(
        {"provider": provider, "body_bytes": octet_length("body").cast("bigint")}
    ).filter(all_not_null("provider") & (col("body_bytes") < min_bytes))
    kma_response = from_json(
        col("doc")["response"], "header struct<resultCode: string>"
    )
    error_code = when(
        col("provider") == "kma", kma_response["header"]["resultCode"]
    ).otherwise(col("doc")["status"])
    return with_parsed_json(short_files, "body", ANY_OBJECT).select(
        path,
        "provider",
        "body_bytes",
        *alias_columns(is_json=all_not_null("doc"), error_code=error_code),
        "landed_at",
    )


def audit_issue_slots(files: DataFrame) -> DataFrame:
    """Check each kma forecast file against the issue hour and grid cell in its name, and flag truncated responses."""
    path = col("file_path")
    slot = col("requested_slot")
    cell = KMA_FORECAST_LAYOUT.place(path)
    request = struct(
        *alias_columns(
            base_date=format_local_time(slot, "yyyyMMdd", KST),
            base_time=format_local_time(slot, "HHmm", KST),
            nx=parse_integer(substring_index(cell, "_", 1)),
            ny=parse_integer(substring_index(cell, "_", -1)),
        )
    )

    def matches_slot(item: Column) -> Column:
        return (item["baseDate"] == col("request.base_date")) & (
            item["baseTime"] == col("request.base_time")
        )

    def matches_cell(item: Column) -> Column:
        return (parse_integer(item["nx"]) == col("request.nx")) & (
            parse_integer(item["ny"]) == col("request.ny")
        )

    requests = (
        kma.FORECASTS.pending(files)
        .withColumn(
            "requested_slot",
            truncate_timestamp(KMA_FORECAST_LAYOUT.captured_at(path), HOUR),
        )
        .filter(slot.isNotNull())
        .withColumn("request", evaluate_once(request))
    )
    item_count = size("entries").cast("bigint")
    audit_cols = alias_columns(
        item_count=item_count,
        off_slot_items=item_count - size(F.filter("entries", matches_slot)),
        off_cell_items=item_count - size(F.filter("entries", matches_cell)),
        total_count=parse_integer(col("doc.response.body.totalCount")),
    )
    return (
        kma.with_items(requests)
        .filter(size("entries") > 0)
        .select(path, slot, "request.base_date", "request.base_time", *audit_cols)
        .withColumn(
            "truncated", (col("total_count") > col("item_count")).eqNullSafe(True)
        )
    )


def find_misfiled_payloads(
    files: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Find nws files whose body is identical to one stored for a different place.

    Bodies are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    path = col("file_path")
    digests = materialise(
        files.filter(
            path.startswith(f"{nws.FORECASTS.folder}/")
            & (octet_length("body") >= min_bytes)
        )
        .select(
            path,
            "landed_at",
            *alias_columns(place=NWS_LAYOUT.place(path), digest=sha2("body", 256)),
        )
        .filter(all_not_null("place"))
    )
    original = F.min(struct("landed_at", "file_path", "place"))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(
            *alias_columns(
                copies=count("*"), places=count_distinct("place"), original=original
            )
        )
        .filter(col("places") > 1)
    )
    audit_cols = alias_columns(
        original_path="original.file_path",
        suspect=col("place") != col("original.place"),
    )
    return skew_safe_join(digests, duplicate_digests, ["digest"]).select(
        path, "place", "copies", "places", *audit_cols
    )


def landing_name_catalog(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """List every landed file with its layout, place, capture time, landing delay and state."""
    files = (
        read_landed(spark, data_dir, landing)
        if landing
        else read_table(spark, data_dir, "landing_files")
    )
    return build_file_catalogue(files)


def capture_gaps(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Report the gaps in each place's hourly captures."""
    return find_missing_hours(landing_name_catalog(spark, data_dir, landing=landing))


def short_payload_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Persist and return the captures to retry because their response is implausibly short."""
    files = read_landed(spark, data_dir, landing, kma.FORECASTS, nws.FORECASTS)
    return store(
        find_short_payloads(files),
        resolve_table_path(spark, warehouse, "captures_to_repeat"),
    )


def kma_issue_slot_audit(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Report whether each kma forecast file is complete and matches the requested issue time and grid cell."""
    return audit_issue_slots(read_landed(spark, data_dir, landing, kma.FORECASTS))


def nws_misfiled_payloads(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Report nws responses stored under multiple places, e.g. when a failed request saves the previous response."""
    return find_misfiled_payloads(
        read_landed(
            spark,
            data_dir,
            landing,
            folders=[nws.FORECASTS.folder + RECURSIVE_GLOB_SUFFIX],
        )
    )
