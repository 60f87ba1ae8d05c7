"""History of OWM weather alerts and NWS forecast updates repeated across successive responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode_outer,
    get,
    inline,
    lag,
    sort_array,
    split,
    struct,
    when,
)

from aftercast.functions.columns import alias_columns, all_not_null
from aftercast.functions.times import (
    MINUTE,
    elapsed_units,
    from_epoch,
    parse_iso_duration,
    parse_iso_timestamp,
    add_duration,
)
from aftercast.operators.joins import with_shuffle_hint
from aftercast.sources.inputs import read_table


def build_alert_history(raw_owm: DataFrame) -> DataFrame:
    """Return one row per alert and location with its first and last seen times, latest end time, tags and notice period."""
    alert_records = (
        raw_owm.filter(all_not_null("lat", "lon", "current_dt"))
        .select(
            "lat",
            "lon",
            from_epoch(col("current_dt")).alias("seen_at"),
            inline("alerts"),
        )
        .withColumn("tag", explode_outer("tags"))
    )
    return (
        alert_records.groupBy(
            "lat",
            "lon",
            "sender_name",
            "event",
            from_epoch(col("start_dt")).alias("starts_at"),
        )
        .agg(
            *alias_columns(
                ends_at=from_epoch(F.max(struct("seen_at", "end_dt"))["end_dt"]),
                first_seen=F.min("seen_at"),
                last_seen=F.max("seen_at"),
                responses=count_distinct("seen_at"),
                tags=sort_array(collect_set("tag")),
            )
        )
        .withColumn("notice_minutes", elapsed_units("first_seen", "starts_at", MINUTE))
    )


def compute_update_freshness(raw_nws: DataFrame) -> DataFrame:
    """Return one row per location and update with its maximum age, validity window and count of periods past that window."""
    update_key = ["geometry_json", "update_time"]
    responses = raw_nws.filter(all_not_null(*update_key))
    validity_parts = split("valid_times", "/", 2)
    valid_from = parse_iso_timestamp(get(validity_parts, 0))
    valid_to = add_duration(valid_from, parse_iso_duration(get(validity_parts, 1)))
    updates = responses.groupBy(*update_key).agg(
        *alias_columns(
            responses=count_distinct("generated_at"),
            max_age_minutes=elapsed_units("update_time", F.max("generated_at"), MINUTE),
            valid_from=F.min(when(valid_to.isNotNull(), valid_from)),
            valid_to=F.max(valid_to),
        )
    )
    # A period within its response's validity window is also within the update's, so drop it before the shuffle.
    response_valid_to = col("own_end")
    late_starts = F.filter(
        "periods.start_time",
        lambda start: response_valid_to.isNull() | (start >= response_valid_to),
    )
    late_period_counts = (
        responses.withColumn("own_end", valid_to)
        .select(
            *update_key,
            response_valid_to,
            explode_outer(late_starts).alias("start_time"),
        )
        .groupBy(*update_key, "start_time")
        .agg(F.max(response_valid_to).alias("own_end"))
        .withColumn(
            "is_beyond",
            col("start_time")
            >= F.max(response_valid_to).over(Window.partitionBy(*update_key)),
        )
        .groupBy(*update_key)
        .agg(count_if("is_beyond").alias("periods_beyond"))
    )
    previous_update = lag("update_time").over(
        Window.partitionBy("geometry_json").orderBy("update_time")
    )
    return updates.join(with_shuffle_hint(late_period_counts), update_key).select(
        *update_key,
        "responses",
        "max_age_minutes",
        previous_update.alias("previous_update"),
        "valid_from",
        "valid_to",
        "periods_beyond",
    )


def owm_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weather alert and location, deduplicated across OWM responses."""
    return build_alert_history(read_table(spark, data_dir, "raw_owm"))


def nws_issue_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each NWS update's maximum age when served and how many of its periods start past its validity window."""
    return compute_update_freshness(read_table(spark, data_dir, "raw_nws"))
