"""Provider scoring pipelines: owm and kma against their own later observations, and all three against stations.

Each stage is written under a run ID, so restarting a run skips its completed stages.
Runs over landed files use the ledger's latest batch ID as the run ID, so new files start a new run.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull

from aftercast.functions.columns import alias_columns, all_not_null, squared
from aftercast.functions.times import lead_day, lead_hours
from aftercast.functions.values import parse_double
from aftercast.functions.weather import kelvin_to_celsius
from aftercast.operators.joins import skew_safe_join
from aftercast.plans.ingest.loading import FeedLoader, load_feeds
from aftercast.plans.scores.totals import bias, aggregate_error_totals, mae
from aftercast.plans.standard.forecasts import (
    conform_kma,
    conform_nws,
    conform_owm_hourly,
)
from aftercast.plans.standard.observations import owm_readings
from aftercast.plans.standard.places import PLACE, by_place, place_zones
from aftercast.plans.verification.pairs import (
    select_temperature_reports,
    filter_verifiable,
    join_observed_means,
)
from aftercast.plans.verification.points import POINT_KEY, extract_hourly_forecasts
from aftercast.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from aftercast.session import run_concurrently
from aftercast.sources import kma, owm
from aftercast.sources.inputs import read_table, read_tables
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import Table, get_next_run_id, store

# The numeric kma categories that appear in both forecasts and observations.
VERIFIED_CATEGORIES = ("T1H", "RN1", "REH", "WSD")

HOURLY_TEMPERATURES_SCHEMA = struct_of(
    provider=STRING,
    place=STRING,
    zone_id=LONG,
    issued_at=TIMESTAMP,
    target_start=TIMESTAMP,
    target_finish=TIMESTAMP,
    temp_c=DOUBLE,
)


def _write_tables_concurrently(
    warehouse: str, run_id: str, **tables: DataFrame
) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(store, df, f"{warehouse}/{name}", batch=run_id)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, *writes)


def _get_run_id(loader: FeedLoader) -> str:
    return (["empty"] + loader.ledger.batches())[-1]


def score_owm_files(loader: FeedLoader, warehouse: str) -> DataFrame:
    """Score the loaded owm hourly forecasts against observations from later responses for the same point."""
    raw = loader.rows(owm.RESPONSES)
    run_id = _get_run_id(loader)
    observations = owm_readings(raw).select(
        *POINT_KEY, "observed_at", "temp_c", "wind_speed_ms", "precipitation_mm"
    )
    hourly_forecasts = (
        extract_hourly_forecasts(raw, "temp", "wind_speed", "pop")
        .withColumn("temp", kelvin_to_celsius(col("temp")))
        .withColumnsRenamed(
            {
                "temp": "temp_c",
                "wind_speed": "wind_speed_ms",
                "pop": "precipitation_prob",
            }
        )
    )
    forecasts, readings = _write_tables_concurrently(
        warehouse,
        run_id,
        owm_forecasts=hourly_forecasts,
        owm_readings=observations.filter(
            all_not_null(*POINT_KEY, "observed_at")
        ).distinct(),
    )
    readings = readings.withColumn(
        "wetness", (col("precipitation_mm") > 0).cast("double")
    )
    quality = (
        join_observed_means(
            forecasts, readings, ["temp_c", "wind_speed_ms", "wetness"], keys=POINT_KEY
        )
        .groupBy(lead_hours().alias("forecast_before_hr"))
        .agg(
            *alias_columns(
                pairs=count("*"),
                temp_mae=avg(F.abs(col("temp_c") - col("obs_temp_c"))),
                wind_speed_mae=avg(
                    F.abs(col("wind_speed_ms") - col("obs_wind_speed_ms"))
                ),
                brier=avg(
                    squared(
                        col("precipitation_prob")
                        - (col("obs_wetness") > 0).cast("double")
                    )
                ),
            )
        )
    )
    return store(quality, f"{warehouse}/owm_quality", batch=run_id)


def _aggregate_max_values(
    items: DataFrame, value_col: str, **time_cols: str
) -> DataFrame:
    return (
        items.filter(
            col("category").isin(*VERIFIED_CATEGORIES) & all_not_null("nx", "ny")
        )
        .groupBy("nx", "ny", "category", *alias_columns(**time_cols))
        .agg(F.max(parse_double(col(value_col))).alias(value_col))
        .filter(all_not_null(value_col))
    )


def score_kma_files(loader: FeedLoader, warehouse: str) -> DataFrame:
    """Score the loaded kma forecasts against the observation for the same grid cell and target time."""
    run_id = _get_run_id(loader)
    forecasts, readings = _write_tables_concurrently(
        warehouse,
        run_id,
        kma_forecasts=_aggregate_max_values(
            loader.rows(kma.FORECASTS),
            "fcst_value",
            issued_at="base_timestamp",
            target_start="fcst_timestamp",
        ),
        kma_readings=_aggregate_max_values(
            loader.rows(kma.OBSERVATION_FEED), "obsr_value", observed_at="observed_at"
        ),
    )
    pairs = skew_safe_join(
        forecasts.filter(col("issued_at") <= col("target_start")),
        readings.withColumnRenamed("observed_at", "target_start"),
        ["nx", "ny", "category", "target_start"],
    )
    errors = pairs.withColumn("error", col("fcst_value") - col("obsr_value"))
    quality = aggregate_error_totals(
        errors, "category", lead_hours().alias("forecast_before_hr")
    ).select(
        "category", "forecast_before_hr", col("errors").alias("pairs"), bias(), mae()
    )
    return store(quality, f"{warehouse}/kma_quality", batch=run_id)


def hourly_temperatures(
    raw: Mapping[str, DataFrame], zones: DataFrame, zone_grids: DataFrame
) -> DataFrame:
    """Conform kma, nws and owm hourly temperature forecasts, one row per matching zone (null zone if unmatched)."""
    conformed = {
        "kma": conform_kma(raw["kma"].filter(col("category") == "T1H")),
        "nws": conform_nws(raw["nws"], hour_long=True),
        "owm": conform_owm_hourly(raw["owm"]),
    }
    return (
        by_place(conformed)
        .filter(all_not_null("temp_c"))
        .join(place_zones(raw, zones, zone_grids), PLACE, "left")
    )


def score_raw_tables(
    raw: Mapping[str, DataFrame],
    zones: DataFrame,
    zone_grids: DataFrame,
    observations: DataFrame,
    warehouse: str,
) -> DataFrame:
    """Conform the raw tables of kma, nws and owm, report places without a zone, and score by lead day."""
    spark = observations.sparkSession
    run_id = get_next_run_id(
        spark, f"{warehouse}/provider_quality", f"{warehouse}/places_without_zone"
    )
    table = Table(spark, f"{warehouse}/hourly_temperatures", HOURLY_TEMPERATURES_SCHEMA)
    if run_id not in table.batches():
        table.replace(hourly_temperatures(raw, zones, zone_grids), run_id)
    forecasts = table.read()
    pairs = join_observed_means(
        filter_verifiable(forecasts),
        select_temperature_reports(observations),
        ["temp_c"],
    )
    totals = aggregate_error_totals(
        pairs.withColumn("error", col("temp_c") - col("obs_temp_c")),
        "provider",
        lead_day(),
    )
    quality, _ = _write_tables_concurrently(
        warehouse,
        run_id,
        provider_quality=totals.select("provider", "lead_day", "errors", bias(), mae()),
        places_without_zone=forecasts.filter(isnull("zone_id"))
        .groupBy(*PLACE)
        .agg(count("*").alias("forecasts")),
    )
    return quality


def owm_landing_to_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load landed owm files and score their forecasts by lead hour."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    return score_owm_files(
        load_feeds(spark, data_dir, landing, warehouse_dir, owm.RESPONSES),
        warehouse_dir,
    )


def kma_landing_to_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load landed kma files and score their forecasts by category and lead hour."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    return score_kma_files(
        load_feeds(
            spark, data_dir, landing, warehouse_dir, kma.FORECASTS, kma.OBSERVATION_FEED
        ),
        warehouse_dir,
    )


def raw_to_quality(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute comparable temperature scores by provider and lead day from the three raw tables."""
    raw = {
        provider: read_table(spark, data_dir, f"raw_{provider}")
        for provider in ("kma", "nws", "owm")
    }
    reference_tables = read_tables(
        spark, data_dir, "zones", "zone_grids", "observations"
    )
    return score_raw_tables(
        raw, *reference_tables, resolve_warehouse_folder(spark, warehouse)
    )
