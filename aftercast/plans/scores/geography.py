"""Temperature errors by geography. Errors are pre-aggregated per zone to keep the geography joins small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    inline,
    lit,
    row_number,
    when,
)

from aftercast.functions.columns import alias_columns, all_not_null, sum_columns
from aftercast.functions.times import lead_hours, target_day
from aftercast.functions.values import round_for_comparison
from aftercast.operators.components import connected_components
from aftercast.operators.spatial import neighbouring_zones
from aftercast.plans.scores.totals import (
    ERROR_TOTAL_COLUMNS,
    bias,
    aggregate_error_totals,
    mae,
)
from aftercast.plans.verification.pairs import (
    read_errors,
    read_history,
    compute_temperature_errors,
)
from aftercast.session import run_concurrently
from aftercast.sources.inputs import read_table
from aftercast.sources.scratch import materialise


def compute_geographic_rollup(errors: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up each service's errors to zone, country, continent and world level."""
    hierarchy = ["service_id", "continent", "country", "zone_id"]
    level = get(
        lit(["zone", "country", "continent", "world"]), bit_count(grouping_id())
    )
    return (
        aggregate_error_totals(errors, "service_id", "zone_id")
        .join(zones.select("zone_id", "continent", "country"), "zone_id", "left")
        .groupingSets(
            [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(
            *sum_columns(*ERROR_TOTAL_COLUMNS),
            *alias_columns(geo_level=level, zone_count=count("*"))
        )
        .select(
            "service_id",
            "geo_level",
            *hierarchy[1:],
            "errors",
            "zone_count",
            bias(),
            mae()
        )
    )


def compute_town_scores(errors: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate each service's errors per town, across all zones that list the town."""
    town_key = ["country", "level1", "level2"]
    towns = zones.select("zone_id", "country", inline("cities")).filter(
        all_not_null("level2")
    )
    return (
        aggregate_error_totals(errors, "service_id", "zone_id")
        .join(towns.select("zone_id", *town_key).distinct(), "zone_id")
        .groupBy(*town_key, "service_id")
        .agg(*sum_columns(*ERROR_TOTAL_COLUMNS), count("*").alias("zone_count"))
        .select(*town_key, "service_id", "errors", "zone_count", bias(), mae())
    )


def build_leaderboard(
    errors: DataFrame, services: DataFrame, top_n: int = 3, min_errors: int = 24
) -> DataFrame:
    """Return the ``top_n`` services per zone by MAE, among active services with at least ``min_errors`` samples."""
    zone_window = Window.partitionBy("zone_id")
    return (
        aggregate_error_totals(errors, "zone_id", "service_id")
        .join(services, "service_id", "left")
        .filter((col("errors") >= min_errors) & ~col("is_closed").eqNullSafe(True))
        .withColumn("mae", mae())
        .withColumn(
            "standing",
            row_number().over(
                zone_window.orderBy(round_for_comparison("mae"), "service_id")
            ),
        )
        .withColumn("contenders", count("*").over(zone_window))
        .filter(col("standing") <= top_n)
        .select(
            "zone_id",
            "standing",
            "service_id",
            "service_name",
            "errors",
            "mae",
            "contenders",
        )
    )


def find_biased_zones(errors: DataFrame, limit_c: float = 0.5) -> DataFrame:
    """Return zone-days whose warm or cold bias, pooled across all services, exceeds ``limit_c``."""
    bias_direction = when(round_for_comparison("bias") > limit_c, "warm").when(
        round_for_comparison("bias") < -limit_c, "cold"
    )
    daily_bias = aggregate_error_totals(errors, target_day(), "zone_id").withColumn(
        "bias", bias()
    )
    return daily_bias.select(
        "target_day", "zone_id", bias_direction.alias("side"), "bias"
    ).filter(all_not_null("side"))


def label_connected_regions(biased_zones: DataFrame, zones: DataFrame) -> DataFrame:
    """Label each biased zone with its connected component of neighbours sharing the same day and bias direction."""
    biased_zones, neighbours = run_concurrently(
        biased_zones.sparkSession,
        lambda: materialise(biased_zones),
        lambda: materialise(neighbouring_zones(zones).toDF("node", "peer")),
    )
    graph_key = ["target_day", "side"]
    edges = (
        biased_zones.select(*graph_key, col("zone_id").alias("node"))
        .join(neighbours, "node")
        .join(
            biased_zones.select(*graph_key, col("zone_id").alias("peer")),
            [*graph_key, "peer"],
            "left_semi",
        )
    )
    components = connected_components(edges, graph_key).withColumnRenamed(
        "node", "zone_id"
    )
    return (
        biased_zones.join(components, [*graph_key, "zone_id"], "left")
        .select(*biased_zones.columns, coalesce("root", "zone_id").alias("region_id"))
        .withColumn(
            "region_zones",
            count("*").over(Window.partitionBy("target_day", "region_id")),
        )
    )


def quality_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's temperature error at four geographic levels in one table."""
    return compute_geographic_rollup(
        read_errors(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def quality_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's temperature error by town."""
    return compute_town_scores(
        read_errors(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_leaderboard(
    spark: SparkSession, data_dir: str, *, lead_limit_hr: int = 48
) -> DataFrame:
    """Return the three active services with the best short-range temperature forecasts in each zone."""
    forecasts, observations = read_history(spark, data_dir)
    errors = compute_temperature_errors(
        forecasts.filter(lead_hours() < lead_limit_hr), observations
    )
    return build_leaderboard(errors, read_table(spark, data_dir, "services"))


def miss_regions(
    spark: SparkSession, data_dir: str, *, limit_c: float = 0.5
) -> DataFrame:
    """Find connected regions of zones whose forecasts share a warm or cold bias on the same day."""
    return label_connected_regions(
        find_biased_zones(read_errors(spark, data_dir), limit_c),
        read_table(spark, data_dir, "zones"),
    )
