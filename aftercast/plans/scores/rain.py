"""Precipitation scores for forecast probabilities, threshold exceedances and warnings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from aftercast.functions.columns import (
    ColumnOrName,
    alias_columns,
    all_not_null,
    sum_columns,
)
from aftercast.functions.times import (
    HOUR,
    elapsed_units,
    lead_day,
    add_duration,
    truncate_timestamp,
)
from aftercast.functions.values import round_for_comparison
from aftercast.operators.intervals import sum_over_intervals
from aftercast.operators.rows import merge_spans
from aftercast.plans.verification.pairs import (
    INTERVAL_KEY,
    pair_forecasts,
    build_rain_cases,
    read_history,
    filter_verifiable,
)

# Light, moderate and heavy precipitation, in mm per hour.
THRESHOLDS_MM = (0.1, 1.0, 4.0)

_NUM_PROBABILITY_BUCKETS = 4096


def count_outcomes_by_probability(
    cases: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Count ``cases`` and ``wet_cases`` per service, group and distinct probability."""
    by_probability = cases.groupBy("service_id", *group_cols, "precipitation_prob")
    return by_probability.agg(*alias_columns(cases=count("*"), wet_cases=F.sum("wet")))


def compute_brier_scores(cases: DataFrame) -> DataFrame:
    """Compute each service's Brier score, decomposed into reliability, resolution and uncertainty (Murphy, 1973)."""
    probability = col("precipitation_prob")
    case_count = col("cases")
    base_rate = col("base_rate")
    observed_freq = col("wet_cases") / case_count

    def weighted_mean(value: Column) -> Column:
        return F.sum(case_count * value) / F.sum(case_count)

    scores = (
        count_outcomes_by_probability(cases)
        .groupBy("service_id")
        .agg(
            *alias_columns(
                cases=F.sum(case_count),
                base_rate=F.sum("wet_cases") / F.sum(case_count),
                brier=weighted_mean(
                    observed_freq * (1 - probability) ** 2
                    + (1 - observed_freq) * probability**2
                ),
                reliability=weighted_mean((probability - observed_freq) ** 2),
                mean_squared_share=weighted_mean(observed_freq * observed_freq),
            )
        )
    )
    uncertainty = base_rate * (1 - base_rate)
    derived_metrics = {
        "resolution": greatest(
            col("mean_squared_share") - base_rate * base_rate, lit(0.0)
        ),
        "uncertainty": uncertainty,
        "skill": 1 - try_divide("brier", uncertainty),
    }
    return scores.withColumns(derived_metrics).drop("mean_squared_share")


def build_reliability_table(cases: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean forecast probability and observed frequency of wet cases per service and probability bin."""
    probability = col("precipitation_prob")
    case_count = col("cases")
    # Compare with each bin edge, since floating-point rounding in probability * num_bins can select the wrong bin.
    prob_bin = (
        sum((probability >= edge / num_bins).cast("int") for edge in range(num_bins))
        - 1
    )
    return (
        cases.groupBy("service_id", prob_bin.alias("prob_bin"))
        .agg(
            *alias_columns(
                cases=count("*"), wet_cases=F.sum("wet"), mean_prob=avg(probability)
            )
        )
        .withColumn("wet_share", col("wet_cases") / case_count)
        .withColumn(
            "case_share",
            case_count / F.sum(case_count).over(Window.partitionBy("service_id")),
        )
    )


def _count_concordant_pairs(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum the counts per group, adding to ``wins`` each pair of a wet case and a lower-ranked dry case."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_dry_cases = coalesce(
        F.sum("dry_cases").over(preceding_window).cast("double"), lit(0.0)
    )
    updated_counts = counts.withColumn(
        "wins", col("wins") + col("wet_cases") * preceding_dry_cases
    )
    return updated_counts.groupBy(*group_cols).agg(
        *sum_columns("wet_cases", "dry_cases", "wins")
    )


def compute_roc_auc(cases: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per service and lead day from counts, without enumerating pairs of cases.

    Concordant pairs are counted within narrow probability buckets and then across buckets, which avoids
    a single-task sort even when all of a service's probabilities are distinct.
    """
    group_cols = ["service_id", "lead_day"]
    wet_cases = col("wet_cases")
    dry_cases = col("cases") - wet_cases
    counts = count_outcomes_by_probability(cases, lead_day()).withColumns(
        {
            "dry_cases": dry_cases,
            "wins": wet_cases * (dry_cases / 2),
            "range": floor(col("precipitation_prob") * _NUM_PROBABILITY_BUCKETS),
        }
    )
    totals = _count_concordant_pairs(
        _count_concordant_pairs(counts, [*group_cols, "range"], "precipitation_prob"),
        group_cols,
        "range",
    )
    auc = try_divide("wins", wet_cases.cast("double") * col("dry_cases"))
    return totals.select(*group_cols, wet_cases, "dry_cases", auc.alias("roc_area"))


def build_contingency_table(
    pairs: DataFrame, thresholds_mm: Sequence[float] = THRESHOLDS_MM
) -> DataFrame:
    """Build the contingency table per service and threshold, with POD, FAR, CSI and ETS scores."""

    def count_outcomes(threshold: float) -> Column:
        is_forecast = col("stated_mm") >= threshold
        is_observed = col("fallen_mm") >= threshold
        cells = {
            "hits": is_forecast & is_observed,
            "misses": ~is_forecast & is_observed,
            "false_alarms": is_forecast & ~is_observed,
        }
        cells["correct_negatives"] = ~is_forecast & ~is_observed
        cell_counts = {name: count_if(condition) for name, condition in cells.items()}
        return struct(*alias_columns(threshold_mm=lit(float(threshold)), **cell_counts))

    hits, misses, false_alarms = (
        col(name).cast("double") for name in ("hits", "misses", "false_alarms")
    )
    events = hits + misses + false_alarms
    random_hits = (hits + misses) * (
        (hits + false_alarms) / (events + col("correct_negatives"))
    )
    scores = {
        "pod": try_divide(hits, hits + misses),
        "far": try_divide(false_alarms, hits + false_alarms),
        "csi": try_divide(hits, events),
        "ets": try_divide(hits - random_hits, events - random_hits),
    }
    return (
        pairs.withColumns(
            {
                "stated_mm": round_for_comparison("precipitation_mm"),
                "fallen_mm": round_for_comparison("obs_precipitation_mm"),
            }
        )
        .groupBy("service_id")
        .agg(array(*map(count_outcomes, thresholds_mm)).alias("counts"))
        .select("service_id", inline("counts"))
        .withColumns(scores)
    )


def find_wet_spells(observations: DataFrame) -> DataFrame:
    """Find each zone's runs of consecutive hours in which any station measured precipitation."""
    wet_hours = (
        observations.filter(all_not_null("zone_id") & (col("precipitation_mm") > 0))
        .groupBy(
            "zone_id", truncate_timestamp("observed_at", HOUR).alias("spell_start")
        )
        .agg(F.max("precipitation_mm").alias("peak_mm"))
        .withColumn("spell_end", add_duration("spell_start", HOUR))
    )
    aggregations = alias_columns(wet_hours=count("*"), peak_mm=F.max("peak_mm"))
    return merge_spans(
        wet_hours, ["zone_id"], "spell_start", "spell_end", 0, *aggregations
    )


def summarize_spell_warnings(
    forecasts: DataFrame, spells: DataFrame, warning_prob: float = 0.5
) -> DataFrame:
    """Count the services that covered and warned of each spell's onset, with the earliest warning's lead time."""
    warned_at = when(col("precipitation_prob") >= warning_prob, col("issued_at"))
    service_intervals = (
        filter_verifiable(forecasts)
        .filter(all_not_null("precipitation_prob"))
        .groupBy(*INTERVAL_KEY, "service_id")
        .agg(F.min(warned_at).alias("warned_at"))
    )
    spell_key = ["zone_id", "spell_start"]
    covering_intervals = sum_over_intervals(
        spells,
        service_intervals,
        ["zone_id"],
        ["wet_hours"],
        by=["spell_start"],
        time="spell_start",
    )
    warnings = (
        covering_intervals.groupBy(*spell_key, "service_id")
        .agg(F.min("warned_at").alias("warned_at"))
        .groupBy(*spell_key)
        .agg(
            *alias_columns(
                services_covering=count("*"),
                services_warning=count("warned_at"),
                earliest_warning_hr=elapsed_units(
                    F.min("warned_at"), "spell_start", HOUR
                ),
            )
        )
    )
    return spells.join(warnings, spell_key, "left").fillna(
        0, ["services_covering", "services_warning"]
    )


def rain_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Brier score, its decomposition and the skill score of each service's precipitation probabilities."""
    return compute_brier_scores(build_rain_cases(*read_history(spark, data_dir)))


def rain_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's reliability diagram points: forecast probability versus observed rain frequency."""
    return build_reliability_table(build_rain_cases(*read_history(spark, data_dir)))


def rain_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each service's probabilities discriminate wet from dry intervals, regardless of calibration."""
    return compute_roc_auc(build_rain_cases(*read_history(spark, data_dir)))


def rain_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each service detects light, moderate and heavy precipitation."""
    measures = ["precipitation_mm"]
    return build_contingency_table(
        pair_forecasts(*read_history(spark, data_dir), measures, needed=measures)
    )


def rain_spell_warnings(
    spark: SparkSession, data_dir: str, *, warning_prob: float = 0.5
) -> DataFrame:
    """Return each zone's wet spells with a summary of the warnings that services issued for them."""
    forecasts, observations = read_history(spark, data_dir)
    return summarize_spell_warnings(
        forecasts, find_wet_spells(observations), warning_prob
    )
