"""Sum readings over arbitrary time intervals using an equi-join that avoids row explosion.

Joining on the key alone and filtering by time would produce a cross product of intervals and readings
per key. Instead, readings are pre-aggregated at three grains: 32-day block, hour and instant.
Each interval is split into the full blocks and full hours it covers, plus at most two partial
hours, and each slot is joined at its own grain. A hot key therefore costs no more to join than any
other, and an interval spanning centuries costs little more than one spanning weeks.

All times in this module are microseconds since the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, expr, lit, when

from aftercast.functions.columns import sum_columns
from aftercast.functions.times import DAY, HOUR
from aftercast.operators.joins import with_shuffle_hint
from aftercast.session import get_input_bytes

# Threshold on input bytes times the number of summed columns at which a small extra job to prune most instants pays off.
MANY_SUMS = 64 * 2**20

_BLOCK_DURATION = 32 * DAY

# Grain ids match grouping_id(): one bit is set for each finer-grained column that is rolled up.
_PER_INSTANT = 0b00
_PER_HOUR = 0b01
_PER_BLOCK = 0b11


def _slot_start_sql(time: str, width: int) -> str:
    return f"({time} - pmod({time}, {width}))"


def _hour_of_day_sql(time: str) -> str:
    return f"pmod({time}, {DAY}) DIV {HOUR}"


def _covers_slot_sql(slot: str, width: int) -> str:
    return f"(start <= {slot} AND {slot} + {width} <= finish)"


def _split_into_slots(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per slot, adding its ``grain`` and its start time as ``slot``."""
    hours_sql = f"sequence({_slot_start_sql('greatest(start, block)', HOUR)}, least(finish, block + {_BLOCK_DURATION}) - 1, {HOUR})"
    grain_sql = f"if(hour IS NULL, {_PER_BLOCK}, if({_covers_slot_sql('hour', HOUR)}, {_PER_HOUR}, {_PER_INSTANT}))"
    return (
        intervals.filter("target_start < target_finish")
        .selectExpr(
            "*",
            "unix_micros(target_start) AS start",
            "unix_micros(target_finish) AS finish",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_slot_start_sql('start', _BLOCK_DURATION)}, finish - 1, {_BLOCK_DURATION})) AS block",
        )
        .selectExpr(
            "*",
            f"explode_outer(if({_covers_slot_sql('block', _BLOCK_DURATION)}, NULL, {hours_sql})) AS hour",
        )
        .selectExpr(
            *intervals.columns,
            f"bigint({grain_sql}) AS grain",
            "coalesce(hour, block) AS slot",
        )
    )


def _is_in_partial_hour(interval_slots: DataFrame, time: str) -> Column:
    """Check whether ``time`` is in an hour of day that any interval partly covers, e.g. due to a half-hour UTC offset."""
    partial_hours = interval_slots.filter(f"grain = {_PER_INSTANT}").selectExpr(
        f"collect_set({_hour_of_day_sql('slot')})"
    )
    return array_contains(
        partial_hours.scalar(), expr(_hour_of_day_sql(f"unix_micros({time})"))
    )


def _sum_by_slot(
    readings: DataFrame,
    group_columns: Sequence[str],
    time: str,
    value_columns: Sequence[str],
    needs_instant_grain: Column,
) -> DataFrame:
    """Sum readings at all three grains. Per-instant sums are kept only where ``needs_instant_grain`` is true."""
    instant_sql = f"unix_micros({time})"
    slot_columns = {
        "block": expr(_slot_start_sql(instant_sql, _BLOCK_DURATION)),
        "hour": expr(_slot_start_sql(instant_sql, HOUR)),
        "instant": when(needs_instant_grain, expr(instant_sql)),
    }
    grouping_keys = [*group_columns, *slot_columns]
    return (
        readings.withColumns(slot_columns)
        .groupingSets(
            [grouping_keys, grouping_keys[:-1], grouping_keys[:-2]], *grouping_keys
        )
        .agg(expr("grouping_id() AS grain"), *sum_columns(*value_columns))
        .filter(f"grain != {_PER_INSTANT} OR instant IS NOT NULL")
        .selectExpr(
            *group_columns,
            "grain",
            "coalesce(hour, block) AS slot",
            "instant",
            *value_columns,
        )
    )


def sum_over_intervals(
    readings: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    value_columns: Sequence[str],
    by: Sequence[str] = (),
    time: str = "observed_at",
) -> DataFrame:
    """Sum ``value_columns`` over the readings that match each interval on ``join_keys`` and fall within it.

    ``intervals`` must be distinct rows with ``target_start`` (inclusive) and ``target_finish`` (exclusive).
    The result contains the interval columns, the ``by`` columns of the readings and the sums. Intervals
    with no readings are omitted.
    """
    interval_slots = _split_into_slots(intervals)
    needs_instant_grain = (
        _is_in_partial_hour(interval_slots, time)
        if get_input_bytes(readings) * len(value_columns) >= MANY_SUMS
        else lit(True)
    )
    matched = (
        with_shuffle_hint(
            _sum_by_slot(
                readings, [*join_keys, *by], time, value_columns, needs_instant_grain
            )
        )
        .join(interval_slots, ["slot", *join_keys, "grain"])
        .filter(
            "instant IS NULL OR instant BETWEEN unix_micros(target_start) AND unix_micros(target_finish) - 1"
        )
    )
    if by:
        # Pre-aggregate each slot within its join partition. One shuffle then serves the final sums and any later grouping by interval.
        slot_sums = matched.groupBy(*intervals.columns, *by, "slot", "grain").agg(
            *sum_columns(*value_columns)
        )
        matched = slot_sums.repartition(*intervals.columns)
    return matched.groupBy(*intervals.columns, *by).agg(*sum_columns(*value_columns))
