"""Test the generic operators against brute-force results on small random inputs with ties, gaps and one hot key."""

import math
from collections import Counter
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from aftercast.functions.times import HOUR
from aftercast.operators.clustering import k_means
from aftercast.operators.components import connected_components
from aftercast.operators.intervals import sum_over_intervals
from aftercast.operators.isotonic import fit_isotonic_regression
from aftercast.operators.pairwise import compute_pairwise_totals
from aftercast.operators.repeats import deduplicate_rows
from aftercast.operators.rows import max_row_per_key, merge_spans, with_rank
from aftercast.operators.series import (
    with_exponential_moving_average,
    with_preceding_max,
)
from aftercast.plans.verification.ground_truth import compute_hourly_means
from aftercast.plans.verification.pairs import pair_forecasts, read_errors
from aftercast.schemas import (
    DOUBLE,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP,
    struct_of,
    array_of_structs,
)
from aftercast.session import create_local_df
from tests.building import time_at, make_forecast, make_input_df, make_report
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def skew_sensitive(spark):
    """Return a session with Spark's default join behaviour and a skew threshold of only a few kilobytes."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize("many_sums", [0, math.inf])
def test_interval_sums_match_brute_force(spark, random, monkeypatch, many_sums):
    monkeypatch.setattr("aftercast.operators.intervals.MANY_SUMS", many_sums)
    microsecond = 1 / 3.6e9
    hours = [
        -9000,
        -768,
        -1,
        -microsecond,
        0,
        microsecond,
        0.25,
        0.5,
        1 - microsecond,
        1,
        2.5,
        24,
        767.5,
        768,
        2000,
    ]
    readings = [
        (
            random.choice([1, 1, 2, None]),
            time_at(random.choice(hours)),
            random.randrange(99),
        )
        for _ in range(300)
    ]
    intervals = [
        (key, time_at(start), time_at(finish))
        for key in (1, 2, 3)
        for start in hours
        for finish in [*hours, 4e6]
    ]
    expected = []
    for key, start, finish in intervals:
        amounts = [
            amount
            for reading_key, time, amount in readings
            if reading_key == key and start <= time < finish
        ]
        expected += [(key, start, finish, sum(amounts))] * bool(amounts)
    totals_df = sum_over_intervals(
        create_local_df(
            spark, readings, struct_of(key=LONG, observed_at=TIMESTAMP, amount=LONG)
        ),
        create_local_df(
            spark,
            intervals,
            struct_of(key=LONG, target_start=TIMESTAMP, target_finish=TIMESTAMP),
        ),
        ["key"],
        ["amount"],
    )
    assert_same_rows(totals_df, expected)


def test_deduplicate_rows_matches_builtin_distinct(spark):
    details = [
        None,
        {"a": None, "b": None},
        {"a": "x", "b": None},
        {"a": None, "b": "x"},
        {"a": "", "b": "x"},
    ]
    rows = [
        (1, number, detail) for number in (0.0, -0.0, None, 1.0) for detail in details
    ] * 2
    df = create_local_df(
        spark,
        rows,
        struct_of(key=LONG, number=DOUBLE, detail=struct_of(a=STRING, b=STRING)),
    )
    assert deduplicate_rows(df, ["key"]).count() == df.distinct().count() == 15


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the code paths used for inputs that are too large for a hash join."""
    monkeypatch.setattr("aftercast.operators.joins.HASHED_INPUT_BYTES", 0)
    monkeypatch.setattr("aftercast.operators.intervals.MANY_SUMS", 0)


@pytest.mark.parametrize("join", ["ShuffledHashJoin", "SortMergeJoin"])
def test_skewed_forecast_interval_is_split_across_tasks(
    request, skew_sensitive, random, join
):
    if join == "SortMergeJoin":
        request.getfixturevalue("as_if_large")
    starts = [0 if index % 3 == 0 else index % 500 for index in range(30_000)]
    forecasts = [
        make_forecast(
            start, start + 1, place_id=random.getrandbits(62), temp_c=random.random()
        )
        for start in starts
    ]
    reports_df = make_input_df(
        skew_sensitive,
        "observations",
        [make_report(hours, main_desc="Rain") for hours in range(500)],
    )
    pairs_df = pair_forecasts(
        make_input_df(skew_sensitive, "forecasts", forecasts), reports_df, MEASURES
    )
    assert pairs_df.toArrow().num_rows == len(forecasts)
    assert f"{join}(skew=true) [key_hash" in get_physical_plan(pairs_df)


def test_forecast_matching_avoids_broadcast_and_pushes_down_filters(spark, sample_dir):
    errors_df = read_errors(spark, sample_dir)
    errors_df.toArrow()
    assert "Broadcast" not in get_physical_plan(errors_df)
    assert "PushedFilters: []" not in get_physical_plan(errors_df)


def test_pairwise_totals_match_brute_force_when_services_vary_by_batch(spark, random):
    def sample_members():
        return [
            (service, random.random())
            for service in random.sample([*range(20), 2**62], random.randrange(4))
        ]

    rows = [(sample_members(), random.randrange(5)) for _ in range(200)]
    counts, products = Counter(), Counter()
    for members, weight in rows:
        for (left_service, left_value), (right_service, right_value) in product(
            members, repeat=2
        ):
            counts[left_service, right_service] += 1
            products[left_service, right_service] += weight * left_value * right_value
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = create_local_df(
        session,
        rows,
        struct_of(members=array_of_structs(service_id=LONG, value=DOUBLE), weight=LONG),
    )
    totals_df = compute_pairwise_totals(
        df, total=lambda left, right, row: row.weight * left.value * right.value
    )
    assert_same_rows(
        totals_df, [(*pair, count, products[pair]) for pair, count in counts.items()]
    )


def test_max_row_per_key_does_not_mix_values_across_rows(spark):
    rows = [(1, 5, None), (1, 4, 9), (1, None, 99), (2, None, None), (2, None, 1)]
    df = create_local_df(spark, rows, struct_of(key=LONG, first=LONG, second=LONG))
    max_rows_df = max_row_per_key(
        df, ["key"], ["first", "second"], F.count("*").alias("rows")
    )
    assert collect_sorted_rows(max_rows_df) == [(1, 5, None, 3), (2, None, 1, 2)]


def test_spans_merge_across_gaps_up_to_the_limit(spark):
    spans = [
        (1, time_at(start), time_at(end))
        for start, end in [(0, 10), (1, 2), (11, 12), (13.5, 14)]
    ] + [(2, time_at(0), time_at(0))]
    df = create_local_df(
        spark, spans, struct_of(key=LONG, start=TIMESTAMP, end=TIMESTAMP)
    )
    expected = [
        (1, time_at(0), time_at(12)),
        (1, time_at(13.5), time_at(14)),
        (2, time_at(0), time_at(0)),
    ]
    assert_same_rows(merge_spans(df, ["key"], "start", "end", HOUR), expected)


def test_rank_is_global_across_partitions(skew_sensitive, random):
    values = random.sample(range(10_000), 500)
    ranked_df = with_rank(
        create_local_df(skew_sensitive, zip(values), struct_of(value=LONG)), "value"
    )
    assert_same_rows(ranked_df.select("rank", "value"), enumerate(sorted(values)))


def test_preceding_max_carries_across_blocks(spark, random):
    rows = [
        (key, step, random.randrange(step + 5))
        for key in (1, 2)
        for step in random.sample(range(300), 80)
    ]
    df = create_local_df(spark, rows, struct_of(key=LONG, step=LONG, value=LONG))
    expected = [
        (
            key,
            step,
            value,
            max(
                (
                    other_value
                    for other_key, other_step, other_value in rows
                    if other_key == key and other_step < step
                ),
                default=None,
            ),
        )
        for key, step, value in rows
    ]
    assert_same_rows(
        with_preceding_max(df, ["key"], ["step"], floor(col("step") / 10), "value"),
        expected,
    )


@pytest.mark.parametrize("weight", [0.01, 0.2, 1.0])
def test_exponential_moving_average_matches_recurrence_over_long_series(
    spark, random, weight
):
    values = [random.uniform(-5, 5) for _ in range(4000)]
    expected_means = accumulate(
        values, lambda mean, value: (1 - weight) * mean + weight * value, initial=0.0
    )
    df = create_local_df(
        spark, enumerate(values), struct_of(step=LONG, value=DOUBLE)
    ).withColumn("key", lit(1))
    result_df = with_exponential_moving_average(df, ["key"], "step", "value", weight)
    assert_same_rows(
        result_df.select("step", "decayed_mean"),
        zip(range(len(values)), expected_means),
    )


def test_connected_components_of_long_chains_and_random_graphs(spark, random):
    chain = random.sample(range(40), 40)
    edges = [(1, *endpoints) for endpoints in zip(chain, chain[1:])] + [
        (2, *random.sample(range(60), 2)) for _ in range(35)
    ]
    roots = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for graph, node, peer in edges * len(edges):
        roots[graph, node] = roots[graph, peer] = min(
            roots[graph, node], roots[graph, peer]
        )
    edges_df = create_local_df(
        spark, edges, struct_of(graph=LONG, node=LONG, peer=LONG)
    )
    assert_same_rows(
        connected_components(edges_df, ["graph"]),
        [(*key, root) for key, root in roots.items()],
    )


def test_isotonic_regression_matches_min_max_formula_across_partitions(
    skew_sensitive, random
):
    trends = {1: lambda x: x / 60, 2: lambda x: 1 - x / 60, 3: lambda x: 0.3}
    expected = []
    for group, hit_probability in trends.items():
        cases = [random.randint(1, 6) for _ in range(60)]
        hits = [
            sum(random.random() < hit_probability(x) for _ in range(count))
            for x, count in enumerate(cases)
        ]
        for x in range(60):
            min_rates = (
                min(sum(hits[a:b]) / sum(cases[a:b]) for b in range(x + 1, 61))
                for a in range(x + 1)
            )
            expected.append((group, float(x), cases[x], hits[x], max(min_rates)))
    points_df = create_local_df(
        skew_sensitive,
        [row[:4] for row in expected],
        struct_of(g=LONG, x=DOUBLE, cases=LONG, hits=LONG),
    )
    assert_same_rows(
        fit_isotonic_regression(points_df, "g", "x", "cases", "hits"), expected
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.0, 0.0)],
        [(0.0, 0.0)] * 5 + [(1.0, 1.0)],
        [(0.0, 0.0)] * 20 + [(0.0, 1.0), (0.0, -1.0)],
        [
            (float(x), float(y))
            for x, y in np.random.default_rng(3).normal(size=(50, 2)) * (0.2, 3)
        ],
    ],
)
def test_k_means_converges_with_no_empty_clusters(spark, points):
    df = create_local_df(
        spark,
        [(key, *point) for key, point in enumerate(points)],
        struct_of(key=LONG, x=DOUBLE, y=DOUBLE),
    )
    result_pdf = k_means(df, "key", ["x", "y"], 3).toPandas()
    assert sorted(set(result_pdf.cluster_id)) == list(range(min(3, len(set(points)))))
    centroids = result_pdf.groupby("cluster_id")[["x", "y"]].mean().to_numpy()
    distances = np.linalg.norm(
        result_pdf[["x", "y"]].to_numpy()[:, None] - centroids, axis=2
    )
    assert (
        distances[np.arange(len(points)), result_pdf.cluster_id]
        <= distances.min(axis=1) + 0.01
    ).all()


def test_hourly_means_use_circular_mean_for_direction_and_mode_for_text(spark):
    readings = {
        0: [(350.0, " Rain"), (10.0, "rain"), (None, "Clear")],
        1: [(0.0, "b"), (180.0, "")],
        2: [(None, None)],
    }
    rows = [
        make_report(hour, wind_dir_deg=angle, main_desc=text)
        for hour in readings
        for angle, text in readings[hour]
    ]
    means_df = compute_hourly_means(
        make_input_df(spark, "observations", rows + rows[2:3] * 5)
    )
    expected = [(3, 0.0, "rain"), (2, None, ""), (1, None, None)]
    assert_same_rows(means_df.select("reports", "wind_dir_deg", "main_desc"), expected)
