"""Blend the services' temperature forecasts to improve on the ensemble mean.

For a case with ensemble mean m, the blend is m + sum(weight * (temp_c - m) + offset) over its members,
with one weight and offset per service. Spark aggregates the normal equations of the ridge regression in
a single pass over the cases; their size depends only on the number of services.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, inline, lit, size

from aftercast.functions.columns import alias_columns
from aftercast.operators.linear import collect_terms, solve_linear_system
from aftercast.operators.pairwise import compute_pairwise_totals
from aftercast.plans.models.training import (
    DEFAULT_CUTOFF,
    select_holdout_data,
    select_training_data,
)
from aftercast.plans.scores.comparison import build_ensembles, build_verified_ensembles
from aftercast.plans.verification.pairs import INTERVAL_KEY, read_history
from aftercast.schemas import LONG, double_fields, struct_of
from aftercast.session import create_local_df
from aftercast.sources.scratch import resolve_table_path
from aftercast.sources.tables import Table, load_model_table

BLEND_SCHEMA = struct_of(
    service_id=LONG,
    cases=LONG,
    **double_fields("weight", "offset_c", "blend_rmse", "mean_rmse"),
)


def _compute_normal_equation_terms(cases: DataFrame) -> DataFrame:
    """Compute the sums of products for each pair of services that share a case, including self-pairs."""
    case_columns = alias_columns(
        residual=col("obs_temp_c") - col("consensus"), share=1 / size("members")
    )
    return compute_pairwise_totals(
        cases.select("members", "consensus", *case_columns),
        departure=lambda member, _, case: member.temp_c - case.consensus,
        departure_product=lambda member, other, case: (member.temp_c - case.consensus)
        * (other.temp_c - case.consensus),
        residual=lambda member, _, case: case.residual,
        departure_residual=lambda member, _, case: (member.temp_c - case.consensus)
        * case.residual,
        # Weight each member by 1 / ensemble size so that summing over services counts each case once.
        case_share=lambda member, _, case: case.share,
        squared_residual_share=lambda member, _, case: case.share * case.residual**2,
    )


def fit_blend(cases: DataFrame, path: str, penalty: float = 1.0) -> DataFrame:
    """Fit a weight and an offset per service on verified ensembles, then save and return them."""
    terms = collect_terms(_compute_normal_equation_terms(cases))
    diagonal_terms = sorted(term for term in terms if term.service == term.partner)
    matrix, rhs = {}, {}
    for term in terms:
        ridge = penalty * (term.service == term.partner)
        weight_key = ("weight", term.service)
        offset_key = ("offset", term.service)
        matrix[weight_key, ("weight", term.partner)] = term.departure_product + ridge
        matrix[offset_key, ("offset", term.partner)] = term.cases + ridge
        matrix[weight_key, ("offset", term.partner)] = matrix[
            ("offset", term.partner), weight_key
        ] = term.departure
    for term in diagonal_terms:
        rhs["weight", term.service], rhs["offset", term.service] = (
            term.departure_residual,
            term.residual,
        )
    coefficients = solve_linear_system(matrix, rhs)

    num_cases = sum(term.case_share for term in diagonal_terms)
    baseline_sse = sum(term.squared_residual_share for term in diagonal_terms)
    blend_sse = max(
        baseline_sse
        - sum(
            value * (rhs[key] + penalty * value) for key, value in coefficients.items()
        ),
        0.0,
    )
    rows = [
        (
            term.service,
            term.cases,
            coefficients["weight", term.service],
            coefficients["offset", term.service],
        )
        + (math.sqrt(blend_sse / num_cases), math.sqrt(baseline_sse / num_cases))
        for term in diagonal_terms
    ]
    table = Table(cases.sparkSession, path, BLEND_SCHEMA)
    table.replace(create_local_df(cases.sparkSession, rows, BLEND_SCHEMA))
    return table.read()


def apply_blend(forecasts: DataFrame, path: str) -> DataFrame:
    """Return the ensemble mean and blended temperature for each case with at least two services.

    A service missing from the model contributes only to the mean.
    """
    weights = load_model_table(forecasts.sparkSession, path, BLEND_SCHEMA)
    ensemble_mean = first("consensus")
    adjustment = col("weight") * (col("temp_c") - col("consensus")) + col("offset_c")
    return (
        build_ensembles(forecasts)
        .select(*INTERVAL_KEY, "place_id", "consensus", inline("members"))
        .join(weights, "service_id", "left")
        .groupBy(*INTERVAL_KEY, "place_id")
        .agg(
            *alias_columns(
                mean_temp_c=ensemble_mean,
                blend_temp_c=ensemble_mean + coalesce(F.sum(adjustment), lit(0.0)),
            )
        )
    )


def service_blend_weights(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Fit and return each service's blend weight and offset, with the RMSE of the blend and of the ensemble mean."""
    return fit_blend(
        build_verified_ensembles(*read_history(spark, data_dir)),
        resolve_table_path(spark, warehouse, "models/blend"),
    )


def blended_temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Blend the forecasts issued since ``cutoff`` per place and interval, using weights fitted on earlier cases.

    If ``train`` is false, the weights saved in the warehouse are applied without refitting.
    """
    history = read_history(spark, data_dir)
    path = resolve_table_path(spark, warehouse, "models/blend")
    if train:
        fit_blend(
            build_verified_ensembles(*select_training_data(*history, cutoff)), path
        )
    holdout_forecasts, _ = select_holdout_data(*history, cutoff)
    return apply_blend(holdout_forecasts, path)
