"""Estimate forecast difficulty per zone and cluster zones by their error profiles."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    stddev_pop,
    struct,
    when,
)

from aftercast.functions.columns import alias_columns, sum_columns
from aftercast.operators.clustering import k_means
from aftercast.operators.linear import collect_terms, solve_linear_system
from aftercast.operators.pairwise import compute_pairwise_totals
from aftercast.plans.scores.totals import aggregate_error_totals, mae
from aftercast.plans.verification.pairs import read_errors
from aftercast.schemas import DOUBLE, LONG, struct_of
from aftercast.session import create_local_df
from aftercast.sources.scratch import materialise


def _build_reduced_normal_equations(service_zone_totals: DataFrame) -> DataFrame:
    """Build the normal equation terms with zone effects eliminated, for each pair of services that share a zone."""
    members = collect_list(struct("service_id", "errors", "abs_error_sum")).alias(
        "members"
    )
    zone_totals = service_zone_totals.groupBy("zone_id").agg(
        *sum_columns("errors", "abs_error_sum"), members
    )
    return compute_pairwise_totals(
        zone_totals.drop("zone_id"),
        overlap=lambda member, other, zone: member.errors / zone.errors * other.errors,
        errors=lambda member, _, zone: member.errors,
        total=lambda member, _, zone: member.abs_error_sum,
        expected=lambda member, _, zone: member.errors
        / zone.errors
        * zone.abs_error_sum,
    )


def _find_connected_components(terms: list[Row]) -> set[frozenset[int]]:
    component_by_service = {term.service: frozenset([term.service]) for term in terms}
    for term in terms:
        if term.partner not in component_by_service[term.service]:
            merged = (
                component_by_service[term.service] | component_by_service[term.partner]
            )
            component_by_service.update(dict.fromkeys(merged, merged))
    return set(component_by_service.values())


def _solve_service_effects(terms: list[Row]) -> dict[int, float]:
    """Solve for the service effects, which the equations identify only up to a constant per connected component.

    Constraining zone effects to sum to zero makes a component's mean service effect equal its mean error.
    Adding that constraint to each of the component's rows makes the solution unique.
    """
    diagonal_terms = {
        term.service: term for term in terms if term.service == term.partner
    }
    matrix = defaultdict(
        float, {(term.service, term.partner): -term.overlap for term in terms}
    )
    rhs = {}
    for component in _find_connected_components(terms):
        error_count = sum(diagonal_terms[member].errors for member in component)
        abs_error_sum = sum(diagonal_terms[member].total for member in component)
        for service in component:
            share = diagonal_terms[service].errors / error_count
            matrix[service, service] += diagonal_terms[service].errors
            rhs[service] = (
                diagonal_terms[service].total
                - diagonal_terms[service].expected
                + share * abs_error_sum
            )
            for member in component:
                matrix[service, member] += share * diagonal_terms[member].errors
    return solve_linear_system(matrix, rhs)


def fit_service_and_zone_effects(errors: DataFrame) -> DataFrame:
    """Decompose absolute errors into additive service and zone effects by exact least squares."""
    service_zone_totals = materialise(
        aggregate_error_totals(errors, "service_id", "zone_id")
    )
    terms = collect_terms(_build_reduced_normal_equations(service_zone_totals))
    diagonal_terms = [term for term in terms if term.service == term.partner]
    overall_mae = sum(term.total for term in diagonal_terms) / max(
        sum(term.errors for term in diagonal_terms), 1
    )
    service_effects = create_local_df(
        errors.sparkSession,
        _solve_service_effects(terms).items(),
        struct_of(service_id=LONG, effect=DOUBLE),
    )

    is_service = isnull("zone_id")
    mean_effect = F.sum(col("errors") * col("effect")) / F.sum("errors")
    adjusted_mae = when(is_service, col("effect")).otherwise(
        col("raw_mae") - col("effect") + overall_mae
    )
    entity_columns = alias_columns(
        kind=when(is_service, "service").otherwise("zone"),
        entity_id=coalesce("zone_id", "service_id"),
    )
    return (
        service_zone_totals.join(service_effects, "service_id")
        .groupingSets([["service_id"], ["zone_id"]], "service_id", "zone_id")
        .agg(*sum_columns("errors", "abs_error_sum"), mean_effect.alias("effect"))
        .withColumn("raw_mae", mae())
        .select(
            *entity_columns, "errors", "raw_mae", adjusted_mae.alias("adjusted_mae")
        )
    )


def cluster_zones(errors: DataFrame, clusters: int = 3) -> DataFrame:
    """Cluster zones with k-means on the mean and standard deviation of their errors."""
    profiles = errors.groupBy("zone_id").agg(
        *alias_columns(
            errors=count("*"), bias=avg("error"), error_sd=stddev_pop("error")
        )
    )
    return k_means(profiles, "zone_id", ["bias", "error_sd"], clusters)


def service_zone_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's temperature MAE adjusted for zone effects, and each zone's adjusted for service effects."""
    return fit_service_and_zone_effects(read_errors(spark, data_dir))


def zone_error_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 3
) -> DataFrame:
    """Cluster zones by their temperature forecast error profiles."""
    return cluster_zones(read_errors(spark, data_dir), clusters)
