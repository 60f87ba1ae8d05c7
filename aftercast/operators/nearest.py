"""Exact nearest-neighbour search within a radius, without joining each point to every nearby site.

Sites are indexed in a hierarchical grid of cubes in Earth-centred coordinates. Each point starts with the
few top-level cubes within its radius and descends level by level, pruning cubes that cannot contain the
nearest site. Even where sites are dense, only a few exact distances are computed per point.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    shiftright,
    struct,
)

from aftercast.functions.columns import alias_columns
from aftercast.functions.geometry import earth_centred_km, great_circle_km
from aftercast.sources.scratch import materialise

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_POINT_COLUMNS = ("lon", "lat")

# Each level splits a cube into 8 per axis, so the width of a leaf cube is 1/256 of the radius.
_LEVELS = 3
_BITS_PER_LEVEL = 3
_TOLERANCE_KM = 1e-6


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, earth_centred_km(col("lon"), col("lat")))))


def _enclosing_cube(level: int, prefix: str = "cube") -> list[Column]:
    """Return the index columns of the cube ``level`` levels above a site's leaf cube."""
    return [
        shiftright(f"cube_{axis}", level * _BITS_PER_LEVEL).alias(f"{prefix}_{axis}")
        for axis in _AXES
    ]


def _refine_candidates(
    candidates: DataFrame, sites: DataFrame, level: int, radius_km: float
) -> DataFrame:
    """Replace each point's candidate cubes with the child cubes that could contain its nearest site."""
    child_bounds = sites.groupBy(
        *_enclosing_cube(level + 1), *_enclosing_cube(level, "part")
    ).agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    axis_gaps = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = reduce(hypot, [greatest(*gaps, lit(0.0)) for gaps in axis_gaps])
    max_distance = reduce(hypot, [least(*gaps) for gaps in axis_gaps])
    search_radius = least(
        F.min(max_distance).over(Window.partitionBy(*_POINT_COLUMNS)), lit(radius_km)
    )
    return (
        candidates.join(child_bounds, _CUBE_COLUMNS)
        .withColumn("possible", min_distance <= search_radius + _TOLERANCE_KM)
        .filter("possible")
        .select(
            *_POINT_COLUMNS,
            *_AXES,
            *[col(f"part_{axis}").alias(f"cube_{axis}") for axis in _AXES],
        )
    )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, site_id_col: str, radius_km: float
) -> DataFrame:
    """Find the nearest site for each distinct point that has one within ``radius_km``.

    Returns ``lon``, ``lat``, the site ID and the great-circle ``distance_km``. Ties go to the smallest ID.
    """
    top_width = 2.0 * radius_km
    leaf_width = top_width / 2 ** (_LEVELS * _BITS_PER_LEVEL)
    sites = _with_cartesian_coordinates(
        sites.dropna(subset=_POINT_COLUMNS)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min(site_id_col).alias(site_id_col))
    )
    sites = materialise(
        sites.withColumns(
            {f"cube_{axis}": floor(col(axis) / leaf_width) for axis in _AXES}
        )
    )

    candidates = _with_cartesian_coordinates(
        points.select(*_POINT_COLUMNS).dropna().distinct()
    )
    for axis in _AXES:
        index_bounds = [
            floor((col(axis) + offset) / top_width)
            for offset in (-radius_km, radius_km)
        ]
        candidates = candidates.withColumn(
            f"cube_{axis}", explode(sequence(*index_bounds))
        )
    for level in reversed(range(_LEVELS)):
        candidates = _refine_candidates(candidates, sites, level, radius_km)

    distance = great_circle_km(col("lon"), col("lat"), col("site_lon"), col("site_lat"))
    return (
        candidates.join(
            sites.select(
                *_CUBE_COLUMNS,
                site_id_col,
                *alias_columns(site_lon="lon", site_lat="lat"),
            ),
            _CUBE_COLUMNS,
        )
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min(struct("distance_km", site_id_col)).alias("nearest"))
        .select(*_POINT_COLUMNS, f"nearest.{site_id_col}", "nearest.distance_km")
    )
