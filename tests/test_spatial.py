"""Test point-in-polygon, polygon overlap and nearest-neighbour search against brute-force results."""

import json
import math
from random import Random

import pyarrow.parquet as pq
import pytest

from aftercast.operators.nearest import find_nearest_sites
from aftercast.schemas import DOUBLE, LONG, struct_of
from aftercast.session import create_local_df
from tests.building import to_json_text, make_input_df
from tests.comparing import assert_same_rows

POINTS_SCHEMA = struct_of(lon=DOUBLE, lat=DOUBLE)


def make_zones_df(spark, geometries):
    return make_input_df(
        spark,
        "zones",
        [
            {"zone_id": zone_id, "geography_json": to_json_text(geometry)}
            for zone_id, geometry in geometries.items()
        ],
    )


def get_ring_edges(ring):
    return zip(ring, [*ring[1:], *ring[:1]])


def shoelace_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in get_ring_edges(ring)) / 2


def compute_clipped_area(ring, cell):
    """Return the area of a ring inside a convex cell, using Sutherland-Hodgman clipping against each cell edge."""
    for a, b in get_ring_edges(cell if shoelace_area(cell) > 0 else cell[::-1]):
        clipped_ring = []
        for p, q in get_ring_edges(ring):
            p_side, q_side = (
                (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])
                for x, y in (p, q)
            )
            clipped_ring += [p] * (p_side >= 0)
            if p_side * q_side < 0:
                clipped_ring.append(
                    tuple(
                        start + (end - start) * p_side / (p_side - q_side)
                        for start, end in zip(p, q)
                    )
                )
        ring = clipped_ring
    return abs(shoelace_area(ring))


def compute_clipped_shares(cell_geojson, geometries):
    (x0, y0), *_ = corners = json.loads(cell_geojson)["coordinates"][0]
    cell = [(x - x0, y - y0) for x, y in corners]
    shares = []
    for zone_id, geometry in geometries.items():
        area = 0.0
        for rings in (
            geometry["coordinates"]
            if geometry["type"] == "MultiPolygon"
            else [geometry["coordinates"]]
        ):
            exterior_area, *hole_areas = (
                compute_clipped_area([(x - x0, y - y0) for x, y in ring], cell)
                for ring in rings
            )
            area += exterior_area - sum(hole_areas)
        shares.append((cell_geojson, zone_id, area / abs(shoelace_area(cell))))
    return [share for share in shares if share[2] > 1e-9] or [
        (cell_geojson, None, None)
    ]


def haversine_km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    term = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(term))


@pytest.mark.parametrize("radius_km", [50.0, 2.0])
def test_nearest_site_in_dense_cluster_across_antimeridian_and_at_pole(
    spark, radius_km
):
    random = Random(11)

    def generate_points(points_per_area):
        areas = [
            (10, 0.01, 50, 0.01),
            (10, 3, 50, 3),
            (180, 0.5, 0, 0.5),
            (0, 180, 89.7, 0.3),
        ]
        return [
            (
                (lon + random.uniform(-width, width) + 180) % 360 - 180,
                lat + random.uniform(-height, height),
            )
            for lon, width, lat, height in areas * points_per_area
        ]

    points = generate_points(30)
    site_locations = generate_points(60)
    sites = [
        (*location, site_id)
        for site_id, location in enumerate(site_locations + site_locations[:50])
    ]
    expected_nearest = [
        (point, *min((haversine_km(point, site[:2]), site[2]) for site in sites))
        for point in points
    ]
    sites_df = create_local_df(
        spark, sites, struct_of(lon=DOUBLE, lat=DOUBLE, site_id=LONG)
    )
    result_df = find_nearest_sites(
        create_local_df(spark, points, POINTS_SCHEMA), sites_df, "site_id", radius_km
    )
    assert_same_rows(
        result_df,
        [
            (*point, site_id, km)
            for point, km, site_id in expected_nearest
            if km <= radius_km
        ],
    )
