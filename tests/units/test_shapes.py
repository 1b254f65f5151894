import math
import random

import pytest
from pyspark.sql import functions as F

from hoodreach.functions.projection import MTM_ZONE_9, TransverseMercator
from hoodreach.functions.shapes import SHAPE_TYPE, simple_ring_check
from hoodreach.operators import coordinates
from hoodreach.operators.containment import build_tile_cover, join_points_to_regions
from hoodreach.operators.edges import (
    extract_boundary_edges,
    cancel_shared_edges,
    measure_shapes,
)
from hoodreach.operators.rings import rings_to_shapes, dissolve
from hoodreach.operators.study_area import compute_buffered_area
from hoodreach.operators.validity import clean_shapes, repair_self_intersections
from tests.support import geometry
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import ring, square

# Vertices and edges lie on the tile boundaries of an 8 m grid to exercise ray casting edge cases.
REGIONS = {
    "frame": [[square(-32, -32, 64), square(-16, -16, 32)], [square(-8, -8, 8)]],
    "diamond": [[ring(0, -24, 24, 0, 24, 0, 0, 24, -24, 0, 0, -24)]],
    "comb": [
        [
            ring(
                -30,
                -30,
                -30,
                30,
                -20,
                30,
                -16,
                -8,
                -8,
                27,
                0,
                0,
                8,
                24,
                37,
                3,
                16,
                0,
                38,
                -5,
                30,
                -30,
            )
        ]
    ],
    "overlapping": [[square(0, 0, 20)], [square(10, 10, 20)[::-1]]],
}


def frame(spark, shapes):
    return spark.createDataFrame(
        list(shapes.items()), f"id string, shape {SHAPE_TYPE}"
    ).checkpoint()


def random_rings(n):
    """Generate random rings on a small grid, where crossings, overlaps, spikes and high-degree vertices are common."""
    rng = random.Random(11)

    def random_ring():
        return ring(*(rng.randrange(5) for _ in range(2 * rng.randint(3, 8))))

    return {
        f"scribble {i}": [[random_ring() for _ in range(rng.choice([1, 1, 2]))]]
        for i in range(n)
    }


@pytest.mark.parametrize("radius_m", [0, 4, 11])
def test_spatial_join_matches_regions_within_radius(spark, radius_m):
    points = [
        (float(x), float(y)) for x in range(-44, 45, 2) for y in range(-44, 45, 2)
    ]
    edges_df = extract_boundary_edges(
        frame(spark, REGIONS | {"none": None, "empty": []}), ["id"], None
    )
    cover = build_tile_cover(edges_df, ["id"], radius_m, tile_m=8)
    joined_df = join_points_to_regions(
        spark.createDataFrame(points, "x double, y double"), cover
    )
    dists = {
        name: geometry.distances(points, shape).tolist()
        for name, shape in REGIONS.items()
    }
    expected = [
        (*p, name, dist)
        for name in dists
        for p, dist in zip(points, dists[name])
        if dist <= radius_m + 1e-9
    ]
    assert_same_rows(joined_df, expected)


def test_centroid_ignores_orientation_start_vertex_and_duplicate_vertices(spark):
    shell, hole = square(0, 0, 4), square(1, 1)
    shapes = {
        "plain": [[shell, hole]],
        "turned": [[shell[::-1], hole[2:] + hole[:3]]],
        "stuttering": [
            [[vertex for vertex in shell for _ in "ab"], hole, ring(3, 3, 2, 3)]
        ],
        "all hole": [[shell, shell[::-1]]],
    }
    expected = [(name, 30.5 / 15, 30.5 / 15) for name in list(shapes)[:3]] + [
        ("all hole", None, None)
    ]
    assert_same_rows(
        measure_shapes(frame(spark, shapes), None).select("id", "x", "y"), expected
    )


def test_clean_shapes_flags_self_intersections_and_is_idempotent(spark):
    shapes = random_rings(300) | {
        "star": [[ring(0, 10, 6, -8, -9, 3, 9, 3, -6, -8)]],
        "none": None,
    }
    cleaned = {name: geometry.clean_shape(shape) for name, shape in shapes.items()}
    expected = [
        (name, shape, geometry.self_intersects(shape))
        for name, shape in cleaned.items()
    ]
    assert_same_rows(clean_shapes(frame(spark, shapes), "id"), expected)
    assert_same_rows(clean_shapes(frame(spark, cleaned), "id"), expected)


def test_simple_ring_check_accepts_only_valid_shapes(spark):
    shapes_df = frame(spark, random_rings(2000) | {"twice": [[square(0, 0) * 2]]})
    accepted = collect_rows(shapes_df.filter(f"{simple_ring_check('shape')} != 0"))
    assert len(accepted) > 20
    for _, shape in accepted:
        geometry.assert_valid(geometry.clean_shape(shape))


def test_repaired_shapes_are_valid_and_match_even_odd_fill(spark):
    shapes = random_rings(300) | {
        "bow-tie": [[ring(0, 0, 2, 2, 2, 0, 0, 2)]],
        "nested": [[square(i, i, 12 - 2 * i) for i in range(5)]],
        "hole touching its shell": [[square(0, 0, 4), ring(0, 2, 2, 1, 2, 3)]],
        "hole splitting its shell": [[square(0, 0, 4), ring(0, 2, 2, 1, 4, 2, 2, 3)]],
    }
    repaired = dict(
        collect_rows(
            rings_to_shapes(repair_self_intersections(frame(spark, shapes), "id"), "id")
        )
    )
    for shape in repaired.values():
        geometry.assert_valid(shape)
    actual = [
        (name, len(repaired.get(name, [])), geometry.area(repaired.get(name, [])))
        for name in shapes
    ]
    assert_same_rows(
        actual,
        [(name, *geometry.measure_even_odd(shape)) for name, shape in shapes.items()],
        tolerance=1e-4,
    )


@pytest.mark.parametrize("tile_m", [70.0, 350.0, 1e4])
def test_dissolve_handles_holes_islands_and_pinch_points(spark, tile_m):
    rng = random.Random(2)
    tiles = [
        (rng.choice("aab"), [[square(100 * x, 100 * y, 100)]])
        for x in range(14)
        for y in range(14)
    ]
    rings_df = dissolve(
        spark.createDataFrame(tiles, f"id string, shape {SHAPE_TYPE}"), "id", tile_m
    )
    dissolved = collect_rows(rings_to_shapes(rings_df, "id"))
    assert len(dissolved) == 2
    for name, shape in dissolved:
        geometry.assert_valid(shape)
        assert (len(shape), geometry.area(shape)) == geometry.measure_even_odd(
            [tile[0] for key, tile in tiles if key == name]
        )


def test_dissolve_never_passes_entire_outline_to_udf(spark, monkeypatch):
    original_arrow_udf = F.arrow_udf

    def size_checked_arrow_udf(func, schema):
        def wrapper(groups):
            assert max(groups.value_lengths().to_pylist()) <= 4
            return func(groups)

        return original_arrow_udf(wrapper, schema)

    monkeypatch.setattr(F, "arrow_udf", size_checked_arrow_udf)
    strip_df = spark.createDataFrame(
        [("a", [[square(x, 0)]]) for x in range(60)], f"id string, shape {SHAPE_TYPE}"
    )
    (outline,) = dissolve(strip_df, "id", 2.0).collect()
    assert outline.ring == [
        *((x, 0) for x in range(61)),
        *((x, 1) for x in range(60, -1, -1)),
        (0, 0),
    ]


def test_buffered_area_of_convex_shapes_matches_closed_form(spark):
    shapes = {
        "left": [[square(0, 3, 700)]],
        "right": [[square(700, 3, 700)]],
        "copy": [[square(0, 3, 700)]],
    }
    shapes["far"] = [[ring(9000, 0, 9400, 300, 9100, 700)]]
    outline_df = cancel_shared_edges(
        extract_boundary_edges(frame(spark, shapes), [], None), []
    )
    expected = (
        980_000 + 125_000 + 250 * (4200 + 1000 + 500 * 2**0.5) + 2 * math.pi * 250**2
    )
    assert compute_buffered_area(outline_df, 250).first().area_m2 == pytest.approx(
        expected, rel=5e-4
    )


def test_projection_round_trip(spark):
    points = [
        (lat / 2, lon / 2)
        for lat in range(-150, 170, 13)
        for lon in range(-165, -140, 3)
    ]
    projected_df = coordinates.project_points(
        spark.createDataFrame(points, "lat double, lon double"), MTM_ZONE_9
    )
    for lat, lon, x, y in projected_df.collect():
        assert math.dist((x, y), geometry.project([(lon, lat)])[0]) < 1e-6
        assert (x == 304800) == (lon == -76.5)
    unprojected_df = coordinates.unproject_points(
        projected_df.toDF("a", "b", "x", "y"), MTM_ZONE_9
    )
    assert unprojected_df.filter(
        "abs(lat - a) > 4e-11 OR abs(lon - b) > 4e-11"
    ).isEmpty()


def test_projection_supports_custom_zone(spark):
    utm_31n = TransverseMercator(
        srid=32631, central_meridian=3, scale=0.9996, false_easting=500_000
    )
    origin = coordinates.project_points(
        spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"), utm_31n
    ).first()
    assert (origin.x, origin.y) == pytest.approx((166_021.443, 0), abs=1e-3)


def test_select_lat_lon_unprojects_point_column_and_validates_input(spark):
    places_df = spark.createDataFrame(
        [(1, (304800.0, 0.0), 9.0)],
        "id int, point struct<x:double,y:double>, lat double",
    )
    projected_df = places_df.withMetadata("point", {"srid": 32189})
    assert_same_rows(
        coordinates.select_lat_lon(projected_df, "id", MTM_ZONE_9), [(1, 0.0, -76.5)]
    )
    with pytest.raises(ValueError, match="EPSG:3857"):
        coordinates.select_lat_lon(
            places_df.withMetadata("point", {"srid": 3857}), "id", MTM_ZONE_9
        )
    with pytest.raises(ValueError, match="both lat and lon"):
        coordinates.select_lat_lon(places_df.drop("point"), "id", MTM_ZONE_9)
    with pytest.raises(ValueError, match="id column site"):
        coordinates.select_lat_lon(places_df, "site", MTM_ZONE_9)
