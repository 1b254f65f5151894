import json
import math
from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import numpy as np
import pytest

from hoodreach.functions import shapes
from hoodreach.operators.borders import simplify_shapes
from hoodreach.operators.edges import extract_boundary_edges
from hoodreach.operators.gridding import compute_cell_shares
from hoodreach.operators.validity import repair_shapes
from hoodreach.plans import maps
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS
from tests.support import geometry
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import ring, square


def signed_area(points):
    return (
        sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise([*points, *points[:1]])) / 2
    )


def clip_ring(points, cell_size):
    """Clip a ring to the square from (0, 0) to (cell_size, cell_size) using the Sutherland-Hodgman algorithm."""
    for axis, (boundary, sign) in product((0, 1), ((0, 1), (cell_size, -1))):
        input_points, points = points, []
        for a, b in pairwise([*input_points, *input_points[:1]]):
            signed_dist_a = sign * (a[axis] - boundary)
            signed_dist_b = sign * (b[axis] - boundary)
            points += [a] if signed_dist_a >= 0 else []
            points += (
                [a + (b - a) * signed_dist_a / (signed_dist_a - signed_dist_b)]
                if signed_dist_a * signed_dist_b < 0
                else []
            )
    return points


def areas_by_cell(shape, cell_size):
    areas = defaultdict(float)
    for polygon in shape:
        for ring_index, points in enumerate(map(np.array, polygon)):
            for cell in product(
                *(
                    range(int(min(indices)), int(max(indices)) + 1)
                    for indices in points.T // cell_size
                )
            ):
                area = abs(
                    signed_area(
                        clip_ring(
                            list(points - np.multiply(cell, cell_size)), cell_size
                        )
                    )
                )
                areas[cell] += -area if ring_index else area
    return {cell: area for cell, area in areas.items() if area > 1e-7}


def test_cell_shares_handle_grid_aligned_edges_holes_and_disjoint_parts(spark):
    rows = [
        ("on walls", [[square(-10, -10, 20)[::-1]]]),
        ("frame", [[square(0, 0, 50), square(10, 10, 30)], [square(9000, 5, 2)]]),
        ("slanted", [[ring(-33, 1, 71, -18, 20, 4, 48, 66)]]),
        ("flat", [[ring(0, 0, 25, 25, 50, 50)]]),
    ]
    shapes_df = spark.createDataFrame(rows, f"name string, shape {shapes.SHAPE_TYPE}")
    expected = []
    for name, shape in rows:
        areas = areas_by_cell(shape, 10)
        expected += [
            (name, *cell, float(area), float(area / sum(areas.values())))
            for cell, area in areas.items()
        ]
    assert ("on walls", -1, 0, 100.0, 0.25) in expected
    assert_same_rows(
        compute_cell_shares(
            extract_boundary_edges(shapes_df, ["name"], None), ["name"], 10
        ),
        expected,
    )


def test_access_grid(spark, world, monkeypatch):
    repaired_df = repair_shapes(
        Inputs(spark, world.folder)["census_blocks"], "dbuid", DEFAULTS.plane
    ).checkpoint()
    monkeypatch.setattr(maps, "repair_shapes", lambda *_: repaired_df)
    min_distances = world.least(world.router_results)
    served_blocks = world.served(world.router_results)
    cell_totals = defaultdict(float)
    for dbuid, shape in collect_rows(repaired_df):
        areas = (
            areas_by_cell(geometry.project_shape(shape), 500)
            if world.pop.get(dbuid, 0) > 0
            else {}
        )
        per_capita = np.array(
            [
                1,
                dbuid in served_blocks,
                dbuid in min_distances,
                min(min_distances.get(dbuid, {}).values(), default=0),
            ]
        )
        for cell, area in areas.items():
            cell_totals[cell] += (
                per_capita * world.pop[dbuid] * area / sum(areas.values())
            )
    cell_rows = [(*cell, *totals.tolist()) for cell, totals in cell_totals.items()]
    expected = [
        (*row, routed_pop, distance_sum / routed_pop if routed_pop else None)
        for *row, routed_pop, distance_sum in cell_rows
    ]
    assert_same_rows(maps.access_grid(spark, world.folder), expected, tolerance=0.01)


def distance_to_segment(point, start, end):
    point, start, end = (complex(*xy) for xy in geometry.project([point, start, end]))
    return abs(
        point
        - start
        - min(max(((point - start) / (end - start or 1)).real, 0), 1) * (end - start)
    )


def count_crossings(segments):
    endpoints = np.array([[complex(*a), complex(*b)] for a, b in segments]).reshape(
        -1, 2
    )
    orientations = np.sign(
        (
            (endpoints[:, 1] - endpoints[:, 0]).conj()[:, None, None]
            * (endpoints - endpoints[:, :1, None])
        ).imag
    )
    straddles = (orientations.prod(axis=2) < 0) & (
        endpoints[:, None, :, None] != endpoints[None, :, None, :]
    ).all(axis=(2, 3))
    return (straddles & straddles.T).sum()


def assert_simplified(original, simplified, tolerance_m):
    """Assert the simplification invariants and return the fraction of retained vertices removable by distance alone."""
    ring_pairs = [
        pair
        for key, shape in original.items()
        for polygons in zip(shape, simplified[key], strict=True)
        for pair in zip(*polygons, strict=True)
    ]
    retained = {vertex for _, after in ring_pairs for vertex in after}
    removable = {}
    neighbours = defaultdict(set)
    for before, after in ring_pairs:
        start = before.index(after[0])
        before = before[start:-1] + before[: start + 1]
        assert (
            after == tuple(vertex for vertex in before if vertex in retained)
            and len(set(after)) >= 3
        )
        assert signed_area(after) * signed_area(before) > 0
        doubled_ring = before + before[1:]
        retained_indices = [
            i for i, vertex in enumerate(doubled_ring) if vertex in retained
        ]
        for a, b, c in zip(
            retained_indices[: len(after) - 1],
            retained_indices[1:],
            retained_indices[2:],
        ):
            assert all(
                distance_to_segment(vertex, doubled_ring[a], doubled_ring[b])
                <= tolerance_m + 1e-3
                for vertex in doubled_ring[a + 1 : b]
            )
            removable[doubled_ring[b]] = all(
                distance_to_segment(vertex, doubled_ring[a], doubled_ring[c])
                <= tolerance_m
                for vertex in doubled_ring[a + 1 : c]
            )
            neighbours[doubled_ring[b]] |= {doubled_ring[b - 1], doubled_ring[b + 1]}
    before, after = (
        {tuple(sorted(edge)) for pair in ring_pairs for edge in pairwise(pair[i])}
        for i in (0, 1)
    )
    assert count_crossings(after) <= count_crossings(before)
    return sum(
        removable[vertex] and len(neighbours[vertex]) == 2 for vertex in retained
    ) / max(len(retained), 1)


def test_simplification_avoids_islands_and_degenerate_rings(spark):
    wavy_border = [(1000 + 5 * math.sin(y), float(y)) for y in range(0, 1001, 10)]
    pond = [
        (500 + 4 * math.cos(step / 2), 500 + 4 * math.sin(step / 2))
        for step in range(12)
    ]
    projected_shapes = {
        "west": [
            [
                [
                    (0, 0),
                    (400, 0),
                    (500, 15),
                    (600, 0),
                    *wavy_border,
                    (500, 1001),
                    (0, 1000),
                ],
                pond,
            ]
        ],
        "east": [[[*wavy_border[::-1], (2000, 0), (2000, 500), (2000, 1000)]]],
        "pond": [[pond]],
        "islet in the bay": [[square(498, 4, 4)]],
        "lens": [[[(0, 1000), (500, 1001), wavy_border[-1], (700, 1006), (300, 1007)]]],
        "spike": [
            [ring(3000, 0, 3100, 1, 3200, 0, 3100, 1, 3000, 0, 2900, 50, 2900, -50)]
        ],
    }
    rows = [
        (name, [[[geometry.unproject(x, 5e6 + y) for x, y in r] for r in s[0]]])
        for name, s in projected_shapes.items()
    ]
    shapes_df = spark.createDataFrame(
        [*rows, ("nothing", [[[]]])], f"name string, shape {shapes.SHAPE_TYPE}"
    )
    simplified = dict(
        collect_rows(simplify_shapes(shapes_df, "name", 20, DEFAULTS.plane))
    )
    assert_simplified(
        dict(
            collect_rows(shapes_df.selectExpr("name", shapes.normalize_shape("shape")))
        ),
        simplified | {"nothing": ()},
        20,
    )
    vertex_counts = {name: len(shape[0][0]) - 1 for name, shape in simplified.items()}
    assert vertex_counts == {
        "west": 5,
        "east": 4,
        "pond": 3,
        "islet in the bay": 3,
        "lens": 3,
        "spike": 7,
    }


def test_publish_report_map(spark, world, tmp_path):
    rows = collect_rows(
        maps.publish_report_map(spark, world.folder, tmp_path, date(2024, 9, 30))
    )
    part_files = (tmp_path / "access_map_2024-09-30").glob("part-*")
    lines = [
        line.decode() for path in part_files for line in path.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(geojson for *_, geojson in rows)
    report = world.report(world.register_variables)
    simplified = {}
    for hood_id, hood_name, geojson in rows:
        feature = json.loads(geojson)
        values = {
            variable: value for variable, area, value in report if area == hood_id
        }
        assert feature["properties"] == pytest.approx(
            {"hood_id": hood_id, "hood_name": hood_name, **values}
        )
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "MultiPolygon",
        )
        simplified[hood_id] = tuple(collect_rows(feature["geometry"]["coordinates"]))
    original = dict(
        collect_rows(
            Inputs(spark, world.folder).city_hoods.selectExpr(
                "hood_id", shapes.normalize_shape("shape")
            )
        )
    )
    assert (
        len(rows) == len(original)
        and assert_simplified(original, simplified, 20) < 0.02
    )
