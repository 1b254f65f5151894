from collections import Counter, defaultdict

import numpy as np
import pytest

from hoodreach.operators.containment import Cover
from hoodreach.operators.rings import rings_to_shapes
from hoodreach.operators.study_area import filter_within_area
from hoodreach.plans import blocks, boundaries, population
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS
from tests.support import geometry
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.world import CITY


def area_and_perimeter(world, hood_ids):
    shapes = [world.hood_shapes[hood_id] for hood_id in hood_ids]
    return float(sum(map(geometry.area, shapes))), geometry.total_length(
        geometry.outline(shapes)
    )


def in_study_area(world):
    return world.around(world.near_hoods(world.pins, 1000), world.areas["0"], 1000)


def test_prepare_hoods(spark, world, tmp_path):
    names = {hood.hood_id: hood.hood_name for hood in world.hoods} | {"0": CITY}
    expected = [
        (area, names[area], *area_and_perimeter(world, hood_ids))
        for area, hood_ids in world.areas.items()
    ]
    assert_same_rows(
        boundaries.prepare_hoods(spark, world.folder, tmp_path),
        expected,
        tolerance=1e-4,
    )
    ((city_shape,),) = collect_rows(
        spark.read.parquet(str(tmp_path / "city_hoods"))
        .filter("hood_id = '0'")
        .select("shape")
    )
    geometry.assert_valid(city_shape)
    assert set(geometry.outline([city_shape])) == set(
        geometry.outline(h.shape for h in world.hoods if h.city == CITY)
    )


def test_prepare_hoods_can_exclude_city_row(spark, rough):
    result_df = boundaries.prepare_hoods(spark, rough.folder, with_city=False)
    assert sorted(row.hood_id for row in result_df.collect()) == sorted(
        rough.areas["0"]
    )


def test_dissolve_cities(spark, world, tmp_path):
    expected, outlines = [], {}
    for city in {hood.city for hood in world.hoods} - {None}:
        hoods = [hood for hood in world.hoods if hood.city == city]
        outlines[city] = set(geometry.outline(hood.shape for hood in hoods))
        area, perimeter = area_and_perimeter(world, [hood.hood_id for hood in hoods])
        expected.append((city, len(hoods), len(outlines[city]), perimeter, area))
    assert_same_rows(
        boundaries.dissolve_cities(spark, world.folder, tmp_path),
        expected,
        tolerance=1e-4,
    )
    stored_shapes = collect_rows(
        rings_to_shapes(spark.read.parquet(str(tmp_path / "city_outlines")), "city")
    )
    assert {
        city: set(geometry.outline([shape])) for city, shape in stored_shapes
    } == outlines


def test_study_area(spark, world, tmp_path):
    (actual,) = boundaries.study_area(spark, world.folder, tmp_path).collect()
    stored_cover = Cover.read(spark, str(tmp_path / "study_area"), DEFAULTS.plane.srid)
    filtered_df = filter_within_area(
        Inputs(spark, world.folder)["facilities"], stored_cover, DEFAULTS.plane
    ).select("mh_id")
    assert_same_rows(filtered_df, [(mh_id,) for mh_id in in_study_area(world)])

    vertices = np.array(
        [
            a
            for hood in world.hoods
            if hood.city == CITY
            for a, _ in geometry.shape_edges(hood.shape)
        ]
    )
    if not len(vertices):
        assert tuple(actual) == (CITY, None, None, None, None, None)
        return
    for axis, name in enumerate(("lon", "lat")):
        offsets_m = geometry.project(
            vertices + 1e-4 * np.eye(2)[axis]
        ) - geometry.project(vertices)
        degrees_per_km = 0.1 / np.hypot(*offsets_m.T)
        assert actual[f"min_{name}"] == pytest.approx(
            (vertices[:, axis] - degrees_per_km).min(), abs=1e-5
        )
        assert actual[f"max_{name}"] == pytest.approx(
            (vertices[:, axis] + degrees_per_km).max(), abs=1e-5
        )

    min_xy = geometry.project(vertices).min(0) - 1100
    max_xy = geometry.project(vertices).max(0) + 1100
    step = (max_xy - min_xy) / 300
    grid_points = {cell: min_xy + step * cell for cell in np.ndindex(300, 300)}
    covered_cells = world.around(
        world.near_hoods(grid_points, 1000), world.areas["0"], 1000
    )
    assert actual.area_m2 == pytest.approx(len(covered_cells) * step.prod(), rel=0.002)


def test_facilities_in_study_area(spark, world):
    expected_ids = in_study_area(world)
    expected = [
        (row.mh_id, row.facility_name, row.lat, row.lon)
        for row in world.facilities
        if row.mh_id in expected_ids
    ]
    assert_same_rows(boundaries.facilities_in_study_area(spark, world.folder), expected)


def test_point_in_hood_join(spark, world):
    addresses_by_hood = world.near_hoods(world.positions(world.gazetteer), 0)
    expected = [
        (address_id, hood_id)
        for hood_id, address_ids in addresses_by_hood.items()
        for address_id in address_ids
    ]
    assert_same_rows(boundaries.point_in_hood_join(spark, world.folder), expected)


def test_point_near_hood_join(spark, world):
    distances_by_hood = world.near_hoods(world.pins, 100)
    expected = [
        (mh_id, hood_id, distance)
        for hood_id, distances in distances_by_hood.items()
        for mh_id, distance in distances.items()
    ]
    assert_same_rows(
        boundaries.point_near_hood_join(spark, world.folder), expected, tolerance=1e-6
    )


def test_block_centroids(spark, world):
    rows = blocks.block_centroids(spark, world.folder).collect()
    assert sorted(row.dbuid for row in rows) == sorted(
        block.dbuid for block in world.census_blocks
    )
    actual = world.positions(rows)
    assert set(actual) == set(world.centroids)
    assert all(
        np.hypot(*np.subtract(actual[dbuid], world.centroids[dbuid])) < 1e-4
        for dbuid in actual
    )


def test_project_block_shapes(spark, world, tmp_path):
    expected = []
    for dbuid, shape in world.census_blocks:
        points = geometry.project(
            [vertex for polygon in shape or [] for ring in polygon for vertex in ring]
        )
        bbox = (
            [*points.min(0).tolist(), *points.max(0).tolist()]
            if len(points)
            else [None] * 4
        )
        expected.append((dbuid, len(points), *bbox))
    assert_same_rows(
        blocks.project_block_shapes(spark, world.folder, tmp_path), expected
    )
    assert spark.read.parquet(str(tmp_path / "projected_blocks")).schema[
        "shape"
    ].metadata == {"srid": 32189}


def test_clean_block_shapes(spark, world):
    cleaned_shapes = {
        dbuid: geometry.clean_shape(shape) for dbuid, shape in world.census_blocks
    }
    expected = [
        (dbuid, shape, geometry.self_intersects(shape))
        for dbuid, shape in cleaned_shapes.items()
    ]
    assert_same_rows(blocks.clean_block_shapes(spark, world.folder), expected)


def test_repair_block_shapes(spark, world, tmp_path):
    expected = [
        (dbuid, *geometry.measure_even_odd(geometry.project_shape(shape)))
        for dbuid, shape in world.census_blocks
    ]
    assert_same_rows(
        blocks.repair_block_shapes(spark, world.folder, tmp_path),
        expected,
        tolerance=0.01,
    )
    for _, shape in collect_rows(spark.read.parquet(str(tmp_path / "repaired_blocks"))):
        geometry.assert_valid(shape or [])


def test_rebuild_area_links(spark, world, tmp_path):
    pops_by_area = defaultdict(lambda: defaultdict(list))
    official_links = dict(world.area_links)
    expected = []
    for hood_id, block_ids in world.near_hoods(world.centroids, 0).items():
        for dbuid in block_ids:
            pops_by_area[dbuid[:8]][hood_id].append(world.pop.get(dbuid, 0))
    for dauid, pops_by_hood in pops_by_area.items():
        best_hood = max(
            sorted(pops_by_hood),
            key=lambda hood_id: (
                sum(pops_by_hood[hood_id]),
                len(pops_by_hood[hood_id]),
            ),
        )
        expected.append(
            (
                dauid,
                len(pops_by_hood),
                best_hood,
                sum(pops_by_hood[best_hood]),
                official_links.get(dauid),
                official_links.get(dauid) == best_hood,
            )
        )
    assert_same_rows(
        population.rebuild_area_links(spark, world.folder, tmp_path), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "derived_area_links")),
        [(row[0], row[2]) for row in expected],
    )


def test_sample_trial_blocks(spark, world):
    sampled_rows = population.sample_trial_blocks(spark, world.folder).collect()
    populated_blocks = {
        hood: [d for d in block_ids if world.pop[d] > 0]
        for hood, block_ids in world.linked.items()
        if hood
    }
    sample_sizes = {
        hood_id: -(-len(ids) // 10) for hood_id, ids in populated_blocks.items() if ids
    }
    assert (
        Counter(hood_id for _, hood_id in {row[:2] for row in sampled_rows})
        == sample_sizes
    )
    assert len(sampled_rows) == sum(sample_sizes.values())
    for dbuid, hood_id, pop, weight in sampled_rows:
        assert dbuid in populated_blocks[hood_id] and pop == world.pop[dbuid]
        assert weight == len(populated_blocks[hood_id]) / sample_sizes[hood_id]
