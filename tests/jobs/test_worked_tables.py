"""Hand-computed results for the table jobs, using small synthetic tables with data quality issues."""

import math
from datetime import datetime

import pytest

from hoodreach.plans import (
    access,
    addresses,
    blocks,
    boundaries,
    intake,
    population,
    register,
    router_log,
)
from tests.support import samples
from tests.support.compare import assert_same_rows

SHAPE = [[samples.square(-75.7, 45.4, 0.01)]]
NOON = datetime(2024, 3, 4, 12)
A = "10000001001"
B = "10000001002"
C = "10000002001"
D = "10000003001"
E = "10000009001"

TABLES = {
    "hoods": [
        ("11", "Mill", "VELDMOOR", SHAPE),
        ("12", "Quay", "VELDMOOR", SHAPE),
        ("13", "Moor", "Veldmoor ", SHAPE),
    ]
    + [("14", "Fen", None, SHAPE)],
    "hood_pop": [("11", "Mill", 50), ("12", "Quay", None), ("99", "Gone", 7)],
    "area_links": [
        ("10000001", "11"),
        ("10000002", "77"),
        ("10000003", None),
        ("10000004", "12"),
    ],
    "block_pop": [(A, 10), (B, 30), (C, 5), (D, None), (E, 2)],
    "census_blocks": [(C, SHAPE), ("10000005001", SHAPE), (A, None), (B, SHAPE)],
    "facilities": [
        (9, "Nine", "Circle", "1 elm st.,  Mill", "", 45.0, -75.0),
        (2, "Two", "Clinic", "2 OAK AVE, QUAY", "", -76.0, 46.0),
        (5, "Five", "clinic", "2 Oak Ave, Quay", "", 47.0, -76.0),
        (4, "Four", None, "3 ASH RD, FEN", "", 45.0, -75.0),
        (7, "Seven", "Shelter", None, "", 45.0, None),
    ],
    "facility_types": [
        ("Circle", "Support Group"),
        ("Circle", "Counselling"),
        ("Shelter", None),
        (None, "Counselling"),
    ]
    + [("Clinic", "MH services")] * 2,
    "gazetteer": [
        (30, "1 ELM ST, MILL", 45.5, -75.5),
        (20, "1 Elm St. Mill", 45.0, -75.0),
        (10, "1 ELM ST, MILL", None, -75.0),
        (40, "2 OAK AVE, QUAY", 46.0, -76.0),
        (50, None, 45.0, -75.0),
    ],
    "router_results": [
        (A, 2, 900, 1, NOON),
        (A, 2, 400, 1, NOON),
        (A, 9, 1000, 1, NOON),
        (B, 9, 2000, 1, NOON),
        (B, 2, None, None, NOON),
        (B, None, 5, 1, NOON),
        (None, 2, 1, 1, NOON),
    ],
    "workbooks": [
        (
            1,
            "North",
            "a.xlsx",
            NOON,
            samples.xlsx([samples.HEADER], [*samples.LOOKUP, ["Shelter"], [None, "x"]]),
        ),
        (2, "North", "b.xlsx", NOON, samples.xlsx([samples.HEADER])),
        (3, "South", "c.xlsx", NOON, b"no workbook"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("tables"), TABLES)


def test_counts_null_and_unmatched_census_rows(spark, folder):
    # Per table: total rows, rows containing a null, and unmatched rows.
    expected = [
        ("hoods", 4, 1, 2),
        ("hood_pop", 3, 1, 1),
        ("census_blocks", 4, 1, 1),
        ("block_pop", 5, 1, 1),
    ]
    assert_same_rows(
        population.load_inputs(spark, folder), [*expected, ("area_links", 4, 1, 2)]
    )


def test_null_population_propagates_to_total(spark, folder):
    expected = [("0", None), ("11", 50), ("12", None), ("99", 7)]
    assert_same_rows(population.population_with_total(spark, folder), expected)


def test_blocks_join_to_hoods_through_area_links(spark, folder):
    expected_links = [
        (A, A[:8], "11", "VELDMOOR", 10),
        (B, B[:8], "11", "VELDMOOR", 30),
        (C, C[:8], "77", None, 5),
    ]
    assert_same_rows(population.block_hood_link(spark, folder), expected_links)
    hoods_without_blocks = [
        (hood_id, 0, 0, None, None) for hood_id in ("12", "13", "14")
    ]
    expected = [
        ("11", 2, 40, 50, -10),
        *hoods_without_blocks,
        ("unlinked", 3, 7, None, None),
    ]
    assert_same_rows(population.reconcile_populations(spark, folder), expected)


def test_city_filter_requires_exact_match(spark, folder):
    assert_same_rows(
        boundaries.city_hood_names(spark, folder), [("11", "Mill"), ("12", "Quay")]
    )


def test_blocks_are_numbered_by_id(spark, folder):
    assert_same_rows(
        blocks.numbered_blocks(spark, folder),
        [(1, A), (2, B), (3, C), (4, "10000005001")],
    )
    assert_same_rows(
        blocks.block_range(spark, folder, first=2, last=3), [(2, B), (3, C)]
    )
    assert_same_rows(blocks.block_range(spark, folder, first=4), [(4, "10000005001")])


def test_duplicate_lookup_rows_fan_out_join_but_not_directory(spark, folder):
    expected = [(2, "Clinic", "MH services")] * 2 + [
        (4, None, None),
        (5, "clinic", None),
        (7, "Shelter", None),
    ]
    expected += [(9, "Circle", "Counselling"), (9, "Circle", "Support Group")]
    assert_same_rows(
        register.category_join(spark, folder),
        [(i, *row) for i, row in enumerate(expected, 1)],
    )
    clinic = (2, "Two", "Clinic", "2 OAK AVE, QUAY", -76.0, 46.0)
    assert_same_rows(register.category_facilities(spark, folder), [clinic])


def test_lookup_scan_skips_incomplete_rows(spark, folder):
    expected = [
        (1, 2, "Clinic", "MH services"),
        (1, 3, "Circle", "Support Group"),
        (1, 4, "Circle", "Counselling"),
    ]
    assert_same_rows(intake.category_lookup_scan(spark, folder), expected)


def test_geocode_uses_complete_gazetteer_row_with_lowest_id(spark, folder):
    assert_same_rows(
        addresses.usable_addresses(spark, folder).select("address_id"),
        [(20,), (30,), (40,)],
    )
    elm = (True, 20, 45.0, -75.0)
    oak = (True, 40, 46.0, -76.0)
    unmatched = (False, None, None, None)
    geocoded_df = addresses.geocode_join(spark, folder).select(
        "mh_id", "matched", "address_id", "lat", "lon"
    )
    assert_same_rows(
        geocoded_df, [(9, *elm), (2, *oak), (5, *oak), (4, *unmatched), (7, *unmatched)]
    )


def test_pin_audit_compares_coordinates_with_geocoded_address(spark, folder):
    audit = {
        mh_id: rest
        for mh_id, *rest in addresses.geocode_pin_audit(spark, folder).collect()
    }
    one_degree_m = pytest.approx(6_371_000 * math.pi / 180, rel=1e-5)
    assert audit.pop(2)[0] == "swapped"
    assert audit == {
        9: ["ok", 0.0],
        5: ["far", one_degree_m],
        4: ["no_address", None],
        7: ["no_pin", None],
    }


def test_averages_up_to_k_nearest_distances_per_block(spark, folder):
    # Block A (10 residents) has routes of 400 m and 1,000 m; block B (30 residents) has only one, of 2,000 m.
    mill_metrics = (40, (10 * 0.4 + 30 * 2) / 40, (10 * 0.7 + 30 * 2) / 40)
    distances_df = access.distances_for_each_k(spark, folder, ks=[1, 3])
    actual_df = distances_df.select(
        "hood_id", "routed_pop", "dist_closest_1_popwt", "dist_closest_3_popwt"
    )
    assert_same_rows(
        actual_df, [("0", *mill_metrics), ("11", *mill_metrics), ("12", 0, None, None)]
    )


def test_drops_only_router_results_with_null_origin(spark, folder):
    assert_same_rows(
        router_log.answers_with_origin(spark, folder), TABLES["router_results"][:-1]
    )
