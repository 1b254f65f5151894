"""Tests for the facility directory and file-based refresh, using synthetic agencies, addresses and corrupt files."""

import os
from dataclasses import replace
from datetime import date, datetime

import pytest

from hoodreach.functions.numbers import format_shortest_decimal
from hoodreach.plans.directory import facility_directory
from hoodreach.plans.refresh import refresh_from_files
from hoodreach.settings import DEFAULTS
from hoodreach.sources.stores import fingerprint
from hoodreach.sources.workbook_folder import delivery_path, read_folder
from tests.support import geometry, graphs, samples
from tests.support.compare import assert_same_rows
from tests.support.world import text_key

STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "CRESCENT": "CRES",
    "LANE": "LN",
}
MAY = datetime(2024, 5, 1, 10, 15)

SHEET = [
    [*samples.HEADER, "Phone", None, "Phone", 2024],
    ["Elm", "Clinic", "1 elm st., Veldmoor", "desk", "no header", "night line", 0.5],
    ["Oak", "Circle", "Unit 4, 9 Elm Street, Veldmoor", None, None, 12, 1e-05],
    ["Yew", "Clinic", "9 Elm Street, Veldmor"],
    ["Fir", "Unlisted", "8 Elm St, Veldmoor"],
]


def to_lon_lat(x, y):
    return geometry.unproject(360_000 + x, 5_020_000 + y)


def write_delivery(folder, workbook_id, agency, sent_at, data):
    path = folder / delivery_path(workbook_id, agency, sent_at)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return path


def reference_geocode(world, address):
    tokens = text_key(address).split()
    normalized = " ".join(
        STREET_ABBREVIATIONS.get(token, token)
        for token in (tokens[2:] if tokens[:1] == ["UNIT"] else tokens)
    )
    for match_method, key in (("exact", text_key(address)), ("tidied", normalized)):
        if key in world.official:
            return match_method, world.official[key]
    candidates = (
        entry
        for entry in world.official.items()
        if entry[0].split()[:1] == normalized.split()[:1]
    )
    edit_distance, best_match = min(
        ((graphs.edit_distance(normalized, key), row) for key, row in candidates),
        default=(3, None),
    )
    return ("fuzzy", best_match) if edit_distance <= 2 else ("none", None)


def test_facility_directory(spark, world, tmp_path):
    addresses_by_hood = world.near_hoods(world.positions(world.gazetteer), 0)
    expected = []
    for agency, (*_, workbook) in world.valid_by_agency.items():
        (_, header), *rows = world.sheets[workbook.workbook_id][0]
        lookup = world.lookup(workbook.workbook_id)
        for listing, (_, cell_values) in zip(
            world.listed(workbook.workbook_id), rows, strict=True
        ):
            categories = sorted(
                {
                    category
                    for _, facility_type, category in lookup
                    if facility_type == listing.facility_type
                }
            )
            cells = [
                (header[i], v if isinstance(v, str) else f"{v:g}")
                for i, v in cell_values.items()
                if i in header
            ]
            match_method, matched_address = reference_geocode(world, listing.address)
            address_id, _, lat, lon = matched_address or [None] * 4
            hood_id = min(
                (
                    hood_id
                    for hood_id, ids in addresses_by_hood.items()
                    if address_id in ids
                ),
                default=None,
            )
            expected.append(
                (
                    *listing[:2],
                    agency,
                    categories,
                    cells,
                    match_method,
                    address_id,
                    lat,
                    lon,
                    hood_id,
                )
            )
    assert_same_rows(facility_directory(spark, world.folder, tmp_path), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_workbooks")).select(
        "workbook_id", "status"
    )
    assert_same_rows(
        rejected_df, [(i, world.fault(i)) for i in world.sheets if world.fault(i)]
    )


def test_formats_numbers_as_shortest_plain_decimal(spark):
    texts = [
        "0",
        "12",
        "1200",
        "0.5",
        "-0.00001",
        "0.30000000000000004",
        "6135550100",
        str(10**30),
        "12345678.9",
        None,
    ]
    numbers_df = spark.createDataFrame(
        [(text and float(text),) for text in texts], "number double"
    )
    assert_same_rows(
        numbers_df.selectExpr(format_shortest_decimal("number")),
        [(text,) for text in texts],
    )


def test_read_folder_round_trips_delivery_metadata_and_content(spark, tmp_path):
    agencies = ["North End", "_hidden", "a/b+c%41 [x]=é?", "", "心理" * 60]
    deliveries = [
        (-i, agency, datetime(2024, 3, 10, 5, 30, 0, i), b"x" * i)
        for i, agency in enumerate(agencies)
    ]
    for delivery in deliveries:
        write_delivery(tmp_path, *delivery)
    (tmp_path / "South").mkdir()
    (tmp_path / "South" / "20240501T101500Z_7_list (final).XLSX").write_bytes(b"y")
    expected = [
        (*delivery[:3], delivery[3] or None)
        for delivery in [*deliveries, (7, "South", MAY, b"y")]
    ]
    assert_same_rows(read_folder(spark, tmp_path).drop("file_name"), expected)


def test_fingerprint_detects_added_modified_and_deleted_files(spark, tmp_path):
    path = write_delivery(tmp_path, 1, "north", MAY, b"one")
    fingerprints = set()
    for apply_change in (
        lambda: None,
        lambda: write_delivery(tmp_path, 2, "north", MAY, b""),
        lambda: os.utime(path, (1, 1)),
    ):
        apply_change()
        fingerprints.add(fingerprint(spark, [str(tmp_path)]))
    path.unlink()
    assert len(fingerprints | {fingerprint(spark, [str(tmp_path)])}) == 4


@pytest.fixture
def street(tmp_path):
    """Write input tables for one street spanning two neighbourhoods.

    House 1 lies on their shared boundary. The block is a self-intersecting (bow-tie) polygon centred on x = 200.
    """

    def make_shape(*coordinates):
        return [[[to_lon_lat(*vertex) for vertex in samples.ring(*coordinates)]]]

    west = make_shape(0, -200, 500, -200, 500, 0, 500, 200, 0, 200)
    east = make_shape(500, 0, 999, -99, 999, 99)
    tables = {
        "hoods": [("9", "", "VELDMOOR", west), ("10", "", "VELDMOOR", east)],
        "census_blocks": [
            ("00000001001", make_shape(100, -50, 300, 50, 300, -50, 100, 50))
        ],
        "block_pop": [("00000001001", 10)],
        "area_links": [("00000001", "9")],
        "walk_nodes": [(i, 360_000.0 + 100 * i, 5_020_000.0) for i in range(10)],
        "walk_edges": [(i, i + 1, 100, 80, True) for i in range(9)],
        "gazetteer": [
            (number, f"{number} ELM ST, VELDMOOR", *to_lon_lat(x, 0)[::-1])
            for number, x in ((1, 500), (9, 900))
        ],
    }
    # Ties on sent_at are broken by the highest workbook ID, even if that file has an older mtime.
    os.utime(
        write_delivery(
            tmp_path / "sent", 12, "north", MAY, samples.xlsx(SHEET, samples.LOOKUP)
        ),
        (1, 1),
    )
    write_delivery(
        tmp_path / "sent", 3, "north", MAY, samples.xlsx(SHEET[:2], samples.LOOKUP)
    )
    write_delivery(tmp_path / "sent", 13, "north", datetime(2024, 6, 1), b"")
    return samples.write_tables(tmp_path / "in", tables)


def test_directory_from_files_preserves_cells_and_reports_geocoding_method(
    spark, street, tmp_path
):
    directory_df = facility_directory(
        spark,
        street,
        settings=replace(DEFAULTS, workbook_folder=str(tmp_path / "sent")),
    )
    assert_same_rows(
        directory_df.selectExpr(
            "workbook_id",
            "categories",
            "slice(cells, 4, 9)",
            "located_by",
            "address_id",
            "hood_id",
        ),
        [
            (
                12,
                ["MH services"],
                [("Phone", "desk"), ("Phone", "night line"), ("2024", "0.5")],
                "exact",
                1,
                "10",
            ),
            (
                12,
                ["Counselling", "Support Group"],
                [("Phone", "12"), ("2024", "0.00001")],
                "tidied",
                9,
                "10",
            ),
            (12, ["MH services"], [], "fuzzy", 9, "10"),
            (12, [], [], "none", None, None),
        ],
    )


def test_refresh_from_files_recomputes_only_stages_affected_by_deleted_file(
    spark, street, tmp_path
):
    output_dir = tmp_path / "out"

    def run_refresh():
        previous_markers = set(output_dir.glob("[!_]*/_finished-*"))
        refresh_from_files(
            spark, street, tmp_path / "sent", output_dir, run_date=date(2024, 6, 30)
        )
        lines = (output_dir / "access_report_2024-06-30.csv").read_text().splitlines()
        return {
            path.parent.name
            for path in set(output_dir.glob("[!_]*/_finished-*")) - previous_markers
        }, lines

    # Walking distances are 300 m to Elm, and 700 m to Yew and to Oak in each of its two categories.
    _, lines = run_refresh()
    assert lines[0] == "variable,0,10,9"
    assert {
        "mh_services_num_region,2,2,1",
        "mh_services_dist_closest_5_popwt,0.6,NA,0.6",
    } <= set(lines)
    rejected_df = spark.read.parquet(str(output_dir / "rejected_workbooks"))
    assert_same_rows(
        rejected_df.select("workbook_id", "problem"), [(13, "the file is empty")]
    )
    facilities_df = spark.read.parquet(str(output_dir / "facilities")).selectExpr(
        "mh_id", "located_by", "size(cells)"
    )
    assert_same_rows(
        facilities_df,
        [
            (1, "exact", 6),
            (2, "tidied", 5),
            (3, "tidied", 5),
            (4, "fuzzy", 3),
            (5, "none", 3),
        ],
    )
    assert run_refresh() == (set(), lines)

    (tmp_path / "sent" / delivery_path(12, "north", MAY)).unlink()
    recomputed_stages, lines = run_refresh()
    assert recomputed_stages == {"facilities", "facility_walks", "access_report"}
    assert {
        "mh_services_num_region,1,1,1",
        "mh_services_dist_closest_5_popwt,0.3,NA,0.3",
    } <= set(lines)
