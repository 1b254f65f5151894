"""Tests for optional refresh settings, using a synthetic street with one invalid block geometry and one agency."""

from dataclasses import replace
from datetime import datetime

import pytest

from hoodreach.plans.refresh import refresh_access_report
from hoodreach.settings import DEFAULTS
from tests.support import geometry, samples
from tests.support.compare import assert_same_rows

SHEET = [
    [*samples.HEADER, "Places", "Phone", None, "Phone"],
    ["Elm", "Clinic", "1 Elm St, Veldmoor", 12, "front desk", "no header", "shadowed"],
    ["Oak", "Clinic", "9 Elm Street, Veldmor"],
]


def to_lon_lat(x, y):
    return geometry.unproject(360_000 + x, 5_020_000 + y)


@pytest.fixture
def folder(tmp_path):
    # The block's second ring lies outside its first. It shifts the centroid west if treated as a hole,
    # and east if treated as a separate polygon.
    rings = samples.square(100, -100, 200), samples.square(650, -50, 100)
    block_shape = [[[to_lon_lat(*vertex) for vertex in ring] for ring in rings]]
    tables = {
        "census_blocks": [("00000001001", block_shape)],
        "walk_nodes": [(i, 360_000.0 + 100 * i, 5_020_000.0) for i in range(10)],
        "walk_edges": [(i, i + 1, 100, 80, True) for i in range(9)],
        "gazetteer": [
            (number, f"{number} ELM ST, VELDMOOR", *to_lon_lat(x, 0)[::-1])
            for number, x in ((1, 500), (9, 900))
        ],
        "workbooks": [
            (
                1,
                "north",
                "list.xlsx",
                datetime(2024, 4, 1),
                samples.xlsx(SHEET, samples.LOOKUP),
            )
        ],
    }
    return samples.write_tables(tmp_path / "in", tables)


def test_options_default_to_off_and_recompute_affected_stages_when_enabled(
    spark, folder, tmp_path
):
    output_dir, settings = tmp_path / "out", DEFAULTS

    def run_refresh(**overrides):
        nonlocal settings
        settings, previous_files = replace(settings, **overrides), set(
            output_dir.glob("*/part-*")
        )
        refresh_access_report(spark, folder, output_dir, settings=settings)
        return {
            path.parent.name
            for path in set(output_dir.glob("*/part-*")) - previous_files
        }

    def read_output(table, *columns):
        return spark.read.parquet(str(output_dir / table)).select(*columns)

    run_refresh()
    assert not {"precision", "other_columns"} & set(
        read_output("facilities", "*").columns
    )
    assert_same_rows(read_output("facility_walks", "mh_id", "distance_m"), [(1, 500)])

    assert run_refresh(repair_blocks=True) == {
        "block_origins",
        "facility_walks",
        "access_report",
    }
    assert_same_rows(read_output("facility_walks", "mh_id", "distance_m"), [(1, 200)])

    run_refresh(freeform_geocoding=True)
    assert_same_rows(
        read_output("facilities", "mh_id", "matched", "precision"),
        [(1, True, "exact"), (2, True, "house")],
    )
    assert_same_rows(
        read_output("facility_walks", "mh_id", "distance_m"), [(1, 200), (2, 600)]
    )

    run_refresh(other_columns=True)
    other_columns_by_id = dict(
        read_output("facilities", "mh_id", "other_columns").collect()
    )
    assert other_columns_by_id == {1: {"Places": "12", "Phone": "front desk"}, 2: {}}


def test_refresh_reads_workbook_folder_and_detects_new_files(spark, folder, tmp_path):
    settings = replace(DEFAULTS, workbook_folder=str(tmp_path / "sent"))
    for agency, expected_names in (
        ("south", [("Fir",)]),
        ("west", [("Fir",), ("Yew",)]),
    ):
        (tmp_path / "sent" / agency).mkdir(parents=True)
        sheet = [samples.HEADER, [*expected_names[-1], "Clinic", "1 Elm St, Veldmoor"]]
        (tmp_path / "sent" / agency / "list.xlsx").write_bytes(
            samples.xlsx(sheet, samples.LOOKUP)
        )
        refresh_access_report(spark, folder, tmp_path / "out", settings=settings)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "out" / "facilities")).select(
                "facility_name"
            ),
            expected_names,
        )
