from calendar import monthrange
from copy import copy
from dataclasses import replace
from datetime import date, datetime

import pytest

from hoodreach.plans.backfill import backfill_access_reports
from hoodreach.settings import DEFAULTS, Category
from tests.support import geometry, samples
from tests.support.compare import assert_same_rows


def report_as_of(world, as_of_date):
    """Compute the brute-force reference report using only workbooks sent on or before the given date."""
    workbooks_by_agency = {
        agency: [w for w in workbooks if w.sent_at.date() <= as_of_date]
        for agency, workbooks in world.valid_by_agency.items()
    }
    snapshot = copy(world)
    snapshot.valid_by_agency = {
        agency: workbooks
        for agency, workbooks in workbooks_by_agency.items()
        if workbooks
    }
    facilities = snapshot.prepared()
    points = world.positions(facilities)

    def get_facility_ids(category):
        return {row.mh_id for row in facilities if row.category == category}

    return world.report(
        world.variables(get_facility_ids, points, world.walks_to(points))
    )


def test_backfill_builds_point_in_time_monthly_reports(spark, world, tmp_path):
    months = {
        (w.sent_at.year, w.sent_at.month)
        for workbooks in world.valid_by_agency.values()
        for w in workbooks
    }
    report_dates = [date(*month, monthrange(*month)[1]) for month in sorted(months)]
    expected = []
    previous_values = {}
    for report_date in report_dates:
        for variable, area, value in report_as_of(world, report_date):
            previous, previous_values[variable, area] = (
                previous_values.get((variable, area)),
                value,
            )
            expected.append(
                (
                    report_date,
                    variable,
                    area,
                    value,
                    None if None in (value, previous) else value - previous,
                )
            )
    assert_same_rows(backfill_access_reports(spark, world.folder, tmp_path), expected)
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        f"access_report_{report_date}.csv" for report_date in report_dates
    ]


def to_lon_lat(x, y):
    return geometry.unproject(360_000 + x, 5_020_000 + y)


def workbook(workbook_id, sent_at, house_number):
    """Build a synthetic workbook record with a Clinic `house_number` * 100 m along the street and a Circle at house 1."""
    rows = [
        samples.HEADER,
        ["Elm", "Clinic", f"{house_number} Elm St"],
        ["Oak", "Circle", "1 Elm St"],
    ]
    return (
        workbook_id,
        "north",
        "list.xlsx",
        sent_at,
        samples.xlsx(rows, samples.LOOKUP),
    )


@pytest.fixture
def street(tmp_path):
    workbooks = [
        workbook(1, datetime(2024, 3, 31, 23, 59, 59, 999_999), 9),
        (2, "north", "broken.xlsx", datetime(2024, 4, 10), b"no workbook"),
        workbook(3, datetime(2024, 6, 1), 2),
    ]
    tables = {
        "hoods": [
            (
                "7",
                "",
                "VELDMOOR",
                [
                    [
                        [
                            to_lon_lat(*vertex)
                            for vertex in samples.square(-500, -500, 1000)
                        ]
                    ]
                ],
            )
        ],
        "census_blocks": [
            (
                "00000001001",
                [[[to_lon_lat(*vertex) for vertex in samples.square(-10, -10, 20)]]],
            )
        ],
        "block_pop": [("00000001001", 10)],
        "area_links": [("00000001", "7")],
        "walk_nodes": [(i, 360_000.0 + 100 * i, 5_020_000.0) for i in range(10)],
        "walk_edges": [(i, i + 1, 100, 200, True) for i in range(9)],
        "gazetteer": [
            (i, f"{i} ELM ST", *to_lon_lat(100 * i, 0)[::-1]) for i in range(1, 10)
        ],
        "workbooks": workbooks,
    }
    return samples.write_tables(tmp_path / "in", tables)


def test_late_arriving_workbook_updates_affected_report_dates(spark, street, tmp_path):
    settings = replace(
        DEFAULTS,
        categories=(Category("MH services", "", (1,)),),
        own_category_walks=True,
    )
    march = date(2024, 3, 31)
    may = date(2024, 5, 31)
    june = date(2024, 6, 30)

    def get_time_series(reports_df, variable):
        return reports_df.filter(f"hood_id = '7' AND variable = '{variable}'").select(
            "report_date", "value", "difference"
        )

    reports_df = backfill_access_reports(spark, street, tmp_path / "out", settings)
    assert_same_rows(
        get_time_series(reports_df, "dist_closest_1_popwt"),
        [(march, 0.9, None), (june, 0.2, -0.7)],
    )

    samples.add_file(
        street,
        "workbooks",
        [workbook(4, datetime(2024, 5, 2), 6), workbook(5, datetime(2024, 6, 1), 3)],
    )
    reports_df = backfill_access_reports(
        spark, street, tmp_path / "out", replace(settings, unpublished_pattern=None)
    )
    assert_same_rows(
        get_time_series(reports_df, "dist_closest_1_popwt"),
        [(march, 0.9, None), (may, 0.6, -0.3), (june, 0.3, -0.3)],
    )
    assert_same_rows(
        get_time_series(reports_df, "pct_within_15_mins"),
        [(march, 0.0, None), (may, 0.0, 0.0), (june, 100.0, 100.0)],
    )
    assert (
        "dist_closest_1_popwt,0.3,0.3"
        in (tmp_path / "out" / f"access_report_{june}.csv").read_text()
    )
