from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoodreach.plans import report, supply
from hoodreach.plans.refresh import refresh_access_report, report_changes
from hoodreach.plans.walking import block_walk_distances
from hoodreach.settings import DEFAULTS, Category
from hoodreach.sources.tables import SchemaError
from tests.support import samples
from tests.support.compare import assert_same_rows
from tests.support.world import CATEGORIES, MASKED_HOODS, World, ratio


def as_float(value):
    return None if value is None else float(value)


def csv_lines(rows):
    values = {(variable, area): value for variable, area, value in rows}
    areas = sorted({area for _, area in values})
    texts = {
        cell: "NA" if value is None else f"{value:.3f}".rstrip("0").rstrip(".")
        for cell, value in values.items()
    }
    variables = dict.fromkeys(variable for variable, _ in values)
    return [",".join(["variable", *areas])] + [
        ",".join([v, *(texts[v, area] for area in areas)]) for v in variables
    ]


def refreshed_variables(world, own_walks=False):
    facilities = world.prepared()
    points = world.positions(facilities)

    def get_facility_ids(category):
        return {row.mh_id for row in facilities if row.category == category}

    return world.variables(get_facility_ids, points, world.walks_to(points), own_walks)


def test_access_report(spark, world, tmp_path):
    result = report.access_report(spark, world.folder, tmp_path)
    assert_same_rows(result, world.report(world.register_variables))
    assert pq.read_table(tmp_path / "access_report").num_rows == 13 * len(world.areas)


def test_published_csv(spark, world, tmp_path):
    lines = csv_lines(world.report(world.register_variables))
    expected = [
        ("access_report_2024-09-30.csv", line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        report.publish_edition_csv(spark, world.folder, tmp_path), expected
    )
    assert (tmp_path / "access_report_2024-09-30.csv").read_bytes() == "".join(
        f"{line}\n" for line in lines
    ).encode()


def test_refresh(spark, world, tmp_path):
    expected = world.report(refreshed_variables(world))
    assert_same_rows(
        refresh_access_report(spark, world.folder, tmp_path, run_date=date(2024, 1, 2)),
        expected,
    )
    assert (
        tmp_path / "access_report_2024-01-02.csv"
    ).read_text().splitlines() == csv_lines(expected)
    rejected = spark.read.parquet(str(tmp_path / "rejected_workbooks")).select(
        "workbook_id", "status"
    )
    assert_same_rows(
        rejected, [(i, world.fault(i)) for i in world.sheets if world.fault(i)]
    )
    walks = spark.read.parquet(str(tmp_path / "facility_walks"))
    assert_same_rows(walks, world.walks_to(world.positions(world.prepared())))


def test_nearest_only_refresh_matches_full_report_and_preserves_other_walks(
    spark, rough, tmp_path
):
    block_walk_distances(spark, rough.folder, tmp_path)
    result = refresh_access_report(spark, rough.folder, tmp_path, nearest_only=True)
    assert_same_rows(result, rough.report(refreshed_variables(rough)))
    output_dirs = {path.name for path in tmp_path.glob("*walk*/")}
    assert output_dirs == {"walk_distances", "nearest_facility_walks", "walk_network"}
    assert_same_rows(spark.read.parquet(str(tmp_path / "walk_distances")), rough.walks)


def test_refresh_recomputes_only_incomplete_or_stale_stages(spark, rough, tmp_path):
    folder = samples.write_tables(tmp_path / "in", samples.world_to_tables(rough))
    out = tmp_path / "out"

    def run_and_get_recomputed_stages():
        files_before = set(out.glob("*/part-*"))
        result = refresh_access_report(spark, folder, out)
        world = World(folder)
        assert_same_rows(result, world.report(refreshed_variables(world)))
        return {path.parent.name for path in set(out.glob("*/part-*")) - files_before}

    assert run_and_get_recomputed_stages() == {
        "rejected_workbooks",
        "facilities",
        "block_origins",
        "facility_walks",
        "access_report",
    }
    assert run_and_get_recomputed_stages() == set()
    assert len(list(out.glob("access_report_*.csv"))) == 1

    # Simulate a run interrupted during routing, followed by a change to the census table.
    next(out.glob("facility_walks/_finished-*")).unlink()
    next(out.glob("facility_walks/part-*")).write_bytes(b"cut off")
    samples.add_file(folder, "block_pop", [(f"{rough.area_links[0].dauid}777", 5)])
    assert run_and_get_recomputed_stages() == {"facility_walks", "access_report"}


def test_refresh_with_own_category_walks(spark, rough):
    settings = replace(DEFAULTS, own_category_walks=True)
    result = refresh_access_report(
        spark, rough.folder, nearest_only=True, settings=settings
    )
    assert_same_rows(result, rough.report(refreshed_variables(rough, own_walks=True)))


def test_report_changes(spark, rough, tmp_path):
    cells = zip(
        rough.report(rough.register_variables), rough.report(refreshed_variables(rough))
    )
    expected = [
        (
            variable,
            area,
            before,
            after,
            None if None in (before, after) else after - before,
        )
        for (variable, area, before), (_, _, after) in cells
        if before != after
    ]
    assert_same_rows(report_changes(spark, rough.folder, tmp_path), expected)
    assert not list(tmp_path.glob("*.csv"))


def test_own_category_report_can_publish_all_variables_unmasked(spark, rough):
    settings = replace(
        DEFAULTS, own_category_walks=True, unpublished_pattern=None, masked_hoods=()
    )
    values = rough.variables(
        rough.members, rough.pins, rough.router_results, own_walks=True
    )
    expected = [(*cell, value) for cell, value in values.items()]
    assert_same_rows(
        report.access_report(spark, rough.folder, settings=settings), expected
    )


def test_report_for_unknown_city_has_only_city_level_rows(spark, rough):
    settings = replace(
        DEFAULTS, city="Nowhere's End", categories=(Category("Counselling", "c."),)
    )
    expected = [
        ("c.num_region", "0", 0.0),
        ("c.num_per_1000_res_plus_buffer", "0", None),
    ]
    assert_same_rows(
        report.access_report(spark, rough.folder, settings=settings), expected
    )


def test_schema_validation_reports_all_errors_before_processing(spark, tmp_path):
    folder = samples.write_tables(tmp_path / "in", {})
    pq.write_table(
        pa.table({"dbuid": [1], "note": ["extra"]}),
        f"{folder}/block_pop.parquet/part-000.parquet",
    )
    pq.write_table(
        pa.table({"dauid": ["1"]}), f"{folder}/area_links.parquet/part-000.parquet"
    )
    expected_errors = "block_pop: column dbuid is bigint, not string; column pop is missing\narea_links: column hood_id is missing"
    for job in (report.access_report, refresh_access_report):
        with pytest.raises(SchemaError, match=expected_errors):
            job(spark, folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_category_indicators(spark, world):
    result = report.category_indicators(spark, world.folder)
    names = list(
        dict.fromkeys(
            name
            for name, _ in world.register_variables
            if name.startswith("mh_services_")
        )
    )
    assert result.columns == ["hood_id", *names]
    assert_same_rows(
        result,
        [
            (a, *(world.register_variables[name, a] for name in names))
            for a in world.areas
        ],
    )


def test_masked_population_indicators(spark, world):
    expected = []
    for (variable, area), value in world.register_variables.items():
        if variable.startswith("mh_services_"):
            masked = area in MASKED_HOODS and (
                "per_1000" in variable or "pct" in variable
            )
            expected.append((area, variable, value, masked, None if masked else value))
    assert_same_rows(report.masked_population_indicators(spark, world.folder), expected)


def test_long_and_wide_formats_have_same_values(spark, rough):
    values = rough.register_variables
    assert_same_rows(
        report.indicators_long(spark, rough.folder),
        [(*cell, value) for cell, value in values.items()],
    )
    published = [
        (variable, area, value)
        for (variable, area), value in values.items()
        if "pct" not in variable
    ]
    assert_same_rows(report.unmasked_report(spark, rough.folder), published)

    wide_df = report.indicators_side_by_side(spark, rough.folder)
    names = list(dict.fromkeys(name for name, _ in values))
    assert wide_df.columns == ["hood_id", *names]
    assert_same_rows(
        wide_df,
        [(area, *(values[name, area] for name in names)) for area in rough.areas],
    )

    pages = report.report_wide(spark, rough.folder, page_hoods=3).collect()
    assert [hood_id for page in pages[::13] for hood_id in page.hood_ids] == sorted(
        rough.areas
    )
    cells = [
        (page.variable, *cell)
        for page in pages
        for cell in zip(page.hood_ids, page["values"], strict=True)
    ]
    assert csv_lines(cells) == csv_lines(rough.report(values))


def test_all_cities_access(spark, world):
    cities = {
        hood.city: [h.hood_id for h in world.hoods if h.city == hood.city]
        for hood in world.hoods
        if hood.city
    }
    table = world.indicators(cities, world.pins, world.router_results, [3])
    expected = [(city, *map(as_float, row.values())) for city, row in table.items()]
    assert_same_rows(report.all_cities_access(spark, world.folder), expected)


def test_counts_and_rates(spark, world):
    near_hoods = world.near_hoods(world.pins, 100)
    counts = []
    rates = []
    for category in CATEGORIES:
        facility_ids = world.members(category)
        for area, hood_ids in world.areas.items():
            n_inside, n_nearby = (
                len(world.around(near_hoods, hood_ids, radius) & facility_ids)
                for radius in (0, 100)
            )
            total_pop = world.total_pop(hood_ids)
            counts.append((category, area, n_inside))
            rates.append(
                (
                    category,
                    area,
                    n_nearby,
                    total_pop,
                    as_float(ratio(1000 * n_nearby, total_pop)),
                )
            )
    assert_same_rows(supply.count_per_hood(spark, world.folder), counts)
    assert_same_rows(supply.rate_per_1000(spark, world.folder), rates)


def test_buffer_sensitivity(spark, world):
    near_hoods = world.near_hoods(world.pins, 1000)
    expected = []
    for buffer_m in (0, 50, 100, 250, 500, 1000):
        for area, hood_ids in world.areas.items():
            n_nearby = len(world.around(near_hoods, hood_ids, buffer_m))
            expected.append(
                (
                    buffer_m,
                    area,
                    n_nearby,
                    as_float(ratio(1000 * n_nearby, world.total_pop(hood_ids))),
                )
            )
    assert_same_rows(supply.buffer_sensitivity(spark, world.folder), expected)
