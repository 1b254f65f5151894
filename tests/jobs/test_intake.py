import shutil
from collections import Counter, defaultdict
from datetime import datetime
from itertools import count

from hoodreach.operators.deliveries import merge_into_register
from hoodreach.plans import intake
from hoodreach.plans.inputs import Inputs
from hoodreach.sources import files
from tests.support import samples
from tests.support.compare import assert_same_rows
from tests.support.world import CATEGORIES, text_key


def test_workbook_scan(spark, world, tmp_path):
    result_df = intake.workbook_scan(spark, world.folder, tmp_path)
    assert_same_rows(
        result_df,
        [row for workbook_id in world.sheets for row in world.listed(workbook_id)],
    )
    unreadable_df = (
        spark.read.parquet(str(tmp_path / "unreadable_workbooks"))
        .filter("problem != ''")
        .select("workbook_id")
    )
    assert_same_rows(
        unreadable_df, [(i,) for i in world.sheets if world.fault(i) == "unreadable"]
    )


def test_category_lookup_scan(spark, world):
    expected = [
        (workbook_id, *row)
        for workbook_id in world.sheets
        for row in world.lookup(workbook_id)
    ]
    assert_same_rows(intake.category_lookup_scan(spark, world.folder), expected)


def test_workbook_intake_log(spark, world):
    expected = [
        (w.workbook_id, w.agency, world.fault(w.workbook_id), None, False)
        for w in world.workbooks
    ]
    expected = [row for row in expected if row[2]]
    for agency, workbooks in world.valid_by_agency.items():
        for previous, workbook in zip([None, *workbooks], workbooks):
            status = (
                "unchanged"
                if previous and previous.xlsx == workbook.xlsx
                else "changed"
            )
            n_rows = len(world.listed(workbook.workbook_id))
            expected.append(
                (
                    workbook.workbook_id,
                    agency,
                    status,
                    n_rows,
                    workbook is workbooks[-1],
                )
            )
    assert_same_rows(intake.workbook_intake_log(spark, world.folder), expected)


def test_prepare_facilities(spark, world, tmp_path):
    assert_same_rows(
        intake.prepare_facilities(spark, world.folder, tmp_path), world.prepared()
    )
    stored_df = spark.read.parquet(str(tmp_path / "facilities"))
    assert stored_df.schema["point"].metadata == {"srid": 4326}
    points = [
        (row.mh_id, (row.lon, row.lat) if row.matched else None)
        for row in world.prepared()
    ]
    assert_same_rows(stored_df.select("mh_id", "point"), points)


def test_all_listings(spark, rough):
    latest_listings = [
        row
        for workbooks in rough.valid_by_agency.values()
        for row in rough.listed(workbooks[-1].workbook_id)
    ]
    expected = [
        ("register", *row[1:4], row.mh_id, None, None) for row in rough.facilities
    ]
    expected += [("workbook", *row[2:5], None, *row[:2]) for row in latest_listings]
    assert_same_rows(intake.all_listings(spark, rough.folder), expected)


def test_reports_unmapped_and_ambiguous_facility_types(spark, world):
    unresolved_by_type = defaultdict(list)
    for agency, (*_, workbook) in world.valid_by_agency.items():
        lookup_counts = Counter(
            facility_type for _, facility_type, _ in world.lookup(workbook.workbook_id)
        )
        for row in world.listed(workbook.workbook_id):
            if lookup_counts[row.facility_type] != 1:
                unresolved_by_type[row.facility_type].append(
                    (agency, lookup_counts[row.facility_type])
                )
    expected = [
        (
            facility_type,
            len(dict(rows)),
            sum(n == 0 for _, n in rows),
            sum(n > 1 for _, n in rows),
        )
        for facility_type, rows in unresolved_by_type.items()
    ]
    assert_same_rows(intake.unsettled_types(spark, world.folder), expected)


def test_merge_facility_deliveries(spark, world, tmp_path):
    def get_merge_key(row):
        return text_key(row.facility_name), text_key(row.address)

    latest_workbooks = sorted(
        (workbooks[-1] for workbooks in world.valid_by_agency.values()),
        key=lambda w: (w.sent_at, w.workbook_id),
    )
    incoming = [
        row
        for workbook in latest_workbooks
        for row in world.listed(workbook.workbook_id)
    ]
    latest_by_key = {
        get_merge_key(row): row for row in incoming if all(get_merge_key(row))
    }
    expected = []
    for row in world.facilities:
        facility_type = latest_by_key.get(get_merge_key(row), row).facility_type
        action = "unchanged" if facility_type == row.facility_type else "updated"
        expected.append(
            (row.mh_id, row.facility_name, facility_type, row.address, action)
        )
    inserts = sorted(
        latest_by_key[key]
        for key in set(latest_by_key) - set(map(get_merge_key, world.facilities))
    )
    next_id = max((row.mh_id for row in world.facilities), default=0) + 1
    expected += [
        (mh_id, *row[2:5], "inserted") for mh_id, row in enumerate(inserts, next_id)
    ]
    assert_same_rows(
        intake.merge_facility_deliveries(spark, world.folder, tmp_path), expected
    )

    rejected_df = spark.read.parquet(str(tmp_path / "rejected_listings")).select(
        "workbook_id", "source_row"
    )
    assert_same_rows(
        rejected_df, [row[:2] for row in incoming if not all(get_merge_key(row))]
    )
    register_df = spark.read.parquet(str(tmp_path / "register"))
    remerged_df, _ = merge_into_register(
        register_df, Inputs(spark, world.folder).deliveries
    )
    assert_same_rows(
        remerged_df, register_df.drop("action").selectExpr("*", "'unchanged'")
    )


def test_assigned_ids_are_stable_across_merges(spark, tmp_path):
    def make_workbook(workbook_id, agency, *names):
        rows = [samples.HEADER, *([name, "Clinic", "1 Elm St"] for name in names)]
        return (
            workbook_id,
            agency,
            "",
            datetime(2024, 4, workbook_id),
            samples.xlsx(rows, samples.LOOKUP),
        )

    def run_merge():
        return intake.merge_facility_deliveries(spark, input_dir, output_dir).select(
            "mh_id", "facility_name", "action"
        )

    register = [(7, "Old", "Clinic", "2 Elm St", None, None, None)]
    tables = {
        "facilities": register,
        "workbooks": [make_workbook(2, "north", "Ash", "Oak")],
    }
    input_dir = samples.write_tables(tmp_path / "in", tables)
    output_dir = tmp_path / "out"
    assert_same_rows(
        run_merge(),
        [(7, "Old", "unchanged"), (8, "Ash", "inserted"), (9, "Oak", "inserted")],
    )

    samples.add_file(
        input_dir,
        "workbooks",
        [make_workbook(1, "south", "Fir"), make_workbook(3, "north", "Yew", "Oak")],
    )
    expected_ids = [(7, "Old"), (8, "Ash"), (9, "Oak"), (10, "Fir"), (11, "Yew")]
    assert_same_rows(
        run_merge(),
        [
            (mh_id, name, "inserted" if mh_id > 9 else "unchanged")
            for mh_id, name in expected_ids
        ],
    )
    previous_files = set((output_dir / "register").iterdir())
    assert_same_rows(run_merge(), [(*row, "unchanged") for row in expected_ids])
    assert set((output_dir / "register").iterdir()) == previous_files


def test_facility_history(spark, world):
    expected = []
    for agency, workbooks in world.valid_by_agency.items():
        open_versions = {}
        for workbook in workbooks:
            snapshot = {
                row.facility_name: row[3:5]
                for row in world.listed(workbook.workbook_id)
                if row.facility_name
            }
            for name in [
                name
                for name, version in open_versions.items()
                if snapshot.get(name) != version[3:5]
            ]:
                expected.append((*open_versions.pop(name), workbook.sent_at))
            for name, attributes in snapshot.items():
                open_versions.setdefault(
                    name,
                    (agency, name, workbook.workbook_id, *attributes, workbook.sent_at),
                )
        expected += [(*version, None) for version in open_versions.values()]
    assert_same_rows(intake.facility_history(spark, world.folder), expected)


def test_refresh_count_changes(spark, world):
    def count_by_category_and_area(facilities):
        facilities_by_hood = world.near_hoods(world.positions(facilities), 0)
        return Counter(
            (facilities[mh_id - 1].category, area)
            for area, hood_ids in world.areas.items()
            for mh_id in world.around(facilities_by_hood, hood_ids, 0)
        )

    before = count_by_category_and_area(world.prepared(0))
    after = count_by_category_and_area(world.prepared())
    group_keys = [(category, area) for category in CATEGORIES for area in world.areas]
    expected = [
        (*key, before[key], after[key], after[key] - before[key]) for key in group_keys
    ]
    assert_same_rows(intake.refresh_count_changes(spark, world.folder), expected)


def test_assigned_ids_are_stable_after_failure_at_any_file_operation(
    spark, tmp_path, monkeypatch
):
    def make_workbook(workbook_id, agency, name):
        data = samples.xlsx(
            [samples.HEADER, [name, "Clinic", "1 Elm St"]], samples.LOOKUP
        )
        return workbook_id, agency, "", datetime(2024, 4, 1), data

    input_dir = samples.write_tables(
        tmp_path / "in", {"workbooks": [make_workbook(2, "north", "Oak")]}
    )
    intake.merge_facility_deliveries(spark, input_dir, tmp_path / "first")
    # Ash has the lower workbook ID, so rebuilding the register from scratch would assign it Oak's existing ID.
    samples.add_file(input_dir, "workbooks", [make_workbook(1, "south", "Ash")])

    def merge_fails_at(failure_step, output_dir):
        step_counter = count()

        def inject_failure(operation):
            def wrapper(spark, *paths):
                if (
                    any("/register" in path for path in paths)
                    and next(step_counter) == failure_step
                ):
                    raise InterruptedError
                operation(spark, *paths)

            return wrapper

        with monkeypatch.context() as patch:
            for name in ("touch", "rename"):
                patch.setattr(files, name, inject_failure(getattr(files, name)))
            try:
                intake.merge_facility_deliveries(spark, input_dir, output_dir)
            except InterruptedError:
                return True

    step = 0
    while merge_fails_at(
        step,
        output_dir := shutil.copytree(tmp_path / "first", tmp_path / f"stop-{step}"),
    ):
        intake.merge_facility_deliveries(spark, input_dir, output_dir)
        register_df = spark.read.parquet(str(output_dir / "register"))
        assert_same_rows(
            register_df.select("mh_id", "facility_name"), [(1, "Oak"), (2, "Ash")]
        )
        step += 1
    assert step == 4
