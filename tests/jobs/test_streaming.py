import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from hoodreach.streaming import answers, deliveries
from tests.support import samples
from tests.support.compare import assert_same_rows

ANSWER_STREAMS = {
    answers.stream_router_dedup: answers.DISTINCT_ANSWERS_SQL,
    answers.stream_nearest_facilities: answers.NEAREST_THREE_SQL,
    answers.stream_hood_coverage: answers.HOOD_COVERAGE_SQL,
    answers.stream_routing_progress: answers.ROUTING_PROGRESS_SQL,
}


def facility_counts(world):
    facilities = world.prepared()
    by_hood = world.near_hoods(world.positions(facilities), 0)
    counts = Counter(
        (hood_id, facilities[mh_id - 1].category)
        for hood_id, ids in by_hood.items()
        for mh_id in ids
    )
    return [
        (hood_id, category, n)
        for (hood_id, category), n in counts.items()
        if category is not None
    ]


def run_with_restart(spark, job, world, table, batches, tmp_path):
    """Stream a table as three files, deleting the checkpoint commit after the first to force a replay on restart."""
    folder = samples.write_tables(
        tmp_path / "in", samples.world_to_tables(world) | {table: batches[0]}
    )
    job(spark, folder, tmp_path / "out", files_per_batch=1)
    (commits_dir,) = (tmp_path / "out").glob("*/_stream/commits")
    for commit in commits_dir.iterdir():
        commit.unlink()
    for rows in batches[1:]:
        samples.add_file(folder, table, rows)
    return job(spark, folder, tmp_path / "out", files_per_batch=1)


@pytest.mark.parametrize("job", ANSWER_STREAMS)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, rough, tmp_path, job
):
    shuffled = random.Random(1).sample(rough.router_results, len(rough.router_results))
    result = run_with_restart(
        spark,
        job,
        rough,
        "router_results",
        [shuffled[i::3] for i in range(3)],
        tmp_path,
    )
    assert_same_rows(result, rough.sql(ANSWER_STREAMS[job]).fetchall())


def test_stream_workbook_refresh(spark, world):
    assert_same_rows(
        deliveries.stream_workbook_refresh(spark, world.folder), facility_counts(world)
    )


def test_handles_late_and_duplicate_workbooks(spark, rough, tmp_path):
    earliest = [workbooks[0] for workbooks in rough.valid_by_agency.values()]
    latest = [workbooks[-1] for workbooks in rough.valid_by_agency.values()]
    others = [workbook for workbook in rough.workbooks if workbook not in latest]
    job = deliveries.stream_workbook_refresh
    counts = run_with_restart(
        spark, job, rough, "workbooks", [earliest, latest, others], tmp_path
    )
    assert_same_rows(counts, facility_counts(rough))

    log = deliveries.open_refresh_log(spark, str(tmp_path / "out"))
    assert_same_rows(
        deliveries.read_streamed_facilities(log).drop("point"), rough.prepared()
    )
    rejected = log.read(deliveries.REJECTED).select("workbook_id", "status")
    assert_same_rows(
        rejected, [(i, rough.fault(i)) for i in rough.sheets if rough.fault(i)]
    )


def corrupt_between_batches(monkeypatch, module, get_paths_to_corrupt):
    """After each micro-batch, corrupt the files that later batches must not read."""
    original_drain_into = module.drain_into
    versions = []

    def drain_and_corrupt(stream, log, write_changes):
        def write_and_corrupt(batch, version):
            write_changes(batch, version)
            versions.append(version)
            for path in get_paths_to_corrupt(version):
                path.write_bytes(b"spoiled on purpose")

        original_drain_into(stream, log, write_and_corrupt)

    monkeypatch.setattr(module, "drain_into", drain_and_corrupt)
    return versions


def list_table_files(folder, *tables):
    return [
        path for table in tables for path in Path(folder, f"{table}.parquet").iterdir()
    ]


def test_gazetteer_and_neighbourhoods_are_prepared_once(
    spark, rough, tmp_path, monkeypatch
):
    folder = samples.write_tables(
        tmp_path / "in",
        samples.world_to_tables(rough) | {"workbooks": rough.workbooks[::3]},
    )
    for start in (1, 2):
        samples.add_file(folder, "workbooks", rough.workbooks[start::3])
    versions = corrupt_between_batches(
        monkeypatch,
        deliveries,
        lambda _: list_table_files(folder, "gazetteer", "hoods"),
    )
    counts = deliveries.stream_workbook_refresh(
        spark, folder, tmp_path / "out", files_per_batch=1
    )
    assert versions == [0, 1, 2]
    assert_same_rows(counts, facility_counts(rough))


def test_batch_prunes_covered_block_partitions_by_district(
    spark, tmp_path, monkeypatch
):
    west = "11111111001"
    east = "22222222001"
    further_east = "22222222002"
    blocks_per_batch = [west], [east], [east, further_east]
    batches = [
        [(dbuid, 1, 60, 60, datetime(2024, 3, 4)) for dbuid in blocks]
        for blocks in blocks_per_batch
    ]
    tables = {
        "hoods": [("5", "", "VELDMOOR", [])],
        "area_links": [(west[:8], "5"), (east[:8], "5")],
        "block_pop": [(west, 10), (east, 20), (further_east, 30), ("22222222003", 40)],
        "facilities": [(1, "", "Therapy", "", "", None, None)],
        "facility_types": [("Therapy", "Counselling")],
        "router_results": batches[0],
    }
    folder = samples.write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    for rows in batches[1:]:
        samples.add_file(folder, "router_results", rows)
    for seconds, path in enumerate(sorted(list_table_files(folder, "router_results"))):
        os.utime(path, (1e9 + seconds, 1e9 + seconds))

    def get_paths_to_corrupt(_):
        (west_file,) = out.glob("*/covered_blocks/0000000000-*/district=*/part-*")
        return [
            west_file,
            *list_table_files(folder, "facilities", "facility_types", "block_pop"),
        ]

    versions = corrupt_between_batches(monkeypatch, answers, get_paths_to_corrupt)
    coverage = answers.stream_hood_coverage(spark, folder, out, files_per_batch=1)
    assert versions == [0, 1, 2]
    assert_same_rows(coverage, [("Counselling", "5", 3, 60, 60.0)])
