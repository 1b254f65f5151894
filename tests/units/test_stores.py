import csv
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoodreach.sources import files
from hoodreach.sources.report_csv import read_lines, write_report
from hoodreach.sources.scratch import (
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
    get_checkpoint_folder,
)
from hoodreach.sources.stores import store
from hoodreach.sources.table_log import LoggedTable, TableLog
from hoodreach.sources.tables import read_table
from tests.support.compare import assert_same_rows

STOCK = LoggedTable("stock", "item string, n bigint", key=("item",), keep="n > 0")


def test_table_log_reads_only_committed_versions(spark, tmp_path):
    log = TableLog(spark, str(tmp_path), STOCK, compact_every=2)

    def write_increments(*increments):
        log.write(
            STOCK,
            log.next_version(),
            log.added_to(STOCK, spark.createDataFrame(increments, STOCK.schema)),
        )

    write_increments(("a", 1), ("b", 2))
    assert log.read(STOCK).isEmpty()
    log.commit(0)
    write_increments(("a", 100))
    assert_same_rows(log.read(STOCK), [("a", 1), ("b", 2)])
    write_increments(("b", -2))
    log.commit(1)
    assert_same_rows(log.read(STOCK), [("a", 1)])
    write_increments(("a", 1), ("c", 5))
    log.commit(2)
    assert_same_rows(log.read(STOCK), [("a", 2), ("c", 5)])
    assert {path.split("/")[-2] for path in log.read(STOCK).inputFiles()} == {
        "0000000002-whole"
    }
    with pytest.raises(ValueError, match="already committed"):
        log.write(STOCK, 2, log.read(STOCK))


def test_report_rerun_overwrites_only_file_for_same_date(spark, tmp_path):
    hood_ids = ["0", "-1", "100", "1000", "1001", "99", 'a,"b"']

    def write_sample_report(value, run_date):
        rows = [
            (variable, hood_id, value)
            for variable in ("z", "a", "other")
            for hood_id in reversed(hood_ids)
        ]
        report_df = spark.createDataFrame(
            rows, "variable string, hood_id string, value double"
        )
        return write_report(report_df, ["z", "a"], str(tmp_path), run_date)

    write_sample_report(1.0, date(2020, 1, 1))
    today_path = write_sample_report(None, None)
    rerun_path = write_sample_report(2.5, date(2020, 1, 1))
    assert today_path.endswith(f"access_report_{date.today()}.csv")
    assert {str(file) for file in tmp_path.glob("[!.]*")} == {rerun_path, today_path}
    with open(rerun_path, newline="") as file:
        assert list(csv.reader(file)) == [
            ["variable", *hood_ids],
            ["z"] + ["2.5"] * 7,
            ["a"] + ["2.5"] * 7,
        ]
    assert (
        read_lines(spark, today_path).filter("line_no = 3").first().line
        == "a" + ",NA" * 7
    )


def test_store_overwrites_only_library_owned_tables(spark, tmp_path):
    store(spark.range(3), str(tmp_path / "ours"))
    assert store(spark.range(2), str(tmp_path / "ours")).count() == 2

    user_file = tmp_path / "theirs" / "notes.txt"
    user_file.parent.mkdir()
    user_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        store(spark.range(2), str(user_file.parent))
    assert user_file.read_text() == "keep me"


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "report")
    store(spark.range(3), path)
    with pytest.raises(Exception, match="lost halfway"):
        store(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('lost halfway')) AS id"
            ),
            path,
        )
    assert_same_rows(spark.read.parquet(path), [(0,), (1,), (2,)])
    assert_same_rows(
        store(spark.read.parquet(path).filter("id > 0"), path), [(1,), (2,)]
    )
    (superseded_path,) = (tmp_path / "_superseded").iterdir()
    assert pq.read_table(superseded_path).num_rows == 3 and not list(
        tmp_path.glob("_staging-*")
    )


def test_only_scratch_tables_are_deleted(spark, tmp_path):
    scratch_df = scratch_table(spark.range(3))
    stored_df = store(spark.range(3), str(tmp_path / "kept"))
    scratch_files = scratch_df.inputFiles()
    delete_scratch_tables(stored_df, scratch_df.filter("id > 0"))
    assert stored_df.count() == scratch_df.count() == 3
    delete_scratch_tables(scratch_df)
    assert not any(files.exists(spark, path) for path in scratch_files)


def test_read_table_preserves_extra_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"note": ["x"], "pop": [1], "dbuid": ["1"]}),
        tmp_path / "block_pop.parquet",
    )
    assert read_table(spark, str(tmp_path), "block_pop").columns == [
        "note",
        "pop",
        "dbuid",
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in scratch_table(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
