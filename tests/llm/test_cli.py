import pytest

from hoodreach.llm import __main__ as cli
from hoodreach.llm.token_store import read_token_store


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "minhash_near_dedup Each document's group of near duplicates" in " ".join(
        capsys.readouterr().out.split()
    )


def test_job_writes_result_and_retains_output_files(
    spark, small_tables, stored_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "orc_token_ids",
            small_tables,
            str(tmp_path / "result"),
            "--out-dir",
            str(tmp_path / "store"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(stored_rows)
    assert read_token_store(spark, str(tmp_path / "store")).count() == len(stored_rows)
