"""Tests for the diff between the register-based and workbook-based reports."""

from hoodreach.plans.inputs import Inputs
from hoodreach.plans.refresh import report_changes
from tests.support import samples


def test_neighbourhood_cover_is_computed_once_for_both_reports(
    spark, tmp_path, monkeypatch
):
    original_cover, calls = Inputs.cover, []
    monkeypatch.setattr(
        Inputs, "cover", lambda *args: calls.append(args) or original_cover(*args)
    )
    assert report_changes(spark, samples.write_tables(tmp_path, {})).isEmpty()
    assert len(calls) == 1
