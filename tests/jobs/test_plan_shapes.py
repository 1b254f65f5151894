"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from hoodreach.plans import (
    access,
    addresses,
    blocks,
    boundaries,
    catchments,
    report,
    supply,
    walking,
)
from hoodreach.plans.inputs import Inputs
from tests.support.compare import final_plan


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "job",
    [
        report.all_cities_access,
        supply.buffer_sensitivity,
        access.coverage_by_minutes,
        catchments.shared_supply_access,
        addresses.fuzzy_geocode,
        addresses.reverse_geocode,
        blocks.clean_block_shapes,
        boundaries.point_in_hood_join,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, rough, job
):
    assert not re.findall(
        "Cartesian|Broadcast|SinglePartition|EvalPython|MapIn",
        final_plan(job(spark, rough.folder)),
    )


def test_report_scans_router_results_once_with_column_pruning_and_filter_pushdown(
    spark, rough
):
    plan = final_plan(report.unmasked_report(spark, rough.folder))
    (scan,) = find_table_scans(plan, "router_results")
    assert "ReadSchema: struct<dbuid:string,mh_id:bigint,distance_m:bigint>" in scan
    assert all(
        "EqualTo(city,VELDMOOR)" in scan for scan in find_table_scans(plan, "hoods")
    )


@pytest.mark.parametrize("job", [report.category_indicators, report.all_cities_access])
def test_distances_and_coverage_share_one_router_results_scan(
    spark, rough, monkeypatch, job
):
    monkeypatch.setattr(report, "store", lambda df, path: df)
    assert (
        len(find_table_scans(final_plan(job(spark, rough.folder)), "router_results"))
        == 1
    )


def test_time_limit_filter_is_pushed_down(spark, rough):
    (scan,) = find_table_scans(
        final_plan(access.coverage_by_minutes(spark, rough.folder)), "router_results"
    )
    assert "LessThanOrEqual(time_s,1800)" in scan


def test_routed_pairs_are_never_shuffled(spark, rough):
    inputs = Inputs(spark, rough.folder)
    post_routing_plan, _ = final_plan(
        walking.walks_to(inputs, inputs["facilities"], "mh_id")
    ).split("MapInArrow")
    assert "Exchange" not in post_routing_plan
