"""Compare each job that can be expressed in SQL with its reference query run in DuckDB."""

import pytest

from hoodreach.plans import (
    access,
    addresses,
    barriers,
    blocks,
    boundaries,
    catchments,
    matrix,
    population,
    register,
    router_log,
    walking,
)
from hoodreach.streaming import answers
from tests.support.compare import assert_same_rows

SQL_BY_JOB = {
    access.nearest_facilities: access.NEAREST_FACILITIES_SQL,
    access.distances_for_each_k: access.DISTANCES_FOR_EACH_K_SQL,
    access.weighted_nearest_distance: access.WEIGHTED_NEAREST_DISTANCE_SQL,
    access.category_scoped_distances: access.CATEGORY_SCOPED_DISTANCES_SQL,
    access.pct_within_15_mins: access.PCT_WITHIN_15_MINS_SQL,
    access.coverage_by_minutes: access.COVERAGE_BY_MINUTES_SQL,
    access.underserved_hoods: access.UNDERSERVED_HOODS_SQL,
    access.access_inequality: access.ACCESS_INEQUALITY_SQL,
    addresses.usable_addresses: addresses.USABLE_ADDRESSES_SQL,
    addresses.geocode_join: addresses.GEOCODE_JOIN_SQL,
    addresses.geocode_pin_audit: addresses.GEOCODE_PIN_AUDIT_SQL,
    barriers.barrier_detours: barriers.BARRIER_DETOURS_SQL,
    blocks.numbered_blocks: blocks.NUMBERED_BLOCKS_SQL,
    blocks.block_range: blocks.BLOCK_RANGE_SQL,
    boundaries.city_hood_names: boundaries.CITY_HOOD_NAMES_SQL,
    boundaries.prepare_hoods: boundaries.PREPARE_HOODS_SQL,
    boundaries.dissolve_cities: boundaries.DISSOLVE_CITIES_SQL,
    catchments.facility_catchments: catchments.FACILITY_CATCHMENTS_SQL,
    catchments.facility_closure_impact: catchments.FACILITY_CLOSURE_IMPACT_SQL,
    catchments.shared_supply_access: catchments.SHARED_SUPPLY_ACCESS_SQL,
    matrix.walk_matrix: matrix.WALK_MATRIX_SQL,
    population.load_inputs: population.LOAD_INPUTS_SQL,
    population.population_with_total: population.POPULATION_WITH_TOTAL_SQL,
    population.block_hood_link: population.BLOCK_HOOD_LINK_SQL,
    population.reconcile_populations: population.RECONCILE_POPULATIONS_SQL,
    register.category_join: register.CATEGORY_JOIN_SQL,
    register.count_by_category: register.COUNT_BY_CATEGORY_SQL,
    register.category_facilities: register.CATEGORY_FACILITIES_SQL,
    register.category_point_layers: register.CATEGORY_POINT_LAYERS_SQL,
    router_log.answers_with_origin: router_log.ANSWERS_WITH_ORIGIN_SQL,
    router_log.load_router_results: router_log.LOAD_ROUTER_RESULTS_SQL,
    router_log.upsert_router_results: router_log.UPSERT_ROUTER_RESULTS_SQL,
    router_log.routing_gaps: router_log.ROUTING_GAPS_SQL,
    walking.block_walk_distances: walking.BLOCK_WALK_DISTANCES_SQL,
    answers.stream_router_dedup: answers.DISTINCT_ANSWERS_SQL,
    answers.stream_nearest_facilities: answers.NEAREST_THREE_SQL,
    answers.stream_hood_coverage: answers.HOOD_COVERAGE_SQL,
    answers.stream_routing_progress: answers.ROUTING_PROGRESS_SQL,
}


def assert_matches_sql(spark, world, job):
    result = job(spark, world.folder)
    expected = world.sql(SQL_BY_JOB[job])
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, world, job):
    assert_matches_sql(spark, world, job)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_on_larger_dataset(spark, worlds, job):
    assert_matches_sql(spark, worlds("sf0.01"), job)
