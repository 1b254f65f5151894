"""Hand-computed job results for a synthetic city: four 1 km squares in a row, the last outside the city."""

from dataclasses import replace
from datetime import datetime

import pytest

from hoodreach.operators.indicators import compute_distance_distribution
from hoodreach.plans import access, catchments, population, register, router_log
from hoodreach.plans.report import indicators_by_category, publish_report_csv
from hoodreach.settings import DEFAULTS, Category
from hoodreach.streaming import answers
from tests.support import geometry, samples
from tests.support.compare import assert_same_rows

HOODS = {
    "3001": ("VELDMOOR", 100),
    "3002": ("VELDMOOR", 500),
    "3006": ("VELDMOOR", 0),
    "4001": ("ELSEWHERE", 70),
}

# Facility 2 is in 3001 and also in the buffer of 3002.
FACILITIES = {
    1: ("Therapy", 500),
    2: ("Therapy", 950),
    3: ("Clinic", 1500),
    4: ("Circle", 2500),
    5: (None, 3500),
}

# Block ID -> (population, x, y). Each ID starts with 0000 followed by the neighbourhood ID.
BLOCKS = {
    "00003001001": (100, 200, 500),
    "00003002001": (100, 1200, 500),
    "00003002002": (400, 1900, 900),
    "00003006001": (0, 2600, 500),
}


def to_lon_lat(x, y):
    return geometry.unproject(360_000 + x, 5_020_000 + y)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    routes = [
        (d, i, abs(x - fx) + abs(y - 500))
        for d, (_, x, y) in BLOCKS.items()
        for i, (_, fx) in FACILITIES.items()
    ]
    tables = {
        "hoods": [
            (
                hood_id,
                "",
                city,
                [
                    [
                        [
                            to_lon_lat(*corner)
                            for corner in samples.square(1000 * i, 0, 1000)
                        ]
                    ]
                ],
            )
            for i, (hood_id, (city, _)) in enumerate(HOODS.items())
        ],
        "hood_pop": [(hood_id, "", pop) for hood_id, (_, pop) in HOODS.items()],
        "area_links": [(f"0000{hood_id}", hood_id) for hood_id in HOODS],
        "block_pop": [(dbuid, pop) for dbuid, (pop, _, _) in BLOCKS.items()],
        "census_blocks": [(dbuid, None) for dbuid in BLOCKS],
        "facilities": [
            (i, "", kind, "", "", *to_lon_lat(x, 500)[::-1])
            for i, (kind, x) in FACILITIES.items()
        ],
        "facility_types": [("Therapy", "Counselling"), ("Clinic", "MH services")],
        "router_results": [
            (*route, route[2] * 4 // 5, datetime(2024, 3, 4)) for route in routes
        ],
    }
    return samples.write_tables(tmp_path_factory.mktemp("city"), tables)


@pytest.mark.parametrize(
    "own_category_walks, nearest_1, nearest_3, covered",
    [
        (False, "0.625,0.3,0.69,NA", "0.9,0.783,0.923,NA", "100,NA,100,NA"),
        (True, "0.992,0.3,1.13,NA", "1.217,0.525,1.355,NA", "33.333,NA,20,NA"),
    ],
)
def test_report_csv_lines(
    spark, folder, own_category_walks, nearest_1, nearest_3, covered
):
    settings = replace(
        DEFAULTS,
        categories=(Category("Counselling", "c_", (1, 3)),),
        unpublished_pattern=None,
        own_category_walks=own_category_walks,
    )
    assert [
        row.line
        for row in publish_report_csv(spark, folder, settings=settings)
        .orderBy("line_no")
        .collect()
    ] == [
        "variable,0,3001,3002,3006",
        "c_num_region,2,2,0,0",
        "c_num_per_1000_res_plus_buffer,3.333,NA,2,NA",
        f"c_dist_closest_1_popwt,{nearest_1}",
        f"c_dist_closest_3_popwt,{nearest_3}",
        f"c_pct_within_15_mins,{covered}",
    ]


# Distances in metres from each block to facilities 1 to 5. A 15-minute walk covers 1,125 m.
#   A, 100 residents:   300   750  1300  2300  3300
#   B, 100 residents:   700   250   300  1300  2300
#   C, 400 residents:  1800  1350   800  1000  2000
#   D,   0 residents:  2100  1650  1100   100   900
A, B, C, D = BLOCKS


def test_indicators_are_rounded_to_three_decimals(spark, folder):
    settings = replace(
        DEFAULTS,
        categories=(Category("Counselling", "c_", (3,)),),
        own_category_walks=True,
    )
    assert sorted(
        indicators_by_category(spark, folder, settings).drop("category").collect()
    ) == [
        ("0", 2, 3.333, 1.217, 33.333),
        ("3001", 2, 20.0, 0.525, 100.0),
        ("3002", 0, 2.0, 1.355, 20.0),
        ("3006", 0, None, None, None),
    ]


def test_percentiles_and_gini(spark, folder):
    # Gini = sum of absolute distance differences over all resident pairs / (population * total distance).
    city_gini = (100 * 100 * 50 + 100 * 400 * 500 + 100 * 400 * 550) / (600 * 375_000)
    expected = [
        ("0", 600, 800, 800, city_gini),
        ("3001", 100, 300, 300, 0.0),
        ("3002", 500, 800, 800, 100 * 400 * 550 / (500 * 345_000)),
    ]
    assert_same_rows(access.access_inequality(spark, folder), expected)


def test_percentile_is_min_distance_covering_population_share(spark):
    blocks = [
        (["x"], pop, metres)
        for pop, metres in [(50, 100), (39, 200), (1, 300), (10, 400), (0, 1)]
    ]
    blocks_df = spark.createDataFrame(
        blocks, "areas array<string>, pop bigint, distance_m bigint"
    )
    assert_same_rows(
        compute_distance_distribution(blocks_df, (50, 51, 90, 91)).drop("gini"),
        [("x", 100, 100, 200, 300, 400)],
    )


def test_facility_closure_impact_and_catchments(spark, folder):
    expected_impact = [
        ("Counselling", 1, 200, 0),
        ("Counselling", 2, 200, 0),
        ("MH services", 3, 500, 500),
    ]
    assert_same_rows(catchments.facility_closure_impact(spark, folder), expected_impact)
    expected_catchments = [
        (1, 1, 100, 300.0),
        (2, 1, 100, 250.0),
        (3, 1, 400, 800.0),
        (4, 1, 0, None),
        (5, 0, 0, None),
    ]
    assert_same_rows(catchments.facility_catchments(spark, folder), expected_catchments)


def test_shared_supply_access(spark, folder):
    # Facilities 1 to 4 serve 200, 200, 500 and 400 residents, giving supply ratios of 5, 5, 2 and 2.5 per 1,000.
    actual = [
        (row[0], row[-1])
        for row in catchments.shared_supply_access(spark, folder).collect()
    ]
    assert_same_rows(
        actual, [(A, 5.0 + 5), (B, 5.0 + 5 + 2), (C, 2 + 2.5), (D, 2 + 2.5)]
    )


def test_distances(spark, folder):
    nearest_df = access.nearest_facilities(spark, folder, k=2).filter(f"dbuid = '{B}'")
    assert_same_rows(nearest_df, [(B, 1, 2, 250), (B, 2, 3, 300)])
    expected_weighted = [
        ("0", 2, 440 / 600),
        ("3001", 2, 0.525),
        ("3002", 2, 0.775),
        ("3006", 2, None),
    ]
    assert_same_rows(
        access.weighted_nearest_distance(spark, folder, ks=[2]), expected_weighted
    )
    scoped_df = access.category_scoped_distances(spark, folder).filter(
        "k = 1 AND hood_id = '0'"
    )
    assert_same_rows(scoped_df, [("MH services", 1, "0", 600, 0.8)])


def test_coverage(spark, folder):
    coverage_df = access.coverage_by_minutes(spark, folder).filter(
        "category = 'MH services' AND hood_id = '0'"
    )
    expected_coverage = [(5, 100), (10, 100), (15, 500), (20, 600), (30, 600)]
    assert_same_rows(coverage_df.select("minutes", "covered_pop"), expected_coverage)
    expected_underserved = [
        ("Counselling", "3002", 400),
        ("MH services", "3001", 100),
        ("Support Group", "3002", 500),
    ]
    unmasked_df = access.underserved_hoods(
        spark, folder, top=1, settings=replace(DEFAULTS, masked_hoods=())
    )
    assert_same_rows(
        unmasked_df.select("category", "hood_id", "unserved_pop"), expected_underserved
    )
    streamed_df = answers.stream_hood_coverage(spark, folder).filter("hood_id = '3002'")
    assert_same_rows(
        streamed_df,
        [("Counselling", "3002", 1, 100, 20.0), ("MH services", "3002", 2, 500, 100.0)],
    )


def test_counts(spark, folder):
    assert_same_rows(
        register.count_by_category(spark, folder),
        [("Counselling", 2), ("MH services", 1), (None, 2)],
    )
    assert_same_rows(
        population.population_with_total(spark, folder).filter("hood_id = '0'"),
        [("0", 670)],
    )
    assert router_log.routing_gaps(spark, folder, needed=5).isEmpty()
    assert_same_rows(
        router_log.routing_gaps(spark, folder).filter("pop = 400"),
        [(C, "too_few", 5, 400)],
    )
