from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from math import dist
from statistics import median

import pyarrow.parquet as pq

from hoodreach.operators import skew
from hoodreach.plans import router_log
from hoodreach.sources.tables import declared_schema
from tests.support import samples
from tests.support.compare import assert_same_rows, final_plan


def trips(world):
    return [
        (dbuid, mh_id, metres, dist(world.centroids[dbuid], world.pins[mh_id]))
        for dbuid, facilities in world.least(world.router_results).items()
        for mh_id, metres in facilities.items()
        if dbuid in world.centroids and mh_id in world.pins
    ]


def test_route_detour_audit(spark, world):
    expected = [
        (*trip, "too_short") for trip in trips(world) if trip[2] < trip[3] - 100
    ]
    expected += [
        (*trip, "detour") for trip in trips(world) if trip[2] > 3 * trip[3] + 100
    ]
    assert_same_rows(
        router_log.route_detour_audit(spark, world.folder), expected, tolerance=1e-5
    )


def test_predicts_distances_for_held_out_pairs(spark, world):
    result = router_log.predict_walk_distance(spark, world.folder).collect()
    held_out = [trip for trip in trips(world) if trip[2] > 0 and trip[0].endswith("3")]
    assert_same_rows([row[:4] for row in result], held_out, tolerance=1e-5)
    assert all(0 <= row.predicted_m < float("inf") for row in result)


def test_distance_model_outperforms_straight_line_baseline(spark, data_root):
    result = router_log.predict_walk_distance(spark, f"{data_root}/sf0.001").collect()
    model_error = median(abs(row.predicted_m / row.distance_m - 1) for row in result)
    baseline_error = median(abs(row.straight_m / row.distance_m - 1) for row in result)
    assert model_error <= 0.08 < baseline_error


def test_approx_distance_quantiles(spark, world):
    hood_by_dauid = dict(world.area_links)
    distances = defaultdict(list)
    for row in world.router_results:
        hood_id = hood_by_dauid.get((row.dbuid or "")[:8])
        if row.distance_m is not None and hood_id in world.areas:
            distances[hood_id].append(row.distance_m)
            distances["0"].append(row.distance_m)
    result = router_log.approx_distance_quantiles(spark, world.folder).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(area, len(values)) for area, values in distances.items()],
    )
    for area, n_rows, *estimates in result:
        values = sorted(distances[area])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            first = bisect_left(values, estimate) + 1
            last = bisect_right(values, estimate)
            tol = 0.005 * n_rows + 1
            assert first <= last and first - tol <= quantile * n_rows <= last + tol


def test_approx_routed_pairs(spark, world):
    by_day = defaultdict(list)
    for row in world.router_results:
        if None not in row[:3]:
            by_day[row.routed_at.date()].append(row[:2])
    result = sorted(router_log.approx_routed_pairs(spark, world.folder).collect())
    seen = set()
    assert [row[:2] for row in result] == [
        (day, len(pairs)) for day, pairs in sorted(by_day.items())
    ]
    for day, _, *estimates in result:
        seen.update(by_day[day])
        for estimate, exact in zip(
            estimates,
            (len(set(by_day[day])), len(seen), len({dbuid for dbuid, _ in seen})),
        ):
            assert abs(estimate - exact) <= max(3, 0.03 * exact)


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    monday = datetime(2024, 3, 4, 23, 59)
    tuesday = datetime(2024, 3, 5)
    initial = [
        ("a", 1, 5, 5, monday),
        (None, 1, 5, 5, monday),
        ("a", 1, 5, 5, tuesday),
        ("a", None, 5, 5, tuesday),
    ]
    corrected = [
        ("b", 1, 5, 5, monday),
        ("b", 1, None, 5, tuesday),
        ("b", 2, 5, None, tuesday),
    ]
    out = tmp_path / "out"
    router_log.load_router_results(
        spark, samples.write_tables(tmp_path / "a", {"router_results": initial}), out
    )
    folder = samples.write_tables(tmp_path / "b", {"router_results": corrected})
    reloaded = router_log.load_router_results(spark, folder, out, date(2024, 3, 5))
    assert_same_rows(reloaded, [(tuesday.date(), "accepted", 2)])
    accepted, quarantined = (
        spark.read.parquet(str(out / name))
        for name in ("router_accepted", "router_quarantine")
    )
    assert_same_rows(accepted.drop("routed_day"), [initial[0], *corrected[1:]])
    assert_same_rows(quarantined.drop("routed_day"), [(*initial[1], "no_origin")])


def test_upsert_is_idempotent_and_order_independent(spark, rough, tmp_path):
    router_df = spark.read.schema(declared_schema("router_results")).parquet(
        f"{rough.folder}/router_results.parquet"
    )
    log = router_log.open_answer_log(spark, str(tmp_path), compact_every=2)
    for remainder in (2, 0, 1, 2):
        router_log.upsert_answers(
            log, router_df.filter(f"day(routed_at) % 3 = {remainder}")
        )
    assert_same_rows(
        log.read(router_log.CURRENT_ANSWERS),
        rough.sql(router_log.UPSERT_ROUTER_RESULTS_SQL).fetchall(),
    )


def test_rerun_upserts_only_late_arriving_results(spark, tmp_path):
    def make_timestamp(day):
        return datetime(2024, 3, day, 12)

    def count_commits():
        return len(list(out.glob("*/_commits/[0-9]*")))

    initial = [
        ("a", 1, 100, 80, make_timestamp(12)),
        ("b", 1, 50, 40, make_timestamp(14)),
        ("c", 1, 70, 60, make_timestamp(15)),
    ]
    late = [
        ("a", 1, 111, 90, make_timestamp(13)),
        ("d", 2, 5, 4, make_timestamp(12)),
        ("b", 1, 45, None, make_timestamp(14)),
    ]
    folder = samples.write_tables(tmp_path / "in", {"router_results": initial})
    out = tmp_path / "out"
    assert_same_rows(router_log.upsert_router_results(spark, folder, out), initial)
    assert count_commits() == 3

    samples.add_file(folder, "router_results", late)
    for out_dir in (out, tmp_path / "fresh", out):
        assert_same_rows(
            router_log.upsert_router_results(spark, folder, out_dir),
            [*late, initial[2]],
        )
        assert count_commits() == 5


def test_upsert_scales_partition_count_to_bound_sort_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "SORTED_ROWS_PER_TASK", 100)
    initial = [(str(i), i % 7, i, i, datetime(2024, 3, 1)) for i in range(1200)]
    updates = [
        (dbuid, mh_id, 1, None, datetime(2024, 3, 15))
        for dbuid, mh_id, *_ in initial[:300]
    ]
    folder = samples.write_tables(
        tmp_path / "in", {"router_results": initial + updates}
    )
    current = router_log.upsert_router_results(spark, folder, tmp_path / "out")
    assert_same_rows(current, updates + initial[300:])
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("out/*/current/*/part-*")
        )
        <= 150
    )
    assert "Sort" not in final_plan(current).split("Exchange")[-1]
    assert current.rdd.getNumPartitions() >= 15
