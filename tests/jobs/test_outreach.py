import numpy as np

from hoodreach.plans import outreach
from tests.support import graphs
from tests.support.compare import assert_same_rows


def test_service_deserts(spark, world):
    first_block_by_vertex, edges = {}, []
    for dbuid, shape in world.census_blocks:
        if dbuid in world.unserved:
            vertices = (
                vertex for polygon in shape or [] for ring in polygon for vertex in ring
            )
            edges += [
                (dbuid, first_block_by_vertex.setdefault(vertex, dbuid))
                for vertex in vertices
            ]
    expected = []
    for component in graphs.groups(world.unserved, edges):
        summary = (
            min(component),
            len(component),
            sum(world.unserved[dbuid] for dbuid in component),
        )
        expected += [(dbuid, *summary) for dbuid in component]
    assert_same_rows(outreach.service_deserts(spark, world.folder), expected)


def test_choose_new_sites(spark, world):
    points = {
        dbuid: world.centroids[dbuid]
        for dbuid in world.unserved
        if dbuid in world.centroids
    }
    expected = graphs.greedy_cover(
        world.nearest(points, points, k=len(points), radius_m=1125), world.unserved, 10
    )
    assert_same_rows(outreach.choose_new_sites(spark, world.folder), expected)


def test_cluster_unserved_residents(spark, world):
    zones_df = outreach.cluster_unserved_residents(spark, world.folder)
    blocks_with_centroid = world.unserved.keys() & world.centroids.keys()
    expected = [
        (dbuid, world.unserved[dbuid], *world.centroids[dbuid])
        for dbuid in blocks_with_centroid
    ]
    assert_same_rows(zones_df.select("dbuid", "pop", "x", "y"), expected)
    if not expected:
        return
    zones_pdf = zones_df.toPandas()
    pop, points, centres = (
        zones_pdf[c].to_numpy() for c in ("pop", ["x", "y"], ["centre_x", "centre_y"])
    )
    assert set(zones_pdf.zone) <= set(range(1, 21))
    for zone in set(zones_pdf.zone):
        zone_mask = (zones_pdf.zone == zone).to_numpy()
        assert (
            abs(
                centres[zone_mask]
                - np.average(points[zone_mask], axis=0, weights=pop[zone_mask])
            ).max()
            < 0.01
        )
    dist_to_assigned = np.hypot(*(points - centres).T)
    dist_to_nearest = np.min(
        [np.hypot(*(points - centre).T) for centre in np.unique(centres, axis=0)],
        axis=0,
    )
    assert pop[dist_to_assigned <= dist_to_nearest].sum() >= 0.98 * pop.sum()
    assert pop @ dist_to_assigned**2 <= 0.1 * (
        pop @ ((points - np.average(points, axis=0, weights=pop)) ** 2).sum(1)
    )


def test_zones_do_not_depend_on_partitioning(spark, rough, configured):
    baseline_rows = outreach.cluster_unserved_residents(spark, rough.folder).collect()
    configured(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(
        outreach.cluster_unserved_residents(spark, rough.folder), baseline_rows
    )
