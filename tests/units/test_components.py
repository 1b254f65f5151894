import random

import pytest

from hoodreach.operators.components import connected_components
from tests.support import graphs


@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", "é{}".format)])
def test_finds_components_over_multiple_passes(spark, kind, name):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(600)]
    star = [(n, 1000) for n in range(1001, 1500)]
    random_edges = [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)
    ]
    edges = [
        (name(a), name(b))
        for a, b in chain + star + random_edges + chain[:50] + [(-1, -1)]
    ]
    actual = connected_components(
        spark.createDataFrame(edges, f"src {kind}, dst {kind}"), links_per_task=150
    ).collect()

    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = graphs.groups(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert len(actual) == sum(map(len, expected))
    labels = dict(actual)
    assert all(
        len({labels[node] for node in group}) == 1 and labels[min(group)] in group
        for group in expected
    )


def test_hub_split_across_batches_forms_one_component(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    actual = connected_components(
        spark.range(1, 400).selectExpr("id", "0L AS hub"), links_per_task=60
    ).collect()
    assert len(actual) == 400 and len({row.component for row in actual}) == 1


def test_empty_input_returns_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a bigint, b bigint")
    ).isEmpty()
