import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoodreach.functions.numbers import format_decimal
from hoodreach.operators import reshape
from hoodreach.operators.models import classify_texts
from hoodreach.operators.ordering import (
    number_rows,
    slice_rows,
    stratified_sample,
    top_per_group,
)
from hoodreach.operators.skew import with_group_totals
from hoodreach.settings import Category, Settings
from tests.support.compare import assert_same_rows, final_plan

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_numbers_are_consecutive_across_range_partitions(spark, configured):
    configured(MANY_PARTITIONS)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), value)
        for value in rng.sample(range(500), 500)
    ]
    df = spark.createDataFrame(rows, "kind string, value int")
    assert_same_rows(
        number_rows(df, ["value"], "no"),
        [(value + 1, kind, value) for kind, value in rows],
    )
    assert [
        row.value for row in slice_rows(df, ["value"], 3, 5).orderBy("row_id").collect()
    ] == [2, 3, 4]

    groups = [
        sorted(row for row in rows if row[0] == kind) for kind in ("hot", "cold", None)
    ]
    expected = [
        (row_number, *row, len(group))
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        number_rows(df, ["value"], "no", within=["kind"], group_size="of"), expected
    )


def test_stratified_sample_depends_on_seed_not_partitioning(spark):
    population_df = spark.range(201).selectExpr("id", "id div 100 AS stratum")

    def collect_sample(df, seed):
        return sorted(stratified_sample(df, ["stratum"], "id", 0.07, seed).collect())

    baseline = collect_sample(population_df, 1)
    assert Counter(row.stratum for row in baseline) == {0: 7, 1: 7, 2: 1}
    assert (
        baseline
        == collect_sample(population_df.repartition(5), 1)
        != collect_sample(population_df, 2)
    )
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(population_df, ["stratum"], "id", 0, 1)


def test_skewed_key_is_split_across_tasks(spark, configured):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    configured(MANY_PARTITIONS | skew_conf)
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 20 = 0, id, 7) AS key", "xxhash64(id) AS payload"
    )
    totals_df = (
        with_group_totals(df, ["key"], F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max("payload"), F.max("n"))
    )
    assert "skew=true" in final_plan(totals_df)


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = final_plan(
        top_per_group(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan.split("Exchange")[-1]


def test_rounds_half_even_despite_float_error_and_formats_as_plain_decimal(spark):
    expected = {
        0.5005: "0.5",
        0.5015: "0.502",
        1.2345000000000002: "1.234",
        100.0: "100",
        12345678.05: "12345678.05",
    }
    expected |= {0.0: "0", -0.0001: "0", 0.00050001: "0.001", None: None}
    rounded_df = reshape.round_float_columns(
        spark.createDataFrame(list(enumerate(expected)), "id int, value double")
    )
    assert_same_rows(
        rounded_df.select("id", format_decimal(F.col("value"))),
        list(enumerate(expected.values())),
    )


def test_reshaping_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("3001", 2, 1.5), ("x.y", None, 2.5)], "hood_id string, n int, pct double"
    )
    long_df = reshape.to_long(reshape.with_prefix(df, "a.", "hood_id"), ["hood_id"])
    masked_df = reshape.mask_values(long_df, "pct", [3001, 3002])
    expected = [
        ("a.n", 1, ["x.y", "3001"], [None, 2.0]),
        ("a.pct", 1, ["x.y", "3001"], [2.5, None]),
    ]
    assert_same_rows(reshape.to_wide(masked_df, first_hood="x.y"), expected)
    assert reshape.exclude_variables(long_df, "pct").count() == 2
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        reshape.to_wide(long_df.union(long_df), first_hood="0").collect()


def test_to_wide_paginates_neighbourhoods_without_losing_cells(spark):
    hoods_df = spark.range(12_345).selectExpr(
        "string(id) AS hood_id", "id / 2 AS value"
    )
    long_df = reshape.cross_join_values(hoods_df, "variable", ["a", "b"])
    pages = (
        reshape.to_wide(long_df, first_hood="77").orderBy("variable", "page").collect()
    )
    assert [len(page.hood_ids) for page in pages] == ([1000] * 12 + [345]) * 2
    ordered_ids = ["77", *sorted(str(i) for i in range(12_345) if i != 77)]
    cells = [
        (page.variable, *cell)
        for page in pages
        for cell in zip(page.hood_ids, page["values"], strict=True)
    ]
    assert cells == [
        (variable, hood_id, int(hood_id) / 2)
        for variable in "ab"
        for hood_id in ordered_ids
    ]


@pytest.mark.parametrize(
    "training, expected", [("false", (None, None)), ("id = 0", ("only", 1.0))]
)
def test_classify_texts_handles_insufficient_training_data(spark, training, expected):
    df = spark.range(2).selectExpr(
        "id", "IF(id = 0, NULL, 'unseen words') AS text", "'only' AS label"
    )
    predictions_df = classify_texts(df, ["text"], "label", F.expr(training))
    assert_same_rows(predictions_df.select("prediction", "confidence"), [expected] * 2)


def test_settings_are_validated():
    assert Category("a", "a_", [5, 1, 5]).nearest == (1, 5)
    with pytest.raises(ValueError, match="at least 1"):
        Category("a", "a_", (0,))
    with pytest.raises(ValueError, match="own prefix"):
        Settings(categories=(Category("a", "x_"), Category("b", "x_")))
    with pytest.raises(ValueError, match="buffer_m"):
        Settings(buffer_m=-1)
