"""Lightweight models for imputing missing facility categories and the distances of unrouted walks."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.functions.literals import double
from hoodreach.functions.segments import length
from hoodreach.functions.text import normalize_text_key
from hoodreach.sources.scratch import checkpoint

_NUM_HASH_FEATURES = 2**16
_NUM_SECTORS = 12
_MAX_DISTANCE_BAND = 40
_MIN_SAMPLES = 20


def classify_texts(
    df: DataFrame, text_cols: list[str], label_col: str, is_training: Column
) -> DataFrame:
    """Replace ``text_cols`` with a ``prediction`` of ``label_col`` and its ``confidence``.

    The model is naive Bayes on word presence, so a long, repetitive text carries no more weight
    than a short one. Both outputs are null if there are no training rows.
    """
    passthrough_cols = [column for column in df.columns if column not in text_cols]
    words = F.array_distinct(
        F.split(normalize_text_key(F.concat_ws(" ", *text_cols)), " ")
    )
    examples = checkpoint(df.select(*passthrough_cols, words.alias("words")))
    if examples.filter(is_training).isEmpty():
        return examples.selectExpr(
            *passthrough_cols,
            "string(NULL) AS prediction",
            "double(NULL) AS confidence",
        )

    examples = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(examples)
    training = examples.filter(is_training)
    label_indexer = StringIndexer(
        inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc"
    ).fit(training)
    model = NaiveBayes(labelCol="_label", smoothing=0.1).fit(
        label_indexer.transform(training)
    )
    return model.transform(examples).select(
        *passthrough_cols,
        F.lit(list(label_indexer.labelsArray[0]))[
            F.col("prediction").cast("int")
        ].alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_bearing_and_band(trips: DataFrame) -> DataFrame:
    trips = trips.withColumn("straight_m", F.expr(length("dx", "dy")))
    return trips.selectExpr(
        "*",
        f"pmod(floor(atan2(dy, dx) * {double(_NUM_SECTORS / math.pi)}), {_NUM_SECTORS}) AS _sector",
        f"least(floor(2 * log2(1 + straight_m)), {_MAX_DISTANCE_BAND}) AS _band",
    )


def fit_circuity(trips: DataFrame) -> DataFrame:
    """Fit the ratio of walking distance to straight-line distance from ``dx``, ``dy`` and ``distance_m``.

    A street grid lengthens diagonal trips, and the walk to the first intersection affects short trips
    most, so the model is the median ratio by bearing and distance band. Medians are robust to outliers.
    The result has a ratio for each bucket with enough samples, and for the coarser rollup levels.
    """
    ratios = (
        _with_bearing_and_band(trips)
        .groupBy(
            "_band",
            "_sector",
            F.expr("rint(200 * ln(distance_m / (1 + straight_m))) AS _log_ratio"),
        )
        .count()
        .rollup("_band", "_sector")
        .agg(
            F.expr("exp(percentile(_log_ratio, 0.5, count) / 200) AS ratio"),
            F.sum("count").alias("examples"),
        )
        .filter(f"examples >= {_MIN_SAMPLES} OR _band IS NULL")
    )
    return ratios.selectExpr("_band", "_sector", "ratio")


def predict_distance(trips: DataFrame, circuity: DataFrame) -> DataFrame:
    """Add ``straight_m`` and ``predicted_m`` for ``dx`` and ``dy``, using a model from ``fit_circuity``."""
    # Safe to collect: the model has at most one row per sector and band, a few hundred in total.
    fitted_ratios = {(row._band, row._sector): row.ratio for row in circuity.collect()}
    ratios = [
        fitted_ratios.get((band, sector))
        or fitted_ratios.get((band, None))
        or fitted_ratios.get((None, None))
        or 1.0
        for band in range(_MAX_DISTANCE_BAND + 1)
        for sector in range(_NUM_SECTORS)
    ]
    ratio = f"array({', '.join(map(double, ratios))})[_band * {_NUM_SECTORS} + _sector]"
    predicted = _with_bearing_and_band(trips).withColumn(
        "predicted_m", F.expr(f"(1 + straight_m) * {ratio}")
    )
    return predicted.drop("_sector", "_band")
