"""Geocoding of free-text addresses by joining them to a gazetteer of official address points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions.text import (
    abbreviate_address,
    is_placeholder,
    normalize_text_key,
    tidied,
    strip_unit,
)
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.similarity import fuzzy_join
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import checkpoint, scratch_table

_LOCATION_COLUMNS = ["address_id", "lat", "lon"]


def filter_usable_addresses(gazetteer: DataFrame) -> DataFrame:
    """Return the gazetteer rows with a non-null address and coordinates."""
    return gazetteer.filter(
        "address IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
    )


def _with_key(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``_key`` through a generator, so that Spark does not recompute it for each filter."""
    return rows.select("*", F.explode_outer(F.array(key)).alias("_key"))


def _lowest_address_aggs() -> list[Column]:
    return [
        F.min("address_id").alias("address_id"),
        *(F.min_by(c, "address_id").alias(c) for c in ("lat", "lon")),
    ]


def build_address_index(gazetteer: DataFrame) -> DataFrame:
    """Return one row per address key, with its count of usable points and the point with the lowest id."""
    keyed = _with_key(
        filter_usable_addresses(gazetteer), normalize_text_key("address")
    ).filter("_key != ''")
    return keyed.groupBy("_key").agg(
        F.count("*").alias("n_candidates"), *_lowest_address_aggs()
    )


def geocode(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``matched``, ``n_candidates``, ``address_id``, ``lat`` and ``lon`` for each row's ``address``.

    Matching is exact except for case, punctuation and whitespace. Unmatched rows are kept.
    """
    joined = skew_join(
        _with_key(rows, normalize_text_key("address")), index, ["_key"], "left"
    )
    match_columns = [
        F.expr("address_id IS NOT NULL AS matched"),
        F.expr("zeroifnull(n_candidates) AS n_candidates"),
    ]
    return joined.select(*rows.columns, *match_columns, *_LOCATION_COLUMNS)


def _fuzzy_match_keys(
    unmatched: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``_key``, ``edits`` and the best match's location for each ``_key`` with a match within ``max_edits``.

    The first token, normally the house number, must match exactly. A common prefix does not affect edit
    distance, so only the distinct streets are compared and the numbers are joined back afterwards.
    Both inputs are read several times.
    """

    def split_key(keyed: DataFrame, street_col: str) -> DataFrame:
        number = "substring_index(_key, ' ', 1)"
        return keyed.selectExpr(
            "*",
            f"{number} AS _number",
            f"substring(_key, length({number}) + 1) AS {street_col}",
        )

    houses = split_key(index.select("_key", *_LOCATION_COLUMNS), "_street")
    queries = split_key(unmatched.select("_key"), "_typed")
    street_matches = fuzzy_join(
        queries.select("_typed").distinct(),
        "_typed",
        houses.select("_street").distinct(),
        "_street",
        max_edits,
    )
    candidates = skew_join(queries.distinct(), street_matches, ["_typed"]).join(
        houses.drop("_key"), ["_number", "_street"]
    )
    return top_per_group(candidates, ["_key"], ["edits", "address_id"]).select(
        "_key", "edits", *_LOCATION_COLUMNS
    )


def fuzzy_match_addresses(
    rows: DataFrame, index: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return rows with no exact match, adding the best fuzzy match's ``address_id``, ``edits``, ``lat`` and ``lon``.

    The best match has the same first token and the smallest edit distance. Ties go to the lowest id.
    """
    index = checkpoint(index)
    unmatched = checkpoint(
        _with_key(rows, normalize_text_key("address"))
        .filter("_key != ''")
        .join(index, "_key", "anti")
    )
    joined = skew_join(
        unmatched, _fuzzy_match_keys(unmatched, index, max_edits), ["_key"], "left"
    )
    return joined.select(*rows.columns, "address_id", "edits", "lat", "lon")


def geocode_untidy(rows: DataFrame, index: DataFrame, max_edits: int = 2) -> DataFrame:
    """Add ``matched``, ``located_by``, ``address_id``, ``lat`` and ``lon``, using progressively looser matching.

    All coordinates come from official address points. ``located_by`` is the first strategy that matches:

    - ``exact``: as in ``geocode``;
    - ``tidied``: an exact match after stripping a leading unit and abbreviating the street type;
    - ``fuzzy``: the tidied address within ``max_edits`` edits, as in ``fuzzy_match_addresses``;
    - ``none``: the row is kept, with null coordinates.

    Each distinct address is looked up only once. ``rows`` is read twice.
    """
    keyed = _with_key(rows, normalize_text_key("address"))
    index = scratch_table(index.select("_key", *_LOCATION_COLUMNS))
    variants = keyed.selectExpr("_key AS _given").distinct()
    variants = variants.select(
        "_given",
        F.posexplode(F.array("_given", tidied("_given"))).alias("_way", "_key"),
    )
    lookups = skew_join(variants.filter("_key != ''"), index, ["_key"], "left")
    # Keep the first variant found in the index, falling back to the tidied one.
    lookups = lookups.filter("address_id IS NOT NULL OR _way = 1")
    lookups = scratch_table(top_per_group(lookups, ["_given"], ["_way"]))
    unmatched = lookups.filter("address_id IS NULL").selectExpr(
        "_given", "2 AS _way", "_key"
    )
    fuzzy_matches = skew_join(
        unmatched,
        _fuzzy_match_keys(unmatched, index, max_edits).drop("edits"),
        ["_key"],
    )
    matches = (
        lookups.filter("address_id IS NOT NULL")
        .unionByName(fuzzy_matches)
        .selectExpr("_given AS _key", "_way", *_LOCATION_COLUMNS)
    )
    located_by = F.expr(
        "array('exact', 'tidied', 'fuzzy', 'none')[coalesce(_way, 3)] AS located_by"
    )
    is_matched = F.expr("address_id IS NOT NULL AS matched")
    return skew_join(keyed, matches, ["_key"], "left").select(
        *rows.columns, is_matched, located_by, *_LOCATION_COLUMNS
    )


def _parse_address_key(rows: DataFrame, key: Column, street_col: str) -> DataFrame:
    """Split an address key into its house ``_number``, if any, and the remainder in ``street_col``."""
    number_pattern = r"^(\\d{1,9})\\p{L}?(?: |$)"
    return _with_key(rows, key).selectExpr(
        *rows.columns,
        f"try_cast(regexp_extract(_key, '{number_pattern}') AS bigint) AS _number",
        f"regexp_replace(_key, '{number_pattern}', '') AS {street_col}",
    )


def _match_streets(queries: DataFrame, houses: DataFrame, max_edits: int) -> DataFrame:
    """Match each ``_typed`` street to every ``_street`` with the same postal form, falling back to fuzzy matches."""
    queries = queries.select("_typed").distinct()
    streets = checkpoint(
        houses.select("_street")
        .distinct()
        .withColumn("_postal", abbreviate_address("_street"))
    )
    is_equal = F.col("_typed") == F.col("_postal")
    exact_matches = queries.join(streets, is_equal).withColumn("edits", F.lit(0))
    fuzzy_matches = fuzzy_join(
        queries.join(streets, is_equal, "anti"), "_typed", streets, "_postal", max_edits
    )
    return exact_matches.unionByName(fuzzy_matches).drop("_postal")


def _interpolate_addresses(queries: DataFrame, houses: DataFrame) -> DataFrame:
    """Interpolate coordinates for each ``_street`` and ``_number`` from the next lower and higher known houses.

    Both inputs have one row per distinct house number, so a window partition is bounded by the size of a street.
    """
    street_houses = houses.join(queries, "_street", "semi")
    reference_points = street_houses.select(
        "_street", "_number", F.struct("_number", "lat", "lon").alias("_house")
    )
    street_window = Window.partitionBy("_street").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    interpolation = "_below.{0} + (_above.{0} - _below.{0}) * (_number - _below._number) / (_above._number - _below._number)"
    return (
        reference_points.unionByName(queries, allowMissingColumns=True)
        .withColumn(
            "_below",
            F.last("_house", ignorenulls=True).over(
                street_window.orderBy(F.asc("_number"))
            ),
        )
        .withColumn(
            "_above",
            F.last("_house", ignorenulls=True).over(
                street_window.orderBy(F.desc("_number"))
            ),
        )
        .filter("_house IS NULL")
        .selectExpr(
            *queries.columns,
            "IF(_below IS NULL OR _above IS NULL, 'street_end', 'interpolated') AS precision",
            *(
                f"coalesce({interpolation.format(c)}, _below.{c}, _above.{c}) AS {c}"
                for c in ("lat", "lon")
            ),
        )
    )


def geocode_freeform(
    rows: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add ``precision``, ``edits``, ``address_id``, ``lat`` and ``lon`` for free-form addresses.

    Units are stripped, street types are abbreviated, and up to ``max_edits`` edits are allowed in the
    street and locality. The street with the fewest edits is selected. ``precision`` is, from best to worst:

    - ``house``: the number is in the gazetteer, identified by ``address_id``;
    - ``interpolated``: linearly interpolated between the next lower and higher known numbers;
    - ``street_end``: outside the range of known numbers, so snapped to the nearest one;
    - ``street``: no number was given, so placed at the bounding box centre of the street's houses;
    - ``unmatched``, or ``placeholder`` if the text is not an address: null coordinates.
    """
    points = _parse_address_key(
        filter_usable_addresses(gazetteer), normalize_text_key("address"), "_street"
    ).filter("_street != ''")
    houses = checkpoint(
        points.groupBy("_street", "_number").agg(*_lowest_address_aggs())
    )
    parsed = _parse_address_key(
        rows, abbreviate_address(normalize_text_key(strip_unit("address"))), "_typed"
    )
    parsed = checkpoint(parsed.withColumn("_placeholder", is_placeholder("address")))
    queries = (
        parsed.filter("NOT _placeholder AND _typed != ''")
        .select("_typed", "_number")
        .distinct()
    )
    street_matches = _match_streets(queries, houses, max_edits)
    candidates = checkpoint(
        skew_join(queries, street_matches, ["_typed"]).join(
            houses, ["_street", "_number"], "left"
        )
    )

    house_matches = candidates.filter("address_id IS NOT NULL").withColumn(
        "precision", F.lit("house")
    )
    street_only = candidates.filter("address_id IS NULL").drop(*_LOCATION_COLUMNS)
    has_number = "_number IS NOT NULL"
    street_centres = houses.join(street_only, "_street", "semi").groupBy("_street")
    street_centres = street_centres.agg(
        *(F.expr(f"(min({c}) + max({c})) / 2 AS {c}") for c in ("lat", "lon"))
    )
    geocoded = house_matches.unionByName(
        _interpolate_addresses(
            street_only.filter(has_number), houses.filter(has_number)
        ).unionByName(
            skew_join(street_only, street_centres, ["_street"]).withColumn(
                "precision", F.lit("street")
            )
        ),
        allowMissingColumns=True,
    )

    join_key = F.struct("_typed", "_number").alias("_request")
    precision_rank = F.expr(
        "array_position(array('house', 'interpolated', 'street_end', 'street'), precision)"
    )
    best_matches = top_per_group(
        geocoded, ["_typed", "_number"], ["edits", precision_rank, "_street"]
    )
    best_matches = best_matches.select(
        join_key, "precision", "edits", *_LOCATION_COLUMNS
    )
    precision = F.expr(
        "coalesce(precision, IF(_placeholder, 'placeholder', 'unmatched')) AS precision"
    )
    return skew_join(
        parsed.select("*", join_key), best_matches, ["_request"], "left"
    ).select(*rows.columns, precision, "edits", *_LOCATION_COLUMNS)


def geocode_unmatched(geocoded: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``precision`` to the output of ``geocode``, retrying its unmatched rows with ``geocode_freeform``."""
    geocoded = checkpoint(geocoded)
    retried = geocode_freeform(
        geocoded.filter("NOT matched").drop(*_LOCATION_COLUMNS), gazetteer
    ).drop("edits")
    exact_matches = geocoded.filter("matched").withColumn("precision", F.lit("exact"))
    return exact_matches.unionByName(
        retried.withColumn("matched", F.col("lat").isNotNull())
    )
