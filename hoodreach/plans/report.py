"""Build the neighbourhood access report and its underlying indicator tables."""

import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import indicators, reshape
from hoodreach.operators.containment import join_points_to_regions
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import CITY_ID, DEFAULTS, MH_SERVICES, Category, Settings
from hoodreach.sources import report_csv
from hoodreach.sources.scratch import checkpoint, resolve_output_folder
from hoodreach.sources.stores import store

COUNT = "num_region"
RATE = "num_per_1000_res_plus_buffer"
GEOGRAPHY_TABLES = ("hoods", "hood_pop", "block_pop", "area_links")
_REGISTER_TABLES = ("facilities", "facility_types", "router_results")

# Date of the report edition that covers the deliveries from March to September 2024.
EDITION_DATE = date(2024, 9, 30)


def coverage_column_name(settings: Settings) -> str:
    return f"pct_within_{settings.walk_minutes}_mins"


def _indicator_names(category: Category, settings: Settings) -> list[str]:
    return [
        COUNT,
        RATE,
        *map(indicators.distance_name, category.nearest),
        coverage_column_name(settings),
    ]


def get_published_variables(settings: Settings) -> list[str]:
    """Return the published variable names in report row order."""
    variables = (
        c.prefix + name
        for c in settings.categories
        for name in _indicator_names(c, settings)
    )
    exclude_pattern = settings.unpublished_pattern
    return [
        variable
        for variable in variables
        if exclude_pattern is None or not re.search(exclude_pattern, variable)
    ]


def publishes_coverage(settings: Settings) -> bool:
    return any(
        variable.endswith(coverage_column_name(settings))
        for variable in get_published_variables(settings)
    )


def _get_group_columns(df: DataFrame) -> list[str]:
    """Return the indicator grouping columns present in ``df``."""
    return [column for column in ("report_date", "category") if column in df.columns]


def _compute_indicators(
    frame: DataFrame,
    nearby: DataFrame,
    walks: DataFrame,
    residents: DataFrame,
    ks: Sequence[int],
    settings: Settings,
    with_coverage: bool = True,
    pairs_are_unique: bool = False,
    pairs_are_ranked: bool = False,
) -> DataFrame:
    """Compute the indicator columns for ``frame``, grouping each input by its own ``_get_group_columns``."""
    counts = indicators.count_nearby_facilities(
        nearby, {COUNT: 0, "n_nearby": settings.buffer_m}, _get_group_columns(nearby)
    )
    joined = frame.join(counts, [*_get_group_columns(nearby), "area"], "left")
    columns = [
        F.zeroifnull(COUNT).alias(COUNT),
        indicators.rate_per_residents("n_nearby", "total_pop").alias(RATE),
    ]
    if ks or with_coverage:
        max_walk_seconds = settings.walk_seconds if with_coverage else None
        access_metrics = indicators.compute_distances_and_coverage(
            walks,
            residents,
            ks,
            max_walk_seconds,
            _get_group_columns(walks),
            pairs_are_unique,
            pairs_are_ranked,
        )
        joined = joined.join(
            access_metrics, [*_get_group_columns(walks), "area"], "left"
        )
        columns += map(indicators.distance_name, ks)
    if with_coverage:
        joined = joined.join(
            indicators.sum_linked_populations(residents), "area", "left"
        )
        columns.append(
            indicators.rate_per_residents("covered_pop", "linked_pop", 100).alias(
                coverage_column_name(settings)
            )
        )
    return joined.select(*_get_group_columns(frame), "area", *columns)


def _compute_hood_indicators(
    inputs: Inputs,
    facilities: DataFrame,
    walks: DataFrame,
    with_coverage: bool = True,
    pairs_are_unique: bool = False,
    dates: Sequence[date] = (),
    pairs_are_ranked: bool = False,
) -> DataFrame:
    """Compute rounded indicators by ``category`` and ``hood_id`` for all categories and dates in a single pass."""
    settings = inputs.settings
    date_columns = ["report_date"] if dates else []
    facilities = facilities.filter(F.col("category").isin(settings.category_names))
    nearby = join_points_to_regions(
        inputs.points(facilities, *date_columns, "mh_id", "category"), inputs.city_cover
    )
    walks = walks.select(
        *date_columns,
        "dbuid",
        "mh_id",
        "distance_m",
        "time_s",
        *(["nearness"] if pairs_are_ranked else []),
    )
    if settings.own_category_walks:
        walks = walks.join(
            facilities.select(*date_columns, "mh_id", "category"),
            [*date_columns, "mh_id"],
        )
    frame = inputs.per_category(inputs.report_populations)
    if dates:
        frame = reshape.cross_join_values(frame, "report_date", dates)
    residents, ks = inputs.residents, settings.nearest
    table = _compute_indicators(
        frame,
        nearby,
        walks,
        residents,
        ks,
        settings,
        with_coverage,
        pairs_are_unique,
        pairs_are_ranked,
    )
    return reshape.round_float_columns(table).withColumnRenamed("area", "hood_id")


def _to_prefixed_long(table: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot each category's configured indicators to long format and add the category prefix to their names."""
    prefixes = F.create_map(
        *(F.lit(text) for c in settings.categories for text in (c.name, c.prefix))
    )
    variables = get_published_variables(replace(settings, unpublished_pattern=None))
    long_df = reshape.to_long(table, [*_get_group_columns(table), "hood_id"])
    variable = F.concat(prefixes[F.col("category")], "variable")
    prefixed = long_df.select(
        *_get_group_columns(table), variable.alias("variable"), "hood_id", "value"
    ).drop("category")
    return prefixed.filter(F.col("variable").isin(variables))


def _filter_published_variables(table: DataFrame, settings: Settings) -> DataFrame:
    report = _to_prefixed_long(table, settings)
    exclude_pattern = settings.unpublished_pattern
    return (
        report
        if exclude_pattern is None
        else reshape.exclude_variables(report, exclude_pattern)
    )


def build_report(
    inputs: Inputs,
    facilities: DataFrame,
    walks: DataFrame,
    pairs_are_unique: bool = False,
    dates: Sequence[date] = (),
    pairs_are_ranked: bool = False,
) -> DataFrame:
    """Build the report in long format, with columns ``variable``, ``hood_id`` and ``value``.

    ``facilities`` must have ``mh_id``, ``category``, ``lat`` and ``lon``. ``walks`` must have ``dbuid``,
    ``mh_id``, ``distance_m`` and ``time_s``, and may come from any router. If ``dates`` is given, both
    also need a ``report_date`` column, and one report is built per date.

    Set ``pairs_are_unique`` if the walks have no duplicate pairs, as with this library's routing.
    Set ``pairs_are_ranked`` to reuse the ``nearness`` rank from a k-nearest search instead of reranking.
    """
    settings = inputs.settings
    with_coverage = publishes_coverage(settings)
    table = _compute_hood_indicators(
        inputs,
        facilities,
        walks,
        with_coverage,
        pairs_are_unique,
        dates,
        pairs_are_ranked,
    )
    report = _filter_published_variables(table, settings)
    return reshape.mask_values(
        report, settings.masked_pattern, settings.masked_hoods
    ).select(*report.columns)


def load_register_inputs(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[Inputs, DataFrame, DataFrame]:
    """Return the validated inputs, facilities and walks for a report based on the register and router log."""
    inputs = Inputs(spark, folder, settings)
    inputs.check(*_REGISTER_TABLES, *GEOGRAPHY_TABLES)
    return inputs, inputs.reported, inputs["router_results"]


def _select_category_columns(
    table: DataFrame, category: Category, settings: Settings
) -> DataFrame:
    category_df = table.filter(F.col("category") == category.name).select(
        "hood_id", *_indicator_names(category, settings)
    )
    return reshape.with_prefix(category_df, category.prefix, "hood_id")


def _build_category_table(
    spark: SparkSession, data_dir: str, category: Category, settings: Settings
) -> DataFrame:
    settings = replace(settings, categories=(category,))
    return _select_category_columns(
        _compute_hood_indicators(*load_register_inputs(spark, data_dir, settings)),
        category,
        settings,
    )


def access_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the access report from the facility register and the router's distances.

    For each category, every neighbourhood and the city (ID ``"0"``) gets the number of facilities inside
    it, the facilities inside it or its buffer per 1,000 residents, and its residents' mean walking distance
    in kilometres to their k nearest facilities. Values are rounded to three decimals; rates are null
    for unpopulated areas.
    """
    report = build_report(*load_register_inputs(spark, data_dir, settings))
    return store(report, f"{resolve_output_folder(spark, out_dir)}/access_report")


def publish_report_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the report as a CSV file for ``run_date`` (default: today) and return the file's lines."""
    report = checkpoint(build_report(*load_register_inputs(spark, data_dir, settings)))
    path = report_csv.write_report(
        report,
        get_published_variables(settings),
        resolve_output_folder(spark, out_dir),
        run_date,
    )
    return report_csv.read_lines(spark, path)


def publish_edition_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the report under the fixed ``EDITION_DATE``, so that a rerun reproduces the same file."""
    return publish_report_csv(spark, data_dir, out_dir, EDITION_DATE)


def report_wide(
    spark: SparkSession,
    data_dir: str,
    page_hoods: int = reshape.HOODS_PER_PAGE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot the report to the CSV layout: one row per variable, in pages of ``page_hoods`` neighbourhoods."""
    report = checkpoint(build_report(*load_register_inputs(spark, data_dir, settings)))
    variable_order = F.array_position(
        F.lit(get_published_variables(settings)), F.col("variable")
    )
    return reshape.to_wide(report, CITY_ID, page_hoods).orderBy("page", variable_order)


def category_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: Category = MH_SERVICES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all four indicators for one category, including coverage, as prefixed, unmasked columns."""
    table = _build_category_table(spark, data_dir, category, settings)
    return store(
        table, f"{resolve_output_folder(spark, out_dir)}/{category.prefix}indicators"
    )


def masked_population_indicators(
    spark: SparkSession,
    data_dir: str,
    category: Category = MH_SERVICES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one category's indicators in long format, masked by ``masked_pattern`` and ``masked_hoods``."""
    long_df = reshape.to_long(
        _build_category_table(spark, data_dir, category, settings), ["hood_id"]
    )
    return reshape.mask_values(long_df, settings.masked_pattern, settings.masked_hoods)


def indicators_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rounded indicators with one row per category and neighbourhood, for comparing categories."""
    return _compute_hood_indicators(*load_register_inputs(spark, data_dir, settings))


def indicators_side_by_side(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every category's indicators as prefixed columns, one row per neighbourhood, for joining to a map."""
    table = checkpoint(indicators_by_category(spark, data_dir, settings))
    return reshape.join_all(
        [
            _select_category_columns(table, category, settings)
            for category in settings.categories
        ],
        "hood_id",
    )


def indicators_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all variables in the report's long format, before masking or filtering."""
    return _to_prefixed_long(
        indicators_by_category(spark, data_dir, settings), settings
    )


def unmasked_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only the published variables, without masking non-residential neighbourhoods."""
    table = _compute_hood_indicators(
        *load_register_inputs(spark, data_dir, settings), publishes_coverage(settings)
    )
    return _filter_published_variables(table, settings)


def all_cities_access(
    spark: SparkSession, data_dir: str, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the four unrounded indicators per municipality, across all facility types."""
    inputs = Inputs(spark, data_dir, settings)
    hoods = (
        inputs["hoods"]
        .filter("city IS NOT NULL")
        .selectExpr("*", "array(city) AS areas")
    )
    populations = indicators.sum_area_populations(hoods, inputs["hood_pop"])
    nearby = join_points_to_regions(
        inputs.pins, inputs.cover(hoods, "areas", settings.buffer_m)
    )
    table = _compute_indicators(
        populations,
        nearby,
        inputs["router_results"],
        inputs.residents_of(hoods),
        [k],
        settings,
    )
    return table.toDF("city", COUNT, "rate", f"dist_{k}_km", "pct")
