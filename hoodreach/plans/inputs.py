"""Access to the input tables in a data directory, plus derived views shared across jobs."""

import threading
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import coordinates
from hoodreach.operators.containment import Cover, build_tile_cover
from hoodreach.operators.edges import extract_boundary_edges, measure_shapes
from hoodreach.operators.geocoding import (
    build_address_index,
    geocode,
    geocode_untidy,
    geocode_unmatched,
)
from hoodreach.operators.indicators import sum_area_populations
from hoodreach.operators.reshape import cross_join_values
from hoodreach.operators.skew import skew_join
from hoodreach.operators.study_area import build_union_outline
from hoodreach.operators.validity import repair_shapes
from hoodreach.session import run_concurrently
from hoodreach.settings import CITY_ID, DEFAULTS, Settings
from hoodreach.sources import stores, tables
from hoodreach.sources.workbook_folder import read_folder
from hoodreach.sources.workbooks import parse_deliveries

# A block id is prefixed with its census area id.
DAUID_EXPR = "substring(dbuid, 1, 8) AS dauid"


class Inputs:
    """Lazily loaded input tables. ``inputs["hoods"]`` returns a table's declared columns, validated on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self._tables: dict[str, DataFrame] = {}
        self._city_cover: Cover | None = None
        self._cover_lock = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        self.check(name)
        return self._tables[name].select(*tables.SCHEMAS[name])

    def path(self, name: str) -> str:
        if name == "workbooks" and self.settings.workbook_folder:
            return str(self.settings.workbook_folder)
        return tables.table_path(self.data_dir, name)

    def check(self, *names: str) -> None:
        """Validate table schemas up front, raising a single ``SchemaError`` that lists every failure."""

        def try_load_table(name: str) -> str | None:
            try:
                self._tables[name] = tables.read_table(self.spark, self.data_dir, name)
            except tables.SchemaError as exc:
                return str(exc)

        errors = run_concurrently(
            self.spark,
            *(
                partial(try_load_table, name)
                for name in names
                if name not in self._tables
            ),
        )
        if any(errors):
            raise tables.SchemaError("\n".join(filter(None, errors)))

    def fingerprint(self, names: Sequence[str], *parameters: object) -> str:
        """Return a fingerprint that changes when any of the tables' files or any parameter changes."""
        return stores.fingerprint(
            self.spark, [self.path(name) for name in names], *parameters
        )

    def with_extras(self, name: str) -> DataFrame:
        """Return a table including any columns not declared in its schema."""
        self.check(name)
        return self._tables[name]

    def spread(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Distribute a table, or its subset ``df``, across partitions for heavy processing; see ``tables.spread``."""
        return tables.spread(self[name] if df is None else df, self.path(name))

    @cached_property
    def city_hoods(self) -> DataFrame:
        """The city's neighbourhoods, each rolling up to two ``areas``: itself and the city."""
        hoods = self["hoods"].filter(
            (F.col("city") == self.settings.city) & (F.col("hood_id") != CITY_ID)
        )
        return hoods.selectExpr("*", f"array(hood_id, '{CITY_ID}') AS areas")

    @cached_property
    def report_areas(self) -> DataFrame:
        """Every ``area`` in the report. The city is included even if it has no neighbourhoods."""
        return self.city_hoods.selectExpr("hood_id AS area").union(
            self.spark.sql(f"SELECT '{CITY_ID}'")
        )

    @cached_property
    def report_populations(self) -> DataFrame:
        """The report's areas with their published ``total_pop``."""
        city_row = self.spark.sql(f"SELECT string(NULL), array('{CITY_ID}')")
        return sum_area_populations(
            self.city_hoods.select("hood_id", "areas").union(city_row), self["hood_pop"]
        )

    def per_category(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every reported ``category``."""
        return cross_join_values(df, "category", self.settings.category_names)

    def cover(self, hoods: DataFrame, key: str, radius_m: float = 0.0) -> Cover:
        """Build a tile cover of the neighbourhoods for ``join_points_to_regions``."""
        return build_tile_cover(
            extract_boundary_edges(
                self.spread("hoods", hoods), [key], self.settings.plane
            ),
            [key],
            radius_m,
        )

    @property
    def city_cover(self) -> Cover:
        """Tile cover of the city's buffered neighbourhoods, keyed by ``areas``. Built on first access; thread-safe."""
        with self._cover_lock:
            if self._city_cover is None:
                self._city_cover = self.cover(
                    self.city_hoods, "areas", self.settings.buffer_m
                )
            return self._city_cover

    @cached_property
    def city_outline(self) -> DataFrame:
        """The city's boundary edges. First access triggers the computation."""
        return build_union_outline(
            self.spread("hoods", self.city_hoods), self.settings.plane
        )

    @cached_property
    def study_area(self) -> Cover:
        """Tile cover of the city buffered by ``study_buffer_m``, as a single region."""
        return build_tile_cover(self.city_outline, [], self.settings.study_buffer_m)

    @cached_property
    def linked_blocks(self) -> DataFrame:
        """``dbuid``, ``pop``, ``dauid`` and ``hood_id`` of blocks whose census area is linked to a neighbourhood."""
        self.check("block_pop", "area_links")
        links = self["area_links"].filter("hood_id IS NOT NULL")
        return self["block_pop"].selectExpr("*", DAUID_EXPR).join(links, "dauid")

    def residents_of(self, hoods: DataFrame) -> DataFrame:
        """Return ``dbuid``, ``pop`` (0 if null), ``hood_id`` and ``areas`` for the blocks linked to ``hoods``."""
        blocks = self.linked_blocks.join(hoods.select("hood_id", "areas"), "hood_id")
        return blocks.selectExpr("dbuid", "zeroifnull(pop) AS pop", "hood_id", "areas")

    @cached_property
    def residents(self) -> DataFrame:
        """The blocks linked to the city's neighbourhoods."""
        return self.residents_of(self.city_hoods)

    def centroids_of(self, blocks: DataFrame) -> DataFrame:
        """Return ``dbuid`` and centroid ``x`` and ``y`` for the given blocks, skipping those with no area."""
        if self.settings.repair_blocks:
            blocks = repair_shapes(blocks, "dbuid", self.settings.plane)
        return (
            measure_shapes(blocks, self.settings.plane)
            .filter("x IS NOT NULL")
            .select("dbuid", "x", "y")
        )

    @cached_property
    def centroids(self) -> DataFrame:
        """``dbuid`` and centroid ``x`` and ``y`` of every block with a non-zero area."""
        return self.centroids_of(self.spread("census_blocks"))

    def points(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` plus projected ``x`` and ``y`` for the rows that have ``lat`` and ``lon``."""
        projected = coordinates.project_points(
            df.select(*columns, "lat", "lon"), self.settings.plane
        )
        return projected.drop("lat", "lon")

    @cached_property
    def pins(self) -> DataFrame:
        """``mh_id``, ``x`` and ``y`` of the register's facilities that have coordinates."""
        return self.points(self["facilities"], "mh_id")

    @cached_property
    def lookup(self) -> DataFrame:
        """The register's lookup rows with a non-null type and category, including duplicates."""
        return self["facility_types"].dropna()

    @cached_property
    def categorised(self) -> DataFrame:
        """One row per facility and distinct ``category`` of its type."""
        self.check("facilities", "facility_types")
        # Aggregate to one lookup row per type so Spark knows the join output is no larger than the register.
        categories = self.lookup.groupBy("facility_type").agg(
            F.collect_set("category").alias("category")
        )
        joined = skew_join(self["facilities"], categories, ["facility_type"])
        return joined.withColumn("category", F.explode("category"))

    @cached_property
    def reported(self) -> DataFrame:
        """One row per facility and reported ``category`` of its type."""
        return self.categorised.filter(
            F.col("category").isin(self.settings.category_names)
        )

    def with_category(self, walks: DataFrame) -> DataFrame:
        """Join each walk to every reported ``category`` of its destination facility."""
        return walks.join(self.reported.select("mh_id", "category"), "mh_id")

    @cached_property
    def addresses(self) -> DataFrame:
        """The gazetteer, indexed for ``geocode``."""
        return build_address_index(self.spread("gazetteer"))

    def locate(self, df: DataFrame) -> DataFrame:
        """Geocode each row's ``address``, with address cleaning and free-form fallback if enabled in the settings."""
        geocoded = (geocode_untidy if self.settings.tidy_addresses else geocode)(
            df, self.addresses
        )
        return (
            geocode_unmatched(geocoded, self.spread("gazetteer"))
            if self.settings.freeform_geocoding
            else geocoded
        )

    @property
    def workbook_tables(self) -> tuple[str, ...]:
        """The tables to validate for ``deliveries``; empty when the workbooks are read from a folder."""
        return () if self.settings.workbook_folder else ("workbooks",)

    @cached_property
    def deliveries(self) -> DataFrame:
        """All workbooks, parsed and validated. First access triggers the computation."""
        workbook_folder = self.settings.workbook_folder
        raw_workbooks = (
            read_folder(self.spark, self.path("workbooks"))
            if workbook_folder
            else self.spread("workbooks")
        )
        return parse_deliveries(
            raw_workbooks, self.settings.other_columns, self.settings.all_cells
        )


# DuckDB SQL equivalents of the shared views, using the default settings. Each job's ``*_SQL`` reference
# query builds on them, and the tests compare its result with the job's output.
SHARED_VIEWS_SQL = f"""
WITH city_hoods AS (SELECT * FROM hoods WHERE city = '{DEFAULTS.city}'),
members AS (SELECT hood_id, unnest([hood_id, '{CITY_ID}']) AS area FROM city_hoods),
report_areas AS (SELECT hood_id AS area FROM city_hoods UNION ALL SELECT '{CITY_ID}'),
residents AS (
    SELECT area, dbuid, coalesce(pop, 0) AS pop
    FROM block_pop JOIN area_links ON dauid = left(dbuid, 8) JOIN members USING (hood_id)),
categorised AS (
    SELECT DISTINCT mh_id, category FROM facilities JOIN facility_types USING (facility_type)
    WHERE category IS NOT NULL),
categories AS (SELECT unnest({DEFAULTS.category_names}) AS category),
reported AS (SELECT * FROM categorised SEMI JOIN categories USING (category)),
pairs AS (
    SELECT dbuid, mh_id, min(distance_m) AS distance_m FROM router_results
    WHERE dbuid IS NOT NULL AND mh_id IS NOT NULL AND distance_m IS NOT NULL GROUP BY ALL),
reaches AS (
    SELECT DISTINCT dbuid, mh_id FROM router_results
    WHERE dbuid IS NOT NULL AND mh_id IS NOT NULL AND time_s <= {DEFAULTS.walk_seconds})
"""
