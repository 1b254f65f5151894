"""Settings for report scope and measurement parameters."""

from dataclasses import dataclass

from hoodreach.functions.projection import MTM_ZONE_9, TransverseMercator

# Neighbourhood id reserved for the city-wide aggregate.
CITY_ID = "0"

# Neighbourhoods with almost no residents (airport, cemetery, campus, industry, green belt).
NON_RESIDENTIAL_HOODS = (
    "3001",
    "3006",
    "3019",
    "3030",
    "3042",
    "3050",
    "3051",
    "3057",
    "3064",
    "3084",
)

# Name patterns for population-based indicators and for indicators excluded from the published report.
POPULATION_BASED_PATTERN = "per_1000|pct"
UNPUBLISHED_PATTERN = "pct"


@dataclass(frozen=True)
class Category:
    """A reported facility category.

    ``prefix`` is prepended to its indicator names. ``nearest`` lists each k for which the mean
    distance to the k nearest facilities is reported; it may be empty.
    """

    name: str
    prefix: str
    nearest: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if any(k < 1 for k in self.nearest):
            raise ValueError(
                f"{self.name}: every k must be at least 1, got {self.nearest}"
            )
        object.__setattr__(self, "nearest", tuple(sorted(set(self.nearest))))


# The published categories, in report order.
COUNSELLING = Category("Counselling", "mh_counselling_", (3, 5))
MH_SERVICES = Category("MH services", "mh_services_", (1, 3, 5))
SUPPORT_GROUP = Category("Support Group", "mh_supportgroup_", (5, 10))


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        city: The municipality to report on, matched exactly.
        categories: The reported categories, in report order.
        buffer_m: Buffer around a neighbourhood within which a facility still counts towards its rate.
        study_buffer_m: Buffer around the city that is included in the study area.
        walk_minutes: Maximum walking time for a facility to count as accessible.
        snap_m: Maximum distance between a point and the network node it is snapped to.
        masked_hoods: Neighbourhoods whose population-based values are masked.
        masked_pattern: Regular expression for the names of population-based indicators.
        unpublished_pattern: Regular expression for indicators to exclude, or None to publish all.
        own_category_walks: Whether a category's distance and coverage indicators count only its
            own facilities. Off by default because the published series counts every facility.
        plane: The projected coordinate system, in metres, used to measure lengths and areas.
        workbook_folder: A folder of XLSX files, one subfolder per agency, to read instead of the workbooks table.
        tidy_addresses: Whether to retry an address that has no exact match with its unit removed, with its
            street type abbreviated and then with fuzzy matching. Adds ``located_by`` to the facility table.
        freeform_geocoding: Whether to geocode an address that has no exact match by tolerating differences
            in units, abbreviations and spelling. Adds ``precision`` to the facility table.
        other_columns: Whether the facility table includes the sheets' extra columns, as a map keyed by header.
        all_cells: Whether the facility table includes ``cells``, a list of the row's non-empty cells with headers.
        repair_blocks: Whether to repair invalid block geometries before computing their centroids.
    """

    city: str = "VELDMOOR"
    categories: tuple[Category, ...] = (COUNSELLING, MH_SERVICES, SUPPORT_GROUP)
    buffer_m: float = 100.0
    study_buffer_m: float = 1000.0
    walk_minutes: int = 15
    snap_m: float = 500.0
    masked_hoods: tuple[str, ...] = NON_RESIDENTIAL_HOODS
    masked_pattern: str = POPULATION_BASED_PATTERN
    unpublished_pattern: str | None = UNPUBLISHED_PATTERN
    own_category_walks: bool = False
    plane: TransverseMercator = MTM_ZONE_9
    workbook_folder: str | None = None
    freeform_geocoding: bool = False
    other_columns: bool = False
    repair_blocks: bool = False
    tidy_addresses: bool = False
    all_cells: bool = False

    def __post_init__(self) -> None:
        if not self.categories:
            raise ValueError("at least one category is needed")
        for field in ("name", "prefix"):
            values = [getattr(category, field) for category in self.categories]
            if len(set(values)) < len(values):
                raise ValueError(f"each category needs its own {field}, got {values}")
        for field in ("buffer_m", "study_buffer_m", "walk_minutes", "snap_m"):
            if getattr(self, field) < 0:
                raise ValueError(f"{field} must not be negative")

    @property
    def category_names(self) -> list[str]:
        return [category.name for category in self.categories]

    @property
    def nearest(self) -> list[int]:
        """The distinct k values across all categories, in ascending order."""
        return sorted({k for category in self.categories for k in category.nearest})

    @property
    def walk_seconds(self) -> int:
        return 60 * self.walk_minutes


DEFAULTS = Settings()
