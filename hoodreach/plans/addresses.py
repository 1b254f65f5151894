"""Geocode, reverse geocode and validate facility locations against the official address points."""

from pyspark.sql import DataFrame, SparkSession

from hoodreach.functions.literals import double
from hoodreach.functions.projection import great_circle_m
from hoodreach.operators.geocoding import (
    geocode,
    geocode_freeform,
    filter_usable_addresses,
    fuzzy_match_addresses,
)
from hoodreach.operators.proximity import nearest_within
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import checkpoint


def usable_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gazetteer rows that are usable for geocoding (no missing fields)."""
    return filter_usable_addresses(Inputs(spark, data_dir)["gazetteer"])


def geocode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each facility by address, ignoring case, punctuation and its stored coordinates."""
    inputs = Inputs(spark, data_dir)
    return geocode(
        inputs["facilities"].select("mh_id", "address"), inputs.addresses
    ).drop("address")


def fuzzy_geocode(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Return the best fuzzy address match for each facility that ``geocode_join`` leaves unmatched."""
    inputs = Inputs(spark, data_dir)
    return fuzzy_match_addresses(
        inputs["facilities"].select("mh_id", "address"), inputs.addresses, max_edits
    ).drop("address")


def freeform_geocode(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Geocode each facility's free-form address and report the match quality; see ``geocode_freeform``."""
    inputs = Inputs(spark, data_dir)
    raw_addresses = inputs.spread("facilities").select("mh_id", "address")
    return geocode_freeform(raw_addresses, inputs.spread("gazetteer"), max_edits)


def reverse_geocode(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 250.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the official address nearest to each facility's coordinates, or null if none is within ``radius_m``."""
    inputs = Inputs(spark, data_dir, settings)
    addresses = checkpoint(
        inputs.points(
            filter_usable_addresses(inputs["gazetteer"]), "address_id", "address"
        )
    )
    matches = nearest_within(inputs.pins, addresses, ["mh_id"], "address_id", radius_m)
    facilities_with_coords = (
        inputs["facilities"].dropna(subset=["lat", "lon"]).select("mh_id")
    )
    return facilities_with_coords.join(matches, "mh_id", "left").select(
        "mh_id", "address_id", "address", "distance_m"
    )


def geocode_pin_audit(
    spark: SparkSession, data_dir: str, tolerance_m: float = 250.0
) -> DataFrame:
    """Check whether each facility's coordinates match its address, have lat/lon swapped, or are far from it.

    Invalid coordinates can be anywhere on Earth, so this uses great-circle rather than projected distance.
    """
    inputs = Inputs(spark, data_dir)
    pins = inputs["facilities"].selectExpr(
        "mh_id", "address", "lat AS pin_lat", "lon AS pin_lon"
    )
    status_expr = f"""
        CASE WHEN pin_lat IS NULL OR pin_lon IS NULL THEN 'no_pin'
             WHEN NOT matched THEN 'no_address'
             WHEN gap_m <= {double(tolerance_m)} THEN 'ok'
             WHEN {great_circle_m("pin_lon", "pin_lat", "lat", "lon")} <= {double(tolerance_m)} THEN 'swapped'
             ELSE 'far' END"""
    distance_expr = great_circle_m("pin_lat", "pin_lon", "lat", "lon")
    distances = geocode(pins, inputs.addresses).selectExpr(
        "*", f"{distance_expr} AS gap_m"
    )
    return distances.selectExpr("mh_id", f"{status_expr} AS status", "gap_m")


USABLE_ADDRESSES_SQL = (
    "SELECT address_id, address, lat, lon FROM gazetteer WHERE COLUMNS(*) IS NOT NULL"
)

_ADDRESS_KEYS_SQL = r"""
WITH typed AS (SELECT *, trim(regexp_replace(upper(address), '[^\pL\pN]+', ' ', 'g')) AS key FROM facilities),
official AS (
    SELECT *, trim(regexp_replace(upper(address), '[^\pL\pN]+', ' ', 'g')) AS key FROM gazetteer
    WHERE key != '' AND lat IS NOT NULL AND lon IS NOT NULL)
"""

GEOCODE_JOIN_SQL = f"""{_ADDRESS_KEYS_SQL}
SELECT mh_id, count(address_id) > 0 AS matched, count(address_id) AS n_candidates, min(address_id) AS address_id,
       arg_min(official.lat, address_id) AS lat, arg_min(official.lon, address_id) AS lon
FROM typed LEFT JOIN official USING (key) GROUP BY mh_id
"""

GEOCODE_PIN_AUDIT_SQL = f"""
WITH gaps AS (
    SELECT mh_id, matched, f.lat IS NULL OR f.lon IS NULL AS unpinned,
           [2 * 6371008.8 * asin(sqrt(
                sin(radians(pin[1] - g.lat) / 2) ^ 2
                + cos(radians(pin[1])) * cos(radians(g.lat)) * sin(radians(pin[2] - g.lon) / 2) ^ 2))
            FOR pin IN [[f.lat, f.lon], [f.lon, f.lat]]] AS gap
    FROM facilities f JOIN ({GEOCODE_JOIN_SQL}) g USING (mh_id))
SELECT mh_id,
       CASE WHEN unpinned THEN 'no_pin' WHEN NOT matched THEN 'no_address'
            WHEN gap[1] <= 250 THEN 'ok' WHEN gap[2] <= 250 THEN 'swapped' ELSE 'far' END AS status,
       gap[1] AS gap_m
FROM gaps
"""
