"""Normalization of names and addresses for matching."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal abbreviations of street types and compass directions.
ABBREVIATIONS = {
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CRT",
    "CRESCENT": "CRES",
    "DRIVE": "DR",
    "EAST": "E",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "NORTH": "N",
    "PARKWAY": "PKY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SOUTH": "S",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TERR",
    "WEST": "W",
}

# The street types that the gazetteer always abbreviates.
STREET_TYPES = {
    word: ABBREVIATIONS[word]
    for word in ("AVENUE", "CRESCENT", "DRIVE", "LANE", "ROAD", "STREET")
}

# Placeholders that agencies enter for services with no street address, matched against the normalized key.
_PLACEHOLDER_PATTERN = (
    r"^(N A|NA|NONE|TBA|TBD|UNKNOWN)?$"
    r"|^(BY PHONE|CALL|CONFIDENTIAL|MULTIPLE|NO FIXED|ONLINE|P ?O BOX|VARIOUS|VIRTUAL)( |$)"
)

# Unit designators: "Unit 4", "Suite B", "3rd floor", "#12", or the 12 in "12-345 Main St".
_UNIT_PATTERN = (
    r"(?iU)\b\d+(st|nd|rd|th)\s+floor\b"
    r"|\b(apartment|apt|bureau|floor|office|room|ste|suite|unit)[\s.#]+(\p{L}?\d+\p{L}?|\p{L})\b"
    r"|#\s*\w+(?=\W+\d|\s*,|\s*$)"
    r"|^\s*\w+\s*-\s*(?=\d+\s)"
)


def normalize_text_key(text: Column | str) -> Column:
    """Normalize text to upper-case alphanumeric words separated by single spaces, preserving accents."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", " "))


def is_placeholder(address: Column | str) -> Column:
    """Check whether the address is null, empty or a placeholder."""
    return F.coalesce(
        normalize_text_key(address).rlike(_PLACEHOLDER_PATTERN), F.lit(True)
    )


def strip_unit(address: Column | str) -> Column:
    """Remove the unit, suite or floor from an address."""
    return F.regexp_replace(address, _UNIT_PATTERN, " ")


def abbreviate_address(
    key: Column | str, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Replace street types and directions in a normalized key with their postal abbreviations."""
    lookup = F.str_to_map(
        F.lit(
            ",".join(
                f"{word}:{abbreviation}" for word, abbreviation in abbreviations.items()
            )
        )
    )
    words = F.transform(
        F.split(key, " "), lambda word: F.coalesce(F.try_element_at(lookup, word), word)
    )
    return F.array_join(words, " ")


def tidied(key: Column | str) -> Column:
    """Strip a leading unit such as ``UNIT 4`` from a normalized key and abbreviate its ``STREET_TYPES``."""
    return abbreviate_address(
        F.regexp_replace(key, "^UNIT [^ ]+( |$)", ""), STREET_TYPES
    )
