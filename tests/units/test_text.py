import random

import pytest

from hoodreach.operators.geocoding import (
    build_address_index,
    geocode,
    geocode_freeform,
    fuzzy_match_addresses,
)
from hoodreach.operators.similarity import fuzzy_join
from hoodreach.sources.tables import declared_schema
from tests.support import graphs
from tests.support.compare import assert_same_rows

# These addresses and their misspellings below are synthetic test data.
GAZETTEER = [
    (5, "10 ÉRABLE ST, ASHBY", 1.0, 10.0),
    (4, "10 Érable St., Ashby", 1.0, 10.0),
    (3, "10 ÉRABLE ST, ASHBY", None, 10.0),
    (6, "20 ÉRABLE ST, ASHBY", 2.0, 20.0),
    (7, "20 ERABLE ST, ASHBY", 7.0, 70.0),
    (8, "7 UNITY RD, ASHBY", 8.0, 80.0),
    (9, "...", 9.0, 90.0),
]


def make_geocoding_dfs(spark, addresses):
    gazetteer_df = spark.createDataFrame(GAZETTEER, declared_schema("gazetteer"))
    return (
        spark.createDataFrame([(address,) for address in addresses], "address string"),
        gazetteer_df,
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab é心𠀀"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    originals = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), *range(20), 33, 70]
    }
    typos = {apply_random_edits(text) for text in sorted(originals) * 6}
    typos_df = spark.createDataFrame(zip(typos), "a string")
    originals_df = spark.createDataFrame(zip(originals), "b string")
    expected = [
        (a, b, edits)
        for a in typos
        for b in originals
        if (edits := graphs.edit_distance(a, b)) <= max_edits
    ]
    assert_same_rows(fuzzy_join(typos_df, "a", originals_df, "b", max_edits), expected)


def test_exact_matching_ignores_only_case_and_punctuation(spark):
    unmatched = (False, 0, None, None, None)
    expected = {
        " 10 érable  st.\nashby🌿": (True, 2, 4, 1.0, 10.0),
        "10 Erable St, Ashby": unmatched,
        "10 Érable Street, Ashby": unmatched,
        "?": unmatched,
        None: unmatched,
    }
    addresses_df, gazetteer_df = make_geocoding_dfs(spark, expected)
    assert_same_rows(
        geocode(addresses_df, build_address_index(gazetteer_df)),
        [(a, *result) for a, result in expected.items()],
    )


def test_fuzzy_matching_requires_same_house_number(spark):
    expected = {
        "10 Erable St, Ashyb": (None, None, None, None),
        "10 Érable St, Ashyb": (4, 2, 1.0, 10.0),
        "20 Xrable St, Ashby": (6, 1, 2.0, 20.0),
        "11 Érable St, Ashby": (None, None, None, None),
        "10": (None, None, None, None),
    }
    addresses_df, gazetteer_df = make_geocoding_dfs(
        spark, [*expected, "20 Erable St Ashby", "", None]
    )
    assert_same_rows(
        fuzzy_match_addresses(addresses_df, build_address_index(gazetteer_df)),
        [(a, *result) for a, result in expected.items()],
    )


def test_geocodes_freeform_addresses(spark):
    house_match = ("house", 0, 4, 1.0, 10.0)
    no_match = (None, None, None, None)
    expected = {
        "Unit 17, 10 Érable Street, Ashby": house_match,
        "10 Érable St, Suite B, Ashby": house_match,
        "3-10 Érable St, Ashby": house_match,
        "#3 10 Érable St (2nd floor), Ashby": house_match,
        "10A Érable St, Ashby": house_match,
        "7 Unity Road, Ashby": ("house", 0, 8, 8.0, 80.0),
        "7 Unity Road, Ashbby": ("house", 1, 8, 8.0, 80.0),
        "12 Érable St, Ashby": ("interpolated", 0, None, 1.2, 12.0),
        "99 Érable St, Ashby": ("street_end", 0, None, 2.0, 20.0),
        "Érable Street, Ashby": ("street", 0, None, 1.5, 15.0),
        "5 Nowhere Lane, Ashby": ("unmatched", *no_match),
        "Online only": ("placeholder", *no_match),
        "n/a": ("placeholder", *no_match),
        None: ("placeholder", *no_match),
    }
    assert_same_rows(
        geocode_freeform(*make_geocoding_dfs(spark, expected)),
        [(a, *result) for a, result in expected.items()],
    )
