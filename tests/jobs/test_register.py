from collections import Counter, defaultdict
from math import dist

from hoodreach.plans import addresses, register
from tests.support import graphs
from tests.support.compare import assert_same_rows
from tests.support.world import text_key


def categories_of(world, facility):
    entries = (row for row in world.facility_types if None not in row[:2])
    return [
        row.category for row in entries if row.facility_type == facility.facility_type
    ]


def test_category_count_checks(spark, world):
    inside = world.around(world.near_hoods(world.pins, 1000), world.areas["0"], 1000)
    ids_by_category = defaultdict(list)
    for facility in world.facilities:
        for category in categories_of(world, facility) or [None]:
            ids_by_category[category].append(facility.mh_id)
    expected = [
        (
            category,
            len(ids),
            sum(i in world.pins for i in ids),
            sum(i in inside for i in ids),
        )
        for category, ids in ids_by_category.items()
    ]
    assert_same_rows(register.category_count_checks(spark, world.folder), expected)


def test_facility_points(spark, rough):
    expected = [
        (f.mh_id, f.lat, f.lon, (f.lon, f.lat) if f.mh_id in rough.pins else None)
        for f in rough.facilities
    ]
    assert_same_rows(register.facility_points(spark, rough.folder), expected)


def test_writes_one_layer_per_category_with_srid(spark, rough, tmp_path):
    result = register.category_point_layers(spark, rough.folder, tmp_path)
    layers = [
        spark.read.parquet(str(folder))
        for folder in tmp_path.glob("point_layers/layer=*")
    ]
    assert sorted(layer.first().category for layer in layers) == sorted(
        {row.category for row in result.collect()}
    )
    assert all(layer.schema["point"].metadata == {"srid": 4326} for layer in layers)


def test_duplicate_facilities(spark, world):
    names = {row.mh_id: text_key(row.facility_name) for row in world.facilities}
    points = {mh_id: point for mh_id, point in world.pins.items() if names[mh_id]}
    nearby = world.nearest(points, points, k=len(points), radius_m=150)
    pairs = [
        (a, b)
        for a in points
        for b, _ in nearby[a]
        if a < b and graphs.edit_distance(names[a], names[b]) <= 2
    ]
    expected = [
        (i, min(group), len(group))
        for group in graphs.groups(points, pairs)
        if len(group) > 1
        for i in group
    ]
    assert_same_rows(register.duplicate_facilities(spark, world.folder), expected)


def test_predicted_categories_are_well_formed(spark, world):
    result = {
        row.mh_id: row
        for row in register.predict_facility_category(spark, world.folder).collect()
    }
    assert len(result) == len(world.facilities)
    train_labels = {
        row.known_category for row in result.values() if row.split == "train"
    }
    by_text = {}
    for facility in world.facilities:
        row, categories = result[facility.mh_id], set(categories_of(world, facility))
        label = categories.pop() if len(categories) == 1 else None
        assert row.known_category == label
        assert row.split == (
            "unlabelled" if label is None else "train" if facility.mh_id % 5 else "test"
        )
        assert row.predicted_category in train_labels and 0 <= row.confidence <= 1
        assert (
            by_text.setdefault(
                (facility.facility_name or "", facility.blurb or ""), row[3:]
            )
            == row[3:]
        )


def test_category_prediction_accuracy_on_held_out_rows(spark, data_root):
    held_out = (
        register.predict_facility_category(spark, f"{data_root}/sf0.1")
        .filter("split = 'test'")
        .collect()
    )
    assert (
        sum(row.predicted_category == row.known_category for row in held_out)
        >= 0.85 * len(held_out)
        > 0
    )


def test_fuzzy_geocode(spark, world):
    by_number, expected = defaultdict(list), []
    for key in world.official:
        by_number[key.split()[0]].append(key)
    for facility in world.facilities:
        query = text_key(facility.address)
        if query and query not in world.official:
            scored = [
                (graphs.edit_distance(query, key), world.official[key])
                for key in by_number[query.split()[0]]
            ]
            edits, best = min(scored, default=(3, None))
            match = (
                (best.address_id, edits, best.lat, best.lon)
                if edits <= 2
                else [None] * 4
            )
            expected.append((facility.mh_id, *match))
    assert_same_rows(addresses.fuzzy_geocode(spark, world.folder), expected)


def test_reverse_geocode(spark, world):
    address_by_id = {row.address_id: row.address for row in world.gazetteer}
    points = world.positions(row for row in world.gazetteer if row.address is not None)
    expected = [
        (mh_id, address_id, address_by_id.get(address_id), distance_m)
        for mh_id, matches in world.nearest(world.pins, points, radius_m=250).items()
        for address_id, distance_m in matches or [(None, None)]
    ]
    assert_same_rows(
        addresses.reverse_geocode(spark, world.folder), expected, tolerance=1e-6
    )


def test_freeform_geocode_is_close_to_reference_coordinates(spark, worlds):
    world = worlds("sf0.01")
    result = addresses.freeform_geocode(spark, world.folder).collect()
    assert sorted(row.mh_id for row in result) == sorted(
        row.mh_id for row in world.facilities
    )
    exact = [row for row in result if text_key(row.address) in world.official]
    assert all(
        row.address_id == world.official[text_key(row.address)].address_id
        for row in exact
    )

    fuzzy = [row for row in result if text_key(row.address) not in world.official]
    precisions = Counter(row.precision for row in fuzzy)
    assert precisions["unmatched"] <= 0.05 * len(fuzzy)
    errors = [
        dist(point, world.pins[mh_id])
        for mh_id, point in world.positions(fuzzy).items()
        if mh_id in world.pins
    ]
    assert sum(error_m <= 250 for error_m in errors) >= 0.85 * len(errors) > 0
