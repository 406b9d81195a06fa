"""Tests for parsing timestamps, object keys and file bodies. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokewise.functions.object_keys import parse_poll_time, build_object_key
from spokewise.functions.times import parse_iso_time
from spokewise.operators.feeds import summarize_files
from spokewise.operators.flatten import decode_files, flatten_files
from tests.builders import LAT, LON, at, collection, feature, rows, table

RAW_FILES_SCHEMA = "object_key string, body string"

TIMESTAMP_CASES = {
    "2025-08-08 21:07:05": at("21:07:05"),
    "  2025-08-08T21:07:05.250 ": at("21:07:05.250"),
    "2025-08-08T21:07:05Z": at("21:07:05"),
    "2025-08-08T21:07:05+01:00": at("20:07:05"),
    "2025-08-08T21:07-0130": at("22:37"),
    "2025-08-08 21:07": at("21:07"),
    "2025-08-08": at("00:00"),
    "": None,
    "now": None,
    "2025": None,
    "21:07:05": None,
    "2025-02-30": None,
    "0000-00-00 00:00:00": None,
    "08/08/2025 21:07": None,
    "2025-08-08 21:07:05 Europe/Paris": None,
}

BODY_CASES = {
    "": ("blank", None),
    " \t\r\n": ("blank", None),
    "<html></html>": ("malformed", None),
    '{"features": [{}': ("malformed", None),
    '{"features": [{}]} and more': ("malformed", None),
    '{"features": [{}]}]': ("malformed", None),
    '{"features": [{}]},{}': ("malformed", None),
    '{"features": [{}]}\n{"features": [{}]}': ("malformed", None),
    '[{"features": [{}]}]': ("malformed", None),
    "{'features': []}": ("malformed", None),
    "null": ("malformed", None),
    '{\n"features": [1, 2]}': ("multi_line", 2),
    "{\r}": ("multi_line", 0),
    "{}": ("no_features", 0),
    '{"features": []}': ("no_features", 0),
    '{"features": {"a": [1]}}': ("no_features", 0),
    '{"features": "[1]"}': ("no_features", 0),
    '{"Features": [1]}': ("no_features", 0),
    '\n{"features": [null, {"note": "a\\nb"}]}\n': ("ok", 2),
}


def test_parses_iso_timestamps(spark):
    df = table(spark, [(text,) for text in TIMESTAMP_CASES], "text string")
    assert dict(rows(df.select("text", parse_iso_time(col("text"))))) == TIMESTAMP_CASES


def test_object_key_encodes_utc_minute(spark):
    polls = table(
        spark, [("north", at("01:07:59"))], "feed_id string, snapshot_ts timestamp"
    )
    keys = polls.select(build_object_key("feed_id", "snapshot_ts").alias("key"))
    assert rows(keys.select("key", parse_poll_time("key"))) == [
        ("north/raw/2025/08/08/01/07.json.gz", at("01:07"))
    ]


def test_poll_time_is_null_for_invalid_object_keys(spark):
    keys = [
        "a/raw/2025/02/30/01/07.json.gz",
        "a/b/raw/2025/08/08/01/07.json.gz",
        "a/raw/2025/08/08/01/07.json",
        "2025",
    ]
    assert (
        rows(
            table(spark, zip(keys), "key string").select(
                parse_poll_time("key").alias("ts")
            ),
            "ts",
        )
        == [None] * 4
    )


def test_file_statuses(spark):
    report = summarize_files(
        decode_files(
            table(spark, [("key", body) for body in BODY_CASES], RAW_FILES_SCHEMA)
        )
    )
    assert {
        body: (status, count)
        for body, status, count in rows(report, "body", "status", "features")
    } == BODY_CASES


@pytest.mark.parametrize(("indent", "statuses"), [(None, ["ok"]), (2, ["multi_line"])])
def test_flatten_files_filters_by_status(spark, indent, statuses):
    bodies = [
        (
            str(json_indent),
            collection(None, feature(" b", station_id=900), indent=json_indent),
        )
        for json_indent in (None, 2)
    ]
    assert rows(flatten_files(table(spark, bodies, RAW_FILES_SCHEMA), statuses)) == [
        (str(indent), 0, None, None, None, None, None, None),
        (str(indent), 1, " b", at("20:00"), 20_000, LON, LAT, "900"),
    ]


json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**25), 10**25),
    st.floats(-1e6, 1e6),
    st.text(max_size=4),
)
json_values = st.recursive(
    json_scalars,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=3,
)
geometries = st.fixed_dictionaries(
    {"coordinates": st.lists(json_values, max_size=3) | json_values}
)
properties = st.fixed_dictionaries(
    {},
    optional=dict.fromkeys(
        ["station_id", "extra", "current_range_meters", "last_updated_dt", "bike_id"],
        json_values,
    ),
)
features = st.fixed_dictionaries(
    {"geometry": geometries | json_values, "properties": properties | json_values}
)


def parse_feature_reference(raw_feature: object) -> tuple:
    def extract_field(allowed_types: tuple, *path: str | int) -> object:
        value = raw_feature
        for segment in path:
            container = dict(enumerate(value)) if isinstance(value, list) else value
            value = container.get(segment) if isinstance(container, dict) else None
        return allowed_types[0](value) if type(value) in allowed_types else None

    range_m = extract_field((int,), "properties", "current_range_meters")
    return (
        extract_field((str, int), "properties", "bike_id"),
        range_m if range_m is None or -(2**63) <= range_m < 2**63 else None,
        extract_field((float, int), "geometry", "coordinates", 0),
        extract_field((float, int), "geometry", "coordinates", 1),
        extract_field((str, int), "properties", "station_id"),
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(features, min_size=8, max_size=30), st.lists(json_values, max_size=3))
def test_type_mismatch_does_not_affect_other_values(
    spark, feature_objects, arbitrary_values
):
    raw_features = [*arbitrary_values, *feature_objects]
    observations = flatten_files(
        table(
            spark, [("key", json.dumps({"features": raw_features}))], RAW_FILES_SCHEMA
        )
    )
    actual = rows(
        observations, "feature_pos", "bike_id", "range_m", "lon", "lat", "station_id"
    )
    assert actual == [
        (pos, *parse_feature_reference(raw_feature))
        for pos, raw_feature in enumerate(raw_features)
    ]


@pytest.mark.parametrize("quote", ['\\"', "\\u0022"])
def test_double_encoded_feature_is_not_parsed_as_feature(spark, quote):
    special_char_id = 'a "b" \\'
    double_encoded = json.dumps(json.dumps(feature("inside"))).replace('\\"', quote)
    body = f'{{"features": [{double_encoded}, {json.dumps(feature(special_char_id))}]}}'
    observations = flatten_files(table(spark, [("key", body)], RAW_FILES_SCHEMA)).drop(
        "object_key"
    )
    assert rows(observations) == [
        (0, *[None] * 6),
        (1, special_char_id, at("20:00"), 20_000, LON, LAT, None),
    ]
