"""Fault-tolerant parsing of GeoJSON snapshots, so that one invalid value does not affect the rest.

Each body is first parsed with the declared schema. On error, parsing falls back to one feature at a time.
The fallback is slower, but distinguishes a malformed file from a type mismatch and nulls only that value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)

from spokewise.functions.expressions import let
from spokewise.schemas import FEATURE

LOADED_PROPERTIES = ("bike_id", "last_updated_dt", "current_range_meters", "station_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Ids and coordinates are read as variants to preserve their JSON type, which determines whether they are valid.
_VARIANT_FEATURE_SCHEMA = """struct<
    geometry: struct<coordinates: array<variant>>,
    properties: struct<bike_id: variant, last_updated_dt: string, current_range_meters: bigint, station_id: variant>>
"""
_PROPERTIES_MAP_SCHEMA = "struct<properties: map<string, string>>"
# Matches lines that may be an array, object, boolean or float that Spark coerced to a string.
_TYPE_MISMATCH_PATTERN = r'(?m)^([\[{"]|(true|false|-?\d+[.eE][\d.eE+-]+)$)'
_JSON_WHITESPACE = " \t\r\n"


def parse_feature_collection(body: Column) -> Column:
    """Parse a body into a struct of typed ``features``; null unless the body is exactly one JSON object."""

    def has_valid_id_types(features: Column) -> Column:
        properties = features["properties"]
        return ~concat_ws("\n", properties["bike_id"], properties["station_id"]).rlike(
            _TYPE_MISMATCH_PATTERN
        )

    return _parse_features(body, FEATURE, _parse_feature, has_valid_id_types)


def parse_properties(body: Column) -> Column:
    """Parse each feature's properties into a string map, including those not declared in the schema."""
    collection = _parse_features(
        body,
        _PROPERTIES_MAP_SCHEMA,
        lambda text: from_json(text, _PROPERTIES_MAP_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return collection["features"]["properties"]


def classify_body(body: Column, collection: Column) -> Column:
    """Return the first matching status: ``blank``, ``malformed``, ``multi_line``, ``no_features`` or ``ok``."""

    def has_line_break(text: Column) -> Column:
        return text.contains("\n") | text.contains("\r")

    # Trimming copies the body, so the conditions are ordered to short-circuit before it for valid files.
    trimmed_body = btrim(body, lit(_JSON_WHITESPACE))
    return (
        when(
            collection.isNull(),
            when(trimmed_body == "", "blank").otherwise("malformed"),
        )
        .when(has_line_break(body) & has_line_break(trimmed_body), "multi_line")
        .when(array_size(collection["features"]) > 0, "ok")
        .otherwise("no_features")
    )


def _parse_features(
    body: Column,
    feature_schema: str,
    fallback_parser: Callable[[Column], Column],
    is_valid: Callable[[Column], Column] = lambda features: lit(True),
) -> Column:
    """Parse all features in one pass; if parsing or validation fails, apply ``fallback_parser`` to each one's JSON."""
    feature_jsons = _extract_feature_json(body)
    fallback = when(
        _parse_strict_json(body).isNotNull(),
        struct(transform(feature_jsons, fallback_parser).alias("features")),
    )

    def select_result(parsed: Column) -> Column:
        features = parsed["features"].alias("features")
        return when(
            parsed.isNotNull() & is_valid(features), struct(features)
        ).otherwise(fallback)

    return let(
        _parse_strict_json(body, f"features: array<{feature_schema}>"), select_result
    )


def _extract_feature_json(body: Column) -> Column:
    """Return the JSON string of each feature that is a non-empty object, and null for all other elements.

    Spark unquotes string elements, which could then be mistaken for objects. Once escape sequences are
    masked, a string element contains no double quotes, whereas a non-empty object still does.
    """

    def parse_elements(text: Column) -> Column:
        return from_json(text, "features array<string>", _STRICT_JSON_OPTIONS)[
            "features"
        ]

    masked_elements = parse_elements(regexp_replace(body, r"\\.", "_"))
    return zip_with(
        parse_elements(body),
        masked_elements,
        lambda text, masked: when(masked.contains('"'), text),
    )


def _parse_strict_json(body: Column, *fields: str) -> Column:
    """Parse the given fields into a struct; null unless the body is a single JSON object matching their types.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the body is
    parsed as the first element of an array whose second element is a sentinel that must be reached.
    """
    n_bytes = octet_length(body)
    wrapped = concat(
        lit('{"list":['),
        body,
        lit(',{"end_of_body":'),
        n_bytes.cast("string"),
        lit("}]}"),
    )
    schema = f"list array<struct<{', '.join([*fields, 'end_of_body: bigint'])}>>, fault string"

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = (array_size(parsed["list"]) == 2) & (
            get(parsed["list"], 1)["end_of_body"] == n_bytes
        )
        return when(parsed["fault"].isNull() & has_sentinel, get(parsed["list"], 0))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def _parse_feature(text: Column) -> Column:
    """Parse one feature's JSON as a :data:`~spokewise.schemas.FEATURE`, nulling values of the wrong type."""

    def enforce_types(feature: Column) -> Column:
        geometry = struct(
            transform(feature["geometry"]["coordinates"], _number).alias("coordinates")
        )
        properties = feature["properties"]
        for name in ("bike_id", "station_id"):
            properties = properties.withField(
                name, _id_to_string(feature["properties"][name])
            )
        return struct(geometry.alias("geometry"), properties.alias("properties"))

    return let(
        from_json(text, _VARIANT_FEATURE_SCHEMA, _STRICT_JSON_OPTIONS), enforce_types
    )


def _id_to_string(value: Column) -> Column:
    """Cast a JSON string or integer to a string; return null for any other variant."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    exceeds_bigint = (
        variant_type.startswith("DECIMAL")
        & variant_type.endswith(",0)")
        & (length(text) > 18)
    )
    return when(variant_type.isin("STRING", "BIGINT") | exceeds_bigint, text)


def _number(value: Column) -> Column:
    """Cast a JSON number to a double; return null for any other variant."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
