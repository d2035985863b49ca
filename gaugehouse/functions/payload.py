"""Expressions for decoding message payloads and parsing their JSON fields and event time.

A message is valid if it is a well-formed JSON object with a non-null ``event_id``. Field names are
case-sensitive, unknown fields are ignored, and a type mismatch nulls only the affected field. For
duplicate keys, the last value is used. These expressions never raise an error, regardless of the
input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gaugehouse.schemas import concat_schemas

JSON_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""

_CORRUPT_RECORD_COLUMN = "_damaged"
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# From 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z, inclusive.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(raw) if isinstance(raw, str) else raw).cast("string")
    )


def evaluate_once(value: Column) -> Column:
    """Block predicate pushdown so that ``value`` is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a message once per predicate. It does not push these filters below a generator.
    """
    return F.explode(F.array(value))


def extract_json_field(
    text: Column | str, field_name: str, type_name: str = "string"
) -> Column:
    """Extract a top-level JSON field, returning null unless the whole object is well-formed."""
    return F.from_json(text, StructType().add(field_name, type_name), _JSON_OPTIONS)[
        field_name
    ]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text starts with a well-formed JSON object."""
    parsed = F.from_json(
        text, StructType().add(_CORRUPT_RECORD_COLUMN, "string"), _JSON_OPTIONS
    )
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object into a struct. Validate it with :func:`is_valid_object_with_id`."""
    return F.from_json(
        text,
        concat_schemas(schema).add(_CORRUPT_RECORD_COLUMN, "string"),
        _JSON_OPTIONS,
    )


def resolve_duplicate_keys(text: Column, parsed: Column, schema: StructType) -> Column:
    """Return ``parsed`` with null for any duplicate key whose last value has the wrong type.

    Spark's parser skips such a value and keeps the previous one. The rare records with both a parse
    error and a duplicate key are reparsed with a null inserted before each value it could skip.
    """
    key_pattern = rf"""["']({"|".join(_get_non_string_field_names(schema))})["']\s*:"""
    next_key_pattern = (
        rf"""\G(?:[^"']++|(?!{key_pattern}){JSON_STRING})*+({key_pattern})"""
    )
    text_with_nulls = F.regexp_replace(text, next_key_pattern, "$0null,$2")
    needs_reparse = parsed[_CORRUPT_RECORD_COLUMN].isNotNull() & text.rlike(
        rf"(?s){key_pattern}.*\1"
    )
    return F.when(needs_reparse, parse_json_object(text_with_nulls, schema)).otherwise(
        parsed
    )


def is_valid_object_with_id(
    text: Column | str, parsed: Column, id_field: str = "event_id"
) -> Column:
    """Check that ``text``, parsed by :func:`parse_json_object`, is well-formed and has an id.

    Spark's parser recovers from errors to preserve the other fields after a type mismatch, so it
    also accepts some malformed nested objects. The few records with parse errors are therefore
    reparsed with an id-only schema, which cannot trigger that recovery.
    """
    parsed_cleanly = parsed[_CORRUPT_RECORD_COLUMN].isNull()
    return parsed[id_field].isNotNull() & (
        parsed_cleanly | extract_json_field(text, id_field).isNotNull()
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The seconds or the entire time component may be omitted. A plain Spark cast would also accept
    a bare year or time of day, and would apply the session time zone.
    """
    datetime_pattern = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
    normalized = (
        F.when(
            text.rlike(rf"\A{datetime_pattern}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"),
            text,
        )
        .when(
            text.rlike(rf"\A{datetime_pattern}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{datetime_pattern}{_TIMEZONE_PATTERN}\z"),
            F.regexp_replace(text, datetime_pattern, "$0:00"),
        )
        .when(text.rlike(rf"\A{datetime_pattern}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def parse_iso_or_epoch_timestamp(
    text: Column | str, field_name: str, value: Column
) -> Column:
    """Parse a JSON field containing an ISO-8601 string or integer epoch seconds as a timestamp.

    ``value`` is the field parsed as a string, which hides whether a number was quoted. Quoted
    numbers are not valid timestamps, so numeric values are re-extracted from the JSON ``text``.
    """
    in_range = value.try_cast("long").between(*_EPOCH_SECONDS_RANGE)
    from_epoch = F.when(
        in_range, F.timestamp_seconds(extract_json_field(text, field_name, "long"))
    )
    # Guard the cast with a regex because it is slow on non-numeric strings.
    return F.when(value.rlike(r"\A-?\d+\z"), from_epoch).otherwise(
        parse_iso_timestamp(value)
    )


def _get_non_string_field_names(schema: StructType) -> list[str]:
    """Return non-string field names at any depth. String fields accept any JSON value."""
    names = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    structs = [
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    ]
    return names + [
        name for struct in structs for name in _get_non_string_field_names(struct)
    ]
