"""Strict parsers for vendor text. Malformed input returns null and never raises.

Spark's built-in casts and JSON reader are lenient: they accept padding, partial dates and trailing text after
a document. Each format is validated before parsing so that corrupt responses cannot load as valid data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    col,
    concat,
    from_json,
    isnan,
    json_object_keys,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tapehouse.schemas import schema_of

# Accepted formats for dates, numbers, integers and timestamps with a UTC offset.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,3})?"
_INTEGER = r"[+-]?\d++"
_TIMESTAMP = _DATE + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?(?:Z|[+-]\d{2}:?\d{2})"

# Matches one CSV field, either unquoted or quoted with inner quotes doubled.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'

# Matches the end of a JSON key and its numeric value. A quote after a letter or digit can only close a string.
_NUMERIC_VALUE = r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.isNotNull() & text.rlike(rf"\A{pattern}\z")


def is_number(text: Column) -> Column:
    """Check whether `text` is a finite decimal number of any size. Return false for null."""
    return _is_full_match(text, _NUMBER)


def is_integer(text: Column) -> Column:
    """Check whether `text` consists of digits with an optional sign. Return false for null."""
    return _is_full_match(text, _INTEGER)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a number as `data_type`, rounding half up. Return null on invalid input or overflow."""
    return when(is_number(text), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse an integer as a bigint. Return null on invalid input or overflow."""
    return when(is_integer(text), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return when(_is_full_match(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset."""
    return when(_is_full_match(text, _TIMESTAMP), text.try_cast("timestamp"))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return when(~isnan(number), col(number) if isinstance(number, str) else number)


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def quote_json_numbers(text: Column) -> Column:
    """Quote numeric field values in JSON text. Spark would otherwise parse them as doubles and lose precision."""
    return regexp_replace(text, _NUMERIC_VALUE, '$1"$2"')


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse one complete JSON document with the given schema. Return null if it is invalid."""
    return when(
        _is_well_formed_json(text),
        _parse_in_envelope(text, schema_of(document=schema))["document"],
    )


def parse_json_with_corrupt_record(text: Column, schema: DataType) -> Column:
    """Like `parse_json`, but return a struct with the parsed `document` and `misfit`, set on a schema mismatch."""
    return when(
        _is_well_formed_json(text),
        _parse_in_envelope(text, schema_of(document=schema, misfit=StringType())),
    )


def _parse_in_envelope(text: Column, envelope_schema: StructType) -> Column:
    return from_json(
        concat(lit('{"document":'), text, lit("}")),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed_json(text: Column) -> Column:
    """Check whether `text` is well-formed JSON.

    `from_json` returns partial results for malformed input, so the text is wrapped in an envelope whose
    last field is only parsed if everything before it is well-formed.
    """
    envelope = concat(lit('{"skipped":['), text, lit('],"complete":true}'))
    return from_json(envelope, "complete boolean", _STRICT_JSON_OPTIONS)["complete"]


def has_json_key(text: Column, document: Column, key: str) -> Column:
    """Check whether the JSON object in `text`, parsed as `document`, contains `key`, even with a null value."""
    return document[key].isNotNull() | array_contains(
        json_object_keys(text), key
    ).eqNullSafe(True)


def json_entries(json_map: Column) -> Column:
    """Return the (key, value) entries of a JSON object parsed as a map, keeping the last entry for each key."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return array_remove(
        regexp_extract_all(text, lit(f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), 0), ""
    )


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"), 1),
        unquote,
    )
