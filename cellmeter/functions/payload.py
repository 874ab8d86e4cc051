"""Strict parsing of JSON values.

Spark's built-in casts are too lenient for event times: the quoted epoch second ``"3412"``
becomes the year 3412, and one such message would advance a stream's watermark past all valid
events. Numbers and timestamps are therefore read as variants and converted by JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Inclusive epoch-second bounds of the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

# Capture groups: year, month, day, hour, minute, optional seconds, optional offset.
_ISO_DATE_TIME = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)"
    r"(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Capture groups: the quotes around a string value without escapes, any other string in full,
# and the first digit of a number.
_JSON_CONTENT = r'(")[^"\\\x00-\x1f]*+(")(?!\s*+:)|("(?:[^"\\]++|\\.)*+")|([1-9])\d*+'


def parse_json_integer(value: Column) -> Column:
    """Convert a variant to bigint, or return null if it is not a 64-bit JSON integer."""
    # Casting via a string is faster than casting the variant, which Spark interprets row by row.
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.to_json(value).try_cast("bigint")
    )


def parse_json_timestamp(value: Column) -> Column:
    """Parse a variant as integer epoch seconds or an ISO-8601 timestamp; otherwise return null."""
    value_type = F.schema_of_variant(value)
    timestamp = value.try_cast("timestamp")
    from_epoch = F.when(
        F.unix_seconds(timestamp).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp,
    )
    return F.when(value_type == "BIGINT", from_epoch).when(
        value_type == "STRING", parse_iso_timestamp(value.try_cast("string"))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def extract_group(index: int, default: str) -> Column:
        matched = F.regexp_extract(text, _ISO_DATE_TIME, index)
        return F.when(matched == "", default).otherwise(matched)

    normalized = F.concat(
        F.regexp_replace(text, _ISO_DATE_TIME, "$1-$2-$3T$4:$5:"),
        F.translate(extract_group(6, "00"), ",", "."),
        extract_group(7, "Z"),
    )
    return F.when(text.rlike(_ISO_DATE_TIME), normalized.try_cast("timestamp"))


def strip_json_values(text: Column) -> Column:
    """Strip value contents from JSON text, preserving keys, value types and syntax errors."""
    return F.regexp_replace(text, _JSON_CONTENT, "$1$2$3$4")


def extract_json_field_types(text: Column) -> Column:
    """Return an array of (field, kind) for a JSON object's top-level keys, in document order."""
    # Parsed as strings, "5" and the number 5 are indistinguishable. Prefix every JSON string with
    # a marker so that the first character of a value identifies its type.
    prefixed_json = F.regexp_replace(text, _JSON_STRING, '"s$1"')

    def infer_field_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"), json_type.alias("kind")
        )

    entries = F.map_entries(
        F.from_json(prefixed_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(entries, infer_field_type)
