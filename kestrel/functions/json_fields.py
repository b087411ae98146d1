"""Reading event JSON with one ``from_json`` pass.

Fields are read as text: Spark then hands back the decoded string for JSON
strings and the literal text for numbers, booleans and nested values, so an
id written as the number ``1001000`` becomes ``'1001000'``. A corrupt-record
column tells a payload that is not a JSON object apart from an object whose
fields are simply missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# Event time must be ISO-8601 UTC with a 'Z' and an optional 1-9 digit fraction.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# The same with an offset such as +02:00 in place of the 'Z'.
ISO_OFFSET_PATTERN = ISO_UTC_PATTERN.replace("Z", "[+-][0-9]{2}:[0-9]{2}")

# A decimal number written as text: optional sign, digits, optional fraction
# and exponent (Spark renders some JSON floats in exponent form).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def text_fields_schema(fields: list[str]) -> T.StructType:
    """All ``fields`` as strings, plus the corrupt-record column."""
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType())]
    )


def parse_json_fields(payload: Column, fields: list[str]) -> Column:
    """Struct of the top-level ``fields`` of a JSON payload, read as text."""
    return F.from_json(
        payload,
        text_fields_schema(fields),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
         "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def is_json_object(payload: Column, parsed: Column) -> Column:
    """True when ``payload`` is one JSON object.

    The parser stops after the first object. Nothing can follow it if the payload's first
    closing brace is also its end. Other payloads are also read as the content of an array,
    which must have one element.
    """
    alone = (
        payload.rlike(r"^\s*\{")
        & payload.rlike(r"\}\s*$")
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))
    )
    return (
        payload.isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & (payload.rlike(r"^[ \t\r\n]*\{[^}]*+\}[ \t\r\n]*\z") | alone)
    )


def iso_utc_instant(text: Column) -> Column:
    """Instant of an ISO-8601 UTC text, truncated to milliseconds; else null.

    Only ``YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z`` is accepted: offsets, zoneless
    text, bare dates and epoch numbers are not. Impossible dates give null.
    """
    longest = len("2026-01-31T00:00:00.000Z")
    millis_text = F.when(F.length(text) <= longest, text).otherwise(
        F.regexp_replace(text, r"(\.[0-9]{1,3})[0-9]*Z\z", "$1Z"))
    parsed = millis_text.try_cast(T.TimestampType())
    return F.when(text.rlike(ISO_UTC_PATTERN), parsed)


def offset_instant(text: Column) -> Column:
    """Instant of an ISO-8601 text with a numeric offset instead of ``Z``; else null.

    Offsets go up to 18 hours. The instant is truncated to milliseconds.
    """
    millis_text = F.regexp_replace(text, r"(\.[0-9]{1,3})[0-9]*([+-][0-9]{2}:[0-9]{2})\z", "$1$2")
    return F.when(text.rlike(ISO_OFFSET_PATTERN), millis_text.try_cast(T.TimestampType()))


def epoch_millis_instant(payload: Column, field: str, text: Column) -> Column:
    """Instant of a JSON integer of 12 or 13 digits, epoch milliseconds; else null.

    ``text`` is the field's text; the payload tells a number from a quoted one.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(payload), f"$.{field}", "variant"))
    return F.when(text.rlike(r"^[1-9][0-9]{11,12}\z") & (kind == "BIGINT"),
                  F.timestamp_millis(text.try_cast(T.LongType())))


def decimal_text_to_long(text: Column) -> Column:
    """Whole part of a decimal number given as text, truncated toward zero.

    Anything that is not a decimal number (null, empty, other words,
    booleans) and values beyond the ``bigint`` range give 0.
    """
    cut = F.regexp_replace(text, r"^([+-]?[0-9]*\.[0-9]{9})[0-9]+\z", "$1")  # a cast would round
    as_decimal = cut.try_cast(T.DecimalType(38, 9))
    whole = as_decimal.try_cast(T.LongType())
    return F.coalesce(
        F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast(T.LongType()))
        .when(text.rlike(DECIMAL_PATTERN), whole),
        F.lit(0).cast("bigint"))
