"""Decoding of topic records: UTF-8 checks, strict JSON objects, typed fields.

Records carry a binary key and a binary value.  A value is accepted when it is
valid UTF-8 holding exactly one JSON object (RFC 8259): ``try_parse_json``
already rejects NaN/Infinity tokens, cut-off text, single quotes and comments,
and the object check below rejects top-level arrays and scalars as well as
text trailing after the object.  Fields are then read under ``ROOT``.  That costs
about as much for each field as parsing, so values with many fields have those of
the usual types read at once (``usual_double``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space (RFC 8259, section 2): space, tab, LF, CR.
JSON_WHITESPACE = " \t\n\r"

# Where a parsed record's object lies.
ROOT = "$[0]"

# ISO-8601 local date-time: date, 'T', hours, minutes, seconds, optional fraction.
ISO_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def utf8_text(binary: Column) -> Column:
    """The bytes as a string, or NULL when they are NULL or not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def parsed_alone(text: Column) -> Column:
    """``text`` parsed as the first of two array elements, the other being a hash of it; else NULL.

    The parser ignores what follows the first value, so the hash tells whether
    it read to the end: text that closes the array early can't hold its own hash.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_one_object(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing more, given ``parsed_alone`` of it."""
    ends = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)
    return ends & F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def usual_double(value: Column, variant: Column, path: str) -> Column:
    """``value`` if it is a finite number, else what ``json_double`` reads at ``path``."""
    return F.when(F.abs(value) < F.lit(float("inf")), value).otherwise(json_double(variant, path))


def json_string(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "string")


# An integer written out: optional sign and digits, surrounding blanks allowed.
INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def json_int(variant: Column, path: str) -> Column:
    """An integer from a JSON integer or a string holding one; else NULL.

    Fractions (2.5), booleans and out-of-range values give NULL rather than
    being truncated or coerced.
    """
    return written_int(F.try_variant_get(variant, path, "string"))


def written_int(text: Column) -> Column:
    """``json_int`` of a field already read as text."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def json_double(variant: Column, path: str) -> Column:
    """A double from a JSON number or a string holding one; else NULL.

    Booleans and text such as ``1.5d`` give NULL rather than being coerced.
    """
    text = F.try_variant_get(variant, path, "string")
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))


def json_boolean(variant: Column, path: str) -> Column:
    """A boolean from JSON ``true`` or ``false`` or a string holding one; else NULL."""
    text = F.try_variant_get(variant, path, "string")
    return F.when(text.isin("true", "false"), text == "true")


def iso_datetime(text: Column) -> Column:
    """Zoneless ISO-8601 date-time text read as UTC, fraction kept; else NULL.

    The appended ``Z`` makes the result independent of the session time zone.
    """
    return F.when(
        text.rlike(ISO_LOCAL_DATETIME),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
