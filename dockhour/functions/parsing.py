"""Lenient parsers for raw text. Malformed input yields null instead of raising an error."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, MapType, StringType, VariantType

from dockhour.schemas import struct

# A decimal point followed only by zeros, at the end of a field.
_ZERO_FRACTION = r"\.0*+(?=\s*+(?:,|\z))"
# Stricter than Spark's cast, which also accepts "inf", "1d" and hexadecimal.
_DECIMAL = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
# Reject year 0, which Spark accepts but is not a valid calendar year.
_ISO_MINUTE = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_CALENDAR_DATE = r"^(?!0000)(\d{4}-\d\d-\d\d\z|\d{8})"
# A field that starts with a quote. Its content is captured unless it contains a comma or a quote.
_QUOTED_FIELD = r'"(?<![^,]")(?:([^",]*+)"(?=,|\z)|(?:[^"]++|"")*+"?[^,]*+)'


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case but not accents."""
    return text.rlike(f"(?iu){re.escape(substring)}")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint."""
    return when(text != "", text.try_cast("long"))


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint, accepting ``12`` and ``12.0`` but not ``7.5`` or ``NA``."""
    without_fraction = regexp_replace(text, _ZERO_FRACTION, "").try_cast("long")
    return when(text.contains("."), without_fraction).otherwise(parse_integer(text))


def finite_number(text: Column) -> Column:
    """Parse ``text`` as a double; null for NaN, infinities, decimal commas and malformed input."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def iso_minute(text: Column, suffix: str = "") -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm`` followed by ``suffix`` as a ``timestamp_ntz``."""
    well_formed = text.rlike(rf"^{_ISO_MINUTE}{suffix}\z")
    return when(well_formed, F.substring(text, 1, 16).try_cast("timestamp_ntz"))


def calendar_date(text: Column) -> Column:
    """Parse a date from text that is exactly ``YYYY-MM-DD`` or starts with eight digits."""
    digits = translate(regexp_extract(text, _CALENDAR_DATE, 1), "-", "")
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def _strip_quotes(line: Column) -> Column:
    return when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "$1")
    ).otherwise(line)


def parse_csv_header(header: Column) -> Column:
    """Split a CSV header into column names, stripping quotes without further normalization."""
    return split(_strip_quotes(header), ",")


def csv_fields(line: Column) -> Column:
    """Split a CSV line of counts into fields for ``parse_integer``.

    Quotes are stripped and ``12.0`` becomes ``12``. A quoted field containing a comma or a quote
    is not a valid count and becomes an empty string. Processing the whole line at once keeps the
    generated code small enough for the JVM to compile.
    """
    return split(regexp_replace(_strip_quotes(line), _ZERO_FRACTION, ""), ",")


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive ``columns`` in a generator so that each is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it. It cannot do so
    with the output of a generator, and this one yields exactly one row.
    """
    return inline(
        array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def _parse_json_envelope(text: str, schema: DataType) -> Column:
    """Parse ``text`` into a struct with ``entries.document`` and a corrupt-record field ``fault``.

    ``from_json`` ignores trailing content after the first value. To detect it, a sentinel entry
    must directly follow the document. Its key is the hash of the text, so the text cannot forge it.
    """
    sentinel_key = xxhash64(text).cast("string")
    return from_json(
        concat(
            lit('{"entries":{"document":'),
            text,
            lit(',"'),
            sentinel_key,
            lit('":null}}'),
        ),
        struct(entries=MapType(StringType(), schema), fault=StringType()),
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"},
    )


def _is_valid_envelope(envelope: str, text: str) -> Column:
    expected_keys = array(lit("document"), xxhash64(text).cast("string"))
    return col(f"{envelope}.fault").isNull() & (
        map_keys(f"{envelope}.entries") == expected_keys
    )


def with_json_document(
    df: DataFrame, schema: DataType, text: str = "json_text"
) -> DataFrame:
    """Replace ``text`` with its parsed ``document``; null unless it is one complete JSON value.

    One mismatched element makes ``from_json`` drop the whole array. The rare documents that do not
    match ``schema`` are therefore reparsed as a variant, so only the mismatched values become null.
    """
    typed_df = df.select("*", evaluate_once(typed=_parse_json_envelope(text, schema)))
    matches_schema = _is_valid_envelope("typed", text)
    fallback = when(matches_schema, None).otherwise(
        _parse_json_envelope(text, VariantType())
    )
    variant_df = typed_df.select("*", evaluate_once(loose=fallback))
    is_json = _is_valid_envelope("loose", text)
    document = when(matches_schema, col("typed.entries.document")).when(
        is_json, col("loose.entries.document").try_cast(schema)
    )
    return variant_df.withColumn("document", document).drop(text, "typed", "loose")
