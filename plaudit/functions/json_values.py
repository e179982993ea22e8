"""Strict JSON object parsing with lenient field conversion.

The value parsers take a variant and return null on a type mismatch, so one malformed field does
not invalidate the whole record.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import settings
from plaudit.functions.arrays import bind

# By default the parser rejects strings longer than 20 million characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON = ANY_LENGTH | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = "_seal"
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_AND_ZONE_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_SECONDS_PER_DAY = 86_400


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate keys in variants, as JSON does. The last value is kept."""
    return settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_object(line: Column, schema: str | None = None) -> Column:
    """Parse a line into a struct, returning null unless it is exactly one complete JSON object.

    Fields in ``schema`` must be strings or variants, which accept any JSON value; see
    ``allow_duplicate_keys``. Spark's parser stops after the first value, so the line is wrapped in
    an array between two sentinels to detect trailing content. The sentinels contain the line's own
    hash, so the input cannot forge them.
    """

    def extract_payload(envelope: Column, digest: Column) -> Column:
        first, payload, last = (F.get(envelope["body"], i) for i in range(3))
        sentinels_match = (first[_SENTINEL_FIELD] == digest) & (
            last[_SENTINEL_FIELD] == digest
        )
        is_valid = (
            envelope["fault"].isNull()
            & sentinels_match
            & (F.size(envelope["body"]) == 3)
        )
        return F.when(is_valid & line.rlike(r"\A\s*\{"), payload)

    def parse(digest: Column) -> Column:
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}'))
        text = F.concat(
            F.lit('{"body":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
        )
        fields_ddl = ",".join(filter(None, [schema, f"{_SENTINEL_FIELD}:string"]))
        envelope = F.from_json(
            text, f"body array<struct<{fields_ddl}>>, fault string", _STRICT_JSON
        )
        return bind(envelope, lambda bound: extract_payload(bound, digest))

    return bind(F.md5(line), parse)


def restore_number_literal(text: Column, line: Column, field_name: str) -> Column:
    """Restore a string field's original numeric literal if the JSON parser reformatted it."""
    literals = F.regexp_extract_all(
        line, F.lit(rf'"{field_name}"\s*:\s*(-?\d[\d.eE+-]*)')
    )
    position = F.array_position(
        literals.try_cast("array<double>"), text.try_cast("double")
    )
    is_reformatted = (F.octet_length(text) < 32) & text.rlike(
        r"\A-?\d+\.\d+(E-?\d+)?\z"
    )
    return F.coalesce(
        F.when(is_reformatted, F.get(literals, position.cast("int") - 1)), text
    )


def parse_integer(value: Column) -> Column:
    """Parse a quoted or unquoted integer. Numbers with a fraction or exponent return null."""
    is_bigint_or_string = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(
        is_bigint_or_string, _text_matching(value, _INTEGER_PATTERN).try_cast("bigint")
    )


def number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a double."""
    return _text_matching(value, _NUMBER_PATTERN).try_cast("double")


def parse_date(value: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _text_matching(value, _DATE_PATTERN + r"\z").try_cast("date")


def parse_string_list(value: Column) -> Column:
    """Parse an array of strings, preserving order, duplicates and nulls."""
    return value.try_cast("array<string>")


def unwrap_integer(value: Column) -> Column:
    """Unwrap a MongoDB Extended JSON $numberInt or $numberLong. Other values pass through."""
    return F.coalesce(
        _get_field(value, "$numberInt"), _get_field(value, "$numberLong"), value
    )


def unwrap_number(value: Column) -> Column:
    """Unwrap $numberDouble as well as the wrappers handled by ``unwrap_integer``."""
    return F.coalesce(_get_field(value, "$numberDouble"), unwrap_integer(value))


def parse_wrapped_date(value: Column) -> Column:
    """Parse the ISO timestamp in $date as a UTC date, regardless of the session time zone."""
    text = _text_matching(
        _get_field(value, "$date"), _DATE_PATTERN + _TIME_AND_ZONE_PATTERN + r"\z"
    )
    epoch_days = F.floor(
        F.unix_seconds(text.try_cast("timestamp_ltz")) / _SECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def strip_wrappers(document: Column) -> Column:
    """Convert an Extended JSON document to plain JSON for readers without an explicit schema.

    Quotes inside JSON strings are escaped, so the patterns cannot match within a string value.
    """
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    numeric_wrapper = (
        r'\{\s*"\$number(?:Int|Long|Double)"\s*:\s*"(' + number_pattern + r')"\s*\}'
    )
    generic_wrapper = (
        r'\{\s*"\$(?:oid|date|number(?:Int|Long|Double))"\s*:\s*("[^"\\]*"|-?\d+)\s*\}'
    )
    return F.regexp_replace(
        F.regexp_replace(document, numeric_wrapper, "$1"), generic_wrapper, "$1"
    )


def _get_field(value: Column, field_name: str) -> Column:
    return F.try_variant_get(value, f'$["{field_name}"]', "variant")


def _text_matching(value: Column, pattern: str) -> Column:
    text = value.try_cast("string")
    return F.when(text.rlike(pattern), text)
