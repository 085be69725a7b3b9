"""Strict JSON parsing of response bodies, which may be truncated, HTML or an error object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

MALFORMED = "malformed"
ERROR_BODY = "error_body"
BAD_FIELD = "bad_field"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: Column, schema: str) -> Column:
    """Parse a valid body using a DDL schema. Fields with mismatched types become null."""
    return from_json(body, schema, _STRICT_JSON_OPTIONS)


def parse_envelope(body: Column, *field_names: str, as_text: bool = False) -> Column:
    """Parse a body so that ``failure_reason`` can check that it is a single complete JSON object.

    Spark's parser ignores anything after the first value, so the body is wrapped in a two-element
    array to force a full parse. The second element is a sentinel holding the body's hash, which a
    body that closes the array early cannot forge. The first holds ``error`` as a string and
    ``field_names`` as variants, which distinguish an explicit null from a missing field. Set
    ``as_text`` to parse those fields as strings instead.
    """
    field_type = "STRING" if as_text else "VARIANT"
    fields_ddl = ", ".join(
        ["error: STRING", *(f"`{name}`: {field_type}" for name in field_names)]
    )
    wrapped = concat(
        lit("["), body, lit(',{"error":"'), _end_sentinel(body), lit('"}]')
    )
    return from_json(wrapped, f"ARRAY<STRUCT<{fields_ddl}>>", _STRICT_JSON_OPTIONS)


def get_envelope_field(envelope: Column, field_name: str) -> Column:
    """Return a top-level field from a parsed envelope."""
    return get(envelope, 0)[field_name]


def failure_reason(envelope: Column, body: Column) -> Column:
    """Return ``malformed``, ``error_body``, or null for an object with a null or missing ``error``."""
    is_complete = get(envelope, 1)["error"].eqNullSafe(_end_sentinel(body))
    is_malformed = ~is_complete | get(envelope, 0).isNull()
    is_error = get_envelope_field(envelope, "error").isNotNull()
    return when(is_malformed, MALFORMED).when(is_error, ERROR_BODY)


def is_valid_body(body: Column) -> Column:
    """Check that the body has no ``failure_reason``, parsing it only once when used in a filter."""
    expected_errors = lit(None).cast("string"), _end_sentinel(body)
    expected_envelope = array(
        *(struct(error.alias("error")) for error in expected_errors)
    )
    return parse_envelope(body).eqNullSafe(expected_envelope)


def _end_sentinel(body: Column) -> Column:
    return xxhash64(body).cast("string")


def json_integer(value: Column) -> Column:
    """Cast a variant holding a quoted or unquoted 64-bit integer to ``bigint``; otherwise null."""
    text = value.try_cast("string")
    is_integer = schema_of_variant(value).isin("BIGINT", "STRING") & text.rlike(
        r"\A-?[0-9]+\z"
    )
    return when(is_integer, text.try_cast("bigint"))
