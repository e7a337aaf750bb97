"""Parse stored API responses, with `status` and `body` columns, into records.

A response is valid if it has status 200 and its body is one complete JSON array.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    left,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

from gleanery.functions.documents import STRICT_JSON_OPTIONS
from gleanery.operators.columns import with_column_computed_once

HTTP_OK = 200
# The cheapest type to convert elements to, for jobs that only count them.
PLACEHOLDER_ELEMENT_TYPE = "boolean"

FAILED_STATUS = "failed_status"
MISSING_BODY = "missing_body"
MALFORMED_BODY = "malformed_body"

# A random JSON key, so that source data cannot collide with it.
_END_SENTINEL = f"end_{secrets.token_hex(6)}"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Match everything up to the end of the next -0.0 that is outside a string and has no exponent.
_NEGATIVE_ZERO_PATTERN = r"-0\.0++(?![0-9eE])"
_UP_TO_NEGATIVE_ZERO_PATTERN = rf'\G(?:"(?:[^"\\]|\\.)*+"|(?!{_NEGATIVE_ZERO_PATTERN})[^"])*+{_NEGATIVE_ZERO_PATTERN}'


def parse_response_body(responses: DataFrame, sql_type: str) -> DataFrame:
    """Add `document`: the body parsed as `sql_type`, if the status is 200 and it is one JSON value.

    Duplicate object keys keep the last value. Spark supports this only through a config option,
    which is enabled on the session of `responses`. Valid JSON that exceeds the parser's limits,
    such as a string of over 20 million characters, fails the job with an error naming the response.
    """
    responses.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Without an exponent, -0.0 would be parsed as a decimal, which loses the sign.
    with_exponent = regexp_replace("body", _UP_TO_NEGATIVE_ZERO_PATTERN, "$0e0")
    body = when(col("body").contains("-0.0"), with_exponent).otherwise(col("body"))
    # Spark's parser ignores anything after the first value. Inside an envelope, trailing text
    # either causes a syntax error or keeps the sentinel key from being parsed.
    envelope = concat(lit('{"document":'), body, lit(f',"{_END_SENTINEL}":true}}'))
    # `from_json` only skips over the body here, so it has no limit on the length of a value.
    is_valid = from_json(envelope, f"{_END_SENTINEL} boolean", STRICT_JSON_OPTIONS)[
        _END_SENTINEL
    ]
    label = (
        col("response_id")
        if "response_id" in responses.columns
        else left("body", lit(80))
    )
    size_error = raise_error(
        format_string("response %s is valid JSON but too large", label)
    )
    variant = coalesce(try_parse_json(envelope), when(is_valid, size_error))
    envelope_struct = try_variant_get(
        variant, "$", f"struct<document:{sql_type}, {_END_SENTINEL}:boolean>"
    )
    parsed = with_column_computed_once(
        responses, "_opened", when(col("status") == HTTP_OK, envelope_struct)
    )
    document = when(col("_opened")[_END_SENTINEL], col("_opened.document"))
    return parsed.withColumn("document", document).drop("_opened")


def parse_response_array(
    responses: DataFrame, element_type: str = PLACEHOLDER_ELEMENT_TYPE
) -> DataFrame:
    """Add `elements`: the parsed array for valid responses, and null otherwise.

    Args:
        element_type: the SQL type to cast each element to, such as `variant` or a
            `record_type`. Values that cannot be cast become null without affecting the others.
    """
    parsed = parse_response_body(responses, f"array<{element_type}>")
    return parsed.withColumnRenamed("document", "elements")


def explode_response_elements(
    responses: DataFrame, element_type: str = "variant"
) -> DataFrame:
    """Explode each valid response into one row per `element`, with its `position`.

    All input columns except `status` and `body` are passed through.
    """
    passthrough_columns = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    parsed = parse_response_array(
        responses.filter(col("status") == HTTP_OK), element_type
    )
    return parsed.select(
        *passthrough_columns, posexplode("elements").alias("position", "element")
    )


def rejection_reason() -> Column:
    """Return why a response parsed by `parse_response_array` is invalid, or null if it is valid."""
    return (
        when(~col("status").eqNullSafe(HTTP_OK), FAILED_STATUS)
        .when(col("body").isNull(), MISSING_BODY)
        .when(col("elements").isNull(), MALFORMED_BODY)
    )
