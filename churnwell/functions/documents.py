"""Strict parsing and canonical serialisation of JSON documents, represented as ``variant`` values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from churnwell.functions.parsing import parse_as
from churnwell.schemas import STRING, quoted
from churnwell.session import ensure_session_setting

# Keep null fields, and write timestamps in UTC with microsecond precision and no time zone suffix.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
}

PARSER_LIMITS = "strings of 20 million characters, keys of 50,000, numbers of 1,000 digits, 999 levels, 128 MB in all"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so that Spark evaluates it once per row.

    Otherwise the optimiser inlines the expression into every filter that references it, recomputing it each time.
    """
    return explode(array(value))


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str = "document"
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, which is null unless the input is exactly one valid JSON object.

    Duplicate keys keep their last value. Spark's parser ignores anything after the first value, so the input
    is wrapped in an array with its own hash as a sentinel. Trailing content displaces the sentinel and is rejected.
    """
    ensure_session_setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys")
    is_object = _is_json_object(col(input_col), col(output_col))
    parsed_df = df.withColumn(
        output_col, evaluate_once(_parse_with_sentinel(col(input_col)))
    )
    return parsed_df.withColumn(
        output_col,
        evaluate_once(when(is_object, variant_get(output_col, "$[0]", "variant"))),
    )


def beyond_parser_limits(text: Column) -> Column:
    """Check whether text that failed to parse exceeded ``PARSER_LIMITS`` rather than being malformed.

    Parsing is retried with strings emptied and numbers truncated.
    """
    simplified_json = regexp_replace(
        regexp_replace(text, _JSON_STRING_PATTERN, '""'), r"(?<=\d\d)\d+", ""
    )
    exceeds_max_depth = simplified_json.rlike(r"(?:[\[{][^\[\]{}]*+){999}+")
    return (length(text) > 1_000) & (
        _is_json_object(simplified_json, _parse_with_sentinel(simplified_json))
        | exceeds_max_depth
    )


def get_json_field(document: Column, path: str) -> Column:
    """Extract the value at a case-sensitive, dot-separated path, or null if it is missing."""
    return try_variant_get(document, f"$.{path}", "variant")


def get_json_text(document: Column, path: str) -> Column:
    """Extract the quoted or unquoted value at ``path`` as a string, or null if it is missing or null."""
    return try_variant_get(document, f"$.{path}", "string")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Other types become null."""
    is_number = substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return when(is_number, value.try_cast("double"))


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Other types become null."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of keys to variants. Other types become null."""
    return value.try_cast("map<string,variant>")


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, or null if invalid. Strings must be JSON strings; other scalars may be quoted or not."""
    if isinstance(data_type, ArrayType):
        return transform(
            as_array(value), lambda element: as_type(element, data_type.elementType)
        )
    return (
        as_string(value)
        if data_type == STRING
        else parse_as(value.try_cast("string"), data_type)
    )


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialise the given columns as a JSON object with sorted keys."""
    return to_json(struct(*map(quoted, sorted(columns))), JSON_OPTIONS)


def _parse_with_sentinel(text: Column) -> Column:
    return try_parse_json(
        concat(lit("["), text, lit(',"'), xxhash64(text).cast("string"), lit('"]'))
    )


def _is_json_object(text: Column, parsed_array: Column) -> Column:
    return text.rlike(r"\A\s*\{") & (
        try_variant_get(parsed_array, "$[1]", "string") == xxhash64(text).cast("string")
    )
