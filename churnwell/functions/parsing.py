"""Strict parsing of strings into typed values.

A plain cast is lenient: it trims whitespace and accepts "2025" as a date and "yes" as true. These helpers
require the string to match the target type's pattern first, and anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when
from pyspark.sql.types import DataType

from churnwell.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP

# Regex for the accepted string format of each data type.
TYPE_PATTERNS = {
    INT: r"[+-]?\d+",
    LONG: r"[+-]?\d+",
    DOUBLE: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    BOOLEAN: r"(?i:true|false)",
    DATE: r"\d{4}-\d\d-\d\d",
    TIMESTAMP: r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?",
}


def matches_type_pattern(text: Column, data_type: DataType) -> Column:
    """Check whether the entire string matches the pattern for ``data_type``."""
    return text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is empty or invalid."""
    if data_type == STRING:
        return nullif(text, lit(""))
    return when(matches_type_pattern(text, data_type), text.try_cast(data_type))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")
