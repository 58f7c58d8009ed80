"""Strict parsing of raw strings into typed values.

Spark's casts trim whitespace and accept forms such as ``1e3``, ``NaN`` or a bare year. A quality
check must not repair its input, so these conversions accept one format and return null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

# Each pattern matches the full string. They avoid backslashes so they can be embedded in SQL.
_END_OF_INPUT = "(?!(?s).)"
INTEGER_PATTERN = "^-?[0-9]+" + _END_OF_INPUT
DECIMAL_PATTERN = "^-?[0-9]+([.][0-9]+)?" + _END_OF_INPUT
SCIENTIFIC_NOTATION_PATTERN = "^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?" + _END_OF_INPUT
UTC_TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z" + _END_OF_INPUT
)

_PATTERNS_BY_TYPE = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: DECIMAL_PATTERN,
    TimestampType: UTC_TIMESTAMP_PATTERN,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is malformed, invalid or out of range."""
    if isinstance(data_type, StringType):
        return text
    for base_type, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
