"""Column expressions for parsing and inspecting raw JSON lines."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Spark's reader accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random sentinel key, so input lines can't spoof the wrapper added by `parse_json_line`.
_END_MARKER = uuid.uuid4().hex

_OPENING_QUOTE = '(?<![0-9])"'
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_TOKENS = (
    rf'({_OPENING_QUOTE}{_STRING_BODY})("\s*+:)',  # object key, in groups 1 and 2
    rf'({_OPENING_QUOTE}){_STRING_BODY}(")',  # string value, with its quotes in groups 3 and 4
    r'"(?s:.*)',  # malformed string; consume the rest to avoid retrying at later quotes
    r"[1-9][0-9]*+",  # digits
)


def parse_json_line(line: Column, schema: StructType) -> Column:
    """Parse a JSON line into the wrapper struct that `extract_object_fields` expects.

    Spark stops reading after the first value, so ``{} junk`` would be accepted. Wrapping the line
    in an array, followed by an end marker, forces the parser to consume the entire line.
    """
    element_schema = StructType([*schema]).add(_END_MARKER, "boolean")
    wrapper_schema = (
        StructType().add(_END_MARKER, ArrayType(element_schema)).add("fault", "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"{_END_MARKER}":['), line, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    return F.from_json(
        wrapped, wrapper_schema, STRICT_JSON | {"columnNameOfCorruptRecord": "fault"}
    )


def extract_object_fields(parsed: Column, names: Sequence[str] = ()) -> Column:
    """Extract the named fields from a `parse_json_line` result as a struct.

    Returns null unless the line is a single JSON object whose values all match the schema.
    """
    record, sentinel = (F.get(parsed[_END_MARKER], index) for index in (0, 1))
    fields = F.struct(*(record[name].alias(name) for name in names))
    return F.when(
        parsed["fault"].isNull() & record.isNotNull() & sentinel[_END_MARKER], fields
    )


def is_json_object(line: Column) -> Column:
    """Check whether the entire line is exactly one well-formed JSON object."""
    parsed = F.array(parse_json_line(line, StructType()))
    return F.exists(parsed, lambda result: extract_object_fields(result).isNotNull())


def shape(line: Column) -> Column:
    """Normalize a line by emptying string values and zeroing numbers: ``{"a":"","b":[0.0]}``.

    Keys and types are preserved, and a corrupt line stays corrupt. Lines with the same structure
    reduce to a few distinct shapes.
    """
    # All tokens share one replacement, so strings also get a zero, which is then removed.
    masked = F.regexp_replace(line, "|".join(_TOKENS), r"$1$3\0$2$4")
    return F.replace(masked, F.lit('0"'), F.lit('"'))
