"""Field parsing for raw CSV records: comma delimiter, doubled quotes, no backslash escapes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields.

    Unlike ``from_csv``, this needs no schema, so extra and missing fields can be detected.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def count_fields(record: Column) -> Column:
    """Count the fields that `split_fields` would return, without the cost of splitting."""
    quote_aware_count = F.regexp_count(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(record.contains('"'), quote_aware_count).otherwise(
        _count_occurrences(record, ",") + 1
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def find_header_positions(header: Column, names: Column) -> Column:
    """Return the zero-based header index of each of `names`, or -1 if it is missing."""
    return F.transform(
        names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
