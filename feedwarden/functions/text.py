"""Column expressions for building and inspecting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_ONLY = r"\A[ \t\r\n]*+\z"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line breaks."""
    # Only strings that sort before "!" can start with whitespace, so the regex rarely runs.
    return (text < "!") & text.rlike(_WHITESPACE_ONLY)


def key_value_label(key: Column, value: Column) -> Column:
    """Format a label such as ``Key: 1, Value: val_1``, rendering nulls as ``null``."""
    return F.format_string("Key: %s, Value: %s", key, value)


def build_char_map(text: Column) -> Column:
    """Map each zero-based position in a string to its code point; return null for null input.

    Positions are cast to strings because Avro maps only support string keys.
    """
    length = F.length(text)
    positions = F.sequence(F.lit(0), length - 1).cast("array<string>")
    return F.when(length > 0, F.map_from_arrays(positions, F.split(text, ""))).when(
        length == 0, F.create_map().cast("map<string,string>")
    )


def build_name_struct(first_name: Column, last_name: Column) -> Column:
    """Build a struct for a person's name that includes a map, an array and a nested struct."""
    full_name = F.concat_ws(" ", first_name, last_name)
    name_fields = (
        full_name.alias("full"),
        first_name.alias("first"),
        last_name.alias("last"),
    )
    return F.struct(
        *name_fields,
        build_char_map(last_name).alias("last_letters"),
        F.array(full_name, first_name, last_name).alias("components"),
        F.struct(*name_fields).alias("name"),
    )
