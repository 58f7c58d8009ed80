"""Cast DataFrames with mismatched column types to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from feedwarden.functions.columns import column
from feedwarden.functions.parsing import parse_as


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in `schema` to their target types, leaving other columns unchanged.

    Strings are parsed strictly. Values that can't be cast become null; no rows are dropped.
    """

    def cast_field(field: StructField) -> Column:
        if isinstance(df.schema[field.name].dataType, StringType):
            return parse_as(column(field.name), field.dataType)
        return column(field.name).try_cast(field.dataType)

    mismatched = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns({field.name: cast_field(field) for field in mismatched})
