"""Profile empty and blank strings, which count as complete in Avro but are read as null in CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.functions.text import is_blank


def blank_text_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null, empty and blank rows per group and column, with non-null and non-blank ratios."""

    def build_counts(name: str) -> Column:
        text = column(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(text).alias("present"),
            F.count_if(text == "").alias("empty"),
            F.count_if(is_blank(text)).alias("without_content"),
        )

    totals = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.array(*map(build_counts, columns)).alias("counts"),
    )
    return totals.selectExpr(*by, "row_count", "inline(counts)").selectExpr(
        *by,
        "column_name",
        "row_count - present AS null_rows",
        "empty AS empty_rows",
        "without_content - empty AS blank_rows",
        "try_divide(present, row_count) AS completeness",
        "try_divide(present - without_content, row_count) AS content_share",
    )
