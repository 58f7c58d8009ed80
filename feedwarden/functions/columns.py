"""Helpers for building expressions over columns with arbitrary names."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this name, even if the name contains dots."""
    return F.col(quoted(name))


def get_name_normalizer(df: DataFrame) -> Callable[[str], str]:
    """Return a column name normalizer that follows ``spark.sql.caseSensitive`` (off by default)."""
    return (
        str
        if df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
        else str.lower
    )


def get_column_type(df: DataFrame, name: str) -> DataType | None:
    """Return the type of the top-level column that `name` resolves to, or None if not found."""
    if name in df.schema.names:
        return df.schema[name].dataType
    normalize = get_name_normalizer(df)
    return next(
        (
            field.dataType
            for field in df.schema
            if normalize(field.name) == normalize(name)
        ),
        None,
    )


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dictionary of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so later filters and joins don't recompute it.

    Predicate pushdown inlines the expressions a filter depends on, even when that moves them from
    an aggregate's small output to its full input. Spark can't push a filter below the generator
    that produces the column.
    """
    return F.explode(F.array(expr))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(86_400_000_000)
    days = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(days.cast("int"))
