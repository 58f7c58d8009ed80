"""Flatten structs, maps and arrays into top-level columns or rows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from feedwarden.functions.columns import (
    column,
    collection_literal,
    get_name_normalizer,
    quoted,
)
from feedwarden.operators.joins import union_all
from feedwarden.workspace import collect_bounded, create_local_dataframe

SEPARATOR = "__"
MAX_MAP_KEYS = 10_000
_MAX_FUSED_LOOKUPS = 8

_SCHEMA_LISTING = (
    StructType()
    .add("path", "string")
    .add("position", "integer")
    .add("depth", "integer")
    .add("data_type", "string")
    .add("nullable", "boolean")
)


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs depth-first into columns named by their field path, e.g. ``name__first``.

    Arrays and maps are not exploded and a null struct yields null columns, so rows are preserved.
    """
    paths = list(_leaf_paths(df.schema))
    names = [SEPARATOR.join(path) for path in paths]
    _check_name_collisions(df, names)
    leaves = (".".join(map(quoted, path)) for path in paths)
    return df.selectExpr(
        *(f"{leaf} AS {quoted(name)}" for leaf, name in zip(leaves, names))
    )


def _leaf_paths(struct: StructType) -> Iterator[tuple[str, ...]]:
    for field in struct:
        subpaths = (
            _leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        yield from ((field.name, *subpath) for subpath in subpaths)


def _check_name_collisions(df: DataFrame, names: Sequence[str]) -> None:
    name_counts = Counter(map(get_name_normalizer(df), names))
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"These column names would collide: {', '.join(duplicates)}")


def map_key_usage(df: DataFrame, map_column: str) -> DataFrame:
    """For each ``map_key``, count the rows that contain it and those with a non-null value."""
    entries = df.select(F.explode(column(map_column)).alias("map_key", "map_value"))
    return entries.groupBy("map_key").agg(
        F.count("*").alias("rows_with_key"),
        F.count("map_value").alias("rows_with_value"),
    )


def find_map_keys(
    df: DataFrame, map_column: str, most: int = MAX_MAP_KEYS
) -> list[Any]:
    """Collect the distinct map keys. Raises above `most` keys; explode such maps instead."""
    keys = df.select(F.explode(F.map_keys(column(map_column)))).distinct()
    return [key for (key,) in collect_bounded(keys, most, f"keys in {map_column}")]


def widen_map(
    df: DataFrame,
    map_column: str,
    keys: Iterable[Any] | None = None,
    *,
    most_keys: int = MAX_MAP_KEYS,
) -> DataFrame:
    """Append a ``<map_column>__<key>`` column per key, in lexicographic order, keeping the map.

    Explicit `keys` make the schema independent of the data and support streaming. Otherwise, an
    extra pass discovers the keys and raises if there are more than `most_keys`.
    """
    keys = sorted(
        set(find_map_keys(df, map_column, most_keys) if keys is None else keys), key=str
    )
    names = [f"{map_column}{SEPARATOR}{key}" for key in keys]
    _check_name_collisions(df, [*df.columns, *names])
    map_expr = column(map_column)
    lookups = [map_expr[key] for key in keys]
    if len(keys) > _MAX_FUSED_LOOKUPS:
        # Each lookup is a loop, and whole-stage code generation fuses them into one method that
        # the JVM compiles late or never. A lambda makes Spark generate small methods instead.
        lookups[0] = F.transform_values(map_expr, lambda _, value: value)[keys[0]]
    return df.select("*", *(lookup.alias(name) for lookup, name in zip(lookups, names)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns`, which must share a type, to long format and drop null values.

    Each row has the ``column_name``, its 1-based ``position`` in `df`, and the ``value``.
    """
    positions = {name: position for position, name in enumerate(df.columns, start=1)}
    labels = [{"column_name": name, "position": positions[name]} for name in columns]
    label = collection_literal(
        labels, "array<struct<column_name:string, position:int>>"
    )[F.col("place")]
    return (
        df.select(
            *id_columns,
            F.posexplode(F.array(*map(quoted, columns))).alias("place", "value"),
        )
        .filter("value IS NOT NULL")
        .select(*id_columns, label.alias("label"), "value")
        .select(*id_columns, "label.*", "value")
    )


def explode_collections(
    df: DataFrame, collections: Mapping[str, Column], id_columns: Sequence[str]
) -> DataFrame:
    """Explode each labeled array or map into one row per element, keyed by index or map key.

    Each collection gets a separate scan that reads only that collection and `id_columns`.
    """

    def explode_collection(label: str, collection: Column) -> DataFrame:
        is_map = isinstance(df.select(collection).schema[0].dataType, MapType)
        exploded = (F.explode if is_map else F.posexplode)(collection)
        entries_df = df.select(
            *id_columns,
            F.lit(label).alias("collection"),
            exploded.alias("entry_key", "entry_value"),
        )
        return entries_df.withColumn("entry_key", F.col("entry_key").cast("string"))

    return union_all(
        explode_collection(label, collection)
        for label, collection in collections.items()
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as one row per field, including nested fields, with parents first."""
    fields = [
        {
            "path": ".".join(path),
            "position": position,
            "depth": len(path),
            "data_type": field.dataType.typeName(),
            "nullable": field.nullable,
        }
        for position, (path, field) in enumerate(_walk_fields(df.schema), start=1)
    ]
    return create_local_dataframe(df.sparkSession, fields, _SCHEMA_LISTING)


def _walk_fields(
    data_type: DataType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], StructField]]:
    for field in _child_fields(data_type):
        path = (*parent_path, field.name)
        yield path, field
        yield from _walk_fields(field.dataType, path)


def _child_fields(data_type: DataType) -> list[StructField]:
    match data_type:
        case StructType():
            return data_type.fields
        case ArrayType():
            return [
                StructField("element", data_type.elementType, data_type.containsNull)
            ]
        case MapType():
            return [
                StructField("key", data_type.keyType, False),
                StructField("value", data_type.valueType, data_type.valueContainsNull),
            ]
    return []
