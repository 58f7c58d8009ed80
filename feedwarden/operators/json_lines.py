"""Parsing, corrupt record detection and schema inference for raw JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from feedwarden.functions.columns import evaluate_once
from feedwarden.functions.json_text import (
    STRICT_JSON,
    is_json_object,
    extract_object_fields,
    shape,
    parse_json_line,
)
from feedwarden.functions.text import is_blank
from feedwarden.workspace import materialize

_LEVELS_PER_PASS = 4


def find_corrupt_lines(lines: DataFrame, text_col: str) -> DataFrame:
    """Return the rows whose line is neither a single JSON object nor blank, unchanged."""
    return lines.filter(~is_blank(F.col(text_col)) & ~is_json_object(F.col(text_col)))


def parse_objects(
    lines: DataFrame, text_col: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each JSON object line into a row of the `keep` columns followed by `schema` fields.

    Missing keys, values of the wrong type and invalid elements of numeric arrays become null;
    all other values are preserved. For duplicate keys, the last value is used.
    """
    line = F.col(text_col)
    parsed = lines.select(
        *keep, text_col, evaluate_once(parse_json_line(line, schema)).alias("_parsed")
    )
    # The first parse handles nearly all lines. Only the rest are reparsed by the fallback.
    fields = F.coalesce(
        extract_object_fields(F.col("_parsed"), schema.names),
        F.when(is_json_object(line), _parse_valid_fields(line, schema)),
    )
    objects = parsed.select(*keep, evaluate_once(fields).alias("_fields"))
    return objects.filter("_fields IS NOT NULL").select(*keep, "_fields.*")


def _parse_valid_fields(line: Column, schema: StructType) -> Column:
    """Parse a JSON object, replacing values that don't match `schema` with null.

    If the last value of a duplicate key has the wrong type, Spark falls back to an earlier one.
    Comparing against the raw text of the last value discards that fallback.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )

    def get_last_value(field: StructField, typed: Column, raw: Column) -> Column:
        value = typed[field.name].try_cast(field.dataType)
        if isinstance(field.dataType, (NumericType, BooleanType)):
            value = F.when(raw[field.name].try_cast(field.dataType) == value, value)
        return value.alias(field.name)

    return F.zip_with(
        F.array(F.from_json(line, _to_string_arrays(schema), STRICT_JSON)),
        F.array(F.from_json(line, string_schema, STRICT_JSON)),
        lambda typed, raw: F.struct(
            *(get_last_value(field, typed, raw) for field in schema)
        ),
    )[0]


def _to_string_arrays(data_type: DataType) -> DataType:
    """Replace numeric array types with string arrays, recursing into structs.

    Spark nulls an entire numeric array if one element is invalid, but keeps a string array.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_string_arrays(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return ArrayType(StringType())
    return data_type


def infer_types(lines: DataFrame, text_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a DataFrame with the inferred ``data_type`` of every key ``path`` in the JSON objects.

    Spark's built-in inference merges all lines into one schema held in a single process, and
    drops empty objects and keys nested under a mixed-type path. This function keeps them, and
    the number of paths can scale with the data.

    Each task first deduplicates its lines by shape. The shapes are expanded `_LEVELS_PER_PASS`
    levels at a time, so only more deeply nested data needs another pass, which reads only shapes.
    """
    shapes = lines.select(*by, shape(F.col(text_col)).alias("shape")).distinct()
    valid_shape = F.when(is_json_object(F.col("shape")), F.col("shape"))
    nodes = shapes.select(
        *by,
        F.lit(None).cast("string").alias("path"),
        F.lit(0).alias("list_depth"),
        F.lit("struct").alias("kind"),
        evaluate_once(valid_shape).alias("unopened"),
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_one_level(nodes, by)
        nodes = materialize(nodes.distinct())
        if nodes.filter("unopened IS NOT NULL").isEmpty():
            return _resolve_path_types(nodes.filter("path IS NOT NULL"), by)


def _expand_one_level(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add child nodes for each unexpanded object or array. Objects in arrays aren't expanded."""
    members = nodes.selectExpr(
        *by,
        "path",
        "list_depth",
        "kind",
        "from_json(if(kind = 'struct', unopened, NULL), 'map<string,string>') AS fields",
        "from_json(if(kind = 'array', unopened, NULL), 'array<string>') AS elements",
    ).selectExpr(
        "*",
        # Position 0 represents the node itself.
        "posexplode(concat(array(NULL), coalesce(map_values(fields), elements, array())))"
        " AS (place, member)",
    )
    return members.selectExpr(
        *by,
        "if(place > 0 AND kind = 'struct', concat_ws('.', path, map_keys(fields)[place - 1]), path)"
        " AS path",
        "list_depth + int(place > 0 AND kind = 'array') AS list_depth",
        """CASE
            WHEN place = 0 THEN kind
            WHEN member IS NULL THEN NULL
            WHEN member = '' THEN 'string'
            WHEN startswith(member, '{') THEN 'struct'
            WHEN startswith(member, '[') THEN 'array'
            WHEN member IN ('true', 'false') THEN 'boolean'
            WHEN member RLIKE '^-?[0-9]+$' THEN 'bigint'
            ELSE 'double'
        END AS kind""",
        "if(startswith(member, '[') OR kind = 'struct' AND startswith(member, '{'), member, NULL)"
        " AS unopened",
    )


def _resolve_path_types(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge types per path and array depth, using the outermost non-array type as the leaf."""
    merged_type = F.expr("""CASE
            WHEN min(kind) = max(kind) THEN min(kind)
            WHEN every(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END AS kind""")
    leaf = F.expr("""coalesce(
            min(struct(list_depth, kind)) FILTER (WHERE kind != 'array'),
            struct(max(list_depth) + 1 AS list_depth, 'string' AS kind)) AS leaf""")
    types_by_depth = nodes.groupBy(*by, "path", "list_depth").agg(merged_type)
    return (
        types_by_depth.groupBy(*by, "path")
        .agg(leaf)
        .selectExpr(
            *by,
            "path",
            "repeat('array<', leaf.list_depth) || leaf.kind || repeat('>', leaf.list_depth)"
            " AS data_type",
        )
    )
