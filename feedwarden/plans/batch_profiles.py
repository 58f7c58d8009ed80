"""Profile every numbered batch in a landing zone, using the columns discovered in its files.

File listings are collected to the driver because Spark needs them to plan scans; records are not.
"""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from feedwarden.functions.columns import collection_literal, quoted
from feedwarden.functions.parsing import SCIENTIFIC_NOTATION_PATTERN
from feedwarden.operators.analyzers import Analyzer, Completeness, Mean
from feedwarden.operators.batches import with_batch
from feedwarden.operators.joins import union_all
from feedwarden.operators.metrics import measure
from feedwarden.schemas import BATCH_KEY, with_types
from feedwarden.sources.avro_files import EmbeddedSchemas
from feedwarden.sources.csv_files import (
    Selection,
    columns_of,
    read_selections,
    selected,
)
from feedwarden.sources.deliveries import (
    inspect_files,
    read_with_file_path,
    raise_on_corrupt_files,
    with_file_metadata,
)
from feedwarden.sources.landing import Landing, file_name
from feedwarden.workspace import create_local_dataframe, materialize

# The batch key is nested in a struct to avoid name collisions with source columns.
_BATCH_SCHEMA = StructType().add(
    "_batch", StructType().add("location", "string").add("batch", "long")
)


def typed_csv_metrics(landing: Landing, analyzers: list[Analyzer]) -> DataFrame:
    """Compute each column's mean and run `analyzers` on the numeric values of each CSV batch.

    A column is numeric in a batch if it has values and all are decimal numbers. Metrics for
    missing or non-numeric columns have ``success`` false and ``value`` 0.
    """
    spark = landing.spark
    files_by_batch = defaultdict(list)
    for row in _list_batch_files(landing, "csv"):
        files_by_batch[row.location, row.batch].append(row.file)
    columns_by_batch = {key: columns_of(files) for key, files in files_by_batch.items()}
    batch_rows = [
        {"_batch": key, "names": names} for key, names in columns_by_batch.items()
    ]
    batches_df = create_local_dataframe(
        spark, batch_rows, with_types(_BATCH_SCHEMA, names=ArrayType(StringType()))
    )

    def read_columns(projections: dict[tuple, list[str]]) -> DataFrame:
        selections = (
            Selection(file, projections[key], {"_batch": key})
            for key in projections
            for file in files_by_batch[key]
        )
        return read_selections(spark, selections, _BATCH_SCHEMA)

    means_df = materialize(_column_means(read_columns(columns_by_batch), batches_df))
    numeric_columns_df = means_df.groupBy("_batch").agg(
        F.expr("collect_list(instance) FILTER (WHERE is_numeric) AS numeric")
    )
    required_columns = list(
        dict.fromkeys(name for analyzer in analyzers for name in analyzer.columns)
    )
    parsed_df = read_columns(
        dict.fromkeys(files_by_batch, required_columns)
    ).selectExpr(
        "_batch",
        *(
            f"{_parse_double_sql(selected(i))} AS {quoted(name)}"
            for i, name in enumerate(required_columns)
        ),
    )
    analyzer_columns = collection_literal(
        [analyzer.columns for analyzer in analyzers], "array<array<string>>"
    )
    analyzer_metrics_df = (
        measure(parsed_df, analyzers, ["_batch"], numeric_columns_df)
        .select("*", F.posexplode("readings"))
        .withColumn(
            "is_numeric",
            F.size(F.array_except(analyzer_columns[F.col("pos")], "numeric")) == 0,
        )
        .select("_batch", "is_numeric", "col.*")
    )
    return means_df.union(analyzer_metrics_df.select(means_df.columns)).selectExpr(
        "_batch.*",
        "name",
        "instance",
        "success AND is_numeric AS success",
        "if(is_numeric, value, 0D) AS value",
    )


def avro_column_drift(landing: Landing) -> DataFrame:
    """Report the file count, data type and completeness of every column in each Avro batch.

    A column missing from a file counts as null. If its type differs between files, ``data_type``
    is ``conflict``, and the whole batch has a null ``row_count`` and ``completeness``.
    """
    spark = landing.spark
    files_by_schema = defaultdict(list)
    embedded_schemas = EmbeddedSchemas(spark)
    for row in _list_batch_files(landing, "avro"):
        files_by_schema[embedded_schemas.of(row.file)].append(row)
    scans = files_by_schema or {StructType().add("none", "string"): []}
    counts_df = materialize(
        union_all(_column_counts(spark, *scan) for scan in scans.items())
    )

    column_stats_df = counts_df.groupBy(*BATCH_KEY, "column_name").agg(
        F.expr("int(sum(files)) AS file_count"),
        F.expr(
            "if(min(data_type) = max(data_type), min(data_type), 'conflict') AS data_type"
        ),
        F.sum("filled").alias("filled"),
        F.expr("sum(records) FILTER (WHERE place = 0) AS records"),
    )
    row_counts_df = column_stats_df.groupBy(*BATCH_KEY).agg(
        F.expr("if(some(data_type = 'conflict'), NULL, sum(records)) AS row_count")
    )
    return column_stats_df.join(row_counts_df, list(BATCH_KEY)).selectExpr(
        "* EXCEPT (filled, records)", "try_divide(filled, row_count) AS completeness"
    )


def _list_batch_files(landing: Landing, file_format: str) -> list[Row]:
    files_df = (
        landing.listing()
        .filter("size_bytes > 0")
        .select("location", file_name(), "address")
    )
    rows = inspect_files(
        with_batch(files_df, file_format), F.lit(file_format)
    ).collect()
    raise_on_corrupt_files(row.file for row in rows)
    return rows


def _parse_double_sql(expr: str) -> str:
    return f"if({expr} RLIKE '{SCIENTIFIC_NOTATION_PATTERN}', try_cast({expr} AS DOUBLE), NULL)"


def _column_means(records: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Compute column means per batch, unpivoting to keep the aggregation narrow at any width."""
    values_df = (
        records.selectExpr(
            "_batch", "posexplode(transform(_places, at -> get(_fields, at)))"
        )
        .filter("col IS NOT NULL")
        .selectExpr("_batch", "pos", f"{_parse_double_sql('col')} AS number")
    )
    groups = batches_df.selectExpr("_batch", "posexplode(names) AS (pos, instance)")
    analyzers = [Mean("number"), Completeness("number")]
    return measure(values_df, analyzers, ["_batch", "pos"], groups).selectExpr(
        "_batch",
        "readings[1].value = 1 AS is_numeric",
        "instance",
        *(f"readings[0].{field} AS {field}" for field in ("name", "success", "value")),
    )


def _column_counts(
    spark: SparkSession, schema: StructType, files: list[Row]
) -> DataFrame:
    """Count files, records and non-null values per batch and column, for files of one schema."""
    file_metadata = {
        row.file.address: {"_batch": (row.location, row.batch)} for row in files
    }
    file_counts = Counter((row.location, row.batch) for row in files)
    batch_rows = [{"_batch": key, "files": count} for key, count in file_counts.items()]
    batches_df = create_local_dataframe(
        spark, batch_rows, with_types(_BATCH_SCHEMA, files=IntegerType())
    )
    records = with_file_metadata(
        read_with_file_path(spark, "avro", file_metadata, schema),
        file_metadata,
        _BATCH_SCHEMA,
    )
    data_types = collection_literal(
        [field.dataType.json().strip('"') for field in schema], "array<string>"
    )
    return (
        measure(records, [*map(Completeness, schema.names)], ["_batch"], batches_df)
        .selectExpr("_batch.*", "files", "posexplode(readings) AS (place, reading)")
        .withColumn("data_type", data_types[F.col("place")])
        .selectExpr(
            "* EXCEPT (reading)",
            "reading.instance AS column_name",
            "reading.measured_rows AS records",
            "coalesce(reading.matching_rows, 0) AS filled",
        )
    )
