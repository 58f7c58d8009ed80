"""Test helpers for building small DataFrames, writing input files and collecting results."""

import tempfile
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwarden.sources.formats import write_files
from feedwarden.workspace import create_local_dataframe


def table(spark: SparkSession, ddl: str, *rows: Any) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples; a bare value is a single-column row."""
    schema = StructType.fromDDL(ddl)
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in tuples], schema
    )


def collect_rows(df: DataFrame, *exprs: str) -> list:
    """Collect `exprs` (default: all columns) as tuples, or as bare values for a single column."""
    rows = (df.selectExpr(*exprs) if exprs else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_sorted(df: DataFrame, *exprs: str) -> list:
    """Return the result of `collect_rows` sorted by ``repr`` for a deterministic order."""
    return sorted(collect_rows(df, *exprs), key=repr)


def write_text_file(path: Path, text: str) -> None:
    """Write a UTF-8 text file without newline translation."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_avro_file(path: Path, df: DataFrame) -> None:
    """Write `df` as a single Avro file at `path`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_files(df.coalesce(1), "avro", tmp_dir, append=True)
        path.write_bytes(next(Path(tmp_dir).glob("part-*")).read_bytes())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string; before `df` has run, this is the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()
