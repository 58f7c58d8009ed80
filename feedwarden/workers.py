"""Distribute this library to the executors for steps that run Python code on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from feedwarden.sources.storage import Storage
from feedwarden.workspace import new_work_folder

_PACKAGE_DIR = Path(__file__).parent


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped package sources to the executors via shared storage, once per application."""
    zip_name = f"{_PACKAGE_DIR.name}-sources.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    storage = Storage(spark)
    path = storage.qualified(f"{new_work_folder(spark, 'library')}/{zip_name}")
    storage.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
