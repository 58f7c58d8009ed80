"""Run Python functions over blocks of texts on the executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.workers import ship_library

BLOCK_BYTES = 2 << 20

_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once and cap the Arrow batch size.

    The batch size is set only if the session has not configured it explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)
    ship_library(spark)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_blocks[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int = BLOCK_BYTES
) -> Iterator[list[T]]:
    """Group items into blocks in order, yielding each once it reaches or exceeds `target_size`."""
    block, block_size = [], 0
    for item in items:
        block.append(item)
        block_size += size_fn(item)
        if block_size >= target_size:
            yield block
            block, block_size = [], 0
    if block:
        yield block


def iter_text_blocks(arrays: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """Yield texts from binary arrays in blocks of about `BLOCK_BYTES`, never splitting a text."""
    texts = (text.as_py() for array in arrays for text in array)
    yield from iter_blocks(texts, lambda text: len(text) + _ROW_BYTES)
    # Python workers are reused across tasks, so release memory the allocators would retain.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def encode_utf8(text: Column) -> Column:
    """Cast text to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def map_texts(
    text: Column,
    compute: Callable[[Iterator[list[bytes]]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Run `compute` as an Arrow UDF mapping a task's text blocks to arrays, one value per text."""

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute(iter_text_blocks(arrays))

    prepare_workers(SparkSession.active())
    return F.arrow_udf(evaluate, return_type)(encode_utf8(text))
