"""Exact deduplication using Grace hashing.

Each level spills its records to shared storage and partitions them into buckets by content hash.
Buckets that fit in memory are resolved with an open-addressing hash table that compares the full
content. Oversized buckets are repartitioned at the next level with a different hash seed.

Hash partitioning cannot split duplicates of the same text, so each block is deduplicated with such
a table before it is spilled. A block emits each text only once, however often it occurs.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.corpus import select_doc_columns, filter_by_verdict
from feedwarden.llm.words import to_list
from feedwarden.llm.workers import iter_blocks, prepare_workers, encode_utf8
from feedwarden.operators.joins import lookup_join
from feedwarden.sources.formats import write_and_reread
from feedwarden.sources.storage import Storage
from feedwarden.workspace import materialize, new_work_folder

BUCKET_BYTES = 8 << 20

# Memory overhead per record, excluding its content.
_RECORD_BYTES = 200
# Buckets with at most this many records are never split, regardless of their size in bytes.
_FEW_RECORDS = 8
# With fewer buckets per task, random variation skews their distribution across tasks.
_BUCKETS_PER_TASK = 50
_SPILL_SCHEMA = """record long, doc_id long, text_hash long, head long, copies long, hash long,
    size long, content binary"""
_RESOLVED_SCHEMA = (
    "record long, winner long, keep_id long, group_size long, text_sha256 string"
)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Callable[[bytes], bytes] = bytes.lower,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and `text_sha256` per row.

    Texts are duplicates if their UTF-8 bytes match after `normalize`, which lowercases ASCII by
    default. Null is treated as empty text. Exactly one row per group is kept: the one with the
    largest ID, with null IDs ranked lowest. Duplicate rows all count towards `group_size`. Texts
    longer than `bucket_bytes` are still compared in full. Other columns are ignored, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    records = select_doc_columns(docs, id_col, text_col).select(
        F.monotonically_increasing_id().alias("record"),
        "doc_id",
        "text_hash",
        F.lit(1).cast("long").alias("copies"),
        encode_utf8(F.col("text")).alias("content"),
    )

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(
            batches, lambda b: b.nbytes + _RECORD_BYTES * len(b), bucket_bytes
        ):
            yield from _deduplicate_block(
                pa.Table.from_batches(block), 0, normalize
            ).to_batches()

    storage = Storage(spark)
    folder = storage.claim(new_work_folder(spark, "dedup-spill"))
    try:
        grouped = _group(
            records.mapInArrow(deduplicate_blocks, _SPILL_SCHEMA),
            0,
            folder,
            bucket_bytes,
        )
        is_kept = (F.col("record") == F.col("winner")).alias("kept")
        return materialize(
            grouped.select(
                "doc_id", "text_hash", "keep_id", "group_size", is_kept, "text_sha256"
            )
        )
    finally:
        storage.discard(folder)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    verdicts = find_exact_duplicates(docs, id_col=id_col, text_col=text_col)
    return filter_by_verdict(docs, verdicts, id_col, text_col, once=True)


def _group(
    collapsed: DataFrame, level: int, folder: str, bucket_bytes: int
) -> DataFrame:
    """Annotate this level's records with their duplicate group, recursing on oversized buckets."""
    spilled = write_and_reread(collapsed, f"{folder}/level-{level}")
    representatives = spilled.filter(F.col("record") == F.col("head"))
    total_bytes = representatives.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(spilled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(2 * total_bytes / bucket_bytes), _BUCKETS_PER_TASK * n_partitions
    )
    representatives = representatives.withColumn(
        "bucket", F.pmod("hash", F.lit(n_buckets))
    )

    n_blocks = F.ceil(
        F.least(F.sum("size") / bucket_bytes, F.count("*") / _FEW_RECORDS)
    )
    oversized = materialize(
        representatives.groupBy("bucket")
        .agg(n_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    if oversized.isEmpty():
        resolved = representatives.groupBy("bucket").applyInArrow(
            _resolve_bucket, _RESOLVED_SCHEMA
        )
    else:
        within_limit = lookup_join(representatives, oversized, ["bucket"], "left_anti")
        resolved = within_limit.groupBy("bucket").applyInArrow(
            _resolve_bucket, _RESOLVED_SCHEMA
        )
        rehashed = (
            lookup_join(representatives, oversized, ["bucket"])
            .withColumn(
                "salt", F.pmod(F.xxhash64("record", F.lit(level)), F.col("blocks"))
            )
            .groupBy("bucket", "salt")
            .applyInArrow(
                lambda block: _deduplicate_block(block, level + 1), _SPILL_SCHEMA
            )
        )
        resolved_overflow = _group(rehashed, level + 1, folder, bucket_bytes)
        resolved = resolved.union(resolved_overflow.select(resolved.columns))
    members = spilled.select("record", "doc_id", "text_hash", "head")
    return members.join(resolved.withColumnRenamed("record", "head"), "head")


def _find_representatives(
    records: pa.Table, contents: list[bytes], hashes: list[int]
) -> np.ndarray:
    """For each record, return the index of the record with the same content and the largest ID."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    representatives = np.empty(len(contents), np.int64)
    sort_keys = [("doc_id", "descending"), ("text_hash", "descending")]
    for i in to_list(pc.sort_indices(records, sort_keys)):
        # The low bits of the hash determine the bucket, so use the high bits for the slot.
        slot = hashes[i] >> 32 & mask
        while (candidate := slots[slot]) >= 0:
            if hashes[candidate] == hashes[i] and contents[candidate] == contents[i]:
                break
            slot = slot + 1 & mask
        else:
            slots[slot] = candidate = i
        representatives[i] = candidate
    return representatives


def _compute_group_sizes(records: pa.Table, representatives: np.ndarray) -> np.ndarray:
    sizes = np.zeros(len(representatives), np.int64)
    np.add.at(sizes, representatives, records["copies"].to_numpy())
    return sizes[representatives]


def _deduplicate_block(
    block: pa.Table, level: int, normalize: Callable[[bytes], bytes] = bytes
) -> pa.Table:
    """Set `head` to each record's representative in the block, and null out duplicate content."""
    contents = [normalize(content) for content in to_list(block["content"])]
    hashes = [xxhash.xxh64_intdigest(content, level) >> 1 for content in contents]
    representatives = _find_representatives(block, contents, hashes)
    retained_contents = [
        contents[i] if rep == i else None for i, rep in enumerate(representatives)
    ]
    return pa.table(
        {
            "record": block["record"],
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "head": block["record"].take(representatives),
            "copies": _compute_group_sizes(block, representatives),
            "hash": pa.array(hashes, pa.int64()),
            "size": pa.array(
                [len(content) + _RECORD_BYTES for content in contents], pa.int64()
            ),
            "content": pa.array(retained_contents, pa.binary()),
        }
    )


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    """Resolve the duplicate groups in a bucket that holds all remaining records for its texts."""
    contents = to_list(bucket["content"])
    representatives = _find_representatives(bucket, contents, to_list(bucket["hash"]))
    return pa.table(
        {
            "record": bucket["record"],
            "winner": bucket["record"].take(representatives),
            "keep_id": bucket["doc_id"].take(representatives),
            "group_size": _compute_group_sizes(bucket, representatives),
            "text_sha256": [
                hashlib.sha256(content).hexdigest() for content in contents
            ],
        }
    )
