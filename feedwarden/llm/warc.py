"""Write web pages to WARC archives and read archives back, reassembling segmented records."""

import base64
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwarden.functions.columns import column
from feedwarden.llm import warc_format
from feedwarden.llm.workers import iter_blocks, prepare_workers, encode_utf8
from feedwarden.operators.joins import lookup_join
from feedwarden.sources import task_files
from feedwarden.sources.formats import Paths, read_files, write_files
from feedwarden.sources.storage import Storage
from feedwarden.workspace import materialize

# WARC extension field that links a record to its source row.
PAGE_ID_FIELD = "X-Page-ID"

_CHUNK_BYTES = 4096
_MAX_CONCURRENT_RENAMES = 32
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Standard WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARSED_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "n_segments": pa.int32(),
        "problem": pa.string(),
    }
)
_PARSED_SCHEMA = from_arrow_schema(_PARSED_ARROW_SCHEMA)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    segment_bytes: int = 8 << 10,
    file_bytes: int = 32 << 20,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisit records. Responses use chunked encoding. Blocks
    larger than `segment_bytes` are split into continuation records, which may span files. Each file
    holds at most `file_bytes` of block data.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A page with a null id
    is always a response. Duplicate rows are written again with the same record id. Other columns
    are ignored, and empty input produces no records.
    """
    prepare_workers(pages.sparkSession)
    payload = encode_utf8(column(html_col))
    prepared_pages = pages.select(
        column(id_col).cast("long").alias("page_id"),
        F.coalesce(column(url_col).cast("binary"), F.lit(b"about:blank")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    originals = (
        prepared_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    )
    prepared_pages = lookup_join(
        prepared_pages, originals.where("copies > 1").drop("copies"), ["sha1"], "left"
    )
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                r
                for page in batch.to_pylist()
                for r in _build_page_records(page, warc_date, segment_bytes)
            )
            yield pa.record_batch(
                {"line": pa.array(map(_strip_trailing_zero, records), pa.binary())}
            )

    lines = prepared_pages.mapInArrow(serialize, "line binary").select(
        F.col("line").cast("string")
    )
    records_per_file = max(file_bytes // segment_bytes, 1)
    write_files(
        lines,
        "text",
        folder,
        lineSep="\0",
        maxRecordsPerFile=records_per_file,
        compression="none",
    )
    _rename_part_files(Storage(pages.sparkSession), folder)


def read_warc(
    spark: SparkSession, paths: Paths, *, whole_file_bytes: int = 64 << 20
) -> DataFrame:
    """Read uncompressed or gzipped WARC archives, reassembling segmented records.

    The columns are `record_id`, `record_type`, `refers_to`, `target_uri`, `path`, `fields` (all
    header fields, keyed by lowercase name), `http_header`, `payload`, `payload_digest`,
    `n_segments` and `problem`. Revisit records have no payload; see `resolve_revisits`.

    Corrupt data does not raise. A record with missing or conflicting segments, a total length
    mismatch, malformed chunks or a digest mismatch has `problem` set and a null payload. A
    truncated file yields the records read so far plus one row with `problem` set. Duplicate records
    are preserved.

    Files up to `whole_file_bytes` are loaded by Spark's reader, which works on any storage. Larger
    files are streamed through Arrow's file systems into the same parser, so a task never holds more
    than `whole_file_bytes` or a single record in memory.
    """
    prepare_workers(spark)
    binary_files = read_files(spark, "binaryFile", paths, recursiveFileLookup=True)
    small_files = binary_files.where(F.col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = binary_files.where(F.col("length") > whole_file_bytes).select("path")
    files = small_files.unionByName(large_files, allowMissingColumns=True)
    unsegmented = files.mapInArrow(
        lambda b: _to_record_batches(map(_decode_payload, _parse_files(b, False))),
        _PARSED_SCHEMA,
    )
    segments = files.mapInArrow(
        lambda b: _to_record_batches(_parse_files(b, True)), _PARSED_SCHEMA
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pylist(maps_as_pydicts="strict")
        )
        return _to_record_batches(map(_decode_payload, rows))

    return unsegmented.union(
        _reassemble_segments(segments).mapInArrow(decode, _PARSED_SCHEMA)
    ).select(
        F.col("fields")["warc-record-id"].alias("record_id"),
        F.col("fields")["warc-type"].alias("record_type"),
        F.col("fields")["warc-refers-to"].alias("refers_to"),
        F.col("fields")["warc-target-uri"].alias("target_uri"),
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct with the row each revisit refers to, or null if there is no match.

    The input is materialized once, so first select only `record_id`, `refers_to` and any other
    columns you need.
    """
    records = materialize(records)
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = originals.selectExpr("record_id AS refers_to", "struct(*) AS original")
    return lookup_join(records, lookup, ["refers_to"], "left")


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int
) -> Iterator[bytes]:
    page_id = page["page_id"]
    sha1 = page["sha1"]
    original_id = page["original"]
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
    }
    first_fields = common_fields | {
        "WARC-Record-ID": _make_record_id(page_id, sha1),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    if None not in (page_id, original_id) and page_id != original_id:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, sha1),
        }
        yield warc_format.format_record(
            {"WARC-Type": "revisit"} | first_fields | revisit_fields, _HTTP_HEADER
        )
        return

    block = _HTTP_HEADER + warc_format.encode_chunked(page["payload"], _CHUNK_BYTES)
    segments = [
        block[n : n + segment_bytes] for n in range(0, len(block), segment_bytes)
    ]
    first_fields["WARC-Segment-Number"] = 1 if len(segments) > 1 else None
    yield warc_format.format_record(
        {"WARC-Type": "response"} | first_fields, segments[0]
    )
    for segment_number, segment in enumerate(segments[1:], start=2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page_id, sha1, segment_number),
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield warc_format.format_record(fields | common_fields, segment)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as a line separator.

    This lets Spark's built-in writer commit the archives on any storage and tolerate executor loss.
    Only members of 16 MB or more can end in a non-zero byte; an empty member is appended to those.
    """
    return (member + warc_format.gzip_member(b"") if member[-1] else member)[:-1]


def _rename_part_files(storage: Storage, folder: str) -> None:
    """Rename part files to ``.warc.gz``, since the text writer's extension is not configurable."""

    def rename(path: str) -> None:
        storage.move(path, f"{path.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for paths in batched(
            storage.find(folder, "part-*.txt"), _MAX_CONCURRENT_RENAMES
        ):
            list(pool.map(rename, paths))


def _parse_files(files: Iterable[pa.RecordBatch], segmented: bool) -> Iterator[dict]:
    """Yield either the segments or the unsegmented records, with the raw block as `payload`."""
    for path, content in (pair for batch in files for pair in zip(*batch.columns)):
        row = {"path": path.as_py(), "n_segments": 1, "problem": None}
        try:
            with _open_archive(row["path"], content.as_py()) as file:
                for fields, block in warc_format.parse_records(file):
                    if ("warc-segment-number" in fields) == segmented:
                        yield row | {"fields": fields, "payload": block}
        except ValueError as error:
            if not segmented:
                yield row | {
                    "fields": {},
                    "payload": None,
                    "problem": f"damaged file: {error}",
                }


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    return task_files.open_file(path) if content is None else io.BytesIO(content)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments in order and validate them, returning one row per origin record."""
    fields = F.col("fields")
    segment_number = fields["warc-segment-number"].try_cast("int")
    origin_id = F.coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"])
    records = segments.groupBy(origin_id).agg(
        F.array_sort(
            F.collect_set(F.struct(segment_number.alias("number"), "payload"))
        ).alias("parts"),
        F.min_by("path", segment_number).alias("path"),
        F.min_by("fields", segment_number).alias("fields"),
        F.max(fields["warc-segment-total-length"].try_cast("long")).alias(
            "total_length"
        ),
        F.count_if(segment_number == 1).alias("copies"),
    )
    n_segments = F.size("parts")
    # Binary/string casts are lossless, and only string arrays can be concatenated in linear time.
    block = F.array_join(F.col("parts.payload").cast("array<string>"), "").cast(
        "binary"
    )
    is_contiguous = F.col("parts.number").eqNullSafe(F.sequence(F.lit(1), n_segments))
    problem = (
        F.when(
            F.size(F.array_distinct("parts.number")) < n_segments,
            "conflicting segments",
        )
        .when(~is_contiguous | F.isnull("total_length"), "missing segments")
        .when(F.length(block) != F.col("total_length"), "wrong total length")
    )
    return records.select(
        "path",
        "fields",
        block.alias("payload"),
        n_segments.alias("n_segments"),
        problem.alias("problem"),
        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"),
    )


def _decode_payload(row: dict) -> dict:
    """Return the row with its payload decoded and verified, or with `problem` set on failure."""
    fields = row["fields"] or {}
    payload = row["payload"]
    row = row | {"payload": None}
    if row["problem"]:
        return row
    if fields.get("content-type", "").lower().startswith("application/http"):
        try:
            row["http_header"], payload = warc_format.split_response(payload)
        except ValueError as error:
            return row | {"problem": str(error)}
    if fields.get("warc-type") == "revisit":
        return row
    digest = warc_format.payload_digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return row | {"problem": "wrong payload digest"}
    return row | {"payload": payload, "payload_digest": digest}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(rows, lambda row: len(row["payload"] or b"") + 1000):
        yield pa.RecordBatch.from_pylist(block, _PARSED_ARROW_SCHEMA)
