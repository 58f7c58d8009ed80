"""Tests for WARC round trips and for reading hand-built archives with synthetic corruption."""

import gzip
import io
import zlib

import pytest

from feedwarden.llm import warc_format
from feedwarden.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from feedwarden.llm.warc import read_warc, resolve_revisits, write_warc
from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted, table
from tests.llm.odd_corpus import collect_by_id, generate_prose, with_clashing_columns

CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEADER
    + b"5;ext=1\r\nhello\r\nA\r\n, \r\n0\r\nall\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"hello, \r\n0\r\nall"


def make_warc_record(block: bytes, **fields) -> bytes:
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def make_warc_segments(
    record_id: str, message: bytes = MESSAGE, total: int = len(MESSAGE)
) -> list[bytes]:
    blocks = [message[n : n + 7] for n in range(0, len(message), 7)]
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        *(
            make_warc_record(block, **continuation_fields, Segment_Number=n)
            for n, block in enumerate(blocks[1:-1], 2)
        ),
        make_warc_record(
            blocks[-1],
            **continuation_fields,
            Segment_Number=len(blocks),
            Segment_Total_Length=total,
        ),
    ]


def test_round_trip_matches_reference_sql(spark, corpus):
    assert_matches_sql(warc_round_trip(spark, corpus), WARC_ROUND_TRIP_SQL, corpus)


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20], ids=["streamed", "whole"])
def test_segments_are_reassembled_across_files_and_validated(
    spark, tmp_path, whole_file_bytes
):
    valid_segments = make_warc_segments("sound")
    gap_segments = make_warc_segments("gap")
    assert len(valid_segments) > 10, "numbers must not be ordered as text"
    (tmp_path / "a %20+.warc").write_bytes(
        b"".join(valid_segments[::-2] + valid_segments[3:5])
    )
    second_file_records = [
        *valid_segments[-2::-2],
        *gap_segments[:4],
        *gap_segments[5:],
        *make_warc_segments("cut")[:-1],
        *make_warc_segments("short", total=5),
        *make_warc_segments("clash"),
        make_warc_segments("clash", MESSAGE.upper())[3],
        make_warc_record(
            CHUNKED_HEADER + b"5\r\nhel", Type="response", Record_ID="chunks"
        ),
        make_warc_record(
            MESSAGE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain", Type="response", Record_ID="plain"
        ),
        make_warc_record(MESSAGE, Type="response", Record_ID="lost")[:-9],
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    records_df = read_warc(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert collect_by_id(records_df, "record_id", "payload", "problem") == {
        "sound": (PAYLOAD, None),
        "plain": (b"5\r\nplain", None),
        "gap": (None, "missing segments"),
        "cut": (None, "missing segments"),
        "short": (None, "wrong total length"),
        "clash": (None, "conflicting segments"),
        "chunks": (None, "bad chunk framing"),
        "digest": (None, "wrong payload digest"),
        None: (None, "damaged file: the last record is cut off"),
    }


def test_round_trip_is_lossless_with_small_segment_and_file_limits(spark, tmp_path):
    html = generate_prose(1, 40)
    output_dir = tmp_path / "archives"
    rows = [(2, html), (1, html), (1, html), (None, html), (3, "x"), (4, "x")]
    pages_df = table(
        spark, "page_id long, html string, url string", *((*row, None) for row in rows)
    )
    options = {"segment_bytes": 50, "file_bytes": 150, "min_revisit_bytes": 2}
    write_warc(with_clashing_columns(pages_df), str(output_dir), **options)

    records_df = resolve_revisits(read_warc(spark, str(output_dir)))
    columns = (
        "fields['x-page-id']",
        "record_type",
        "string(coalesce(payload, original.payload))",
    )
    assert collect_sorted(records_df, *columns, "n_segments > 3") == [
        *[("1", "response", html, True)] * 2,
        ("2", "revisit", html, False),
        ("3", "response", "x", False),
        ("4", "response", "x", False),
        (None, "response", html, True),
    ]
    archives = [path.read_bytes() for path in output_dir.glob("*.warc.gz")]
    assert (
        max(gzip.decompress(archive).count(b"WARC/1.1\r\n") for archive in archives)
        == 3
    )
    assert zlib.decompressobj(31).decompress(archives[0]).count(b"WARC/1.1\r\n") == 1


@pytest.mark.parametrize(
    "archive",
    [
        b"<html>\r\n\r\n",
        gzip.compress(make_warc_record(b"x"))[:-3],
        b"\x1f\x8b" + bytes(20),
    ],
)
def test_parser_rejects_malformed_or_truncated_archives(archive):
    with pytest.raises(ValueError):
        list(warc_format.parse_records(io.BytesIO(archive)))


def test_parser_yields_records_lazily():
    archive = io.BytesIO(make_warc_record(MESSAGE) * 10_000)
    assert next(warc_format.parse_records(archive))[1] == MESSAGE
    assert archive.tell() < len(archive.getvalue()) / 50
