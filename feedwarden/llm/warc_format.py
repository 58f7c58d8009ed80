"""Serialize and parse WARC/1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_INFLATE_STEP = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip_member(b"".join([header, block, b"\r\n\r\n"]))


def gzip_member(data: bytes) -> bytes:
    """Compress `data` into a gzip member at the fastest compression level."""
    return zlib.compress(data, 1, _GZIP)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block.

    Raises ValueError on reaching corrupt data, after yielding the preceding records.
    """
    buffer = bytearray()
    fields = None
    content_length = 0
    for data in _inflate(archive):
        buffer += data
        while True:
            if fields is None and (header_end := buffer.find(b"\r\n\r\n")) >= 0:
                fields = _parse_fields(buffer[:header_end].decode(errors="replace"))
                content_length = int(fields["content-length"])
                del buffer[: header_end + 4]
            if fields is None or len(buffer) < content_length + 4:
                break
            if buffer[content_length : content_length + 4] != b"\r\n\r\n":
                raise ValueError("a block doesn't end at its Content-Length")
            yield fields, bytes(buffer[:content_length])
            del buffer[: content_length + 4]
            fields = None
        if fields is None and len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError("no record header")
    if fields is not None or buffer.strip():
        raise ValueError("the last record is cut off")


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = (
        header.replace("\r\n ", " ").replace("\r\n\t", " ").lstrip().split("\r\n")
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no record header")
    return fields


def _inflate(archive: BinaryIO) -> Iterator[bytes]:
    """Stream a file's content in chunks, decompressing it if it is gzipped."""
    first_chunk = archive.read(_INFLATE_STEP)
    chunks = chain([first_chunk], iter(partial(archive.read, _INFLATE_STEP), b""))
    if not first_chunk.startswith(b"\x1f\x8b"):
        yield from chunks
        return
    decompressor = zlib.decompressobj(_GZIP)
    try:
        for data in chunks:
            while data:
                decompressor = (
                    zlib.decompressobj(_GZIP) if decompressor.eof else decompressor
                )
                yield decompressor.decompress(data)
                data = decompressor.unused_data
    except zlib.error as error:
        raise ValueError("bad gzip data") from error
    if not decompressor.eof:
        raise ValueError("the last record is cut off")


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload using HTTP chunked transfer encoding."""
    chunks = [payload[n : n + chunk_bytes] for n in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def split_response(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into header and dechunked payload. Raises ValueError on bad framing."""
    header, body = [*_HEADER_END.split(block, maxsplit=1), b""][:2]
    if not body or not _CHUNKED.search(header):
        return header.decode("latin-1"), body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return header.decode("latin-1"), b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        position = end + 2
    raise ValueError("bad chunk framing")
