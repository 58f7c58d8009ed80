"""Read CSV headers and Avro metadata without parsing records. Corrupt files raise ValueError."""

import csv
import io
from typing import BinaryIO

_AVRO_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16
_MAX_SCHEMA_BYTES = 64 << 20


def read_csv_header(file: BinaryIO) -> list[str]:
    """Return the column names from the first record, which may span multiple lines."""
    with io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="") as text:
        try:
            return next(filter(None, csv.reader(text)), [])
        except csv.Error as error:
            raise ValueError(f"The header is no CSV record: {error}.") from error


def read_avro_schema(file: BinaryIO) -> str:
    """Return the embedded schema as JSON, leaving the file positioned for `check_avro_blocks`."""
    if file.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("This is no Avro file.")
    metadata = {}
    while entry_count := _read_zigzag_varint(file):
        if entry_count < 0:
            _read_zigzag_varint(file)
        for _ in range(abs(entry_count)):
            key = _read_exact(file, _read_zigzag_varint(file))
            metadata[key] = _read_exact(file, _read_zigzag_varint(file))
    if b"avro.schema" not in metadata:
        raise ValueError("The header has no schema.")
    return metadata[b"avro.schema"].decode()


def check_avro_blocks(file: BinaryIO) -> None:
    """Validate each block's framing, since Spark's reader treats a truncated block as EOF."""
    sync_marker = _read_exact(file, _SYNC_BYTES)
    start = file.tell()
    end = file.seek(0, io.SEEK_END)
    file.seek(start)
    while file.tell() < end:
        record_count = _read_zigzag_varint(file)
        block_size = _read_zigzag_varint(file)
        if not 0 <= block_size <= end - file.tell():
            raise ValueError("A block is cut off.")
        file.seek(block_size, io.SEEK_CUR)
        if _read_exact(file, _SYNC_BYTES) != sync_marker or record_count < min(
            block_size, 1
        ):
            raise ValueError("A block is damaged.")


def _read_exact(file: BinaryIO, size: int) -> bytes:
    if not 0 <= size <= _MAX_SCHEMA_BYTES or len(data := file.read(size)) < size:
        raise ValueError("The file is cut off.")
    return data


def _read_zigzag_varint(file: BinaryIO) -> int:
    """Read a zigzag-encoded variable-length integer (seven data bits per byte)."""
    value = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(file, 1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1)
    raise ValueError("A length is damaged.")
