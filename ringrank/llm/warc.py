"""Read and write web archives (WARC, ISO 28500) as DataFrames with one `record` per row."""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_RECORD_END = "\r\n\r\n"
_BATCH_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Message":
        """Parse arbitrary bytes, preserving header order, case and duplicates."""
        header, *body = _BLANK_LINE.split(raw, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="backslashreplace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding Content-Length."""
    lines = (
        f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + _RECORD_END.encode()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into rows of `path` and binary `record`.

    Each task holds one raw file in memory, typically up to 1 GB, and decompresses it one record at
    a time. Extra lines between records are skipped. A truncated file or corrupt gzip stream ends
    with an incomplete or null record, so the data loss is detectable.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_py())):
                    columns = [
                        pa.repeat(file_path, len(records)),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["path", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "path string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, one archive per partition.

    Spark's text sink passes bytes through and uses the standard commit protocol, so task retries
    do not create duplicates. Compression is per file, not per record.
    """
    unterminated = F.expr(
        f"string(substring(record, 1, length(record) - {len(_RECORD_END)}))"
    )
    lines = records.filter("record IS NOT NULL").select(unterminated)
    lines.write.text(path, compression=compression, lineSep=_RECORD_END)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    parts = [first_line]
    while parts[-1].strip():
        parts.append(stream.readline())
    length = Message.parse(b"".join(parts)).by_name().get("content-length", "")
    remaining = int(length) if re.fullmatch("[0-9]{1,18}", length) else 0
    while remaining and (part := stream.read(min(remaining, _BATCH_BYTES))):
        parts.append(part)
        remaining -= len(part)
    return b"".join(parts if remaining else [*parts, _RECORD_END.encode()])


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record or b"")
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
