"""Derive a metadata record and a plain-text conversion record from each response in a crawl.

Both reference their response with WARC-Refers-To, and the metadata references the conversion with
WARC-Concurrent-To. Record ids are derived deterministically from the response, so task retries
produce identical records. The metadata is JSON that preserves every WARC and HTTP header of the
source. This runs in a single pass without a shuffle.
"""

import hashlib
import json
from base64 import b32encode
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringrank.llm.warc import Message, format_record
from ringrank.llm.web_pages import Page, read_page

_TEXT_COLUMNS = (
    "warc_type record_id refers_to concurrent_to target_uri warc_date"
    " source_digest block_digest problem"
)
_OUTPUT_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_COLUMNS.split(), pa.string()), "record": pa.binary()}
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Convert the responses in the binary `record` column to derivative records, one per row.

    Each row contains the serialized `record`, its `warc_type`, `record_id`, `refers_to`,
    `concurrent_to`, `target_uri`, `warc_date` and `block_digest`, the response's payload digest as
    `source_digest`, and an optional error code in `problem`: `truncated`, `digest_mismatch`,
    `not_http` or `undecodable`.

    Every response produces a metadata record. HTML and plain-text responses of any length, even
    empty, also produce a conversion. Other record types are skipped. A null or invalid record
    produces a row with only `problem` set, to `malformed`. Duplicate responses produce duplicate
    rows, and a response without an id is referenced by one derived from its content hash. Empty
    input produces empty output.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
                rows = [
                    row
                    for raw in chunk["record"].to_pylist()
                    for row in _iter_derivatives(raw)
                ]
                yield pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)

    raw_records = records.select(F.col("record").cast("binary"))
    return raw_records.mapInArrow(derive_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest in the conventional WARC format."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def _iter_derivatives(raw: bytes | None) -> Iterator[dict]:
    source = Message.parse(raw or b"")
    headers = source.by_name()
    length = headers.get("content-length", "")
    if not (
        source.first_line.startswith("WARC/")
        and length.isdecimal()
        and len(length) < 19
    ):
        yield {"problem": "malformed"}
    elif headers.get("warc-type") == "response":
        refers_to = headers.get("warc-record-id") or _record_id(digest(raw))
        blocks, source_digest, problem = _blocks(source, headers, int(length))
        ids = {
            warc_type: _record_id(f"{warc_type} of {refers_to}") for warc_type in blocks
        }
        for warc_type, block in blocks.items():
            row = {
                "warc_type": warc_type,
                "record_id": ids[warc_type],
                "refers_to": refers_to,
                "concurrent_to": (
                    ids.get("conversion") if warc_type == "metadata" else None
                ),
                "target_uri": headers.get("warc-target-uri"),
                "warc_date": headers.get("warc-date"),
                "source_digest": source_digest,
                "block_digest": digest(block),
                "problem": problem,
            }
            yield {**row, "record": format_record(_build_header_fields(row), block)}


def _blocks(
    source: Message, headers: dict, length: int
) -> tuple[dict[str, bytes], str, str | None]:
    """Return each derivative's content block, the response's payload digest and any error code."""
    block = source.body[:length]
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    page, problem = _try_read_page(response)
    verified = {
        "block": _verify_digest(headers.get("warc-block-digest", ""), block),
        "payload": _verify_digest(
            headers.get("warc-payload-digest", ""), response.body
        ),
    }
    if len(block) < length or "warc-truncated" in headers:
        problem = "truncated"
    elif False in verified.values():
        problem = "digest_mismatch"
    source_digest = headers.get("warc-payload-digest") or digest(response.body)
    metadata = {
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
        "payload_length": len(response.body),
        "payload_digest": source_digest,
        "digests_verified": verified,
        "problem": problem,
        "title": page and page.title,
        "links": page.links if page else [],
    }
    blocks = {"metadata": json.dumps(metadata).encode()}
    if page:
        blocks["conversion"] = page.text.encode()
    return blocks, source_digest, problem


def _try_read_page(response: Message) -> tuple[Page | None, str | None]:
    if not response.first_line:
        return None, "not_http"
    try:
        return read_page(response.body, response.by_name()), None
    except ValueError:
        return None, "undecodable"


def _verify_digest(expected: str, content: bytes) -> bool | None:
    """Verify a hex or base32 digest; return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_header_fields(row: dict) -> list[tuple[str, str | None]]:
    return [
        ("WARC-Type", row["warc_type"]),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", row["warc_date"]),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Concurrent-To", row["concurrent_to"]),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Source-Payload-Digest", row["source_digest"]),
        ("Content-Type", _CONTENT_TYPES[row["warc_type"]]),
    ]
