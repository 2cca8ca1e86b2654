"""All responses in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from ringrank.llm.warc import Message, format_record, read_warc, write_warc
from ringrank.llm.warc_derivatives import derive_records
from ringrank.llm.web_pages import parse_html, read_page
from ringrank.sources.tables import create_small_df
from tests.support import collect_records, values

PAGE = """<!DOCTYPE html><title>Caf&eacute;</title><script>a = "</p>"</script><!-- <p>no</p> -->
<P>One <b>t</b>wo < three<br>four <a title="a>b" HREF='/x?a=1&amp;b=2'>link</a><img src=y.png>"""


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_response_record(
    record_id: str | None, body: bytes, *headers: str, stated: str | None = None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Payload-Digest": stated or _sha1(body),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return format_record(fields.items(), block)


def _make_records_df(spark, raw_records):
    return create_small_df(spark, zip(raw_records), "record binary").withColumn(
        "problem", F.lit(1)
    )


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    source = _make_response_record(
        "<urn:x:1>", PAGE.encode(), "Set-Cookie: a", "set-cookie: b,\r\n c"
    )
    metadata, conversion = rows = collect_records(
        derive_records(_make_records_df(spark, [source]))
    )
    blocks = []
    for row in rows:
        record = Message.parse(row["record"])
        fields = dict(record.fields)
        blocks.append(record.body.removesuffix(b"\r\n\r\n"))
        assert fields["WARC-Refers-To"] == row["refers_to"] == "<urn:x:1>"
        assert fields["WARC-Target-URI"] == "https://example.org/é"
        assert fields["WARC-Block-Digest"] == _sha1(blocks[-1])
        assert fields["Source-Payload-Digest"] == _sha1(PAGE.encode())
        assert (
            int(fields["Content-Length"]) == len(blocks[-1]) and row["problem"] is None
        )
    assert metadata["concurrent_to"] == conversion["record_id"] != metadata["record_id"]
    assert blocks[1].decode() == "Café\nOne two < three\nfour link"
    metadata_body = json.loads(blocks[0])
    assert (
        list(map(tuple, metadata_body["warc_headers"])) == Message.parse(source).fields
    )
    assert metadata_body["http_headers"] == [
        ["Set-Cookie", "a"],
        ["set-cookie", "b, c"],
    ]
    assert metadata_body["digests_verified"] == {"block": True, "payload": True}
    assert metadata_body["links"] == [["a", "/x?a=1&b=2"], ["img", "y.png"]]


def test_handles_malformed_and_edge_case_records(spark):
    edge_cases = [
        None,
        b"junk",
        format_record([("WARC-Type", "request")], b"GET /"),
        format_record(
            [("WARC-Type", "response"), ("WARC-Record-ID", "dns")], b"192.0.2.1"
        ),
        *[_make_response_record("empty", b"")] * 2,
        _make_response_record("cut", b"long enough")[:-8],
        _make_response_record("false", b"text", stated=_sha1(b"other")),
        _make_response_record("image", b"\xff\xd8", "Content-Type: image/jpeg"),
        _make_response_record("packed", b"not gzip", "Content-Encoding: gzip"),
    ]
    grouped = derive_records(_make_records_df(spark, edge_cases)).groupBy(
        "refers_to", "problem"
    )
    counts = grouped.agg(
        F.count("*").alias("rows"), F.count_distinct("record").alias("different")
    )
    assert values(counts, "refers_to", "problem", "rows", "different") == [
        (None, "malformed", 2, 0),
        ("cut", "truncated", 2, 2),
        ("dns", "not_http", 1, 1),
        ("empty", None, 4, 2),
        ("false", "digest_mismatch", 2, 2),
        ("image", None, 1, 1),
        ("packed", "undecodable", 1, 1),
    ]
    no_source_id_df = derive_records(
        _make_records_df(
            spark,
            [_make_response_record(None, b"a"), _make_response_record(None, b"b")],
        )
    )
    assert len(set(values(no_source_id_df, "record_id"))) == 4
    assert derive_records(_make_records_df(spark, [])).count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip(spark, output, compression):
    bodies = [bytes(range(256)), b"", b"\r\n\r\nWARC/1.1\r\n\r\n", b"long " * 10**6]
    records = sorted(
        _make_response_record(f"<urn:x:{n}>", body) for n, body in enumerate(bodies)
    )
    write_warc(
        _make_records_df(spark, [*records, None]).repartition(2), output, compression
    )
    assert values(read_warc(spark, output), "record") == records


def test_reads_truncated_multi_member_gzip_archive(spark, tmp_path):
    first = _make_response_record("1", b"one")
    second = _make_response_record("2", b"two")
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-20]
    )
    assert values(read_warc(spark, str(tmp_path)), "record") == [None, first]


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (b"2\r\nca\r\n3;x\r\nf\xc3\xa9\r\n0\r\n\r\n", {"transfer-encoding": "chunked"}),
        (gzip.compress("café".encode(), mtime=0), {"content-encoding": "gzip"}),
        (b"caf\xe9", {"content-type": "text/plain; charset=ISO-8859-1"}),
        (b"<meta charset='latin-1'>caf\xe9", {}),
        ("café".encode("utf-16"), {}),
        ("café".encode(), {"content-type": "text/html; charset=unknown"}),
    ],
)
def test_decodes_body_using_declared_encoding(body, headers):
    assert read_page(body, headers).text == "café"


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", "<script>", "<a b='", "<", "<a  href ", "1"]
)
def test_parses_pathological_html_in_linear_time(fragment):
    assert parse_html("start &#" + fragment * 200_000).text.startswith("start")
