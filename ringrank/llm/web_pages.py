"""Extract text and links from an HTTP response body in linear time."""

import re
import zlib
from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from dataclasses import dataclass, field
from html import unescape

# A body that expands beyond this limit is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 256 * 2**20

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    BOM_UTF8: "utf-8-sig",
    BOM_UTF16_LE: "utf-16",
    BOM_UTF16_BE: "utf-16",
}

# Unclosed markup matches to the end of the page, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|noscript)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?[a-z!?][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_TARGET = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S++))""", re.IGNORECASE
)
_OVERSIZED_REFERENCE = re.compile("&#[0-9]{100,};?")

# HTML elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul""".split()
_LINE_BREAKS = frozenset(slash + name for name in _BLOCK_TAGS for slash in ("", "/"))


@dataclass(frozen=True)
class Page:
    """Extracted page content. `links` holds (tag name, unresolved URL) pairs."""

    text: str
    title: str | None = None
    links: list[tuple[str, str]] = field(default_factory=list)


def read_page(body: bytes, headers: dict[str, str]) -> Page | None:
    """Parse an HTML or plain-text body, otherwise return None. Raises ValueError if corrupt."""
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    text = _decode_text(
        _decompress(body, headers.get("content-encoding", "").lower()), content_type
    )
    return Page(text) if media_type == "text/plain" else parse_html(text)


def parse_html(html: str) -> Page:
    """Extract the visible text (one line per block element), title and links."""
    parts = _MARKUP.split(html)
    lines, title, links = [[parts[0]]], None, []
    for tag, attributes, trailing_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = tag and tag.lower()
        if tag in _LINE_BREAKS:
            lines.append([])
        if tag == "title" and title is None:
            title = _normalize_whitespace(trailing_text)
        if attributes and (link_match := _LINK_TARGET.search(attributes)):
            links.append(
                (tag, link_match[link_match.lastindex].strip().replace("&amp;", "&"))
            )
        if trailing_text:
            lines[-1].append(trailing_text)
    normalized_lines = (_normalize_whitespace("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, normalized_lines)), title, links)


def _normalize_whitespace(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERSIZED_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
    return " ".join(text.split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header; such bodies are returned unchanged.
    """
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError("the body is damaged") from error
    if not decompressor.eof:
        raise ValueError("the body is cut off or too large")
    return content


def _decode_text(content: bytes, content_type: str) -> str:
    bom_codecs = (
        codec for bom, codec in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    )
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    try:
        text = content.decode(
            next(bom_codecs, charset[1].decode() if charset else "utf-8"), "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    # Some codecs emit lone surrogates, which cannot be re-encoded as UTF-8.
    return text.encode(errors="replace").decode()
