"""Derive metadata and plain-text records from WARC response records.

Every response gives a ``metadata`` record with its HTTP status, headers, title
and links, and, if it holds text, a ``conversion`` record with that text. Both
refer to the response by its record id and keep its date, address and payload
digest, as the WARC format asks. Their own ids are derived from the response's,
so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm.batches import derive

_SILENT = {"script", "style", "noscript", "template", "svg"}
_BREAKS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "head", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "title", "tr", "ul",
}
# What the parser leaves unread if it finds no end to it.
_OPENED = re.compile(r"<[A-Za-z/!?]")
_CHUNK = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


class _Page(HTMLParser):
    """Visible text, title and links of an HTML page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.title, self.links, self.silent, self.in_title = [], [], [], [], False

    def handle_starttag(self, tag, attrs):
        if tag in _SILENT:
            self.silent.append(tag)
        if tag in _BREAKS:
            self.out.append("\n")
        self.in_title |= tag == "title"
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href" and value]

    def handle_startendtag(self, tag, attrs):
        if tag not in _SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.silent:
            del self.silent[self.silent.index(tag) :]
        if tag in _BREAKS:
            self.out.append("\n")
        self.in_title &= tag != "title"

    def handle_data(self, data):
        if not self.silent:
            self.out.append(data)
            if self.in_title:
                self.title.append(data)


def page_text(html: str) -> tuple[str, str, list[str]]:
    """(text, title, links) of ``html``; the text has one line for each block with text in it.

    A tag or comment that never closes ends the page, as in browsers.
    """
    page = _Page()
    page.feed(html)
    if not _OPENED.match(page.rawdata):
        page.close()
    lines = (" ".join(line.split()) for line in "".join(page.out).split("\n"))
    return "\n".join(filter(None, lines)), " ".join("".join(page.title).split()), page.links


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """(status, headers by lower-case name, body) of an HTTP response message."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    status = re.match(r"HTTP/\S+ (\d{3})", first)
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return int(status[1]) if status else None, headers, body


def _unchunked(body: bytes) -> bytes:
    """The data of a chunked ``body``, as far as it goes; a body that isn't chunked stays as it is."""
    data, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        at = size.end() + length
        if not length:
            return b"".join(data)
        data.append(body[size.end() : at])
    return b"".join(data) if data and at >= len(body.rstrip()) else body


def _inflated(body: bytes, window: int) -> bytes:
    """All gzip members or zlib streams of ``body`` one after the other; a cut one gives what it holds."""
    out = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            out.append(stream.decompress(body) + stream.flush())
        except zlib.error:
            if not out:
                raise
            break
        body = stream.unused_data
    return b"".join(out)


def _uncompressed(body: bytes, coding: str) -> bytes | None:
    """``body`` without one content coding, None if that can't be undone.

    Some crawlers store the plain body under the headers of the compressed one, so a body without gzip's mark is plain.
    """
    try:
        if coding in ("gzip", "x-gzip"):
            return _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body
        if coding == "deflate":
            try:
                return _inflated(body, 15)
            except zlib.error:
                return _inflated(body, -15)
        if coding in ("br", "zstd"):
            return pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)).read()
    except (zlib.error, OSError):
        return None
    return body if coding in ("", "identity") else None


def _without(body: bytes | None, codings: str) -> bytes | None:
    """``body`` with the ``codings`` of a header undone, the last one first."""
    for coding in reversed(codings.lower().split(",")):
        if body is not None:
            body = _unchunked(body) if coding.strip() == "chunked" else _uncompressed(body, coding.strip())
    return body


def _decoded(body: bytes, kind: str) -> str:
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derivatives(source_id: str | None, block: bytes | None) -> list[tuple]:
    """(type, record id, content type, block, block digest, payload digest, source headers) of each derived record."""
    status, headers, body = parse_response(block or b"")
    kind = headers.get("content-type", "").lower()
    sent = _without(body, headers.get("transfer-encoding", ""))
    body = body if sent is None else sent
    content = None if sent is None else _without(sent, headers.get("content-encoding", ""))
    plain, title, links = None, "", []
    if content is not None and "html" in kind:
        plain, title, links = page_text(_decoded(content, kind))
    elif content is not None and kind.startswith("text/"):
        plain = _decoded(content, kind)
    record_id = lambda role: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{role}')}>"
    about = {"status": status, "headers": headers, "title": title, "links": links, "conversion": plain is not None and record_id("conversion") or None}
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode())]
    if plain is not None:
        made.append(("conversion", "text/plain; charset=utf-8", plain.encode("utf-8", "replace")))
    return [(role, record_id(role), media, data, digest(data), digest(body), headers) for role, media, data in made]


_DERIVED = (
    "records array<struct<warc_type:string, record_id:string, content_type:string, block:binary,"
    " block_digest:string, source_payload_digest:string, source_headers:map<string,string>>>"
)


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of ``responses`` (record_id, target_uri, warc_date, block), a row each.

    ``block`` is the whole HTTP response message. refers_to is the response's
    record_id. Chunks and compression are undone for the text; the payload
    digest is that of the body without its chunks, still compressed. A null or
    malformed block gives a metadata record without a status; media that aren't
    text, and bodies that can't be uncompressed, give no conversion record.
    """
    source = responses.select(F.col("record_id").alias("refers_to"), "target_uri", "warc_date", F.struct("record_id", "block").alias("response"))
    made = derive(source, "response", _DERIVED, lambda: lambda r: (derivatives(r["record_id"], r["block"]),)).drop("response")
    return made.select("refers_to", "target_uri", "warc_date", F.inline("records"))


def record_bytes(record: dict) -> bytes:
    """One derived record (a row as a dict) in WARC 1.1 format, ready to be written to a file.

    The source's payload digest and HTTP headers, for which WARC has no fields, stand in fields of their own.
    """
    headers = {
        "WARC-Type": record["warc_type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"], "WARC-Date": record["warc_date"], "WARC-Block-Digest": record["block_digest"],
        "WARC-Refers-To-Payload-Digest": record["source_payload_digest"],
        "Content-Type": record["content_type"], "Content-Length": len(record["block"]),
    }
    source = [("WARC-Refers-To-HTTP-Header", " ".join(f"{name}: {value}".split())) for name, value in (record["source_headers"] or {}).items()]
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers.items(), *source] if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + bytes(record["block"]) + b"\r\n\r\n"
