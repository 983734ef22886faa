"""WARC derivatives: metadata and plain-text records made from response records.

Every response yields a ``metadata`` record (title, outlinks, the source's HTTP headers and
digests) and, if it holds HTML or text, a ``conversion`` record with its plain text.
Both refer to the response by its identifier, and to each other. Record identifiers follow
from the response's, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|title|pre|hr|"
                    r"blockquote|option|dd|dt)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")

SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, date string, "
          "headers string, block binary")


def digest(data: bytes) -> str:
    """A digest as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(html: str) -> str:
    """The visible text of a page, a line for each block."""
    text = unescape(_TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", html))))
    return _LINES.sub("\n", _SPACES.sub(" ", text)).strip()


def split_http(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """HTTP headers and payload of a response block; a block without an HTTP head is all payload."""
    if not block.startswith(b"HTTP/"):
        return [], block
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return [(name.strip(), value.strip()) for name, mark, value in lines if mark], payload


def _unchunked(payload: bytes) -> bytes:
    """The data of chunked transfer coding; from a broken chunk on, bytes stay as they are."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(payload[size.end():size.end() + length])
        at = size.end() + length
        at += 2 * payload.startswith(b"\r\n", at)
    return b"".join(parts) + payload[at:]


def _inflated(payload: bytes) -> bytes:
    """The data of gzip or zlib members, as far as they are whole; other bytes stay as they are."""
    parts, rest = [], payload
    while rest:
        member = zlib.decompressobj(wbits=47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else payload


def entity(http: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload without its chunked transfer and gzip or deflate content coding.

    Crawlers often store decoded bodies under their old headers; those stay as they are,
    and so do bodies in other codings.
    """
    codings = {name.lower(): value.lower() for name, value in http}
    if "chunked" in codings.get("transfer-encoding", ""):
        payload = _unchunked(payload)
    if re.search("gzip|deflate", codings.get("content-encoding", "") + codings.get("transfer-encoding", "")):
        payload = _inflated(payload)
    return payload


def _decoded(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        return payload.decode(errors="replace")


def _record(kind: str, source: dict, own_id: str, other_id: str | None, content_type: str, block: bytes) -> dict:
    headers = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", source["record_id"]),
               ("WARC-Concurrent-To", other_id), ("WARC-Target-URI", source["target_uri"]),
               ("WARC-Date", source["date"]), ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
               ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {re.sub('[\r\n]+', ' ', value)}\r\n" for name, value in headers if value)
    return {"record_id": own_id, "warc_type": kind, "refers_to": source["record_id"],
            "target_uri": source["target_uri"], "date": source["date"], "headers": "WARC/1.1\r\n" + lines, "block": block}


def derive(source: dict) -> list[dict]:
    """The metadata record of one response, and its conversion record if it holds text."""
    block = source["block"] or b""
    http, payload = split_http(block)
    kind = next((value for name, value in http if name.lower() == "content-type"), "text/html")
    textual = kind.lower().startswith(("text/", "application/xhtml"))
    own = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {k}')}>" for k in ("metadata", "conversion")}
    page = _decoded(entity(http, payload), kind) if textual else ""
    title = _TITLE.search(page)
    links = dict.fromkeys(unescape(next(filter(None, m), "")).strip() for m in _LINK.findall(page))
    fields = [("title", " ".join(unescape(title[1]).split()) if title else ""),
              ("source-block-digest", digest(block)), ("source-payload-digest", digest(payload)),
              *((f"source-header-{name.lower()}", value) for name, value in http),
              *(("outlink", _absolute(source["target_uri"], link)) for link in links if link)]
    about = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value).encode()
    records = [_record("metadata", source, own["metadata"], own["conversion"] if textual else None,
                       "application/warc-fields", about)]
    if textual:
        text = plain_text(page) if "html" in kind.lower() else page
        records.append(_record("conversion", source, own["conversion"], own["metadata"], "text/plain; charset=utf-8",
                               text.encode()))
    return records


def _absolute(base: str | None, link: str) -> str:
    try:
        return urljoin(base or "", link)
    except ValueError:
        return link


def serialized(record: dict) -> bytes:
    """The record as it stands in a WARC file."""
    return record["headers"].encode() + b"\r\n" + record["block"] + b"\r\n\r\n"


def derive_records(responses: DataFrame) -> DataFrame:
    """Derive records from responses ``(record_id, target_uri, date, block)``.

    A null block counts as empty; it yields an empty conversion record. Null identifiers,
    addresses and dates stay null and are left out of the headers. Further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                made = [r for source in batch.slice(start, 500).to_pylist() for r in derive(source)]
                yield pa.RecordBatch.from_pylist(made, schema=schema)

    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.string())
                        for n, t in (field.split() for field in SCHEMA.split(", "))])
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(run, SCHEMA)
