"""Encoded response bodies give the same text as plain ones. The responses are made up for the tests."""

from __future__ import annotations

import gzip
import zlib

import pytest

from tarmac.llm import warc

PAGE = ("<title>Fares</title><p>caf\u00e9 " + "one two three " * 500 + "</p>").encode()


def chunked(data: bytes) -> bytes:
    parts = (data[i:i + 700] for i in range(0, len(data), 700))
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def text_of(headers: str, body: bytes) -> str:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{headers}\r\n".encode() + body
    records = warc.derive({"record_id": "<urn:uuid:1>", "target_uri": "http://e.example/", "date": None, "block": block})
    assert warc.digest(body).encode() in records[0]["block"]
    return records[1]["block"].decode()


@pytest.mark.parametrize("headers, body", [
    ("Content-Encoding: gzip\r\n", gzip.compress(PAGE)),
    ("Content-Encoding: gzip\r\n", gzip.compress(PAGE[:99]) + gzip.compress(PAGE[99:])),
    ("content-encoding: deflate\r\n", zlib.compress(PAGE)),
    ("Transfer-Encoding: chunked\r\n", chunked(PAGE)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", chunked(gzip.compress(PAGE))),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", PAGE),
])
def test_encoded_bodies_give_the_text_of_the_page(headers, body):
    assert text_of(headers, body) == text_of("", PAGE)


def test_cut_bodies_give_the_text_that_is_left():
    cut = text_of("Content-Encoding: gzip\r\n", gzip.compress(PAGE)[:-20])
    assert cut.startswith("Fares\ncaf\u00e9") and text_of("", PAGE).startswith(cut)
    assert text_of("Transfer-Encoding: chunked\r\n", chunked(PAGE)[:1500]).startswith("Fares\ncaf\u00e9 one two")
    assert text_of("Content-Encoding: gzip\r\n", b"") == ""
