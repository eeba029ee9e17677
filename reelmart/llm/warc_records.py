"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"

_DOUBLE_CRLF = b"\r\n\r\n"


class Capture(NamedTuple):
    """The unique key of a page record. ``copy`` is a sequence number for duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def record_id(self) -> str:
        """The deterministic WARC record id for this capture."""
        return _record_id(repr(tuple(self)))

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe in a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else UNKNOWN_URI


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    digest = f"sha256:{sha256(block).hexdigest()}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        warc_header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, compresslevel=6, mtime=0
    )


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _gzip_member(
        headers, b"software: reelmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` stores it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _gzip_member(
        headers,
        http_header % len(payload) + _DOUBLE_CRLF + (b"" if original else payload),
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(content: bytes, headers: Mapping[str, str], field: str) -> None:
    algorithm, _, expected_digest = headers.get(field, "").partition(":")
    if algorithm == "sha256" and expected_digest != sha256(content).hexdigest():
        raise ValueError(f"wrong {field} in record {headers.get('warc-record-id')}")


def _read_blocks(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _parse_headers(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        _verify_digest(block, headers, "warc-block-digest")
        yield headers, block


def read_pages(gzip_stream: BinaryIO) -> Iterator[dict]:
    """Stream the response and revisit records of a gzipped WARC file, verifying their digests."""
    for headers, block in _read_blocks(gzip.GzipFile(fileobj=gzip_stream, mode="rb")):
        record_type = headers["warc-type"]
        uri = headers.get("warc-target-uri", UNKNOWN_URI)
        http_header, _, payload = block.partition(_DOUBLE_CRLF)
        if record_type == "response":
            _verify_digest(payload, headers, "warc-payload-digest")
            size = len(payload)
        elif record_type == "revisit":
            payload = None
            size = int(_parse_headers(http_header.splitlines())["content-length"])
        else:
            continue
        page_id, refers_to = (
            headers.get(name) for name in ("page-id", "refers-to-page-id")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": None if uri == UNKNOWN_URI else uri,
            "record_type": record_type,
            "record_id": headers["warc-record-id"],
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": headers["warc-payload-digest"].partition(":")[2],
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": headers.get("warc-refers-to"),
        }
