"""Encode and decode WARC 1.1 response and revisit records for HTML pages."""

from __future__ import annotations

import base64
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URL = "about:blank"

# The profile that the WARC standard defines for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """WARC record for a page. A revisit has no `payload` and references the original response's record and page ids."""

    record_id: str
    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: WarcRecord, date: str) -> bytes:
    """Encode a record as WARC bytes, percent-encoding characters that are invalid in its target URI."""
    is_revisit = record.refers_to_record is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else record.payload
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record.refers_to_record}>" if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers(_VERSION, headers) + block + _BLANK_LINE


def decode_record(data: bytes) -> WarcRecord:
    """Decode a record produced by `encode_record`. Raise `ValueError` on a length or digest mismatch."""
    version, headers, body = _parse_headers(data)
    if version != _VERSION or body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    _, http_headers, payload = _parse_headers(body.removesuffix(_BLANK_LINE))
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        record_id=headers["WARC-Record-ID"].strip("<>"),
        page_id=page_id,
        url=headers["WARC-Target-URI"],
        payload=payload if is_response else None,
        payload_bytes=size,
        payload_digest=digest,
        refers_to_record=None if is_response else headers["WARC-Refers-To"].strip("<>"),
        refers_to=refers_to,
    )


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = header_bytes.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body
