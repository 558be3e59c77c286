"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Capture:
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The percent-encoded URL for use in headers, or `about:blank` if it is missing."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, date: str, digest: str) -> str:
        """Return a deterministic id that is stable across task retries and that revisits can derive without a lookup."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.page_id} {date} {digest}').urn}>"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. A revisit has no payload; its size and digest describe the original payload."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 hex digest of a payload."""
    return hashlib.sha1(payload, usedforsecurity=False).hexdigest()


def encode_info(file_name: str, date: str) -> bytes:
    """Encode the `warcinfo` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: promptmeter\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page(
    capture: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Encode a `response` record, or a `revisit` record if an `original` with the same payload is given."""
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if not original:
        return _encode_gzip_member(headers, http + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id(date, digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _encode_gzip_member(headers | revisit_headers, http)


def decode_page(member: bytes | memoryview) -> Record:
    """Parse a record written by `encode_page`. Raises `ValueError` on a corrupt record or digest mismatch."""
    try:
        head, _, rest = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"The record is no whole gzip member: {error}") from error
    headers = _fields(head)
    if (
        not head.startswith(b"WARC/1.")
        or rest[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("The record does not begin or end as WARC requires.")
    http, _, payload = rest.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    digest = base64.b32decode(
        headers["warc-payload-digest"].removeprefix("sha1:")
    ).hex()
    if headers["warc-type"] == "revisit":
        return Record(
            page_id,
            "revisit",
            refers_to,
            int(_fields(http)["content-length"]),
            digest,
            None,
        )
    if payload_digest(payload) != digest:
        raise ValueError("The payload does not match its digest.")
    return Record(page_id, "response", None, len(payload), digest, payload)


def _encode_gzip_member(headers: dict[str, str | int | None], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([head, _BLANK_LINE, block, _BLANK_LINE]), zlib.Z_BEST_SPEED, _GZIP
    )


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}
