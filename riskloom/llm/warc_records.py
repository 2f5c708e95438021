"""Serialize and parse WARC 1.1 records (one gzip member each) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

RECORD_ID = "<urn:page:{}>"
RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d+)>")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PARTS = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")
UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit record has no ``payload``, but carries the original's size and digest."""

    page_id: int | None
    record_id: str
    record_type: str
    url: str | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, at: datetime
) -> tuple[bytes, dict]:
    """Build a gzipped response record, or a revisit record for page ``refers_to``, and its index entry."""
    target_uri = (
        UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )
    digest = f"sha1:{payload_digest(payload)}"
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": f"{at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": RECORD_ID.format(refers_to),
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    compressed = zlib.compress(
        warc_header + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_WINDOW
    )
    mime = "text/html" if refers_to is None else "warc/revisit"
    return compressed, {
        "url": target_uri,
        "mime": mime,
        "status": "200",
        "digest": digest,
    }


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. Raises ``ValueError`` if it is truncated or fails its SHA-1 digest check."""
    try:
        decompressed = (
            zlib.decompress(data, GZIP_WINDOW) if data.startswith(GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ValueError("The record's gzip member is damaged.") from error
    headers, body = _split_headers(decompressed)
    if not decompressed.startswith(b"WARC/") or not 0 <= int(
        headers.get("content-length", -1)
    ) <= len(body):
        raise ValueError("This is not a complete WARC record.")
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )

    record_id = headers.get("warc-record-id")
    record_type = headers.get("warc-type")
    common_fields = (
        _page_id(record_id),
        record_id,
        record_type,
        headers.get("warc-target-uri"),
    )
    if record_type == "revisit":
        size = (
            int(http_headers["content-length"])
            if http_headers.get("content-length", "").isdecimal()
            else None
        )
        return Record(
            *common_fields,
            None,
            size,
            declared_digest or None,
            _page_id(headers.get("warc-refers-to")),
        )
    digest = payload_digest(payload)
    if algorithm == "sha1" and declared_digest.upper() not in (
        digest,
        base64.b32decode(digest).hex().upper(),
    ):
        raise ValueError("The payload does not have the digest that its record states.")
    return Record(*common_fields, payload, len(payload), digest, None)


def index_line(entry: dict, at: datetime) -> bytes:
    """Format a CDXJ line: the SURT key (the URL with its host reversed), the timestamp and the entry as JSON."""
    key = entry["url"].lower()
    if parts := URL_PARTS.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
    return f"{key} {at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON entry from a CDXJ line."""
    return json.loads(line.split(b" ", 2)[2])


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _page_id(record_id: str | None) -> int | None:
    match = RECORD_ID_PATTERN.fullmatch(record_id or "")
    return int(match[1]) if match else None
