"""Serialize and parse WARC 1.1 records, each stored as its own gzip member for random access."""

import base64
import hashlib
import string
import uuid
import zlib
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_COMPRESSION_LEVEL = 4


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*key_parts) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn


def format_record(page: dict, date: str) -> bytes:
    """Serialize `page` as a response if it has a `payload`, or as a revisit of its `original`."""
    original = page.get("original")
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + page.get("payload", b"")
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{key}: {value}" for key, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_record(gzip_member: bytes) -> dict:
    """Parse one gzipped record. Raises `ValueError` on a payload length or digest mismatch."""
    fields, body = _split_headers(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_fields, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_fields["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "payload": payload if is_response else None,
    }


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is header-safe."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)
