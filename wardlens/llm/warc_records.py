"""Build and parse WARC 1.1 records (ISO 28500). A record consists of a head, a payload and two trailing CRLFs.

The head is the WARC header, followed by the HTTP header if the content block is an HTTP message.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

TRAILER = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes, algorithm: str = "sha1") -> str:
    """Return the uppercase base32 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, payload).digest()).decode()


def build_response_record(
    name: str, url: str | None, payload: bytes, date: str
) -> bytes:
    """Build an HTML response record. Its ID is derived from its content and ``name``, so retries are byte-identical."""
    digest = payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {digest} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _serialize_record(fields, http_header.encode() + TRAILER + payload)


def build_revisit_record(head: bytes, original_head: bytes, payload: bytes) -> bytes:
    """Build a revisit record for a duplicate response, keeping its HTTP header and referencing the original."""
    duplicate_fields = parse_header_fields(head)
    original_fields = parse_header_fields(original_head)
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": duplicate_fields.get("warc-record-id"),
        "WARC-Date": duplicate_fields.get("warc-date"),
        "WARC-Target-URI": duplicate_fields.get("warc-target-uri"),
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_fields.get("warc-record-id"),
        "WARC-Refers-To-Target-URI": original_fields.get("warc-target-uri"),
        "WARC-Refers-To-Date": original_fields.get("warc-date"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": duplicate_fields.get("content-type"),
    }
    return _serialize_record(fields, head.partition(TRAILER)[2])


def parse_header_fields(record: bytes) -> dict[str, str]:
    """Parse the WARC header of a record or head into a dict keyed by lowercase field name."""
    header = record[: record.index(TRAILER)].decode(errors="surrogateescape")
    fields = (line.partition(":") for line in re.split(r"\r\n(?![ \t])", header)[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def split_record(record: bytes) -> tuple[str | None, bytes, bytes]:
    """Split a record into type, head and payload. Raise ``ValueError`` if its framing, length or digest is invalid."""
    if not record.startswith(b"WARC/") or not record.endswith(TRAILER):
        raise ValueError("not a WARC record")
    fields = parse_header_fields(record)
    start = record.index(TRAILER) + len(TRAILER)
    end = len(record) - len(TRAILER)
    if int(fields.get("content-length", -1)) != end - start:
        raise ValueError("the block's length is not the stated one")
    if fields.get("content-type", "").startswith("application/http"):
        http_header_end = record.find(TRAILER, start, end)
        start = end if http_header_end < 0 else http_header_end + len(TRAILER)
    record_type = fields.get("warc-type")
    payload = record[start:end]
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if (
        record_type == "response"
        and algorithm in ("md5", "sha1", "sha256", "sha512")
        and "warc-truncated" not in fields
    ):
        digest = hashlib.new(algorithm, payload).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ValueError("the payload's digest is not the stated one")
    return record_type, record[:start], payload


def iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in a stream. If the framing is invalid, yield the rest of the stream as a single chunk."""
    while header := stream.readline():
        while (
            not header.endswith(TRAILER)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length = (
            parse_header_fields(header).get("content-length", "")
            if header.endswith(TRAILER)
            else ""
        )
        yield header + stream.read(
            int(length) + len(TRAILER) if length.isdecimal() else -1
        )


def _serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode(errors="surrogateescape") + TRAILER + block + TRAILER
