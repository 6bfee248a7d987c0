"""Serialize and parse WARC 1.1 records: responses, and revisits that reference a response's payload."""

import hashlib
import re
from base64 import b32decode, b32encode
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A parsed record. ``payload_digest`` is the hex digest of the full payload; ``payload`` is None for revisits."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Return a deterministic record id for a page."""
    return uuid5(NAMESPACE_URL, f"page:{page_id}:{payload_digest}").urn


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to_page_id: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a page's record id and serialized record. Setting ``refers_to_page_id`` gives a revisit with no payload."""
    digest = hashlib.sha1(payload, usedforsecurity=False)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if refers_to_page_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to_page_id is None else "revisit",
        "WARC-Record-ID": f"<{(identifier := record_id(page_id, digest.hexdigest()))}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest.digest()).decode()}",
        "WARC-Profile": (
            None if refers_to_page_id is None else _IDENTICAL_PAYLOAD_PROFILE
        ),
        "WARC-Refers-To": (
            None
            if refers_to_page_id is None
            else f"<{record_id(refers_to_page_id, digest.hexdigest())}>"
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return identifier, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Parse the record at ``offset`` in a frame's ``content`` and return it with the offset of the next record."""
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if version != _VERSION:
        raise ValueError(f"no record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    if not content.startswith(_BLANK_LINE, block_end):
        raise ValueError(
            f"the record at offset {offset} does not end where its length says"
        )

    payload = content[
        content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
    ]
    record = WarcRecord(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=fields["WARC-Target-URI"],
        payload_digest=b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        refers_to_record=fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload=payload if fields["WARC-Type"] == "response" else None,
    )
    return record, block_end + len(_BLANK_LINE)
