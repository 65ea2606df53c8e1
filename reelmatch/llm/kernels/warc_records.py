"""Encode and decode WARC 1.1 response and revisit records.

Each record is a separate gzip member, so its byte range can be decompressed independently.
"""

import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since WARC requires a target URI.
UNKNOWN_URI = "about:invalid"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A capture of `page`. A revisit record has no payload and references the `original` page that stores it."""

    page: Page
    digest: str
    payload: bytes
    original: Page | None


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL, as they would break a header or an index line."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URI
    )


def compress(data: bytes) -> bytes:
    return zlib.compress(data, COMPRESSION_LEVEL, GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, GZIP_WBITS)


def _record_id(page: Page, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri(page.url)} {page.page_id} {digest} {date}').urn}>"


def encode_record(record: Record, date: str) -> bytes:
    page, digest, payload, original = record
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block))


def decode_record(member: bytes) -> Record:
    header, _, body = decompress(member).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)

    def to_page(id_field: str, uri_field: str) -> Page:
        uri = fields[uri_field]
        return Page(
            int(fields[id_field]) if id_field in fields else None,
            None if uri == UNKNOWN_URI else uri,
        )

    original = (
        to_page("Refers-To-Page-ID", "WARC-Refers-To-Target-URI")
        if fields["WARC-Type"] == "revisit"
        else None
    )
    payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return Record(
        to_page("Page-ID", "WARC-Target-URI"),
        fields["WARC-Payload-Digest"].split(":")[1],
        payload,
        original,
    )
