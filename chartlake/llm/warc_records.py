"""Serialise and parse WARC 1.1 records (ISO 28500), and build URL keys for the capture index."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_URL = re.compile(
    r"[a-z][a-z\d+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_PORT = re.compile(r"(.*?)\.?(?::80|:443|(:\d+))?")


class Record(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by WARC, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for a header line, escaping spaces, control and non-ASCII characters."""
    return quote(url or NO_URL, safe="%/:?#[]@!$&'()*+,;=")


def url_key(uri: str) -> str:
    """Return a SURT-style key that sorts a site's pages, and variants of the same URL, together.

    `https://www.Example.org:443/a?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`.
    """
    if not (url_match := _URL.match(uri.lower())):
        return uri.lower()
    authority, path, query = url_match.groups()
    host, port = _PORT.fullmatch(authority).groups("")
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting `None` fields and adding the content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise `ValueError` on malformed input."""
    for line in iter(stream.readline, b""):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut off."
            )
        yield Record(fields, block)
