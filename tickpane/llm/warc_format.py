"""Parse and serialise individual WARC 1.1 records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_TERMINATOR = b"\r\n\r\n"
# A body that exceeds this size when decompressed is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 256 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHARSET_PRESCAN_BYTES = 1024


class MalformedRecord(ValueError):
    """Raised when a WARC record or its HTTP content cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes, protocol: str) -> Message:
        """Parse a message from ``content``, which must start with the ``protocol`` name."""
        separator = _BLANK_LINE.search(content)
        if not separator or not content.startswith(f"{protocol}/".encode()):
            raise MalformedRecord(f"no {protocol} header")
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", content[: separator.start()].decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [(name.strip(), value.strip()) for name, _, value in fields]
        return cls(first_line.strip(), headers, content[separator.end() :])

    def header(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        lowercase_name = name.lower()
        for header_name, value in self.headers:
            if header_name.lower() == lowercase_name:
                return value
        return None


def parse_record(content: bytes) -> Message:
    """Parse one WARC record into a message whose body is the record's content block."""
    record = Message.parse(content, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise MalformedRecord("truncated block")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block digest and length and omitting headers set to None."""
    all_headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{name}: {_escape_newlines(value)}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{lines}\r\n".encode(), block, RECORD_TERMINATOR))


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record of an uncompressed archive. Malformed segments are also yielded, in stream order."""
    header_buffer = bytearray()
    for line in stream:
        if line.strip():
            header_buffer += line
        elif header_buffer:
            header_buffer += line
            try:
                length = _content_length(Message.parse(bytes(header_buffer), "WARC"))
            except MalformedRecord:
                length = 0
            block = stream.read(length)
            yield bytes(header_buffer) + block + (
                RECORD_TERMINATOR if len(block) == length else b""
            )
            header_buffer.clear()
    if header_buffer:
        yield bytes(header_buffer)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``content``. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content)
    return value.rstrip("=") in (
        actual.hexdigest(),
        base64.b32encode(actual.digest()).decode().lower().rstrip("="),
    )


def decode_response_body(response: Message) -> str:
    """Dechunk and decompress an HTTP body, then decode it with its declared charset, falling back to UTF-8."""
    body = response.body
    if "chunked" in (response.header("Transfer-Encoding") or "").lower():
        body = _decode_chunked(body)
    encoding = (response.header("Content-Encoding") or "identity").lower()
    if encoding != "identity":
        body = _decompress_body(body, encoding)
    charset_match = _CHARSET.search((response.header("Content-Type") or "").encode())
    charset_match = charset_match or _CHARSET.search(body, 0, _CHARSET_PRESCAN_BYTES)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _content_length(record: Message) -> int:
    declared_length = record.header("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,10}", declared_length):
        raise MalformedRecord("no content length")
    return int(declared_length)


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := min(int(size_match[1], 16), len(body))
    ):
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord("unsupported content encoding")
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if not decompressor.unconsumed_tail:
            return content
    raise MalformedRecord("unreadable compressed body")
