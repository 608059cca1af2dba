"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record at byte ``offset`` in its file, with lowercased header names. ``problem`` is None if valid."""

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be parsed as a WARC record."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and length and omitting None headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order, keeping one in memory at a time.

    A corrupt region yields a single record with ``problem`` set, and reading resumes at the next member.
    """
    buffer, in_corrupt_region = b"", False
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        offset = file.tell() - len(buffer)
        member = _GzipMemberReader(file, buffer)
        try:
            record = _validate_record(offset, *_read_headers_and_block(member))
        except _CorruptMemberError as error:
            if not in_corrupt_region:
                yield Record(offset, {}, {}, None, str(error))
            buffer, in_corrupt_region = _seek_next_member(file, offset + 1), True
        else:
            yield record
            buffer, in_corrupt_region = member.inflater.unused_data, False


class _GzipMemberReader:
    """Decompresses one gzip member incrementally, so that an incorrect length cannot exhaust memory."""

    def __init__(self, file: BinaryIO, unread: bytes) -> None:
        self.file, self.unread = file, unread
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.content = bytearray()

    def inflate(self) -> bool:
        """Append the next decompressed chunk to ``content``. Return False if the member has already ended."""
        if self.inflater.eof:
            return False
        compressed = self.unread or self.file.read(_READ_CHUNK_BYTES)
        try:
            inflated = self.inflater.decompress(compressed, 1 << 20)
        except zlib.error as error:
            raise _CorruptMemberError("bad_gzip") from error
        if not (compressed or inflated or self.inflater.eof):
            raise _CorruptMemberError("truncated")
        self.content += inflated
        self.unread = self.inflater.unconsumed_tail
        return True


def _read_headers_and_block(member: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the headers and block. The block must be exactly ``Content-Length`` bytes and fill the rest of the member."""
    while (header_end := member.content.find(_BLANK_LINE)) < 0:
        if len(member.content) > _MAX_HEADER_BYTES or not member.inflate():
            raise _CorruptMemberError("bad_header")
    headers = _parse_headers(member.content[:header_end])
    if not member.content.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise _CorruptMemberError("bad_header")
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(member.content) <= end + len(_BLANK_LINE) and member.inflate():
        pass
    if member.content[end:] != _BLANK_LINE:
        raise _CorruptMemberError("bad_length")
    return headers, bytes(member.content[start:end])


def _validate_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    # A revisit's payload digest describes the referenced record, so it cannot be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    problem = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        problem = "bad_block_digest"
    elif not is_revisit and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        problem = "bad_payload_digest"
    return Record(
        offset,
        headers,
        _parse_headers(raw_http_headers),
        None if is_revisit else payload,
        problem,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse header fields, skipping the start line."""
    lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Return True if the content matches the expected base32 or hex digest, or if no digest is given."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _seek_next_member(file: BinaryIO, position: int) -> bytes:
    """Scan for the next gzip signature and return the buffered bytes starting there, or empty bytes at EOF."""
    file.seek(position)
    window = b""
    while chunk := file.read(_READ_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := window.find(_GZIP_MAGIC)) >= 0:
            return window[start:]
    return b""
