"""Low-level WARC serialization: encode single records and read record streams sequentially."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 32 * 1024
_INFLATE_BYTES = 1024**2
_MAX_HEADER_BYTES = 64 * 1024**2
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _BadRecordError(Exception):
    """Raised for a malformed or incomplete record. The message is the status to report."""


@dataclass
class Record:
    """A WARC record with the ``offset`` of its gzip member. Header names are lowercased."""

    offset: int
    status: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is ``None``."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **block_headers}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(raw_headers + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield every record of an archive, holding at most one in memory.

    A corrupt byte range yields one empty error record. Reading resumes at the next gzip member.
    """
    offset, buffer, is_recovering = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            for headers, block in _split_records(
                _decompress_member(decompressor, buffer, stream)
            ):
                yield _build_verified_record(offset, headers, block)
        except (zlib.error, _BadRecordError) as error:
            if not is_recovering:
                yield Record(
                    offset, "bad_gzip" if isinstance(error, zlib.error) else str(error)
                )
            buffer, is_recovering = _seek_next_member(stream, offset + 1), True
        else:
            buffer, is_recovering = decompressor.unused_data, False
        offset = stream.tell() - len(buffer)


def _decompress_member(
    decompressor, compressed: bytes, stream: BinaryIO
) -> Iterator[bytes]:
    """Yield the decompressed content of one gzip member in chunks."""
    while not decompressor.eof:
        compressed = compressed or stream.read(_READ_BYTES)
        chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
        if not compressed and not chunk and not decompressor.eof:
            raise _BadRecordError("truncated")
        yield chunk
        compressed = decompressor.unconsumed_tail


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split records by ``Content-Length``, so a block can hold any bytes, even a nested archive."""
    buffer, headers = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while True:
            if headers is None:
                header_end = buffer.find(_BLANK_LINE)
                if header_end < 0 and len(buffer) > _MAX_HEADER_BYTES:
                    raise _BadRecordError("bad_framing")
                if header_end < 0:
                    break
                headers = _parse_headers(buffer[:header_end])
                del buffer[: header_end + len(_BLANK_LINE)]
            length = int(headers["content-length"])
            if len(buffer) < length + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, length):
                raise _BadRecordError("bad_framing")
            yield headers, bytes(buffer[:length])
            del buffer[: length + len(_BLANK_LINE)]
            headers = None
    if buffer or headers:
        raise _BadRecordError("bad_framing")


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal() and len(length) < 20):
        raise _BadRecordError("bad_framing")
    return headers


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    """Build a record and verify its digests.

    The payload digest of a revisit is skipped because the payload is stored in another record.
    """
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    is_revisit = headers.get("warc-type") == "revisit"
    status = _check_digest(headers.get("warc-block-digest"), block, "bad_block_digest")
    if not is_revisit:
        status = status or _check_digest(
            headers.get("warc-payload-digest"), payload, "bad_payload_digest"
        )
    return Record(offset, status or "ok", headers, None if is_revisit else payload)


def _check_digest(
    digest_header: str | None, content: bytes, mismatch_status: str
) -> str | None:
    if digest_header is None:
        return None
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return "unknown_digest"
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return (
        None
        if expected.rstrip("=") in (base32_digest, digest.hex())
        else mismatch_status
    )


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    stream.seek(position)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""
