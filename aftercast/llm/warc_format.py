"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the encoding used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding. If ``payload`` is None, return only the header."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body, decoding any chunked transfer encoding, or None if the framing is malformed."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != CRLF:
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    return None


def build_gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record as a standalone gzip member, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header_bytes + block + 2 * CRLF, level=1, wbits=31)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with header names lowercased.

    If the archive is truncated or corrupt, the last record yielded has None as its block.
    """
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    headers = {}
    try:
        while version := stream.readline():
            if version.isspace():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("expected the start of a record")
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            content_length = int(headers.get("content-length", ""))
            block = stream.read(content_length) if 0 <= content_length < 2**31 else b""
            if len(block) != content_length:
                raise ValueError("the block is not as long as stated")
            yield headers, block
            headers = {}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield headers, None
