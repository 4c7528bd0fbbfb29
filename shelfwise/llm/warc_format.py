"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP responses."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping, Sequence

CRLF = b"\r\n"
CHUNK_BYTES = 4096
_GZIP_MAGIC = b"\x1f\x8b"

Fields = Mapping[str, str | int | None]


class CorruptRecordError(ValueError):
    """Raised for a malformed or incomplete record. The message is a short error code."""


def format_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, CRLF, CRLF])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, block) per record of a plain or gzipped file, with lowercase keys."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptRecordError("not_a_record")
            fields = _parse_header_fields(
                b"".join(iter(lambda: _read_header_line(stream), b""))
            )
            length = parse_int64(fields.get("content-length"))
            if length is None or length < 0:
                raise CorruptRecordError("no_content_length")
            yield fields, _read_exactly(stream, length)
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptRecordError("bad_compression") from error


def join_segments(segments: Sequence[tuple[int | None, int | None, bytes]]) -> bytes:
    """Reassemble a record's block from sorted, distinct (number, total length, block) segments."""
    numbers = [number for number, _, _ in segments]
    if len(set(numbers)) < len(numbers):
        raise CorruptRecordError("conflicting_segments")
    total_length = segments[-1][1]
    if numbers != list(range(1, len(numbers) + 1)) or total_length is None:
        raise CorruptRecordError("missing_segment")
    block = b"".join(part for _, _, part in segments)
    if len(block) != total_length:
        raise CorruptRecordError("wrong_total_length")
    return block


def format_http_header(content_type: str) -> bytes:
    fields = f"Content-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n"
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, separator, body = message.partition(CRLF + CRLF)
    if not separator:
        raise CorruptRecordError("bad_http_head")
    is_chunked = (
        _parse_header_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    return decode_chunked(body) if is_chunked else body


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and the trailer."""
    chunks, position = [], 0
    while (line_end := body.find(CRLF, position)) >= 0:
        size = parse_int64(body[position:line_end].partition(b";")[0], base=16)
        if size == 0:
            return b"".join(chunks)
        start = line_end + len(CRLF)
        if size is None or size < 0 or not body.startswith(CRLF, start + size):
            break
        chunks.append(body[start : start + size])
        position = start + size + len(CRLF)
    raise CorruptRecordError("bad_chunk")


def parse_int64(text: str | bytes | None, base: int = 10) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(text, base)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _read_header_line(stream: io.BufferedIOBase) -> bytes:
    line = stream.readline()
    return b"" if line in (CRLF, b"\n") else line


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptRecordError("cut_off")
    return b"".join(chunks)
