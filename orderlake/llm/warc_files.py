"""Stream a WARC file to or from chunks within one task, without buffering entire records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

# A header longer than this is treated as file corruption.
MAX_HEADER_BYTES = 16 << 20

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)


class Chunk(NamedTuple):
    """A slice of a record's payload. Only the first and last chunks carry the headers."""

    record_id: str
    chunk_no: int
    is_last: bool
    warc_header: str | None
    http_header: bytes | None
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def write_file(
    uri: str, chunks: Iterable[tuple[bytes, bool]], level: int
) -> tuple[int, int]:
    """Write ``(data, is_last)`` chunks to a file, with one gzip member per record.

    The write is atomic, so a retried task safely overwrites its earlier output.
    Returns the record count and the file size in bytes.
    """
    fs, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    n_records, compressor = 0, None
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as out:
        for data, is_last in chunks:
            compressor = compressor or zlib.compressobj(level, wbits=_GZIP_WBITS)
            out.write(compressor.compress(data))
            if is_last:
                out.write(compressor.compress(_RECORD_END) + compressor.flush())
                n_records, compressor = n_records + 1, None
        n_bytes = out.tell()
    fs.move(temp_path, path)
    return n_records, n_bytes


def read_file(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield all chunks from a plain or gzipped WARC file. Raises ValueError if it is corrupt."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, None, _BUFFER_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while header := _read_header(stream, MAX_HEADER_BYTES):
                if header.strip():
                    yield from _read_record(
                        stream, header.decode(errors="replace"), chunk_bytes
                    )
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[Chunk]:
    fields = {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    record_id = fields.get("warc-record-id")
    length = fields.get("content-length", "")
    if not (header.startswith("WARC/") and record_id and length.isdigit()):
        raise ValueError("a record lacks its version, identifier or length")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header(stream, min(int(length), MAX_HEADER_BYTES)) if is_http else b""
    )
    payload_bytes = int(length) - len(http_header)

    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {record_id} is cut short")
        hasher.update(data)
        digest = base64.b32encode(hasher.digest()).decode()
        is_last = end == payload_bytes
        if is_last and _declared_digest(fields) not in (None, digest):
            raise ValueError(f"record {record_id} does not match its payload digest")
        headers = (header, http_header) if is_last or not chunk_no else (None, None)
        yield Chunk(record_id, chunk_no, is_last, *headers, data, end, digest)


def _declared_digest(fields: dict[str, str]) -> str | None:
    """Return the declared base32 SHA-1, or None if absent or the record is partial or a revisit."""
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    has_full_payload = not is_partial and fields.get("warc-type") != "revisit"
    return digest_match[1] if digest_match and has_full_payload else None


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)
