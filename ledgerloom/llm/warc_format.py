"""Encode and parse WARC records (ISO 28500), and recover valid records from corrupt archives.

Archives and their gzip members are streamed, so only a single record has to fit in memory.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
# A header ends at a blank line. Reaching another version line first means it was truncated.
_HEADER_END = re.compile(BLANK_LINE + b"|" + LINE_END + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")

# Searches start with a small read and grow the read size exponentially.
_INITIAL_READ_BYTES = 1 << 10
_INFLATE_STEP_BYTES = 1 << 14

# A member is verified in full before it yields records. One larger than this is decompressed twice.
BUFFER_BYTES = 4 << 20


class WarcRecord(NamedTuple):
    """A valid record. `fields` has lowercase keys, and `start` and `end` are file offsets.

    In a compressed archive, the offsets are those of the gzip member containing the record.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range that could not be parsed as valid records, with the first check that failed."""

    start: int
    end: int
    reason: str


class _ArchiveReader:
    """Reads an archive's raw bytes by offset."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.size = file.seek(0, io.SEEK_END)

    def read(self, start: int, stop: int) -> bytes:
        start = min(start, self.size)
        stop = min(stop, self.size)
        self._file.seek(start)
        return self._file.read(stop - start)

    def forget_before(self, position: int) -> None:
        """Do nothing, since this reader has no buffer to release."""


class _GzipMemberReader:
    """Reads a gzip member's content by offset, decompressing it lazily."""

    def __init__(self, parts: Iterable[bytes]):
        self._parts = iter(parts)
        self._held = bytearray()
        self._start = 0

    def read(self, start: int, stop: int) -> bytes:
        start = start - self._start
        stop = stop - self._start
        while len(self._held) < stop and (part := next(self._parts, None)) is not None:
            self._held += part
        return bytes(memoryview(self._held)[start:stop])

    def forget_before(self, position: int) -> None:
        """Discard buffered bytes before `position`. They must not be read again."""
        del self._held[: position - self._start]
        self._start = position


class _CorruptRecordError(Exception):
    """Raised when validation fails. `unpacked` is the partial content of a truncated member."""

    def __init__(self, reason: str, partial_content: _GzipMemberReader | None = None):
        super().__init__(reason)
        self.unpacked = partial_content


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC's labeled Base32 format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its header fields."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header_fields.items())
    return b"".join(
        [b"WARC/1.1", LINE_END, lines.encode(), LINE_END, block, BLANK_LINE]
    )


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress `data` into a single gzip member that can be decompressed independently."""
    return zlib.compress(data, level, _GZIP_FORMAT)


def recover_records(
    archive: BinaryIO, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records of a plain or gzipped archive and the corrupt ranges between them.

    After a failed check, reading resumes at the next gzip member or version line that passes all
    checks. The search begins just after the start of the corrupt record, because its declared
    length cannot be trusted. Corruption inside an intact member is handled the same way, and the
    whole member is then reported as corrupt alongside the records recovered from it. Likewise, a
    member truncated by the end of the archive yields the records before the truncation. A member
    that fails its checksum yields none, because no digest covers a record's header fields.

    Archives and members can be any size. A record over `max_record_bytes` is reported as corrupt.
    """
    return _scan_records(
        _ArchiveReader(archive), _RECORD_START_PATTERN, max_record_bytes
    )


def _scan_records(
    reader: _ArchiveReader | _GzipMemberReader,
    start_pattern: re.Pattern,
    max_record_bytes: int,
) -> Iterator[WarcRecord | CorruptRange]:
    position, gap, recovered_ids = 0, None, set()
    while magic := reader.read(position, position + len(_GZIP_MAGIC)):
        reader.forget_before(position)
        try:
            if magic == _GZIP_MAGIC and start_pattern is _RECORD_START_PATTERN:
                content, end = _open_member(reader, position)
                items = _scan_member(content, position, end, max_record_bytes)
            else:
                record = _parse_record(reader, position, max_record_bytes)
                # A truncated member may store records uncompressed, so the scan can see them twice.
                is_new = record.fields["warc-record-id"] not in recovered_ids
                items, end = [record] if is_new else [], record.end
        except _CorruptRecordError as error:
            end = _find_next_start(reader, start_pattern, position + 1)
            gap = (
                gap._replace(end=end)
                if gap
                else CorruptRange(position, end, str(error))
            )
            recovered_items = error.unpacked and _scan_member(
                error.unpacked, position, reader.size, max_record_bytes
            )
            for item in recovered_items or ():
                if isinstance(item, WarcRecord):
                    recovered_ids.add(item.fields["warc-record-id"])
                    yield item
        else:
            if gap:
                yield gap
            gap = None
            yield from items
        position = end
    if gap:
        yield gap


def _scan_member(
    content: _GzipMemberReader, start: int, end: int, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    gap_reported = False
    for item in _scan_records(content, _VERSION_LINE, max_record_bytes):
        if isinstance(item, WarcRecord) or not gap_reported:
            yield item._replace(start=start, end=end)
        gap_reported |= isinstance(item, CorruptRange)


def _find_next_start(
    reader: _ArchiveReader | _GzipMemberReader, start_pattern: re.Pattern, position: int
) -> int:
    """Return the offset of the next `start_pattern` match, or the end offset if there is none."""
    read_size = _INITIAL_READ_BYTES
    while True:
        buffer = reader.read(position, position + read_size)
        if match := start_pattern.search(buffer):
            return position + match.start()
        if len(buffer) < read_size:
            return position + len(buffer)
        position = position + read_size - _MAX_START_MARKER_BYTES
        read_size = min(2 * read_size, BUFFER_BYTES)
        reader.forget_before(position)


def _open_member(archive: _ArchiveReader, start: int) -> tuple[_GzipMemberReader, int]:
    """Verify the checksum of the gzip member at `start`, and return its content and end offset."""
    buffered_parts, size, end = [], 0, None
    for part, end in _inflate(archive, start):
        size += len(part)
        if size <= BUFFER_BYTES:
            buffered_parts.append(part)
    streamed_parts = (part for part, _ in _inflate(archive, start))
    content = _GzipMemberReader(
        buffered_parts if size <= BUFFER_BYTES else streamed_parts
    )
    if end is None:
        raise _CorruptRecordError("truncated member", content)
    return content, end


def _inflate(
    archive: _ArchiveReader, position: int
) -> Iterator[tuple[bytes, int | None]]:
    """Yield (decompressed part, end offset) pairs. The offset is None until the member ends."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while not decompressor.eof and (
        compressed := archive.read(position, position + _INFLATE_STEP_BYTES)
    ):
        try:
            part = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt member") from error
        position += len(compressed) - len(decompressor.unused_data)
        yield part, position if decompressor.eof else None


def _read_header(
    reader: _ArchiveReader | _GzipMemberReader, start: int, max_record_bytes: int
) -> tuple[dict[str, str], int]:
    """Return the header fields of the record at `start` and the offset of its content block."""
    read_size = _INITIAL_READ_BYTES
    buffer = reader.read(start, start + read_size)
    version = _VERSION_LINE.match(buffer)
    if not version:
        raise _CorruptRecordError("no version line")
    while (
        not (header_end := _HEADER_END.search(buffer))
        and len(buffer) == read_size < max_record_bytes
    ):
        read_size = min(4 * read_size, max_record_bytes)
        buffer = reader.read(start, start + read_size)
    if not header_end or header_end[0] != BLANK_LINE:
        raise _CorruptRecordError("bad header")
    return (
        _parse_fields(buffer[version.end() : header_end.start()]),
        start + header_end.end(),
    )


def _parse_record(
    reader: _ArchiveReader | _GzipMemberReader, start: int, max_record_bytes: int
) -> WarcRecord:
    fields, block_start = _read_header(reader, start, max_record_bytes)
    block_end = block_start + int(fields["content-length"])
    if block_end - start > max_record_bytes:
        raise _CorruptRecordError("oversized record")
    if reader.read(block_end, block_end + len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = payload = reader.read(block_start, block_end)
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    # The block digest covers the payload. A revisit's payload digest describes another record.
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return WarcRecord(start, block_end + len(BLANK_LINE), fields, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        # A duplicate required field means that a truncated header ran into the next record.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("bad header")
        fields.setdefault(name, value.strip(" \t"))
    has_required_fields = all(name in fields for name in _REQUIRED_FIELDS)
    if not has_required_fields or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad header")
    return fields


def _check_digest(labeled_digest: str, data: bytes) -> None:
    algorithm, _, expected = labeled_digest.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise _CorruptRecordError("wrong digest")
