"""Encode and parse WARC records (ISO 28500): a version line, headers, a blank line and a block."""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

WARC_VERSION = "WARC/1.1"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 1 << 24
_HEAD_BUFFER = 512
_INPUT_BYTES = 4096
_SKIP_BYTES = 1 << 20
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")

HeaderFields = dict[str, str]


class CorruptArchiveError(ValueError):
    """Raised when a file contains truncated or malformed WARC records."""


def encode_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize one record, compressing it as a separate gzip member if ``gzip_level`` is set.

    Control characters in values are percent-encoded to prevent header injection.
    """
    lines = [WARC_VERSION]
    for name, value in fields.items():
        if not _FIELD_NAME_PATTERN.fullmatch(name) or name.lower() == "content-length":
            raise ValueError(f"{name!r} cannot be given as a WARC field.")
        lines.append(
            f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), value)}"
        )
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    record = b"".join([header.encode(), block, b"\r\n\r\n"])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def split_block(fields: HeaderFields, block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the blank line), if any, and its raw payload."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    if is_http and (separator := _BLANK_LINE_PATTERN.search(block)):
        return block[: separator.end()], block[separator.end() :]
    return None, block


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses consecutive gzip members.

    With ``one_member``, the stream ends after the first member and leaves ``source`` positioned at
    the next one.
    """

    def __init__(self, source: BinaryIO, one_member: bool = False):
        self._source = source
        self._member = None
        self._input = b""
        self._one_member, self._ended = one_member, False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._ended:
            self._input = self._input or self._source.read(_INPUT_BYTES)
            exhausted = not self._input
            if exhausted and self._member is None:
                return 0
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            content = decompressor.decompress(self._input, len(buffer))
            self._input = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if decompressor.eof and self._one_member:
                self._source.seek(-len(self._input), io.SEEK_CUR)
                self._ended = True
            if content:
                buffer[: len(content)] = content
                return len(content)
            if exhausted and not decompressor.eof:
                raise CorruptArchiveError("The file ends inside a gzip member.")
        return 0


def _read_header_fields(stream: BinaryIO) -> HeaderFields | None:
    """Return the next record's header fields keyed by lowercase name, or None at end of file."""
    while (line := stream.readline(_MAX_LINE_BYTES)) and not line.strip():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {line[:40]!r}.")
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("The file ends inside a record's header.")
        if line[0] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            parts = line.partition(b":")
            name = parts[0].strip().lower().decode(errors="replace")
            value = parts[2].strip().decode(errors="replace")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length.")
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise CorruptArchiveError("The file ends inside a record's block.")
    return content


def _skip_bytes(stream: BinaryIO, length: int) -> None:
    if length and stream.seekable():
        stream.seek(length - 1, io.SEEK_CUR)
        length = 1
    while length:
        length -= len(_read_exactly(stream, min(length, _SKIP_BYTES)))


def scan_record_offsets(source: io.BufferedReader, compressed: bool) -> Iterator[int]:
    """Yield each record's byte offset. Compressed records must each be a separate gzip member."""
    while source.peek(1):
        offset, stream = source.tell(), source
        if compressed:
            stream = io.BufferedReader(
                _GzipMemberReader(source, one_member=True), _HEAD_BUFFER
            )
        if fields := _read_header_fields(stream):
            _skip_bytes(stream, int(fields["content-length"]))
            if compressed and _read_header_fields(stream):
                raise CorruptArchiveError("Several records share a gzip member.")
            yield offset


def read_records(
    source: BinaryIO,
    compressed: bool,
    predicate: Callable[[HeaderFields], bool],
    with_blocks: bool = True,
    offsets: Iterable[int] | None = None,
) -> Iterator[tuple[HeaderFields, bytes | None]]:
    """Yield the header fields and block of each record whose fields satisfy ``predicate``.

    With ``offsets``, only the records at those offsets are read, and unneeded blocks are not
    decompressed. Otherwise the whole file is scanned: unneeded blocks are skipped or, if compressed,
    decompressed and discarded, since that is the only way to find the end of a gzip member.
    """

    def open_stream() -> BinaryIO:
        return (
            io.BufferedReader(_GzipMemberReader(source), _HEAD_BUFFER)
            if compressed
            else source
        )

    def iter_headers() -> Iterator[tuple[BinaryIO, HeaderFields]]:
        if offsets is None:
            stream = open_stream()
            while fields := _read_header_fields(stream):
                yield stream, fields
            return
        for offset in offsets:
            source.seek(offset)
            if not (fields := _read_header_fields(stream := open_stream())):
                raise CorruptArchiveError(
                    "The file ends before a record that its index lists."
                )
            yield stream, fields

    for stream, fields in iter_headers():
        length = int(fields["content-length"])
        is_match = predicate(fields)
        block = None
        if is_match and with_blocks:
            block = _read_exactly(stream, length)
        elif offsets is None:
            _skip_bytes(stream, length)
        if is_match:
            yield fields, block
