"""Encode and decode Zstandard-compressed WARC 1.1 archives, following the IIPC specification.

An archive may start with a skippable frame containing a compression dictionary. Each record is
stored in its own frame so that it can be decoded independently. Other skippable frames are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 2**13
_DICTIONARY_BYTES = 2**16
_TRAINING_RECORDS = range(32, 512)
_TRAINING_BYTES_PER_RECORD = 2**14


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decoded or does not contain exactly one well-formed record."""


class Record(NamedTuple):
    """The record parsed from the frame at ``offset``, or an ``error``. Header names are lowercase."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = (f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"WARC/1.1\r\n{''.join(fields)}Content-Length: {len(block)}"
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def skippable_frame(content: bytes, magic: int = _SKIPPABLE_MAGICS[0]) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress formatted records into an archive, training a dictionary given enough samples."""
    dictionary, dictionary_frame = None, b""
    if len(records) >= _TRAINING_RECORDS.start:
        samples = [
            record[:_TRAINING_BYTES_PER_RECORD]
            for record in records[: _TRAINING_RECORDS.stop]
        ]
        size = max(256, min(_DICTIONARY_BYTES, sum(map(len, samples)) // 16))
        dictionary = zstandard.train_dictionary(size, samples, k=256, d=8)
        dictionary_frame = skippable_frame(
            zstandard.compress(dictionary.as_bytes()), _DICTIONARY_MAGIC
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def _parse_skippable_frame(archive: bytes, offset: int) -> tuple[int, int] | None:
    """Return (magic number, end offset) if a complete skippable frame starts at ``offset``."""
    if offset + _SKIPPABLE_HEADER.size <= len(archive):
        magic, size = _SKIPPABLE_HEADER.unpack_from(archive, offset)
        end = offset + _SKIPPABLE_HEADER.size + size
        if magic in _SKIPPABLE_MAGICS and end <= len(archive):
            return magic, end
    return None


def _decode_frame(
    archive: bytes,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := archive[offset : offset + _READ_BYTES]):
            raise CorruptRecordError("the frame is cut short")
        try:
            content += stream.decompress(chunk)
        except zstandard.ZstdError as error:
            raise CorruptRecordError(str(error)) from error
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
        offset += len(chunk)
    return bytes(content), offset - len(stream.unused_data)


def _build_decompressor(archive: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Build a decompressor using the archive's (possibly compressed) dictionary, if present."""
    magic, end = _parse_skippable_frame(archive, 0) or (None, 0)
    if magic != _DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    content = archive[_SKIPPABLE_HEADER.size : end]
    if content.startswith(_FRAME_MAGIC):
        content, _ = _decode_frame(content, 0, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = (
        raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    if version not in _VERSIONS:
        raise CorruptRecordError("the record does not start with a known WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise CorruptRecordError("a header line has no colon")
        headers.setdefault(name.strip().lower(), value.strip(" \t"))
    if missing := [name for name in _MANDATORY_FIELDS if name not in headers]:
        raise CorruptRecordError(f"the record lacks {', '.join(missing)}")
    return headers


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its headers and payload (the HTTP body, or the whole block)."""
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    if (
        len(block) == len(rest)
        or headers["content-length"].zfill(20) != f"{len(block):020}"
    ):
        raise CorruptRecordError("Content-Length does not match the block")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        expected = headers.get("warc-payload-digest", "")
        actual = payload_digest(payload)
        if (
            expected.startswith("sha1:")
            and len(expected) == len(actual)
            and expected != actual
        ):
            raise CorruptRecordError("WARC-Payload-Digest does not match the payload")
    return headers, payload


def read_archive(archive: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield each record in an archive. For a corrupt frame, yield an error and skip to the next."""
    try:
        decompressor = _build_decompressor(archive, max_record_bytes)
    except (CorruptRecordError, zstandard.ZstdError) as error:
        yield Record(0, error=f"the dictionary is damaged: {error}")
        return
    end = 0
    while (offset := end) < len(archive):
        if skippable := _parse_skippable_frame(archive, offset):
            end = skippable[1]
            continue
        try:
            content, end = _decode_frame(
                archive, offset, decompressor, max_record_bytes
            )
            yield Record(offset, *_parse_record(content))
        except CorruptRecordError as error:
            yield Record(offset, error=str(error))
            if end == offset and (end := archive.find(_FRAME_MAGIC, offset + 1)) < 0:
                return
