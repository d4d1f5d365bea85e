"""Encode batches of texts as sequences of 64-bit word bigram hashes."""

import sys
from functools import cache
from itertools import pairwise

import numpy as np
import xxhash

from offerpath.llm.arrays import mix64

PAIR_BYTES = 8

_SPACE, _LETTER = 1, 2

# Hashing is vectorised for strings of up to this many bytes; longer ones are hashed individually.
_SHORT_STRING_BYTES = 24
_PREFIX_MASKS = (
    np.tri(_SHORT_STRING_BYTES + 1, _SHORT_STRING_BYTES, -1, np.uint8) * np.uint8(255)
).view("<u8")


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's class and UTF-8 byte length. Digits and ``_`` count as letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    char_classes = np.zeros(len(code_points), np.uint8)
    char_classes[np.char.isspace(code_points.view("<U1"))] = _SPACE
    char_classes[
        np.char.isalnum(code_points.view("<U1")) | (code_points == ord("_"))
    ] = _LETTER
    lengths = (
        np.uint8(1)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
    # Each surrogate escape represents a single invalid UTF-8 byte.
    lengths[0xDC80:0xDD00] = 1
    return char_classes, lengths


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes, lengths = _characters()
    raw = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    # Decode each non-ASCII run with its preceding byte, so separate invalid runs cannot merge.
    decode_indices = np.flatnonzero((raw | np.roll(raw, -1)) >= 0x80)
    text = raw[decode_indices].tobytes().decode("utf-8", "surrogateescape")
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    byte_classes[decode_indices] = char_classes[code_points].repeat(
        lengths[code_points]
    )
    return byte_classes


def find_word_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word.

    Words are whitespace-delimited tokens with leading and trailing punctuation stripped. Tokens
    that contain only punctuation are kept intact.
    """
    classes = _classify_bytes(b" " + data + b" ")
    is_letter = classes == _LETTER
    token_bounds, letter_bounds = (
        np.flatnonzero(mask[1:] != mask[:-1]) for mask in (classes == _SPACE, is_letter)
    )
    starts = token_bounds[::2].copy()
    ends = token_bounds[1::2].copy()
    to_trim = np.flatnonzero(~(is_letter[1:].take(starts) & is_letter.take(ends)))
    first = letter_bounds.searchsorted(starts[to_trim])
    last = letter_bounds.searchsorted(ends[to_trim], "right") - 1
    can_trim = first < last
    starts[to_trim[can_trim]], ends[to_trim[can_trim]] = (
        letter_bounds[first[can_trim]],
        letter_bounds[last[can_trim]],
    )
    return starts, ends


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of ``data[start:end]`` for each range."""
    sizes = ends - starts
    prefixes = np.ndarray(
        len(data),
        f"V{_SHORT_STRING_BYTES}",
        data + bytes(_SHORT_STRING_BYTES),
        strides=(1,),
    )[starts]
    chunks = prefixes.view("<u8").reshape(
        -1, _SHORT_STRING_BYTES // 8
    ) & _PREFIX_MASKS.take(sizes, 0, mode="clip")
    hashes = mix64(sizes)
    for chunk in chunks.T:
        hashes = mix64(hashes ^ chunk)
    long_indices = np.flatnonzero(sizes > _SHORT_STRING_BYTES)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def spell_pairs(texts: list[bytes]) -> list[bytes]:
    """Encode each text as its word bigram hashes. A bigram includes the bytes between its words."""
    data = b" ".join(texts)
    starts, ends = find_word_boundaries(data)
    hashes = _hash_byte_ranges(data, starts[:-1], ends[1:])
    word_offsets = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    ).tolist()
    return [
        hashes[start : max(start, end - 1)].tobytes()
        for start, end in pairwise(word_offsets)
    ]
