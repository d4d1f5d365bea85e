"""Word shingles, b-bit MinHash signatures (Li and König, 2010) and Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerpath.checks import InputError
from offerpath.llm.arrays import (
    Words,
    distinct,
    mix64,
    slice_by_text_bytes,
    window_hashes,
)

SKETCH_SCHEMA = "struct<n_shingles: bigint, set_hash: binary, signature: binary>"

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class Shingling:
    """Settings for comparing texts by their sets of shingles of ``words`` consecutive words.

    ASCII letters are lowercased, and a text with fewer words is a single shingle. A signature keeps
    ``bits`` bits of the minimum hash under each of ``permutations`` hash functions.
    """

    words: int = 5
    min_similarity: float = 0.75
    permutations: int = 160
    bits: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.words >= 1 and 0 < self.min_similarity <= 1 and 1 <= self.bits <= 16
        ):
            raise InputError(
                "Shingles need a word, a similarity in (0, 1] and 1 to 16 bits"
            )

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's full shingle set as sorted 64-bit hashes."""
        for chunk in slice_by_text_bytes(texts):
            words = Words.of(pc.ascii_lower(texts[chunk]))
            vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
                words.codes
            ]
            for start, end in pairwise(words.bounds.tolist()):
                width = max(1, min(self.words, end - start))
                yield distinct(mix64(window_hashes(hashes[start:end], width)))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set hash and signature as `SKETCH_SCHEMA`."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=(self.permutations, 1), dtype=np.uint32) | 1
        )
        return pa.array(
            {
                "n_shingles": len(shingles),
                "set_hash": xxhash.xxh3_128_digest(shingles),
                "signature": self._signature(shingles, multipliers),
            }
            for shingles in self.sets(texts)
        )

    def _signature(self, shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
        min_hashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
            np.minimum(min_hashes, (multipliers * chunk).min(axis=1), out=min_hashes)
        return (min_hashes % 2**self.bits).astype(self.symbol_type).tobytes()

    @cached_property
    def _least_ratio(self) -> tuple[int, int]:
        return Fraction(str(self.min_similarity)).as_integer_ratio()

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two results of `sets` meet the Jaccard threshold, in exact arithmetic."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        numerator, denominator = self._least_ratio
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    def are_similar(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Apply `is_similar` element-wise to two arrays of texts."""
        return pa.array(
            map(self.is_similar, self.sets(left), self.sets(right)), pa.bool_()
        )
