"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library."""

import base64
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from offerpath.checks import InputError
from offerpath.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    slice_by_size,
    text_bytes,
    slice_by_text_bytes,
)
from offerpath.llm.tasks import Batches, map_batches, step_cache, make_arrow_udf

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHARACTER_OF_BYTE = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}

# ASCII whitespace, and the UTF-8 lead bytes of all other whitespace characters.
_SPACES = b" \t\n\v\f\r"
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

PORTION_BYTES = 3 * 2**20
_CACHE_BYTES = 24 * 2**20
_CHUNKS_PER_CALL = 256


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER_OF_BYTE)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer with the default split pattern, serialised as tokenizers JSON."""

    definition: str

    @classmethod
    def from_json(cls, path: Path | str) -> Self:
        """Load a tokenizers JSON file. Raise unless it is byte-level and leaves text unchanged."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise InputError(
                f"{path} is not a byte-level tokenizer that leaves its text unchanged"
            )
        return cls(definition)

    @classmethod
    def from_ranks(cls, path: Path | str) -> Self:
        """Load a file with one base64-encoded token and its rank per line.

        Rank-based BPE merges any two tokens whose concatenation is also a token, at that token's
        rank, and skips merging for a pre-token that is already in the vocabulary. The generated
        merge list reproduces this behaviour.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            _token_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str())


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the pre-tokenizer always splits.

    These are an ASCII letter or digit followed by a non-alphanumeric ASCII byte.
    """
    is_alnum = [bytes([byte]).isalnum() for byte in range(256)]
    is_delimiter = [byte < 0x80 and not is_alnum[byte] for byte in range(256)]
    return np.outer(is_alnum, is_delimiter).ravel()


_SAFE_CUTS = _build_boundary_table()
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_STARTS_NO_SPACE = ~np.isin(np.arange(256), list(_SPACES + _WIDE_SPACE_LEADS))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, mostly words, that tokenize the same with or without context.

    Returns the chunks and each text's offsets into them. Besides the `_build_boundary_table`
    boundaries, a pre-token always starts at the last whitespace character before non-whitespace.
    """
    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & _STARTS_NO_SPACE[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= _SAFE_CUTS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(
        pa.large_string()
    ), np.searchsorted(chunk_offsets, text_offsets)


class Codec:
    """Per-worker tokenizer with a size-limited cache of token ids by chunk.

    Most words in a batch are cache hits, so few are passed to the tokenizers library.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        id_to_token = {
            token_id: token
            for token, token_id in self._tokenizer.get_vocab(False).items()
        }
        id_to_bytes = {
            token_id: _token_to_bytes(token) for token_id, token in id_to_token.items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[token_id] = token.content.encode()
        self._bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        data, offsets = text_bytes(self._bytes)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        self._sizes = np.diff(offsets)
        self._characters = np.diff(sizes_to_offsets(is_char_start)[offsets]).astype(
            np.int32
        )
        self._touched = self._characters + ~is_char_start[offsets[:-1]]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, treating null as empty and special tokens as plain text."""
        chunks, text_offsets = _split_into_chunks(texts)
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_ids = self._encode_chunks(encoded.dictionary[n_cached:])
        self._known = encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(encoded.indices[n_cached:])
        self._forget_latest()
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids_per_batch = (
            encode([batch], True, add_special_tokens=False)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.int32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[ids]), text_bytes(chunks)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _forget_latest(self) -> None:
        """Evict the newest entries when the cache is full, since frequent chunks appear early."""
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            n_retained = len(self._known) * 7 // 8
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end offsets of each token in its text, in code points."""
        tokens = ids.flatten().to_numpy()
        counts = ids.value_lengths().to_numpy()
        row_offsets = sizes_to_offsets(counts)
        char_offsets = sizes_to_offsets(self._characters[tokens])
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[row_offsets[:-1]], counts)
        ).astype(np.int32)
        starts = ends - self._touched[tokens]
        return pa.ListArray.from_arrays(row_offsets, starts), pa.ListArray.from_arrays(
            row_offsets, ends
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_unknown = (tokens < 0) | (tokens >= len(self._bytes))
        data, token_offsets = text_bytes(
            self._bytes.take(np.where(is_unknown, 0, tokens))
        )
        is_invalid_row = (
            np.diff(np.searchsorted(np.flatnonzero(is_unknown), row_offsets)) > 0
        )
        return pc.if_else(
            is_invalid_row,
            None,
            to_binary_array(data, token_offsets[row_offsets]).cast(pa.binary()),
        )


@step_cache
def codec_for(vocabulary: Vocabulary) -> Codec:
    """Return the worker's codec, cached across tasks. Single-threaded, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(vocabulary)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full and return ``doc_id`` and token ``ids``, without a shuffle.

    With ``offsets``, the arrays ``starts`` and ``ends`` give each token's code point span; a
    character split across tokens is included in each of their spans. With ``round_trip``, the same
    task decodes the ids into ``decoded_bytes``, avoiding a second Python worker for `decode_ids`.

    Null or empty text yields no tokens, and special tokens are encoded as plain text. Each input
    row produces one output row, including duplicates and null ids. Other columns are dropped.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Batches) -> Iterator[dict]:
        codec = codec_for(broadcast_vocab.value)
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], PORTION_BYTES):
                ids = codec.encode(batch["text"][row_slice])
                columns = {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                if offsets:
                    columns["starts"], columns["ends"] = codec.offsets(ids)
                if round_trip:
                    columns["decoded_bytes"] = codec.decode(ids)
                yield columns

    schema = "doc_id long, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded_bytes binary" if round_trip else ""
    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return map_batches(texts, encode, schema)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the columns ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored;
    incomplete characters become U+FFFD in the text. Null ``ids`` decode to an empty value, and a
    list containing a null or unknown id decodes to null. Existing columns with the output names
    are overwritten; all others are preserved.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.ListArray) -> pa.Array:
        row_slices = slice_by_size(ids.value_lengths().fill_null(0).to_numpy(), 2**20)
        return pa.concat_arrays(
            [codec_for(broadcast_vocab.value).decode(ids[s]) for s in row_slices]
        )

    decoded_df = df.withColumn("decoded_bytes", make_arrow_udf(decode, "binary")("ids"))
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)
