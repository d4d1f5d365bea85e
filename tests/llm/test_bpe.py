import base64
import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from offerpath.checks import InputError
from offerpath.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, get_tables_dir

# Pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_ranks(bpe.tokenizer_file(queries.MULTILINGUAL_RANKS))


@cache
def by_ranks() -> tiktoken.Encoding:
    lines = bpe.tokenizer_file(queries.MULTILINGUAL_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts(count: int) -> list[str]:
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00\x85  　'''stdmaé1²日。.,-=😀",
        "ll",
        "re",
        "aaaa",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def test_chunked_encoding_matches_tiktoken_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 20_000)
    codec = bpe.Codec(vocabulary())
    for count in (5000, 5001, 1, 0):
        texts = generate_edge_case_texts(count)
        actual = codec.encode(pa.array(["cut off", *texts], pa.string())[1:])
        assert actual.to_pylist() == [
            by_ranks().encode_ordinary(text) for text in texts
        ]


def test_offsets_match_huggingface_tokenizers():
    codec = bpe.codec_for(vocabulary())
    texts = generate_edge_case_texts(2000)
    starts, ends = (
        offsets.to_pylist() for offsets in codec.offsets(codec.encode(pa.array(texts)))
    )
    expected = Tokenizer.from_str(vocabulary().definition).encode_batch(texts)
    assert [list(zip(*spans)) for spans in zip(starts, ends)] == [
        encoding.offsets for encoding in expected
    ]


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 200_000)), (2, "z" * 20_000)]
    decoded = bpe.decode_ids(
        bpe.encode_texts(documents(spark, rows), vocabulary()), vocabulary()
    )
    expected = [
        (doc_id, by_ranks().encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_rows(decoded.select("doc_id", "ids", "decoded_text"), expected)


def test_decoding_handles_split_characters_and_unknown_ids(spark):
    ids = by_ranks().encode_ordinary("a𐍈")
    df = create_df(
        spark,
        "ids array<int>",
        [(ids,), (ids[:-1],), ([60_000],), ([1, None],), (None,)],
    )
    decoded = bpe.decode_ids(df, vocabulary()).select("decoded_bytes", "decoded_text")
    utf8_bytes = "a𐍈".encode()
    assert_rows(
        decoded,
        [(utf8_bytes, "a𐍈"), (utf8_bytes[:-1], "a�"), *[(None, None)] * 2, (b"", "")],
    )


def test_empty_input_returns_no_rows(spark):
    encoded = bpe.encode_texts(documents(spark, []), vocabulary(), offsets=False)
    assert bpe.decode_ids(encoded, vocabulary()).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        bpe.Vocabulary.from_json(bpe.tokenizer_file("word_bpe_49k.json"))


def test_round_trip_query_hashes_fixture_documents(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = by_ranks().encode_ordinary(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row)
        for row in load_fixture_rows("documents", "doc_id", "text")
    ]
    assert_rows(queries.bpe_round_trip(spark, get_tables_dir("sf0.01")), expected)
