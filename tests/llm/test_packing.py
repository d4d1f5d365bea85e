import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from tokenizers import Tokenizer

from offerpath.checks import InputError
from offerpath.llm import bpe, packing, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, get_tables_dir


@cache
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_json(bpe.tokenizer_file(queries.PACKING_VOCABULARY))


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(vocabulary().definition)
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            chunk = token_ids[max(0, end - capacity) : end]
            chunk_bytes = struct.pack(f"<{len(chunk)}I", *chunk)
            chunks.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), chunk_bytes)
            )
    return chunks


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not (candidates := [space for space in free_space if space >= length]):
            free_space.append(capacity)
        free_space[free_space.index(min(candidates, default=capacity))] -= length
    return sorted(free_space)


def get_remaining_capacity(packed_rows: list, capacity: int) -> list[int]:
    """Assert that sequences have no gaps or overlaps and return their unused capacities, sorted."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(capacity - used for used in sequence_lengths.values())


def test_histogram_plan_matches_best_fit_decreasing():
    for seed in range(200):
        rng = random.Random(seed)
        candidate_lengths = rng.sample(range(1, 41), rng.randint(1, 12))
        lengths = rng.choices(candidate_lengths, k=rng.randint(0, 90))
        layouts = packing.plan_layouts(Counter(lengths), 40)
        free_space = sorted(
            layout.free for layout in layouts for _ in range(layout.sequences)
        )
        assert free_space == reference_best_fit(lengths, 40)


def test_plan_size_is_bounded_regardless_of_chunk_count():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(packing.plan_layouts(histogram, 2048)) <= 2 * 2048


def test_packs_edge_case_long_and_equal_length_documents_without_token_loss(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(1, 20_000)),
        *((doc_id, "same length") for doc_id in range(2, 600)),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), vocabulary(), 64), 64
    )
    packed_rows = packed_df.collect()
    expected = reference_chunks(rows, 64)
    assert_rows([row[:5] for row in packed_rows], expected)
    assert get_remaining_capacity(packed_rows, 64) == reference_best_fit(
        [chunk[3] for chunk in expected], 64
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    schema = "length int, rank string, row string, shard string, offset string"
    packed_df = packing.pack_pieces(
        create_df(spark, schema, [(3, "a", "b", None, "old")] * 2), 8
    )
    assert_rows(packed_df, [(3, "a", "b", None, 0, 0), (3, "a", "b", None, 0, 3)])


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InputError, match="no length"):
        packing.pack_pieces(create_df(spark, "length int", [(length,)]), 8)


def test_empty_input_returns_no_chunks(spark):
    chunks_df = packing.tokenize_into_pieces(documents(spark, []), vocabulary())
    assert packing.pack_pieces(chunks_df).collect() == []


def test_packed_pieces_query_matches_reference(spark):
    packed_rows = queries.packed_pieces(spark, get_tables_dir("sf0.001")).collect()
    expected = reference_chunks(
        load_fixture_rows("documents", "doc_id", "text", scale="sf0.001"), 2048
    )
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert get_remaining_capacity(packed_rows, 2048) == reference_best_fit(
        [chunk[3] for chunk in expected], 2048
    )
