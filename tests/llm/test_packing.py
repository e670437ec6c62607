from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm import queries
from panelwright.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from panelwright.llm.packing_plan import plan_packs, solve_repeats
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(
    st.integers(1, 24), st.integers(1, 50) | st.integers(1, 10**11)
)


@settings(max_examples=300, deadline=None)
@given(histogram=HISTOGRAMS, depth=st.integers(1, 3))
def test_plan_allocates_one_slot_per_piece(histogram, depth):
    slot_counts = Counter()
    for contents, repeats in plan_packs(histogram, 24, depth):
        assert repeats > 0 and 0 < sum(size * count for size, count in contents) <= 24
        for size, count in contents:
            slot_counts[size] += count * repeats
    assert slot_counts == histogram


@pytest.mark.parametrize("seed", range(5))
def test_repeats_satisfy_nnls_optimality_conditions(seed):
    patterns = np.array(
        [c for c in combinations_with_replacement(range(61), 3) if sum(c) == 60]
    )
    counts = np.random.default_rng(seed).integers(0, 1000, 61)
    matrix = np.array([np.bincount(pattern, minlength=61) for pattern in patterns]).T[
        1:
    ]
    repeats = solve_repeats(patterns, counts)
    neg_gradient = matrix.T @ (counts[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and neg_gradient.max() < 1e-5
    assert np.abs(neg_gradient[repeats > 0]).max() < 1e-5


def test_least_squares_outperforms_greedy_packing():
    # Greedy largest-first would pair the length-4 pieces, leaving two padding tokens per window.
    assert plan_packs({4: 600, 3: 1200}, 10) == [(((4, 1), (3, 2)), 600)]


def assert_valid_packing(pieces, rows, encode, window, end_id):
    """Assert each token is packed exactly once with no gaps; return unpadded sequence lengths."""
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*encode(text), end_id]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in pieces:
        ids = enumerate(np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token) for indexed_token in ids
        )
    assert actual == expected

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 0 < piece.length * ID_TYPE.itemsize == len(piece.ids)
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences) == list(range(len(sequences)))
    seq_lengths = [sum(lengths) for lengths in sequences.values()]
    assert max(seq_lengths) <= window
    return seq_lengths


@pytest.mark.parametrize(("window", "end_id"), [(64, 0), (2501, 70_000)])
def test_handles_edge_case_rows(
    spark, tokenizer_file, encode, window, end_id, as_if_large
):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "length", "piece", "offset"
    )
    pieces = pack_documents(docs, tokenizer_file, window=window, end_id=end_id)
    assert_valid_packing(pieces.collect(), EDGE_CASE_ROWS, encode, window, end_id)


def test_packing_duplicates_is_partition_independent(
    spark, tokenizer_file, encode, as_if_large
):
    rows = [
        (n, generate_text(n if n % 3 else 0, 5 + (n if n % 3 else 0) % 40))
        for n in range(600)
    ]
    first, second = (
        pack_documents(
            documents(spark, input_rows, partitions),
            tokenizer_file,
            window=128,
            end_id=0,
        ).collect()
        for input_rows, partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert sort_rows(first) == sort_rows(second)
    seq_lengths = assert_valid_packing(first, rows, encode, 128, 0)
    assert sum(seq_lengths) > 0.98 * 128 * len(seq_lengths)


@pytest.mark.parametrize("window", [100, 2501])
def test_unpairable_pieces_are_split_only_to_limit_padding(
    spark, tokenizer_file, encode, window
):
    rows = [(n, " a" * (window * (60 + n % 2) // 100)) for n in range(400)]

    def measure_packing(max_padding):
        options = {"window": window, "end_id": 0, "max_padding": max_padding}
        pieces = pack_documents(
            documents(spark, rows), tokenizer_file, **options
        ).collect()
        seq_lengths = assert_valid_packing(pieces, rows, encode, window, 0)
        return len(pieces) - len(rows), 1 - sum(seq_lengths) / window / len(seq_lengths)

    (
        (loose_splits, loose_padding),
        (mid_splits, mid_padding),
        (tight_splits, tight_padding),
    ) = map(measure_packing, (1, 0.2, 0.02))
    assert 0 == loose_splits < mid_splits < tight_splits < len(rows)
    assert loose_padding > 0.38 and 0.19 < mid_padding < 0.202 and tight_padding < 0.022


def test_sequences_contain_pieces_followed_by_padding(spark, tokenizer_file):
    docs = documents(spark, [(n, generate_text(n, 3 + n)) for n in range(30)])
    pieces = pack_documents(docs, tokenizer_file, window=32, end_id=0)
    assembled = assemble_sequences(pieces, window=32, pad_id=7)
    sequences = {row.sequence_id: row for row in assembled.collect()}
    for piece in pieces.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset + piece.length in accumulate(sequence.lengths)
    for sequence in sequences.values():
        n_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, ID_TYPE)[n_tokens:].tolist() == [7] * (
            32 - n_tokens
        )


def test_empty_table(spark, tokenizer_file):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file, window=8, end_id=0
        ).collect()
        == []
    )


def test_query_returns_valid_packing_with_checksums(spark, medium_dir, encode):
    docs = read_table(spark, medium_dir, "documents")
    pieces = queries.pack_with_checksums(docs).collect()
    seq_lengths = assert_valid_packing(
        pieces, docs.select("doc_id", "text").collect(), encode, 1024, 0
    )
    assert sum(seq_lengths) > 0.97 * 1024 * len(seq_lengths)
    assert all(piece.start % 1024 == 0 for piece in pieces)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    query_rows = queries.packed_pieces(spark, medium_dir).collect()
    assert sort_rows(query_rows) == sort_rows(piece[:-1] for piece in pieces)
