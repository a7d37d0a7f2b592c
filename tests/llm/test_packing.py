"""Tests for tokenizing into pieces, bin-packing lower bounds and lossless sequence packing."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from refillbook.llm.packing import (
    pack_best_fit,
    sequence_count_lower_bound,
    lower_bound,
    pack_pieces,
    build_packed_sequences,
)
from refillbook.llm.queries import TOKENIZER_FILE, packed_documents
from refillbook.llm.tokens import TOKEN_TYPE, tokenize_into_pieces
from tests.helpers import to_multiset, make_df, fetch_sql_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "It's  ΟΔΟΣ İ e\u0301 \u0301x a\u00a0b \u3000 \x1c 😀 1234 don 't",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 3000,
    "a " * 15,
    "a " * 16,
    prose(1, 2000),
]


def expected_pieces(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], TOKEN_TYPE)
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining, free_space):
        return min(
            (
                (n > free_space)
                + solve(
                    remaining[:i] + remaining[i + 1 :],
                    (free_space, capacity)[n > free_space] - n,
                )
                for i, n in enumerate(remaining)
            ),
            default=0,
        )

    return solve(tuple(sorted(lengths)), 0)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, tokenizer_dir, name, by_word):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, EDGE_CASE_TEXTS[3])]
    docs_df = with_conflicting_columns(documents(spark, rows), "piece", "ids")
    pieces_df = tokenize_into_pieces(docs_df, str(tokenizer_dir / name), 1, 16, by_word)
    assert to_multiset(pieces_df) == to_multiset(
        expected_pieces(tokenizer_dir / name, rows, 16)
    )


def test_best_fit_selects_fullest_sequence_with_enough_capacity():
    sequences, offsets = pack_best_fit([7, 6, 5, 4, 3, 2], 10)
    assert (list(sequences), list(offsets)) == ([0, 1, 2, 1, 0, 2], [0, 0, 0, 6, 7, 5])


def test_lower_bound_is_valid_and_usually_tight_when_volume_bound_is_not():
    rng, tight_flags = random.Random(1), []
    for _ in range(300):
        capacity = rng.randint(1, 24)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        bound = lower_bound(np.bincount(np.array(lengths, int), minlength=capacity + 1))
        volume_bound = -(-sum(lengths) // capacity)
        optimum = min_sequence_count(lengths, capacity)
        assert volume_bound <= bound <= optimum
        if volume_bound < optimum:
            tight_flags.append(bound == optimum)
    assert np.mean(tight_flags) >= 0.9
    assert lower_bound(np.bincount([34] * 10, minlength=101)) == 5


def test_repacks_only_uncertified_partitions_and_reduces_sequence_count(spark):
    rng = random.Random(2)
    rows = [(n, rng.randint(15, 60)) for n in range(2000)]
    pieces_df = make_df(spark, rows, "doc_id long, length long")

    packing = pack_pieces(pieces_df, 100, partition_pieces=125)

    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    first_pass, second_pass = (
        [row for row in certificates if row.exchange == n] for n in (0, 1)
    )
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(rows)
    assert {row.certified for row in first_pass} == {True, False}
    assert {row.partition for row in second_pass} == {
        r.partition // 4 for r in first_pass if not r.certified
    }
    assert all(
        row.lower_bound <= row.sequences and row.pieces < 170 for row in certificates
    )
    initial_sequence_count = sum(row.sequences for row in first_pass)
    assert (
        sequence_count_lower_bound(pieces_df, 100)
        <= validate_and_count_sequences(packed_rows, 100)
        < initial_sequence_count
    )


def test_packs_duplicate_and_null_pieces_and_rejects_oversized_pieces(spark):
    rows = [(1, 5)] * 200 + [(None, 10), (2, None)]
    pieces_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, length int"), "offset", "_partition"
    )
    packing = pack_pieces(pieces_df, 10, partition_pieces=50)
    packed_rows = packing.pieces.collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(
        [*rows[:-1], (2, 0)]
    )
    assert validate_and_count_sequences(packed_rows, 10) <= 104
    assert max(row.pieces for row in packing.certificates.collect()) < 100
    with pytest.raises(ValueError, match="1 pieces have a length outside 0 to 9"):
        pack_pieces(pieces_df, 9)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    rows = [*enumerate(EDGE_CASE_TEXTS), (6, EDGE_CASE_TEXTS[6])]
    tokenizer_file = tokenizer_dir / TOKENIZER_FILE
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), str(tokenizer_file), 1, 64, by_word=True
    )
    unpacked = [
        (*piece[1:], sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)])
        for sequence in build_packed_sequences(pieces_df, 64).collect()
        for piece in sequence.pieces
    ]
    assert to_multiset(unpacked) == to_multiset(
        expected_pieces(tokenizer_file, rows, 64)
    )


def test_sample_document_packing_is_near_optimal(spark, small_dir, tokenizer_dir):
    packed_rows = packed_documents(spark, small_dir).collect()
    doc_rows = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    expected = expected_pieces(tokenizer_dir / TOKENIZER_FILE, doc_rows, 4096)
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )
