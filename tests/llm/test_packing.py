"""Test best-fit packing against a linear search and check that token IDs round-trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import packing
from quayside.llm.queries import PACKING_TOKENIZER, plan_packed_sequences
from quayside.llm.tokenizing import tokenizer_path
from quayside.session import setting
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.llm.test_tokens import load_reference_encoder
from tests.support import assert_rows_equal, frame, collect_rows


def expected_pieces(rows, context_length):
    encode = load_reference_encoder(PACKING_TOKENIZER)
    for doc_id, text in rows:
        token_ids = np.array([*encode(text or ""), 1], "<u4")
        for start in range(0, len(token_ids), context_length):
            piece = token_ids[start : start + context_length]
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()


def check_sequence_lengths(packed_df, context_length):
    """Assert that pieces are contiguous and fit the context length; return sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= context_length
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=80))
def test_segment_tree_finds_best_fit_sequence(context_length, raw_lengths):
    lengths = [raw_length % context_length + 1 for raw_length in raw_lengths]
    remaining_capacities = []
    for length, sequence_id, offset in zip(
        lengths, *packing.BestFitPacker(context_length).place(lengths)
    ):
        best_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_capacity is None:
            remaining_capacities.append(best_capacity := context_length)
        assert (
            remaining_capacities[sequence_id]
            == best_capacity
            == context_length - offset
        )
        remaining_capacities[sequence_id] -= length


def test_rejects_piece_exceeding_context_length():
    with pytest.raises(ValueError):
        packing.BestFitPacker(8).place([9])


def test_plan_packed_sequences(spark, corpus_dir, corpus):
    plan_df = plan_packed_sequences(spark, corpus_dir).cache()
    pieces = expected_pieces(((doc["doc_id"], doc["text"]) for doc in corpus), 2048)
    expected = [
        (doc_id, start, length, zlib.crc32(token_ids), n_tokens)
        for doc_id, start, length, n_tokens, token_ids in pieces
    ]
    assert_rows_equal(plan_df.drop("sequence_id", "offset"), expected)
    assert np.mean(check_sequence_lengths(plan_df, 2048)) > 0.995 * 2048


def test_edge_case_rows_round_trip_through_padded_sequences(odd_docs):
    packed_df = packing.pack_documents(
        odd_docs, tokenizer_path(PACKING_TOKENIZER), 1, 1000
    ).cache()
    expected = list(expected_pieces(EDGE_CASE_ROWS, 1000))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    check_sequence_lengths(packed_df, 1000)

    piece_counts = Counter()
    for _, n_tokens, doc_ids, offsets, token_ids in collect_rows(
        packing.build_padded_sequences(packed_df, 7, 1000)
    ):
        *pieces, padding = np.split(
            np.frombuffer(token_ids, "<u4"), [*offsets[1:], n_tokens]
        )
        assert padding.tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 1000 - n_tokens
        )
        piece_counts.update(zip(doc_ids, (piece.tobytes() for piece in pieces)))
    assert piece_counts == Counter((piece[0], piece[-1]) for piece in expected)


def test_tie_breaking_is_independent_of_partitioning_and_batch_size(spark):
    rows = [(n, 0, 1 + n % 3) for n in range(200)]
    pieces_df = frame(spark, rows, "doc_id bigint, start bigint, length bigint")
    expected = collect_rows(packing.assign_pieces_to_sequences(pieces_df, 3, 8))
    assert_rows_equal(
        packing.assign_pieces_to_sequences(pieces_df.repartition(7), 3, 8), expected
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        assert_rows_equal(packing.assign_pieces_to_sequences(pieces_df, 3, 8), expected)


def test_null_doc_ids_do_not_cause_partition_skew(spark):
    rows = [(None, 0, 8, b"%d" % n) for n in range(400)]
    pieces_df = frame(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    packed_df = packing.assign_pieces_to_sequences(pieces_df, 4, 8).selectExpr(
        "spark_partition_id()", "sequence_id"
    )
    partition_ids, sequence_ids = zip(*collect_rows(packed_df))
    assert len(set(sequence_ids)) == 400 and max(Counter(partition_ids).values()) < 150


def test_handles_empty_input(no_docs):
    assert_rows_equal(
        packing.pack_documents(no_docs, tokenizer_path(PACKING_TOKENIZER), 1), []
    )
