"""Test best-fit packing against a reference that places one piece at a time."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from photolocus.llm import jobs, packing
from photolocus.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads produced by best-fit decreasing packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def assert_contiguous_and_get_loads(placements: list) -> list[int]:
    loads = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    return sorted(loads.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=150))
    )
)
def test_batched_packing_matches_sequential_packing(case):
    capacity, lengths = case
    loads = Counter()
    for step in packing.best_fit_steps(Counter(lengths), capacity):
        for i in range(step.end_rank - step.first_rank):
            bin_index, slot = divmod(i, step.per_bin)
            assert (
                loads[step.first_bin + bin_index]
                == step.first_offset + slot * step.length
            )
            loads[step.first_bin + bin_index] += step.length
    assert sorted(loads.values()) == best_fit_decreasing(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    steps = list(packing.best_fit_steps(histogram, 2048))
    assert (
        sum(step.end_rank - step.first_rank for step in steps)
        == sum(histogram.values())
        and len(steps) < 20_000
    )


def test_job_splits_and_packs_every_document(spark):
    placements = jobs.packed_pieces(spark, get_sample_dir()).collect()
    pieces = expected_pieces(read_sample_rows("documents", "doc_id", "text"), 2048)
    assert sort_rows(row[:5] for row in placements) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert assert_contiguous_and_get_loads(placements) == best_fit_decreasing(
        [row.length for row in placements], 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    pieces_df = packing.tokenize_and_split(
        documents(spark, EDGE_CASE_DOCUMENTS),
        get_tokenizer_path(jobs.BYTE_TOKENIZER),
        capacity=64,
    )
    expected = expected_pieces(EDGE_CASE_DOCUMENTS, 64)
    assert sort_rows(pieces_df) == sort_rows(expected)
    actual = []
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 64)
    ).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, part.tobytes())
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    assert sort_rows(actual) == sort_rows((piece[0], piece[4]) for piece in expected)


def test_breaks_ties_by_id_and_preserves_extra_columns(spark):
    pieces_df = make_df(
        spark,
        [(doc_id, 0, 4) for doc_id in (3, 1, 2)],
        "doc_id long, piece int, length long",
    )
    placements_df = packing.pack_pieces(pieces_df, 8).select(
        "doc_id", "sequence_id", "offset", "rank"
    )
    assert sort_rows(placements_df) == [
        (1, 0, 0, "extra"),
        (2, 0, 4, "extra"),
        (3, 1, 0, "extra"),
    ]
    with pytest.raises(ValueError, match="1 to 3 tokens"):
        packing.pack_pieces(pieces_df, 3)


def test_empty_input_returns_no_rows(spark):
    assert jobs.compute_piece_placements(documents(spark, [])).count() == 0
