"""Tests for lossless sequence packing, and for packing plans against known optima."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from hexcast.llm.cutting_stock import find_best_patterns, plan_runs, solve_relaxation
from hexcast.llm.packing import pack_documents
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_knapsack_matches_brute_force():
    sizes = np.array([2, 3, 5, 7])
    prices = np.array([0.11, -0.2, 0.32, 0.43])
    feasible = [
        counts
        for counts in map(np.array, product(range(9), repeat=4))
        if counts @ sizes <= 16
    ]
    for index, pattern in enumerate(find_best_patterns(sizes, prices, 16)):
        assert pattern[index] and pattern @ sizes <= 16
        assert pattern @ prices == pytest.approx(
            max(counts @ prices for counts in feasible if counts[index])
        )


def test_column_generation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    counts = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, counts, 100, gap=1e-9)
    assert pattern_counts.sum() == pytest.approx(452.25)
    assert pattern_counts @ patterns == pytest.approx(counts)


def test_plan_for_billions_of_pieces_meets_demand_with_few_runs_and_little_padding():
    # Split full sequences at random offsets so that a plan with no padding is known to exist.
    rng = np.random.default_rng(0)
    demand = np.zeros(257, np.int64)
    for _ in range(400):
        np.add.at(
            demand,
            np.diff(np.unique([0, *rng.integers(256, size=2), 256])),
            rng.integers(10**8),
        )
    runs, num_sequences = plan_runs(demand, max_waste=0.03)
    assigned_counts = np.bincount(
        [run.size for run in runs], [run.end_rank - run.first_rank for run in runs], 257
    )
    assert assigned_counts.tolist() == demand.tolist() and len(runs) < 3_000
    assert num_sequences * 256 < 1.002 * (demand @ np.arange(257))
    assert (
        sum(run.end_rank - run.first_rank for run in runs if run.stride == 256)
        > 0.99 * demand.sum()
    )


@pytest.mark.parametrize(
    ("texts", "options"),
    [
        (
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed * 3) for seed in range(200))],
            {},
        ),
        (
            [generate_text(1, 20)] * 150,
            {"sequence_length": 100, "size_classes": 64, "end_id": 70_000},
        ),
    ],
    ids=["mixed", "one awkward size and wide ids"],
)
def test_every_token_is_packed_exactly_once_with_little_padding(
    spark, tokenizer, encode, texts, options
):
    sequence_length = options.get("sequence_length", 1024)
    end_id = options.get("end_id", 0)
    docs = with_conflicting_columns(documents(spark, texts), "length", "ids", "size")
    sequences = pack_documents(docs, tokenizer, **options).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, f"<u{sequence.id_bytes}").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert (
                piece.offset == offset
                and piece.start not in pieces_by_doc[piece.doc_id]
            )
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                offset : offset + piece.length
            ]
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [end_id] * (
            sequence_length - offset
        )

    for doc_id, text in enumerate(texts):
        restored_ids = []
        while pieces_by_doc[doc_id]:
            restored_ids += pieces_by_doc[doc_id].pop(len(restored_ids))
        assert restored_ids == [*encode(text), end_id]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(
        sequence.n_tokens for sequence in sequences
    ) > 0.97 * sequence_length * len(sequences)


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs = create_local_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    (sequence,) = pack_documents(docs, tokenizer).collect()
    assert Counter((piece.doc_id, piece.length) for piece in sequence.pieces) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert pack_documents(docs.limit(0), tokenizer).isEmpty()
