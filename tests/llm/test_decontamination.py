"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pytest

from hexcast.llm import decontamination
from hexcast.llm.decontamination import decontaminate, find_contamination
from hexcast.llm.text import TextBlock
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = " ".join(f"q{i}" for i in range(20))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{generate_text(1, 30)} {QUESTION}"),
    (3, "École x_y"),
    (None, "nameless item"),
]
BENCHMARK_ITEMS += [(4, None), (5, "?!"), (6, "a b " * 10)]
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"before {QUESTION.upper().replace(' ', ',\n')} after",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:]),
    f"{QUESTION_13_GRAM} {generate_text(2, 247)}",
    f"{QUESTION_13_GRAM} {generate_text(2, 248)}",
    "École X-Y, école x y",
    "a nameless item",
    f"{generate_text(3, 120_000)} {QUESTION}",
    generate_text(1, 30),
    generate_text(1, 30),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(text: str | None) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 80], ids=["one part", "several parts"]
)
def test_find_contamination_matches_reference_search(
    spark, benchmark, max_broadcast_bytes
):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "n_hit", "digest", "verdict"
    )
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark, max_broadcast_bytes=max_broadcast_bytes)
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ]
    assert actual == [reference_search(text) for text in TEXTS]
    assert [(row["text"], row["digest"], row["a.b"]) for row in rows] == [
        (text, "mine", "mine") for text in TEXTS
    ]


def test_drops_contaminated_documents_and_optionally_removes_matched_spans(
    spark, benchmark
):
    docs = with_conflicting_columns(
        documents(
            spark, [None, QUESTION, f"é {QUESTION_13_GRAM}! {generate_text(2, 300)}"]
        ),
        "contaminated",
        "row",
    )
    assert collect_sorted_by_id(decontaminate(docs, benchmark)) == collect_sorted_by_id(
        docs.filter("doc_id != 1")
    )
    cleaned_rows = collect_sorted_by_id(decontaminate(docs, benchmark, cut_spans=True))
    assert [row["text"] for row in cleaned_rows] == [
        None,
        f"é \n! {generate_text(2, 300)}",
    ]


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert decontaminate(documents(spark, [QUESTION]), benchmark.limit(0)).count() == 1


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda words, n: np.zeros(len(words) - n + 1, np.uint64),
    )
    ngram_index = decontamination._build_ngram_index(
        TextBlock(["one two", "six ten"]), ["first", "second"], ngram=2
    )
    block = TextBlock(["two one", "a SIX, ten"])
    matches = decontamination._scan(block, decontamination._words(block), ngram_index)
    assert list(matches) == [([], []), ([(2, 10)], ["second"])]
