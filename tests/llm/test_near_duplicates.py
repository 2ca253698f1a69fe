"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from hexcast.llm.components import connected_components
from hexcast.llm.minhash import MinHash
from hexcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def reference_groups(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(spark):
    rng = random.Random(3)
    words = [f"n{i}" for i in range(103)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        "É",
        "é",
        *[generate_text(1, 50)] * 40,
    ]
    texts += [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    texts += [
        apply_random_edits(generate_text(2, 200), rng.randint(1, 7), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(10 + seed, rng.randint(8, 40))}"
        for seed in range(100)
    ]
    texts += [
        generate_text(5, 30_000),
        apply_random_edits(generate_text(5, 30_000), 500, rng),
        generate_text(4, 100),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, texts), "id", "kept", "sketch")
    groups_df = near_duplicate_groups(
        docs, minhash=MinHash(shingle_words=4), tile_rows=24
    )
    assert to_sorted_tuples(groups_df) == reference_groups(texts, 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (None, 3, 7, 8, 9)
    ]


def test_duplicate_rows_do_not_cause_join_fan_out(spark):
    text = generate_text(1, 200)
    docs = create_local_df(
        spark, [(1, text), (2, f"{text} more")] * 1_000, "doc_id long, text string"
    ).coalesce(2)
    counts_df = near_duplicate_groups(docs).groupBy("doc_id", "component_id").count()
    assert to_sorted_tuples(counts_df) == [(1, 1, 1_000), (2, 1, 1_000)]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (1, text_a),
        (5, f"{text_a} more"),
        (5, text_b),
        (7, f"{text_b} more"),
        (8, text_a),
        (8, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string").coalesce(2)
    )
    assert to_sorted_tuples(deduplicated_df) == [(1, text_a), (5, text_b), (8, text_c)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 4])
def test_minhash_estimates_are_corrected_for_hash_collisions(spark, bits):
    rng = random.Random(1)
    minhash = MinHash(bits=bits)
    pairs = [
        (
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, rng),
        )
        for seed in range(150)
    ]
    signature_a, signature_b = (minhash.sketch(col(name))["signature"] for name in "ab")
    columns = (
        minhash.similarity(col("a"), col("b")),
        minhash.estimate(signature_a, signature_b),
        signature_a,
        signature_b,
    )
    rows = (
        create_local_df(spark, pairs, "a string, b string")
        .coalesce(1)
        .select(*columns)
        .collect()
    )
    exact, estimated, left, right = map(np.array, zip(*rows))
    shingle_sets = [(shingles(a, 5), shingles(b, 5)) for a, b in pairs]
    assert exact.tolist() == [len(a & b) / len(a | b) for a, b in shingle_sets]
    assert abs(np.mean(estimated - exact)) < 0.015
    assert all(
        estimate >= minhash.lowest_estimate(similarity)
        for similarity, estimate in zip(exact, estimated)
    )
    assert np.diag(minhash.estimate_block(left, right)) == pytest.approx(estimated)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:90]),
        *[(nodes[90], nodes[91])] * 2,
    ]
    expected = [
        (node, label)
        for node, label in enumerate(reference_components(100, edges))
        if node != label
    ]
    assert (
        to_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
        == expected
    )
