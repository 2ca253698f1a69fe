"""Tests for quality rules and robust estimates against Python and NumPy reference implementations."""

import re
from collections import Counter

import numpy as np
import pytest

from hexcast.llm.mcd import RobustEstimates, chi_square_cdf, chi_square_quantile
from hexcast.llm.quality import COUNT_COLUMNS, evaluate_quality
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def plain_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    ]


def test_counts_and_base_rules_match_reference(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    filler_words = [f"v{i}" for i in range(70)]
    at_threshold, above_threshold = (
        f"{passage} {' '.join(filler_words[:count])}\n{passage}" for count in (70, 69)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        above_threshold,
        "a|b\na|b\n \n \na|b\r\n#$ <&>",
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    docs = create_local_df(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    rows = collect_sorted_by_id(
        evaluate_quality(
            with_conflicting_columns(docs, "id", "keys", "c", "kept", "n_words")
        )
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        plain_counts(text or "") for text in texts
    ]
    assert [row["base_failed"] for row in rows[-5:]] == [False, True, True, True, False]
    # There are too few rows to fit a robust estimate, so only the base rules apply.
    assert all(
        row["distance"] is None and row["kept"] != row["base_failed"] for row in rows
    )


def test_rejects_outliers_per_group_at_20_percent_contamination(spark):
    def generate_uppercase_text(seed: int) -> str:
        return generate_text(seed, 150).upper()

    rows = [(generate_text(seed, 150), "aa", "news", True) for seed in range(240)]
    rows += [(generate_uppercase_text(seed), "aa", "news", False) for seed in range(60)]
    rows += [
        (generate_uppercase_text(seed), "aa", "telegrams", True) for seed in range(50)
    ]
    rows += [(generate_text(7, 150), "aa", None, True)] * 300 + [
        (generate_text(8, 30_000), "aa", None, True)
    ]
    rows += [
        (generate_text(1, 150), None, "rare", True),
        (generate_text(2, 150).replace(" ", " | "), None, "rare", False),
    ]
    quality_df = evaluate_quality(
        create_local_df(
            spark,
            [(doc_id, *row[:3]) for doc_id, row in enumerate(rows)],
            DOCUMENT_SCHEMA,
        )
    )
    assert [row["kept"] for row in collect_sorted_by_id(quality_df)] == [
        row[3] for row in rows
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(quality_df))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_local_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def reference_distances(points: np.ndarray, std_floor: float) -> np.ndarray:
    """Compute squared Mahalanobis distances using exact MCD C-steps from many random starts and one reweighting."""

    def fit_subset(subset: np.ndarray, fraction: float) -> tuple[float, np.ndarray]:
        scatter = (
            np.cov(points[subset].T, bias=True) * consistency_factors[fraction]
            + np.eye(3) * std_floor**2
        )
        centred = points - points[subset].mean(axis=0)
        return np.linalg.det(scatter), np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(scatter), centred
        )

    consistency_factors = {
        fraction: fraction / chi_square_cdf(chi_square_quantile(fraction, 3), 5)
        for fraction in (0.75, 0.975)
    }
    rng, fits = np.random.default_rng(0), []
    for _ in range(40):
        fit = fit_subset(rng.choice(len(points), 4), 0.75)
        for _ in range(25):
            fit = fit_subset(np.argsort(fit[1])[: len(points) * 3 // 4], 0.75)
        fits.append(fit)
    return fit_subset(
        min(fits, key=lambda fit: fit[0])[1] <= chi_square_quantile(0.975, 3), 0.975
    )[1]


@pytest.mark.parametrize("max_broadcast_groups", [10, 0], ids=["broadcast", "salted"])
def test_robust_distances_match_reference(spark, max_broadcast_groups):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal(
        [5, 0, -3], [[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]], 800
    )
    points = np.vstack([inliers, rng.normal([8, -3, -3], 0.6, (160, 3))])
    rows = [(doc_id, "one", point) for doc_id, point in enumerate(points.tolist())] + [
        (960, "tiny", [0.0] * 3)
    ]
    df = create_local_df(spark, rows, "doc_id long, group string, vector array<double>")
    estimates = RobustEstimates(
        df, [0.01] * 3, max_broadcast_groups=max_broadcast_groups
    )
    *distances, unfitted_distance = (
        row["far"] for row in collect_sorted_by_id(estimates.with_distance(df, "far"))
    )
    assert distances == pytest.approx(
        reference_distances(points, 0.01), rel=0.05, abs=0.05
    )
    assert unfitted_distance is None
