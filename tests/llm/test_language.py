"""Tests for language identification, evaluated on held-out texts."""

import pytest
from pyspark.sql.functions import col

from hexcast.llm.language import identify_languages, train_language_model
from hexcast.llm.sampling import sample_excerpts
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, language), language)
        for seed, language in enumerate([*SYLLABLES] * 30 + ["aa"] * 200)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "digits")]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_df(
        spark, rows_with_ids, "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_short_unseen_texts(spark, model):
    languages = [*SYLLABLES] * 60
    docs = documents(
        spark,
        [
            generate_text(1_000 + seed, 6, language)
            for seed, language in enumerate(languages)
        ],
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows] == languages
    assert all(0.5 < row["score"] <= 1 for row in rows)


def test_labels_code_switched_spans_and_disambiguates_shared_words_by_context(
    spark, model
):
    aa_text = "kakishi mora tane sukuto kimo rashi"
    bb_text = "einung verpfä tane schkeit"
    (row,) = collect_sorted_by_id(
        identify_languages(documents(spark, [f"😀 {aa_text} {bb_text}."]), model)
    )
    spans = [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ]
    assert spans == [("aa", aa_text), ("bb", bb_text)]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.6, abs=0.05))


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = (
        generate_text(1, 3_000)
        + " "
        + generate_text(2, 70_000, "cc").replace("\n", " ")
    )
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "\u0301 — 😀", long_text, long_text]),
        "score",
        "LANG_PRED",
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (
            (0 < row["score"] <= 1)
            if has_letter
            else (row["score"], row["lang_spans"]) == (0, [])
        )
    assert rows[-1]["lang_pred"] == "cc" and rows[-1]["score"] == rows[-2]["score"]
    assert rows[-1]["lang_spans"][-1]["end"] == len(long_text.rstrip(".,"))
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark, labelled):
    row = identify_languages(
        documents(spark, ["some words"]), train_language_model(labelled.limit(0))
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_max_languages_keeps_most_frequent_labels(spark, labelled):
    rare_label_docs = create_local_df(
        spark,
        [(-i, "word", f"stray {i}") for i in range(1, 300)],
        "a long, b string, c string",
    )
    assert train_language_model(
        labelled.union(rare_label_docs), max_languages=3
    ).languages == [*SYLLABLES]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    sample_kwargs = {
        "max_documents": 60,
        "excerpt_chars": 40,
        "id_col": "doc_id",
        "text_col": "text",
    }
    sample = sample_excerpts(labelled, col("lang"), **sample_kwargs)
    assert sample == sample_excerpts(
        labelled.repartition(3), col("lang"), **sample_kwargs
    )
    assert len(sample) <= 60 and max(len(text) for _, text in sample) == 40
    assert sum(language == "aa" for language, _ in sample) < len(sample) / 2
