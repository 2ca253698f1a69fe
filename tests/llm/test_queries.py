"""End-to-end tests for the corpus queries and pipeline. The credential in the test data is fake."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from hexcast.llm import queries, queries_sql
from hexcast.llm.frames import checkpoint_to_scratch
from hexcast.llm.quality import COUNT_COLUMNS
from hexcast.sources import Namespace
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_quality import plain_counts
from tests.support import (
    to_sorted_tuples,
    assert_same_rows,
    read_table,
    stopped_before_commit,
    write_table,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(tiny) -> list[str]:
    return read_table(tiny, "documents").sort_by("doc_id")["text"].to_pylist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_main_texts_match_sample_page_articles(spark, tiny):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = [
        (page_id, url, extract_article(page))
        for page_id, url, page in to_sorted_tuples(read_table(tiny, "pages"))
    ]
    assert to_sorted_tuples(queries.page_main_texts(spark, str(tiny))) == [
        (*page, len(page[2])) for page in pages
    ]


def test_quality_counts_match_reference_and_clean_documents_are_kept(
    spark, tiny, texts
):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, str(tiny)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, texts)
    )
    base_passed_rows = [row for row in rows if not row["base_failed"]]
    assert (
        np.mean([row["kept"] == (row["n_symbols"] == 0) for row in base_passed_rows])
        > 0.99
    )


def test_benchmark_overlap_matches_reference_sql(spark, tiny):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_table(tiny, name))
        expected = connection.sql(queries_sql.BENCHMARK_OVERLAP).to_arrow_table()
    assert_same_rows(queries.benchmark_overlap(spark, str(tiny)), expected)


def test_near_duplicate_components_match_brute_force(spark, tiny, texts):
    assert to_sorted_tuples(
        queries.near_duplicate_components(spark, str(tiny))
    ) == reference_groups(texts, 4)


def test_predicts_held_out_languages_without_label_leakage(spark, small, tmp_path):
    docs = read_table(small, "documents").sort_by("doc_id")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in docs["doc_id"].to_pylist()
    ]
    languages = docs["lang"].to_pylist()
    masked_labels = pa.array(
        [
            "leaked" if is_held_out else language
            for is_held_out, language in zip(held_out, languages)
        ]
    )
    write_table(tmp_path, "documents", docs.set_column(2, "lang", masked_labels))
    rows = collect_sorted_by_id(queries.predicted_languages(spark, str(tmp_path)))
    assert [row["held_out"] for row in rows] == held_out
    assert (
        np.mean(
            [
                row["lang_pred"] == language
                for row, language in zip(rows, languages)
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_counts_and_checksums_of_packed_and_stored_tokens(spark, tiny, texts, encode):
    ids_by_doc = list(map(encode, texts))
    counts_df = queries.document_token_counts(spark, str(tiny)).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert to_sorted_tuples(counts_df) == [
        (doc_id, len(ids), len(ids) > 1024) for doc_id, ids in enumerate(ids_by_doc)
    ]
    pieces = queries.packed_pieces(spark, str(tiny)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc)) + len(
        ids_by_doc
    )
    assert all(
        p.ids_crc32
        == checksum([*ids_by_doc[p.doc_id], 0][p.start : p.start + p.length])
        for p in pieces
    )
    stored_rows = collect_sorted_by_id(queries.stored_token_ids(spark, str(tiny)))
    assert [row["ids_crc32"] for row in stored_rows] == [
        checksum([*ids, 2]) for ids in ids_by_doc
    ]


def test_each_pipeline_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, encode
):
    question = generate_text(900, 40)
    text_with_secret = f"{generate_text(901, 60)} password=0123456789abcdef01 kato"
    clean_docs = [
        (generate_text(seed, 150, language), language)
        for seed, language in enumerate([*SYLLABLES] * 15)
    ]
    clean_docs += [(generate_text(902, 30_000), None)]
    dirty_docs = dict(
        enumerate(
            [
                None,
                "",
                "12 34",
                clean_docs[0][0],
                f"{clean_docs[3][0]} kato",
                question,
                text_with_secret,
            ],
            100,
        )
    )
    rows = [
        (doc_id, text, language, None, None)
        for doc_id, (text, language) in enumerate(clean_docs)
    ]
    rows += [
        rows[1],
        *(
            (doc_id, text, "aa", "web", len(text or ""))
            for doc_id, text in dirty_docs.items()
        ),
    ]
    write_table(tmp_path, "benchmark", pa.table({"item_id": [1], "text": [question]}))
    docs = input_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA),
        "row",
        "score",
        "kept",
        "contaminated",
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), first_remaining_id in zip(
        filter_stages, [103, 105, 106, 106], strict=True
    ):
        docs = checkpoint_to_scratch(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert {row["doc_id"] for row in collect_sorted_by_id(docs)} == {
            *range(len(clean_docs)),
            *range(first_remaining_id, 107),
        }
    redacted = text_with_secret.replace("0123456789abcdef01", "[REDACTED]")
    expected = [*rows[: len(clean_docs)], (106, redacted, "aa", "web", len(redacted))]
    assert [row[:5] for row in to_sorted_tuples(docs)] == expected
    packed_bytes = b"".join(
        piece.token_ids for piece in sorted(pack(spark, docs, str(tmp_path)).collect())
    )
    assert np.frombuffer(packed_bytes, "<u2").tolist() == [
        token for row in expected for token in (*encode(row[1]), 0)
    ]


def test_language_stage_without_labels_keeps_texts_containing_letters(spark):
    docs = create_local_df(
        spark,
        [(1, "é", None, None, 1), (2, "1", None, None, 1), (3, None, None, None, 0)],
        DOCUMENT_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    ] == [1]


def test_pipeline_resumes_after_failure_and_handles_empty_tables(spark, tiny, tmp_path):
    for name in ("documents", "benchmark"):
        write_table(tmp_path, name, read_table(tiny, name)[:0])
    output = Namespace(spark, str(tmp_path / "output"))
    with stopped_before_commit("output/decontamination"):
        corpus_pipeline.run(spark, str(tmp_path), output.path)
    assert corpus_pipeline.run(spark, str(tmp_path), output.path).isEmpty()
    assert [
        output.table(name).version().number for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5
