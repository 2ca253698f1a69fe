"""Tests for token counting and storage against the tokenizer libraries' output for unsplit texts."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hexcast.llm.text import slice_by_bytes
from hexcast.llm.token_counts import count_tokens
from hexcast.llm.token_store import ParquetLayout, TokenStore
from hexcast.llm.tokenizer import BatchEncoder
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ast1é漢😀.,'!▁ \n\t\r\x1c\x85\xa0\u2003\u3000",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "</s>",
]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_safe_boundaries_preserves_token_ids(tokenizer_dir, name):
    path = tokenizer_dir / name
    encoder = BatchEncoder(
        path.suffix, path.read_bytes(), batch_bytes=24, memo_bytes=2_000
    )
    is_json = path.suffix == ".json"
    reference = (
        Tokenizer.from_file(str(path)) if is_json else SentencePieceProcessor(str(path))
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            (
                reference.encode(t, add_special_tokens=False).ids
                if is_json
                else reference.encode(t)
            )
            for t in texts
        ]
        assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))
        actual = [
            token
            for _, ids, _ in encoder.ids(pa.array(texts), end_id=7)
            for token in ids
        ]
        assert actual == [token for ids in expected for token in (*ids, 7)]

    assert_matches_reference()


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 9] * 20 + ["b" * 500, None, "c"])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 100)] == [
        (0, 10),
        (10, 20),
        (20, 21),
        (21, 23),
    ]


def test_token_counts_for_edge_case_duplicate_and_long_texts(spark, tokenizer, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000, "bb"), "word"]
    docs = with_conflicting_columns(documents(spark, texts), "n_tokens", "n_bytes")
    counts = [
        (row["n_bytes"], row["n_tokens"])
        for row in collect_sorted_by_id(count_tokens(docs, tokenizer))
    ]
    assert counts == [(len((text or "").encode()), len(encode(text))) for text in texts]
    assert count_tokens(documents(spark, [None]), tokenizer).first().n_tokens == 0
    assert count_tokens(docs.limit(0), tokenizer).isEmpty()


@pytest.mark.parametrize(
    ("encoding", "codec"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_tokens_and_applies_parquet_layout(
    spark, tokenizer, encode, tmp_path, encoding, codec
):
    texts = [generate_text(seed, 200) for seed in range(300)] + EDGE_CASE_TEXTS
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows[::-1], "doc_id long, text string"), "shard", "start"
    )
    store = TokenStore(spark, str(tmp_path))
    layout = ParquetLayout(encoding, row_group_bytes=60_000, page_rows=8)
    store.write(docs, tokenizer, end_id=2, shards=2, layout=layout)

    ids_by_doc = [[*encode(text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_by_doc)
    ]
    assert list(map(tuple, store.read().orderBy("start").collect())) == expected
    range_ids = [
        token
        for row in store.read_range(700, 90_000).orderBy("start").collect()
        for token in row.token_ids
    ]
    assert range_ids == [token for ids in ids_by_doc for token in ids][700:90_000]
    assert store.read_range(10**9, 10**10).isEmpty()

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == [row[0] for row in rows]
    token_column = files[0].metadata.row_group(0).column(3)
    assert len(files) == 2 and files[0].num_row_groups > 1
    assert (
        codec in token_column.encodings
        and token_column.has_offset_index
        and token_column.has_column_index
    )


def test_texts_with_same_id_are_distributed_across_shards_in_order(
    spark, tokenizer, encode, tmp_path
):
    texts = [generate_text(seed, 20) for seed in range(200)]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, texts).withColumn("doc_id", lit(None)),
        tokenizer,
        end_id=2,
        shards=4,
    )
    assert store.manifest().agg(F.max("n_docs")).first()[0] < 80
    stored_ids = [row.token_ids for row in store.read().orderBy("start").collect()]
    assert stored_ids == [[*encode(text), 2] for text in sorted(texts)]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tokenizer, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer, end_id=2)
    assert store.read().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        store.write(documents(spark, ["a"]), tokenizer, end_id=2)
