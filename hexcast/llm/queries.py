"""Queries that apply each corpus operator to a full table in a namespace and return a compact per-row summary."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, length, sha2, size

from hexcast.llm.decontamination import find_contamination
from hexcast.llm.html_text import extract_main_text
from hexcast.llm.language import identify_languages, train_language_model
from hexcast.llm.minhash import MinHash
from hexcast.llm.near_duplicates import near_duplicate_groups
from hexcast.llm.packing import explode_pieces, pack_documents
from hexcast.llm.quality import evaluate_quality
from hexcast.llm.token_counts import count_tokens
from hexcast.llm.token_store import TokenStore
from hexcast.llm.tokenizer import DEFAULT_TOKENIZER, SharedTokenizer
from hexcast.sources import Namespace
from hexcast.sources.scratch import scratch_path


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each row in `pages` and its length in code points."""
    pages = extract_main_text(Namespace(spark, source).read("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the language/source outlier check."""
    return evaluate_quality(_read_documents(spark, source))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by 13-grams from `benchmark`, and hash the matching item ids."""
    contamination_df = find_contamination(
        _read_documents(spark, source), Namespace(spark, source).read("benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts_df = count_tokens(
        _read_documents(spark, source), SharedTokenizer(spark, tokenizer)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component, linking pairs whose 4-word shingle sets have similarity >= 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, source), minhash=MinHash(shingle_words=4)
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from training."""
    docs = _read_documents(spark, source).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece with a checksum of its token ids."""
    return explode_pieces(
        pack_documents(
            _read_documents(spark, source), SharedTokenizer(spark, tokenizer)
        )
    ).drop("token_ids")


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    store = TokenStore(spark, output or scratch_path(spark, "tokens"))
    store.write(
        _read_documents(spark, source), SharedTokenizer(spark, tokenizer), end_id=end_id
    )

    @arrow_udf("long")
    def compute_checksum(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(flat_ids[start:end])
                for start, end in pairwise(token_ids.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return store.read().select(
        "doc_id", "start", "n_tokens", compute_checksum("token_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return Namespace(spark, source).read("documents")
