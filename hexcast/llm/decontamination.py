"""Detect benchmark passages in training texts with a broadcast hash index of word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An *n-gram* is `ngram`
consecutive words of a benchmark item; a shorter item counts as one n-gram, and an item without words has none.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from hexcast.llm.frames import (
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    checkpoint_to_scratch,
)
from hexcast.llm.text import (
    TextBlock,
    Words,
    ascii_lower,
    block_udf,
    merge_spans,
    concat_ranges,
    replace_spans,
    window_hashes,
)

MAX_BROADCAST_BYTES = 8 << 20

_FILTER_BITS = 24
_HITS = "hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


class NgramIndex(NamedTuple):
    """The distinct n-grams of a set of benchmark items, sorted by hash, with the data needed to verify a match.

    `spelling` holds the items' normalised words, and `starts` and `ends` are each n-gram's offsets in it. N-gram `i`
    occurs in the items `owners[owner_bounds[i] : owner_bounds[i + 1]]`. `present` is a bitmap of the hash prefixes.
    """

    widths: list[int]
    present: np.ndarray
    hashes: np.ndarray
    spelling: str
    starts: np.ndarray
    ends: np.ndarray
    owner_bounds: np.ndarray
    owners: np.ndarray
    item_ids: list[str | None]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    ngram: int = 13,
    min_hit_percent: int = 5,
    cut_spans: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Match every word n-gram of every text against the n-grams of `benchmark` (`item_id`, `text`). Adds:

    - `n_words` and `n_hit`: the total word count and the number of words in matching n-grams, verified word by word;
    - `hit_spans`: the spans of the matched words, as code point offsets in the input text, end exclusive;
    - `item_ids`: the matched items, as sorted strings; an item with a null id can match but is not listed;
    - `contaminated`: whether at least one word, and at least `min_hit_percent` of all words, matched.

    With `cut_spans`, each span is replaced in the text by a newline. A null or empty text has no words and is left
    unchanged. Duplicate items count once, and an empty benchmark matches nothing.

    A benchmark with up to `max_broadcast_bytes` of text takes one pass and no shuffle; its index is about eight times
    that size. A larger one is split into shards of that size, which take one pass each and give the same result.
    """
    *prior_shards, last_shard = _split_benchmark(benchmark, max_broadcast_bytes)
    text = text_or_empty(text_col)
    temp_col = unused_column_name(docs)
    if prior_shards:
        hits = _find_hits_by_text(
            docs.select(text.alias("text")), prior_shards, ngram
        ).select(struct("*").alias(temp_col))
        df = docs.join(hits, sha2(text, 256) == col(temp_col)["digest"], "left")
    else:
        df = docs.withColumn(temp_col, lit(None).cast("string"))
    index_bc = _broadcast_ngram_index(last_shard, ngram)

    def score_block(block: TextBlock, prior_hits: list[dict | None]) -> Iterator[tuple]:
        words = _words(block)
        matches = _scan(block, words, NgramIndex(*index_bc.value))
        for i, ((spans, item_ids), prior) in enumerate(zip(matches, prior_hits)):
            if prior:
                spans = merge_spans(
                    spans
                    + [(span["start"], span["end"]) for span in prior["hit_spans"]]
                )
                item_ids = sorted({*item_ids, *prior["item_ids"]})
            n_words = words.bounds[i + 1] - words.bounds[i]
            n_hit = (
                np.diff(
                    np.searchsorted(words.starts, block.offsets[i] + np.array(spans))
                ).sum()
                if spans
                else 0
            )
            result = (
                n_words,
                n_hit,
                spans,
                item_ids,
                bool(n_hit and 100 * n_hit >= min_hit_percent * n_words),
            )
            yield result, (
                replace_spans(block.texts[i], spans, "\n")
                if cut_spans and spans
                else None
            )

    schema = f"verdict struct<n_words long, n_hit long, {_HITS}, contaminated boolean>, remainder string"
    # Mark the UDF nondeterministic so that Spark does not repeat the scan in a filter on its result.
    df = df.withColumn(
        temp_col, block_udf(score_block, schema).asNondeterministic()(text, temp_col)
    )
    if cut_spans:
        df = df.withColumn(text_col, coalesce(col(temp_col)["remainder"], text_col))
    return with_struct_fields(df, col(temp_col)["verdict"]).drop(temp_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving the columns of `docs`.

    `options` are forwarded; `cut_spans=True` also removes any matched passages from the remaining rows.
    """
    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    clean = find_contamination(packed, benchmark, **options).filter(
        ~col("contaminated")
    )
    return clean.select(
        col("row").withField(text_col, col("text")).alias("row")
    ).select("row.*")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards of at most `max_bytes` of text, not counting each shard's longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    item_bytes, n_shards = octet_length("text") + 1, 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * largest_shard_bytes // max_bytes + 1


def _find_hits_by_text(
    texts: DataFrame, shards: list[DataFrame], ngram: int
) -> DataFrame:
    """Return the spans and item ids matched by the shards, keyed by text digest. One shard is in memory at a time."""
    shard_hits = []
    for shard in shards:
        index_bc = _broadcast_ngram_index(shard, ngram)
        hits = with_struct_fields(texts, _make_scan_udf(index_bc)("text")).filter(
            size("hit_spans") > 0
        )
        shard_hits.append(
            checkpoint_to_scratch(
                hits.select(
                    sha2("text", 256).alias("digest"), "hit_spans", "item_ids"
                ).distinct()
            )
        )
        index_bc.destroy()
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    return reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*agg_exprs)


def _make_scan_udf(index_bc: Broadcast) -> Callable[..., Column]:
    return block_udf(
        lambda block: _scan(block, _words(block), NgramIndex(*index_bc.value)), _HITS
    ).asNondeterministic()


def _words(block: TextBlock) -> Words:
    return block.words(
        block.fold(
            lambda char: (
                ascii_lower(char) if char.isalnum() or not char.isascii() else ""
            )
        )
    )


def _join_normalised_words(
    block: TextBlock, words: Words, first_word: int, end_word: int
) -> str:
    """Normalise a range of consecutive words and join them with single spaces."""
    spans = zip(
        words.starts[first_word:end_word].tolist(),
        words.ends[first_word:end_word].tolist(),
    )
    return (
        " ".join([block.joined[start:stop] for start, stop in spans])
        .encode()
        .lower()
        .decode()
    )


def _broadcast_ngram_index(items: DataFrame, ngram: int) -> Broadcast:
    table = items.toArrow()
    block = TextBlock.from_arrow(table["text"].combine_chunks())
    return items.sparkSession.sparkContext.broadcast(
        tuple(_build_ngram_index(block, table["item_id"].to_pylist(), ngram))
    )


def _build_ngram_index(
    block: TextBlock, item_ids: list[str | None], ngram: int
) -> NgramIndex:
    words = _words(block)
    n_words = np.diff(words.bounds)
    n_ngrams = np.where(n_words > 0, np.maximum(n_words - ngram + 1, 1), 0)
    first_words = concat_ranges(words.bounds[:-1], n_ngrams)
    item_indices = np.repeat(np.arange(len(n_words), dtype=np.int32), n_ngrams)
    widths = np.minimum(n_words, ngram)[item_indices]
    hashes = np.empty(len(first_words), np.uint64)
    for width in np.unique(widths):
        hashes[widths == width] = window_hashes(words.hashes, width)[
            first_words[widths == width]
        ]

    normalised_text = _join_normalised_words(block, words, 0, len(words.starts))
    offsets = np.cumsum(np.append(0, words.ends - words.starts + 1))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = offsets[first_words[order]]
    ends = offsets[(first_words + widths)[order]] - 1
    is_new = np.ones(len(hashes), bool)
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]) + 1:
        is_new[i] = (
            normalised_text[starts[i] : ends[i]]
            != normalised_text[starts[i - 1] : ends[i - 1]]
        )

    prefix_bitmap = np.zeros(1 << _FILTER_BITS, bool)
    prefix_bitmap[hashes >> (64 - _FILTER_BITS)] = True
    return NgramIndex(
        widths=np.unique(widths).tolist(),
        present=np.packbits(prefix_bitmap, bitorder="little"),
        hashes=hashes[is_new],
        spelling=normalised_text,
        starts=starts[is_new],
        ends=ends[is_new],
        owner_bounds=np.append(np.flatnonzero(is_new), len(is_new)),
        owners=item_indices[order],
        item_ids=item_ids,
    )


def _scan(
    block: TextBlock, words: Words, index: NgramIndex
) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
    """Yield the merged spans and item ids of the verified n-gram matches in each text."""
    spans = defaultdict(list)
    entries = defaultdict(set)
    for width in index.widths:
        for text_idx, first_word, low, high in _find_hash_matches(words, index, width):
            candidate = _join_normalised_words(
                block, words, first_word, first_word + width
            )
            for entry in range(low, high):
                if candidate == index.spelling[index.starts[entry] : index.ends[entry]]:
                    offset = block.offsets[text_idx]
                    spans[text_idx].append(
                        (
                            words.starts[first_word] - offset,
                            words.ends[first_word + width - 1] - offset,
                        )
                    )
                    entries[text_idx].add(entry)
    bounds = index.owner_bounds
    for text_idx in range(len(block.texts)):
        item_indices = {
            i
            for entry in entries[text_idx]
            for i in index.owners[bounds[entry] : bounds[entry + 1]]
        }
        yield merge_spans(spans[text_idx]), sorted(
            {index.item_ids[i] for i in item_indices} - {None}
        )


def _find_hash_matches(words: Words, index: NgramIndex, width: int) -> list[list[int]]:
    """Return the text index, first word index and matching entry range for every n-gram whose hash is indexed."""
    hashes = window_hashes(words.hashes, width)
    prefixes = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
    first_words = np.flatnonzero(index.present[prefixes >> 3] >> (prefixes & 7) & 1)
    low, high = (
        np.searchsorted(index.hashes, hashes[first_words], side)
        for side in ("left", "right")
    )
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    is_match = (low < high) & (first_words + width <= words.bounds[text_indices + 1])
    return np.column_stack([text_indices, first_words, low, high])[is_match].tolist()
