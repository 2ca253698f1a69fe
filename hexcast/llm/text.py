"""Vectorized operations on batches of texts, avoiding a Python call per word on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each run of `values`, split at the ascending `starts`. Trailing zeros are ignored."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    factors = (mix64(np.arange(lengths.max())) | 1)[
        concat_ranges(np.zeros_like(lengths), lengths)
    ]
    factors *= values[starts[0] :]
    return mix64(np.add.reduceat(factors, starts - starts[0]))


def slice_by_bytes(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Split an array into consecutive slices of about `block_bytes`. A slice may exceed this by its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // block_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def ascii_lower(char: str) -> str:
    """Lowercase an ASCII letter, leaving other characters unchanged."""
    return char.lower() if char.isascii() else char


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals into sorted, disjoint intervals."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge the spans and replace each resulting span of `text` with `replacement`."""
    boundaries = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


class Words(NamedTuple):
    """Offsets and 64-bit hashes of the words in a block. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """A batch of complete texts concatenated into a code point array, each followed by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.joined = "\n".join(texts) + "\n"
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from an Arrow array, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
        return cls(
            [
                (raw or b"").decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    def map_chars(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup[self.codes]

    def fold(self, normalize: Callable[[str], str]) -> np.ndarray:
        """Encode each character's normalized form as a positive integer, or 0 if that form is empty."""
        return self.map_chars(
            lambda char: (
                ord(normalized[0]) + 1 if (normalized := normalize(char)) else 0
            ),
            np.uint64,
        )

    def words(self, folded: np.ndarray) -> Words:
        """Split the output of `fold` into words (maximal nonzero runs). Newlines must be folded to 0."""
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        return self.words_at(folded, boundaries[::2], boundaries[1::2])

    def words_at(
        self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Words:
        """Return the words at the given offsets. `folded` must be 0 between words."""
        return Words(
            starts,
            ends,
            hash_runs(folded, starts),
            np.searchsorted(starts, self.offsets),
        )

    def words_per_line(self, words: Words) -> np.ndarray:
        """Return the word count of each line, omitting lines with no words."""
        counts = np.diff(
            np.searchsorted(words.starts, np.flatnonzero(self.codes == ord("\n"))),
            prepend=0,
        )
        return counts[counts > 0]


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of `width` words, indexed by start position."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_windows]
    return hashes


def block_udf(func: Callable[..., Iterable], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column from `func(block)`, which must return one value per text.

    Additional columns are passed to `func` as lists. Working memory scales with `BLOCK_BYTES` or the longest text
    rather than with the batch size.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = (
            func(
                TextBlock.from_arrow(texts[row_slice]),
                *(column[row_slice].to_pylist() for column in extra_columns),
            )
            for row_slice in slice_by_bytes(texts, BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(list(result), arrow_type) for result in results]
        )

    return apply_in_blocks
