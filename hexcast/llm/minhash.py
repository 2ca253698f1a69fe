"""b-bit MinHash (Li and König, 2010) over word shingles.

Texts are split into words on ASCII whitespace, with A to Z lowercased. Each text is represented by its set of distinct
shingles, as 64-bit hashes. A text shorter than one shingle uses its whole word sequence as its only shingle.
"""

import hashlib
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, lit

from hexcast.llm.text import (
    BLOCK_BYTES,
    TextBlock,
    ascii_lower,
    block_udf,
    slice_by_bytes,
    mix64,
    lengths_to_offsets,
    window_hashes,
)

_SHINGLES_PER_PRODUCT = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """Configuration and operations for b-bit MinHash sketches.

    The signature stores the lowest `bits` bits of each of the `permutations` minima, packed as bit planes. Each group
    of `band_rows` full-width minima forms an LSH band key. With the defaults a signature takes 64 bytes, and two sets
    with similarity 0.8 share none of their 42 bands with probability 3e-6 (at 0.9: 1e-14).
    """

    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    band_rows: int = 6

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 1 <= self.bits <= 16
            or not 1 <= self.band_rows <= self.permutations
        ):
            raise ValueError(
                "permutations must be a multiple of 64 and at least band_rows, and bits from 1 to 16"
            )

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, `fingerprint` (equal for identical sets), `signature` and `bands`."""
        schema = "n_shingles long, fingerprint binary, signature array<long>, bands array<long>"
        return block_udf(self._sketches, schema)(text)

    def shingles(self, text: Column) -> Column:
        """Return the text's full shingle set as an array."""
        return block_udf(
            lambda block: (arr.view(np.int64) for arr in self._shingle_sets(block)),
            "array<long>",
        )(text)

    def similarity(self, left: Column, right: Column) -> Column:
        """Compute the exact Jaccard similarity of two texts' shingle sets, or 0 if both are empty."""

        @arrow_udf("double")
        def jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            similarities = []
            for left_set, right_set in zip(
                self._sets_of(left_texts), self._sets_of(right_texts)
            ):
                n_common = len(np.intersect1d(left_set, right_set, assume_unique=True))
                similarities.append(
                    n_common / max(len(left_set) + len(right_set) - n_common, 1)
                )
            return pa.array(similarities, pa.float64())

        return jaccard(left, right)

    def similarity_block(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute pairwise `similarity` between two arrays of texts, as a product of incidence matrices."""
        sets = [*self._sets_of(left), *self._sets_of(right)]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        is_shared = np.isin(
            shingles, np.intersect1d(*np.split(shingles, [sizes[: len(left)].sum()]))
        )
        chunks, col_indices = np.divmod(
            np.unique(shingles[is_shared], return_inverse=True)[1],
            _SHINGLES_PER_PRODUCT,
        )

        n_common = np.zeros((len(left), len(right)))
        for chunk in np.unique(chunks):
            in_chunk = chunks == chunk
            incidence = np.zeros(
                (len(sets), col_indices[in_chunk].max() + 1), np.float32
            )
            incidence[set_ids[is_shared][in_chunk], col_indices[in_chunk]] = 1
            n_common += incidence[: len(left)] @ incidence[len(left) :].T
        return n_common / np.maximum(
            np.add.outer(sizes[: len(left)], sizes[len(left) :]) - n_common, 1
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures by counting the minima that differ in any stored bit."""
        n_words = self.permutations // 64
        n_mismatches = lit(0)
        for word in range(n_words):
            mismatch_mask = lit(0)
            for index in range(word, self.bits * n_words, n_words):
                mismatch_mask = mismatch_mask.bitwiseOR(
                    left[index].bitwiseXOR(right[index])
                )
            n_mismatches += bit_count(mismatch_mask)
        return self._corrected(n_mismatches)

    def estimate_block(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the pairwise `estimate` between the rows of two signature matrices."""
        mismatch_mask = (left[:, None] ^ right[None]).view(np.uint64)
        planes = mismatch_mask.reshape(
            len(left), len(right), self.bits, self.permutations // 64
        )
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(planes, axis=2)).sum(axis=2)
        )

    def lowest_estimate(self, similarity: float, max_miss_rate: float = 1e-6) -> float:
        """Return the estimate cutoff with a false negative rate of at most `max_miss_rate` at this `similarity`."""
        n = self.permutations
        p_mismatch = (1 - similarity) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        max_mismatches = next(
            (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - max_miss_rate), n
        )
        return self._corrected(max_mismatches + 0.5)

    def _corrected(self, n_mismatches):
        """Convert a mismatch count to a similarity, correcting for distinct minima colliding at a rate of 2^-bits."""
        return 1 - n_mismatches / (self.permutations * (1 - 0.5**self.bits))

    def _sets_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for block_slice in slice_by_bytes(texts, BLOCK_BYTES):
            yield from self._shingle_sets(TextBlock.from_arrow(texts[block_slice]))

    def _shingle_sets(self, block: TextBlock) -> Iterator[np.ndarray]:
        words = block.words(
            block.fold(
                lambda char: "" if char in string.whitespace else ascii_lower(char)
            )
        )
        shingles = window_hashes(words.hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                yield window_hashes(words.hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]

    def _sketches(self, block: TextBlock) -> Iterator[tuple]:
        sets = list(self._shingle_sets(block))
        minima = self._minima([shingle_set for shingle_set in sets if len(shingle_set)])
        planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        signatures = np.ascontiguousarray(np.hstack(planes)).view(np.int64)
        n_bands = self.permutations // self.band_rows
        banded = minima[:, : n_bands * self.band_rows].reshape(
            len(minima), n_bands, self.band_rows
        )
        sketches = zip(signatures, banded.sum(axis=2).view(np.int64))
        for shingle_set in sets:
            if len(shingle_set):
                yield len(shingle_set), hashlib.blake2b(
                    shingle_set, digest_size=16
                ).digest(), *next(sketches)
            else:
                yield 0, None, None, None

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum hash per set and permutation, rehashed so that its low bits are uniformly distributed."""
        minima = np.empty((self.permutations, len(sets)), np.uint32)
        if sets:
            hashes = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32) | 1
            starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
            permuted = np.empty_like(hashes)
            for multiplier, row in zip(
                mix64(np.arange(self.permutations)).astype(np.uint32) | 1, minima
            ):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts, out=row
                )
        return mix64(
            np.ascontiguousarray(minima.T)
            + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )
