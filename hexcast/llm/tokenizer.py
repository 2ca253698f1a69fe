"""Batch tokenization of Arrow arrays with a pretrained tokenizer. Ids match encoding each text individually.

Texts are split into segments at *safe boundaries*, positions that no token can span. Segments are deduplicated and
passed to the tokenizer library in batches balanced by byte size, so it does not have to process long texts whole.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hexcast.llm.text import (
    slice_by_bytes,
    hash_runs,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 2 << 20
CACHE_BYTES = 32 << 20
_CALL_BYTES = 1 << 15
_WORDS_PER_RUN = 64


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Control characters, the ASCII space, and the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_SPACE = _byte_mask(bytes(range(0x21)) + b"\x7f\xc2\xe1\xe2\xe3")
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_WORD_MARK = "▁"


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    return spaces[~_MAY_START_SPACE[data[spaces + 1]]]


def _get_buffers(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an array. The array must not be a slice."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _encode_in_batches(
    inputs: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.LargeListArray:
    batches = (
        inputs[batch].cast(pa.large_string()).to_pylist()
        for batch in slice_by_bytes(inputs, _CALL_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(encode(texts), pa.large_list(pa.int32())) for texts in batches]
    )


class _JsonTokenizer:
    """Backend for `tokenizers` JSON files. Texts are segmented only for plain byte-level BPE, else encoded whole."""

    lead = b""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        pre_tokenizer_config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        self._splits = (
            tokenizer.normalizer is None
            and pre_tokenizer_config.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and isinstance(tokenizer.model, BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or set(token.content) & set(" .,")
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def boundaries(self, data: np.ndarray) -> list[np.ndarray]:
        """Return where the pre-tokenizer always splits: before a word's leading space or trailing period or comma."""
        if not self._splits:
            return []
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        return [
            _find_word_boundaries(data),
            punctuation[_ALPHANUMERIC[data[punctuation - 1]]],
        ]

    def encode(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each segment. Words are concatenated to amortize the library's per-input overhead."""
        if not self._splits:
            return self._encode_each(segments)
        data, offsets = _get_buffers(segments)
        # A leading space followed by a word is a safe boundary, so such a segment can be appended to any other.
        can_merge = np.isin(offsets[:-1], _find_word_boundaries(data), kind="table") & (
            np.diff(offsets) > 1
        )
        can_merge[::_WORDS_PER_RUN] = False
        ids = self._encode_each(
            _split_at_offsets(data, offsets[np.append(~can_merge, True)])
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _encode_each(self, inputs: pa.Array) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return _encode_in_batches(
            inputs, lambda texts: [encoding.ids for encoding in encode(texts)]
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


class _SentencePiece:
    """SentencePiece backend. The model prepends a word marker to each input, so a segment's first space is dropped."""

    lead = b" "

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = model.vocab_size()
        pieces = model.id_to_piece(list(range(self.vocabulary_size)))
        adds_dummy_prefix = model.normalize("a b") == f"{_WORD_MARK}a{_WORD_MARK}b"
        self._splits = adds_dummy_prefix and not any(
            _WORD_MARK in piece.lstrip(_WORD_MARK) for piece in pieces
        )

    def boundaries(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the word boundaries that follow a letter or digit, provided no piece can span them."""
        spaces = _find_word_boundaries(data)
        return [spaces[_ALPHANUMERIC[data[spaces - 1]]]] if self._splits else []

    def encode(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each segment."""
        return _encode_in_batches(
            segments,
            lambda texts: self._model.encode(
                [text[1:] for text in texts], num_threads=1
            ),
        )


class BatchEncoder:
    """Encodes arrays of texts without adding BOS, EOS or other special tokens. Nulls are treated as empty strings.

    Invalid UTF-8 is decoded as the replacement character. Token ids are cached per segment, and the cache is cleared
    once its segments exceed `memo_bytes`.
    """

    def __init__(
        self,
        suffix: str,
        content: bytes,
        batch_bytes: int = BATCH_BYTES,
        memo_bytes: int = CACHE_BYTES,
    ):
        if suffix not in (".json", ".model"):
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not in {suffix!r}"
            )
        self._library = (
            _JsonTokenizer(content) if suffix == ".json" else _SentencePiece(content)
        )
        self.vocabulary_size = self._library.vocabulary_size
        self._batch_bytes = batch_bytes
        self._memo_bytes = memo_bytes
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its id sequence."""
        lengths = []
        for batch in slice_by_bytes(texts, self._batch_bytes):
            segments, text_bounds = self._segments(texts[batch])
            counts = np.concatenate([counts for _, counts in self._look_up(segments)])
            lengths.append(np.diff(lengths_to_offsets(counts)[text_bounds]))
        return np.concatenate(lengths)

    def ids(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, text offsets) for each batch, with `end_id` appended to each text."""
        for batch in slice_by_bytes(texts, self._batch_bytes):
            segments, text_bounds = self._segments(texts[batch])
            chunks = [
                (self._ids[concat_ranges(starts, counts)], counts)
                for starts, counts in self._look_up(segments)
            ]
            ids, counts = map(np.concatenate, zip(*chunks))
            offsets = lengths_to_offsets(counts)[text_bounds]
            yield batch, np.insert(
                ids.astype(np.int32), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every safe boundary. Return the segments and the index of each text's first segment."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw_texts = [text.decode(errors="replace").encode() for text in raw_texts]
        data, offsets = _get_buffers(
            pa.array(
                [self._library.lead + text for text in raw_texts], pa.large_binary()
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        for positions in self._library.boundaries(data):
            is_boundary[positions] = True
        # Drop boundaries at the last byte of a text, where the lookahead byte belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return _split_at_offsets(data, segment_offsets), np.searchsorted(
            segment_offsets, offsets
        )

    def _look_up(self, segments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each segment's start offset in the cached ids and its token count, one batch at a time."""
        for batch in slice_by_bytes(segments, 2 * self._batch_bytes):
            if self._known.nbytes > self._memo_bytes:
                self._forget()
            dict_encoded = segments[batch].dictionary_encode()
            entries = self._entries(dict_encoded.dictionary)
            starts = self._offsets[entries]
            codes = dict_encoded.indices.to_numpy().astype(np.intp)
            yield starts[codes], (self._offsets[entries + 1] - starts)[codes]

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `segments`, encoding and inserting any cache misses."""
        data, offsets = _get_buffers(segments)
        hashes = hash_runs(data, offsets[:-1])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        entries = np.empty(len(order), np.int32)
        entries[order] = self._by_hash[slots]
        is_miss = pc.not_equal(self._known.take(entries), segments).to_numpy(
            zero_copy_only=False
        )[order]
        misses, slots = order[is_miss], slots[is_miss]

        entries[misses] = len(self._known) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._by_hash = np.insert(self._by_hash, slots, entries[misses])
        self._known = pa.concat_arrays([self._known, segments.take(misses)])
        id_lists = self._library.encode(segments.take(misses))
        self._offsets = np.append(
            self._offsets,
            len(self._ids) + id_lists.offsets.to_numpy()[1:].astype(np.int32),
        )
        self._ids = np.append(
            self._ids, id_lists.values.to_numpy().astype(self._ids.dtype)
        )
        # Arrow's pool would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return entries

    def _forget(self) -> None:
        """Reset the cache to an empty sentinel segment with the maximum hash, which keeps searches in bounds."""
        self._known = pa.array([b""], pa.large_binary())
        self._hashes, self._by_hash = np.array(
            [np.iinfo(np.uint64).max], np.uint64
        ), np.zeros(1, np.int32)
        self._offsets, self._ids = np.zeros(2, np.int32), np.empty(
            0, np.min_scalar_type(self.vocabulary_size)
        )


class SharedTokenizer:
    """Reads a tokenizer file on the driver and broadcasts it, so executors do not need a local copy.

    A relative `path` is resolved against `folder`, which defaults to the `TOKENIZER_DIR` environment variable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str = DEFAULT_TOKENIZER,
        folder: str | None = None,
    ):
        file = Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
        self.name = file.name
        self._shared = spark.sparkContext.broadcast(
            {"suffix": file.suffix, "content": file.read_bytes()}
        )

    def encoder(self) -> BatchEncoder:
        """Return this process's encoder. Cached on the broadcast value, it is reused across tasks until the job ends."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = BatchEncoder(state["suffix"], state["content"])
        return state["encoder"]
