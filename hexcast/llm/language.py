"""Language identification for code-switched text, using a conditional random field (CRF) over each line's words."""

import random
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hexcast.llm.crf import (
    PackedSequences,
    Crf,
    Observations,
    feature_slots,
    fit_crf,
    sum_rows_by_group,
)
from hexcast.llm.frames import text_or_empty, with_struct_fields
from hexcast.llm.sampling import MAX_LABELS, sample_excerpts
from hexcast.llm.text import (
    TextBlock,
    Words,
    block_udf,
    lengths_to_offsets,
    concat_ranges,
)

UNDETERMINED = "und"

_AFFIX_CHARS = 3
_CODE_BITS = 21
_LEXICON_MIN_COUNT = 3
_RUN_WORDS = (1, 2, 4, 8, 16, 32)
_RUNS_PER_LINE = 2
_MIN_BATCHES = 24
_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words. Each entry encodes the word's top language and whether that one dominates."""

    hashes: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.entries[indices], 0)


class LanguageModel(NamedTuple):
    """A fitted language tagger. Uses 1 MB per language, plus a lexicon bounded by the training sample size."""

    languages: list[str]
    lexicon: Lexicon
    crf: Crf


def train_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 1_600,
    excerpt_chars: int = 1_000,
    max_languages: int = MAX_LABELS,
    epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the tagger on at most `max_documents` labelled documents, using `excerpt_chars` characters of each.

    Each document has a single label, so word runs from different documents are concatenated into synthetic lines from
    which the CRF learns language transitions. Rows with a null label or text are ignored; if no rows remain, the model
    has no languages. Only the `max_languages` most frequent labels are used.
    """
    limits = {
        "max_documents": max_documents,
        "excerpt_chars": excerpt_chars,
        "max_labels": max_languages,
    }
    sample = sample_excerpts(
        docs, col(lang_col), id_col=id_col, text_col=text_col, **limits
    )
    sample = [
        (language, text) for language, text in sample if any(map(str.isalpha, text))
    ]
    languages = sorted({language for language, _ in sample})
    examples = [(languages.index(language), text) for language, text in sample]
    n_labels = max(len(languages), 1)
    lexicon = _build_lexicon(examples, n_labels)
    runs = _sample_word_runs(examples, random.Random(seed))
    n_batches = min(len(runs), max(_MIN_BATCHES, len(runs) // 1_000))
    batches = [
        _build_training_batch(runs[i::n_batches], lexicon) for i in range(n_batches)
    ]
    return LanguageModel(
        languages, lexicon, fit_crf(batches, n_labels, epochs=epochs, learning_rate=0.3)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Tag each word's language using forward-backward inference, in one pass without a shuffle. Adds the columns:

    - `lang_pred`: the language with the largest expected fraction of words, with ties broken alphabetically;
    - `score`: that fraction, from 0 to 1;
    - `lang_spans`: spans of consecutive words with the same most probable language, in code points, end exclusive.

    Null texts and texts without letters get `und`, 0 and no spans, as do all texts if the model has no languages.
    Predictions depend only on the text, so duplicate rows get identical results.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.languages, tuple(model.lexicon), tuple(model.crf))
    )

    def identify(block: TextBlock) -> Iterator[tuple]:
        languages, lexicon, crf = model_bc.value
        return _identify_block_languages(
            block, LanguageModel(languages, Lexicon(*lexicon), Crf(*crf))
        )

    return with_struct_fields(
        docs, block_udf(identify, _SCHEMA)(text_or_empty(text_col))
    )


def _identify_block_languages(
    block: TextBlock, model: LanguageModel
) -> Iterator[tuple]:
    words, observations = _extract_features(block, model.lexicon)
    probabilities, _ = model.crf.forward_backward(observations)
    labels = probabilities.argmax(axis=1)
    for offset, (first, end) in zip(
        block.offsets.tolist(), pairwise(words.bounds.tolist())
    ):
        if first == end or not model.languages:
            yield UNDETERMINED, 0.0, []
            continue
        scores = probabilities[first:end].mean(axis=0).round(9)
        switch_points = first + 1 + np.flatnonzero(np.diff(labels[first:end]))
        spans = [
            (
                model.languages[labels[start]],
                words.starts[start] - offset,
                words.ends[stop - 1] - offset,
            )
            for start, stop in pairwise([first, *switch_points, end])
        ]
        yield model.languages[scores.argmax()], scores.max(), spans


def _tokenize_words(block: TextBlock) -> tuple[np.ndarray, Words]:
    """Return the lowercased characters and the words: runs of letters and combining marks with at least one letter."""
    folded = block.fold(
        lambda char: char.lower() if unicodedata.category(char)[0] in "LM" else ""
    )
    tokens = block.words(folded)
    is_word = np.logical_or.reduceat(block.map_chars(str.isalpha, bool), tokens.starts)
    starts = tokens.starts[is_word]
    return folded, Words(
        starts,
        tokens.ends[is_word],
        tokens.hashes[is_word],
        np.searchsorted(starts, block.offsets),
    )


def _extract_features(block: TextBlock, lexicon: Lexicon) -> tuple[Words, Observations]:
    """Extract features once per distinct word: its hash, lexicon entry, affixes, and character bigrams and trigrams."""
    folded, words = _tokenize_words(block)
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    token_indices = np.empty(len(hashes), np.intp)
    token_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[token_indices]
    ends = words.ends[token_indices]

    values, prefix, suffix = (
        [hashes, lexicon.look_up(hashes)],
        np.uint64(0),
        np.uint64(0),
    )
    for offset in range(_AFFIX_CHARS):
        prefix = prefix << _CODE_BITS | folded[np.minimum(starts + offset, ends)]
        suffix = (
            suffix << _CODE_BITS | folded[np.maximum(ends - 1 - offset, starts - 1)]
        )
        values += [prefix, suffix]
    fixed_slots = [
        feature_slots(template, value) for template, value in enumerate(values)
    ]

    positions = concat_ranges(starts, ends - starts)
    bigrams = folded[positions] << _CODE_BITS | folded[positions + 1]
    trigrams = bigrams << _CODE_BITS | folded[positions - 1]
    slots = np.concatenate(
        [
            feature_slots(len(fixed_slots), bigrams),
            feature_slots(len(fixed_slots) + 1, trigrams),
        ]
    )
    slot_word_ids = np.tile(np.repeat(np.arange(len(hashes)), ends - starts), 2)
    return words, Observations(
        PackedSequences(block.words_per_line(words)),
        fixed_slots,
        word_ids,
        (slots, slot_word_ids),
    )


def _build_lexicon(examples: list[tuple[int, str]], n_labels: int) -> Lexicon:
    _, words = _tokenize_words(TextBlock([text for _, text in examples]))
    labels = np.repeat(
        np.array([label for label, _ in examples], np.intp), np.diff(words.bounds)
    )
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    counts = sum_rows_by_group(
        np.eye(n_labels, dtype=bool)[labels], word_ids, len(hashes)
    )
    is_frequent = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
    frequencies = counts[is_frequent] / np.maximum(counts.sum(axis=0), 1)
    is_dominant = frequencies.max(axis=1) >= 0.9 * frequencies.sum(axis=1)
    return Lexicon(
        hashes[is_frequent], 1 + 2 * frequencies.argmax(axis=1) + is_dominant
    )


def _sample_word_runs(
    examples: list[tuple[int, str]], rng: random.Random
) -> list[tuple[int, str]]:
    runs = []
    for label, text in examples:
        words = text.split()
        while words:
            length = rng.choice(_RUN_WORDS)
            runs.append((label, " ".join(words[:length])))
            del words[:length]
    rng.shuffle(runs)
    return runs


def _build_training_batch(
    runs: list[tuple[int, str]], lexicon: Lexicon
) -> tuple[Observations, np.ndarray]:
    labels, texts = zip(*runs)
    lines = [
        " ".join(texts[start : start + _RUNS_PER_LINE])
        for start in range(0, len(texts), _RUNS_PER_LINE)
    ]
    words, observations = _extract_features(TextBlock(lines), lexicon)
    words_per_run = np.diff(
        np.searchsorted(
            words.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
    )
    return observations, np.repeat(labels, words_per_run)
