"""Per-text counts and the derived metrics used by the quality operators."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.arrays import apply_arrow_udf, make_struct_array
from feedloom.llm.frames import with_struct_fields
from feedloom.llm.words import WHITE_SPACE, WordSpans, splitmix64

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for was with as on be by this are from at
    der die und den von zu das mit sich des auf ist nicht ein eine dem
    de la le et les en un une du que est pour qui dans par avec
    el y los del se las por con una su para es al lo
"""

# In UTF-8, each non-ASCII character begins with exactly one of these bytes.
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_COUNTS = {
    "word_chars": bytes(byte for byte in range(0x80) if byte not in WHITE_SPACE)
    + _LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
}
_SENTENCE_ENDS = b'.!?"'
_REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_closed_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_stop_words",
)

# Metrics available to rules and labellers, as Spark SQL expressions over the count columns.
METRICS = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(n_letters, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "closed_line_share": "n_closed_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "doubled_word_share": "n_doubled_words / greatest(n_words, 1)",
    "stop_word_share": "n_stop_words / greatest(n_words, 1)",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add :data:`COUNT_COLUMNS` for each full text, without a shuffle. All counts are 0 for null or empty text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: code points in those words.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_digits``, ``n_exclamations`` (``!?``) and
      ``n_letters``, which treats every non-ASCII character as a letter.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line; ``n_closed_lines``:
      those ending in terminal punctuation.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text; ``n_doubled_words``:
      words equal to the previous word; ``n_stop_words``: words in :data:`STOP_WORDS`.
    """
    fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_struct_fields(
        documents, apply_arrow_udf(_compute_counts, "text", fields)
    )


def repeated_word_mask(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs at least twice in the same text."""
    ngram_starts, ngram_hashes = words.windows(hashes, _REPEAT_WINDOW)
    keys = _text_scoped_keys(ngram_hashes, words.owners[ngram_starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask


def _text_scoped_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index so that keys match only within the same text."""
    return splitmix64(hashes) + text_indices.astype(np.uint64)


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = WordSpans(texts)
    counts = _word_counts(words) | _character_counts(words) | _line_counts(words)
    return make_struct_array(**{name: counts[name] for name in COUNT_COLUMNS})


def _word_counts(words: WordSpans) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    stop_word_hashes = np.sort(WordSpans(pa.array([STOP_WORDS])).hashes())
    nearest_stop_word = stop_word_hashes.take(
        np.searchsorted(stop_word_hashes, hashes), mode="clip"
    )
    adjacent_duplicates = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": words.count_per_text(repeated_word_mask(words, hashes)),
        "n_doubled_words": words.count_per_text(adjacent_duplicates),
        "n_stop_words": words.count_per_text(nearest_stop_word == hashes),
    }


def _character_counts(words: WordSpans) -> dict[str, np.ndarray]:
    texts = np.split(words.data, words.text_offsets[1:-1])
    histograms = np.stack([np.bincount(text, minlength=256) for text in texts])
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _CHARACTER_COUNTS.items()
    }


def _line_counts(words: WordSpans) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    cumulative_words = np.searchsorted(words.starts, ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_word_indices = cumulative_words[has_words] - 1
    keys = _text_scoped_keys(
        words.hash_spans(starts[has_words], ends[has_words]),
        words.owners[last_word_indices],
    )
    _, unique_indices = np.unique(keys, return_index=True)
    ends_sentence = np.isin(
        words.data[words.ends[last_word_indices] - 1], list(_SENTENCE_ENDS)
    )
    n_lines = words.count_per_text(last_word_indices)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - words.count_per_text(last_word_indices[unique_indices]),
        "n_closed_lines": words.count_per_text(last_word_indices[ends_sentence]),
    }
