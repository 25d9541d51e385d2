"""Tokenization of texts into single-script words, and feature hashing of their character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from feedloom.llm.arrays import counts_to_offsets

# The main Unicode blocks of widely used scripts. All other letters share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
GRAM_LENGTH = 4

_OTHER_SCRIPT = N_SCRIPTS - 1
_MARK, _NO_LETTER = 254, 255
_GRAM_FACTOR = np.uint32(0x9E3779B1)


class Alphabet:
    """Lookup tables mapping each code point to its script and lowercase form."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self.scripts = np.full(len(code_points), _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
            for first, last in ranges:
                self.scripts[first : last + 1] = script_id
        for pattern, sentinel in ((r"\P{L}+", _NO_LETTER), (r"\p{M}+", _MARK)):
            for match in regex.finditer(pattern, all_chars):
                self.scripts[match.start() : match.end()] = sentinel
        self.lower = code_points
        for upper_char in regex.findall(r"\p{Lu}", all_chars):
            self.lower[ord(upper_char)] = ord(upper_char.lower()[0])


class ScriptRuns:
    """Word spans for a batch of texts. A word is a run of same-script letters and their combining marks."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet) -> None:
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        scripts = alphabet.scripts.take(code_points)
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, -1, np.arange(len(scripts))))
            ]
        self._in_word = scripts != _NO_LETTER
        self._letters = alphabet.lower.take(code_points) * self._in_word

        boundaries = np.flatnonzero(scripts != np.roll(scripts, 1))
        start_indices = np.flatnonzero(self._in_word[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.scripts = scripts[self.starts]
        self.text_offsets = counts_to_offsets([len(text) + 1 for text in strings])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))

    def gram_buckets(self, bits: int) -> Iterator[np.ndarray]:
        """For each length up to :data:`GRAM_LENGTH`, yield the hash bucket of the n-gram ending at each position.

        N-grams extend one position past a word but never into another word. Positions with no n-gram get bucket 0.
        """
        hashes = self._letters * _GRAM_FACTOR
        for length in range(1, GRAM_LENGTH + 1):
            if length > 1:
                prefix_hashes = np.roll(
                    ((hashes >> 15 ^ hashes) + np.uint32(length)) * self._in_word, 1
                )
                hashes = (
                    prefix_hashes + self._letters * np.uint32(2 * length - 1)
                ) * _GRAM_FACTOR
            yield (hashes >> 32 - bits).astype(np.intp)
