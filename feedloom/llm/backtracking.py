"""Byte-pair encoding (BPE) by backtracking instead of merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, re-encoded on its own, yields
the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore takes the longest token at each
position, tries shorter ones until one is compatible with the previous token, and backtracks if none is. Each
prefix of the text has only one encoding, so failed positions are marked and never retried, which keeps the search
linear in the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 300_000


class BoundedCache(dict):
    """Memoization cache holding at most ``capacity`` results of a single-argument function.

    Frequent keys tend to appear early, so a full cache evicts the most recently added quarter of its entries.
    """

    def __init__(self, compute: Callable, capacity: int, longest_key: int = 64) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                for _ in range(math.ceil(self._capacity / 4)):
                    self.popitem()
            self[key] = value
        return value


def merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Tokenize with naive BPE merging. This takes quadratic time, but is only called on one or two tokens."""
    get_score = scores.get
    tokens = list(text)
    pair_scores = [
        get_score(left + right, -math.inf) for left, right in pairwise(tokens)
    ]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        index = pair_scores.index(best_score)
        tokens[index] += tokens.pop(index + 1)
        del pair_scores[index]
        if index:
            pair_scores[index - 1] = get_score(
                tokens[index - 1] + tokens[index], -math.inf
            )
        if index < len(pair_scores):
            pair_scores[index] = get_score(tokens[index] + tokens[index + 1], -math.inf)
    return tokens


class BacktrackingEncoder:
    """BPE encoder that produces the same tokens as merging by descending score, leftmost first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._compatible = BoundedCache(
            lambda pair: merge("".join(pair), scores) == list(pair), _PAIR_CACHE_SIZE
        )
        # A token whose own text doesn't merge back into it can't appear in any encoding.
        reachable = {
            token: token for token in scores if merge(token, scores) == [token]
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in reachable:
            self._automaton.add_word(token, token)
            prefixes = (
                reachable.get(token[:length]) for length in range(len(token) - 1, 0, -1)
            )
            self._next_shorter[token] = next(
                filter(None, prefixes), token[0] if len(token) > 1 else None
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[str]:
        """Split a text into tokens. Each out-of-vocabulary character becomes its own token."""
        longest_matches = list(text)
        for last_index, token in self._automaton.iter(text):
            longest_matches[last_index + 1 - len(token)] = token

        failed = bytearray(len(text) // 8 + 1)
        tokens, position = [], 0
        while position < len(text):
            token = longest_matches[position]
            while True:
                end = position + len(token)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                    not tokens or self._compatible[tokens[-1], token]
                ):
                    break
                while (token := self._next_shorter.get(token)) is None:
                    failed[position >> 3] |= 1 << (position & 7)
                    token = tokens.pop()
                    position -= len(token)
            tokens.append(token)
            position = end
        return tokens
