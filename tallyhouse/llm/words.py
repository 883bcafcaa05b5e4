"""Vectorized word splitting and hashing for operators that process every word of a corpus.

A word is a run of letters and combining marks, or a run of digits. Its 64-bit hash is case-insensitive.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np

SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER = range(6)

# Punctuation used in ordinary prose. Any other visible non-word character is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"

_RUN_TYPE_BY_CHAR_KIND = np.array([0, 0, 0, 1, 2, 2], np.uint8)
_HASH_BASE = 0x9E3779B97F4A7C15


class WordBatch:
    """The words in a batch of texts, in order. Offsets index the concatenated texts, each preceded by a newline."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""])
        self._code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.kinds = _build_character_tables()[0].take(self._code_points)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]

        run_types = _RUN_TYPE_BY_CHAR_KIND.take(self.kinds)
        boundaries = np.flatnonzero(run_types[1:] != run_types[:-1]) + 1
        word_run_indices = np.flatnonzero(run_types[boundaries])
        self.starts = boundaries[word_run_indices]
        self.ends = boundaries[word_run_indices + 1]
        self.counts = np.diff(
            np.searchsorted(self.starts, self.text_starts), append=len(self.starts)
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The polynomial hash of each word's lowercased code points, normalized to offset 0 and SplitMix64-mixed."""
        size = len(self._code_points)
        powers, inverse_powers = _compute_base_powers(max(20, size.bit_length()))
        terms = _build_character_tables()[1].take(self._code_points) * powers[:size]
        return splitmix64_mix(
            np.add.reduceat(terms, self.starts) * inverse_powers[self.starts]
        )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of the ``size``-word window ending at each word. Windows may cross text boundaries."""
    window_hashes = hashes.copy()
    for lag in range(1, size):
        window_hashes[lag:] += hashes[:-lag] * np.uint64(pow(_HASH_BASE, lag, 2**64))
    return window_hashes


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Presorts with indices packed into the low bits, as ``np.sort`` is much faster."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[hashes[approx_order].argsort(kind="stable")]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character kind and to lowercase code point (0 for non-word characters)."""
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        category = unicodedata.category(character)[0]
        if category in "LMN":
            kinds[ord(character)] = (
                DIGIT if category == "N" else UPPER if character.istitle() else LOWER
            )
            lowercase[ord(character)] = ord(character.lower()[0])
    kinds[
        [ord(character) for character in filter(str.isspace, map(chr, range(2**16)))]
    ] = SPACE
    kinds[[ord(mark) for mark in _PROSE_PUNCTUATION]] = PUNCTUATION
    return kinds, lowercase


@lru_cache(maxsize=1)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.full(2**bits, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
