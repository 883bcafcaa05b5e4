"""Template tokenization: replace numbers, units and names with typed placeholders. The word lists are English-only."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.words import DIGIT, LOWER, UPPER, WordBatch, splitmix64_mix

LITERAL, NUMBER, UNIT, NAME, PRONOUN, _OPENER = range(6)

# Number words, measurement and currency units, pronouns that vary with a name, and common sentence openers
# (capitalized, but not names).
_WORDS_BY_ROLE = {
    NUMBER: (
        "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
        "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
    ),
    UNIT: (
        "mm cm m km meter metre kilometer kilometre inch inches foot feet ft yard mile mph g kg gram kilogram lb "
        "ounce oz pound ton ml l liter litre cup gallon second minute hour day week month year cent dollar euro "
        "yen degree percent"
    ),
    PRONOUN: "he she they him her them his their",
    _OPENER: "after an at each find for how if in it on the then there this what when where which who why",
}


class TokenizedTexts(NamedTuple):
    """Token hashes used for matching (``matched``), original token hashes (``written``) and per-text ``counts``."""

    matched: np.ndarray
    written: np.ndarray
    counts: np.ndarray


def tokenize_verbatim(words: WordBatch) -> TokenizedTexts:
    """Return one case-insensitive token per word, without placeholders."""
    return TokenizedTexts(words.hashes, words.hashes, words.counts)


def tokenize_as_template(words: WordBatch) -> TokenizedTexts:
    """Replace numbers, the units that follow them, capitalized words and personal pronouns with placeholders.

    Adjacent numbers or names merge into one token, so ``1,250.5`` matches ``seven`` and ``Mary Ann`` matches ``Tom``.
    """
    lookup_hashes, lookup_roles = _build_role_lookup()
    lookup_indices = np.searchsorted(lookup_hashes[:-1], words.hashes)
    roles = np.where(
        lookup_hashes[lookup_indices] == words.hashes,
        lookup_roles[lookup_indices],
        LITERAL,
    )
    first_char_kinds = words.kinds[words.starts]
    roles[first_char_kinds == DIGIT] = NUMBER
    same_text = np.diff(words.owners, prepend=-1) == 0
    roles[(roles == UNIT) & ~(same_text & (np.roll(roles, 1) == NUMBER))] = LITERAL
    roles[
        (roles == LITERAL)
        & (first_char_kinds == UPPER)
        & (words.kinds[words.starts + 1] == LOWER)
    ] = NAME
    roles[roles == _OPENER] = LITERAL

    continues_run = (
        same_text
        & (roles == np.roll(roles, 1))
        & (words.starts - np.roll(words.ends, 1) == 1)
    )
    token_starts = np.flatnonzero(
        ~(continues_run & ((roles == NUMBER) | (roles == NAME)))
    )
    original_hashes = np.add.reduceat(words.hashes, token_starts)
    roles = roles[token_starts]
    placeholders = splitmix64_mix(np.arange(_OPENER, dtype=np.uint64))
    template_hashes = np.where(roles == LITERAL, original_hashes, placeholders[roles])
    return TokenizedTexts(
        template_hashes,
        original_hashes,
        np.bincount(words.owners[token_starts], minlength=len(words.counts)),
    )


@cache
def _build_role_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the words in ``_WORDS_BY_ROLE``, including unit plurals, and the role of each."""
    words_by_role = _WORDS_BY_ROLE | {
        UNIT: " ".join(f"{unit} {unit}s" for unit in _WORDS_BY_ROLE[UNIT].split())
    }
    words = WordBatch(list(words_by_role.values()))
    order = words.hashes.argsort()
    return (
        words.hashes[order],
        np.array(list(words_by_role), np.uint8)[words.owners][order],
    )
