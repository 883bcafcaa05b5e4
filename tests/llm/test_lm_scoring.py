"""Tests for Stupid Backoff scoring, checked against a plain Python implementation of the recursive definition."""

import math
import re
from collections import Counter

from tallyhouse.llm import lm_scoring
from tallyhouse.llm.lm_scoring import score_documents
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, random_text


def tokenize(text):
    return tuple(re.findall(r"[^\W\d_]+|\d+", (text or "").lower()))


def ngram_counts(text, order):
    words = tokenize(text)
    counts = Counter(
        words[start : start + size]
        for size in range(1, order + 1)
        for start in range(len(words) - size + 1)
    )
    counts[()] = len(words)
    return counts


def expected_score_row(doc_id, text, get_count, order):
    words = tokenize(text)
    log_score = 0.0
    backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while ngram and not get_count(ngram):
            ngram, backoffs = ngram[1:], backoffs + 1
        log_score += math.log(
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
    log_score += backoffs * math.log(0.4)
    return (
        doc_id,
        len(words),
        log_score,
        math.exp(-log_score / len(words)) if words else None,
        backoffs,
    )


def test_leave_one_out_scores_match_reference(frame):
    documents = [
        (seed, random_text(seed, 5 * seed, vocabulary=25)) for seed in range(30)
    ]
    documents += [
        (None, "Été, été! 12ab"),
        (40, None),
        (41, "?!"),
        *[(42, "stored twice")] * 2,
        (43, random_text(0, 10**5)),
    ]
    counts_by_text = {text: ngram_counts(text, 3) for _, text in documents}
    corpus_counts = Counter()
    for _, text in documents:
        corpus_counts.update(counts_by_text[text])
    expected = [
        expected_score_row(
            *row, lambda ngram: corpus_counts[ngram] - counts_by_text[row[1]][ngram], 3
        )
        for row in documents
    ]
    documents_df = frame(
        f"{DOCUMENTS_SCHEMA}, block int", *((*row, 1) for row in documents)
    )
    assert_same_rows(
        score_documents(documents_df, block_bytes=600, partition_ngrams=9000), expected
    )


def test_scores_against_separate_corpus_with_sort_merge_join(frame, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_HASH_JOIN_NGRAMS", 0)
    corpus = frame("text string", ("the cat sat",), ("the dog sat down",), (None,))
    documents = frame(DOCUMENTS_SCHEMA, (1, "The cat down, unheard unheard"))
    # "the": 2/7; "cat" given "the": 1/2; "down" backs off once to 1/7; each out-of-vocabulary word backs off twice.
    log_score = math.log(2 / 7 * 1 / 2 * 0.4 / 7 * (0.16 / 7) ** 2)
    assert_same_rows(
        score_documents(documents, corpus, order=2),
        [(1, 5, log_score, math.exp(-log_score / 5), 5)],
    )


def test_empty_input(frame):
    assert rows(score_documents(frame(DOCUMENTS_SCHEMA))) == []
