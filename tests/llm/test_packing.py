"""Tests for tokenization and packing, checked against the reference tokenizer and the lower bound on sequence count."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.cutting_stock import solve_fractional_plan, plan_sequences
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.tokenizing import tokenize_into_pieces
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ é ́ a\xa0b\x1cc 😀<|endoftext|>x \xa0 12",
    "z" * 3000,
    "a " * 63,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_lengths(plan):
    length_counts = Counter()
    for pattern, count in plan.items():
        for length in pattern:
            length_counts[length] += count
    return length_counts


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(frame, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 5000),
        *(random_text(seed, seed) for seed in range(40)),
    ]
    pieces = tokenize_into_pieces(
        frame(DOCUMENTS_SCHEMA, *enumerate(texts)),
        tokenizer_path(name),
        64,
        end_id=7,
        by_word=by_word,
    )
    packed = pack_pieces(pieces, 64)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in rows(assemble_sequences(packed))
    }
    reconstructed = [[] for _ in texts]
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id]) == 64 * piece.piece
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    total_tokens = sum(map(len, reconstructed))
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= math.ceil(total_tokens / 64) + 2


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    encoder = tokenizing._CachingEncoder(
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).to_str()
    )
    for seed in range(5):
        assert encoder.by_word([random_text(seed, 300, 60)]) == encoder.whole(
            [random_text(seed, 300, 60)]
        )


def test_sharing_cache_entries_across_word_variants_preserves_token_ids():
    encoder = tokenizing._CachingEncoder(
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).to_str()
    )
    fragments = [
        *"aZJéÉß×÷ΣİK7.,.,)!' \n\u030c\u0301\u1ab0",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, 6)) for _ in range(10_000)]
    assert encoder.by_word(texts) == encoder.whole(texts)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    # Best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert plan_sequences(histogram, 1000).total() == 9000


@pytest.mark.parametrize("most", [3, 10**10])
def test_plan_packs_all_pieces_near_optimally(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, most) for length in rng.sample(range(1, 200), 120)
    }
    plan = plan_sequences(histogram, 256)
    lower_bound = sum(map(math.prod, histogram.items())) / 256
    assert packed_lengths(plan) == histogram and max(map(sum, plan)) <= 256
    assert dict(packed_lengths(solve_fractional_plan(histogram, 256))) == pytest.approx(
        histogram
    )
    assert plan.total() <= 1.002 * lower_bound + 2


def test_edge_case_pieces_and_column_name_collisions(frame):
    pieces = frame(
        "row int, length int, offset string",
        *[(1, 5, "x")] * 2,
        (None, None, "x"),
        (2, 0, "x"),
    )
    expected = [
        (1, 5, 0, 0),
        (1, 5, 5, 0),
        (None, None, None, None),
        (2, 0, None, None),
    ]
    assert_same_rows(pack_pieces(pieces, 10), expected)
    with pytest.raises(ValueError):
        pack_pieces(pieces, 4)


def test_empty_input(frame):
    assert (
        rows(
            pack_pieces(
                tokenize_into_pieces(
                    frame(DOCUMENTS_SCHEMA), tokenizer_path("word_bpe_49k.json")
                )
            )
        )
        == []
    )
