"""Tests for SimHash deduplication, checked against a brute-force pairwise comparison of fingerprints."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash_dedup import (
    build_hamming_ball_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    replace_words,
    brute_force_components,
    random_text,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_groups_match_brute_force(frame):
    texts = [
        replace_words(random_text(seed, 400), position)
        for seed in range(3)
        for position in range(0, 400, 25)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É a",
        "é a",
        "a\xa0b c\vd\x1ce",
        "ha " * 70_000,
        random_text(9, 40_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = brute_force_components(
        list(fingerprints),
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 2,
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]
    assert_same_rows(
        find_near_duplicate_groups(frame(DOCUMENTS_SCHEMA, *enumerate(texts))), expected
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_hamming_ball_edges_preserve_connected_components(frame, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, -1]
    for _ in range(70):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(1, 7))
        )
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    edges = set(
        rows(
            build_hamming_ball_edges(
                frame("fingerprint bigint", *zip(fingerprints)), max_distance
            )
        )
    )
    components = brute_force_components(
        set(fingerprints),
        lambda left, right: (left, right) in edges or (right, left) in edges,
    )
    assert components == brute_force_components(
        set(fingerprints),
        lambda left, right: hamming_distance(left, right) <= max_distance,
    )


def test_keeps_one_row_per_duplicate_group(frame):
    expected = [
        (1, random_text(1, 50), "a"),
        (2, None, "b"),
        (3, random_text(2, 50), None),
        (None, random_text(3, 50), "c"),
    ]
    duplicates = [
        (None, random_text(1, 50), "d"),
        (7, random_text(1, 50).upper(), "e"),
        (8, "", "f"),
        expected[2],
    ]
    assert_same_rows(
        drop_near_duplicates(
            frame(f"{DOCUMENTS_SCHEMA}, fingerprint string", *duplicates, *expected)
        ),
        expected,
    )


def test_empty_input(frame):
    assert rows(find_near_duplicate_groups(frame(DOCUMENTS_SCHEMA))) == []
