"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, udf

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import LineMatchConfig, dedup_lines, tokenize_line
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    replace_words,
    brute_force_components,
    random_text,
    uses_python_udf,
    count_shuffled_rows,
)


def tokenize(line):
    return re.findall(r"[^\W_]+", line.lower())


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for i, left_word in enumerate(left, 1):
        current = [i]
        for j, right_word in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_word != right_word),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def brute_force_dedup(documents, config):
    line_tokens = {
        (doc_id, n): tokenize(line)
        for doc_id, text in documents
        for n, line in enumerate(text.split("\n"))
    }

    def is_match(left, right):
        max_length = max(len(line_tokens[left]), len(line_tokens[right]))
        return (
            1 - edit_distance(line_tokens[left], line_tokens[right]) / max_length
            >= config.min_similarity - 1e-9
        )

    retained_keys = set(brute_force_components(list(line_tokens), is_match).values())
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) in retained_keys
            ),
        )
        for doc_id, text in documents
    ]


def test_dedup_matches_brute_force(frame):
    rng, lines = random.Random(1), [random_text(seed, 30) for seed in range(100, 140)]
    for seed in range(4):
        base = random_text(seed, 60)
        # Reordering the same words produces separate duplicate groups.
        for line in (
            base,
            " ".join(sorted(base.split())),
            " ".join(reversed(base.split())),
        ):
            lines += [
                line,
                *(
                    replace_words(line, *rng.sample(range(60), rng.randint(1, 3)))
                    for _ in range(15)
                ),
            ]
    rng.shuffle(lines)
    documents = [(doc_id, "\n".join(lines[doc_id::25])) for doc_id in range(25)]
    expected = brute_force_dedup(documents, LineMatchConfig())
    assert 52 <= sum(len(text.split("\n")) for _, text in expected) < 130
    result = dedup_lines(frame(DOCUMENTS_SCHEMA, *documents))
    assert_same_rows(result, expected)
    assert not uses_python_udf(result)


def test_edge_case_rows_and_column_name_collisions(frame):
    notice = "Copyright {} Example Publishing. All rights reserved."
    cases = [
        (None, "Home\nfirst of all", "Home\nfirst of all", 0),
        (
            1,
            f"HOME!\n\n---\n{notice.format(2019)}\n1 2 3 4 5",
            f"\n---\n{notice.format(2019)}\n1 2 3 4 5",
            1,
        ),
        (
            2,
            f"---\n{notice.format(2024)}\r\n6 7 8 9 10\nÉté\nété\n",
            "---\n6 7 8 9 10\nÉté\n",
            2,
        ),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, "home", "", 1),
        *[(6, "stored twice\nhome", "stored twice", 1)] * 2,
        (6, "same id, other text", "same id, other text", 0),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, row string, removed string, `a.b` string"
    documents = frame(
        schema, *((doc_id, text, "r", "s", None) for doc_id, text, _, _ in cases)
    )
    expected = [
        (doc_id, text, "r", "s", None, num_removed)
        for doc_id, _, text, num_removed in cases
    ]
    assert_same_rows(dedup_lines(documents, removed_column="lost"), expected)


@pytest.mark.parametrize("min_similarity", [0.8, 0.6])
def test_all_edit_types_around_similarity_threshold(frame, min_similarity):
    rng, lines = random.Random(2), []
    for size in [*range(1, 27), 30, 41]:
        # Synthetic lines with random edits. Lines with a small vocabulary can also match by chance.
        base = random_text(size, size, vocabulary=rng.choice([3, 5000]))
        lines.append(base)
        for extra_edits in (0, 0, 1, 1):
            words = base.split()
            for _ in range(int(size * (1 - min_similarity) + 1e-9) + extra_edits):
                position, (num_deleted, num_inserted) = rng.randrange(
                    len(words)
                ), rng.choice([(1, 1), (1, 0), (0, 1)])
                words[position : position + num_deleted] = random_text(
                    rng.random(), num_inserted
                ).split()
            lines.append(" ".join(words) or base)
    rng.shuffle(lines)
    documents = list(enumerate(lines))
    config = LineMatchConfig(min_similarity)
    assert_same_rows(
        dedup_lines(frame(DOCUMENTS_SCHEMA, *documents), config),
        brute_force_dedup(documents, config),
    )


def test_evenly_spaced_edits_match_at_any_line_length(frame):
    unique_lines, near_duplicates = [], []
    for size in (*range(5, 61), 255, 2**15 + 1):
        base = random_text(size, size, vocabulary=10**9)
        positions = range(0, 4 * (size // 5), 4)
        unique_lines.append(base)
        near_duplicates.append(replace_words(base, *positions))
        if size <= 255:
            near_duplicates.append(
                " ".join(
                    word
                    for position, word in enumerate(base.split())
                    if position - 1 not in positions
                )
            )
            unique_lines.append(
                replace_words(base, *range(size - size // 5 - 1, size), tag="y")
            )
    result = dedup_lines(
        frame(
            DOCUMENTS_SCHEMA,
            (1, "\n".join(unique_lines)),
            (2, "\n".join(near_duplicates)),
        ),
        removed_column="lost",
    )
    assert_same_rows(
        result.select("doc_id", "lost"), [(1, 0), (2, len(near_duplicates))]
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(frame, monkeypatch):
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    # Synthetic lines that share their first half, plus near-duplicates of the first line.
    lines = [f"{random_text(0, 30)} {random_text(seed, 30)}" for seed in range(1, 301)]
    near_duplicates = [
        replace_words(lines[0], i % 60, tag="x" * (i // 60 + 1)) for i in range(200)
    ]
    result = dedup_lines(frame(DOCUMENTS_SCHEMA, *enumerate(lines + near_duplicates)))
    assert_same_rows(result, enumerate(lines + [""] * len(near_duplicates)))
    assert sum(pair_counts) < 10 * len(lines + near_duplicates)


@pytest.mark.parametrize("crowd, min_similarity", [(1, 0.6), (3, 0.8)])
def test_hot_buckets_and_multiple_passes_preserve_all_matches(
    frame, monkeypatch, crowd, min_similarity
):
    rng, lines = random.Random(crowd), []
    for size in (3, 5, 7, 10, 16, 20, 24, 42):
        # Synthetic chains in which each line is a randomly edited copy of an earlier one.
        chain = [random_text(size, size, vocabulary=rng.choice([4, 5000])).split()]
        for _ in range(14):
            words = list(rng.choice(chain))
            for _ in range(int(size * (1 - min_similarity)) + rng.randrange(3)):
                position, (num_deleted, num_inserted) = rng.randrange(
                    len(words) + 1
                ), rng.choice([(1, 1), (1, 0), (0, 1)])
                words[position : position + num_deleted] = random_text(
                    rng.random(), num_inserted
                ).split()
            chain.append(words or chain[0])
        lines += map(" ".join, chain)
    rng.shuffle(lines)
    monkeypatch.setattr(line_dedup, "_CROWD", crowd)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PASS", len(" ".join(lines).split()))
    documents = list(enumerate(lines))
    config = LineMatchConfig(min_similarity)
    assert_same_rows(
        dedup_lines(frame(DOCUMENTS_SCHEMA, *documents), config),
        brute_force_dedup(documents, config),
    )


def test_short_common_phrase_does_not_trigger_rare_word_search(frame, monkeypatch):
    searched_counts = []
    original_with_rare_words = line_dedup._with_rare_words

    def spy_with_rare_words(lines, selected_lines, *args):
        searched_counts.append(selected_lines.count())
        return original_with_rare_words(lines, selected_lines, *args)

    monkeypatch.setattr(line_dedup, "_with_rare_words", spy_with_rare_words)
    # Synthetic lines that share a ten-word phrase, at a different offset in each line.
    lines = [
        f"{random_text(seed, seed)} {random_text(0, 10)} {random_text(100 + seed, 100 - seed)}"
        for seed in range(1, 100)
    ]
    assert_same_rows(
        dedup_lines(frame(DOCUMENTS_SCHEMA, *enumerate(lines))), enumerate(lines)
    )
    assert sum(searched_counts) == 0


def test_candidate_verification_stays_within_per_pass_disk_budget(frame, monkeypatch):
    joined_word_counts = []
    original_join = line_dedup.join_by_id

    def spy_join(pairs, lookup, *args):
        if "other_line" in lookup.columns:
            joined_word_counts.append(20 * pairs.count())
        return original_join(pairs, lookup, *args)

    monkeypatch.setattr(line_dedup, "join_by_id", spy_join)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PASS", 20_000)
    # Synthetic lines with the same 20 words, the last 10 in random order.
    suffixes = [
        random.Random(seed).sample(random_text(1, 10).split(), 10) for seed in range(80)
    ]
    documents = list(
        enumerate(" ".join([random_text(0, 10), *suffix]) for suffix in suffixes)
    )
    assert_same_rows(
        dedup_lines(frame(DOCUMENTS_SCHEMA, *documents)),
        brute_force_dedup(documents, LineMatchConfig()),
    )
    assert sum(joined_word_counts) > 50_000 and max(joined_word_counts) < 25_000


def test_hot_buckets_above_broadcast_limit(frame, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MOST_BROADCAST_BUCKETS", 0)
    # Synthetic variants of a long line. The last near-duplicate has every fifth word changed; the non-duplicate has one more edit.
    base = random_text(0, 600)
    near_duplicates = [replace_words(base, position) for position in range(100)] + [
        replace_words(base, *range(0, 600, 5), tag="y")
    ]
    non_duplicate = replace_words(base, 1, *range(2, 600, 5), tag="z")
    result = dedup_lines(
        frame(DOCUMENTS_SCHEMA, *enumerate([base, *near_duplicates, non_duplicate]))
    )
    assert_same_rows(
        result, enumerate([base, *[""] * len(near_duplicates), non_duplicate])
    )


def test_scalar_subquery_size_does_not_grow_with_corpus(frame, monkeypatch):
    dataframe_cls = type(frame(DOCUMENTS_SCHEMA))
    scalar_sizes = {}
    original_scalar = dataframe_cls.scalar

    def spy_scalar(df):
        scalar_sizes[num_lines] += len(df.first()[0])
        return original_scalar(df)

    monkeypatch.setattr(dataframe_cls, "scalar", spy_scalar)
    for num_lines in (10, 200):
        scalar_sizes[num_lines], documents = 0, [
            (seed, random_text(seed, 40)) for seed in range(num_lines)
        ]
        assert_same_rows(dedup_lines(frame(DOCUMENTS_SCHEMA, *documents)), documents)
    assert scalar_sizes[200] == scalar_sizes[10]


def test_rarest_words_are_not_recomputed_per_pass(spark, frame, monkeypatch):
    word_count = spark.sparkContext.accumulator(0)
    original_members = line_dedup._members
    counting_udf = udf(
        lambda words: word_count.add(len(words)) or words, "array<int>"
    ).asNondeterministic()
    monkeypatch.setattr(
        line_dedup,
        "_members",
        lambda lines: original_members(
            lines.withColumn("rarest", counting_udf("rarest"))
        ),
    )
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PASS", 1)
    # Synthetic lines that share their first half. Each allows 12 edits, so its 13 rarest words are used.
    documents = [
        (seed, f"{random_text(0, 30)} {random_text(seed, 30)}")
        for seed in range(1, 101)
    ]
    assert_same_rows(dedup_lines(frame(DOCUMENTS_SCHEMA, *documents)), documents)
    assert 0 < word_count.value <= 3 * 13 * len(documents)


def test_segment_search_does_not_shuffle_a_row_per_word(frame, monkeypatch):
    shuffled_row_counts = []
    original_search = line_dedup._meetings

    def spy_search(*args):
        shuffled_row_counts.append(count_shuffled_rows(original_search(*args)))
        return original_search(*args)

    monkeypatch.setattr(line_dedup, "_meetings", spy_search)
    lines = [random_text(seed, 100) for seed in range(500)]
    result = dedup_lines(
        frame(DOCUMENTS_SCHEMA, *enumerate([*lines, replace_words(lines[0], 7)]))
    )
    assert_same_rows(result, enumerate([*lines, ""]))
    assert 0 < sum(shuffled_row_counts) < 10 * len(lines)


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_skewed_passage_is_split_across_bins_without_losing_matches(
    frame, monkeypatch, most_broadcast
):
    max_bin_sizes = []
    original_neighbours = line_dedup._neighbours

    def spy_neighbours(runs, packing):
        max_bin_sizes.append(
            packing.pack(runs).groupBy("bin").count().agg(F.max("count")).first()[0]
        )
        return original_neighbours(runs, packing)

    monkeypatch.setattr(line_dedup, "_neighbours", spy_neighbours)
    monkeypatch.setattr(line_dedup, "_BIN_RUNS", 256)
    monkeypatch.setattr(line_dedup, "_MOST_BROADCAST_BUCKETS", most_broadcast)
    # Synthetic lines made of a shared passage and one unique word.
    lines = [
        f"{random_text(0, 11)} {random_text(seed, 1, vocabulary=10**9)}"
        for seed in range(2000)
    ]
    assert_same_rows(
        dedup_lines(frame(DOCUMENTS_SCHEMA, *enumerate(lines))),
        enumerate([lines[0], *[""] * 1999]),
    )
    assert max(max_bin_sizes) < 400


def test_matches_within_and_across_short_and_long_lines(frame):
    unique_lines, near_duplicates = [], []
    for size in (254, 255, 256, 257, 318, 320, 700):
        # Synthetic lines with the first fifth removed (a match), or with one more word removed (not a match).
        for num_deleted, target_lines in (
            (size // 5, near_duplicates),
            (size // 5 + 1, unique_lines),
        ):
            words = random_text(size * 1000 + num_deleted, size).split()
            unique_lines.append(" ".join(words))
            target_lines.append(" ".join(words[num_deleted:]))
    result = dedup_lines(
        frame(DOCUMENTS_SCHEMA, *enumerate(unique_lines + near_duplicates))
    )
    assert_same_rows(result, enumerate(unique_lines + [""] * len(near_duplicates)))


def test_tokenization_is_consistent_for_plain_text_and_special_characters(frame):
    chars = [
        char for char in [*map(chr, range(256)), *"—Ж語𐐀😀"] if not char.isdecimal()
    ]
    lines = [f" Ab{char}cd, Éf.{char}ß. " for char in chars]
    lines += [f"({line})" for line in lines]
    joined_tokens = array_join(tokenize_line(col("text"), LineMatchConfig()), "|")
    result = frame(DOCUMENTS_SCHEMA, *enumerate(lines)).select("doc_id", joined_tokens)
    assert_same_rows(result, enumerate("|".join(tokenize(line)) for line in lines))


def test_empty_input(frame):
    assert rows(dedup_lines(frame(DOCUMENTS_SCHEMA))) == []


@pytest.mark.parametrize("min_similarity", [0, 1.2])
def test_rejects_invalid_min_similarity(min_similarity):
    with pytest.raises(ValueError):
        LineMatchConfig(min_similarity)
