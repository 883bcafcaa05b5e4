"""Tests for the summaries and checksums that queries compute from operator output, using the smallest stored corpus."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tests.helpers import assert_same_rows, rows, read_dataset_rows
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_personal_data import base_spans
from tests.llm.test_simhash_dedup import plain_fingerprint


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] for row in read_dataset_rows(corpus_dir, "documents")
    }


def test_personal_data_report(spark, corpus_dir, texts):
    def summarize_spans(spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (serialized.count(kind) for kind in ("email", "ip", "card", "phone"))
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    expected = [
        (doc_id, *summarize_spans(base_spans(text))) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.personal_data_report(spark, corpus_dir).drop("spans"), expected
    )


def test_contamination_report(spark, corpus_dir, texts):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_dataset_rows(corpus_dir, "benchmark")
    }
    expected = {
        doc_id: [
            item_id for item_id in sorted(items) if items[item_id] in normalize(text)
        ]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            rows(
                queries.contamination_report(spark, corpus_dir).select(
                    "doc_id", "item_ids"
                )
            )
        )
        == expected
    )


def test_simhash_groups(spark, corpus_dir, texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.simhash_groups(spark, corpus_dir).drop("component_id"), expected
    )


def test_packed_documents(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in pieces
        ]
    packed = rows(queries.packed_documents(spark, corpus_dir))
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        len({row[5] for row in packed})
        <= math.ceil(sum(row[3] for row in packed) / 2048) + 1
    )
