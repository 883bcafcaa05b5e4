"""Tests for quality classifier accuracy on held-out labels and the effect of site reputation."""

import numpy as np
import pytest

from tallyhouse.llm.logistic import LinearModel
from tallyhouse.llm.quality import (
    TextClassifier,
    drop_low_quality,
    score_quality,
    extract_text_features,
    train_text_classifier,
    with_site_rates,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, random_text

URL_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, host string, path string"
NO_CUES = np.empty(0, np.uint64)


def make_uppercase_penalty_model():
    """Return a classifier with log odds of 4 for lowercase text, -4 for uppercase and 0 for an even mix."""
    weights = np.zeros(extract_text_features([], NO_CUES).shape[1])
    weights[0] = -8
    return TextClassifier(NO_CUES, LinearModel(weights, 4.0), 0.0)


def test_held_out_accuracy(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "*", "quality = 1 AND toxic = 0 AS good"
    )
    classifier = train_text_classifier(documents, labels.filter("doc_id % 4 > 0"))
    scored = (
        score_quality(documents, classifier, "source", "lang")
        .drop("quality")
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        rows(
            scored.filter("doc_id % 4 = 0")
            .selectExpr("good", "int(keep)")
            .groupBy("good")
            .avg()
        )
    )
    assert keep_rates[True] >= 0.95 and keep_rates[False] <= 0.2


def test_site_reputation_only_decides_borderline_documents(frame):
    sites = [
        ("good", "/", "abcd"),
        ("spam", "/", "ABCD"),
        ("mixed", "/docs", "abcd"),
        ("mixed", "/ads", "ABCD"),
    ]
    background_docs = [(0, text, host, path) for host, path, text in sites] * 20
    cases = {
        ("abCD", "good", "/"): True,
        ("abCD", "good", "/new"): True,
        ("abCD", "spam", "/new"): False,
        ("abCD", "mixed", "/docs"): True,
        ("abCD", "mixed", "/ads"): False,
        ("abcd", "spam", "/"): True,
    }
    documents = frame(
        URL_DOCUMENTS_SCHEMA,
        *background_docs,
        *((doc_id, *case) for doc_id, case in enumerate(cases, 1)),
    )
    scored = (
        score_quality(documents, make_uppercase_penalty_model(), "host", "path")
        .filter("doc_id > 0")
        .orderBy("doc_id")
    )
    assert [row.keep for row in scored.collect()] == list(cases.values())


def test_small_site_rates_shrink_towards_corpus_mean(frame):
    sites = [
        ("good", 1.0, 150),
        ("fair", 0.5, 100),
        ("large", 0.0, 50),
        ("small", 0.0, 3),
        (None, 0.0, 1),
    ]
    quality_rows = [
        (host, "/", quality)
        for host, quality, num_docs in sites
        for _ in range(num_docs)
    ]
    result = with_site_rates(
        frame("host string, path string, text_quality double", *quality_rows)
    )
    rates = dict(rows(result.select("host", "host_rate")))
    assert (
        rates["large"] < 0.05 < rates["small"] < rates[None] == pytest.approx(201 / 306)
    )


def test_edge_case_rows_and_column_name_collisions(frame):
    expected = [
        (1, None, None, None, 1),
        (None, "", "a", None, 2),
        *[(2, random_text(1, 10**5), "a", "b", 3)] * 2,
    ]
    documents = frame(
        f"{URL_DOCUMENTS_SCHEMA}, keep int",
        *expected,
        (None, "LOUD", "a", "b", 4),
        (2, "NOISE", None, "b", 5),
    )
    assert_same_rows(
        drop_low_quality(documents, make_uppercase_penalty_model(), "host", "path"),
        expected,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b a b", "", "É 12 $$"]
    assert extract_text_features(texts, NO_CUES).tolist() == [
        extract_text_features([text], NO_CUES)[0].tolist() for text in texts
    ]


def test_missing_labels_and_empty_input(frame):
    documents = frame(URL_DOCUMENTS_SCHEMA, (1, "ANYTHING", "a", "b"))
    classifier = train_text_classifier(
        documents, frame("doc_id bigint, good boolean", (1, None), (None, False))
    )
    assert rows(
        score_quality(documents, classifier, "host", "path").select("keep")
    ) == [(True,)]
    assert (
        rows(score_quality(frame(URL_DOCUMENTS_SCHEMA), classifier, "host", "path"))
        == []
    )
