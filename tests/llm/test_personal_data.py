"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.personal_data import (
    find_personal_data,
    fit_label_model,
    redact_personal_data,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, uses_python_udf


def base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes(frame):
    rng = random.Random(0)
    fragments = [
        "a@b.cd",
        "_x@y.z",
        "4111 1111 1111 1111",
        "10.0.0.0255",
        "1.2.3.256",
        "+1 (555) 010-4477",
        *"😀é .-+@7\n",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(150)]
    texts += [None, "", "7" * 5_000 + " é a@b" + ".c" * 20_000, "😀 1.2.3.4, " * 3_000]
    result = find_personal_data(frame(DOCUMENTS_SCHEMA, *enumerate(texts)))
    actual = {
        doc_id: [span[:3] for span in spans if span.base]
        for doc_id, spans in rows(result)
    }
    assert actual == dict(enumerate(map(base_spans, texts)))
    assert not uses_python_udf(result)


def test_redacts_classifier_spans_and_preserves_other_text(frame):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    expected = {
        "Write to ann@example.org or call 555-010-4477.": "Write to [EMAIL] or call [PHONE].",
        "It was signed by Maria Quill, born 1984-02-29.": "It was signed by [NAME], born [BIRTHDATE].",
        f'token = "{key}"; SSN 123-45-6789': 'token = "[SECRET]"; SSN [SSN]',
        "ship to 12 Quince Street": "ship to [ADDRESS]",
        "from 1.2.3.4@example.org": "from [EMAIL]",
    }
    clean_texts = [
        f"commit {key} of 2020-01-31",
        "the General Public License",
        "order 1234567890123456",
        "Der Der Der",
    ]
    expected |= {text: text for text in [*clean_texts, "", None]}
    documents = [
        (None if i == 2 else i % 3, text) for i, text in enumerate(expected)
    ] * 2
    documents_df = frame(
        f"{DOCUMENTS_SCHEMA}, spans int", *((*row, 5) for row in documents)
    )
    assert_same_rows(
        redact_personal_data(documents_df),
        [(doc_id, expected[text], 5) for doc_id, text in documents],
    )


def test_label_model_recovers_accuracies_without_ground_truth(frame):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.75, 0.6, 0.55])
    true_labels = rng.choice([1, -1], size=(4000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((4000, 6)) < accuracies, true_labels, -true_labels) * (
        rng.random((4000, 6)) < 0.9
    )
    model = fit_label_model(frame("votes array<int>", *zip(votes.tolist())))
    assert model.accuracies == pytest.approx(accuracies, abs=0.06)


def test_empty_input(frame):
    assert rows(find_personal_data(frame(DOCUMENTS_SCHEMA))) == []
