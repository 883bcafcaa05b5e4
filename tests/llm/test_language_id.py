"""Tests for compression-based language identification."""

import zlib

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import identify_languages, train_dictionaries
from tests.helpers import rows, read_dataset_rows
from tests.llm.helpers import DOCUMENTS_SCHEMA

ENGLISH = (
    "the children were walking through their garden while another neighbour watched"
)
GERMAN = "die kinder gingen durch ihren garten während ein anderer nachbar zuschaute"
LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_dataset_rows(sample_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_handles_edge_cases_ties_and_low_margins(frame):
    dictionaries = train_dictionaries(
        frame(
            LABELLED_SCHEMA, (ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("x", None)
        )
    )
    expected = {
        "THROUGH!! ANOTHER!! NEIGHBOUR": ("en", "en"),
        f"{ENGLISH} " + f"{GERMAN} " * 5000: ("de", "de"),
        "文字": ("de", "und"),
        "12 34 !": ("und", "und"),
        "": ("und", "und"),
        None: ("und", "und"),
    }
    texts = [*expected, *expected]
    result_df = identify_languages(
        frame(f"{DOCUMENTS_SCHEMA}, margin int", *((None, text, 1) for text in texts)),
        dictionaries,
    )
    assert rows(result_df.select("closest", "language")) == [
        expected[text] for text in texts
    ]


def test_empty_tables(frame):
    dictionaries = train_dictionaries(frame(LABELLED_SCHEMA))
    assert rows(
        identify_languages(frame(DOCUMENTS_SCHEMA, (1, ENGLISH)), dictionaries)
    ) == [(1, "und", 0.0, "und")]
    assert rows(identify_languages(frame(DOCUMENTS_SCHEMA), dictionaries)) == []
