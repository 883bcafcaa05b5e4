"""End-to-end tests for the corpus pipeline on synthetic documents."""

import random
import textwrap

import pytest

import corpus_pipeline
from tallyhouse.sources import scratch
from tests.helpers import rows
from tests.llm.helpers import replace_words, random_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, length string"
LEAK = random_text(900, 30)
FOOTER = random_text(901, 12)


def make_document(doc_id, text):
    return doc_id, text, "en", None, len(text or ""), "extra"


@pytest.fixture
def folder(frame, tmp_path):
    def write_inputs(documents, labels):
        frame(DOCUMENTS_SCHEMA, *documents).coalesce(2).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("doc_id bigint, quality int, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame("item_id bigint, text string", (1, LEAK)).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_output(spark, folder):
    clean_docs = [
        make_document(doc_id, f"{random_text(doc_id, 20 + 9 * doc_id)}\n{FOOTER}")
        for doc_id in range(30)
    ]
    # Synthetic low-quality documents: text with symbols between the words.
    low_quality_docs = [
        make_document(doc_id, random_text(doc_id, 80).replace(" ", "$$$ "))
        for doc_id in range(30, 40)
    ]
    edge_case_docs = [
        make_document(40, random_text(40, 3000)),
        # Line dedup misses this copy because its line breaks differ, but its fingerprint still matches.
        make_document(41, textwrap.fill(random_text(40, 3000), 300)),
        make_document(42, f"{random_text(42, 60)} {LEAK}"),
        make_document(43, None),
        make_document(44, clean_docs[3][1]),
        make_document(None, random_text(45, 50)),
    ]
    labels = [
        (doc_id, int(doc_id not in range(30, 40)), 0)
        for doc_id in [*range(0, 41, 2), 43]
    ]
    data_dir = folder(
        [*clean_docs, clean_docs[5], *low_quality_docs, *edge_case_docs], labels
    )

    docs, stage_texts = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == (docs := spark.read.parquet(f"{data_dir}/{name}")).dtypes
        stage_texts.append(dict(rows(docs.select("doc_id", "text"))))
    after_quality, after_line_dedup, after_doc_dedup, after_decontamination = (
        stage_texts
    )
    assert (
        set(after_quality)
        == set(after_line_dedup)
        == {*range(30), *range(40, 45), None}
    )
    assert [
        doc_id for doc_id, text in after_line_dedup.items() if FOOTER in (text or "")
    ] == [0]
    assert set(after_line_dedup) - set(after_doc_dedup) == {41, 44} and set(
        after_doc_dedup
    ) - set(after_decontamination) == {42}
    assert (
        docs.count() == len(after_decontamination)
        and docs.filter("n_chars <> length(text)").isEmpty()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == set(after_decontamination)


def test_line_dedup_removes_near_duplicate_lines(spark, frame):
    rng, originals, edited = random.Random(0), [], []
    for size in range(20, 101, 20):
        for percent in (5, 10, 15, 20):
            # Synthetic lines, plus copies with this percentage of their words replaced.
            originals.append(random_text(100 * size + percent, size))
            edited.append(
                replace_words(
                    originals[-1], *rng.sample(range(size), size * percent // 100)
                )
            )
    original_doc = make_document(1, "\n".join(originals))
    edited_doc = make_document(2, "\n".join([*edited, FOOTER]))
    result = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, frame(DOCUMENTS_SCHEMA, original_doc, edited_doc), ""
    )
    assert rows(result.orderBy("doc_id")) == [original_doc, make_document(2, FOOTER)]


def test_line_dedup_leaves_only_removals_in_scratch_storage(
    spark, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    docs = frame(
        DOCUMENTS_SCHEMA,
        make_document(1, LEAK),
        make_document(2, f"{replace_words(LEAK, 3)}\n{FOOTER}"),
    )
    result = dict(corpus_pipeline.STAGES)["line_dedup"](spark, docs, "")
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["removals"]
    assert rows(result.orderBy("doc_id")) == [
        make_document(1, LEAK),
        make_document(2, FOOTER),
    ]


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, folder, monkeypatch, tmp_path_factory
):
    scratch_dir = tmp_path_factory.mktemp("shared")
    snapshots = []

    def list_stage_outputs():
        return [path.name.split("-")[0] for path in scratch_dir.iterdir()]

    def spy_stage(spark, docs, data_dir):
        snapshots.append(list_stage_outputs())
        return docs

    monkeypatch.setattr(scratch, "shared_root", lambda _: str(scratch_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_stage) for name in ("first", "second", "third")],
    )
    assert rows(corpus_pipeline.run(spark, folder([make_document(1, LEAK)], []))) == [
        make_document(1, LEAK)
    ]
    assert [*snapshots, list_stage_outputs()] == [[], ["first"], ["second"], ["third"]]


def test_empty_input(spark, folder):
    assert rows(corpus_pipeline.run(spark, folder([], []))) == []
