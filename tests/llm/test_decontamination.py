"""Tests for detecting verbatim and reparameterised benchmark items in documents. The questions are synthetic."""

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} to school and {} cycles there. "
    "How much longer does {} need than {} if {} leaves home at the same time?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", "3 miles", "Ann", "Tom", "Ann", "he")),
    (2, random_text(2, 40)),
    (3, "name the largest moon of saturn"),
    (4, "yes or no"),
    (5, None),
    (None, random_text(6, 20)),
]


def test_detects_verbatim_and_reparameterised_questions(frame):
    long_item_words = BENCHMARK_ITEMS[1][1].split()
    expected = {
        BENCHMARK_ITEMS[0][1]: ([1], False),
        BENCHMARK_ITEMS[0][1].upper().replace(" ", "!!\n"): ([1], False),
        QUESTION_TEMPLATE.format(
            "Mary Lou", "1,250.5 metres", "Bo", "Mary Lou", "Bo", "she"
        ): ([1], True),
        QUESTION_TEMPLATE.format("Ida", "twelve km", "Bo", "Cy", "Dee", "she"): (
            [],
            False,
        ),
        " ".join(long_item_words[5:18]): ([2], False),
        " ".join(long_item_words[5:17]): ([], False),
        " ".join([*long_item_words[:9], "inserted", *long_item_words[9:18]]): (
            [2],
            False,
        ),
        f"Name the largest moon of Saturn. {random_text(7, 10**5)} {BENCHMARK_ITEMS[1][1]}": (
            [2, 3],
            False,
        ),
        "name the largest moon of": ([], False),
        "yes or no": ([], False),
        BENCHMARK_ITEMS[5][1]: ([None], False),
    }
    documents = [
        (doc_id, f"{random_text(doc_id + 50, 9)}. {text} {random_text(99, 9)}")
        for doc_id, text in enumerate(expected)
    ]
    result_df = find_contamination(
        frame(DOCUMENTS_SCHEMA, *documents),
        frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]),
    ).orderBy("doc_id")
    assert rows(result_df.select("contaminated", "item_ids", "reparameterised")) == [
        (bool(item_ids), item_ids, reparameterised)
        for item_ids, reparameterised in expected.values()
    ]


def test_handles_edge_cases_with_saturated_filter(frame, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    split_item_rows = [(1, "name the largest", 0), (2, "moon of saturn", 0)]
    clean_rows = [
        *split_item_rows,
        (3, None, 0),
        (4, "", None),
        *[(5, random_text(5, 50), 1)] * 2,
        (None, "nothing", 2),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1][1], 3),
        *[(5, BENCHMARK_ITEMS[2][1], 4)] * 2,
    ]
    documents_df = frame(
        f"{DOCUMENTS_SCHEMA}, doc int", *clean_rows, *contaminated_rows
    ).coalesce(1)
    assert_same_rows(
        drop_contaminated(documents_df, frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)),
        clean_rows,
    )


def test_empty_tables(frame):
    assert (
        rows(
            find_contamination(
                frame(DOCUMENTS_SCHEMA), frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert rows(
        find_contamination(frame(DOCUMENTS_SCHEMA, (1, "a")), frame(BENCHMARK_SCHEMA))
    ) == [(1, False, [], 0, False)]
