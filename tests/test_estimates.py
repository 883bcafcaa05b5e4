"""Tests for sketches, sampling and trained models, checked against exact results and held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators import sketches
from tallyhouse.operators.ranking import stratified_sample
from tallyhouse.operators.synonyms import learn_synonyms
from tallyhouse.plans.complaints import models, queries
from tallyhouse.plans.complaints.schema import FIELDS, ID, PRECINCT, STORED_SCHEMA, YEAR
from tallyhouse.plans.mortality import queries as mortality
from tallyhouse.plans.mortality.reports import MEASURES
from tallyhouse.plans.users import queries as users
from tallyhouse.sources.datasets import read_dataset
from tests.brute_force import parse_number, strip, whole
from tests.helpers import assert_same_rows, rows, read_dataset_rows
from tests.odd_data import make_complaint


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def value_counts(data_dir):
    complaints = read_dataset_rows(data_dir, "complaints")
    return {
        name: Counter(row[name] for row in complaints if row[name] is not None)
        for name in FIELDS
    }


def test_approx_distinct(spark, any_dir):
    exact_counts = value_counts(any_dir)
    estimates = rows(queries.approx_distinct(spark, any_dir))
    assert sorted(name for name, _, _ in estimates) == sorted(FIELDS)
    for name, non_null_count, estimate in estimates:
        assert estimate <= non_null_count == exact_counts[name].total() and bool(
            estimate
        ) == bool(non_null_count)
        assert estimate == pytest.approx(len(exact_counts[name]), rel=0.05, abs=2)


def test_approx_frequent_values(spark, any_dir):
    result = rows(queries.approx_frequent_values(spark, any_dir))
    for name, counts in value_counts(any_dir).items():
        total = counts.total()
        estimates = {
            value: estimate
            for column, value, estimate, size in result
            if (column, size) == (name, total)
        }
        assert {value for value in counts if counts[value] >= 0.002 * total} <= set(
            estimates
        )
        assert all(
            counts[value] >= 0.001 * total >= abs(estimates[value] - counts[value])
            for value in estimates
        )


def test_approx_ids_by_period(spark, any_dir):
    ids_by_group = defaultdict(list)
    for row in read_dataset_rows(any_dir, "complaints"):
        precinct = whole(row[PRECINCT])
        year = whole(row[YEAR])
        group_keys = [
            ("precinct_year", precinct, year),
            ("precinct", precinct, None),
            ("year", None, year),
            ("total", None, None),
        ]
        for group in group_keys if row[ID] is not None else []:
            ids_by_group[group].append(row[ID])
    result = rows(queries.approx_ids_by_period(spark, any_dir))
    assert {row[:3]: row[3] for row in result} == {
        group: len(ids) for group, ids in ids_by_group.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(ids_by_group[row[:3]])), rel=0.05, abs=2)
        for row in result
    )


def test_approx_quantiles(spark, any_dir):
    values = defaultdict(list)
    for row in read_dataset_rows(any_dir, "mortality_records"):
        for name in MEASURES:
            if parse_number(row[name]) is not None:
                values[row["report_year"], name].append(parse_number(row[name]))
    result = rows(mortality.approx_quantiles(spark, any_dir))
    assert {row[:3] for row in result} == {
        (*group, percentile) for group in values for percentile in (1, 25, 50, 75, 99)
    }
    for year, name, percentile, count, estimate in result:
        sorted_values = sorted(values[year, name])
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert count == len(sorted_values) and any(
            abs(rank - count * percentile / 100) <= count / 100 + 1 for rank in ranks
        )


def test_review_sample(spark, any_dir):
    rows_by_position = {
        row["row_pos"]: row for row in read_dataset_rows(any_dir, "complaints")
    }
    category_sizes = Counter(
        strip(row["offense_category"]) for row in rows_by_position.values()
    )
    sample = rows(queries.review_sample(spark, any_dir))
    assert {row[:3] for row in sample} == {
        (c, n + 1, size)
        for c, size in category_sizes.items()
        for n in range(min(size, 25))
    }
    assert len({row[3] for row in sample}) == len(sample)
    for category, _, _, position, complaint_id, motive in sample:
        row = rows_by_position[position]
        assert category == strip(row["offense_category"])
        assert (complaint_id, motive) == (row[ID], row["bias_motive_description"])


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(20_000).selectExpr("id DIV 100 AS g", "id")

    def sample_ids(source_df, seed):
        return {
            row.id
            for row in stratified_sample(source_df, ["g"], "id", 25, seed).collect()
        }

    sample = sample_ids(df, 1)
    assert sample == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)
    assert all(
        420 < count < 580
        for count in Counter(position % 100 // 10 for position in sample).values()
    )


def test_stratified_sample_falls_back_to_all_rows_with_too_few_candidates(
    spark, monkeypatch
):
    df = spark.range(2000).selectExpr("id % 3 AS g", "id")
    expected = rows(stratified_sample(df, ["g"], "id", 25, 1))
    monkeypatch.setattr("tallyhouse.operators.ranking._CANDIDATES_PER_DRAW", 0.5)
    assert_same_rows(stratified_sample(df, ["g"], "id", 25, 1), expected)


def test_category_imputation_is_as_accurate_as_mode_per_motive_baseline(
    spark, sample_dir, warehouse
):
    counts_by_motive = defaultdict(Counter)
    held_out = {}
    for row in read_dataset_rows(sample_dir, "complaints"):
        motive, category = (
            strip(row[name]) or None
            for name in ("bias_motive_description", "offense_category")
        )
        if category and whole(row[YEAR]) is not None and whole(row[YEAR]) < 2025:
            counts_by_motive[motive][category] += 1
        else:
            held_out[row["row_pos"]] = (motive, category)
    overall_counts = sum(counts_by_motive.values(), Counter())
    labeled = [(motive, category) for motive, category in held_out.values() if category]
    baseline_accuracy = sum(
        (counts_by_motive[m] or overall_counts).most_common(1)[0][0] == category
        for m, category in labeled
    ) / len(labeled)

    complaints_df = read_dataset(spark, sample_dir, "complaints")
    result = rows(models.impute_category(complaints_df, warehouse))
    assert {row[:2] for row in result} == {
        (position, category) for position, (_, category) in held_out.items()
    }
    assert all(
        predicted in overall_counts and 0 < confidence < 1
        for _, _, predicted, confidence in result
    )
    accuracy = sum(category == predicted for _, category, predicted, _ in result) / len(
        labeled
    )
    assert accuracy >= baseline_accuracy - 0.01
    assert_same_rows(
        warehouse.table("category_model/accuracy").read(), [(len(labeled), accuracy)]
    )

    unlabeled_df = complaints_df.repartition(3).selectExpr(
        "* EXCEPT (offense_category)", "'' AS offense_category"
    )
    predictions = rows(
        models.predict_category(
            unlabeled_df, warehouse.table("category_model/rules").read()
        )
    )
    assert {(row[0], *row[2:]) for row in result} <= {
        (row[0], *row[2:]) for row in predictions
    }


def test_arrest_model_beats_per_offense_rate_baseline(spark, sample_dir, warehouse):
    training_labels, held_out = defaultdict(list), {}
    for row in read_dataset_rows(sample_dir, "complaints"):
        offense, arrested = strip(row["offense_description"]), bool(
            strip(row["arrest_id"])
        )
        year = whole(row[YEAR]) or 0
        if 2000 <= year <= 2024:
            training_labels[offense].append(arrested)
        elif 2025 <= year <= 2100:
            held_out[row["row_pos"]] = (offense, arrested)

    def log_loss(predictions):
        return -sum(
            math.log(probability if arrested else 1 - probability)
            for arrested, probability in predictions
        ) / len(held_out)

    arrest_rates = {
        offense: (sum(training_labels[offense]) + 1)
        / (len(training_labels[offense]) + 2)
        for offense, _ in set(held_out.values())
    }
    baseline_loss = log_loss(
        (arrested, arrest_rates[offense]) for offense, arrested in held_out.values()
    )
    complaints_df = read_dataset(spark, sample_dir, "complaints")
    result = rows(models.model_arrests(complaints_df, warehouse))
    assert {row[:2] for row in result} == {
        (position, arrested) for position, (_, arrested) in held_out.items()
    }
    model_loss = log_loss(row[1:] for row in result)
    assert model_loss < baseline_loss
    assert_same_rows(
        warehouse.table("arrest_model/log_loss").read(),
        [(len(held_out), model_loss, baseline_loss)],
    )
    assert sorted(
        rows(models.model_arrests(complaints_df.repartition(3), warehouse))
    ) == sorted(result)


def test_models_handle_empty_training_set(frame, warehouse):
    held_out_df = frame(
        STORED_SCHEMA,
        make_complaint(1, complaint_year_number="2025", offense_category="x"),
    )
    assert rows(models.impute_category(held_out_df, warehouse)) == [
        (1, "x", None, None)
    ]
    assert rows(models.model_arrests(held_out_df, warehouse)) == [(1, False, 0.5)]


def test_probability_stays_below_one_with_single_class_training_data(frame, warehouse):
    complaints = [
        make_complaint(
            n, complaint_year_number=str(2020 + n), arrest_id="a", month_number=str(n)
        )
        for n in range(6)
    ]
    [(_, _, probability)] = rows(
        models.model_arrests(frame(STORED_SCHEMA, *complaints), warehouse)
    )
    assert 0.5 < probability < 1


def test_synonyms_merge_rare_variants_but_not_frequent_similar_names(frame):
    # The misspellings are synthetic.
    counts = {
        "Northmark": 200,
        "Nortmark": 10,
        "Notmark": 1,
        "Northmrak": 1,
        " NORTHMARK": 2,
        "Sorthmark": 150,
    }
    counts |= {
        "Peru": 500,
        "Pery": 3,
        "Pru": 1,
        "Prue": 1,
        "Ireland": 5000,
        "Iceland": 900,
        "US": 90,
        "UK": 1,
    }
    counts |= {
        "Long" * 99: 20,
        "Long" * 99 + "s": 1,
        "new  Vale": 1,
        "New Vale": 3,
        " ": 1,
        None: 1,
    }
    df = frame(
        "country string",
        *((name,) for name, count in counts.items() for _ in range(count)),
    )
    synonyms = {row.spelling: row for row in learn_synonyms(df, "country").collect()}
    assert {name: row.row_count for name, row in synonyms.items()} == counts
    merged = {
        name: (row.canonical, row.match_kind)
        for name, row in synonyms.items()
        if row.match_kind != "canonical"
    }
    assert merged == {
        **dict.fromkeys(
            ["Nortmark", "Notmark", "Northmrak"], ("Northmark", "misspelling")
        ),
        **dict.fromkeys(["Pery", "Pru", "Prue"], ("Peru", "misspelling")),
        "Long" * 99 + "s": ("Long" * 99, "misspelling"),
        " NORTHMARK": ("Northmark", "case_or_padding"),
        "new  Vale": ("New Vale", "case_or_padding"),
        **dict.fromkeys([" ", None], (None, "missing")),
    }


def test_country_synonyms_match_brute_force_pairwise_comparison(spark, sample_dir):
    synonyms = [
        row
        for row in rows(users.learn_country_synonyms(spark, sample_dir))
        if row[1] is not None
    ]
    frequencies = Counter()
    for spelling, _, count, _ in synonyms:
        frequencies[spelling.strip().lower()] += count
    deletion_variants = {
        name: {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}
        for name in frequencies
    }

    def resolve_canonical(name):
        count, best_match = max(
            (frequencies[other], other)
            for other in frequencies
            if deletion_variants[name] & deletion_variants[other]
        )
        return (
            resolve_canonical(best_match)
            if frequencies[name]
            <= min(count / 5, count / 50 + 3 * (count / 50) ** 0.5 + 1)
            else name
        )

    assert any(match_kind == "misspelling" for *_, match_kind in synonyms)
    assert [row[1].lower() for row in synonyms] == [
        resolve_canonical(row[0].strip().lower()) for row in synonyms
    ]


def test_merging_countries_preserves_user_count(spark, any_dir):
    totals = defaultdict(Counter)
    for spelling, country, count, _ in rows(
        users.learn_country_synonyms(spark, any_dir)
    ):
        totals[country].update(
            users=count, spellings=1, moved=count * (spelling != country)
        )
    expected = [
        (country, total["users"], total["spellings"], total["moved"])
        for country, total in totals.items()
    ]
    assert_same_rows(users.by_merged_country(spark, any_dir), expected)
    assert sum(row[1] for row in expected) == users.register(spark, any_dir).count()


def test_sketches_stay_accurate_at_capacity_with_multi_level_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    num_rows = 600_000
    label_expr = "CASE WHEN id % 500 = 0 THEN 'frequent' WHEN id < 599 THEN 'rare' ELSE string(id) END AS label"
    df = spark.range(0, num_rows, 1, 12).selectExpr("double(id) AS value", label_expr)
    estimates = [estimate for _, _, estimate in rows(sketches.approx_distinct(df))]
    assert estimates == pytest.approx([num_rows, num_rows], rel=0.03)
    [(_, value, count, _)] = rows(sketches.approx_frequent_values(df))
    assert value == "frequent" and count == pytest.approx(
        num_rows / 500, abs=num_rows / 1000
    )
    quantiles = [
        row.estimate
        for row in sketches.approx_quantiles(df, [], ["value"], [1, 50, 99]).collect()
    ]
    assert quantiles == pytest.approx(
        [num_rows * 0.01, num_rows * 0.5, num_rows * 0.99], abs=num_rows / 200
    )
