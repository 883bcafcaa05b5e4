"""Models for the two most frequently missing fields: the offense category and the arrest id.

Both are trained on the years before ``holdout_year`` and evaluated on the rows from that year onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from tallyhouse.functions.numbers import to_whole_number
from tallyhouse.functions.text import strip, strip_to_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.models import (
    apply_decision_list,
    apply_evidence_weights,
    fit_decision_list,
    fit_evidence_weights,
    log_loss,
)
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.schema import (
    MONTH,
    POSITION,
    YEAR_RANGE,
    complaint_year,
    parse_precinct,
)
from tallyhouse.sources.tables import Warehouse

CATEGORY_FOLDER = "category_model"
ARREST_FOLDER = "arrest_model"

CATEGORY_FEATURES = (
    "bias_motive_description",
    "offense_description",
    "pd_code_description",
    "law_code_category_description",
)
# Law category, borough, county and offense category are largely redundant with these and would be double-counted.
ARREST_FEATURES = ("offense", "motive", "precinct", "month")


def impute_category(
    complaints: DataFrame, warehouse: Warehouse, holdout_year: int = 2025
) -> DataFrame:
    """Train the offense category model and predict the category of every row outside the training set.

    Writes the ``rules``, the ``predictions`` and their ``accuracy`` on the labelled holdout rows.
    """
    has_label = isnotnull(strip_to_null("offense_category"))
    split_df = with_columns_evaluated_once(
        complaints,
        _learned=has_label & coalesce(complaint_year() < holdout_year, lit(False)),
    )
    rules = fit_decision_list(
        _build_category_features(split_df.filter("_learned")),
        CATEGORY_FEATURES,
        "known_category",
    )
    rules = warehouse.table(f"{CATEGORY_FOLDER}/rules").replace(rules)

    predictions = predict_category(split_df.filter("NOT _learned"), rules)
    predictions = warehouse.table(f"{CATEGORY_FOLDER}/predictions").replace(predictions)
    accuracy = predictions.selectExpr(
        "count(known_category) AS held_out_rows",
        "avg(int(known_category = predicted_category)) AS accuracy",
    )
    warehouse.table(f"{CATEGORY_FOLDER}/accuracy").replace(accuracy)
    return predictions


def predict_category(complaints: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict categories from saved rules. A row's known category is returned but not used as a feature."""
    predictions = apply_decision_list(
        _build_category_features(complaints), rules, CATEGORY_FEATURES
    )
    return predictions.withColumnRenamed("prediction", "predicted_category")


def model_arrests(
    complaints: DataFrame, warehouse: Warehouse, holdout_year: int = 2025
) -> DataFrame:
    """Train a model of whether a complaint has an arrest id, and score the holdout years.

    Writes the ``weights``, the ``predictions`` and the ``log_loss`` of both the model and a baseline, the smoothed
    rate per offense. If arrest ids were missing at random, every feature's ``explained`` share would be near zero.
    """
    with_year = with_columns_evaluated_once(complaints, _year=complaint_year())
    train_df = with_year.filter(col("_year").between(YEAR_RANGE[0], holdout_year - 1))
    weights = fit_evidence_weights(
        _build_arrest_features(train_df), ARREST_FEATURES, "has_arrest"
    )
    weights = warehouse.table(f"{ARREST_FOLDER}/weights").replace(weights)

    predictions = predict_arrest(
        with_year.filter(col("_year").between(holdout_year, YEAR_RANGE[1])), weights
    )
    predictions = warehouse.table(f"{ARREST_FOLDER}/predictions").replace(predictions)
    losses = predictions.agg(
        count("*").alias("held_out_rows"),
        log_loss("has_arrest", "probability").alias("log_loss"),
        log_loss("has_arrest", "baseline").alias("baseline_log_loss"),
    )
    warehouse.table(f"{ARREST_FOLDER}/log_loss").replace(losses)
    return predictions.drop("baseline")


def predict_arrest(complaints: DataFrame, weights: DataFrame) -> DataFrame:
    """Score complaints with saved weights, adding ``probability`` and the offense's arrest rate as ``baseline``."""
    rates = weights.filter("feature = 'offense'").selectExpr(
        "value AS offense", "(hits + 1) / (rows + 2) AS baseline"
    )
    features_df = join_lookup(
        _build_arrest_features(complaints), rates, ["offense"], "left"
    )
    return apply_evidence_weights(
        features_df.fillna({"baseline": 0.5}), weights, ARREST_FEATURES
    )


def _build_category_features(complaints: DataFrame) -> DataFrame:
    features = [strip_to_null(name).alias(name) for name in CATEGORY_FEATURES]
    return complaints.select(
        POSITION, strip_to_null("offense_category").alias("known_category"), *features
    )


def _build_arrest_features(complaints: DataFrame) -> DataFrame:
    input_cols = {
        "has_arrest": isnotnull(strip_to_null("arrest_id")),
        "offense": strip("offense_description"),
        "motive": strip("bias_motive_description"),
        "precinct": parse_precinct(),
        "month": to_whole_number(MONTH),
    }
    return with_columns_evaluated_once(complaints, **input_cols).select(
        POSITION, *input_cols
    )
