"""Two classifiers for categorical features, with models stored as plain tables.

Both are fitted from counts in a single scan, so they are non-iterative, deterministic and interpretable.
Scoring uses joins, so there is no limit on feature cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    min_by,
    negative,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

# Constant feature present in every row. It holds the fallback rule or the base log odds.
INTERCEPT_FEATURE = "_any_row"

# Smoothing pseudo-count of counterexamples per rule, so that a rule seen once does not get full confidence.
_UNCERTAINTY_FACTOR = 2

# Clip log odds so that a probability is never stored as exactly 0 or 1.
_LOG_ODDS_BOUND = 30.0


def fit_decision_list(
    training_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Fit one rule per ``feature`` and ``value``, with the most frequent label as ``prediction`` and a ``confidence``.

    Based on Yarowsky, "Decision Lists for Lexical Ambiguity Resolution" (1994). Null is treated as its own category.
    """
    counts_df = (
        _unpivot_features(training_df, [label_col], features)
        .groupBy("feature", "value", label_col)
        .count()
    )
    return counts_df.groupBy("feature", "value").agg(
        min_by(label_col, struct(negative("count"), label_col)).alias("prediction"),
        (F.max("count") / (F.sum("count") + _UNCERTAINTY_FACTOR)).alias("confidence"),
    )


def apply_decision_list(
    df: DataFrame, rules_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace the feature columns with the ``prediction`` and ``confidence`` of the most confident matching rule."""
    matched_df = _lookup_model_entries(
        df, features, rules_df, struct("confidence", "prediction")
    )
    best_rule = array_max("_entries")
    return matched_df.withColumns(
        {"prediction": best_rule["prediction"], "confidence": best_rule["confidence"]}
    ).drop("_entries")


def fit_evidence_weights(
    training_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a log-odds ``weight`` for a boolean label per ``feature`` and ``value``, with ``rows`` and ``hits`` counts.

    Each value's positive rate is shrunk toward the base rate, more strongly the less variance its feature
    explains. ``explained`` is the share of variance between the feature's values in excess of chance, so an
    uninformative feature gets weights near zero. Weights are additive, so features should not be redundant.
    """
    counts_df = _unpivot_features(training_df, [label_col], features).groupBy(
        "feature", "value"
    )
    counts_df = materialize(
        counts_df.agg(count("*").alias("rows"), count_if(label_col).alias("hits")),
        "counts",
    )
    feature_stats_df = (
        counts_df.groupBy("feature")
        .agg(
            expr("double(sum(rows)) AS n"),
            expr("double(sum(hits)) AS k"),
            expr("count(*) - 1 AS freedom"),
            expr(
                "double(sum(CAST(double(hits) * hits / rows AS decimal(28,8)))) AS fitted"
            ),
            expr("double(sum(CAST(rows AS decimal(18,0)) * rows)) AS squares"),
        )
        .selectExpr(
            "feature",
            "(k + 1) / (n + 2) AS base",
            "try_divide(fitted - k * k / n, k / n * (1 - k / n)) - freedom AS excess_chi_square",
            "least(greatest(try_divide(excess_chi_square, n - squares / n - freedom), 0), 0.5) AS explained",
        )
    )
    credibility = expr("rows * explained / (rows * explained + 1 - explained)")
    base_rate = col("base")
    smoothed_rate = base_rate + credibility * (col("hits") / col("rows") - base_rate)
    weight = when(col("feature") == INTERCEPT_FEATURE, _log_odds(base_rate)).otherwise(
        _log_odds(smoothed_rate) - _log_odds(base_rate)
    )
    # Safe to broadcast: there is only one row per feature.
    joined_df = counts_df.join(broadcast(feature_stats_df), "feature")
    return joined_df.select(*counts_df.columns, "explained", weight.alias("weight"))


def apply_evidence_weights(
    df: DataFrame, weights_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace the feature columns with a ``probability`` strictly between 0 and 1. Unseen values get zero weight."""
    log_odds = sum(
        zeroifnull(get("_entries", index)) for index in range(len(features) + 1)
    )
    clipped_log_odds = least(
        greatest(log_odds, lit(-_LOG_ODDS_BOUND)), lit(_LOG_ODDS_BOUND)
    )
    matched_df = _lookup_model_entries(df, features, weights_df, col("weight"))
    return matched_df.withColumn("probability", 1 / (1 + exp(-clipped_log_odds))).drop(
        "_entries"
    )


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return the mean negative log-likelihood of the observed labels."""
    likelihood = when(col(label_col), col(probability_col)).otherwise(
        1 - col(probability_col)
    )
    return avg(-log(likelihood))


def _unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    string_cols = [col(name).cast("string") for name in features]
    return df.unpivot(
        list(id_cols),
        [*string_cols, lit("").alias(INTERCEPT_FEATURE)],
        "feature",
        "value",
    )


def _lookup_model_entries(
    df: DataFrame, features: Sequence[str], model_df: DataFrame, entry: Column
) -> DataFrame:
    """Replace the feature columns with ``_entries``: the intercept, then each value's model entry (null if unseen)."""
    matched_df = df
    for name in features:
        entries_df = model_df.filter(col("feature") == name).select(
            col("value").alias(name), entry.alias("_entry")
        )
        matched_df = join_lookup(
            matched_df.withColumn(name, col(name).cast("string")),
            entries_df,
            [name],
            "left",
        )
        matched_df = matched_df.withColumn(name, col("_entry")).drop("_entry")
    intercept = (
        model_df.filter(col("feature") == INTERCEPT_FEATURE).select(entry).scalar()
    )
    return matched_df.withColumn("_entries", array(intercept, *features)).drop(
        *features
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
