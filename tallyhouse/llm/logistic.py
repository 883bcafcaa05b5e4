"""Logistic regression fitted on a bounded sample and applied to every row as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    exp,
    from_json,
    lit,
    pmod,
    transform,
    xxhash64,
)

NUM_BUCKETS = 2**16


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def probability(self, buckets: Column) -> Column:
        """Return a Spark expression for the predicted probability, given an array of active feature indices."""
        weights = from_json(
            lit(json.dumps(self.weights.round(6).tolist())), "array<double>"
        )
        return sigmoid(
            aggregate(
                buckets, lit(self.intercept), lambda acc, bucket: acc + weights[bucket]
            )
        )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def hash_features(features: Column) -> Column:
    """Hash an array of feature names to distinct bucket indices."""
    return array_distinct(
        transform(features, lambda name: pmod(F.hash(name), NUM_BUCKETS))
    )


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``keys``, prefiltering so that only likely rows are shuffled."""
    key_hash = xxhash64(*keys)
    expected_rank = (key_hash / 2.0**64 + 0.5) * df.count()
    return df.filter(expected_rank <= 2 * size + 100).orderBy(key_hash).limit(size)


def fit_hashed_logistic(
    examples: DataFrame, max_examples: int, penalty: float = 1.0
) -> LinearModel:
    """Fit a model to rows with ``buckets`` from :func:`hash_features` and a ``target`` between 0 and 1.

    Targets are first averaged over rows with identical features, then at most ``max_examples`` rows are collected.
    """
    distinct_examples = examples.groupBy("buckets").agg(avg("target").alias("target"))
    sample = bounded_sample(distinct_examples, max_examples, "buckets").collect()
    rows = np.array(
        [row for row, example in enumerate(sample) for _ in example.buckets], np.intp
    )
    columns = np.array(
        [bucket for example in sample for bucket in example.buckets], np.intp
    )
    targets = np.array([example.target for example in sample])
    return fit_logistic(
        rows, columns, np.ones(len(rows)), targets, NUM_BUCKETS, penalty
    )


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    penalty: float,
) -> LinearModel:
    """Minimize log loss plus ``penalty / 2`` times the squared weights, given a sparse feature matrix in COO format.

    Uses Newton's method with conjugate gradients (Newton-CG). The intercept is also regularized, so it stays finite
    when all targets are the same. With no examples, every predicted probability is 0.5.
    """
    num_examples = len(targets)
    active_features, columns = np.unique(
        np.append(columns, np.full(num_examples, num_features)), return_inverse=True
    )
    rows, values = np.append(rows, np.arange(num_examples)), np.append(
        values, np.ones(num_examples)
    )

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], num_examples)

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], len(active_features))

    def loss(weights: np.ndarray) -> float:
        margin = matvec(weights)
        return (
            np.sum(np.logaddexp(0, margin) - targets * margin)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(len(active_features))
    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -matvec(weights)))
        residual = transpose_matvec(targets - predicted) - penalty * weights
        step = np.zeros(len(active_features))
        direction = residual
        cg_tolerance = residual @ residual / 100
        if cg_tolerance < 1e-8:
            break
        while (residual_norm_sq := residual @ residual) > cg_tolerance:
            hessian_product = (
                transpose_matvec(predicted * (1 - predicted) * matvec(direction))
                + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    dense_weights = np.zeros(num_features + 1)
    dense_weights[active_features] = weights
    return LinearModel(dense_weights[:-1], float(dense_weights[-1]))
