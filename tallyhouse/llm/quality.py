"""Score document quality by combining a text classifier with a site reputation prior.

The classifier is a logistic regression on text statistics and on cue words learned from the labels. Its output is
combined with a prior from the other documents with the same host and path. Site rates follow a hierarchical
beta-binomial model (path within host within corpus) whose prior strengths are estimated from the corpus itself
(empirical Bayes). Sites with few documents are therefore shrunk towards the parent level, and the site has no
effect if quality does not vary between sites.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import ColumnOrName, named
from tallyhouse.llm.corpus import document_key, drop_documents, checkpoint_to_storage
from tallyhouse.llm.logistic import LinearModel, bounded_sample, fit_logistic, sigmoid
from tallyhouse.llm.words import (
    DIGIT,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    WordBatch,
    run_start_mask,
    stable_argsort,
    rolling_hashes,
)
from tallyhouse.llm.workers import map_texts
from tallyhouse.operators.joins import join_lookup

# Only the strongest cue words occur in enough examples to get individual weights. All feed the aggregate counts.
MAX_CUE_WORDS = 4096
_WEIGHTED_CUES = 32

# Minimum G statistic for a cue word's association with the bad label. About 1 word in 100,000 reaches it by chance.
_MIN_CUE_EVIDENCE = 20

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over :func:`extract_text_features`, with the log odds of a good label in its training set."""

    cue_words: np.ndarray
    model: LinearModel
    prior_log_odds: float

    def log_odds(self, texts: list[str]) -> np.ndarray:
        return (extract_text_features(texts, self.cue_words) * self.model.weights).sum(
            axis=1
        ) + self.model.intercept


def train_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextClassifier:
    """Train on at most ``max_examples`` documents whose id has a boolean ``good`` label in ``labels``.

    Rows with a null id, text or label are ignored, and an id with conflicting labels is treated as bad. With no
    training examples the classifier is neutral and every document is kept.
    """
    labels_by_id = (
        labels.groupBy(named(id_column).alias("id"))
        .agg(bool_and("good").cast("int").alias("good"))
        .dropna()
    )
    texts = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    ).dropna()
    # Safe to broadcast: the sample has at most max_examples rows.
    labelled = texts.join(
        broadcast(bounded_sample(labels_by_id, max_examples, "id")), "id"
    )
    examples = checkpoint_to_storage(
        labelled.select("text", "good").distinct(), "examples"
    )
    num_examples, num_good = examples.agg(count("*"), zeroifnull(F.sum("good"))).first()
    cue_words = _select_cue_words(examples, num_examples, num_good)

    featurized = map_texts(
        examples,
        lambda batch: {"x": list(extract_text_features(batch, cue_words))},
        "x array<double>",
    )
    sample = featurized.orderBy(xxhash64("x", "good")).limit(max_examples).toArrow()
    num_features = extract_text_features([], cue_words).shape[1]
    features = pc.list_flatten(sample["x"]).to_numpy().reshape(-1, num_features)
    model = fit_logistic(
        *features.nonzero(),
        features[features != 0],
        sample["good"].to_numpy(),
        num_features,
        penalty=0.01,
    )
    return TextClassifier(
        cue_words, model, math.log((num_good + 1) / (num_examples - num_good + 1))
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep``, ``quality``, and the underlying ``text_quality``, ``host_rate`` and ``path_rate``.

    ``quality`` is the probability that the document is good, and ``keep`` is true when it is at least 0.5. ``host``
    and ``path`` are columns or expressions; null is treated as a regular site. The rates are leave-one-out estimates.
    Null texts are scored as empty, duplicate rows each count, and ids are only passed through. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    scored = _add_quality_scores(
        documents, classifier, host, path, id_column, text_column
    )
    return scored.select(
        col("doc.id").alias(id_column),
        "keep",
        "quality",
        "text_quality",
        "host_rate",
        "path_rate",
    )


def drop_low_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`score_quality` rejects, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    rejected = _add_quality_scores(
        documents, classifier, host, path, id_column, text_column
    ).filter("NOT keep")
    return drop_documents(
        documents,
        checkpoint_to_storage(rejected.select("doc"), "rejected"),
        id_column,
        text_column,
    )


def extract_text_features(texts: list[str], cue_words: np.ndarray) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Features include the ratios of character classes and of short, long and repeated words, the square roots of those
    ratios, and cue word indicators.
    """
    words = WordBatch(texts)
    char_counts = np.maximum([len(text) for text in texts], 1)
    has_previous = ~run_start_mask(words.owners)

    def compute_word_ratio(selector: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[selector], minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    bigrams = rolling_hashes(words.hashes, 2)
    bigram_order = np.flatnonzero(has_previous)[stable_argsort(bigrams[has_previous])]
    repeated_bigrams = bigram_order[
        ~(
            run_start_mask(bigrams[bigram_order])
            | run_start_mask(words.owners[bigram_order])
        )
    ]
    word_lengths = words.ends - words.starts
    ratios = [
        *(
            np.add.reduceat(
                words.kinds == char_class, words.text_starts, dtype=np.int32
            )
            / char_counts
            for char_class in (UPPER, DIGIT, PUNCTUATION, SYMBOL)
        ),
        compute_word_ratio(word_lengths <= 3),
        compute_word_ratio(word_lengths > 20),
        compute_word_ratio(has_previous & (words.hashes == np.roll(words.hashes, 1))),
        compute_word_ratio(repeated_bigrams),
        1 / (words.counts + 1),
    ]
    cue_ranks = pc.index_in(words.hashes, pa.array(cue_words)).fill_null(-1).to_numpy()
    has_cue = np.zeros((len(texts), len(cue_words)), bool)
    has_cue[words.owners[cue_ranks >= 0], cue_ranks[cue_ranks >= 0]] = True
    ratios.append(compute_word_ratio(cue_ranks >= 0))
    return np.column_stack(
        [
            *ratios,
            *np.sqrt(ratios),
            np.log1p(has_cue.sum(axis=1)),
            has_cue[:, :_WEIGHTED_CUES],
        ]
    )


def _select_cue_words(
    examples: DataFrame, num_examples: int, num_good: int
) -> np.ndarray:
    """Return the hashes of words associated with bad examples, in descending order of G statistic."""

    def extract_distinct_words(batch: list[str]) -> dict:
        words = WordBatch(batch)
        return {
            "words": list(
                map(
                    np.unique,
                    np.split(words.hashes.view(np.int64), np.cumsum(words.counts)[:-1]),
                )
            )
        }

    occurrences = map_texts(
        examples, extract_distinct_words, "words array<bigint>"
    ).select("good", explode("words").alias("word"))
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("n"), avg("good").alias("rate")
    )
    base_rate = (num_good + 1) / (num_examples + 2)
    rate = col("rate")
    kl_divergence = zeroifnull(rate * log(rate / base_rate)) + (1 - rate) * log(
        (1 - rate) / (1 - base_rate)
    )
    candidates = word_stats.filter(rate < base_rate / 4).withColumn(
        "evidence", 2 * col("n") * kl_divergence
    )
    top_cues = (
        candidates.filter(col("evidence") >= _MIN_CUE_EVIDENCE)
        .orderBy(desc("evidence"), "word")
        .limit(MAX_CUE_WORDS)
    )
    return np.array([row.word for row in top_cues.collect()], np.int64).view(np.uint64)


def _add_quality_scores(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    id_column: str,
    text_column: str,
) -> DataFrame:
    keyed_texts = documents.select(
        document_key(id_column, text_column), host, path, named(text_column)
    )
    classified = map_texts(
        keyed_texts.toDF("doc", "host", "path", "text"),
        lambda batch: {"odds": classifier.log_odds(batch)},
        "odds double",
    )
    text_scores = checkpoint_to_storage(classified, "evidence").withColumn(
        "text_quality", sigmoid(col("odds"))
    )
    with_rates = with_site_rates(text_scores)
    quality = sigmoid(
        col("odds")
        - classifier.prior_log_odds
        + expr("ln(path_rate / (1 - path_rate))")
    )
    return with_rates.withColumn("quality", F.round(quality, 9)).withColumn(
        "keep", col("quality") >= 0.5
    )


def with_site_rates(text_scores: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means ``host_rate`` and ``path_rate``, computed from ``text_quality``."""
    path_stats = text_scores.groupBy("host", "path").agg(
        count("*").alias("n"), F.sum("text_quality").alias("good")
    )
    path_stats = checkpoint_to_storage(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    site_stats = join_lookup(path_stats, host_stats, ["host"])
    n, good, host_n, host_good, text_quality = map(
        col, ("n", "good", "host_n", "host_good", "text_quality")
    )

    [global_rate] = path_stats.agg(
        (zeroifnull(F.sum(good)) + 1) / (zeroifnull(F.sum(n)) + 2)
    ).first()
    host_weight = _estimate_prior_weight(
        host_stats, host_n, host_good, lit(global_rate)
    )
    path_weight = _estimate_prior_weight(
        site_stats.filter(n < host_n), n, good, host_good / host_n
    )

    host_rate = (host_good - text_quality + host_weight * global_rate) / (
        host_n - 1 + host_weight
    )
    # A path's prior mean comes from the host's other paths, and its strength reflects the uncertainty at both levels.
    sibling_weight = host_n - n + host_weight
    prior_mean = (host_good - good + host_weight * global_rate) / sibling_weight
    prior_weight = 1 / (1 / path_weight + 1 / sibling_weight)
    path_rate = (good - text_quality + prior_weight * prior_mean) / (
        n - 1 + prior_weight
    )
    joined = join_lookup(text_scores, site_stats, ["host", "path"])
    return joined.select(
        *text_scores.columns, host_rate.alias("host_rate"), path_rate.alias("path_rate")
    )


def _estimate_prior_weight(
    groups: DataFrame, n: Column, good: Column, expected_rate: Column
) -> float:
    """Estimate the beta prior's strength from the groups' overdispersion, using the method of moments."""
    bernoulli_variance = expected_rate * (1 - expected_rate)
    overdispersion = try_divide(
        F.sum((good - n * expected_rate) ** 2 / n - bernoulli_variance),
        F.sum((n - 1) * bernoulli_variance),
    )
    [correlation] = groups.agg(zeroifnull(overdispersion)).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    return (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )
