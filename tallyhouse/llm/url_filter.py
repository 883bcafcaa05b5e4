"""Allow or block URLs using rules with a classifier as fallback, implemented in native Spark expressions.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalizes to
unseen sites with similar names. The rules and the model are applied in a single projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    transform,
    translate,
    when,
)

from tallyhouse.functions.names import named
from tallyhouse.llm.corpus import bind_once
from tallyhouse.llm.logistic import LinearModel, fit_hashed_logistic, hash_features

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on ``host`` and its subdomains. ``host`` must be lowercase."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"{self.verdict!r} is no verdict; choose allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(
    labeled_df: DataFrame,
    max_examples: int = 20_000,
    url_column: str = "url",
    label_column: str = "blocked",
) -> LinearModel:
    """Train the classifier on URLs with boolean labels, using at most ``max_examples`` distinct examples.

    Rows with a null URL or label are ignored, and conflicting labels for the same URL are averaged. A model trained
    on no examples blocks nothing.
    """
    url = named(url_column)
    label = named(label_column)
    examples_df = labeled_df.filter(url.isNotNull() & label.isNotNull()).select(
        _hash_url_features(*extract_host_and_path(url)).alias("buckets"),
        label.cast("double").alias("target"),
    )
    return fit_hashed_logistic(examples_df, max_examples)


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    The longest matching rule applies, with ties broken by list order. If no rule matches, ``rule`` is null and the
    URL is blocked when its probability exceeds 0.5. A null URL, or one without ``://``, has an empty host and path,
    so the model scores it on the intercept alone. Rows are classified independently and URLs are not truncated.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    url_host, url_path = extract_host_and_path(named(url_column))
    host, path = col("host"), col("path")
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    return (
        pages.withColumns({"host": url_host, "path": url_path})
        .withColumns({"rule": best_match[0], "verdict": best_match[1]})
        .withColumn(
            "block_probability", model.probability(_hash_url_features(host, path))
        )
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host after the first ``://`` and the path, without the query string or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def _hash_url_features(host: Column, path: Column) -> Column:
    return hash_features(
        concat(_extract_char_ngrams("host:", host), _extract_char_ngrams("path:", path))
    )


def _extract_char_ngrams(prefix: str, text: Column) -> Column:
    """Return prefixed n-grams. Separators collapse to one space, so a word yields the same n-grams in any position."""

    def ngrams_of_size(normalized: Column, size: int) -> Column:
        last_start = length(normalized) - size + 1
        starts = when(last_start >= 1, sequence(lit(1), last_start)).otherwise(array())
        return transform(
            starts,
            lambda start: concat(
                lit(prefix.encode()), substring(normalized, start, size)
            ),
        )

    # Cast to binary for constant-time slicing; on strings, Spark scans from the start to find a character offset.
    normalized = regexp_replace(
        concat(lit("/"), lower(text), lit("/")), r"[^\p{L}\p{N}]+", " "
    ).cast("binary")
    return bind_once(
        normalized,
        lambda bound: concat(*(ngrams_of_size(bound, size) for size in NGRAM_SIZES)),
    )
