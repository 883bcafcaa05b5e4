"""Detect and redact personal data (PII) with weak supervision, using native Spark expressions.

Based on Ratner et al., "Data Programming" (2016). Regexes extract candidate spans and noisy labeling functions vote
on them. Expectation-maximization over the corpus-wide vote counts estimates each function's accuracy without any
labelled data. The resulting probabilistic labels train a span classifier, which also uses word shape and context
features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyhouse.functions.names import quoted
from tallyhouse.llm.corpus import (
    join_document_results,
    select_keyed_texts,
    bind_once,
    checkpoint_to_storage,
)
from tallyhouse.llm.logistic import fit_hashed_logistic, hash_features, sigmoid
from tallyhouse.llm.span_labelers import (
    FINDERS,
    KINDS,
    CandidateFinder,
    extract_digits,
    build_labeling_functions,
    is_valid_value,
)
from tallyhouse.operators.tuning import with_columns_evaluated_once

_CONTEXT_CHARACTERS = 48

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeling function when it does not abstain. Assumes a uniform class prior."""

    accuracies: np.ndarray

    def probability(self, votes: Column) -> Column:
        """Return the probability that a span is personal data, or 0 if it has no positive votes."""
        weighted_votes = [
            votes[i] * float(weight) for i, weight in enumerate(_logit(self.accuracies))
        ]
        return when(
            array_contains(votes, 1), sigmoid(sum(weighted_votes, lit(0.0)))
        ).otherwise(0.0)


def find_personal_data(
    documents: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans``, each with ``start``, ``end``, ``kind``, ``base`` and ``probability``.

    Offsets are 0-based code point positions with an exclusive end, and spans are sorted by start, then kind. ``base``
    spans are valid e-mail addresses, IP addresses, card numbers and international phone numbers, which are always
    reported; the rest come from the classifier. Labeling function accuracies are estimated from all candidates, and
    the classifier is trained on at most ``max_examples`` of them. Null and empty texts have no spans. Duplicate rows
    are preserved in the output but count once in training, and a null id is treated as a regular id. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    with_spans = _add_spans(documents, max_examples, id_column, text_column)
    return with_spans.select(col("doc.id").alias(id_column), "spans")


def redact_personal_data(
    documents: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged under the first span's tag, and null texts stay
    null.
    """
    text = col("row")[text_column]

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        tagged = concat(acc["text"], gap_text, lit("["), upper(span["kind"]), lit("]"))
        updated_text = when(span["start"] >= acc["end"], tagged).otherwise(acc["text"])
        return struct(
            updated_text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    redacted = aggregate(
        "spans",
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )
    with_spans = _add_spans(documents, max_examples, id_column, text_column)
    return with_spans.select(
        col("row").withField(quoted(text_column), redacted).alias("row")
    ).select("row.*")


def fit_label_model(candidates: DataFrame) -> LabelModel:
    """Estimate labeling function accuracies from the ``votes`` column, assuming independent errors.

    Only the count of each vote pattern is collected to the driver: at most ``3**n`` rows for ``n`` labeling functions.
    """
    pattern_counts = sorted(
        candidates.filter(array_contains("votes", 1)).groupBy("votes").count().collect()
    )
    if not pattern_counts:
        return LabelModel(np.empty(0))
    votes, counts = (np.array(column, float) for column in zip(*pattern_counts))
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(200):
        posterior = 1 / (1 + np.exp(-votes @ _logit(accuracies)))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Clamp at 0.5 so that a labeling function can be uninformative but never has its votes inverted.
        accuracies = np.maximum(accuracies, 0.5)
    return LabelModel(accuracies)


def _add_spans(
    documents: DataFrame, max_examples: int, id_column: str, text_column: str
) -> DataFrame:
    candidates = checkpoint_to_storage(
        _apply_labeling_functions(
            _extract_candidates(select_keyed_texts(documents, id_column, text_column))
        ),
        "candidates",
    )
    target = fit_label_model(candidates).probability(col("votes"))
    classifier = fit_hashed_logistic(
        candidates.withColumn("target", target), max_examples, penalty=0.3
    )

    scored = candidates.withColumn(
        "probability", classifier.probability(col("buckets"))
    )
    span = struct("start", "end", "kind", "base", "probability").alias("span")
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", kind_order, span)))
    spans = (
        scored.filter("base OR probability > 0.5")
        .groupBy("doc")
        .agg(sorted_spans["span"].alias("spans"))
    )
    with_spans = join_document_results(documents, spans, id_column, text_column, "left")
    return with_spans.withColumn("spans", coalesce("spans", array()))


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per regex match of each candidate finder.

    Spark does not report match offsets, so they are computed as a running sum of match and gap lengths.
    """
    prefilters = list(dict.fromkeys(finder.needs for finder in FINDERS))
    flagged = with_columns_evaluated_once(
        texts, holds=array(*(col("text").rlike(pattern) for pattern in prefilters))
    )
    match_arrays = [
        when(
            col("holds")[prefilters.index(finder.needs)],
            _find_matches(finder_index, finder),
        )
        for finder_index, finder in enumerate(FINDERS)
    ]
    matches = flagged.select(
        "doc", inline(flatten(array_compact(array(*match_arrays))))
    ).distinct()
    running_window = (
        Window.partitionBy("doc", "finder")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_ends = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window).cast("int")
    )
    return with_ends.withColumns(
        {
            "start": col("end") - length("value"),
            "kind": lit([finder.kind for finder in FINDERS])[col("finder")],
            "base": lit([finder.base for finder in FINDERS])[col("finder")],
        }
    )


def _find_matches(finder_index: int, finder: CandidateFinder) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(finder_index).alias("finder"),
                i.alias("place"),
                length(gaps[i]).alias("gap"),
                substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                value.alias("value"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        # The card pattern matches any number, and most texts contain none long enough to be a card number.
        has_candidates = (
            exists(values, lambda value: length(value) >= 13)
            if finder.kind == "card"
            else size(values) > 0
        )
        return when(
            has_candidates,
            bind_once(
                split("text", finder.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    return bind_once(
        regexp_extract_all("text", lit(finder.pattern), 0), build_if_matched
    )


def _apply_labeling_functions(candidates: DataFrame) -> DataFrame:
    """Return offsets, votes and hashed features. The raw values are dropped so that they are never persisted."""
    plausible = candidates.filter(
        (col("kind") != "card") | length(extract_digits()).between(13, 19)
    )
    with_votes = plausible.withColumn(
        "votes", array(*build_labeling_functions().values())
    )
    shape = col("value")
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    features = {
        "kind": lit(""),
        "shape": shape,
        "length": length("value"),
        "first": regexp_extract("value", r"\p{L}+|[0-9]{1,2}", 0),
        "previous": lower(regexp_extract("before", r"(\p{L}++)\P{L}*+$", 1)),
    }
    span_features = array(
        *(
            concat_ws(":", "kind", lit(name), feature)
            for name, feature in features.items()
        )
    )
    vote_features = transform(
        "votes", lambda vote, i: when(vote != 0, concat_ws(":", lit("vote"), i, vote))
    )
    buckets = hash_features(concat(span_features, array_compact(vote_features))).alias(
        "buckets"
    )
    return with_votes.select(
        "doc",
        "start",
        "end",
        "kind",
        (col("base") & is_valid_value()).alias("base"),
        "votes",
        buckets,
    )


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
