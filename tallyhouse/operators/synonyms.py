"""Frequency-based fuzzy matching of spelling variants to canonical labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    length,
    lower,
    md5,
    min_by,
    negative,
    regexp_replace,
    sqrt,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.text import strip_to_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize


def learn_synonyms(
    df: DataFrame, column: str, typo_rate: float = 0.02, dominance: float = 5.0
) -> DataFrame:
    """Map every ``spelling`` in a column to its ``canonical`` label, with ``row_count`` and ``match_kind``.

    Spellings that differ only in case or whitespace normalize to one name, represented by its most frequent form.
    Two names are neighbours if deleting at most one character from each yields the same string of two or more
    characters, which covers a single deletion, insertion, substitution or transposition. A name is a misspelling of
    its most frequent neighbour if that neighbour is at least ``dominance`` times as frequent and the name's own count
    is statistically consistent with ``typo_rate``. For example, a rare ``Pery`` maps to ``Peru``, while ``Iceland``
    is too frequent to be a typo for ``Ireland``. Null and blank spellings map to null.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two names could each be a misspelling of the other"
        )
    normalized = regexp_replace(strip_to_null("spelling"), r"\p{IsWhite_Space}+", " ")
    counts = df.groupBy(col(column).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(
        counts.withColumns({"form": normalized, "name": lower(normalized)}), "spellings"
    )

    forms = (
        spellings.dropna(subset="name")
        .groupBy("name", "form")
        .agg(F.sum("row_count").alias("uses"))
    )
    is_single_case = col("form").isin(lower("form"), upper("form"))
    most_frequent_form = min_by(
        "form", struct(negative("uses"), is_single_case, "form")
    )
    names = forms.groupBy("name").agg(
        F.sum("uses").alias("uses"), most_frequent_form.alias("canonical")
    )
    corrections = _resolve_correction_chains(
        _find_closest_dominant(materialize(names, "names"), typo_rate, dominance)
    )

    match_kind = (
        when(isnull("name"), "missing")
        .when(col("name") != col("target"), "misspelling")
        .when(col("spelling") != col("canonical"), "case_or_padding")
        .otherwise("canonical")
    )
    mapped_df = join_lookup(spellings, corrections, ["name"], "left")
    return mapped_df.select(
        "spelling", "canonical", "row_count", match_kind.alias("match_kind")
    )


def _find_closest_dominant(
    names: DataFrame, typo_rate: float, dominance: float
) -> DataFrame:
    """Return each name's correction ``target`` and that target's ``canonical`` form.

    Names are bucketed by the hashes of their single-character deletions. Only the most frequent name in a
    bucket can be a target, so an aggregation finds it without a pairwise self-join.
    """
    keyed_df = names.withColumn("key", md5("name"))
    candidate = struct("uses", "key")
    signatures = _compute_deletion_hashes(keyed_df)
    top_names = signatures.groupBy("signature").agg(F.max(candidate).alias("leader"))
    best_matches = (
        join_lookup(signatures, top_names, ["signature"])
        .groupBy("key")
        .agg(F.max("leader").alias("rival"))
    )
    expected_typos = col("rival.uses") * typo_rate
    count = col("uses")
    is_typo = (col("rival.uses") >= count * dominance) & (
        count <= expected_typos + 3 * sqrt(expected_typos) + 1
    )
    target_key = when(is_typo, col("rival.key")).otherwise(col("key")).alias("key")
    targets = keyed_df.join(best_matches, "key", "left").select("name", target_key)
    return join_lookup(
        targets, keyed_df.selectExpr("key", "name AS target", "canonical"), ["key"]
    ).drop("key")


def _compute_deletion_hashes(names: DataFrame) -> DataFrame:
    """Compute a hash ``signature`` for each full name and for each of its single-character deletions.

    A string's hash is the XOR of its (position, character) hashes, so prefix and suffix XORs give all
    deletion hashes in time linear in the string length.
    """
    characters = expr(
        "posexplode(array_append(regexp_extract_all(name, '(?s).', 0), NULL)) AS (place, character)"
    )
    chars_df = names.select("key", "uses", length("name").alias("length"), characters)

    def running_xor(order_by: Column, offset: int) -> Column:
        window = (
            Window.partitionBy("key")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        char_hash = when(
            isnotnull("character"), xxhash64(col("place") + offset, "character")
        )
        return zeroifnull(bit_xor(char_hash).over(window))

    hashes = chars_df.withColumn(
        "signature",
        running_xor(asc("place"), 0).bitwiseXOR(running_xor(desc("place"), -1)),
    )
    return hashes.filter("length - int(character IS NOT NULL) >= 2").select(
        "key", "uses", "signature"
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve transitive corrections to their final target by pointer jumping.

    Each iteration halves the chain length. Chains are short because the frequency increases at every hop.
    """
    while True:
        next_hops = corrections.filter("name <> target").toDF(
            "target", "next_target", "next_canonical"
        )
        updated_df = join_lookup(corrections, next_hops, ["target"], "left").selectExpr(
            "name",
            "coalesce(next_target, target) AS target",
            "coalesce(next_canonical, canonical) AS canonical",
            "next_target IS NOT NULL AS moved",
        )
        updated_df = materialize(updated_df, "corrections")
        corrections = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return corrections
