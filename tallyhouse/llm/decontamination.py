"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are split into sliding windows (n-grams) of template tokens and joined on the window hash. Matches
at the same offset form an aligned passage, whose slots must be substituted consistently: a value repeated in the item
must map to a repeated value in the document. Verbatim windows are also joined, to catch copies with different
capitalisation and items that consist mostly of slots.

A size-capped Bloom filter drops almost all corpus windows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import (
    drop_documents,
    join_document_results,
    select_keyed_texts,
    checkpoint_to_storage,
)
from tallyhouse.llm.templates import (
    TokenizedTexts,
    tokenize_as_template,
    tokenize_verbatim,
)
from tallyhouse.llm.words import WordBatch, rolling_hashes
from tallyhouse.llm.workers import distribute_package, iter_text_chunks, texts_of

# Bloom filter size cap. If a benchmark outgrows it, more false positives reach the join but the result is unchanged.
_MOST_FILTER_BITS = 2**28
_BLOOM_HASH_SHIFTS = (0, 18, 36)

_WINDOW_FIELDS = "hash bigint, size int, start bigint, tokens bigint, slots array<bigint>, fillers array<bigint>, templated boolean"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item, or the whole item if it is
    shorter. An item shorter than ``window`` is matched as a single window, and items under ``min_item_tokens`` are
    skipped as too generic. A passage counts only if, of the slots that repeat a value in the item, a fraction of at
    least ``min_consistency`` also repeat in the document.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.6

    def __post_init__(self):
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and the window")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with ``contaminated``, sorted ``item_ids``, ``matched_tokens`` and ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, whitespace and punctuation.
    ``matched_tokens`` is the highest number of tokens matched in any single item. ``reparameterised`` is true if at
    least one item matched only with different slot values.

    Null and empty texts never match, on either side. Null ids are treated like any other id. Duplicate documents are
    preserved in the output, while duplicate items are deduplicated. Texts are never truncated, other columns are
    ignored, and an empty benchmark flags no documents.
    """
    matches = _find_matched_items(
        select_keyed_texts(documents, id_column, text_column), benchmark, overlap
    )
    doc_matches = matches.groupBy("doc").agg(
        array_distinct(sort_array(collect_list("item"))["id"]).alias("item_ids"),
        F.max("covered").alias("matched_tokens"),
        bool_or("templated").alias("reparameterised"),
    )
    return join_document_results(
        documents, doc_matches, id_column, text_column, "left"
    ).select(
        col("doc.id").alias(id_column),
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("matched_tokens").alias("matched_tokens"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    matches = _find_matched_items(
        select_keyed_texts(documents, id_column, text_column), benchmark, overlap
    )
    return drop_documents(
        documents,
        checkpoint_to_storage(matches.select("doc"), "contaminated"),
        id_column,
        text_column,
    )


def _find_matched_items(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return one row per matching ``doc`` and ``item`` pair.

    ``covered`` is the number of item tokens matched. ``templated`` is true if only the template tokenization matched.
    """
    items = select_keyed_texts(benchmark, "item_id", "text").distinct()
    item_windows = checkpoint_to_storage(
        _extract_windows(items, range(overlap.min_item_tokens, overlap.window + 1)),
        "items",
    )
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(counts_by_size.values()))
    )

    doc_windows = _extract_windows(texts, sorted(counts_by_size), bloom).selectExpr(
        "doc",
        "hash",
        "size",
        "templated",
        "start AS doc_start",
        "fillers AS doc_fillers",
    )
    window_matches = doc_windows.join(
        item_windows.withColumnRenamed("doc", "item"), ["hash", "size", "templated"]
    )

    def union_sql(array_expr: str) -> str:
        return f"array_distinct(flatten(collect_set({array_expr})))"

    # collect_set is bounded: a group has at most one distinct array per window of its item.
    passages = window_matches.groupBy(
        "doc", "item", "templated", "tokens", expr("doc_start - start")
    ).agg(
        expr(f"{union_sql('sequence(start, start + size - 1)')} AS places"),
        expr(f"size({union_sql('slots')}) AS slots"),
        expr(f"size({union_sql('fillers')}) AS values"),
        expr(
            f"size({union_sql('zip_with(fillers, doc_fillers, (a, b) -> xxhash64(a, b))')}) AS substitutions"
        ),
    )
    consistent = passages.filter(
        expr("slots - substitutions")
        >= overlap.min_consistency * expr("slots - values")
    )
    covered = expr(f"size({union_sql('places')}) AS covered")
    coverage = consistent.groupBy("doc", "item", "templated", "tokens").agg(covered)
    matches = coverage.filter(
        col("covered") >= least("tokens", lit(overlap.min_tokens))
    )
    return matches.groupBy("doc", "item").agg(
        F.max("covered").alias("covered"), F.min("templated").alias("templated")
    )


def _extract_windows(
    texts: DataFrame, sizes: Sequence[int], bloom: Broadcast | None = None
) -> DataFrame:
    """Extract verbatim and template token windows of the given sizes.

    With a Bloom filter, return the windows that pass it. Without one, return the windows of the last size, plus
    windows of the other sizes that span an entire text.
    """
    distribute_package(texts.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordBatch(texts_of(chunk))
            for templated, tokenized in (
                (False, tokenize_verbatim(words)),
                (True, tokenize_as_template(words)),
            ):
                for size in sizes:
                    indices, fields = _build_window_fields(
                        tokenized, size, bloom.value if bloom else None
                    )
                    mask = (
                        np.full(len(indices), True)
                        if bloom or size == sizes[-1]
                        else fields["tokens"] == size
                    )
                    data = {
                        "doc": chunk["doc"].take(indices),
                        **fields,
                        "templated": np.full(len(indices), templated),
                    }
                    yield pa.record_batch(data).filter(mask)

    return texts.mapInArrow(
        process_partition,
        StructType([texts.schema["doc"], *StructType.fromDDL(_WINDOW_FIELDS)]),
    )


def _build_window_fields(
    tokenized: TokenizedTexts, size: int, bloom: np.ndarray | None
) -> tuple[np.ndarray, dict]:
    """Return the text indices and column values of windows with at least two literal tokens (one if ``size`` is 1)."""
    hashes = rolling_hashes(tokenized.matched, size)
    ends = (
        np.arange(len(hashes)) if bloom is None else _probe_bloom_filter(hashes, bloom)
    )
    text_ends = np.cumsum(tokenized.counts)
    text_idx = np.searchsorted(text_ends, ends, side="right")
    starts = ends - (size - 1) - (text_ends - tokenized.counts)[text_idx]
    token_idx = np.maximum(ends[:, None] + np.arange(1 - size, 1), 0)
    is_slot = tokenized.matched[token_idx] != tokenized.written[token_idx]
    valid = (starts >= 0) & (size - is_slot.sum(axis=1) >= min(size, 2))
    ends, text_idx, starts, token_idx, is_slot = (
        arr[valid] for arr in (ends, text_idx, starts, token_idx, is_slot)
    )
    offsets = np.append(0, np.cumsum(is_slot.sum(axis=1))).astype(np.int32)
    return text_idx, {
        "hash": hashes[ends].view(np.int64),
        "size": np.full(len(ends), size, np.int32),
        "start": starts,
        "tokens": tokenized.counts[text_idx],
        "slots": pa.ListArray.from_arrays(
            offsets, (starts[:, None] + np.arange(size))[is_slot]
        ),
        "fillers": pa.ListArray.from_arrays(
            offsets, tokenized.written[token_idx][is_slot].view(np.int64)
        ),
    }


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(2 ** (num_windows.bit_length() + 6), _MOST_FILTER_BITS)
    probes = array(
        *(
            shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    bits_by_word = windows.select(explode(probes).alias("bit")).groupBy(
        expr("bit div 64")
    )
    word_indices, bitmasks = (
        bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[word_indices.to_numpy()] = bitmasks.to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    candidates = np.arange(len(hashes))
    for shift in _BLOOM_HASH_SHIFTS:
        bit_indices = (hashes[candidates] >> np.uint64(shift)).view(np.int64) & (
            8 * len(bloom) - 1
        )
        candidates = candidates[bloom[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1]
    return candidates
