"""Stupid Backoff scoring using hash-partitioned n-gram count tables joined to the corpus.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). No model is held in memory, and no
n-grams are pruned. Documents are tokenized once, into blocks of a few megabytes. Then, for each n-gram order:

1. Each block lists its distinct n-grams, so even the most frequent n-gram costs only one entry per block.
2. The lists are shuffled as arrays to the partitions that own their hash ranges, and exploded there.
3. A grouped sum builds that partition of the count table, which is joined back to the exploded n-grams.

Finally, the counts are shuffled back to their blocks, where backoff is applied per word and scores are summed per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_divide,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.names import named
from tallyhouse.llm.corpus import checkpoint_to_storage
from tallyhouse.llm.words import (
    WordBatch,
    positions_within_groups,
    run_start_mask,
    stable_argsort,
    rolling_hashes,
)
from tallyhouse.llm.workers import distribute_package, iter_text_chunks, texts_of
from tallyhouse.session import session_settings

# Block size scales with the shuffle partition count, within these bounds, to keep per-partition n-gram lists long.
_BLOCK_BYTES_RANGE = (2**22, 2**25)
_BYTES_PER_LIST = 2**10

# Use a shuffle hash join for up to this many n-grams per partition, and a sort-merge join above that.
_HASH_JOIN_NGRAMS = 2**22


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int | None = None,
    partition_ngrams: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``log_score``, ``perplexity`` and ``n_backoffs`` for each row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's
    context, and multiplied by ``backoff`` for each context word dropped. A unigram's context count is the corpus size,
    and an out-of-vocabulary word backs off once more, to a count of 1. ``log_score`` is the sum of the natural logs.

    Counts come from the texts in ``corpus``. If it is omitted, scoring is leave-one-out, since a document's own counts
    would inflate its score; duplicate rows count as separate documents. Null text or text with no words gets a
    ``log_score`` of 0 and a null ``perplexity``. Ids are only passed through. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.

    ``block_bytes`` and ``partition_ngrams`` control task size and do not affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    spark = documents.sparkSession
    distribute_package(spark)
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _BLOCK_BYTES_RANGE[0] // _BYTES_PER_LIST,
    )
    block_bytes = block_bytes or min(
        max_partitions * _BYTES_PER_LIST, _BLOCK_BYTES_RANGE[1]
    )
    texts = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType
    blocks = _tokenize_blocks(texts, block_bytes).withColumns(
        {"scored": lit(True), "counted": lit(corpus is None)}
    )
    if corpus is not None:
        corpus_texts = corpus.select(
            lit(None).cast(id_type).alias("id"), named(text_column).alias("text")
        )
        blocks = blocks.union(
            _tokenize_blocks(corpus_texts, block_bytes).select(
                "*", lit(False), lit(True)
            )
        )
    blocks = checkpoint_to_storage(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )

    total_words, corpus_words = (
        blocks.selectExpr("sum(words)", "sum(words) FILTER (WHERE counted)")
        .na.fill(0)
        .first()
    )
    partitions = min(
        max(total_words // partition_ngrams, spark.sparkContext.defaultParallelism),
        max_partitions,
    )
    join_hint = (
        "shuffle_hash" if total_words <= partitions * _HASH_JOIN_NGRAMS else "merge"
    )
    # The join keys include the partition id, so there is no need to reshuffle by both keys.
    with session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        counts_by_order = [
            checkpoint_to_storage(
                _count_ngrams_in_other_blocks(blocks, size, partitions, join_hint),
                "counts",
            )
            for size in range(1, order + 1)
        ]

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff, corpus_words, partitions)

    schema = (
        StructType()
        .add("id", id_type)
        .add("n_words", "long")
        .add("log_score", "double")
        .add("n_backoffs", "long")
    )
    blocks_to_score = blocks.filter("scored")
    counts = reduce(DataFrame.union, counts_by_order)
    if corpus is not None:
        counts = counts.join(blocks_to_score.select("block"), "block", "left_semi")
    scores = (
        blocks_to_score.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    perplexity = exp(try_divide(-col("log_score"), "n_words")).alias("perplexity")
    return scores.select(
        col("id").alias(id_column), "n_words", "log_score", perplexity, "n_backoffs"
    )


def _tokenize_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts into one row per block, with document ids, lengths and dictionary-encoded word hashes."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_chunks(batches, block_bytes):
            chunks = [
                (words.counts, words.hashes)
                for words in map(WordBatch, map(texts_of, iter_text_chunks([block])))
            ]
            lengths, hashes = map(np.concatenate, zip(*chunks))
            encoded = pa.array(hashes).dictionary_encode()
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, len(block)], block["id"]),
                    "words": [len(hashes)],
                    "lengths": [_compress_array(lengths)],
                    "vocabulary": [_compress_array(encoded.dictionary.to_numpy())],
                    "codes": [_compress_array(encoded.indices.to_numpy())],
                }
            )

    ids_schema = StructType().add("ids", ArrayType(texts.schema["id"].dataType))
    tokens_schema = StructType.fromDDL(
        "words bigint, lengths binary, vocabulary binary, codes binary"
    )
    return texts.mapInArrow(tokenize_batches, StructType([*ids_schema, *tokens_schema]))


def _count_ngrams_in_other_blocks(
    blocks: DataFrame, size: int, partitions: int, join_hint: str
) -> DataFrame:
    """For each block and partition, return the counts in other blocks of the n-grams it shares with them."""
    ngram_lists = blocks.select(
        "block", "counted", "lengths", "vocabulary", "codes"
    ).mapInArrow(
        partial(_build_ngram_lists, size=size, partitions=partitions),
        "block bigint, part int, grams array<bigint>, times array<int>",
    )
    ngrams = (
        ngram_lists.repartitionById(partitions, "part")
        .select("block", "part", "times", posexplode("grams").alias("slot", "gram"))
        .withColumn("times", expr("times[slot]"))
    )
    counts = ngrams.groupBy("part", "gram").agg(
        F.sum("times").alias("total"), count("block").alias("blocks")
    )
    # Each block computes its own counts locally, so skip n-grams that occur in only one block.
    shared_counts = counts.filter("blocks > 1").drop("blocks")
    matched = ngrams.join(shared_counts.hint(join_hint), ["part", "gram"])
    other_counts = matched.selectExpr("block", "part", "slot", "total - times AS count")
    return other_counts.mapInArrow(
        _pack_count_batches, "block bigint, part int, answers binary"
    ).withColumn("size", lit(size))


def _build_ngram_lists(
    batches: Iterator[pa.RecordBatch], size: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            hashes, lengths = _decode_block_words(block)
            is_complete = positions_within_groups(lengths) >= size - 1
            grams, counts = np.unique(
                rolling_hashes(hashes, size)[is_complete], return_counts=True
            )
            partition_ids, partition_sizes = np.unique(
                _assign_partitions(grams, partitions), return_counts=True
            )
            offsets = np.append(0, np.cumsum(partition_sizes)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(partition_ids), block["block"]),
                    "part": partition_ids,
                    "grams": pa.ListArray.from_arrays(offsets, grams.view(np.int64)),
                    "times": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32) * block["counted"]
                    ),
                }
            )


def _pack_count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows with the same block and partition into one value: delta-encoded slots, then counts."""
    for batch in batches:
        block_ids, partition_ids, slots, counts = (
            column.to_numpy() for column in batch.columns
        )
        run_starts = np.flatnonzero(
            np.diff(block_ids, prepend=-1) | np.diff(partition_ids, prepend=-1)
        )
        slot_deltas = np.diff(slots, prepend=0)
        slot_deltas[run_starts] = slots[run_starts]
        packed_runs = [
            _compress_array(run)
            for run in np.hsplit(np.stack([slot_deltas, counts]), run_starts)[1:]
        ]
        yield pa.record_batch(
            {
                "block": block_ids[run_starts],
                "part": partition_ids[run_starts],
                "answers": pa.array(packed_runs, pa.binary()),
            }
        )


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    partitions: int,
) -> pa.Table:
    [row] = block.drop_columns("ids").to_pylist()
    (hashes, lengths), counted = _decode_block_words(row), row["counted"]
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = positions_within_groups(lengths)

    context_counts = np.maximum(corpus_words - counted * lengths, 1)[doc_indices]
    ratios = 1 / context_counts
    matched_order = np.zeros(len(hashes), np.int64)
    for size in range(1, order + 1):
        is_complete = positions >= size - 1
        ngram_counts = np.zeros(len(hashes), np.int64)
        other_counts = counts.filter(pc.equal(counts["size"], size))
        ngram_counts[is_complete] = _count_leave_one_out(
            rolling_hashes(hashes, size)[is_complete],
            doc_indices[is_complete],
            counted,
            other_counts,
            partitions,
        )
        ratios = np.where(ngram_counts > 0, ngram_counts / context_counts, ratios)
        matched_order += ngram_counts > 0
        context_counts = np.maximum(np.roll(ngram_counts, 1), 1)

    backoffs = np.minimum(positions + 1, order) - matched_order
    log_scores = np.log(ratios) + backoffs * np.log(backoff)
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_words": lengths,
            "log_score": np.bincount(doc_indices, log_scores, len(lengths)).astype(
                np.float64
            ),
            "n_backoffs": np.bincount(doc_indices, backoffs, len(lengths)).astype(
                np.int64
            ),
        }
    )


def _count_leave_one_out(
    grams: np.ndarray,
    doc_indices: np.ndarray,
    counted: bool,
    answers: pa.Table,
    partitions: int,
) -> np.ndarray:
    """Return the corpus count of each n-gram in a block, excluding occurrences in its own document."""
    sort_order = stable_argsort(grams)
    grams = grams[sort_order]
    doc_indices = doc_indices[sort_order]
    is_new_gram = run_start_mask(grams)
    gram_ids = np.cumsum(is_new_gram) - 1
    totals = np.bincount(gram_ids) * counted
    partition_starts = np.searchsorted(
        _assign_partitions(grams[is_new_gram], partitions), answers["part"].to_numpy()
    )
    for start, packed in zip(partition_starts, answers["answers"].to_pylist()):
        slot_deltas, other_counts = _decompress_array(packed, np.int64).reshape(2, -1)
        totals[start + np.cumsum(slot_deltas)] += other_counts
    gram_doc_ids = np.cumsum(is_new_gram | run_start_mask(doc_indices)) - 1
    counts = np.empty(len(grams), np.int64)
    counts[sort_order] = (
        totals[gram_ids] - counted * np.bincount(gram_doc_ids)[gram_doc_ids]
    )
    return counts


def _decode_block_words(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's word hashes and document lengths."""
    hashes = _decompress_array(block["vocabulary"], np.uint64)[
        _decompress_array(block["codes"], np.int32)
    ]
    return hashes, _decompress_array(block["lengths"], np.int64)


def _assign_partitions(grams: np.ndarray, partitions: int) -> np.ndarray:
    """Assign hashes to equal-width range partitions, so a sorted list has one contiguous slice per partition."""
    return ((grams >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(
        np.int32
    )


def _compress_array(values: np.ndarray) -> bytes:
    return _get_codec()[0].compress(values.tobytes())


def _decompress_array(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(_get_codec()[1].decompress(packed), dtype)


@cache
def _get_codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
