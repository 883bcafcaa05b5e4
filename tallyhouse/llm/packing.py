"""Pack document pieces into as few training sequences as possible, without splitting them further.

A single packing plan is computed from the corpus-wide length histogram. Pieces are numbered in order of length, and
each piece's sequence and offset are derived arithmetically from its number, so a task only needs its own pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.functions.names import named
from tallyhouse.llm.corpus import checkpoint_to_storage
from tallyhouse.llm.cutting_stock import Configuration, plan_sequences
from tallyhouse.operators.numbering import assign_row_id

_RUN_FIELDS = (
    "length",
    "first_sequence",
    "first_offset",
    "per_sequence",
    "first_number",
    "end_number",
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Add or overwrite each row's ``sequence_id`` and its ``offset`` in that sequence, both contiguous from 0.

    Rows with a null or non-positive length are not packed and get nulls. A length above ``capacity`` raises
    ``ValueError``. Duplicate rows are treated as separate pieces. Pieces of equal length are assigned in row hash
    order, so the result is independent of partitioning and adjacent input rows are not packed together. Empty input
    returns an empty result.
    """
    with_lengths = pieces.select(
        struct("*").alias("row"), named(length_column).cast("long").alias("length")
    )
    with_lengths = checkpoint_to_storage(
        with_lengths.withColumns(
            {"draw": xxhash64("row"), "tie": monotonically_increasing_id()}
        ),
        "pieces",
    )
    is_packable = coalesce(col("length") > 0, lit(False))
    histogram = dict(
        with_lengths.filter(is_packable)
        .groupBy(least("length", lit(capacity + 1)))
        .count()
        .collect()
    )
    ranges = pieces.sparkSession.createDataFrame(
        _build_placement_ranges(plan_sequences(histogram, capacity))
    )

    numbered = assign_row_id(
        with_lengths.filter(is_packable), ["length", "draw", "tie"], "number"
    )
    # Safe to broadcast: the number of ranges depends on the capacity, not on the corpus size.
    packed = numbered.join(broadcast(ranges), "length").filter(
        "first_number <= number AND number < end_number"
    )
    packed = packed.selectExpr(
        "row",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )
    all_pieces = packed.unionByName(
        with_lengths.filter(~is_packable).select("row"), allowMissingColumns=True
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return all_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' concatenated ``ids`` and their start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", named(ids_column).alias("ids"))))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_placement_ranges(plan: Mapping[Configuration, int]) -> pa.Table:
    """Return the range of piece numbers assigned to the slots of each (configuration, length) pair."""
    slot_groups, sequence_id = [], 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            slot_groups.append(
                (
                    length,
                    sequence_id,
                    offset,
                    per_sequence,
                    num_sequences * per_sequence,
                )
            )
            offset += length * per_sequence
        sequence_id += num_sequences
    ranges, first_number = [], 0
    for *placement, count in sorted(slot_groups):
        ranges.append(
            dict(zip(_RUN_FIELDS, (*placement, first_number, first_number + count)))
        )
        first_number += count
    return pa.Table.from_pylist(
        ranges, pa.schema([(name, pa.int64()) for name in _RUN_FIELDS])
    )
