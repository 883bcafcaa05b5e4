"""Detect near-duplicate documents with SimHash and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant that lies within half that distance of each. Every
distinct fingerprint therefore emits its Hamming ball of variants, and a single shuffle on the variant groups all
close fingerprints together. Unlike bucketing on equal bit blocks, this bounds the number of fingerprints per shuffle
key by the size of the ball, regardless of corpus size.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    from_json,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import (
    drop_documents,
    join_document_results,
    select_keyed_texts,
    checkpoint_to_storage,
)
from tallyhouse.llm.workers import map_texts
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_by_id

# Each fingerprint emits 43,745 variants at this distance, compared with 65 at distance 2.
MAX_SUPPORTED_DISTANCE = 6

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` as a signed integer, and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum id in the connected component, and is null only if every id in the component is null. Null and blank
    texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved in the output. Texts are
    never truncated, other columns are ignored, and empty input returns an empty result.
    """
    clustered = _cluster_by_fingerprint(
        select_keyed_texts(documents, id_column, text_column),
        shingle_words,
        max_distance,
    )
    component_ids = clustered.groupBy("root").agg(F.min("doc.id").alias("component_id"))
    return join_by_id(clustered, component_ids, "root").select(
        col("doc.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with nulls last. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    clustered = _cluster_by_fingerprint(
        select_keyed_texts(documents, id_column, text_column),
        shingle_words,
        max_distance,
    )
    doc_counts = checkpoint_to_storage(
        clustered.groupBy("root", "doc").count(), "members"
    )
    canonical_docs = doc_counts.groupBy("root").agg(
        F.min(struct(isnull("doc.id"), "doc"))["doc"].alias("first")
    )
    duplicates = join_by_id(doc_counts, canonical_docs, "root").selectExpr(
        "doc", "doc = first AS is_first", "count"
    )
    duplicates = checkpoint_to_storage(
        duplicates.filter("NOT is_first OR count > 1"), "surplus"
    )

    unique_rows = drop_documents(documents, duplicates, id_column, text_column)
    duplicated_canonical_docs = duplicates.filter("is_first")
    if duplicated_canonical_docs.isEmpty():
        return unique_rows
    exact_duplicates = join_document_results(
        documents, duplicated_canonical_docs, id_column, text_column, "left_semi"
    )
    return unique_rows.union(exact_duplicates.dropDuplicates(["doc"]).select("row.*"))


def compute_simhash(text: str, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges with the same connected components as all pairs within ``max_distance``.

    A variant's hub is the fingerprint nearest to it. If two close fingerprints share a variant at their midpoint,
    both are also close to its hub, so one edge per fingerprint and variant is enough.
    """
    radius = (max_distance + 1) // 2
    flip_masks = (
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(64), num_bits)
    )
    ball_masks = from_json(
        lit(str([(mask + 2**63) % 2**64 - 2**63 for mask in flip_masks])),
        "array<bigint>",
    )
    # Shuffle the flip mask instead of the fingerprint: it is sparse, so it costs little, and XOR recovers the original.
    exploded = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", explode(ball_masks).alias("flip"))
    )
    variants = exploded.selectExpr("fingerprint ^ flip AS variant", "flip")
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flip"), "flip")
    with_hubs = variants.withColumn(
        "hub_flip",
        first("flip").over(variant_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    edges = with_hubs.filter("flip <> hub_flip").selectExpr(
        "variant ^ flip AS fingerprint", "variant ^ hub_flip AS hub"
    )
    return edges.distinct().filter(expr("bit_count(fingerprint ^ hub)") <= max_distance)


def _cluster_by_fingerprint(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc``, ``fingerprint`` and ``root``, the minimum fingerprint in the connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {MAX_SUPPORTED_DISTANCE}"
        )

    def compute_fingerprints(batch: list[str]) -> dict:
        return {"fingerprint": [compute_simhash(text, shingle_words) for text in batch]}

    fingerprints = checkpoint_to_storage(
        map_texts(texts, compute_fingerprints, "fingerprint bigint"), "fingerprints"
    )
    edges = checkpoint_to_storage(
        build_hamming_ball_edges(fingerprints, max_distance), "links"
    )
    roots = find_connected_components(edges, "fingerprint", "hub").withColumnRenamed(
        "node", "fingerprint"
    )
    return join_by_id(fingerprints, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
