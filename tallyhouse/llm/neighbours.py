"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH with collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). Each
random projection stores the vectors in a sorted array. A query defines a window centred on its own projection in
every array, and vectors that fall into enough windows become candidates for exact scoring. Instead of rehashing at
a larger radius, the windows are widened until the radius covers the neighbours found (virtual rehashing).

All vectors are indexed in blocks of bounded size, and every query block is searched against every vector block. The
vector blocks are processed in waves of increasing size. The current top k sets each query's radius for the next
wave, so its windows narrow over time and each block returns only candidates that can improve the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit, pmod, sequence, size
from pyspark.sql.types import StructType

from tallyhouse.functions.names import named
from tallyhouse.llm.corpus import checkpoint_to_storage
from tallyhouse.llm.words import positions_within_groups
from tallyhouse.llm.workers import distribute_package
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import top_k

_INITIAL_RADIUS = 1 / 32
_LEAST_GROWTH, _MOST_GROWTH = 1.15, 16.0

# Keep the radius above zero: rounding error can shift the projection of even an exact duplicate of the query.
_MIN_RADIUS = 1e-6

# Each wave multiplies the total number of blocks searched by this factor.
_WAVE_GROWTH_FACTOR = 16

# When windows cover more than this fraction of a block, it is faster to count collisions from each vector's ranks.
_WIDE_SHARE = 0.05


@dataclass(frozen=True)
class CollisionCountingConfig:
    """LSH parameters. Each window extends ``half_width`` times the radius on either side of the query.

    ``miss_probability`` is an approximate upper bound on the probability of missing a true neighbour, regardless of
    the data distribution. More ``projections`` leave fewer candidates to score exactly.
    """

    projections: int = 224
    half_width: float = 1.4
    miss_probability: float = 0.08
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.projections < 2**8:
            raise ValueError(
                "collisions are counted in one byte, so choose 1 to 255 projections"
            )

    def threshold(self) -> int:
        """Return the collision count that a vector at exactly the search radius reaches with the target probability."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        count_dist = NormalDist(
            self.projections * collision_prob,
            math.sqrt(self.projections * collision_prob * (1 - collision_prob)),
        )
        return max(0, math.floor(count_dist.inv_cdf(self.miss_probability)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a 1-based ``rank``, the neighbour's id and the exact cosine similarity as ``score``.
    Self-matches are excluded and ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Only vectors of the same dimension are compared. Rows are skipped if the id is null or the vector is
    null, empty, all zeros, or contains a null or non-finite value. Duplicate rows count once, and queries with the
    same id share one ranking. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    distribute_package(spark)
    num_vector_blocks = vectors.count() // block_rows + 1
    num_full_query_blocks = queries.count() // block_rows
    valid_vectors, valid_queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    schema = StructType().add("query_id", valid_queries.schema["id"].dataType)
    schema = schema.add("id", valid_vectors.schema["id"].dataType).add(
        "score", "double"
    )

    def search_cell(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _search_cell(cell_vectors, cell_queries, k, config)

    def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
        num_query_blocks = (
            max(
                num_full_query_blocks,
                spark.sparkContext.defaultParallelism // len(wave),
            )
            + 1
        )
        left = _replicate_to_grid_cells(
            valid_vectors,
            "vector_block",
            num_vector_blocks,
            "query_block",
            range(num_query_blocks),
        )
        left = left.filter(col("vector_block").between(wave[0], wave[-1]))
        right = _replicate_to_grid_cells(
            wave_queries, "query_block", num_query_blocks, "vector_block", wave
        )
        cell_keys = "vector_block", "query_block", "size"
        return (
            left.groupBy(*cell_keys)
            .cogroup(right.groupBy(*cell_keys))
            .applyInArrow(search_cell, schema)
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, [desc("score"), asc("id")], k, ["query_id"])

    neighbours = select_top_k(
        search_wave(
            range(1), valid_queries.withColumn("floor", lit(None).cast("double"))
        )
    )
    for wave in _iter_remaining_waves(num_vector_blocks):
        neighbours = checkpoint_to_storage(neighbours, "neighbours")
        min_scores = neighbours.filter(col("place") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        neighbours = select_top_k(
            neighbours.drop("place").union(
                search_wave(
                    wave, join_lookup(valid_queries, min_scores, ["id"], "left")
                )
            )
        )
    return neighbours.toDF("query_id", "rank", id_column, "score")


class BlockIndex:
    """An LSH index over one block of vectors, with one sorted array per projection."""

    def __init__(self, vectors: np.ndarray, config: CollisionCountingConfig):
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._half_width = config.half_width
        self._threshold = config.threshold()
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, vectors.shape[1])
        )
        projected = self._directions @ (vectors / self._norms[:, None]).T
        order = projected.argsort(axis=1).astype(np.min_scalar_type(len(vectors)))
        self._members = order.ravel()
        self._places = np.empty_like(order)
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)
        # Offset each array into a disjoint value range so that a single binary search covers all projections.
        self._extent = np.abs(projected).max() + 1
        self._shifts = 3 * self._extent * np.arange(config.projections)[:, None]
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts
        ).ravel()

    def search(
        self,
        query: np.ndarray,
        k: int,
        exclude_mask: np.ndarray,
        min_score: float | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of all candidates scored while searching for the ``k`` nearest.

        ``min_score`` is a similarity already reached by ``k`` vectors in other blocks. It fixes the final radius
        in advance.
        """
        norm = np.linalg.norm(query)
        radius = (
            _INITIAL_RADIUS if min_score is None else _cosine_to_distance(min_score)
        )
        centres = self._directions @ (query / norm)
        unscored_mask = ~exclude_mask
        candidates = np.empty(0, np.intp)
        cosines = np.empty(0)
        while unscored_mask.any():
            collisions = self._collisions(centres, radius)
            new_candidates = np.flatnonzero(
                unscored_mask & (collisions >= self._threshold)
            )
            unscored_mask[new_candidates] = False
            dot_products = np.einsum("ij,j->i", self._vectors[new_candidates], query)
            candidates = np.append(candidates, new_candidates)
            cosines = np.append(
                cosines, dot_products / (self._norms[new_candidates] * norm)
            )
            if min_score is not None:
                break
            if len(cosines) >= k:
                kth_distance = _cosine_to_distance(np.partition(cosines, -k)[-k])
                if kth_distance <= radius:
                    break
                radius = kth_distance
            else:
                # Skip radii at which the k-th highest collision count is not expected to reach the threshold.
                kth_count = int(
                    np.sort(collisions[~exclude_mask], kind="stable")[-k:][0]
                )
                radius *= min(
                    max(self._reach(self._threshold) / self._reach(kth_count), 1)
                    * _LEAST_GROWTH,
                    _MOST_GROWTH,
                )
        return candidates, cosines

    def _reach(self, collisions: int) -> float:
        """Estimate the window half-width, relative to a vector's distance, that yields the given collision count."""
        return NormalDist().inv_cdf(
            (1 + (collisions + 1) / (len(self._directions) + 2)) / 2
        )

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        endpoints = np.clip(
            centres[:, None] + np.array([-1, 1]) * self._half_width * radius,
            -self._extent,
            self._extent,
        )
        bounds = np.searchsorted(self._sorted, endpoints + self._shifts).T
        widths = bounds[1] - bounds[0]
        if widths.sum() <= _WIDE_SHARE * len(self._sorted):
            members = self._members[
                np.repeat(bounds[0], widths) + positions_within_groups(widths)
            ]
            return np.bincount(members, minlength=len(self._vectors)).astype(np.uint8)
        starts, stops = (
            bounds - np.arange(0, len(self._sorted), len(self._vectors))
        ).astype(self._places.dtype)
        # Ranks below the window start wrap around to large unsigned values, so one comparison checks both bounds.
        in_window = self._places - starts[:, None] < (stops - starts)[:, None]
        return in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)


def _cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, _MIN_RADIUS**2))


def _iter_remaining_waves(num_blocks: int) -> Iterator[range]:
    """Yield exponentially growing ranges of block indices, covering every block except the first."""
    start = 1
    while start < num_blocks:
        yield range(start, min(start * _WAVE_GROWTH_FACTOR, num_blocks))
        start *= _WAVE_GROWTH_FACTOR


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        named(id_column).alias("id"), named(vector_column).alias("vector")
    )
    all_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return rows.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
    ).distinct()


def _replicate_to_grid_cells(
    rows: DataFrame, block_column: str, num_blocks: int, other: str, other_blocks: range
) -> DataFrame:
    """Assign each row to a block by hash, then replicate it for every block of the ``other`` side."""
    bucketed = rows.withColumns(
        {block_column: pmod(F.hash("id", "vector"), num_blocks), "size": size("vector")}
    )
    return bucketed.withColumn(
        other, explode(sequence(lit(other_blocks[0]), lit(other_blocks[-1])))
    )


def _search_cell(
    vectors: pa.Table, queries: pa.Table, k: int, config: CollisionCountingConfig
) -> pa.Table:
    vectors = vectors.sort_by("id")
    query_indices = []
    neighbour_indices = []
    scores = []
    if len(vectors) and len(queries):
        index = BlockIndex(_to_scaled_matrix(vectors), config)
        ids = vectors["id"].to_numpy()
        min_scores = queries["floor"].to_pylist()
        for i, (query_id, query, min_score) in enumerate(
            zip(queries["id"].to_numpy(), _to_scaled_matrix(queries), min_scores)
        ):
            candidates, cosines = index.search(query, k, ids == query_id, min_score)
            top_indices = np.lexsort((candidates, -cosines))[:k]
            if min_score is not None:
                top_indices = top_indices[cosines[top_indices] >= min_score]
            query_indices += [i] * len(top_indices)
            neighbour_indices += candidates[top_indices].tolist()
            scores += cosines[top_indices].tolist()
    return pa.table(
        {
            "query_id": queries["id"].take(pa.array(query_indices, pa.int64())),
            "id": vectors["id"].take(pa.array(neighbour_indices, pa.int64())),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow when squaring. Cosines are unaffected."""
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
