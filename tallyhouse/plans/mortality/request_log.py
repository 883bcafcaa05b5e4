"""Batch-process a log of record requests with joins instead of running one query per request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    get,
    isnull,
    lit,
    transform,
    xxhash64,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.joins import join_by_id, join_lookup, build_bloom_predicate
from tallyhouse.operators.numbering import with_running_total
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.mortality.records import ID, POSITION, filter_records_by_ids
from tallyhouse.sources.scratch import materialize


def lookup_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the matching record's columns for each request with a ``record_id``.

    Accepts either published or raw records.
    """
    id_requests = requests.dropna(subset="record_id").selectExpr(
        "request_id", f"record_id AS {ID}"
    )
    columns = [quoted(name) for name in records.columns if name not in (ID, POSITION)]
    matches = filter_records_by_ids(records, id_requests.select(ID)).select(
        ID, lit(True).alias("found"), *columns
    )
    return (
        join_by_id(id_requests, matches, ID, "left")
        .fillna({"found": False})
        .withColumnRenamed(ID, "record_id")
    )


def resolve_pages(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``outcome``, ``page_rows``, ``first_id`` and ``last_id`` for each request without a ``record_id``.

    Each distinct filter is evaluated once, and its matches are stored as bitmasks over the ids. A running total
    of set bits locates the masks that contain a page's first and last rows, which avoids sorting the matches.
    """
    columns = [name for name in records.columns if name != POSITION]
    pages = _parse_requests(requests.filter(isnull("record_id")), columns)
    filters = (
        pages.dropna(subset="wanted")
        .groupBy("wanted")
        .agg(F.min("request_id").alias("filter_id"))
    )
    filters = materialize(filters, "filters")
    masks = materialize(_build_match_bitmasks(records, columns, filters), "matches")
    match_counts = masks.groupBy("filter_id").agg(F.sum("bits").alias("matches"))

    page_sizes = join_lookup(
        pages, filters.join(match_counts, "filter_id"), ["wanted"], "left"
    ).selectExpr(
        "request_id",
        "outcome",
        "filter_id",
        "first_place",
        "if(outcome = 'ok', greatest(least(coalesce(matches, 0) - first_place, page_limit), 0), NULL) AS page_rows",
    )
    page_bounds = page_sizes.selectExpr(
        "*",
        "explode_outer(if(page_rows > 0, array(first_place, first_place + page_rows - 1), NULL)) AS place",
    )
    ids_by_request = _with_id_at_offset(page_bounds, masks).groupBy(
        "request_id", "outcome", "page_rows"
    )
    return ids_by_request.agg(F.min(ID).alias("first_id"), F.max(ID).alias("last_id"))


def _parse_requests(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each request into its offset, limit and ``wanted`` array of filter values.

    ``wanted`` has one string per column, null where the column is not filtered. The array itself is null
    if the request is rejected, or if it filters on a null value and therefore matches nothing.
    """
    first_filter_per_column = transform(
        lit(list(columns)),
        lambda name: get(
            "filters", array_position("filters.col_name", name).cast("int") - 1
        ),
    )
    return with_columns_evaluated_once(
        requests, terms=first_filter_per_column
    ).selectExpr(
        "request_id",
        "CASE WHEN page_offset < 0 THEN 'bad_offset' WHEN page_limit < 0 THEN 'bad_limit' ELSE 'ok' END AS outcome",
        "page_limit",
        "coalesce(page_offset, 0) AS first_place",
        "if(outcome = 'ok' AND forall(terms, t -> t IS NULL OR t.wanted IS NOT NULL), terms.wanted, NULL) AS wanted",
    )


def _build_match_bitmasks(
    records: DataFrame, columns: Sequence[str], filters: DataFrame
) -> DataFrame:
    """Build a ``mask`` of matching records and its set-bit count, ``bits``, per ``filter_id`` and ``block`` of 64 ids.

    A filter's ``shape`` is a bitset of the columns it references (only the id, if it references the id), and its
    ``signature`` is the combined hash of its values in those columns. Each record is hashed once per distinct shape,
    and a bounded-size Bloom filter prunes signatures that no request uses. Candidates with equal values in the same
    block are pre-aggregated into a mask before the join with the filters, which compares the actual values to rule
    out false positives.
    """

    def format_per_column(template: str) -> list[str]:
        return [
            template.format(n=n, bit=f"{1 << n}L", column=quoted(name))
            for n, name in enumerate(columns)
        ]

    id_index = columns.index(ID)
    id_shape = f"{1 << id_index}L"
    shape_expr = " | ".join(format_per_column("nvl2(wanted[{n}], {bit}, 0)"))
    hashed_filters = filters.selectExpr(
        "*",
        f"nvl2(wanted[{id_index}], {id_shape}, {shape_expr}) AS shape",
        " ^ ".join(
            format_per_column("if(shape & {bit} = 0, 0, xxhash64({n}, wanted[{n}]))")
        )
        + " AS signature",
    )
    hashed_filters = materialize(hashed_filters, "signatures")
    string_records = records.selectExpr(
        ID, *format_per_column("string({column}) AS text_{n}")
    )
    hashed_records = with_columns_evaluated_once(
        string_records,
        **{f"hash_{n}": xxhash64(lit(n), f"text_{n}") for n in range(len(columns))},
    )
    shapes = hashed_filters.filter("shape <> 0").agg(collect_set("shape")).scalar()
    signature = expr(
        " ^ ".join(format_per_column("if(shape & {bit} = 0, 0, hash_{n})"))
    )
    record_signatures = hashed_records.withColumn("shape", explode(shapes)).withColumn(
        "signature", signature
    )
    candidates = record_signatures.filter(
        build_bloom_predicate(hashed_filters, col("signature"))
    ).selectExpr(
        ID,
        "signature",
        *format_per_column(
            f"if(shape & ({{bit}} | {id_shape}) = 0, NULL, text_{{n}}) AS text_{{n}}"
        ),
    )
    block = expr(f"{ID} DIV 64 AS block")
    mask = expr(f"bit_or(shiftleft(1L, int({ID} % 64))) AS mask")
    values_match = " AND ".join(
        format_per_column("(wanted[{n}] IS NULL OR wanted[{n}] = text_{n})")
    )
    candidate_masks = candidates.groupBy(*candidates.drop(ID).columns, block).agg(mask)
    matched_masks = (
        candidate_masks.join(hashed_filters, "signature")
        .filter(values_match)
        .select("filter_id", "block", "mask")
    )

    match_all_id = (
        hashed_filters.filter("shape = 0")
        .select("filter_id")
        .scalar()
        .alias("filter_id")
    )
    match_all_masks = (
        records.groupBy(block).agg(mask).select(match_all_id, "block", "mask").dropna()
    )
    return matched_masks.union(match_all_masks).withColumn("bits", bit_count("mask"))


def _with_id_at_offset(page_bounds: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the id of the record at zero-based offset ``place`` among the matches for each row's ``filter_id``.

    This is a binned range join. A mask covers at most 64 consecutive offsets, so it falls into one or two
    bins (``stretch``) of size 64, and each offset is compared only with the masks in its own bin.
    """
    mask_ranges = with_running_total(masks, ["filter_id"], "block", "bits").selectExpr(
        "filter_id AS mask_filter",
        "block",
        "mask",
        "running_total - bits AS low",
        "running_total - 1 AS high",
    )
    binned_masks = mask_ranges.selectExpr(
        "*", "explode(sequence(low DIV 64, high DIV 64)) AS stretch"
    )
    join_condition = expr(
        "filter_id = mask_filter AND place DIV 64 = stretch AND place BETWEEN low AND high"
    )
    bit_index = (
        "get(filter(sequence(0, 63), bit -> bit_get(mask, bit) = 1), int(place - low))"
    )
    return page_bounds.join(binned_masks, join_condition, "left").selectExpr(
        *page_bounds.columns, f"block * 64 + {bit_index} AS {ID}"
    )
