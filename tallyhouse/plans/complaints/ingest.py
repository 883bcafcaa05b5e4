"""Ingest complaint exports, given as a directory of CSV files or a DataFrame of ``file_id`` and ``csv_text``.

A file is rejected unless it contains each required header exactly once, and a record is quarantined unless
its field count matches the header. Every job writes both to error tables alongside its output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.csv_text import split_fields, split_records
from tallyhouse.operators.csv_records import (
    explode_records,
    repartition_files,
    with_header,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    POSITION,
    REQUIRED_HEADERS,
    YEAR,
    complaint_year,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Warehouse
from tallyhouse.sources.text_files import TextFolder

COMPLAINTS_TABLE = "complaints"
ORIGINS_TABLE = "complaints_origins"
REJECTED_FILES_TABLE = "complaints_refused_files"
QUARANTINED_RECORDS_TABLE = "complaints_quarantined_records"
SUMMARY_TABLE = "complaints_export_summary"
SUMMARY_CHECK_TABLE = "complaints_export_summary_check"

Exports = DataFrame | str

_SOURCE_RECORD_KEY = ["file_id", "record_no"]
_POSITIONS_PER_FILE = 2**36

# Values this high are sentinels rather than sequence numbers, and incrementing from them could overflow.
_SENTINEL_BASE = 2**62


def read_exports(spark: SparkSession, exports: Exports, first_id: int = 1) -> DataFrame:
    """Return the exports as a DataFrame. Files in a directory keep their ``file_name`` and get ids in that order."""
    return (
        exports
        if isinstance(exports, DataFrame)
        else TextFolder(spark, exports).numbered(first_id)
    )


def read_complaints(warehouse: Warehouse) -> DataFrame:
    """Read the complaints table with ``row_pos``, which gives downstream jobs the ingestion order."""
    stored_df = warehouse.table(COMPLAINTS_TABLE).read()
    if POSITION in stored_df.columns:
        return stored_df
    return stored_df.selectExpr(
        f"file_id * {_POSITIONS_PER_FILE} + record_no AS {POSITION}", *FIELDS
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header into ``column_count``, sorted ``missing_columns``, ``extra_count`` and ``passed``."""
    return _with_header_validation(files).drop("csv_text", "header")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the files whose header and records duplicate those of ``first_file_id`` and would be ingested twice.

    Line endings and empty lines are ignored. Files are compared by a 128-bit fingerprint of their
    numbered records, so the contents of duplicate files never have to be shuffled to the same task.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "record_no", "record")) for seed in (1, 2)]
    fingerprints = (
        explode_records(repartition_files(files))
        .groupBy("file_id")
        .agg(
            array(*hashes).alias("fingerprint"),
            F.max("record_no").alias("record_count"),
        )
    )
    fingerprints = materialize(fingerprints.filter("record_count > 0"), "fingerprints")
    first_files = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_file_id")
    )
    duplicates = join_lookup(fingerprints, first_files, ["fingerprint"]).filter(
        "file_id > first_file_id"
    )
    return duplicates.select("file_id", "first_file_id", "record_count")


@scratch_scope()
def ingest_exports(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Create or replace the complaints table from the exports and return the stored table."""
    parsed = _parse_files(read_exports(warehouse.spark, exports))
    return _run_with_error_reports(
        lambda: warehouse.table(COMPLAINTS_TABLE).replace(
            _filter_valid_records(parsed)
        ),
        parsed,
        warehouse,
    )


@scratch_scope()
def append_new_exports(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Append the records whose id is not in the complaints table, and return the stored rows with their lineage.

    Records without an id are also quarantined, because they could not be deduplicated on a rerun. New rows are
    ordered after existing ones: ``row_pos`` continues from its current maximum, and ``complaints_origins`` records
    each row's source file. In a table built by :func:`ingest_exports`, files read from a directory continue the
    ``file_id`` sequence instead.
    """
    table = warehouse.table(COMPLAINTS_TABLE)
    existing_df = table.read()
    has_position = POSITION in existing_df.columns
    sequence_col = col(POSITION if has_position else "file_id")
    [max_seq] = (
        existing_df.filter(sequence_col < _SENTINEL_BASE)
        .agg(zeroifnull(F.max(sequence_col)))
        .first()
    )
    parsed = _parse_files(
        read_exports(warehouse.spark, exports, 1 if has_position else max_seq + 1),
        require_id=True,
    )
    new_df = join_lookup(
        _filter_valid_records(parsed),
        existing_df.select(ID).distinct(),
        [ID],
        "left_anti",
    )

    def append_with_positions() -> DataFrame:
        numbered_df = assign_row_id(new_df, _SOURCE_RECORD_KEY, POSITION, max_seq + 1)
        appended_df = table.append(
            existing_df.limit(0).unionByName(numbered_df, allowMissingColumns=True)
        ).drop(*_SOURCE_RECORD_KEY)
        return (
            warehouse.table(ORIGINS_TABLE)
            .append(numbered_df.select(POSITION, *_SOURCE_RECORD_KEY))
            .join(appended_df, POSITION)
        )

    return _run_with_error_reports(
        append_with_positions if has_position else lambda: table.append(new_df),
        parsed,
        warehouse,
    )


@scratch_scope()
def summarize_exports(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Write complaint counts per non-null year, plus a reconciliation against the accepted record count."""
    parsed = _parse_files(read_exports(warehouse.spark, exports), [ID, YEAR])
    count_exprs = [count(ID).alias("complaint_count"), count("*").alias("records")]
    by_year = _filter_valid_records(parsed).groupBy(complaint_year()).agg(*count_exprs)
    by_year = _run_with_error_reports(
        lambda: materialize(by_year, "years"), parsed, warehouse
    )

    summary = (
        by_year.dropna(subset="complaint_year")
        .drop("records")
        .orderBy("complaint_year")
    )
    reconciliation = by_year.selectExpr(
        "coalesce(sum(records), 0) AS accepted_records",
        "coalesce(sum(complaint_count) FILTER (WHERE complaint_year IS NOT NULL), 0) AS counted_records",
    ).selectExpr("*", "accepted_records = counted_records AS adds_up")
    written_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SUMMARY_TABLE).replace(summary),
        lambda: warehouse.table(SUMMARY_CHECK_TABLE).replace(reconciliation),
    )
    return written_df


def _with_header_validation(files: DataFrame) -> DataFrame:
    names = coalesce("header", array().cast("array<string>"))
    required = lit(sorted(REQUIRED_HEADERS))
    missing = array_except(required, names)
    matched_count = size(F.filter(names, lambda name: array_contains(required, name)))
    validation_cols = {
        "column_count": size(names),
        "missing_columns": array_join(missing, ","),
        "extra_count": size(names) - matched_count,
        "passed": (size(missing) == 0) & (matched_count == len(REQUIRED_HEADERS)),
    }
    return with_header(files).withColumns(validation_cols)


def _parse_files(
    files: DataFrame, columns: Sequence[str] = FIELDS, require_id: bool = False
) -> DataFrame:
    """Parse each file once, materializing one row per record and one per rejected file (see ``refused``).

    Each record has the requested ``columns``. Quarantined records also have a ``reason`` and their raw text.
    """
    positions = transform(
        lit(list(REQUIRED_HEADERS)),
        lambda name: array_position("header", name).cast("int"),
    )
    validated_df = _with_header_validation(repartition_files(files))
    rejection = when(
        ~col("passed"),
        struct(*validated_df.drop("csv_text", "header", "passed").columns),
    )
    exploded = posexplode_outer(when(col("passed"), split_records("csv_text"))).alias(
        "record_no", "record"
    )
    records = with_columns_evaluated_once(
        validated_df, positions=positions, refused=rejection
    )
    records = records.select(
        "file_id", "refused", "column_count", "positions", exploded
    ).filter("NOT record_no <=> 0")
    field_exprs = {
        name: expr(f"nullif(get(fields, positions[{FIELDS.index(name)}] - 1), '')")
        for name in columns
    }
    reason = when(size("fields") != col("column_count"), "field_count")
    if require_id:
        reason = reason.when(isnotnull("record") & isnull(ID), "id_missing")
    parsed = (
        with_columns_evaluated_once(records, fields=split_fields("record"))
        .withColumns(field_exprs)
        .withColumn("reason", reason)
    )
    exprs = [
        "file_id",
        "bigint(record_no) AS record_no",
        *columns,
        "refused",
        "nvl2(reason, record, NULL) AS record",
    ]
    return materialize(parsed.selectExpr(*exprs, "reason"), "records")


def _filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("record_no IS NOT NULL AND reason IS NULL").drop(
        "refused", "record", "reason"
    )


def _run_with_error_reports(
    action: Callable[[], DataFrame], parsed: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run a job's main action while concurrently writing its rejected files and quarantined records."""
    rejected_df = parsed.filter("record_no IS NULL").select("refused.*")
    quarantined_df = parsed.filter("reason IS NOT NULL").select(
        *_SOURCE_RECORD_KEY, "record", "reason"
    )
    result, _, _ = run_concurrently(
        warehouse.spark,
        action,
        lambda: warehouse.table(REJECTED_FILES_TABLE).replace(rejected_df),
        lambda: warehouse.table(QUARANTINED_RECORDS_TABLE).replace(quarantined_df),
    )
    return result
