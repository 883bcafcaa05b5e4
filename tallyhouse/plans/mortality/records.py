"""Cleaning, id assignment and paginated queries for mortality records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tallyhouse.functions.names import quoted
from tallyhouse.operators.cleaning import (
    coerce_numeric,
    normalize_category,
    trim_strings,
)
from tallyhouse.operators.filtering import filter_any_column, matches_text_filters
from tallyhouse.operators.inference import infer_column_types
from tallyhouse.operators.numbering import assign_row_id, get_rows_at_positions
from tallyhouse.operators.paging import is_shallow_page, paginate
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.sources.exports import write_result
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Warehouse

RECORDS_TABLE = "mortality"
POSITION = "row_pos"
ID = "id"

INTEGER_COLUMNS = (POSITION, "district_id", "report_year")
TEXT_COLUMNS = (
    "leading_cause",
    "sex",
    "race_ethnicity",
    "deaths",
    "death_rate",
    "age_adjusted_death_rate",
)

# Abbreviations used in the sex column, matched case-insensitively.
SEX_SYNONYMS = {"M": "Male", "F": "Female"}


def clean_records(raw: DataFrame) -> DataFrame:
    """Trim all string columns and normalize the labels of any column named ``sex`` (case-insensitive)."""
    sex_columns = [name for name in raw.columns if name.lower() == "sex"]
    cleaned = trim_strings(raw, skip=sex_columns)
    for name in sex_columns:
        cleaned = normalize_category(cleaned, name, SEX_SYNONYMS)
    return cleaned


def number_records(raw: DataFrame) -> DataFrame:
    """Clean the records and add a zero-based sequential ``id`` in file order."""
    return clean_records(assign_row_id(raw, [POSITION], ID))


@scratch_scope()
def publish_records(
    source: DataFrame | str, warehouse: Warehouse, multi_line: bool = True
) -> DataFrame:
    """Overwrite the records table from a DataFrame with ``row_pos`` or from CSV files, and return the written table.

    CSV values are read as raw strings, so ``07`` and ``NA`` are preserved. Files without ``row_pos`` get ids in file
    order. Set ``multi_line=False`` if no field contains a line break, so that large files are splittable.
    """
    if isinstance(source, DataFrame):
        return warehouse.table(RECORDS_TABLE).replace(number_records(source))
    csv_df = scan_csv(
        warehouse.spark,
        source,
        False,
        missing_tokens=(),
        multi_line=multi_line,
        position=POSITION,
    )
    has_source_positions = (POSITION, "string") in csv_df.dtypes
    typed = _cast_integer_columns(csv_df)
    numbered = (
        number_records(typed)
        if has_source_positions
        else clean_records(typed).withColumn(ID, col(POSITION))
    )
    return warehouse.table(RECORDS_TABLE).replace(numbered)


def filter_records_by_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the published or raw records whose ``id`` is in ``ids``.

    For raw records, ids are assigned using only the position column, and only matching rows are cleaned.
    """
    if ID in records.columns:
        return records.join(ids.distinct(), ID, "left_semi")
    positions = assign_row_id(records.select(POSITION), [POSITION], ID).join(
        ids.distinct(), ID, "left_semi"
    )
    return clean_records(records.join(materialize(positions, "places"), POSITION))


def find_records(
    records: DataFrame,
    filters: Mapping[str, object] | None = None,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of the published or raw records that match all filters, paginated by id.

    Positions sort in the same order as ids, so raw records are paginated by position and only that page is cleaned.
    """
    column_filters = {
        name: value for name, value in (filters or {}).items() if name != POSITION
    }
    if ID in records.columns or ID in column_filters:
        numbered = records if ID in records.columns else number_records(records)
        return paginate(
            filter_any_column(numbered, column_filters), [ID], offset, limit
        ).drop(POSITION)
    positions = paginate(
        filter_any_column(clean_records(records), column_filters).select(POSITION),
        [POSITION],
        offset,
        limit,
    )
    if is_shallow_page(offset, limit):
        page = get_rows_at_positions(
            records, POSITION, [position for (position,) in positions.collect()], ID
        )
    else:
        page = _assign_ids_to_matches(
            records,
            column_filters,
            *positions.agg(F.min(POSITION), F.max(POSITION)).first(),
        )
    return clean_records(page).drop(POSITION)


def list_records(
    records: DataFrame,
    output_path: str,
    filters: Mapping[str, object] | None = None,
    offset: int = 0,
    limit: int | None = None,
    output_format: str = "json",
) -> DataFrame:
    """Write the page from :func:`find_records` in id order as a JSON array or CSV, and read it back."""
    is_presorted = ID not in records.columns and not is_shallow_page(offset, limit)
    return write_result(
        find_records(records, filters, offset, limit),
        output_path,
        [ID],
        output_format,
        is_presorted,
    )


def _cast_integer_columns(df: DataFrame) -> DataFrame:
    """Cast the known integer columns, plus any unknown column whose values all round-trip through ``bigint``."""
    unknown_columns = [
        name for name in df.columns if name not in (*INTEGER_COLUMNS, *TEXT_COLUMNS)
    ]
    type_checks = {
        "integer": lambda column: when(
            col(column).try_cast("bigint").cast("string") == col(column), True
        )
    }
    inferred_types = (
        infer_column_types(df.select(*map(quoted, unknown_columns)), type_checks)
        if unknown_columns
        else {}
    )
    return coerce_numeric(
        df,
        [name for name in df.columns if name in (*INTEGER_COLUMNS, *inferred_types)],
        whole=True,
    )


def _assign_ids_to_matches(
    raw: DataFrame,
    filters: Mapping[str, object],
    min_pos: int | None,
    max_pos: int | None,
) -> DataFrame:
    """Return matching raw records in an inclusive position range, with ids. Other rows shuffle only their position."""
    cleaned = clean_records(raw.withColumn("_raw", struct("*")))
    is_on_page = col(POSITION).between(
        lit(min_pos), lit(max_pos)
    ) & matches_text_filters(cleaned, filters)
    numbered = assign_row_id(
        cleaned.select(POSITION, when(is_on_page, col("_raw")).alias("_raw")),
        [POSITION],
        ID,
    )
    return numbered.filter(isnotnull("_raw")).select("_raw.*", ID)
