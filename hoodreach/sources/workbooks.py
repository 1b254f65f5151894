"""Parse agency workbooks into DataFrames.

Sheet 1 of a workbook lists facilities, with columns in any order. Columns A and B of sheet 2 hold the
workbook's own type-to-category lookup. The first non-blank row of each sheet is its header.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions.numbers import format_shortest_decimal
from hoodreach.sources.scratch import checkpoint
from hoodreach.sources.xlsx import SHEET_TYPE, decode_batches

# Output column names mapped to their headers in the facility sheet.
LISTING_HEADERS = {
    "facility_name": "Name",
    "facility_type": "Type",
    "address": "Address",
}
TEXT_HEADERS = {**LISTING_HEADERS, "description": "Description"}
NUMBER_HEADERS = {"places": "Places"}
REQUIRED_HEADERS = ("Type", "Address")


def decode(workbooks_df: DataFrame, sheets: Sequence[int]) -> DataFrame:
    """Replace ``xlsx`` by a column ``sheet_<n>`` of non-blank rows for each of ``sheets``, counted from 1.

    An absent sheet is null. An unreadable file stops nothing: ``problem`` says what is wrong with it.
    """
    if any(sheet < 1 for sheet in sheets):
        raise ValueError(f"sheets are counted from 1, got {sheets}")
    null_sheet_exprs = (
        f"cast(NULL AS {SHEET_TYPE}) AS sheet_{sheet}" for sheet in sheets
    )
    schema = (
        workbooks_df.drop("xlsx")
        .selectExpr("*", "string(NULL) AS problem", *null_sheet_exprs)
        .schema
    )
    return workbooks_df.mapInArrow(
        partial(decode_batches, sheet_numbers=tuple(sheets)), schema
    )


def _data_rows_sql(sheet: int) -> str:
    return f"slice(sheet_{sheet}, 2, greatest(size(sheet_{sheet}), 0))"


def _with_header_indexes(
    decoded_df: DataFrame, sheet: int, headers: dict[str, str]
) -> DataFrame:
    """Add ``_at_<column>`` for each column: the 0-based index of its first matching header, or -1 if missing."""
    header_sql = f"get(sheet_{sheet}, 0).cells"
    index_exprs = (
        f"int(zeroifnull(array_position({header_sql}, '{header}'))) - 1 AS _at_{c}"
        for c, header in headers.items()
    )
    return decoded_df.selectExpr("*", *index_exprs)


def _complete_lookup_rows_sql(sheet: int) -> str:
    entry_sql = "struct(row.source_row, get(row.cells, 0) AS facility_type, get(row.cells, 1) AS category)"
    is_complete = "entry.facility_type IS NOT NULL AND entry.category IS NOT NULL"
    return f"filter(transform({_data_rows_sql(sheet)}, row -> {entry_sql}), entry -> {is_complete})"


def extract_facility_rows(decoded_df: DataFrame, sheet: int = 1) -> DataFrame:
    """Return one row per facility in a decoded sheet, with its ``workbook_id`` and ``source_row``."""
    return (
        _with_header_indexes(decoded_df, sheet, TEXT_HEADERS | NUMBER_HEADERS)
        .selectExpr("*", f"inline({_data_rows_sql(sheet)})")
        .selectExpr(
            "workbook_id",
            "source_row",
            *(f"get(cells, _at_{column}) AS {column}" for column in TEXT_HEADERS),
            *(f"get(numbers, _at_{column}) AS {column}" for column in NUMBER_HEADERS),
        )
    )


def extract_lookup_rows(decoded_df: DataFrame, sheet: int = 2) -> DataFrame:
    """Return one row per lookup entry that has both a ``facility_type`` and a ``category``."""
    return decoded_df.selectExpr(
        "workbook_id", f"inline({_complete_lookup_rows_sql(sheet)})"
    )


def _extra_cells_sql(sheet: int) -> str:
    """Build SQL for a header-to-value map of the non-null cells of ``row`` outside ``LISTING_HEADERS``.

    For duplicate headers, only the leftmost column is used.
    """
    header_sql = f"get(sheet_{sheet}, 0).cells"
    listing_headers_sql = ", ".join(map(repr, LISTING_HEADERS.values()))
    cells_sql = f"transform({header_sql}, (name, i) -> struct(name AS name, get(row.cells, i) AS text))"
    is_extra_cell = f"cell.text IS NOT NULL AND cell.name NOT IN ({listing_headers_sql}) AND array_position({header_sql}, cell.name) = i + 1"
    return f"map_from_entries(filter({cells_sql}, (cell, i) -> {is_extra_cell}))"


def _all_cells_sql(sheet: int) -> str:
    """Build SQL for the ``header`` and ``value`` of each non-null cell of ``row`` with a header, in column order."""

    def cell_text_sql(row_sql: str) -> str:
        return f"coalesce({format_shortest_decimal(f'get({row_sql}.numbers, i)')}, get({row_sql}.cells, i))"

    cell_sql = f"named_struct('header', {cell_text_sql(f'get(sheet_{sheet}, 0)')}, 'value', {cell_text_sql('row')})"
    is_populated = "cell.header IS NOT NULL AND cell.value IS NOT NULL"
    return f"filter(transform(row.cells, (shown, i) -> {cell_sql}), cell -> {is_populated})"


def parse_deliveries(
    workbooks_df: DataFrame, other_columns: bool = False, all_cells: bool = False
) -> DataFrame:
    """Parse and validate workbooks, checkpointing the result so that each is decoded only once.

    Replaces ``xlsx`` with its SHA-256 ``digest``, the ``listed`` and ``lookup`` arrays, and a ``fault``
    code. ``fault`` is null for a valid workbook, and otherwise ``unreadable`` (with details in
    ``problem``), ``no_lookup_sheet`` or ``missing_column``. If ``other_columns`` is set, each facility
    gets an ``other_columns`` map from additional headers to cell values. If ``all_cells`` is set, each
    facility gets a ``cells`` array of all its non-null cells that have a header.
    """
    decoded_df = decode(workbooks_df.withColumn("digest", F.sha2("xlsx", 256)), (1, 2))
    is_missing_header = " OR ".join(
        f"_at_{c} < 0"
        for c, header in LISTING_HEADERS.items()
        if header in REQUIRED_HEADERS
    )
    fields_sql = ", ".join(
        f"get(row.cells, _at_{column}) AS {column}" for column in LISTING_HEADERS
    )
    if other_columns:
        fields_sql += f", {_extra_cells_sql(1)} AS other_columns"
    if all_cells:
        fields_sql += f", {_all_cells_sql(1)} AS cells"
    parsed_df = _with_header_indexes(decoded_df, 1, LISTING_HEADERS).selectExpr(
        *(f"`{column}`" for column in decoded_df.drop("sheet_1", "sheet_2").columns),
        f"""CASE WHEN problem IS NOT NULL THEN 'unreadable'
                 WHEN sheet_2 IS NULL THEN 'no_lookup_sheet'
                 WHEN {is_missing_header} THEN 'missing_column' END AS fault""",
        f"transform({_data_rows_sql(1)}, row -> struct(row.source_row, {fields_sql})) AS listed",
        f"{_complete_lookup_rows_sql(2)} AS lookup",
    )
    return checkpoint(parsed_df)
