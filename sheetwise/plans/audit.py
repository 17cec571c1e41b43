"""Audits of the raw sheets: sheet decisions, header layouts and cell values.

The value audits show, for every distinct raw text feeding a field, what the
standardisation makes of it.  Rows are first folded to (value, count) by a
partial aggregate; the parsing expressions then run once per distinct value,
not once per row.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.functions import cells as C
from sheetwise.operators import sheets as S
from sheetwise.schema import HEADER_ALIASES
from sheetwise.session import materialize
from sheetwise.sources.tables import SourceTables


def usable_sheets(tables: SourceTables) -> DataFrame:
    """Every sheet with its status: note, empty or used."""
    return S.sheet_status(tables.sheets, tables.sheet_rows).select(
        "workbook_id", "sheet_pos", "sheet_name", "status"
    )


def resolve_sheet_headers(tables: SourceTables) -> DataFrame:
    """Column positions feeding the eleven fields, per used sheet."""
    return S.resolve_sheet_headers(S.sheet_status(tables.sheets, tables.sheet_rows))


def sheet_rows_with_headers(tables: SourceTables) -> DataFrame:
    """Every sheet row with its sheet's name and header row."""
    return S.sheet_rows_with_headers(tables.workbooks, tables.sheets, tables.sheet_rows)


def _used(tables: SourceTables) -> DataFrame:
    return S.sheet_status(tables.sheets, tables.sheet_rows).where(F.col("status") == S.USED)


def sheet_month_numbers(tables: SourceTables) -> DataFrame:
    """Month number derived from each distinct used sheet name."""
    return (
        _used(tables)
        .groupBy("sheet_name")
        .agg(F.count(F.lit(1)).alias("sheets"))
        .select("sheet_name", C.month_number(F.col("sheet_name")).alias("mes_num"), "sheets")
    )


def sheet_layout_inventory(tables: SourceTables) -> DataFrame:
    """Distinct header rows in use, with their sheets, uploads and rows."""
    return _used(tables).groupBy("headers").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_distinct("workbook_id").alias("uploads"),
        F.sum("rows").cast("long").alias("rows"),
    )


def unmapped_headers(tables: SourceTables) -> DataFrame:
    """Header texts of used sheets that feed no field."""
    accepted = list(chain.from_iterable(HEADER_ALIASES.values()))
    per_sheet = _used(tables).select(
        "workbook_id", "sheet_pos", "rows", F.explode(F.array_distinct("headers")).alias("header")
    )
    return (
        per_sheet.where(F.col("header").isNotNull() & ~F.col("header").isin(accepted))
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("sheets"), F.sum("rows").cast("long").alias("rows"))
    )


def raw_cells(tables: SourceTables) -> DataFrame:
    """Raw field texts of every row of every used sheet (all uploads)."""
    status = S.sheet_status(tables.sheets, tables.sheet_rows)
    layout = S.used_sheet_layout(status)
    return S.raw_field_cells(tables.sheet_rows, layout)


def _value_counts(tables: SourceTables, field: str, name: str = "rows") -> DataFrame:
    return (
        raw_cells(tables)
        .groupBy(F.col(field).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def normalize_activity_values(tables: SourceTables) -> DataFrame:
    """Each distinct raw activity with its normalised spelling."""
    return _value_counts(tables, "tipo_atividade").select(
        "raw_value", C.normalize_activity(F.col("raw_value")).alias("tipo_atividade"), "rows"
    )


def parse_sheet_dates(tables: SourceTables) -> DataFrame:
    """Each distinct raw date text with the date read from it."""
    return _value_counts(tables, "data").select(
        "raw_value", C.parse_day_first(F.col("raw_value")).alias("data"), "rows"
    )


def parse_clock_times(tables: SourceTables) -> DataFrame:
    """Each distinct raw start or end time with its seconds since midnight."""
    pooled = raw_cells(tables).select(F.explode(F.array("inicio", "termino")).alias("raw_value"))
    return (
        pooled.groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("raw_value", C.parse_clock(F.col("raw_value")).alias("seconds"), "occurrences")
    )


def parse_page_counts(tables: SourceTables) -> DataFrame:
    """Each distinct raw page count with the number read from it."""
    return _value_counts(tables, "laudas").select(
        "raw_value", C.parse_quantity(F.col("raw_value")).alias("laudas"), "rows"
    )


def parse_document_counts(tables: SourceTables) -> DataFrame:
    """Each distinct raw document count with the count and error flag."""
    parsed = C.parse_count(F.col("raw_value"))
    return _value_counts(tables, "num_docs").select(
        "raw_value",
        parsed["num_docs"].alias("num_docs"),
        parsed["error"].alias("error"),
        "rows",
    )


_CHECKED_FIELDS = ["data", "inicio", "termino", "laudas", "num_docs"]


def invalid_cells_report(tables: SourceTables) -> DataFrame:
    """Non-null raw texts that fail to parse, per field, with their rows."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in _CHECKED_FIELDS])
    ).alias("p")
    counts = (
        raw_cells(tables)
        .select(pairs)
        .select("p.field", "p.raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Written first; else the rules below would be applied to every cell before it is counted.
    counts = materialize(counts, "cell_texts")
    value = F.col("raw_value")
    fails = (
        F.when(F.col("field") == "data", C.parse_day_first(value).isNull())
        .when(F.col("field").isin("inicio", "termino"), C.parse_clock(value).isNull())
        .when(F.col("field") == "laudas", C.parse_quantity(value).isNull())
        .otherwise(~C.parse_count(value)["whole"])
    )
    return counts.where(fails)
