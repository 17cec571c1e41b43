"""Sheet-level decisions and the typed reading of sheet rows.

Sheets are small next to their rows, so every per-sheet decision (note or
data sheet, which column feeds which field, the month of the sheet) is made
once on the sheet table and joined to the rows afterwards.  The rows side is
touched only by row-local expressions and by partial aggregates, which keeps
a sheet holding a large share of all rows from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions import cells as C
from sheetwise.operators.manifest import year_number
from sheetwise.schema import HEADER_ALIASES, NOTE_SHEET_PREFIX, SHEET_FIELDS

SHEET_KEY = ["workbook_id", "sheet_pos"]
ROW_KEY = ["workbook_id", "sheet_pos", "row_pos"]

NOTE, EMPTY, USED = "note", "empty", "used"


def padded_cells(cells: Column, headers: Column) -> Column:
    """Cells padded with nulls to the header width, placeholders nulled."""
    missing = F.greatest(F.size(headers) - F.size(cells), F.lit(0))
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), missing))
    return F.transform(padded, C.null_placeholder)


def sheet_rows_with_headers(
    workbooks: DataFrame, sheets: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Every sheet row with its upload year, sheet name and header row."""
    sheet_meta = sheets.join(
        workbooks.select("workbook_id", year_number("year_label").alias("ano_planilha")),
        "workbook_id",
    ).select(*SHEET_KEY, "ano_planilha", "sheet_name", "headers")
    return sheet_rows.join(sheet_meta.hint("merge"), SHEET_KEY).select(
        "workbook_id",
        "sheet_pos",
        "row_pos",
        "ano_planilha",
        "sheet_name",
        "headers",
        padded_cells(F.col("cells"), F.col("headers")).alias("cells"),
    )


def sheet_row_stats(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet: whether any row holds a value, and its row count.

    A partial aggregate: each task folds its rows before the shuffle, so the
    shuffle carries one small record per sheet and task.
    """
    return sheet_rows.groupBy(*SHEET_KEY).agg(
        F.max(C.has_value(F.col("cells"))).alias("has_data"),
        F.count(F.lit(1)).alias("rows"),
    )


def sheet_status(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Each sheet with its status: ``note``, ``empty`` or ``used``.

    A sheet is a note when its lower-cased name (not trimmed) starts with the
    note prefix; otherwise it is empty when none of its rows holds a value.
    """
    stats = sheet_row_stats(sheet_rows)
    status = (
        F.when(F.lower("sheet_name").startswith(NOTE_SHEET_PREFIX), F.lit(NOTE))
        .when(F.coalesce(F.col("has_data"), F.lit(False)), F.lit(USED))
        .otherwise(F.lit(EMPTY))
    )
    return sheets.join(stats, SHEET_KEY, "left").select(
        *SHEET_KEY,
        "sheet_name",
        "headers",
        status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def header_position(headers: Column, aliases: list[str]) -> Column:
    """1-based position of the leftmost header among ``aliases``; null if none."""
    positions = F.array(*[F.array_position(headers, alias) for alias in aliases])
    return F.array_min(F.filter(positions, lambda p: p > 0)).cast("int")


def header_positions(headers: Column) -> list[Column]:
    """``pos_<field>`` for the eleven fields, in field order."""
    return [
        header_position(headers, HEADER_ALIASES[field]).alias(f"pos_{field}")
        for field in SHEET_FIELDS
    ]


def resolve_sheet_headers(status: DataFrame) -> DataFrame:
    """Header positions of every used sheet (input: :func:`sheet_status`)."""
    return status.where(F.col("status") == USED).select(
        *SHEET_KEY, *header_positions(F.col("headers"))
    )


def used_sheet_layout(status: DataFrame) -> DataFrame:
    """Used sheets with the positions and sheet-level values rows need."""
    return status.where(F.col("status") == USED).select(
        *SHEET_KEY,
        F.col("sheet_name").alias("mes_aba"),
        C.month_number(F.col("sheet_name")).alias("mes_num"),
        *header_positions(F.col("headers")),
    )


def field_cell(field: str) -> Column:
    """The cell feeding ``field``: null when unmapped or past the row's end."""
    return C.null_placeholder(F.try_element_at(F.col("cells"), F.col(f"pos_{field}")))


def raw_field_cells(sheet_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Rows of used sheets with the raw cell text feeding each field.

    ``layout`` holds one row per used sheet with its ``pos_<field>`` columns;
    its other columns (sheet name, month, upload year ...) are carried along.
    Both sides are shuffled on the sheet key at every size, and adaptive
    execution splits oversized sheets.
    """
    carried = [c for c in layout.columns if c not in SHEET_KEY and not c.startswith("pos_")]
    return sheet_rows.join(layout.hint("merge"), SHEET_KEY).select(
        *ROW_KEY,
        *carried,
        *[field_cell(field).alias(field) for field in SHEET_FIELDS],
    )


def typed_fields(raw: DataFrame) -> DataFrame:
    """Turn the raw field cells into the typed work-log values.

    Adds ``doc_error``: the document count is a number but not a whole one,
    which quarantines the row.  The trimmed texts are projected first so each
    regular expression of the trim runs once per cell, not once per use.
    """
    passthrough = [c for c in raw.columns if c not in SHEET_FIELDS]
    verbatim = ["referencia", "enviado_por", "idioma", "arquivos_em", "tipo_documento"]
    prepared = raw.select(
        *passthrough,
        *verbatim,
        C.date_text(F.col("data")).alias("_data"),
        C.unicode_trim(F.col("tipo_atividade")).alias("_atividade"),
        C.unicode_trim(F.col("laudas")).alias("_laudas"),
        C.clock_text(F.col("inicio")).alias("_inicio"),
        C.clock_text(F.col("termino")).alias("_termino"),
        C.unicode_trim(F.col("num_docs")).alias("_docs"),
    )
    count = C.count_from_trimmed(F.col("_docs"))
    return prepared.select(
        *passthrough,
        C.date_from_text(F.col("_data")).alias("data"),
        F.col("referencia"),
        C.activity_from_trimmed(F.col("_atividade")).alias("tipo_atividade"),
        F.col("enviado_por"),
        F.col("idioma"),
        F.col("arquivos_em"),
        C.quantity_from_trimmed(F.col("_laudas")).alias("laudas"),
        C.clock_from_text(F.col("_inicio")).alias("inicio"),
        C.clock_from_text(F.col("_termino")).alias("termino"),
        count["num_docs"].alias("num_docs"),
        F.col("tipo_documento"),
        count["error"].alias("doc_error"),
    )
