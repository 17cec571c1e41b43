"""Uploaded workbooks to the typed, numbered work-log table.

The work log (``W``) holds one row per data row of every used sheet of the
current upload of each workbook file.  Its ``id`` numbers the rows 1..n in the
order year, file path, sheet, row.  The stored table is Parquet partitioned by
``ano_planilha``; a rerun replaces it and a single year can be rebuilt
without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators import sheets as S
from sheetwise.operators.manifest import current_uploads, year_number
from sheetwise.operators.numbering import number_rows
from sheetwise.schema import TEXT_LIMITS, WORKLOG_COLUMNS, WORKLOG_SCHEMA
from sheetwise.session import is_complete, materialize, write_once
from sheetwise.sources.tables import SourceTables

# Order of the work-log ids.
ID_ORDER = ["ano_planilha", "file_path", "sheet_pos", "row_pos"]

STANDARDIZED_COLUMNS = [c for c in WORKLOG_COLUMNS if c != "id"]

QUARANTINE_REASON = "num_docs not a whole number"


def all_uploads(workbooks: DataFrame) -> DataFrame:
    """Every upload as a manifest row (workbook_id, file_path, owner, year)."""
    return workbooks.select(
        "workbook_id", "file_path", "owner", year_number("year_label").alias("ano_planilha")
    )


def standardized_rows(
    tables: SourceTables, uploads: DataFrame, status: DataFrame | None = None
) -> DataFrame:
    """Typed rows of the used sheets of the given uploads.

    ``uploads`` is a manifest with ``workbook_id``, ``file_path``, ``owner``
    and ``ano_planilha``.  The result keeps ``doc_error`` so the caller can
    quarantine rows with a fractional document count.  ``status`` is the sheet
    status, if the caller has it already.
    """
    if status is None:
        status = S.sheet_status(tables.sheets, tables.sheet_rows)
    layout = S.used_sheet_layout(status).join(
        uploads.select("workbook_id", "file_path", "owner", "ano_planilha"), "workbook_id"
    )
    return S.typed_fields(S.raw_field_cells(tables.sheet_rows, layout))


def standardize_sheets(tables: SourceTables, quarantine_path: str | None = None) -> DataFrame:
    """The fourteen typed columns for the rows of every upload, keyed by
    workbook, sheet and row.  Rows with a fractional document count are left
    out; with ``quarantine_path`` they are written there, cut from the same
    single standardisation as the kept rows."""
    rows = standardized_rows(tables, all_uploads(tables.workbooks))
    if quarantine_path:
        rows = materialize(rows.select(*STANDARDIZED_COLUMNS, "file_path", "doc_error"), "standardized")
        rows.where(F.col("doc_error")).select(
            *S.ROW_KEY, "file_path", "ano_planilha", F.lit(QUARANTINE_REASON).alias("reason")
        ).write.mode("overwrite").parquet(quarantine_path)
    return rows.where(~F.col("doc_error")).select(*STANDARDIZED_COLUMNS)


def quarantined_rows(tables: SourceTables, uploads: DataFrame | None = None) -> DataFrame:
    """Rows left out because their document count is not a whole number."""
    uploads = all_uploads(tables.workbooks) if uploads is None else uploads
    rows = standardized_rows(tables, uploads)
    return rows.where(F.col("doc_error")).select(
        *S.ROW_KEY, "file_path", "ano_planilha", F.lit(QUARANTINE_REASON).alias("reason")
    )


def build_worklog(
    tables: SourceTables, manifest: DataFrame | None = None, status: DataFrame | None = None
) -> DataFrame:
    """The work log without ids: rows of the current uploads only.

    ``manifest`` is the upload manifest (default: :func:`current_uploads`);
    besides the work-log columns the result carries ``file_path`` and
    ``owner`` of the upload.  ``status`` is the sheet status, if the caller has it.
    """
    manifest = current_uploads(tables.workbooks) if manifest is None else manifest
    rows = standardized_rows(tables, manifest, status)
    return rows.where(~F.col("doc_error")).select(
        *STANDARDIZED_COLUMNS, "file_path", "owner"
    )


def number_worklog(worklog: DataFrame, start=0, stored: bool = False) -> DataFrame:
    """Give the work log its ids and the stored column order."""
    return number_rows(worklog, ID_ORDER, "id", start=start, stored=stored).select(*WORKLOG_COLUMNS)


def read_worklog(spark, table_path: str) -> DataFrame:
    """Scan the stored work-log table."""
    return spark.read.schema(WORKLOG_SCHEMA).parquet(table_path).select(*WORKLOG_COLUMNS)


#: Raise when the rules that build the work log change, so stored copies are rebuilt.
RULES_VERSION = 1


def stored_worklog(tables: SourceTables, path: str) -> DataFrame:
    """The work log with ids, ``file_path`` and ``owner``, built at most once.

    ``path`` must name the state of the inputs.  Reports scan this table, where
    years and columns are pruned and no text is parsed again.
    """
    if is_complete(tables.sheet_rows.sparkSession, path):
        return tables.sheet_rows.sparkSession.read.parquet(path)
    return write_once(number_rows(build_worklog(tables), ID_ORDER, "id"), path, ["ano_planilha"])


def replace_table(worklog: DataFrame, table_path: str) -> None:
    """Replace the whole table, whatever overwrite mode the session prefers."""
    writer = worklog.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("ano_planilha").parquet(table_path)


def ingest_workbooks(
    tables: SourceTables,
    table_path: str,
    manifest: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build ``W``, write it partitioned by year (replacing any earlier run),
    verify the written row count and return the stored table."""
    spark = tables.sheet_rows.sparkSession
    manifest = current_uploads(tables.workbooks) if manifest is None else manifest
    # Standardised once: the kept rows and the quarantined rows are both cut
    # from this written copy, so the raw rows are parsed a single time.
    rows = materialize(
        standardized_rows(tables, manifest).select(*STANDARDIZED_COLUMNS, "file_path", "doc_error"),
        "standardized",
    )
    numbered = number_worklog(rows.where(~F.col("doc_error")).drop("doc_error"), stored=True)
    expected = numbered.count()
    replace_table(numbered, table_path)
    if quarantine_path:
        rows.where(F.col("doc_error")).select(
            *S.ROW_KEY, "file_path", "ano_planilha", F.lit(QUARANTINE_REASON).alias("reason")
        ).write.mode("overwrite").parquet(quarantine_path)
    stored = read_worklog(spark, table_path)
    written = stored.count()
    if written != expected:
        raise RuntimeError(f"work log write check failed: {written} rows stored, {expected} built")
    return stored


def rebuild_year(
    tables: SourceTables,
    table_path: str,
    year: int,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the stored partition of one workbook year.

    Ids match a full rebuild: the year's rows start after all rows of earlier
    years, whose count is a single aggregate.  Only the partition of ``year``
    is overwritten; other years' stored rows stay as they are.
    """
    spark = tables.sheet_rows.sparkSession
    # Counting and rebuilding both need it, and it takes a scan of all cells.
    status = materialize(S.sheet_status(tables.sheets, tables.sheet_rows), "sheet_status")
    worklog = build_worklog(tables, manifest, status)
    earlier = worklog.where(F.col("ano_planilha") < year).count()
    year_rows = number_worklog(worklog.where(F.col("ano_planilha") == year), start=earlier)
    # Written into the year's own folder, so that a year without rows is emptied too.
    year_rows.drop("ano_planilha").write.mode("overwrite").parquet(f"{table_path}/ano_planilha={year}")
    return read_worklog(spark, table_path).where(F.col("ano_planilha") == year)


def length_violations(worklog: DataFrame):
    """Array of the text columns longer than their limit (code points)."""
    checks = [F.when(F.length(c) > limit, F.lit(c)) for c, limit in TEXT_LIMITS.items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def save_worklog_table(
    worklog: DataFrame, table_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Store ``W`` as the typed table, enforcing the text length limits.

    Rows over a limit go to the quarantine table with the violated columns;
    the others are written unchanged (ids kept, so quarantined ids leave gaps).
    """
    spark = worklog.sparkSession
    checked = worklog.withColumn("_violations", length_violations(worklog))
    fits = checked.where(F.size("_violations") == 0).select(*WORKLOG_COLUMNS)
    replace_table(fits, table_path)
    if quarantine_path:
        checked.where(F.size("_violations") > 0).select(
            "id", *S.ROW_KEY, F.col("_violations").alias("violated_columns")
        ).write.mode("overwrite").parquet(quarantine_path)
    return read_worklog(spark, table_path)


def workbook_ingest_summary(tables: SourceTables) -> DataFrame:
    """Per-upload ingestion log: sheets by status, rows produced, rows
    quarantined, and whether the upload listed no sheet at all."""
    status = materialize(S.sheet_status(tables.sheets, tables.sheet_rows), "sheet_status")
    per_sheet = status.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_if(F.col("status") == S.NOTE).alias("note_sheets"),
        F.count_if(F.col("status") == S.EMPTY).alias("empty_sheets"),
        F.count_if(F.col("status") == S.USED).alias("used_sheets"),
    )
    rows = standardized_rows(tables, all_uploads(tables.workbooks), status)
    per_row = rows.groupBy("workbook_id").agg(
        F.count_if(~F.col("doc_error")).alias("rows_out"),
        F.count_if(F.col("doc_error")).alias("quarantined"),
    )
    out = (
        tables.workbooks.select("workbook_id", "file_path")
        .join(per_sheet, "workbook_id", "left")
        .join(per_row, "workbook_id", "left")
    )
    counts = ["sheets", "note_sheets", "empty_sheets", "used_sheets", "rows_out", "quarantined"]
    return out.select(
        "workbook_id",
        "file_path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.col("sheets").isNull().alias("missing"),
    )
