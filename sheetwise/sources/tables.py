"""Readers of the raw input tables, always with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.schema import (
    EXPORT_LINES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    SHEETS_SCHEMA,
    WITHDRAWALS_SCHEMA,
    WORKBOOKS_SCHEMA,
)
from sheetwise.session import is_complete


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Upload manifest: one row per upload of a workbook file."""
    return _read(spark, path, WORKBOOKS_SCHEMA)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """One row per sheet of an upload, with its header row."""
    return _read(spark, path, SHEETS_SCHEMA)


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per data row of a sheet, cells as rendered text."""
    return _read(spark, path, SHEET_ROWS_SCHEMA)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of earlier CSV exports, one row per record."""
    return _read(spark, path, EXPORT_LINES_SCHEMA)


def read_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    """Notices that a keeper withdraws an uploaded workbook."""
    return _read(spark, path, WITHDRAWALS_SCHEMA)


@dataclass(frozen=True)
class SourceTables:
    """The raw inputs of one ingestion run."""

    workbooks: DataFrame
    sheets: DataFrame
    sheet_rows: DataFrame
    export_lines: DataFrame | None = None


def load_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Read the four raw tables stored as ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    return SourceTables(
        workbooks=read_workbooks(spark, f"{folder}/workbooks.parquet"),
        sheets=read_sheets(spark, f"{folder}/sheets.parquet"),
        sheet_rows=read_sheet_rows(spark, f"{folder}/sheet_rows.parquet"),
        export_lines=read_export_lines(spark, f"{folder}/export_lines.parquet"),
    )


WORKLOG_INPUTS = ("workbooks", "sheets", "sheet_rows")


def input_files(spark: SparkSession, folder: str, tables: tuple[str, ...] = WORKLOG_INPUTS) -> DataFrame:
    """Path, length and modification time of each file of the tables."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in tables]
    return spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


def input_version(spark: SparkSession, folder: str, tables: tuple[str, ...] = WORKLOG_INPUTS) -> str:
    """Changes when a file of the tables does (path, size or time)."""
    files = input_files(spark, folder, tables)
    total = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{int(total or 0) % (1 << 64):016x}"


def input_generation(spark: SparkSession, files: DataFrame, record: str) -> int:
    """How often known input files were rewritten or removed; added files do not count.

    ``record`` is the table of the files known so far.  Streams never read a known
    path again, so each generation needs stream state of its own.
    """
    generation, new = 0, files
    if is_complete(spark, record):
        known = spark.read.parquet(record)
        generation = known.agg(F.max("generation")).first()[0]
        known = known.where(F.col("generation") == generation).drop("generation")
        if known.join(files, files.columns, "left_anti").isEmpty():
            new = files.join(known, files.columns, "left_anti")
        else:
            generation += 1
    if not new.isEmpty():
        new.withColumn("generation", F.lit(generation)).write.mode("append").parquet(record)
    return generation
