"""Runnable jobs: one function per query, each taking ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet``.  Every job reads them
with explicit schemas and builds what it needs with Spark; jobs that store
tables write them below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a subfolder derived from ``folder`` so runs on
different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import intervals, manifest
from sheetwise.plans import (
    analytics,
    audit,
    headers,
    history,
    ingest,
    linkage,
    lookup,
    productivity,
    quality,
    reports,
    trends,
    upkeep,
)
from sheetwise.schema import WORKLOG_COLUMNS
from sheetwise.session import is_complete, materialize, store_dir, write_once
from sheetwise.sources import interchange_csv
from sheetwise.sources.tables import (
    WORKLOG_INPUTS,
    input_files,
    input_generation,
    input_version,
    load_tables,
    read_export_lines,
    read_withdrawals,
)
from sheetwise.streaming import live_reports, refresh, uploads


def store(spark: SparkSession, folder: str, name: str) -> str:
    """Storage location of table ``name`` for the inputs in ``folder``."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_dir(spark)}/sheetwise-{key}/{name}"


def _tables(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


def _worklog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored work log; built first if the inputs changed since."""
    name = f"worklog-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    return ingest.stored_worklog(_tables(spark, folder), store(spark, folder, name))


def _numbered_worklog(spark: SparkSession, folder: str) -> DataFrame:
    return _worklog(spark, folder).select(*WORKLOG_COLUMNS)


# -- manifest ---------------------------------------------------------------


def current_uploads(spark, folder):
    return manifest.current_uploads(_tables(spark, folder).workbooks)


def late_uploads(spark, folder):
    return manifest.late_uploads(_tables(spark, folder).workbooks)


def duplicate_uploads(spark, folder):
    return manifest.duplicate_uploads(_tables(spark, folder).workbooks)


def stale_workbooks(spark, folder):
    return manifest.stale_workbooks(_tables(spark, folder).workbooks)


# -- sheets and cells -------------------------------------------------------


def sheet_rows_with_headers(spark, folder):
    return audit.sheet_rows_with_headers(_tables(spark, folder))


def usable_sheets(spark, folder):
    return audit.usable_sheets(_tables(spark, folder))


def resolve_sheet_headers(spark, folder):
    return audit.resolve_sheet_headers(_tables(spark, folder))


def normalize_activity_values(spark, folder):
    return audit.normalize_activity_values(_tables(spark, folder))


def parse_sheet_dates(spark, folder):
    return audit.parse_sheet_dates(_tables(spark, folder))


def parse_clock_times(spark, folder):
    return audit.parse_clock_times(_tables(spark, folder))


def parse_page_counts(spark, folder):
    return audit.parse_page_counts(_tables(spark, folder))


def parse_document_counts(spark, folder):
    return audit.parse_document_counts(_tables(spark, folder))


def sheet_month_numbers(spark, folder):
    return audit.sheet_month_numbers(_tables(spark, folder))


def sheet_layout_inventory(spark, folder):
    return audit.sheet_layout_inventory(_tables(spark, folder))


def unmapped_headers(spark, folder):
    return audit.unmapped_headers(_tables(spark, folder))


def invalid_cells_report(spark, folder):
    return audit.invalid_cells_report(_tables(spark, folder))


def standardize_sheets(spark, folder):
    return ingest.standardize_sheets(
        _tables(spark, folder), quarantine_path=store(spark, folder, "standardize_quarantine")
    )


def workbook_ingest_summary(spark, folder):
    return ingest.workbook_ingest_summary(_tables(spark, folder))


# -- the stored work log ----------------------------------------------------


def ingest_workbooks(spark, folder):
    """Build and store the work log; returns the stored table."""
    tables = _tables(spark, folder)
    return ingest.ingest_workbooks(
        tables,
        store(spark, folder, "worklog"),
        manifest=manifest.current_uploads(tables.workbooks),
        quarantine_path=store(spark, folder, "worklog_quarantine"),
    )


def rebuild_year(spark, folder, year: int = 2024):
    """Rebuild one year of the stored work log (stored first if absent)."""
    tables = _tables(spark, folder)
    path = store(spark, folder, "worklog")
    if not is_complete(spark, path):
        ingest.ingest_workbooks(tables, path)
    return ingest.rebuild_year(tables, path, year)


def save_worklog_table(spark, folder):
    return ingest.save_worklog_table(
        _numbered_worklog(spark, folder),
        store(spark, folder, "worklog_table"),
        store(spark, folder, "worklog_table_quarantine"),
    )


def export_worklog_csv(spark, folder):
    """Write the interchange CSV files and return the (id, line) records."""
    # Rendered once: sorting samples the records, writes them, and the caller reads them again.
    lines = materialize(interchange_csv.export_lines(_numbered_worklog(spark, folder)), "export_lines")
    interchange_csv.write_export(lines, store(spark, folder, "worklog_csv"))
    return lines


def load_export_csv(spark, folder):
    tables = _tables(spark, folder)
    return interchange_csv.load_export_records(
        tables.export_lines,
        table_path=store(spark, folder, "loaded_exports"),
        quarantine_path=store(spark, folder, "export_quarantine"),
    )


def export_duplicate_records(spark, folder):
    return interchange_csv.export_duplicate_records(_tables(spark, folder).export_lines)


def reconcile_exports_with_worklog(spark, folder):
    tables = _tables(spark, folder)
    built = _worklog(spark, folder).groupBy("ano_planilha", "mes_num").agg(
        F.count(F.lit(1)).alias("worklog_rows")
    )
    loaded = interchange_csv.load_export_records(tables.export_lines)
    exported = loaded.groupBy(
        F.col("ano_planilha").alias("_y"), F.col("mes_num").alias("_m")
    ).agg(F.count(F.lit(1)).alias("export_rows"))
    joined = built.join(
        exported,
        F.col("ano_planilha").eqNullSafe(F.col("_y")) & F.col("mes_num").eqNullSafe(F.col("_m")),
        "full_outer",
    )
    worklog_rows = F.coalesce(F.col("worklog_rows"), F.lit(0))
    export_rows = F.coalesce(F.col("export_rows"), F.lit(0))
    return joined.select(
        F.when(F.col("worklog_rows").isNotNull(), F.col("ano_planilha")).otherwise(F.col("_y")).alias("ano_planilha"),
        F.when(F.col("worklog_rows").isNotNull(), F.col("mes_num")).otherwise(F.col("_m")).alias("mes_num"),
        worklog_rows.alias("worklog_rows"),
        export_rows.alias("export_rows"),
        (worklog_rows - export_rows).alias("difference"),
    )


def _exported_jobs(spark: SparkSession, folder: str) -> DataFrame:
    names = ("export_lines", "snapshot_lines")
    return upkeep.exported_jobs({n: read_export_lines(spark, f"{folder.rstrip('/')}/{n}.parquet") for n in names})


def backfill_from_exports(spark, folder):
    """Jobs that only exports hold; they are also added to the completed work log."""
    worklog = _numbered_worklog(spark, folder)
    found = upkeep.missing_jobs(worklog, _exported_jobs(spark, folder))
    name = f"worklog-and-exports-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    upkeep.append_jobs(worklog, found, store(spark, folder, name))
    return found


def export_drift_by_field(spark, folder):
    return upkeep.export_drift_by_field(_numbered_worklog(spark, folder), _exported_jobs(spark, folder))


def linked_export_jobs(spark, folder):
    return linkage.linked_export_jobs(_numbered_worklog(spark, folder), _exported_jobs(spark, folder))


def suggested_header_fields(spark, folder):
    return headers.suggested_header_fields(_tables(spark, folder))


# -- upkeep -----------------------------------------------------------------


def apply_withdrawals(spark, folder):
    """The work log without withdrawn files; a new notice changes the stored years it touches."""
    notices = read_withdrawals(spark, f"{folder.rstrip('/')}/withdrawals.parquet")
    rest = upkeep.without_withdrawn(_worklog(spark, folder), _tables(spark, folder).workbooks, notices)
    name = f"active-worklog-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    return upkeep.store_without_withdrawn(rest, store(spark, folder, name))


def clean_worklog(spark, folder):
    """Store the cleaned work log, replacing an earlier one, and return it."""
    path = store(spark, folder, "clean_worklog")
    ingest.replace_table(upkeep.clean_worklog(_worklog(spark, folder)), path)
    return ingest.read_worklog(spark, path)


def worklog_history(spark, folder):
    """Every state of the work log, stored once per state of the inputs."""
    name = f"worklog-history-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    return write_once(history.worklog_history(_tables(spark, folder)), store(spark, folder, name))


def fuzzy_reference_matches(spark, folder):
    return history.fuzzy_reference_matches(_numbered_worklog(spark, folder), _exported_jobs(spark, folder))


def reference_history(spark, folder):
    """Every logged job of the references on withdrawn uploads."""
    name = f"worklog-by-reference-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    lookup.store_by_reference(_numbered_worklog(spark, folder), store(spark, folder, name))
    notices = read_withdrawals(spark, f"{folder.rstrip('/')}/withdrawals.parquet")
    references = lookup.withdrawn_references(_tables(spark, folder), notices)
    return lookup.reference_history(spark, store(spark, folder, name), references)


def upload_version_changes(spark, folder):
    return upkeep.upload_version_changes(_tables(spark, folder))


# -- reports ----------------------------------------------------------------


def record_count(spark, folder):
    return reports.record_count(_worklog(spark, folder))


def pages_by_year(spark, folder):
    return reports.pages_by_year(_worklog(spark, folder))


def top_document_types(spark, folder):
    return reports.top_document_types(_worklog(spark, folder))


def language_frequency(spark, folder):
    return reports.language_frequency(_worklog(spark, folder))


def activity_totals(spark, folder):
    return reports.activity_totals(_worklog(spark, folder))


def activity_by_year(spark, folder):
    return reports.activity_by_year(_worklog(spark, folder))


def activity_by_month(spark, folder):
    return reports.activity_by_month(_worklog(spark, folder))


def busiest_month(spark, folder):
    return reports.busiest_month(_worklog(spark, folder))


def top_language_by_year(spark, folder):
    return reports.top_language_by_year(_worklog(spark, folder))


def busiest_month_by_year(spark, folder):
    return reports.busiest_month_by_year(_worklog(spark, folder))


def top_language_by_month(spark, folder):
    return reports.top_language_by_month(_worklog(spark, folder))


def top_document_by_month(spark, folder):
    return reports.top_document_by_month(_worklog(spark, folder))


def mean_duration_by_document(spark, folder):
    return reports.mean_duration_by_document(_worklog(spark, folder))


def slowest_documents(spark, folder):
    return reports.slowest_documents(_worklog(spark, folder))


def duration_per_document(spark, folder):
    return reports.duration_per_document(_worklog(spark, folder))


def publish_reports(spark, folder):
    """Load the work log, then write every report from the stored table."""
    return reports.publish_reports(ingest_workbooks(spark, folder), store(spark, folder, "reports"))


# -- productivity and trends ------------------------------------------------


def duration_by_language(spark, folder):
    return productivity.duration_by_language(_worklog(spark, folder))


def duration_by_language_document(spark, folder):
    return productivity.duration_by_language_document(_worklog(spark, folder))


def pages_per_hour_by_language(spark, folder):
    return productivity.pages_per_hour_by_language(_worklog(spark, folder))


def pages_by_year_month(spark, folder):
    return productivity.pages_by_year_month(_worklog(spark, folder))


def owner_monthly_productivity(spark, folder):
    return productivity.owner_monthly_productivity(_worklog(spark, folder), _tables(spark, folder).workbooks)


def sender_volume_by_year(spark, folder):
    return productivity.sender_volume_by_year(_worklog(spark, folder))


def top_senders(spark, folder):
    return productivity.top_senders(_worklog(spark, folder))


def monthly_volume_trend(spark, folder):
    return productivity.monthly_volume_trend(_worklog(spark, folder))


def cumulative_pages_by_month(spark, folder):
    return productivity.cumulative_pages_by_month(_worklog(spark, folder))


def year_over_year_by_language(spark, folder):
    return productivity.year_over_year_by_language(_worklog(spark, folder))


def language_share_by_year(spark, folder):
    return productivity.language_share_by_year(_worklog(spark, folder))


def start_hour_profile(spark, folder):
    return productivity.start_hour_profile(_worklog(spark, folder))


def weekday_profile(spark, folder):
    return productivity.weekday_profile(_worklog(spark, folder))


def owner_monthly_productivity_by_language(spark, folder):
    return productivity.owner_monthly_productivity_by_language(
        _worklog(spark, folder), _tables(spark, folder).workbooks
    )


def dashboard_cube(spark, folder):
    return productivity.dashboard_cube(_worklog(spark, folder))


def daily_workload(spark, folder):
    return productivity.daily_workload(_worklog(spark, folder), _tables(spark, folder).workbooks)


# -- intervals --------------------------------------------------------------


def overlap_counts_by_day(spark, folder):
    return intervals.overlap_counts_by_day(_worklog(spark, folder))


def work_sessions(spark, folder):
    return intervals.work_sessions(_worklog(spark, folder))


def shared_minutes(spark, folder):
    return intervals.shared_minutes(_numbered_worklog(spark, folder))


def session_gaps_by_owner(spark, folder):
    return intervals.session_gaps_by_owner(_worklog(spark, folder), _tables(spark, folder).workbooks)


# -- statistics -------------------------------------------------------------


def minutes_per_page_model(spark, folder):
    return analytics.minutes_per_page_model(_worklog(spark, folder))


def duration_outliers(spark, folder):
    return analytics.duration_outliers(_numbered_worklog(spark, folder))


def monthly_volume_forecast(spark, folder):
    return analytics.monthly_volume_forecast(_worklog(spark, folder))


def volume_change_points(spark, folder):
    return trends.volume_change_points(_worklog(spark, folder))


def period_sketches(spark, folder):
    """Figures of every span of months, from summaries stored once per state of the inputs."""
    name = f"period-summaries-{ingest.RULES_VERSION}-{input_version(spark, folder)}"
    return trends.period_sketches(_worklog(spark, folder), store(spark, folder, name))


def document_sequences(spark, folder):
    return trends.document_sequences(_worklog(spark, folder))


def document_type_clusters(spark, folder):
    return analytics.document_type_clusters(_worklog(spark, folder))


def approx_distinct_references_by_month(spark, folder):
    return analytics.approx_distinct_references_by_month(_worklog(spark, folder))


def approx_duration_quantiles_by_document(spark, folder):
    return analytics.approx_duration_quantiles_by_document(_worklog(spark, folder))


def approx_top_senders(spark, folder):
    return analytics.approx_top_senders(_worklog(spark, folder))


# -- quality ----------------------------------------------------------------


def consistency_checks(spark, folder):
    return quality.consistency_checks(_worklog(spark, folder))


def inconsistent_rows(spark, folder):
    """List rule violations and store them in the review table."""
    rows = quality.inconsistent_rows(_numbered_worklog(spark, folder))
    path = store(spark, folder, "review_inconsistent_rows")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_log_entries(spark, folder):
    return quality.duplicate_log_entries(_numbered_worklog(spark, folder))


def language_spelling_variants(spark, folder):
    return quality.language_spelling_variants(_worklog(spark, folder))


def document_type_variants(spark, folder):
    return quality.document_type_variants(_worklog(spark, folder))


def reference_activity_pairs(spark, folder):
    return quality.reference_activity_pairs(_worklog(spark, folder))


# -- streaming --------------------------------------------------------------


def _stream_store(spark: SparkSession, folder: str, name: str, tables: tuple[str, ...]) -> str:
    """Where a stream keeps its result and state; a new place once known input was rewritten."""
    record = store(spark, folder, f"{name}/inputs")
    return store(spark, folder, f"{name}/{input_generation(spark, input_files(spark, folder, tables), record)}")


def refresh_worklog_stream(spark, folder):
    """Run the refresh stream over the upload records until caught up and
    return the refreshed table."""
    place = _stream_store(spark, folder, "refreshed_worklog_by_year", WORKLOG_INPUTS)
    stream = uploads.workbooks_stream(spark, folder)
    query = refresh.start_refresh(stream, lambda session: _tables(session, folder), f"{place}/table", f"{place}/state")
    query.awaitTermination()
    return refresh.read_refreshed(spark, f"{place}/table")


def incremental_reports(spark, folder):
    """Let the published reports follow the upload records until caught up and return them."""
    place = _stream_store(spark, folder, "incremental_reports", WORKLOG_INPUTS)
    stream = uploads.workbooks_stream(spark, folder)
    live_reports.start_reports(stream, lambda session: _tables(session, folder), place).awaitTermination()
    return live_reports.read_reports(spark, place)


def uploads_per_day_stream(spark, folder):
    """Run the per-day upload counts until caught up and return them."""
    place = _stream_store(spark, folder, "uploads_per_day_stream", ("workbooks",))
    stream = uploads.workbooks_stream(spark, folder)
    for query in uploads.start_uploads_per_day(stream, f"{place}/counts", f"{place}/state"):
        query.awaitTermination()
    return uploads.read_uploads_per_day(spark, f"{place}/counts")
