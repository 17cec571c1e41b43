"""Published reports that follow the work log as uploads arrive.

Every report is kept as figures per group: the rows of the group, and their
pages, seconds and documents.  A batch of the refresh
(:mod:`sheetwise.streaming.refresh`) tells which rows came and which went; they
are folded to signed figures and added to the stored ones, so the work log itself
is never read again.  A group whose rows have all gone disappears, and leaders and
top lists are picked from the figures that remain.

Figures are as small as the vocabulary times the months.  Each batch writes them as
a new version from that of the batch before, so a replayed batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.functions.numeric import minutes, round_ratio
from sheetwise.plans.reports import SUM_TYPE, leaders, top_k
from sheetwise.schema import REVIEWED_ACTIVITIES
from sheetwise.session import complete_versions, write_once
from sheetwise.sources.tables import SourceTables
from sheetwise.streaming import refresh

KEYS = {
    "ano_planilha": "int",
    "mes_num": "int",
    "tipo_atividade": "string",
    "idioma": "string",
    "tipo_documento": "string",
}

# What the reports count: which rows, by which columns.
GROUPINGS = {
    "all": ("all", []),
    "year": ("all", ["ano_planilha"]),
    "document": ("all", ["tipo_documento"]),
    "language": ("all", ["idioma"]),
    "month_document": ("all", ["ano_planilha", "mes_num", "tipo_documento"]),
    "reviewed_activity": ("reviewed", ["tipo_atividade"]),
    "reviewed_year_activity": ("reviewed", ["ano_planilha", "tipo_atividade"]),
    "reviewed_month_activity": ("reviewed", ["mes_num", "tipo_atividade"]),
    "reviewed_calendar_month": ("reviewed", ["mes_num"]),
    "reviewed_year_language": ("reviewed", ["ano_planilha", "idioma"]),
    "reviewed_month": ("reviewed", ["ano_planilha", "mes_num"]),
    "reviewed_month_language": ("reviewed", ["ano_planilha", "mes_num", "idioma"]),
    "timed_document": ("timed", ["tipo_documento"]),
}

SUMS = {"rows": "bigint", "laudas": SUM_TYPE, "rows_with_laudas": "bigint", "seconds": "bigint", "docs": "bigint"}


def _sums() -> list:
    return [F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()]


def signed_figures(changes: DataFrame) -> DataFrame:
    """Figures of the rows that came less those of the rows that went.

    Rows are folded once on all keys before each is counted in its groupings, so a
    shuffle carries groups and not rows.
    """
    change = F.col("change")
    reviewed = F.coalesce(F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES), F.lit(False))
    timed = reviewed & F.col("inicio").isNotNull() & F.col("termino").isNotNull()
    folded = (
        changes.select(
            *KEYS,
            reviewed.alias("reviewed"),
            timed.alias("timed"),
            change.alias("rows"),
            F.coalesce(F.col("laudas") * change, F.lit(0)).alias("laudas"),
            F.when(F.col("laudas").isNotNull(), change).otherwise(0).alias("rows_with_laudas"),
            F.when(timed, (F.col("termino") - F.col("inicio")) * change).otherwise(0).alias("seconds"),
            F.coalesce(F.col("num_docs") * change, F.lit(0)).alias("docs"),
        )
        .groupBy(*KEYS, "reviewed", "timed")
        .agg(*_sums())
    )
    belongs = {"all": F.lit(True), "reviewed": F.col("reviewed"), "timed": F.col("timed")}
    entries = [
        F.when(
            belongs[kind],
            F.struct(
                F.lit(name).alias("grouping"),
                *[(F.col(c) if c in keys else F.lit(None).cast(t)).alias(c) for c, t in KEYS.items()],
            ),
        )
        for name, (kind, keys) in GROUPINGS.items()
    ]
    counted = folded.select(F.explode(F.array_compact(F.array(*entries))).alias("entry"), *SUMS)
    return counted.select("entry.*", *SUMS).groupBy("grouping", *KEYS).agg(*_sums())


def add_figures(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Stored figures with the changes added; groups without rows leave."""
    if stored is not None:
        changed = stored.unionByName(changed).groupBy("grouping", *KEYS).agg(*_sums())
    return changed.where("rows != 0")


def reports_from_figures(figures: DataFrame) -> dict[str, DataFrame]:
    """The published reports by name, each with the columns of its batch form but
    the month's name, and without an order."""

    def group(name: str, *measures) -> DataFrame:
        return figures.where(F.col("grouping") == name).select(*GROUPINGS[name][1], *measures)

    total = F.col("rows").alias("total")
    pages = F.when(F.col("rows_with_laudas") > 0, F.col("laudas")).alias("total_laudas")
    mean = round_ratio(F.col("seconds"), F.col("rows") * 60).alias("media_minutos")
    means = group("timed_document", mean, F.col("rows").alias("total_registros"))
    return {
        "record_count": group("all", "rows").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total")),
        "pages_by_year": group("year", pages),
        "top_document_types": top_k(group("document", total), "tipo_documento", 5),
        "language_frequency": group("language", total),
        "activity_totals": group("reviewed_activity", total),
        "activity_by_year": group("reviewed_year_activity", total),
        "activity_by_month": group("reviewed_month_activity", total),
        "busiest_month": top_k(group("reviewed_calendar_month", total), "mes_num", 1),
        "top_language_by_year": leaders(group("reviewed_year_language", total), ["ano_planilha"]),
        "busiest_month_by_year": leaders(group("reviewed_month", total), ["ano_planilha"]),
        "top_language_by_month": leaders(group("reviewed_month_language", total), ["ano_planilha", "mes_num"]),
        "top_document_by_month": leaders(group("month_document", total), ["ano_planilha", "mes_num"]),
        "mean_duration_by_document": means,
        "slowest_documents": top_k(means.drop("total_registros"), "tipo_documento", 10, "media_minutos"),
        "duration_per_document": group(
            "timed_document",
            minutes(F.col("seconds")).alias("tempo_total_minutos"),
            round_ratio(F.col("seconds"), F.col("docs") * 60).alias("tempo_medio_por_doc"),
            F.col("docs").alias("total_docs"),
        ),
    }


def long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report, report row and measure."""
    rows = None
    for name, report in reports.items():
        measures = [c for c in report.columns if c not in KEYS and c != "mes"]
        values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(SUM_TYPE).alias("value")) for m in measures]
        keys = [(F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in KEYS.items()]
        found = report.select(F.lit(name).alias("report"), *keys, F.inline(F.array(*values)))
        rows = found if rows is None else rows.unionByName(found)
    return rows


def start_reports(
    uploads: DataFrame,
    read_tables: Callable[[SparkSession], SourceTables],
    path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh of the work log below ``path`` with reports that follow it.

    After each batch the reports equal those of the work log at that time.
    """

    def follow(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        earlier = [v for v in complete_versions(spark, f"{path}/figures") if v < batch_id]
        stored = spark.read.parquet(f"{path}/figures/{max(earlier)}") if earlier else None
        figures = write_once(add_figures(stored, signed_figures(changes)), f"{path}/figures/{batch_id}")
        write_once(long_form(reports_from_figures(figures)).coalesce(1), f"{path}/reports/{batch_id}")

    return refresh.start_refresh(uploads, read_tables, f"{path}/table", f"{path}/state", available_now, follow)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports after the latest batch; those of an empty work log before the first."""
    versions = complete_versions(spark, f"{path}/reports")
    if versions:
        return spark.read.parquet(f"{path}/reports/{max(versions)}")
    nothing = spark.createDataFrame([], refresh.STORED_SCHEMA).withColumn("change", F.lit(1))
    return long_form(reports_from_figures(signed_figures(nothing)))
