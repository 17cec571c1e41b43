"""Productivity reports over the work log ``W``.

Each report is a function ``DataFrame -> DataFrame`` over the work log,
whether freshly built or scanned from the stored table.  Conventions shared
by all of them:

* text is grouped exactly (case, accents and spaces make separate groups) and
  a null key is a group of its own;
* "reviewed" rows are those whose activity is exactly ``CQ`` or ``Revisão``;
  "timed" rows are reviewed rows with both a start and an end time, and their
  duration is end minus start in seconds, negative for overnight jobs;
* leaders per period keep ties (``rank() == 1``); top-k lists break ties by
  the group key, ascending with nulls last;
* minute figures are rounded once, half away from zero, on the exact
  quotient (:mod:`sheetwise.functions.numeric`).

All aggregations are partial (map-side) aggregations on their keys; windows
run over the aggregated groups only, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.cells import month_name
from sheetwise.functions.numeric import minutes, round_ratio
from sheetwise.schema import REVIEWED_ACTIVITIES

SUM_TYPE = "decimal(38,6)"


# -- building blocks --------------------------------------------------------


def reviewed(worklog: DataFrame) -> DataFrame:
    """Rows whose activity is exactly one of the reviewed activities."""
    return worklog.where(F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES))


def timed(worklog: DataFrame) -> DataFrame:
    """Reviewed rows with both times, plus their signed ``duration`` (s)."""
    return (
        reviewed(worklog)
        .where(F.col("inicio").isNotNull() & F.col("termino").isNotNull())
        .withColumn("duration", (F.col("termino") - F.col("inicio")).cast("long"))
    )


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key combination, as ``total``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def exact_sum(column: str) -> Column:
    """Exact decimal sum, null when every value is null."""
    return F.sum(F.col(column)).cast(SUM_TYPE)


def leaders(counts: DataFrame, partition: list[str], measure: str = "total") -> DataFrame:
    """Rows whose measure equals the largest of their partition (ties kept).

    ``counts`` is already aggregated, so the window only sees one row per
    group; Spark plans it with a per-partition group limit before the shuffle.
    """
    window = Window.partitionBy(*partition).orderBy(F.desc(measure))
    return counts.withColumn("_rank", F.rank().over(window)).where("_rank = 1").drop("_rank")


def top_k(counts: DataFrame, key: str, k: int, measure: str = "total") -> DataFrame:
    """First ``k`` groups by measure descending, then key ascending (nulls last)."""
    return counts.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(k)


def with_month_name(df: DataFrame) -> DataFrame:
    return df.withColumn("mes", month_name(F.col("mes_num")))


# -- the fifteen reports of the original SQL workbook ------------------------


def record_count(worklog: DataFrame) -> DataFrame:
    """Number of work-log rows (0 on an empty table); also the load check."""
    return worklog.agg(F.count(F.lit(1)).alias("total"))


def pages_by_year(worklog: DataFrame) -> DataFrame:
    """Exact total pages per workbook year."""
    return (
        worklog.groupBy("ano_planilha")
        .agg(exact_sum("laudas").alias("total_laudas"))
        .orderBy(F.asc_nulls_last("ano_planilha"))
    )


def top_document_types(worklog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common document types by number of rows."""
    return top_k(count_by(worklog, "tipo_documento"), "tipo_documento", k)


def language_frequency(worklog: DataFrame) -> DataFrame:
    """Rows per language, most frequent first."""
    return count_by(worklog, "idioma").orderBy(F.desc("total"), F.asc_nulls_last("idioma"))


def activity_totals(worklog: DataFrame) -> DataFrame:
    """Reviewed rows per activity."""
    return count_by(reviewed(worklog), "tipo_atividade").orderBy(
        F.desc("total"), F.asc("tipo_atividade")
    )


def activity_by_year(worklog: DataFrame) -> DataFrame:
    """Reviewed rows per workbook year and activity."""
    return count_by(reviewed(worklog), "ano_planilha", "tipo_atividade").orderBy(
        F.asc_nulls_last("ano_planilha"), "tipo_atividade"
    )


def activity_by_month(worklog: DataFrame) -> DataFrame:
    """Reviewed rows per calendar month (years pooled) and activity."""
    counts = count_by(reviewed(worklog), "mes_num", "tipo_atividade")
    return with_month_name(counts).select("mes_num", "mes", "tipo_atividade", "total").orderBy(
        F.asc_nulls_last("mes_num"), "tipo_atividade"
    )


def busiest_month(worklog: DataFrame) -> DataFrame:
    """The month with most reviewed rows, years pooled; the smallest month
    wins a tie (null last)."""
    counts = count_by(reviewed(worklog), "mes_num")
    top = top_k(counts, "mes_num", 1)
    return with_month_name(top).select("mes_num", "mes", "total")


def top_language_by_year(worklog: DataFrame) -> DataFrame:
    """Leading language(s) of each workbook year among reviewed rows."""
    counts = count_by(reviewed(worklog), "ano_planilha", "idioma")
    return leaders(counts, ["ano_planilha"]).orderBy(
        F.asc_nulls_last("ano_planilha"), F.asc_nulls_last("idioma")
    )


def busiest_month_by_year(worklog: DataFrame) -> DataFrame:
    """Busiest month(s) of each workbook year among reviewed rows."""
    counts = count_by(reviewed(worklog), "ano_planilha", "mes_num")
    top = leaders(counts, ["ano_planilha"])
    return with_month_name(top).select("ano_planilha", "mes_num", "mes", "total").orderBy(
        F.asc_nulls_last("ano_planilha"), F.asc_nulls_last("mes_num")
    )


def top_language_by_month(worklog: DataFrame) -> DataFrame:
    """Leading language(s) of each month of each year among reviewed rows."""
    counts = count_by(reviewed(worklog), "ano_planilha", "mes_num", "idioma")
    top = leaders(counts, ["ano_planilha", "mes_num"])
    return with_month_name(top).select(
        "ano_planilha", "mes_num", "mes", "idioma", "total"
    ).orderBy(F.asc_nulls_last("ano_planilha"), F.asc_nulls_last("mes_num"), F.asc_nulls_last("idioma"))


def top_document_by_month(worklog: DataFrame) -> DataFrame:
    """Most frequent document type(s) of each month of each year, counting
    every row whatever its activity."""
    counts = count_by(worklog, "ano_planilha", "mes_num", "tipo_documento")
    top = leaders(counts, ["ano_planilha", "mes_num"])
    return with_month_name(top).select(
        "ano_planilha", "mes_num", "mes", "tipo_documento", "total"
    ).orderBy(
        F.asc_nulls_last("ano_planilha"),
        F.asc_nulls_last("mes_num"),
        F.asc_nulls_last("tipo_documento"),
    )


def mean_duration_by_document(worklog: DataFrame) -> DataFrame:
    """Mean minutes per timed job and the job count, per document type."""
    grouped = timed(worklog).groupBy("tipo_documento").agg(
        F.sum("duration").alias("_seconds"), F.count(F.lit(1)).alias("total_registros")
    )
    return grouped.select(
        "tipo_documento",
        round_ratio(F.col("_seconds"), F.col("total_registros") * 60).alias("media_minutos"),
        "total_registros",
    ).orderBy(F.desc("media_minutos"), F.asc_nulls_last("tipo_documento"))


def slowest_documents(worklog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` document types with the highest (rounded) mean minutes."""
    means = mean_duration_by_document(worklog)
    return top_k(means, "tipo_documento", k, "media_minutos").select(
        "tipo_documento", "media_minutos"
    )


def duration_per_document(worklog: DataFrame) -> DataFrame:
    """Total minutes, minutes per document and documents, per document type.

    Jobs without documents still add their minutes; minutes per document is
    null when the type has no documents, and those rows sort first.
    """
    grouped = timed(worklog).groupBy("tipo_documento").agg(
        F.sum("duration").alias("_seconds"), F.sum("num_docs").cast("long").alias("total_docs")
    )
    return grouped.select(
        "tipo_documento",
        minutes(F.col("_seconds")).alias("tempo_total_minutos"),
        round_ratio(F.col("_seconds"), F.col("total_docs") * 60).alias("tempo_medio_por_doc"),
        "total_docs",
    ).orderBy(F.desc_nulls_first("tempo_medio_por_doc"), F.asc_nulls_last("tipo_documento"))


# -- publishing ---------------------------------------------------------------

# Every report with the column whose sum is its control figure.
PUBLISHED = [
    (record_count, "total"),
    (pages_by_year, "total_laudas"),
    (top_document_types, "total"),
    (language_frequency, "total"),
    (activity_totals, "total"),
    (activity_by_year, "total"),
    (activity_by_month, "total"),
    (busiest_month, "total"),
    (top_language_by_year, "total"),
    (busiest_month_by_year, "total"),
    (top_language_by_month, "total"),
    (top_document_by_month, "total"),
    (mean_duration_by_document, "media_minutos"),
    (slowest_documents, "media_minutos"),
    (duration_per_document, "tempo_total_minutos"),
]


def publish_reports(worklog: DataFrame, path: str) -> DataFrame:
    """Write every report below ``path``, replacing earlier ones, and return its
    row count and control figure, read back from what was written.

    A report has a row per period and vocabulary value at most, so each is one
    file, which keeps its order.
    """
    figures = None
    for report, measure in PUBLISHED:
        target = f"{path}/{report.__name__}"
        report(worklog).coalesce(1).write.mode("overwrite").parquet(target)
        figure = worklog.sparkSession.read.parquet(target).agg(
            F.lit(report.__name__).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(measure).cast(SUM_TYPE)).cast(SUM_TYPE).alias("control_total"),
        )
        figures = figure if figures is None else figures.unionByName(figure)
    return figures
