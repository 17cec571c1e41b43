"""Productivity, volume and trend analyses over the work log.

Same conventions as :mod:`sheetwise.plans.reports`.  Period-over-period
figures join aggregated periods to themselves (a handful of rows per key),
never raw rows.  Analyses that need the keeper of a workbook aggregate the
work log by upload first and only then join the upload manifest, so the join
sees one row per upload and period instead of one per job.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.numeric import minutes, round_ratio, scaled_whole
from sheetwise.plans.reports import SUM_TYPE, count_by, exact_sum, reviewed, timed, top_k
from sheetwise.schema import REVIEWED_ACTIVITIES


def duration_by_language(worklog: DataFrame) -> DataFrame:
    """Mean and total minutes of timed jobs per language."""
    grouped = timed(worklog).groupBy("idioma").agg(
        F.sum("duration").alias("_seconds"), F.count(F.lit(1)).alias("total_registros")
    )
    return grouped.select(
        "idioma",
        round_ratio(F.col("_seconds"), F.col("total_registros") * 60).alias("media_minutos"),
        minutes(F.col("_seconds")).alias("total_minutos"),
        "total_registros",
    )


def duration_by_language_document(worklog: DataFrame) -> DataFrame:
    """Minutes and minutes per document per language and document type."""
    grouped = timed(worklog).groupBy("idioma", "tipo_documento").agg(
        F.sum("duration").alias("_seconds"),
        F.sum("num_docs").cast("long").alias("total_docs"),
        F.count(F.lit(1)).alias("total_registros"),
    )
    return grouped.select(
        "idioma",
        "tipo_documento",
        minutes(F.col("_seconds")).alias("tempo_total_minutos"),
        round_ratio(F.col("_seconds"), F.col("total_docs") * 60).alias("tempo_medio_por_doc"),
        "total_docs",
        "total_registros",
    )


def pages_per_hour_by_language(worklog: DataFrame) -> DataFrame:
    """Standard pages per hour of timed jobs with known pages, per language;
    null when the summed duration is not positive."""
    grouped = (
        timed(worklog)
        .where(F.col("laudas").isNotNull())
        .groupBy("idioma")
        .agg(exact_sum("laudas").alias("total_laudas"), F.sum("duration").alias("_seconds"))
    )
    per_hour = round_ratio(scaled_whole(F.col("total_laudas")) * 3600, F.col("_seconds") * 10**6)
    return grouped.select(
        "idioma",
        "total_laudas",
        minutes(F.col("_seconds")).alias("total_minutos"),
        F.when(F.col("_seconds") > 0, per_hour).alias("laudas_por_hora"),
    )


def pages_by_year_month(worklog: DataFrame) -> DataFrame:
    """Jobs, exact pages and documents per workbook year and month."""
    return worklog.groupBy("ano_planilha", "mes_num").agg(
        F.count(F.lit(1)).alias("jobs"),
        exact_sum("laudas").alias("total_laudas"),
        F.sum("num_docs").cast("long").alias("total_docs"),
    )


def owner_monthly_productivity(worklog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Reviewed jobs, pages and minutes per workbook keeper and month."""
    rows = reviewed(worklog).withColumn(
        "_seconds", (F.col("termino") - F.col("inicio")).cast("long")
    )
    per_upload = rows.groupBy("workbook_id", "ano_planilha", "mes_num").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("laudas").alias("laudas"),
        F.sum("_seconds").alias("seconds"),
    )
    owners = workbooks.select("workbook_id", "owner")
    grouped = per_upload.join(owners, "workbook_id").groupBy("owner", "ano_planilha", "mes_num").agg(
        F.sum("jobs").cast("long").alias("jobs"),
        F.sum("laudas").cast(SUM_TYPE).alias("total_laudas"),
        F.sum("seconds").alias("_seconds"),
    )
    return grouped.select(
        "owner",
        "ano_planilha",
        "mes_num",
        "jobs",
        "total_laudas",
        minutes(F.col("_seconds")).alias("total_minutos"),
    )


def owner_monthly_productivity_by_language(worklog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Reviewed jobs and minutes per keeper, month and language, beside the mean
    minutes of all keepers in that month and language."""
    period = ["ano_planilha", "mes_num", "idioma"]
    per_upload = (
        reviewed(worklog)
        .withColumn("_seconds", (F.col("termino") - F.col("inicio")).cast("long"))
        .groupBy("workbook_id", *period)
        .agg(F.count("*").alias("jobs"), F.count("_seconds").alias("timed_jobs"), F.sum("_seconds").alias("_seconds"))
    )
    grouped = (
        per_upload.join(workbooks.select("workbook_id", "owner"), "workbook_id")
        .groupBy("owner", *period)
        .agg(*(F.sum(c).cast("long").alias(c) for c in ("jobs", "timed_jobs", "_seconds")))
    )
    everyone = Window.partitionBy(*period)
    return grouped.select(
        "owner",
        *period,
        "jobs",
        "timed_jobs",
        minutes(F.col("_seconds")).alias("total_minutos"),
        round_ratio(F.col("_seconds"), 60 * F.col("timed_jobs")).alias("media_minutos"),
        round_ratio(F.sum("_seconds").over(everyone), 60 * F.sum("timed_jobs").over(everyone)).alias("media_geral"),
    )


def sender_volume_by_year(worklog: DataFrame) -> DataFrame:
    """Jobs, exact pages and documents per year and sender."""
    return worklog.groupBy("ano_planilha", "enviado_por").agg(
        F.count(F.lit(1)).alias("jobs"),
        exact_sum("laudas").alias("total_laudas"),
        F.sum("num_docs").cast("long").alias("total_docs"),
    )


def top_senders(worklog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most rows (ties by sender, nulls last)."""
    return top_k(count_by(worklog, "enviado_por"), "enviado_por", k)


def _previous_period(df: DataFrame, keys: list[str], following: dict) -> DataFrame:
    """Attach ``previous_total``: the total of the period whose following
    period (``following`` maps key -> expression) is this row's period.

    ``df`` holds one row per period, so this self-join is period-sized.
    """
    prior = df.select(
        *[following.get(k, F.col(k)).alias(f"_next_{k}") for k in keys],
        F.col("total").alias("previous_total"),
    )
    match = [F.col(k).eqNullSafe(F.col(f"_next_{k}")) for k in keys]
    return df.join(prior, match, "left").select(*keys, "total", "previous_total")


def monthly_volume_trend(worklog: DataFrame) -> DataFrame:
    """Reviewed jobs per year and month with the change from the month before."""
    counts = count_by(reviewed(worklog).where(F.col("mes_num").isNotNull()), "ano_planilha", "mes_num")
    # The period after (y, m): December rolls over to January of the next year.
    following = {
        "ano_planilha": F.when(F.col("mes_num") == 12, F.col("ano_planilha") + 1).otherwise(
            F.col("ano_planilha")
        ),
        "mes_num": F.when(F.col("mes_num") == 12, F.lit(1)).otherwise(F.col("mes_num") + 1),
    }
    joined = _previous_period(counts, ["ano_planilha", "mes_num"], following)
    return joined.withColumn("change", F.col("total") - F.col("previous_total"))


def cumulative_pages_by_month(worklog: DataFrame) -> DataFrame:
    """Pages per month and running total through each workbook year."""
    months = worklog.where(F.col("mes_num").isNotNull()).groupBy("ano_planilha", "mes_num").agg(
        F.coalesce(F.sum("laudas"), F.lit(0)).cast(SUM_TYPE).alias("month_laudas")
    )
    running = (
        Window.partitionBy("ano_planilha")
        .orderBy("mes_num")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.withColumn("cumulative_laudas", F.sum("month_laudas").over(running).cast(SUM_TYPE))


def year_over_year_by_language(worklog: DataFrame) -> DataFrame:
    """Reviewed jobs per year and language with growth over the year before."""
    counts = count_by(reviewed(worklog), "ano_planilha", "idioma")
    following = {"ano_planilha": F.col("ano_planilha") + 1}
    joined = _previous_period(counts, ["ano_planilha", "idioma"], following)
    growth = round_ratio((F.col("total") - F.col("previous_total")) * 100, F.col("previous_total"))
    return joined.withColumn("growth_pct", growth)


def language_share_by_year(worklog: DataFrame) -> DataFrame:
    """Each language's share of its year's reviewed jobs, in per cent."""
    counts = count_by(reviewed(worklog), "ano_planilha", "idioma")
    year_total = F.sum("total").over(Window.partitionBy("ano_planilha"))
    return counts.withColumn("share_pct", round_ratio(F.col("total") * 100, year_total))


def start_hour_profile(worklog: DataFrame) -> DataFrame:
    """Reviewed jobs by start hour, with timed jobs and their mean minutes."""
    rows = reviewed(worklog).where(F.col("inicio").isNotNull())
    is_timed = F.col("termino").isNotNull()
    grouped = rows.groupBy(F.floor(F.col("inicio") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(is_timed).alias("timed_jobs"),
        F.sum(F.when(is_timed, F.col("termino") - F.col("inicio"))).alias("_seconds"),
    )
    return grouped.select(
        "hour",
        "jobs",
        "timed_jobs",
        round_ratio(F.col("_seconds"), F.col("timed_jobs") * 60).alias("media_minutos"),
    )


def weekday_profile(worklog: DataFrame) -> DataFrame:
    """Jobs and reviewed jobs per ISO weekday (1 Monday .. 7 Sunday)."""
    iso_weekday = ((F.dayofweek("data") + 5) % 7 + 1).alias("weekday")
    return (
        worklog.where(F.col("data").isNotNull())
        .groupBy(iso_weekday)
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES)).alias("reviewed_jobs"),
        )
    )


def daily_workload(worklog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Jobs, timed jobs, minutes and pages per workbook keeper and day."""
    is_timed = (
        F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES)
        & F.col("inicio").isNotNull()
        & F.col("termino").isNotNull()
    )
    per_upload = (
        worklog.where(F.col("data").isNotNull())
        .groupBy("workbook_id", "data")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(is_timed).alias("timed_jobs"),
            F.sum(F.when(is_timed, F.col("termino") - F.col("inicio"))).alias("seconds"),
            F.sum("laudas").alias("laudas"),
        )
    )
    owners = workbooks.select("workbook_id", "owner")
    grouped = per_upload.join(owners, "workbook_id").groupBy("owner", "data").agg(
        F.sum("jobs").cast("long").alias("jobs"),
        F.sum("timed_jobs").cast("long").alias("timed_jobs"),
        F.sum("seconds").alias("_seconds"),
        F.sum("laudas").cast(SUM_TYPE).alias("total_laudas"),
    )
    return grouped.select(
        "owner",
        "data",
        "jobs",
        "timed_jobs",
        minutes(F.col("_seconds")).alias("total_minutos"),
        "total_laudas",
    )


DASHBOARD_FILTERS = ["ano_planilha", "mes_num", "idioma", "tipo_documento"]


def dashboard_cube(worklog: DataFrame) -> DataFrame:
    """Figures of the reviewed jobs for every choice of year, month, language and
    document type; ``level`` names the chosen ones.

    Sums are folded to one row per combination first.  Distinct references are counted
    where all rows of a reference lie together, so the sixteen levels multiply rows
    within a task and not in a shuffle.
    """
    rows = reviewed(worklog).withColumn("_seconds", (F.col("termino") - F.col("inicio")).cast("long"))
    chosen = [names for n in range(len(DASHBOARD_FILTERS) + 1) for names in combinations(DASHBOARD_FILTERS, n)]
    blank = {c: F.lit(None).cast(rows.schema[c].dataType) for c in DASHBOARD_FILTERS}
    levels = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(",".join(names)).alias("level"),
                    *[(F.col(c) if c in names else blank[c]).alias(c) for c in DASHBOARD_FILTERS],
                )
                for names in chosen
            ]
        )
    )
    sums = rows.groupBy(*DASHBOARD_FILTERS).agg(
        F.count("*").alias("jobs"),
        F.sum("laudas").alias("laudas"),
        F.sum("num_docs").alias("docs"),
        F.count("_seconds").alias("timed_jobs"),
        F.sum("_seconds").alias("_seconds"),
    )
    sums = sums.select("jobs", "laudas", "docs", "timed_jobs", "_seconds", levels)
    references = rows.where("referencia is not null").select(*DASHBOARD_FILTERS, "referencia").distinct()
    references = references.repartition("referencia").select("referencia", levels).distinct()
    references = references.groupBy("level", *DASHBOARD_FILTERS).agg(F.count("*").alias("referencias"))
    cube = sums.unionByName(references, allowMissingColumns=True).groupBy("level", *DASHBOARD_FILTERS).agg(
        F.sum("jobs").alias("jobs"),
        F.coalesce(F.sum("referencias"), F.lit(0)).alias("referencias"),
        F.sum("laudas").cast(SUM_TYPE).alias("total_laudas"),
        F.sum("docs").cast("long").alias("total_docs"),
        F.sum("timed_jobs").alias("timed_jobs"),
        F.sum("_seconds").alias("_seconds"),
    )
    return cube.select(
        "level",
        *DASHBOARD_FILTERS,
        "jobs",
        "referencias",
        "total_laudas",
        "total_docs",
        "timed_jobs",
        minutes(F.col("_seconds")).alias("total_minutos"),
        round_ratio(F.col("_seconds"), 60 * F.col("timed_jobs")).alias("media_minutos"),
    )
