"""Longer views of the work log: levels of monthly volume, summaries for any span of
months, and document types that follow one another within a day."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.operators.intervals import DAY_KEY
from sheetwise.plans.reports import reviewed
from sheetwise.schema import REVIEWED_ACTIVITIES
from sheetwise.session import materialize, write_once

# -- levels of monthly volume -------------------------------------------------

SAME_COST = 1e-6


def level_starts(counts: list[int]) -> list[int]:
    """Where the segments of the cheapest cut of a series start.

    A segment costs its squared deviations from its mean, a cut ln(n) times the mean
    squared difference between neighbours.  Of equal costs, fewer cuts win, then
    earlier ones.  Works back from the end: the best cut of each rest is known.
    """
    n = len(counts)
    steps = sum((b - a) ** 2 for a, b in zip(counts, counts[1:], strict=False))
    penalty = math.log(n) * steps / (n - 1) if n > 1 else 0.0
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)
    best = [(0.0, 0, n)] * (n + 1)  # cost of the rest, its cuts, end of its first segment
    for start in range(n - 1, -1, -1):
        found = None
        for end in range(start + 1, n + 1):
            total = sums[end] - sums[start]
            cost = squares[end] - squares[start] - total * total / (end - start)
            cuts = 0
            if end < n:
                cost += penalty + best[end][0]
                cuts = 1 + best[end][1]
            equal = found is not None and abs(cost - found[0]) <= SAME_COST
            if found is None or (cuts < found[1] if equal else cost < found[0]):
                found = (cost, cuts, end)
        best[start] = found
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    """Segments of one language; a language has a row per month at most."""
    by_month = dict(zip(months["month"], months["jobs"], strict=True))
    first, last = min(by_month), max(by_month)
    counts = [int(by_month.get(m, 0)) for m in range(first, last + 1)]
    starts = level_starts(counts)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(counts)], strict=True):
        a, b, jobs = first + start, first + end - 1, sum(counts[start:end])
        rows.append((months["idioma"].iloc[0], a // 12, a % 12 + 1, b // 12, b % 12 + 1, jobs, jobs / (end - start)))
    return pd.DataFrame(rows, columns=["idioma", "from_ano", "from_mes", "to_ano", "to_mes", "jobs", "mean_jobs"])


def volume_change_points(worklog: DataFrame) -> DataFrame:
    """Spans of months in which a language's reviewed jobs stay on one level.

    Months without jobs between a language's first and last count as 0.
    """
    month = (F.col("ano_planilha") * 12 + F.col("mes_num") - 1).alias("month")
    counts = reviewed(worklog).select("idioma", month).where("month is not null")
    counts = counts.groupBy("idioma", "month").agg(F.count(F.lit(1)).alias("jobs"))
    return counts.groupBy("idioma").applyInPandas(
        _levels,
        "idioma string, from_ano int, from_mes int, to_ano int, to_mes int, jobs bigint, mean_jobs double",
    )


# -- summaries that merge -----------------------------------------------------

DISTINCT_LOG_SIZE = 13  # 2^13 registers: a standard error of about 1.2 %
QUANTILE_SIZE = 800  # ranks within about 0.4 %


def period_summaries(worklog: DataFrame) -> DataFrame:
    """One mergeable summary per month: rows, distinct references, minutes of timed jobs."""
    timed = F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES) & F.col("inicio").isNotNull() & F.col("termino").isNotNull()
    seconds = F.when(timed, (F.col("termino") - F.col("inicio")).cast("long"))
    return (
        worklog.where("ano_planilha is not null and mes_num is not null")
        .select("ano_planilha", "mes_num", "referencia", seconds.alias("seconds"))
        .groupBy("ano_planilha", "mes_num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("referencia", DISTINCT_LOG_SIZE).alias("references"),
            F.count("seconds").alias("timed_jobs"),
            F.kll_sketch_agg_bigint("seconds", QUANTILE_SIZE).alias("durations"),
        )
    )


def span_figures(summaries: DataFrame) -> DataFrame:
    """Figures of every span of months, from the months' summaries alone.

    Each summary enters the spans that started by then; those of one start are merged
    month by month, so a span costs one merge.
    """
    month = F.struct("ano_planilha", "mes_num")
    # There is one row per month, so they fit one window.
    until_now = F.collect_list(month).over(Window.orderBy("ano_planilha", "mes_num"))
    spans = summaries.withColumn("starts", until_now).withColumn("start", F.explode("starts"))
    so_far = Window.partitionBy("start").orderBy("ano_planilha", "mes_num")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        F.col("start.ano_planilha").alias("from_ano"),
        F.col("start.mes_num").alias("from_mes"),
        F.col("ano_planilha").alias("to_ano"),
        F.col("mes_num").alias("to_mes"),
        F.sum("rows").over(so_far).alias("rows"),
        F.hll_union_agg("references").over(so_far).alias("references"),
        F.sum("timed_jobs").over(so_far).alias("timed_jobs"),
        F.kll_merge_agg_bigint("durations").over(so_far).alias("durations"),
    )

    def quantile(q: float):
        found = F.kll_sketch_get_quantile_bigint("durations", F.lit(q)) / 60
        return F.when(F.col("timed_jobs") > 0, found)

    return merged.select(
        "from_ano", "from_mes", "to_ano", "to_mes", "rows",
        F.hll_sketch_estimate("references").cast("double").alias("approx_references"),
        "timed_jobs",
        quantile(0.5).alias("p50_minutes"),
        quantile(0.9).alias("p90_minutes"),
    )


def period_sketches(worklog: DataFrame, path: str) -> DataFrame:
    """Store a summary per month at ``path``, once, and answer every span from them."""
    return span_figures(write_once(period_summaries(worklog), path))


# -- sequences of document types ----------------------------------------------


def document_sequences(worklog: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more document types that at least ``min_share`` of all
    days contain, with the number of those days.

    Each job of a sequence starts later than the one before it.  A longer sequence is
    only frequent if its beginning is, so frequent sequences grow by one type at a
    time.  A day remembers for each the earliest start that completes it, from which
    any continuation can be found; days are folded to distinct starts first.
    """
    jobs = worklog.where("data is not null and inicio is not null and tipo_documento is not null")
    starts = jobs.groupBy(*DAY_KEY, "tipo_documento").agg(F.array_sort(F.collect_set("inicio")).alias("starts"))
    starts = materialize(starts, "document_starts")
    # Rounded first: 1 % of 700 days is 7, not a little more.
    least = math.ceil(round(starts.select(*DAY_KEY).distinct().count() * min_share, 6))
    types = F.array(F.col("tipo_documento")).alias("sequence")
    reached = starts.select(*DAY_KEY, types, F.element_at("starts", 1).alias("at"))
    found = None
    while True:
        days = reached.groupBy("sequence").agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= least)
        days = materialize(days, "document_sequences")
        if found is not None:
            found = found.unionByName(days)
        else:
            found = days.limit(0)
        if days.isEmpty():
            return found
        later = F.array_min(F.filter("starts", lambda s: s > F.col("at")))
        grown = reached.join(days.select("sequence"), "sequence", "left_semi").join(starts, DAY_KEY)
        grown = grown.select(*DAY_KEY, F.concat("sequence", F.array("tipo_documento")).alias("sequence"), later.alias("at"))
        reached = materialize(grown.where("at is not null"), "reached_sequences")
