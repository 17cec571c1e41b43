"""Interval analytics on a day's jobs: overlaps and work sessions.

Both are sweep-line computations over the jobs of one (workbook, day).  Job
times are whole seconds of one day, so before any ordering the jobs are
folded by a partial aggregate to one row per (workbook, day, instant): a day
has at most 86,400 instants, whatever the number of jobs logged on it.  The
sweep windows then run over those bounded tables, so a workbook-day holding a
large share of all rows never lands whole in one task, and no pair of jobs is
ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ["workbook_id", "data"]
SESSION_BREAK_SECONDS = 900


def positive_jobs(worklog: DataFrame) -> DataFrame:
    """Jobs with a date, both times and an end after the start."""
    return worklog.where(
        F.col("data").isNotNull()
        & F.col("inicio").isNotNull()
        & F.col("termino").isNotNull()
        & (F.col("termino") > F.col("inicio"))
    )


def overlap_counts_by_day(worklog: DataFrame) -> DataFrame:
    """Per (workbook, day): positive jobs, overlapping pairs and the largest
    number of jobs open at one instant.

    Intervals are half-open, so at an instant the jobs ending there close
    before the jobs starting there open.  With ``open`` the jobs still open
    after the closings at instant t, the k-th of the s jobs starting at t
    overlaps ``open + k - 1`` others, which sums to ``s*open + s(s-1)/2``.
    """
    jobs = positive_jobs(worklog)
    events = jobs.select(
        *DAY_KEY,
        F.explode(
            F.array(
                F.struct(F.col("inicio").alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(F.col("termino").alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("e"),
    ).select(*DAY_KEY, "e.*")
    instants = events.groupBy(*DAY_KEY, "t").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    before = (
        Window.partitionBy(*DAY_KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    )
    swept = instants.withColumn(
        "_open",
        F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(before), F.lit(0)) - F.col("ends"),
    )
    s = F.col("starts")
    return swept.groupBy(*DAY_KEY).agg(
        F.sum(s).cast("long").alias("jobs"),
        F.sum(s * F.col("_open") + F.shiftright(s * (s - 1), 1)).cast("long").alias("overlapping_pairs"),
        F.max(F.when(s > 0, F.col("_open") + s)).cast("int").alias("max_concurrent"),
    )


def shared_minutes(worklog: DataFrame) -> DataFrame:
    """Each positive job's minutes, and its share when the jobs open at an instant
    divide it equally.

    Between two instants of a day the number of open jobs is constant, so the time
    that falls to one job adds up to a running total per (workbook, day, instant).
    A job's share is the difference of that total between its end and its start.
    The shares of a day add up to the length of the union of its jobs.
    """
    ends = positive_jobs(worklog).select(
        "id",
        *DAY_KEY,
        F.inline(
            F.array(
                F.struct(F.col("inicio").alias("t"), F.lit(1).alias("opens")),
                F.struct(F.col("termino").alias("t"), F.lit(-1).alias("opens")),
            )
        ),
    )
    order = Window.partitionBy(*DAY_KEY).orderBy("t")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    slices = ends.groupBy(*DAY_KEY, "t").agg(F.sum("opens").alias("opens")).select(
        *DAY_KEY,
        "t",
        (F.lead("t").over(order) - F.col("t")).alias("_length"),
        F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_open"),
    )
    share = F.when(F.col("_open") > 0, F.col("_length") / F.col("_open"))
    divided = F.when(F.col("_open") > 1, F.col("_length"))
    totals = slices.select(
        *DAY_KEY,
        "t",
        F.coalesce(F.sum(share).over(before), F.lit(0.0)).alias("_share"),
        F.coalesce(F.sum(divided).over(before), F.lit(0)).alias("_divided"),
    )
    jobs = ends.join(totals, [*DAY_KEY, "t"]).groupBy("id", *DAY_KEY).agg(
        *[(-F.sum(F.col("opens") * F.col(c))).alias(c) for c in ("t", "_share", "_divided")]
    )
    whole = F.col("t") / 60
    # A job that never overlaps another keeps its exact length.
    return jobs.select(
        "id",
        *DAY_KEY,
        whole.alias("minutes"),
        F.when(F.col("_divided") == 0, whole).otherwise(F.least(F.col("_share") / 60, whole)).alias("shared_minutes"),
    )


def work_sessions(worklog: DataFrame, break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """Sessions of each (workbook, day): jobs whose intervals, extended by the
    allowed break, connect.  A break of exactly ``break_seconds`` keeps one
    session.  ``busy_seconds`` is the length of the union of the jobs.

    Jobs sharing a start are folded first: their union is the longest of
    them, and together they join or open a session.
    """
    starts = positive_jobs(worklog).groupBy(*DAY_KEY, F.col("inicio").alias("t")).agg(
        F.max("termino").alias("end"), F.count(F.lit(1)).alias("jobs")
    )
    order = Window.partitionBy(*DAY_KEY).orderBy("t")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    swept = starts.withColumn("_prev_end", F.max("end").over(before))
    opens = F.col("_prev_end").isNull() | (F.col("t") > F.col("_prev_end") + break_seconds)
    covered_from = F.greatest(F.col("t"), F.coalesce(F.col("_prev_end"), F.col("t")))
    swept = swept.withColumn("_new", opens.cast("int")).withColumn(
        "_busy", F.greatest(F.col("end") - covered_from, F.lit(0))
    )
    numbered = swept.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy(*DAY_KEY, "_session")
        .agg(
            F.min("t").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("jobs").cast("long").alias("jobs"),
            F.sum("_busy").cast("long").alias("busy_seconds"),
        )
        .drop("_session")
    )


def session_gaps_by_owner(worklog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Idle time between work sessions, per workbook keeper and day.

    Sessions come from :func:`work_sessions` (at most one per 15 minutes of a
    day, so a window over a workbook-day's sessions is bounded).  A gap is the
    time from a session's end to the next session's start in the same
    workbook and day; gaps are summed per keeper and day across workbooks.
    """
    sessions = work_sessions(worklog)
    order = Window.partitionBy(*DAY_KEY).orderBy("session_start")
    gaps = sessions.withColumn(
        "_gap", F.col("session_start") - F.lag("session_end").over(order)
    )
    per_workbook = gaps.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("busy_seconds").alias("busy_seconds"),
        F.sum("_gap").alias("idle_seconds"),
        F.max("_gap").alias("longest_gap_seconds"),
    )
    owners = workbooks.select("workbook_id", "owner")
    return per_workbook.join(owners, "workbook_id").groupBy("owner", "data").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("busy_seconds").cast("long").alias("busy_seconds"),
        F.coalesce(F.sum("idle_seconds"), F.lit(0)).cast("long").alias("idle_seconds"),
        F.max("longest_gap_seconds").cast("int").alias("longest_gap_seconds"),
    )
