"""Distributed operators checked against brute force on generated rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwise.operators.intervals import overlap_counts_by_day, work_sessions
from sheetwise.operators.numbering import number_rows


def test_number_rows_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([2022, 2023, None]), f"p{rnd.randint(0, 30)}", i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "year int, path string, pos int, v double").repartition(7)
    got = number_rows(df, ["year", "path", "pos"], start=100, num_partitions=5)
    got_ids = {(r.year, r.path, r.pos): r.id for r in got.collect()}
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert got_ids == {(r[0], r[1], r[2]): 101 + i for i, r in enumerate(expected)}


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"]).count() == 0


def _jobs(spark, rnd, n):
    rows = []
    for i in range(n):
        wid = rnd.choice([1, 2])
        day = rnd.choice(["2024-01-01", "2024-01-02"])
        start = rnd.randrange(0, 3600 * 4, 300)
        end = start + rnd.choice([-300, 0, 300, 600, 900, 1800, 3600])
        rows.append((i + 1, wid, day, start, end))
    # a repeated row is a separate job
    rows.append((n + 1,) + rows[0][1:])
    df = spark.createDataFrame(rows, "id long, workbook_id long, d string, inicio int, termino int")
    return rows, df.withColumn("data", F.to_date("d")).drop("d")


def test_overlaps_against_pairs(spark):
    rnd = random.Random(5)
    rows, df = _jobs(spark, rnd, 120)
    got = {(r.workbook_id, str(r.data)): (r.jobs, r.overlapping_pairs, r.max_concurrent)
           for r in overlap_counts_by_day(df).collect()}
    groups = {}
    for _, wid, day, s, e in rows:
        if e > s:
            groups.setdefault((wid, day), []).append((s, e))
    expected = {}
    for key, ivs in groups.items():
        pairs = sum(
            1 for i in range(len(ivs)) for j in range(i + 1, len(ivs))
            if max(ivs[i][0], ivs[j][0]) < min(ivs[i][1], ivs[j][1])
        )
        points = sorted({s for s, _ in ivs})
        peak = max(sum(1 for s, e in ivs if s <= p < e) for p in points)
        expected[key] = (len(ivs), pairs, peak)
    assert got == expected


def test_sessions_against_merge(spark):
    rnd = random.Random(11)
    rows, df = _jobs(spark, rnd, 150)
    got = sorted(
        (r.workbook_id, str(r.data), r.session_start, r.session_end, r.jobs, r.busy_seconds)
        for r in work_sessions(df).collect()
    )
    groups = {}
    for _, wid, day, s, e in rows:
        if e > s:
            groups.setdefault((wid, day), []).append((s, e))
    expected = []
    for (wid, day), ivs in groups.items():
        ivs.sort()
        sessions = []
        for s, e in ivs:
            if sessions and s <= sessions[-1]["reach"]:
                cur = sessions[-1]
                cur["jobs"].append((s, e))
                cur["reach"] = max(cur["reach"], e + 900)
            else:
                sessions.append({"jobs": [(s, e)], "reach": e + 900})
        for sess in sessions:
            covered = set()
            for s, e in sess["jobs"]:
                covered.update(range(s, e))
            expected.append((wid, day, min(s for s, _ in sess["jobs"]), max(e for _, e in sess["jobs"]),
                             len(sess["jobs"]), len(covered)))
    assert got == sorted(expected)


def test_session_gaps(spark):
    from sheetwise.operators.intervals import session_gaps_by_owner

    # Made-up jobs of two workbooks of one keeper on one day.
    rows = [
        (1, 1, "2024-01-01", 3600, 4200),
        (2, 1, "2024-01-01", 4500, 4800),
        (3, 1, "2024-01-01", 7200, 7800),
        (4, 2, "2024-01-01", 36000, 36600),
        (5, 2, "2024-01-01", 40000, 40100),
    ]
    df = spark.createDataFrame(rows, "id long, workbook_id long, d string, inicio int, termino int")
    df = df.withColumn("data", F.to_date("d")).drop("d")
    owners = spark.createDataFrame([(1, "ana"), (2, "ana")], "workbook_id long, owner string")
    got = session_gaps_by_owner(df, owners).collect()
    assert [(r.owner, str(r.data), r.sessions, r.busy_seconds, r.idle_seconds, r.longest_gap_seconds)
            for r in got] == [("ana", "2024-01-01", 4, 600 + 300 + 600 + 600 + 100, (7200 - 4800) + (40000 - 36600), 3400)]
