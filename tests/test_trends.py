"""Shares of double-booked time, levels, spans of months, sequences, lookups and header
proposals against plain Python.  All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sheetwise.operators.intervals import shared_minutes
from sheetwise.plans import headers, ingest, lookup, trends
from sheetwise.schema import HEADER_ALIASES
from tests.fixtures import source_tables

DAY = dt.date(2024, 3, 1)


def test_shares_of_double_booked_time(spark):
    rng = random.Random(3)
    rows = [(1, 1, DAY, 32400, 36000), (2, 1, DAY, 34200, 36000), (3, 1, DAY, 60, 60), (4, 1, None, 0, 60)]
    for i in range(5, 60):
        rows.append((i, rng.choice([2, 3]), DAY, rng.choice([None, rng.randrange(50)]), rng.randrange(60)))
    rows.append((60, *rows[-1][1:]))
    want, open_at = {}, Counter()
    jobs = [r for r in rows if r[2] and r[3] is not None and r[4] > r[3]]
    for _, book, _, start, end in jobs:
        open_at.update((book, t) for t in range(start, end))
    for i, book, _, start, end in jobs:
        want[i] = ((end - start) / 60, sum(1 / open_at[book, t] for t in range(start, end)) / 60)
    worklog = spark.createDataFrame(rows, "id long, workbook_id long, data date, inicio int, termino int")
    got = {r.id: (r.minutes, r.shared_minutes) for r in shared_minutes(worklog).collect()}
    assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i]) for i in want)
    assert got[1] == pytest.approx((60, 45)) and got[2] == pytest.approx((30, 15))
    assert shared_minutes(worklog.limit(0)).count() == 0


def _cheapest(counts):
    n = len(counts)
    steps = sum((b - a) ** 2 for a, b in itertools.pairwise(counts))
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [counts[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
            found.append((cost + (k * math.log(n) * steps / (n - 1) if k else 0), k, [0, *cuts]))
    least = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] <= least + 1e-6)[1]


def test_levels_equal_exhaustive_search():
    rng = random.Random(5)
    series = [[4], [2, 2, 2], [0, 9], [1, 1, 1, 9, 9, 9], [0, 0, 0, 0, 50, 50, 50, 0, 0, 0]]
    series += [[rng.choice([0, 1, 20]) + rng.randrange(3) for _ in range(rng.randrange(1, 11))] for _ in range(60)]
    for counts in series:
        assert trends.level_starts(counts) == _cheapest(counts), counts
    assert len(trends.level_starts(series[4])) == 3


def test_levels_of_each_language(spark):
    months = [(2023, 11)] * 1 + [(2024, 2)] * 3
    rows = [(None, "CQ", *m) for m in months] + [("Inglês", "Revisão", 2024, 1), ("Inglês", "cq", 2024, 5)]
    rows.append(("Inglês", "CQ", 2024, None))
    worklog = spark.createDataFrame(rows, "idioma string, tipo_atividade string, ano_planilha int, mes_num int")
    got = {tuple(r) for r in trends.volume_change_points(worklog).collect()}
    assert got == {
        (None, 2023, 11, 2024, 1, 1, 1 / 3), (None, 2024, 2, 2024, 2, 3, 3.0), ("Inglês", 2024, 1, 2024, 1, 1, 1.0),
    }


def test_every_span_of_months(spark, tmp_path):
    rng = random.Random(7)
    periods = [(2023, 11), (2023, 12), (2024, 2), (2024, None)]
    rows = []
    for _ in range(4000):
        start = rng.choice([None, rng.randrange(80000)])
        rows.append((*rng.choice(periods), rng.choice([None, f"R{rng.randrange(900)}"]), rng.choice(["CQ", "cq", None]), start, rng.randrange(86400)))
    rows.append((2025, 1, None, "CQ", None, 5))
    kinds = "ano_planilha int, mes_num int, referencia string, tipo_atividade string, inicio int, termino int"
    got = trends.period_sketches(spark.createDataFrame(rows, kinds), str(tmp_path / "summaries")).collect()
    months = [*periods[:3], (2025, 1)]
    assert len({tuple(r)[:4] for r in got}) == len(got) == 10
    for r in got:
        first, last = tuple(r)[:2], tuple(r)[2:4]
        inside = [x for x in rows if x[:2] in months and first <= x[:2] <= last]
        exact = len({x[2] for x in inside} - {None})
        durations = sorted((x[5] - x[4]) / 60 for x in inside if x[3] == "CQ" and x[4] is not None)
        assert (r["rows"], r.timed_jobs) == (len(inside), len(durations))
        assert abs(r.approx_references - exact) <= max(0.05 * exact, 1)
        for q, value in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            if not durations:
                assert value is None
                continue
            ranks = [i for i, d in enumerate(durations, 1) if d == value]
            assert min(abs(i - q * len(durations)) for i in ranks) <= 0.01 * len(durations) + 1


def test_sequences_equal_a_plain_count(spark):
    rng = random.Random(9)
    kinds = ["A", "a", "B, C", None]
    rows = [(rng.randrange(12), DAY, rng.choice([None, *range(6)]), rng.choice(kinds)) for _ in range(70)]
    days, want = defaultdict(list), Counter()
    for book, _, start, kind in rows:
        if start is not None and kind is not None:
            days[book].append((start, kind))
    for jobs in days.values():
        by_start = defaultdict(set)
        for start, kind in jobs:
            by_start[start].add(kind)
        options = [sorted(by_start[t]) + [None] for t in sorted(by_start)]
        want.update({tuple(k for k in pick if k) for pick in itertools.product(*options)})
    worklog = spark.createDataFrame(rows, "workbook_id long, data date, inicio int, tipo_documento string")
    got = {tuple(r.sequence): r.days for r in trends.document_sequences(worklog, 0.25).collect()}
    assert got == {s: n for s, n in want.items() if len(s) > 1 and n >= 0.25 * len(days)}
    assert len(got) > 3 and trends.document_sequences(worklog.limit(0)).count() == 0


def test_lookup_opens_few_folders(spark, tmp_path):
    worklog = ingest.number_worklog(ingest.build_worklog(source_tables(spark)))
    copies = worklog.withColumn("id", F.explode(F.sequence("id", F.col("id") + 2200, F.lit(11))))
    texts = F.when(F.col("id") % 3 == 0, "R-1").when(F.col("id") % 7 > 0, F.concat(F.lit("r-"), F.col("id")))
    many = copies.withColumn("referencia", texts).cache()
    path = str(tmp_path / "by_reference")
    lookup.store_by_reference(many, path)
    wanted = spark.createDataFrame([("R-1",), ("R-1",), (None,), ("r-1",), ("R-2",)], "referencia string")
    # Every other folder becomes unreadable, so a lookup that opened it would fail.
    buckets = {r[0] for r in wanted.where("referencia is not null").select(lookup._bucket()).collect()}
    spoilt = [f for f in Path(path).glob("*/*.parquet") if int(f.parent.name.split("=")[1]) not in buckets]
    for file in spoilt:
        file.write_text("made up: not a Parquet file")
    assert len({f.parent for f in spoilt}) > 50
    got = lookup.reference_history(spark, path, wanted)
    assert sorted(map(str, got.collect())) == sorted(map(str, many.where("referencia in ('R-1', 'r-1')").collect()))
    assert lookup.reference_history(spark, path, wanted.limit(0)).count() == 0


def test_fields_proposed_for_unknown_headers(spark):
    tables = source_tables(spark)
    unknown = {("Valor (R$)", 1, "laudas", 1), ("Mês", 1, None, 0), ("Total", 1, None, 0)}
    assert {tuple(r) for r in headers.suggested_header_fields(tables).collect()} == unknown
    fewer = HEADER_ALIASES | {"enviado_por": [h for h in HEADER_ALIASES["enviado_por"] if h != "Enviado Por"]}
    found = {tuple(r) for r in headers.suggested_header_fields(tables, fewer).collect()}
    assert found == unknown | {("Enviado Por", 1, "enviado_por", 1)}
