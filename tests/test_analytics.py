"""Statistics checked against plain-Python computations on the sf0.001 work log."""

import os
import statistics
from collections import defaultdict

import numpy as np
import pytest

from sheetwise.plans import analytics, ingest, quality
from sheetwise.sources.tables import load_tables


@pytest.fixture(scope="module")
def worklog(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    return ingest.number_worklog(ingest.build_worklog(tables)).cache()


@pytest.fixture(scope="module")
def timed_rows(worklog):
    return [
        r for r in worklog.collect()
        if r.tipo_atividade in ("CQ", "Revisão") and r.inicio is not None and r.termino is not None
    ]


def test_regression_matches_numpy(worklog, timed_rows):
    groups = defaultdict(list)
    for r in timed_rows:
        if r.laudas is not None and r.termino > r.inicio:
            groups[r.tipo_documento].append((float(r.laudas), (r.termino - r.inicio) / 60.0))
    got = {r.tipo_documento: r for r in analytics.minutes_per_page_model(worklog).collect()}
    assert set(got) == set(groups)
    for key, points in groups.items():
        row = got[key]
        assert row.n == len(points)
        xs, ys = np.array([p[0] for p in points]), np.array([p[1] for p in points])
        if len(points) < 2 or xs.min() == xs.max():
            assert row.slope is None and row.intercept is None and row.r2 is None
            continue
        slope, intercept = np.polyfit(xs, ys, 1)
        assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        if ys.min() != ys.max():
            r2 = np.corrcoef(xs, ys)[0, 1] ** 2
            assert row.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_outliers_match_brute_force(worklog, timed_rows):
    groups = defaultdict(list)
    for r in timed_rows:
        groups[r.tipo_documento].append((r.id, r.termino - r.inicio))
    expected = set()
    for key, items in groups.items():
        med = statistics.median(s for _, s in items)
        mad = statistics.median(abs(s - med) for _, s in items)
        expected |= {i for i, s in items if mad > 0 and abs(s - med) > 5 * mad}
    got = {r.id for r in analytics.duration_outliers(worklog).collect()}
    assert got == expected


def test_approximations_within_bounds(worklog, timed_rows):
    rows = worklog.collect()
    refs = defaultdict(set)
    for r in rows:
        if r.referencia is not None:
            refs[(r.ano_planilha, r.mes_num)].add(r.referencia)
    for r in analytics.approx_distinct_references_by_month(worklog).collect():
        exact = len(refs[(r.ano_planilha, r.mes_num)])
        assert abs(r.approx_references - exact) <= max(0.05 * exact, 1 if exact < 20 else 0)

    groups = defaultdict(list)
    for r in timed_rows:
        groups[r.tipo_documento].append((r.termino - r.inicio) / 60.0)
    for r in analytics.approx_duration_quantiles_by_document(worklog).collect():
        values = sorted(groups[r.tipo_documento])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)

    n = len(rows)
    counts = defaultdict(int)
    for r in rows:
        counts[r.enviado_por] += 1
    heavy = {r.enviado_por: r.approx_rows for r in analytics.approx_top_senders(worklog).collect()}
    for sender, count in counts.items():
        if sender is not None and count >= 0.01 * n:
            assert abs(heavy[sender] - count) <= 0.001 * n
    assert all(counts[s] >= 0.009 * n for s in heavy)


def test_forecast_and_clusters(worklog):
    forecast = analytics.monthly_volume_forecast(worklog, horizon=3).collect()
    assert forecast and all(r.forecast_jobs >= 0 and 1 <= r.mes_num <= 12 for r in forecast)
    per_language = defaultdict(int)
    for r in forecast:
        per_language[r.idioma] += 1
    assert set(per_language.values()) == {3}
    clusters = analytics.document_type_clusters(worklog, k=3).collect()
    types = {r.tipo_documento for r in worklog.select("tipo_documento").distinct().collect()}
    assert {r.tipo_documento for r in clusters} == types
    assert {r.cluster for r in clusters} <= {0, 1, 2}


def test_spelling_variants(spark):
    # Made-up spellings of languages and document types.
    rows = [
        ("Inglês", "Certidão de Nascimento"),
        ("inglês", "Certidão  de\nNascimento"),
        (" Ingles ", "certidao de nascimento"),
        ("Inglês/Espanhol", "Diploma"),
        ("Espanhol", None),
        (None, "Diploma"),
    ]
    df = spark.createDataFrame(rows, "idioma string, tipo_documento string")
    langs = {(r.folded, r.idioma, r.rows) for r in quality.language_spelling_variants(df).collect()}
    assert langs == {("ingles", "Inglês", 1), ("ingles", "inglês", 1), ("ingles", " Ingles ", 1)}
    docs = {r.tipo_documento for r in quality.document_type_variants(df).collect()}
    assert docs == {"Certidão de Nascimento", "Certidão  de\nNascimento", "certidao de nascimento"}


def test_forecast_starts_after_the_last_month_of_the_log(spark):
    jobs = [("old", 2024, 1)] * 4 + [("old", 2024, 2)] * 2 + [("new", 2024, 4)]
    rows = spark.createDataFrame([(*j, "CQ") for j in jobs], "idioma string, ano_planilha int, mes_num int, tipo_atividade string")
    got = {(r.idioma, r.mes_num): r.forecast_jobs for r in analytics.monthly_volume_forecast(rows, horizon=1).collect()}
    # old: 4, 2, 0, 0 jobs in January to April; the line falls below zero in May.
    assert got == {("old", 5): 0.0, ("new", 5): 1.0}
