"""Ingestion and reports on small hand-built tables with odd rows."""

import datetime as dt
from decimal import Decimal

import pytest

from sheetwise.operators import manifest
from sheetwise.plans import audit, ingest, productivity, quality, reports
from sheetwise.schema import WORKBOOKS_SCHEMA
from sheetwise.sources.tables import SourceTables
from tests.fixtures import T0, source_tables


@pytest.fixture(scope="module")
def tables(spark):
    return source_tables(spark)


@pytest.fixture(scope="module")
def worklog(tables):
    return ingest.number_worklog(ingest.build_worklog(tables)).cache()


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_current_uploads(tables):
    got = sorted(_rows(manifest.current_uploads(tables.workbooks), "file_path", "workbook_id", "uploads"))
    assert got == [
        ("/w/ana/Controle 2022.xlsx", 2, 3),
        ("/w/bia/Revisões 2023.xlsx", 4, 1),
        ("/w/bia/vazio 2024.xlsx", 5, 1),
    ]


def test_late_and_duplicate_uploads(tables):
    late = _rows(manifest.late_uploads(tables.workbooks), "workbook_id", "newer_uploaded_at")
    assert late == [(3, T0 + dt.timedelta(days=2))]
    dup = _rows(manifest.duplicate_uploads(tables.workbooks), "workbook_id", "first_workbook_id")
    assert dup == [(3, 1)]


def test_sheet_status(tables):
    got = sorted(_rows(audit.usable_sheets(tables), "workbook_id", "sheet_pos", "status"))
    assert got == [
        (1, 1, "used"),
        (2, 1, "used"),
        (2, 2, "used"),
        (2, 3, "note"),
        (2, 4, "empty"),
        (4, 1, "used"),
        (4, 2, "used"),
        (4, 3, "empty"),
        (4, 4, "used"),
    ]


def test_header_positions(tables):
    got = {
        (r.workbook_id, r.sheet_pos): r
        for r in audit.resolve_sheet_headers(tables).collect()
    }
    reversed_layout = got[(2, 2)]
    assert (reversed_layout.pos_data, reversed_layout.pos_tipo_documento) == (12, 2)
    repeated = got[(4, 1)]
    assert (repeated.pos_idioma, repeated.pos_referencia, repeated.pos_tipo_atividade) == (3, None, 2)
    summary = got[(4, 2)]
    assert all(summary[f"pos_{f}"] is None for f in ["data", "idioma", "laudas", "num_docs"])


def test_worklog_rows(worklog):
    rows = worklog.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 12))
    keys = [(r.workbook_id, r.sheet_pos, r.row_pos) for r in rows]
    assert keys == [
        (2, 1, 1), (2, 1, 2), (2, 1, 3), (2, 1, 4), (2, 1, 6),
        (2, 2, 1), (2, 2, 2),
        (4, 1, 1), (4, 1, 2), (4, 2, 1), (4, 4, 1),
    ]
    first, second, blank, odd, short, feb1, feb2, apr1, apr2, summary, lead = rows
    assert (first.data, first.tipo_atividade, first.laudas, first.inicio, first.termino, first.num_docs) == (
        dt.date(2022, 1, 5), "CQ", Decimal("2.5"), 32400, 34200, 1
    )
    assert (second.data, second.tipo_atividade, second.inicio, second.termino, second.num_docs) == (
        dt.date(2022, 1, 5), "Revisão", 36000, 41400, 2
    )
    assert blank.num_docs == 0 and blank.data is None and blank.tipo_atividade is None
    assert (odd.data, odd.tipo_atividade, odd.enviado_por, odd.laudas, odd.inicio, odd.termino, odd.num_docs) == (
        None, "Revisãoado", None, None, 84600, 900, 0
    )
    assert (short.data, short.referencia, short.tipo_atividade, short.idioma, short.num_docs) == (
        dt.date(2022, 1, 7), "R-4", "Tradução", None, 0
    )
    assert (feb1.tipo_atividade, feb1.laudas, feb1.inicio, feb1.termino, feb1.num_docs, feb1.mes_num) == (
        "Revisão", Decimal("3"), 34200, None, 0, 2
    )
    assert (feb2.idioma, feb2.laudas, feb2.inicio, feb2.termino) == (None, Decimal("-1"), None, 36000)
    assert (apr1.ano_planilha, apr1.data, apr1.idioma, apr1.referencia, apr1.mes_aba, apr1.mes_num) == (
        2023, dt.date(2021, 4, 2), "Francês", None, " Abril", 4
    )
    assert (apr2.inicio, apr2.termino, apr2.tipo_documento) == (36000, 36603, None)
    assert summary.mes_aba == "Resumo" and summary.mes_num is None and summary.tipo_atividade is None
    assert lead.mes_aba == " Observações" and lead.mes_num is None


def test_reports(worklog):
    assert reports.record_count(worklog).first().total == 11
    assert _rows(reports.pages_by_year(worklog), "ano_planilha", "total_laudas") == [
        (2022, Decimal("14.5")),
        (2023, Decimal("5.25")),
    ]
    assert _rows(reports.activity_totals(worklog), "tipo_atividade", "total") == [("CQ", 4), ("Revisão", 3)]
    assert _rows(reports.top_language_by_year(worklog), "ano_planilha", "idioma", "total") == [
        (2022, "Inglês", 2),
        (2023, "Francês", 2),
    ]
    assert _rows(reports.mean_duration_by_document(worklog), "tipo_documento", "media_minutos", "total_registros") == [
        ("Contrato", Decimal("51.67"), 3),
        ("Certidão", Decimal("30.00"), 1),
        (None, Decimal("10.05"), 1),
    ]
    assert _rows(
        reports.duration_per_document(worklog),
        "tipo_documento", "tempo_total_minutos", "tempo_medio_por_doc", "total_docs",
    ) == [
        (None, Decimal("10.05"), None, 0),
        ("Contrato", Decimal("155.00"), Decimal("51.67"), 3),
        ("Certidão", Decimal("30.00"), Decimal("30.00"), 1),
    ]


def test_consistency(worklog):
    got = {r.rule: (r.violations, r.checked) for r in quality.consistency_checks(worklog).collect()}
    assert got == {
        "end_before_start": (1, 6),
        "unknown_activity": (2, 9),
        "date_outside_sheet_month": (1, 7),
    }
    rows = sorted(_rows(quality.inconsistent_rows(worklog), "id", "rule"))
    assert rows == [
        (4, "end_before_start"),
        (4, "unknown_activity"),
        (5, "unknown_activity"),
        (8, "date_outside_sheet_month"),
    ]


def test_ingest_summary(tables):
    got = {r.workbook_id: r for r in ingest.workbook_ingest_summary(tables).collect()}
    summary = {
        k: (r.sheets, r.note_sheets, r.empty_sheets, r.used_sheets, r.rows_out, r.quarantined, r.missing)
        for k, r in got.items()
    }
    assert summary == {
        1: (1, 0, 0, 1, 1, 0, False),
        2: (4, 1, 1, 2, 7, 1, False),
        3: (0, 0, 0, 0, 0, 0, True),
        4: (4, 0, 1, 3, 4, 0, False),
        5: (0, 0, 0, 0, 0, 0, True),
    }


def test_stored_table_and_rebuild(tables, tmp_path):
    path = str(tmp_path / "worklog")
    stored = ingest.ingest_workbooks(tables, path)
    assert stored.count() == 11
    again = ingest.ingest_workbooks(tables, path)
    assert again.count() == 11
    year = ingest.rebuild_year(tables, path, 2023)
    assert sorted(r.id for r in year.collect()) == [8, 9, 10, 11]
    assert ingest.read_worklog(stored.sparkSession, path).count() == 11


def test_rebuilt_year_without_rows_is_empty(tables, tmp_path):
    path = str(tmp_path / "worklog")
    stored = ingest.ingest_workbooks(tables, path)
    gone = tables.workbooks.where("year_label != '2023'")
    without = SourceTables(gone, tables.sheets, tables.sheet_rows)
    assert ingest.rebuild_year(without, path, 2023).count() == 0
    assert ingest.read_worklog(stored.sparkSession, path).where("ano_planilha = 2023").count() == 0


def test_keepers_by_language(spark, worklog, tables):
    rows = productivity.owner_monthly_productivity_by_language(worklog, tables.workbooks).collect()
    reviewed = worklog.where("tipo_atividade in ('CQ', 'Revisão')")
    assert sum(r.jobs for r in rows) == reviewed.count()
    for r in rows:
        assert r.timed_jobs <= r.jobs and (r.media_minutos is None) == (r.timed_jobs == 0)


def test_stale_workbooks(spark):
    day = dt.datetime
    rows = [
        (1, "a.xlsx", "2024", "x", 1, day(2024, 11, 30), day(2025, 1, 5), 1, "h1"),  # edited in November
        (2, "b.xlsx", "2024", "x", 1, day(2024, 12, 1), day(2024, 12, 2), 1, "h2"),  # in time
        (3, "c.xlsx", "2024", "x", 1, day(2024, 1, 1), day(2024, 1, 2), 1, "h3"),  # replaced in time
        (4, "c.xlsx", "2024", "x", 2, day(2025, 2, 1), day(2025, 2, 2), 1, "h4"),
        (5, "d.xlsx", "2024", "x", 1, day(2023, 12, 9), day(2024, 1, 2), 1, "h5"),
    ]
    found = manifest.stale_workbooks(spark.createDataFrame(rows, WORKBOOKS_SCHEMA)).collect()
    assert sorted((r.file_path, r.months_behind) for r in found) == [("a.xlsx", 1), ("d.xlsx", 12)]
