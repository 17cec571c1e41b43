"""Withdrawals, cleaning, backfill, drift and version changes on hand-made rows.

All names, references and values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from sheetwise.plans import productivity, reports
from sheetwise.schema import EXPORT_LINES_SCHEMA, WORKLOG_SCHEMA
from tests.fixtures import T0

DAY = dt.date(2024, 3, 5)


def _job(i, ref="R-1", language="Inglês", document="Contrato", **other):
    row = dict(
        id=i, workbook_id=1, sheet_pos=1, row_pos=i, ano_planilha=2024, data=DAY, referencia=ref, tipo_atividade="CQ",
        enviado_por="Equipe", idioma=language, arquivos_em="Drive", laudas=Decimal("1.5"), inicio=36000, termino=36603,
        num_docs=1, tipo_documento=document, mes_aba="Março", mes_num=3,
    )
    return tuple((row | other)[c] for c in WORKLOG_SCHEMA.names)


def _worklog(spark, *jobs):
    return spark.createDataFrame(list(jobs), WORKLOG_SCHEMA)


def _exports(spark, *records):
    """Records (export_id, days after T0, line_no, reference, activity, language)."""
    lines = [
        (e, f"{e}.csv", T0 + dt.timedelta(days=d), n, f"05/03/2024,{ref},{act},Equipe,{lang},Drive,1.5,10:00:00,10:10:03,1,Contrato,2024,Março,3")
        for e, d, n, ref, act, lang in records
    ]
    return spark.createDataFrame(lines, EXPORT_LINES_SCHEMA)


def test_dashboard_cube(spark):
    worklog = _worklog(spark, _job(1), _job(2, language=None, inicio=None), _job(3, ref="R-2", language=None), _job(4, tipo_atividade="Tradução"))
    rows = {(r.level, r.idioma): r for r in productivity.dashboard_cube(worklog).collect()}
    total = rows["", None]
    assert (total.jobs, total.referencias, total.total_laudas, total.total_docs, total.timed_jobs) == (3, 2, Decimal("4.5"), 3, 2)
    assert (total.total_minutos, total.media_minutos) == (Decimal("20.10"), Decimal("10.05"))
    assert (rows["idioma", None].jobs, rows["idioma", "Inglês"].jobs) == (2, 1)
    assert len(rows) == 8 + 8 * 2
    assert productivity.dashboard_cube(worklog.where("id = 4")).count() == 0


def test_dashboard_cube_multiplies_no_rows_before_a_shuffle(spark):
    same = _worklog(spark, _job(1), _job(2, language=None), _job(3, ref=None), _job(4, ref="R-2", document=None))
    cube = productivity.dashboard_cube(same)
    assert "Expand" not in cube._jdf.queryExecution().sparkPlan().toString()
    references = {(r.level, r.idioma, r.tipo_documento): r.referencias for r in cube.collect()}
    assert references["", None, None] == 2 and references["idioma", "Inglês", None] == 2
    assert references["idioma", None, None] == 1 and references["tipo_documento", None, "Contrato"] == 1


def test_publish_reports_replaces_and_keeps_order(spark, tmp_path):
    worklog = _worklog(spark, _job(1), _job(2, language="Francês"), _job(3, language="Francês"))
    for log, n in ((worklog, 3), (worklog.where("id > 1"), 2)):
        figures = {r.report: r for r in reports.publish_reports(log, str(tmp_path / "reports")).collect()}
        assert len(figures) == 15 and figures["record_count"].control_total == n
    assert figures["pages_by_year"].control_total == Decimal("3.0")
    reports.publish_reports(worklog, str(tmp_path / "reports"))
    stored = spark.read.parquet(str(tmp_path / "reports/language_frequency"))
    assert [(r.idioma, r.total) for r in stored.collect()] == [("Francês", 2), ("Inglês", 1)]
    empty = {r.report: r for r in reports.publish_reports(worklog.where("id < 0"), str(tmp_path / "empty")).collect()}
    assert (empty["pages_by_year"].rows, empty["pages_by_year"].control_total) == (0, None)
