"""Reports on a small work log, with values worked out by hand.  The rows are made up
for the tests: ties, null groups, an overnight job and spellings that differ by case."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetwise.operators.sheets import sheet_rows_with_headers
from sheetwise.plans import ingest, reports
from tests.fixtures import source_tables

ROWS = [
    (2023, 1, "CQ", "Inglês", "A", 0, 600),
    (2023, 1, "Revisão", "Espanhol", "A", 0, 1200),
    (2023, 1, "Tradução", "Espanhol", "B", 0, 60),
    (2023, 1, "cq", "Espanhol", "B", None, None),
    (2023, 2, "CQ", None, None, 600, 0),
    (2023, 2, "CQ", "Inglês", "B", 0, 603),
    (2023, None, "Revisão", "Inglês", "C", 0, 300),
    (2024, 2, "Revisão", "Inglês", None, 0, 900),
    (2024, 2, "CQ", "Inglês", "c", 0, 900),
    (2024, None, None, None, "A", None, None),
]


@pytest.fixture(scope="module")
def worklog(spark):
    names = "ano_planilha int, mes_num int, tipo_atividade string, idioma string, tipo_documento string"
    return spark.createDataFrame(ROWS, f"{names}, inicio int, termino int").cache()


def _rows(df):
    return [tuple(r) for r in df.drop("mes").collect()]


def test_top_document_types(worklog):
    assert _rows(reports.top_document_types(worklog)) == [("A", 3), ("B", 3), (None, 2), ("C", 1), ("c", 1)]
    assert _rows(reports.top_document_types(worklog, 4))[-1] == ("C", 1)


def test_activities(worklog):
    assert _rows(reports.activity_by_year(worklog)) == [
        (2023, "CQ", 3), (2023, "Revisão", 2), (2024, "CQ", 1), (2024, "Revisão", 1),
    ]
    assert _rows(reports.activity_by_month(worklog)) == [
        (1, "CQ", 1), (1, "Revisão", 1), (2, "CQ", 3), (2, "Revisão", 1), (None, "Revisão", 1),
    ]


def test_busiest_months(worklog):
    assert [tuple(r) for r in reports.busiest_month(worklog).collect()] == [(2, "Fevereiro", 4)]
    assert _rows(reports.busiest_month(worklog.where("ano_planilha = 2023"))) == [(1, 2)]
    assert _rows(reports.busiest_month_by_year(worklog)) == [(2023, 1, 2), (2023, 2, 2), (2024, 2, 2)]


def test_leaders_of_each_month(worklog):
    assert _rows(reports.top_language_by_month(worklog)) == [
        (2023, 1, "Espanhol", 1), (2023, 1, "Inglês", 1), (2023, 2, "Inglês", 1), (2023, 2, None, 1),
        (2023, None, "Inglês", 1), (2024, 2, "Inglês", 2),
    ]
    assert _rows(reports.top_document_by_month(worklog)) == [
        (2023, 1, "A", 2), (2023, 1, "B", 2), (2023, 2, "B", 1), (2023, 2, None, 1), (2023, None, "C", 1),
        (2024, 2, "c", 1), (2024, 2, None, 1), (2024, None, "A", 1),
    ]


def test_slowest_documents(worklog):
    want = [("A", "15.00"), ("c", "15.00"), ("B", "10.05"), ("C", "5.00"), (None, "2.50")]
    assert _rows(reports.slowest_documents(worklog)) == [(name, Decimal(m)) for name, m in want]
    assert [r[0] for r in _rows(reports.slowest_documents(worklog, 1))] == ["A"]


def test_texts_over_their_limit_are_quarantined(spark, tmp_path):
    rows = ingest.number_worklog(ingest.build_worklog(source_tables(spark)))
    length = F.when(F.col("id") == 2, 51).when(F.col("id") == 3, 50)
    long = rows.withColumn("referencia", F.coalesce(F.repeat(F.lit("é"), length), "referencia"))
    stored = ingest.save_worklog_table(long, str(tmp_path / "table"), str(tmp_path / "over"))
    assert sorted(r.id for r in stored.collect()) == [1, *range(3, 12)]
    assert stored.where("id = 3").first().referencia == "é" * 50
    over = spark.read.parquet(str(tmp_path / "over")).collect()
    assert [(r.id, r.workbook_id, r.row_pos, r.violated_columns) for r in over] == [(2, 2, 2, ["referencia"])]


def test_rows_read_with_their_headers(spark):
    t = source_tables(spark)
    found = {
        (r.workbook_id, r.sheet_pos, r.row_pos): r
        for r in sheet_rows_with_headers(t.workbooks, t.sheets, t.sheet_rows).collect()
    }
    assert len(found) == t.sheet_rows.count()
    short, placeholders = found[2, 1, 6], found[4, 3, 1]
    assert short.cells == ["07.01.2022", "R-4", "Tradução", *[None] * 8] and short.sheet_name == "Janeiro"
    assert placeholders.cells == [None] * 11 and placeholders.ano_planilha == 2023
    assert found[4, 2, 1].headers == ["Mês", "Total"] and found[4, 2, 1].cells == ["Abril", "12"]
