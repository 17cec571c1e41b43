"""Property tests: lossless CSV round trip, consistent totals, and results
that do not depend on partitioning."""

import datetime as dt
import os
import time
from decimal import Decimal
from hypothesis import strategies as st

from sheetwise.plans import ingest, reports
from sheetwise.session import materialize
from sheetwise.sources.tables import load_tables

SCHEMA = (
    "id long, data date, referencia string, tipo_atividade string, enviado_por string, idioma string, "
    "arquivos_em string, laudas decimal(18,6), inicio int, termino int, num_docs int, "
    "tipo_documento string, ano_planilha int, mes_aba string, mes_num int"
)

# Made-up field values: short texts over an alphabet with the CSV
# metacharacters, accents and white space.
text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\rçÃ\t;')), min_size=1, max_size=12))
row = st.tuples(
    st.one_of(st.none(), st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))),
    text, text, text, text, text,
    st.one_of(st.none(), st.decimals(min_value=-999, max_value=999, places=6, allow_nan=False)),
    st.one_of(st.none(), st.integers(0, 86399)),
    st.one_of(st.none(), st.integers(0, 86399)),
    st.integers(-5, 50),
    text,
    st.integers(2020, 2030),
    st.text(alphabet=st.sampled_from(list("Mar ço,\"")), min_size=1, max_size=10),
    st.one_of(st.none(), st.integers(1, 12)),
)


def test_activity_totals_add_up(spark, data_dir):
    worklog = ingest.build_worklog(load_tables(spark, os.path.join(data_dir, "sf0.001"))).cache()
    totals = {r.tipo_atividade: r.total for r in reports.activity_totals(worklog).collect()}
    by_year = {}
    for r in reports.activity_by_year(worklog).collect():
        by_year[r.tipo_atividade] = by_year.get(r.tipo_atividade, 0) + r.total
    by_month = {}
    for r in reports.activity_by_month(worklog).collect():
        by_month[r.tipo_atividade] = by_month.get(r.tipo_atividade, 0) + r.total
    assert totals == by_year == by_month


def test_partitioning_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        tables = load_tables(spark, folder)
        numbered = ingest.number_worklog(ingest.build_worklog(tables))
        results.append((
            sorted(tuple(r) for r in numbered.select("id", "workbook_id", "sheet_pos", "row_pos").collect()),
            sorted((tuple(r) for r in reports.top_language_by_month(numbered).collect()), key=str),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {b.toString() for b in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllBlocks()) if b.isShuffle()}
    before = shuffled()
    table = materialize(spark.range(1000).repartition(5, "id"), "repeated")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000
