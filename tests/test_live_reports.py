"""Reports that follow the uploads against the batch reports of the work log so far.
The uploads are made up for the tests."""

from pyspark.sql import functions as F

from sheetwise.plans import ingest, reports
from sheetwise.schema import WORKBOOKS_SCHEMA
from sheetwise.sources.tables import SourceTables
from sheetwise.streaming import live_reports, uploads
from tests.fixtures import T0, WORKBOOKS, source_tables


def _batch_reports(tables):
    worklog = ingest.build_worklog(tables).cache()
    return sorted(map(str, live_reports.long_form({r.__name__: r(worklog) for r, _ in reports.PUBLISHED}).collect()))


def test_reports_equal_the_batch_reports_after_each_upload(spark, tmp_path):
    tables = source_tables(spark)
    landing, path = str(tmp_path / "landing"), str(tmp_path / "reports")
    # The last version of a file has no sheets, so its rows leave every figure.
    gone = (6, "/w/ana/Controle 2022.xlsx", "2022", "ana", 3, T0, T0, 1, "h6")
    arrivals = [[WORKBOOKS[0], WORKBOOKS[3]], [WORKBOOKS[1], WORKBOOKS[2]], [gone]]
    known, states = [], set()
    for arrived in arrivals:
        spark.createDataFrame(arrived, WORKBOOKS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = uploads.upload_stream(spark, landing)
        live_reports.start_reports(stream, lambda s: tables, path).awaitTermination()
        known += arrived
        so_far = SourceTables(spark.createDataFrame(known, WORKBOOKS_SCHEMA), tables.sheets, tables.sheet_rows)
        got = sorted(map(str, live_reports.read_reports(spark, path).collect()))
        assert got == _batch_reports(so_far)
        states.add(tuple(got))
    assert len(states) == 3


def test_reports_before_the_first_upload(spark, tmp_path):
    rows = live_reports.read_reports(spark, str(tmp_path / "none")).collect()
    assert [(r.report, r.measure, r.value) for r in rows] == [("record_count", "total", 0)]


def test_figures_of_rows_that_come_and_go_cancel_out(spark):
    rows = ingest.build_worklog(source_tables(spark))
    both = rows.withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1))))
    assert live_reports.add_figures(None, live_reports.signed_figures(both)).count() == 0
