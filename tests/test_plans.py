"""Physical-plan properties that matter at scale."""

import contextlib
import io
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.plans import audit, ingest, reports
from sheetwise.session import materialize
from sheetwise.sources.tables import load_tables


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_worklog_plan_stays_in_the_jvm(tables):
    plan = _plan(ingest.build_worklog(tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortMergeJoin" in plan


def test_reports_scan_the_stored_work_log(spark, data_dir):
    plan = _plan(jobs.work_sessions(spark, os.path.join(data_dir, "sf0.001")))
    assert "RLIKE" not in plan and "regexp" not in plan and "sheet_rows" not in plan


def test_changed_inputs_give_a_new_work_log(spark, tables, tmp_path):
    folder = str(tmp_path)
    for name in ("workbooks", "sheets", "sheet_rows", "export_lines"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    before = jobs.record_count(spark, folder).first()[0]
    some = tables.sheet_rows.where("row_pos > 1")
    some.write.mode("overwrite").parquet(f"{folder}/sheet_rows.parquet")
    assert 0 < jobs.record_count(spark, folder).first()[0] < before


def test_leaders_use_group_limit(tables):
    plan = _plan(reports.top_language_by_month(ingest.build_worklog(tables)))
    assert "WindowGroupLimit" in plan


def test_stored_year_is_partition_pruned(spark, tables, tmp_path):
    path = str(tmp_path / "worklog")
    ingest.ingest_workbooks(tables, path)
    scan = ingest.read_worklog(spark, path).where(F.col("ano_planilha") == 2024).select("id", "idioma")
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(ano_planilha" in plan
    assert "ReadSchema: struct<id:bigint,idioma:string>" in plan


def test_invalid_cells_are_counted_before_they_are_parsed(tables):
    plan = _plan(audit.invalid_cells_report(tables))
    assert "RLIKE" in plan and "Aggregate" not in plan and "Join" not in plan


def test_exported_records_are_rendered_once(spark, data_dir):
    plan = _plan(jobs.export_worklog_csv(spark, os.path.join(data_dir, "sf0.001")))
    assert "date_format" not in plan and "format_string" not in plan


def test_a_year_is_rebuilt_with_one_look_at_all_cells(tables, tmp_path, monkeypatch):
    path, plans, number = str(tmp_path / "worklog"), [], ingest.number_worklog
    stored = ingest.ingest_workbooks(tables, path).where("ano_planilha = 2024").count()
    monkeypatch.setattr(ingest, "number_worklog", lambda rows, **more: plans.append(_plan(rows)) or number(rows, **more))
    assert ingest.rebuild_year(tables, path, 2024).count() == stored > 0
    assert "has_data" not in plans[0]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [r.size for r in materialize(texts.mapInArrow(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 12_000_000
