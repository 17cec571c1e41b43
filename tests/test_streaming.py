"""Streaming jobs: incremental arrival, stop and restart give the batch result."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.plans import ingest
from sheetwise.schema import WORKBOOKS_SCHEMA
from sheetwise.sources.tables import input_generation, load_tables
from sheetwise.streaming import refresh, uploads
from tests.fixtures import source_tables


def _stage(workbooks, landing, parts):
    """Write the upload records as ``parts`` files in arrival order."""
    ordered = [r for r in workbooks.orderBy("uploaded_at", "workbook_id").collect()]
    size = -(-len(ordered) // parts)
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    spark = workbooks.sparkSession
    for index, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, WORKBOOKS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"arrival-{index:03d}")
        )
    return len(chunks)


def _move_in(staging, landing, index):
    src = os.path.join(staging, f"arrival-{index:03d}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(landing, f"{index:03d}-{name}"))


def test_refresh_resumes_to_batch_result(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, folder)
    staging, landing = str(tmp_path / "staging"), str(tmp_path / "landing")
    os.makedirs(landing)
    chunks = _stage(tables.workbooks, staging, 3)
    table_path, state = str(tmp_path / "table"), str(tmp_path / "state")

    def run():
        stream = uploads.upload_stream(spark, landing, glob="*.parquet", max_files=1)
        refresh.start_refresh(stream, lambda s: load_tables(s, folder), table_path, state).awaitTermination()

    _move_in(staging, landing, 0)
    run()
    for index in range(1, chunks):
        _move_in(staging, landing, index)
        run()
    run()
    got = refresh.read_refreshed(spark, table_path)
    expected = ingest.build_worklog(tables).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_uploads_per_day_resumes(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    workbooks = load_tables(spark, folder).workbooks
    staging, landing = str(tmp_path / "staging"), str(tmp_path / "landing")
    os.makedirs(landing)
    chunks = _stage(workbooks, staging, 2)
    output, state = str(tmp_path / "out"), str(tmp_path / "state")
    for index in range(chunks):
        _move_in(staging, landing, index)
        stream = uploads.upload_stream(spark, landing, glob="*.parquet")
        for query in uploads.start_uploads_per_day(stream, output, state):
            query.awaitTermination()
    got = {tuple(r) for r in uploads.read_uploads_per_day(spark, output).collect()}
    expected = workbooks.groupBy(F.to_date("uploaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("file_path").alias("paths"),
        F.sum("byte_size").alias("bytes"),
        F.count_if(F.col("version") > 1).alias("new_versions"),
    )
    assert got == {tuple(r) for r in expected.collect()}


def test_replay_after_a_half_finished_replacement(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, folder)
    table_path, state = str(tmp_path / "table"), str(tmp_path / "state")

    def apply():
        refresh._apply_batch(tables.workbooks, 0, lambda s: load_tables(s, folder), table_path, state)

    apply()
    expected = sorted(map(str, refresh.read_refreshed(spark, table_path).collect()))
    # As if the job had stopped after emptying one bucket.
    row = spark.read.parquet(table_path).first()
    bucket = f"{table_path}/ano_planilha={row.ano_planilha}/path_bucket={row.path_bucket}"
    spark.read.parquet(bucket).limit(0).write.mode("overwrite").parquet(bucket)
    apply()
    assert sorted(map(str, refresh.read_refreshed(spark, table_path).collect())) == expected


def test_file_whose_new_version_has_no_sheets_loses_its_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, folder)
    table_path, state = str(tmp_path / "table"), str(tmp_path / "state")
    read = lambda s: load_tables(s, folder)
    refresh._apply_batch(tables.workbooks, 0, read, table_path, state)
    one = refresh.read_refreshed(spark, table_path).select("workbook_id").first()[0]
    newer = tables.workbooks.where(F.col("workbook_id") == one).withColumns(
        {"workbook_id": F.lit(10**9).cast("long"), "version": F.lit(10**6)}
    )
    refresh._apply_batch(newer, 1, read, table_path, state)
    left = refresh.read_refreshed(spark, table_path)
    assert left.where(F.col("workbook_id") == one).count() == 0 and left.count() > 0


def test_file_that_moves_to_another_year_leaves_the_old_one(spark, tmp_path):
    tables = source_tables(spark)
    table_path, state = str(tmp_path / "table"), str(tmp_path / "state")
    moved = tables.workbooks.where("workbook_id = 2").withColumns(
        {"workbook_id": F.lit(4).cast("long"), "version": F.lit(3), "year_label": F.lit("2025")}
    )
    for number, batch in enumerate([tables.workbooks.where("workbook_id = 2"), moved]):
        refresh._apply_batch(batch, number, lambda s: tables, table_path, state)
    assert {r.ano_planilha for r in refresh.read_refreshed(spark, table_path).collect()} == {2025}
    assert {"ano_planilha=2022", "ano_planilha=2025"} <= set(os.listdir(table_path))


def _copy_tables(data_dir, folder):
    os.makedirs(folder)
    for name in ("workbooks", "sheets", "sheet_rows", "export_lines"):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def _assert_streams_give_all(spark, folder):
    tables = load_tables(spark, folder)
    got = jobs.refresh_worklog_stream(spark, folder)
    expected = ingest.build_worklog(tables).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert jobs.uploads_per_day_stream(spark, folder).agg(F.sum("uploads")).first()[0] == tables.workbooks.count()


@pytest.mark.parametrize("part_files", [False, True])
def test_stream_jobs_read_a_file_or_a_folder_of_part_files(spark, data_dir, tmp_path, part_files):
    folder = str(tmp_path / "tables")
    _copy_tables(data_dir, folder)
    if part_files:
        os.remove(os.path.join(folder, "workbooks.parquet"))
        whole = load_tables(spark, os.path.join(data_dir, "sf0.001")).workbooks
        whole.repartition(3).write.parquet(os.path.join(folder, "workbooks.parquet"))
    _assert_streams_give_all(spark, folder)


def test_stream_jobs_notice_a_rewritten_file(spark, data_dir, tmp_path):
    folder = str(tmp_path / "tables")
    _copy_tables(data_dir, folder)
    path = os.path.join(folder, "workbooks.parquet")
    whole = load_tables(spark, os.path.join(data_dir, "sf0.001")).workbooks
    middle = whole.agg(F.percentile_approx("workbook_id", 0.5)).first()[0]
    whole.where(F.col("workbook_id") <= middle).toPandas().to_parquet(path, coerce_timestamps="us")
    _assert_streams_give_all(spark, folder)
    shutil.copyfile(os.path.join(data_dir, "sf0.001", "workbooks.parquet"), path)
    _assert_streams_give_all(spark, folder)


def test_added_files_keep_the_generation_and_rewritten_ones_start_another(spark, tmp_path):
    record = str(tmp_path / "record")

    def generation(*files):
        return input_generation(spark, spark.createDataFrame(files, "path string, length bigint"), record)

    assert [generation(("a", 1)), generation(("a", 1), ("b", 1)), generation(("a", 1), ("b", 1))] == [0, 0, 0]
    assert [generation(("a", 1), ("b", 2)), generation(("a", 1), ("b", 2)), generation(("a", 1))] == [1, 1, 2]
