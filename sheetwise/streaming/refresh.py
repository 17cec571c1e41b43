"""Keep the stored work log current as workbook uploads stream in.

The stored table is partitioned by workbook year and, below it, by a hash bucket
of the file path; the log of uploads by the bucket alone.  A batch reads and
rewrites only the buckets of the files it touches:

* the current upload of each touched file is recomputed with the manifest rule
  (highest version, then earliest arrival, then smallest id), so a late older
  version or a repeated upload changes nothing;
* where the current upload changed, all rows of the file's old and new uploads
  leave the bucket, and the freshly standardised rows of the new one enter it.

A batch first writes the new content of its buckets to a folder named after the
batch, then replaces the buckets from there.  A batch that is replayed after a
crash finds that copy and only repeats the replacement, so a half-replaced table
does no harm.  The folders of finished batches may be deleted at any time.

The rows that a batch takes out and brings in are kept beside that copy, so that
figures derived from the table can follow it (:mod:`sheetwise.streaming.live_reports`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from sheetwise.operators.manifest import current_uploads
from sheetwise.plans.ingest import STANDARDIZED_COLUMNS, standardized_rows
from sheetwise.schema import WORKBOOKS_SCHEMA, WORKLOG_SCHEMA
from sheetwise.session import is_complete, materialize, write_once
from sheetwise.sources.tables import SourceTables

STORED_COLUMNS = STANDARDIZED_COLUMNS

PATH_BUCKETS = 64


def _path_bucket():
    return F.pmod(F.xxhash64("file_path"), F.lit(PATH_BUCKETS)).cast("int")


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


STORED_SCHEMA = StructType([f for f in WORKLOG_SCHEMA.fields if f.name != "id"])
TABLE_SCHEMA = StructType([*STORED_SCHEMA.fields, StructField("path_bucket", IntegerType())])

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder name that Spark gives a null


def _replace_buckets(copy: DataFrame, path: str, buckets: list[int], partitions: list[str]) -> None:
    """Give the buckets the content of ``copy``; a partition left without rows becomes empty."""
    spark = copy.sparkSession
    writer = copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)
    # Both lists are bounded by the number of years and buckets.
    stored = _read_or_none(spark, path, copy.schema)
    if stored is None:
        return
    filled = {tuple(r) for r in copy.select(*partitions).distinct().collect()}
    found = stored.where(F.col("path_bucket").isin(buckets)).select(*partitions).distinct().collect()
    for values in {tuple(r) for r in found} - filled:
        place = "/".join(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(partitions, values, strict=True))
        copy.limit(0).drop(*partitions).write.mode("overwrite").parquet(f"{path}/{place}")


def _changed_uploads(seen: DataFrame, uploads: DataFrame) -> DataFrame:
    """Files whose current upload differs once ``uploads`` are known."""
    before, after = current_uploads(seen), current_uploads(seen.unionByName(uploads))
    changed = after.alias("a").join(before.alias("b"), "file_path", "left").where(
        F.col("b.workbook_id").isNull() | (F.col("a.workbook_id") != F.col("b.workbook_id"))
    )
    return changed.select(
        "file_path",
        F.col("a.workbook_id").alias("workbook_id"),
        F.col("a.owner").alias("owner"),
        F.col("a.ano_planilha").alias("ano_planilha"),
        F.col("b.workbook_id").alias("old_id"),
    )


def _apply_batch(
    batch: DataFrame,
    batch_id: int,
    read_tables: Callable[[SparkSession], SourceTables],
    table_path: str,
    state_path: str,
) -> DataFrame | None:
    """Bring the table up to date; returns the rows that came (``change`` 1) and went (-1)."""
    spark = batch.sparkSession
    log_path, copies = f"{state_path}/uploads", f"{state_path}/batches/{batch_id}"
    fields = WORKBOOKS_SCHEMA.fieldNames()
    uploads = materialize(batch.select(*fields).withColumn("path_bucket", _path_bucket()), "refresh_batch")
    # At most PATH_BUCKETS small integers: the buckets worth reading.
    buckets = [r.path_bucket for r in uploads.select("path_bucket").distinct().collect()]
    if not buckets:
        return None

    if not is_complete(spark, f"{copies}/uploads"):
        log = _read_or_none(spark, log_path)
        if log is None:
            log = uploads.limit(0)
        seen = log.where(F.col("path_bucket").isin(buckets)).select(uploads.columns)
        changed = materialize(_changed_uploads(seen.select(*fields), uploads.select(*fields)), "refresh_changes")
        new_ids = changed.select("workbook_id")
        replaced = new_ids.union(changed.where("old_id is not null").select("old_id"))
        # Read again in every batch: the tables gain rows while the stream runs.
        tables = read_tables(spark)
        tables = SourceTables(
            workbooks=uploads,
            sheets=tables.sheets.join(new_ids, "workbook_id", "left_semi"),
            sheet_rows=tables.sheet_rows.join(new_ids, "workbook_id", "left_semi"),
        )
        changes = (
            standardized_rows(tables, changed)
            .where(~F.col("doc_error"))
            .select(*STORED_COLUMNS, _path_bucket().alias("path_bucket"), F.lit(1).alias("change"))
        )
        columns = TABLE_SCHEMA.fieldNames()
        stored = _read_or_none(spark, table_path, TABLE_SCHEMA)
        if stored is not None:
            stored = stored.where(F.col("path_bucket").isin(buckets)).select(columns)
            gone = stored.join(replaced, "workbook_id", "left_semi")
            changes = changes.unionByName(gone.withColumn("change", F.lit(-1)))
        rows = write_once(changes, f"{copies}/changes").where("change = 1").select(columns)
        if stored is not None:
            rows = rows.unionByName(stored.join(replaced, "workbook_id", "left_anti"))
        write_once(rows, f"{copies}/rows")
        write_once(seen.unionByName(uploads), f"{copies}/uploads")

    rows = spark.read.schema(TABLE_SCHEMA).parquet(f"{copies}/rows")
    _replace_buckets(rows, table_path, buckets, ["ano_planilha", "path_bucket"])
    _replace_buckets(spark.read.parquet(f"{copies}/uploads"), log_path, buckets, ["path_bucket"])
    return spark.read.parquet(f"{copies}/changes")


def start_refresh(
    uploads: DataFrame,
    read_tables: Callable[[SparkSession], SourceTables],
    table_path: str,
    state_path: str,
    available_now: bool = True,
    follow: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the refresh of ``table_path`` from the upload stream.

    ``state_path`` holds the stream checkpoint and the upload log; keep it
    with the table.  ``read_tables`` opens the (growing) sheet tables; an
    upload's sheets and rows must be there before its record arrives.  ``follow``
    gets each batch's changed rows and its number, again if the batch is replayed.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = _apply_batch(batch, batch_id, read_tables, table_path, state_path)
        if follow and changes is not None:
            follow(changes, batch_id)

    writer = (
        uploads.writeStream.option("checkpointLocation", f"{state_path}/checkpoint")
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_refreshed(spark: SparkSession, table_path: str) -> DataFrame:
    """The refreshed work log (all columns but ``id``)."""
    stored = _read_or_none(spark, table_path, TABLE_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], STORED_SCHEMA).select(*STORED_COLUMNS)
    return stored.select(*STORED_COLUMNS)
