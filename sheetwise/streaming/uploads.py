"""Live upload statistics per day, from a stream of upload records.

Two stateful streaming aggregations run side by side on the same source:
one sums uploads, bytes and new versions per day; the other first drops
repeated (day, path) pairs with the streaming deduplication operator and then
counts distinct paths per day.  Both keep their state in the checkpoint, so a
stopped query resumes without loss or double counting, and no watermark is
set because late uploads of any age must still count.  Each micro-batch
replaces a small per-day result table (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.schema import WORKBOOKS_SCHEMA
from sheetwise.session import is_folder


def upload_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the upload records that land as Parquet files in ``folder``."""
    reader = spark.readStream.schema(WORKBOOKS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def workbooks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the table ``workbooks.parquet``, a single file or a folder of part files."""
    path = f"{folder.rstrip('/')}/workbooks.parquet"
    if is_folder(spark, path):
        return upload_stream(spark, path)
    # A file stream takes only folders, so a single file is picked by its name.
    return upload_stream(spark, folder, glob="workbooks.parquet")


def daily_totals(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy(F.to_date("uploaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("byte_size").cast("long").alias("bytes"),
        F.count_if(F.col("version") > 1).alias("new_versions"),
    )


def daily_paths(uploads: DataFrame) -> DataFrame:
    return (
        uploads.select(F.to_date("uploaded_at").alias("day"), "file_path")
        .dropDuplicates(["day", "file_path"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("paths"))
    )


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_uploads_per_day(
    uploads: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start both aggregations; results land in ``output``/totals and /paths."""
    queries = []
    for name, frame in (("totals", daily_totals(uploads)), ("paths", daily_paths(uploads))):
        writer = (
            frame.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(_replace_table(f"{output}/{name}"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_uploads_per_day(spark: SparkSession, output: str) -> DataFrame:
    """The current per-day result: day, uploads, paths, bytes, new_versions."""
    totals = spark.read.parquet(f"{output}/totals")
    paths = spark.read.parquet(f"{output}/paths")
    return totals.join(paths, "day", "left").select(
        "day", "uploads", F.coalesce("paths", F.lit(0)).cast("long").alias("paths"), "bytes", "new_versions"
    )
