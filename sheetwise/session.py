"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing and
# skew-join splitting), exact text comparisons and a fixed session zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Settings while a table is written.  Its shuffle files are deleted when it is done, not
#: when the driver next collects garbage.  Generated code with methods of more than
#: 8,000 bytes, which the JVM never compiles, gives way to code in smaller ones.  Parsing
#: takes long for few bytes, so small partitions keep all cores busy to the end.  And
#: Python workers get rows by the megabyte, however long their texts are.
WRITING_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, app_name: str = "sheetwise", conf: dict | None = None
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; every executor must be able
    to read it, so a machine-local folder is only chosen when the session
    runs in local mode and has none.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a fresh local
        # folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetwise-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return directory.rstrip("/")


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITING_CONF``, and restore the session's own settings afterwards."""
    before = {key: spark.conf.get(key, None) for key in WRITING_CONF}
    for key, value in WRITING_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and scan it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (an eager checkpoint of an unpersisted plan computes it twice)
    and stores it columnar, so later scans prune columns.  Every value,
    including non-deterministic ones, is fixed from then on, even if
    executors are lost and stages rerun.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    with writing(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def store_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, the same in every session.

    Spark gives each session a folder of its own below it, which suits
    intermediate data (:func:`work_dir`) but not tables and stream state that a
    later session must find again.
    """
    return work_dir(spark).rsplit("/", 1)[0]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the tables ``path/<number>`` that were written to their end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName()) for status in found or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder and not a single file; raises if it is missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` at ``path`` unless that was done before; read it back."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        with writing(spark):
            df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
