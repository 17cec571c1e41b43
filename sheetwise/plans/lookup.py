"""A copy of the work log in which the jobs of a reference are found without a scan.

Rows lie in folders by a hash of their reference and are sorted by it, so a lookup
opens the folders of the references it asks for and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sheetwise.plans.ingest import standardize_sheets
from sheetwise.schema import WORKLOG_COLUMNS, WORKLOG_SCHEMA
from sheetwise.session import is_complete
from sheetwise.sources.tables import SourceTables

REFERENCE_BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("referencia"), F.lit(REFERENCE_BUCKETS)).cast("int").alias("reference_bucket")


def store_by_reference(worklog: DataFrame, path: str) -> None:
    """Write the rows that have a reference at ``path``, unless that was done before.

    Ranges end within a reference too, so a very frequent one is spread over tasks.
    """
    if is_complete(worklog.sparkSession, path):
        return
    rows = worklog.where("referencia is not null").select(*WORKLOG_COLUMNS, _bucket())
    order = ["reference_bucket", "referencia", "id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(
        "reference_bucket"
    ).parquet(path)


def reference_history(spark: SparkSession, path: str, references: DataFrame) -> DataFrame:
    """All stored jobs whose reference is in column ``referencia`` of ``references``.

    Text is exact, null matches nothing, and repeated references give no row twice.
    """
    wanted = references.where("referencia is not null").select("referencia", _bucket()).distinct()
    # At most REFERENCE_BUCKETS small integers: the folders worth opening.
    buckets = [r.reference_bucket for r in wanted.select("reference_bucket").distinct().collect()]
    schema = StructType([*WORKLOG_SCHEMA.fields, StructField("reference_bucket", IntegerType())])
    stored = spark.read.schema(schema).parquet(path).where(F.col("reference_bucket").isin(buckets))
    return stored.join(wanted, ["reference_bucket", "referencia"], "left_semi").select(*WORKLOG_COLUMNS)


def withdrawn_references(tables: SourceTables, withdrawals: DataFrame) -> DataFrame:
    """References on the sheets of every upload that a withdrawal names."""
    named = withdrawals.select("workbook_id").distinct()
    only = {n: getattr(tables, n).join(named, "workbook_id", "left_semi") for n in ("workbooks", "sheets", "sheet_rows")}
    return standardize_sheets(SourceTables(**only)).select("referencia")
