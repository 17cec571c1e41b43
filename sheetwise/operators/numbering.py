"""Gap-free row numbers in a global order, computed without a single task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
partition.  Here the rows are range-partitioned on the order instead, sorted
within each partition and tagged with ``monotonically_increasing_id`` (whose
upper bits are the partition index and lower bits the position within it).
The tagged rows are written once to the shared checkpoint folder, so the
tags are fixed even if executors are lost and stages rerun; one count per
partition then gives each partition its offset.  Only the offsets
(one row per partition, a number we choose) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.session import materialize

_PART_BITS = 33
_LOCAL_MASK = (1 << _PART_BITS) - 1


def _ordering(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def number_rows(
    df: DataFrame,
    order: list[str],
    id_col: str = "id",
    start: int | Column = 0,
    num_partitions: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``id_col`` = start + 1, 2, ... n following ``order`` (ascending,
    nulls last).  The order must be a total order of the rows.  ``stored``
    says that ``df`` is already a scan of written data, so it is not written
    again before sampling."""
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range partitioner samples its input before the shuffle; sampling a
    # materialized copy keeps the (expensive) plan of ``df`` from running twice.
    if not stored:
        df = materialize(df, "to_number")
    tagged = (
        df.repartitionByRange(num_partitions, *_ordering(order))
        .sortWithinPartitions(*_ordering(order))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "numbered")
    part = F.shiftright(F.col("_seq"), _PART_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        id_col,
        (start_col + F.col("_offset") + F.col("_seq").bitwiseAND(F.lit(_LOCAL_MASK)) + 1).cast(
            "long"
        ),
    )
    return numbered.drop("_seq", "_part", "_offset")
