"""The upload manifest: which upload of each workbook file is current.

Workbooks are re-uploaded when edited, uploads arrive out of order and a file
is sometimes uploaded twice.  Everything here is an aggregate keyed by file
path (partial aggregation before the shuffle), never a window over all
uploads, so a path with many uploads costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def year_number(year_label) -> Column:
    """The keeper's year label read as a number."""
    column = F.col(year_label) if isinstance(year_label, str) else year_label
    return column.try_cast("int")


def current_uploads(workbooks: DataFrame) -> DataFrame:
    """One row per file path with its current upload.

    The current upload has the highest version; among uploads of that version
    the earliest ``uploaded_at``, then the smallest ``workbook_id``.  An older
    version arriving late therefore never becomes current.
    """
    best = F.min(
        F.struct(
            F.negative("version").alias("neg_version"),
            F.col("uploaded_at"),
            F.col("workbook_id"),
            F.col("version"),
            F.col("owner"),
            F.col("year_label"),
        )
    )
    grouped = workbooks.groupBy("file_path").agg(
        best.alias("cur"), F.count(F.lit(1)).alias("uploads")
    )
    return grouped.select(
        "file_path",
        F.col("cur.workbook_id").alias("workbook_id"),
        F.col("cur.version").alias("version"),
        F.col("cur.uploaded_at").alias("uploaded_at"),
        F.col("cur.owner").alias("owner"),
        year_number(F.col("cur.year_label")).alias("ano_planilha"),
        F.col("uploads"),
    )


def late_uploads(workbooks: DataFrame) -> DataFrame:
    """Uploads that arrived after a newer version of the same file.

    Per path and version the earliest arrival is aggregated first; a window
    over the (few) versions of a path then gives, for each version, the
    earliest arrival of any higher version.
    """
    per_version = workbooks.groupBy("file_path", "version").agg(
        F.min("uploaded_at").alias("first_arrival")
    )
    higher = (
        Window.partitionBy("file_path")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer = per_version.select(
        "file_path",
        "version",
        F.min("first_arrival").over(higher).alias("newer_uploaded_at"),
    )
    return (
        workbooks.join(newer, ["file_path", "version"])
        .where(F.col("newer_uploaded_at") < F.col("uploaded_at"))
        .select("workbook_id", "file_path", "version", "uploaded_at", "newer_uploaded_at")
    )


def duplicate_uploads(workbooks: DataFrame) -> DataFrame:
    """Uploads repeating an earlier upload of the same path and content.

    Uploads are ordered by ``uploaded_at`` then ``workbook_id``; the first
    upload of a (path, hash) pair is the original and gets no row.
    """
    firsts = workbooks.groupBy("file_path", "content_hash").agg(
        F.min(F.struct("uploaded_at", "workbook_id")).alias("first")
    )
    return (
        workbooks.join(firsts, ["file_path", "content_hash"])
        .where(F.col("workbook_id") != F.col("first.workbook_id"))
        .select(
            "workbook_id",
            "file_path",
            "version",
            F.col("first.workbook_id").alias("first_workbook_id"),
        )
    )


def stale_workbooks(workbooks: DataFrame) -> DataFrame:
    """Files whose current upload was last edited before December of their year.

    ``months_behind`` counts calendar months from the last edit to that December.
    """
    current = current_uploads(workbooks).select("file_path", "owner", "ano_planilha", "workbook_id")
    edited = workbooks.select("workbook_id", "version", "modified_at")
    december = F.col("ano_planilha") * 12 + 12
    behind = december - F.year("modified_at") * 12 - F.month("modified_at")
    found = current.join(edited, "workbook_id").withColumn("months_behind", behind.cast("int"))
    columns = ["file_path", "owner", "ano_planilha", "workbook_id", "version", "modified_at", "months_behind"]
    return found.where("months_behind > 0").select(*columns)
