"""Drop lines that many documents share, such as menus and footers.

Lines are exploded, normalised and hashed; a hash is counted by distinct
document.  Only hashes and positions are shuffled.  Each document then keeps its
remaining lines in their order.  The document with the largest id keeps its copy,
so no text is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.common import read_table

LEAST_DOCUMENTS = 3  # documents that must share a line
LEAST_LENGTH = 20  # characters of a normalised line; shorter ones are ordinary

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str) -> F.Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: F.Column) -> F.Column:
    """A trimmed line with A-Z lower-cased.

    ``lower`` is much faster than ``translate`` and means the same where all
    characters are ASCII, that is, take one byte each.
    """
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_shared_lines(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    least_length: int = LEAST_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text has one empty line.  Repeated rows of a document count
    once and lose the same lines.  A row without an id counts for no line and
    keeps all of its own.  Input columns called like a result are replaced.
    """
    # Two rows may share an id and differ in text: positions belong to both.
    row = {"_id": F.col(doc_id), "_text": F.xxhash64(text)}
    lines = docs.select(*(c.alias(n) for n, c in row.items()), F.posexplode(lines_of(text)).alias("_at", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(WHITE_SPACE))).where(F.length("line") >= least_length)
    keys = lines.withColumn("key", line_key(F.col("line")))
    # Two hashes with different seeds make 128 bits, enough for any corpus.
    keys = keys.select("_id", "_text", "_at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    shared = (
        keys.groupBy("h1", "h2", "_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("_id").alias("documents"), F.max("_id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
    )
    dropped = (
        keys.join(shared, ["h1", "h2"])
        .where(F.col("_id") != F.col("keeper"))
        .groupBy("_id", "_text")
        .agg(F.collect_set("_at").alias("_dropped"))
    )
    lines, gone = lines_of(text), F.coalesce("_dropped", F.array().cast("array<int>"))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return (
        docs.withColumns(row)
        .join(dropped, ["_id", "_text"], "left")
        .withColumns(
            {
                "kept_text": F.when(F.col("_dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(kept),
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.size(gone).cast("long"),
            }
        )
        .drop("_id", "_text", "_dropped")
    )


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, with a checksum of what stays."""
    found = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return found.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
