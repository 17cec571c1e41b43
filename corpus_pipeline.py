"""Turn raw documents into token files for training a language model.

Toxic documents go, one document of each near-duplicate group stays, benchmark
passages are cut out, sources are mixed to their target weights, and the result
is written as token files.  Every stage reads what its predecessor wrote, so a
lost executor or a restarted run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.common import marked_by, read_table
from sheetwise.llm.decontamination import decontaminate
from sheetwise.llm.mixing import mix_sources
from sheetwise.llm.ngram_join import similar_groups
from sheetwise.llm.token_files import tokenize_documents
from sheetwise.llm.toxicity import score_toxicity, train
from sheetwise.session import materialize

REST = "other_columns_of_the_document"


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one that no result can replace."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(None).cast("int").alias("_"), *others).alias(REST))


def _unpacked(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return found.select(*(F.col(c) if c in used else F.col(REST)[c].alias(c) for c in docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not rejected as toxic; the model learns from the labelled ones."""
    raw = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(raw, read_table(spark, folder, "labels"))
    return _unpacked(score_toxicity(_packed(docs, "text"), model).where(~F.col("toxic")), docs, "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Only texts that may be copies are shuffled.
    """
    groups = similar_groups(docs)
    copies = materialize(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    found = docs.withColumn("_may_go", marked_by(copies, F.xxhash64("doc_id"))(F.xxhash64("doc_id")))
    rest = found.where("_may_go").join(copies, "doc_id", "left_anti")
    return found.where("not _may_go").select(docs.columns).union(rest.select(docs.columns))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; their length is that of the new text."""
    clean = decontaminate(docs, read_table(spark, folder, "benchmark"))
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(kind))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    used = "doc_id", "text", "source"
    mixed = mix_sources(_packed(docs, *used)).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _unpacked(repeated, docs, *used)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What the token files hold of each document."""
    return tokenize_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
