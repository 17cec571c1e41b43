"""Consistency rules, duplicates and spelling variants in the work log.

Duplicate groups are found with an aggregate on the full job key and joined
back (null-safe), never with a window over the group, so a job copied many
times does not pile up in one task.  Spelling variants are computed on the
distinct vocabulary only: the work log is folded to (text, rows) first and
the Unicode folding runs in an Arrow-batched pandas UDF over those few
distinct texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.schema import REVIEWED_ACTIVITIES

# -- consistency rules ------------------------------------------------------

RULES = ["end_before_start", "unknown_activity", "date_outside_sheet_month"]


def _rule_checks():
    """(rule, violated, checked) column pairs for each consistency rule."""
    times = F.col("inicio").isNotNull() & F.col("termino").isNotNull()
    activity = F.col("tipo_atividade").isNotNull()
    dated = F.col("data").isNotNull() & F.col("mes_num").isNotNull()
    outside = (F.year("data") != F.col("ano_planilha")) | (F.month("data") != F.col("mes_num"))
    return [
        ("end_before_start", times & (F.col("termino") < F.col("inicio")), times),
        ("unknown_activity", activity & ~F.col("tipo_atividade").isin(REVIEWED_ACTIVITIES), activity),
        ("date_outside_sheet_month", dated & F.coalesce(outside, F.lit(False)), dated),
    ]


def consistency_checks(worklog: DataFrame) -> DataFrame:
    """Violations and checked rows per rule, in one pass (always 3 rows)."""
    aggs = []
    for rule, violated, checked in _rule_checks():
        aggs += [F.count_if(violated).alias(f"{rule}__v"), F.count_if(checked).alias(f"{rule}__c")]
    totals = worklog.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.col(f"{rule}__v").alias("violations"),
                    F.col(f"{rule}__c").alias("checked"),
                )
                for rule in RULES
            ]
        )
    ).alias("r")
    return totals.select(per_rule).select("r.rule", "r.violations", "r.checked")


def inconsistent_rows(worklog: DataFrame) -> DataFrame:
    """One row per (work-log row, broken rule), for correction at the source."""
    broken = F.filter(
        F.array(*[F.when(violated, F.lit(rule)) for rule, violated, _ in _rule_checks()]),
        lambda r: r.isNotNull(),
    )
    return worklog.select(
        "id",
        F.explode(broken).alias("rule"),
        "workbook_id",
        "sheet_pos",
        "row_pos",
        "ano_planilha",
        "mes_num",
        "data",
        "inicio",
        "termino",
        "tipo_atividade",
    )


# -- duplicates -------------------------------------------------------------

JOB_KEY = [
    "ano_planilha",
    "mes_aba",
    "data",
    "referencia",
    "tipo_atividade",
    "enviado_por",
    "idioma",
    "arquivos_em",
    "laudas",
    "inicio",
    "termino",
    "num_docs",
    "tipo_documento",
]
_BLANK_FIELDS = [c for c in JOB_KEY if c not in ("ano_planilha", "mes_aba", "num_docs")]


def is_blank() -> Column:
    """Whether a work-log row logs no job at all."""
    blank = F.col("num_docs") == 0
    for column in _BLANK_FIELDS:
        blank = blank & F.col(column).isNull()
    return blank


def duplicate_log_entries(worklog: DataFrame) -> DataFrame:
    """Rows entered more than once (equal on every job field, null = null),
    blank rows left out; each with the first id and size of its group."""
    jobs = worklog.where(~is_blank())
    groups = (
        jobs.groupBy(*JOB_KEY)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    renamed = groups.select(*[F.col(c).alias(f"_g_{c}") for c in JOB_KEY], "first_id", "copies")
    match = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in JOB_KEY]
    return jobs.join(renamed, match).select("id", "first_id", "copies")


def reference_activity_pairs(worklog: DataFrame) -> DataFrame:
    """References logged both as CQ and as Revisão, with days between the
    first dates of each."""
    is_cq = F.col("tipo_atividade") == "CQ"
    is_rev = F.col("tipo_atividade") == "Revisão"
    grouped = (
        worklog.where(F.col("referencia").isNotNull() & (is_cq | is_rev))
        .groupBy("referencia")
        .agg(
            F.count_if(is_cq).alias("cq_rows"),
            F.count_if(is_rev).alias("revisao_rows"),
            F.min(F.when(is_cq, F.col("data"))).alias("first_cq_date"),
            F.min(F.when(is_rev, F.col("data"))).alias("first_revisao_date"),
        )
    )
    return grouped.where((F.col("cq_rows") > 0) & (F.col("revisao_rows") > 0)).withColumn(
        "turnaround_days", F.datediff("first_revisao_date", "first_cq_date")
    )


# -- spelling variants ------------------------------------------------------

def folding_udf(collapse_spaces: bool):
    """Arrow-batched folding UDF.  The function is built inside this factory
    so it is shipped to executors by value, with its imports local."""

    def fold(values: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        def one(text):
            if text is None:
                return None
            if collapse_spaces:
                text = _re.sub(r"\s+", " ", text)
            decomposed = _ud.normalize("NFD", text.strip().lower())
            return "".join(ch for ch in decomposed if not _ud.category(ch).startswith("M"))

        return values.map(one)

    return F.pandas_udf(fold, T.StringType())


def spelling_variants(worklog: DataFrame, column: str, collapse_spaces: bool = False) -> DataFrame:
    """Distinct non-null values of ``column`` whose folded form is shared
    with another distinct value: (folded, value, rows)."""
    vocabulary = (
        worklog.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = vocabulary.withColumn("folded", folding_udf(collapse_spaces)(F.col(column)))
    shared = (
        folded.groupBy(F.col("folded").alias("_f"))
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
    )
    return folded.join(shared, F.col("folded") == F.col("_f")).select("folded", column, "rows")


def language_spelling_variants(worklog: DataFrame) -> DataFrame:
    """Language spellings differing only in case, accents or outer spaces."""
    return spelling_variants(worklog, "idioma")


def document_type_variants(worklog: DataFrame) -> DataFrame:
    """Document-type spellings differing only in case, accents or spacing."""
    return spelling_variants(worklog, "tipo_documento", collapse_spaces=True)
