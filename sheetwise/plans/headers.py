"""Fields proposed for headers that feed none, judged by the values below them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.cells import null_placeholder
from sheetwise.operators import sheets as S
from sheetwise.schema import HEADER_ALIASES, SHEET_FIELDS
from sheetwise.session import materialize
from sheetwise.sources.tables import SourceTables


def _columns_of_interest(accepted: dict[str, list[str]]):
    """Array of (field, header, pos): the column that feeds each field, and every
    column under a header that no field accepts."""
    known = [alias for field in SHEET_FIELDS for alias in accepted[field]]
    feeding = [
        F.struct(
            F.lit(field).alias("field"),
            F.lit(None).cast("string").alias("header"),
            S.header_position(F.col("headers"), accepted[field]).alias("pos"),
        )
        for field in SHEET_FIELDS
    ]
    others = F.transform(
        "headers",
        lambda header, i: F.struct(
            F.lit(None).cast("string").alias("field"),
            F.when(~header.isin(known), header).alias("header"),
            (i + 1).alias("pos"),
        ),
    )
    fed = F.filter(F.array(*feeding), lambda c: c["pos"].isNotNull())
    return F.concat(fed, F.filter(others, lambda c: c["header"].isNotNull()))


def suggested_header_fields(tables: SourceTables, accepted: dict[str, list[str]] = HEADER_ALIASES) -> DataFrame:
    """For each header of a used sheet that no field accepts: its number of distinct
    values, and the field that shares most of them.

    The first field in order wins a tie; a header without a shared value gets none.
    Values are made distinct before they meet, so a value that fills a large part of
    all cells is compared once per header and field.
    """
    used = S.sheet_status(tables.sheets, tables.sheet_rows).where(F.col("status") == S.USED)
    columns = materialize(used.select(*S.SHEET_KEY, _columns_of_interest(accepted).alias("columns")), "header_columns")
    rows = tables.sheet_rows.select(*S.SHEET_KEY, "cells").join(columns.hint("merge"), S.SHEET_KEY)
    cells = rows.select("cells", F.inline("columns")).select(
        "field", "header", null_placeholder(F.try_element_at("cells", F.col("pos"))).alias("value")
    )
    values = materialize(cells.where("value is not null").distinct(), "header_values")
    below = values.where("header is not null").select("header", "value")
    feeding = values.where("field is not null").select("field", "value")
    sizes = below.groupBy("header").agg(F.count(F.lit(1)).alias("header_values"))
    shared = below.join(feeding, "value").groupBy("header", "field").agg(F.count(F.lit(1)).alias("shared_values"))
    order = -F.array_position(F.array(*map(F.lit, SHEET_FIELDS)), F.col("field"))
    best = shared.groupBy("header").agg(F.max(F.struct("shared_values", order.alias("order"), "field")).alias("best"))
    headers = columns.select(F.inline("columns")).where("header is not null").select("header").distinct()
    return headers.join(sizes, "header", "left").join(best, "header", "left").select(
        "header",
        F.coalesce("header_values", F.lit(0)).cast("long").alias("header_values"),
        F.col("best.field").alias("field"),
        F.coalesce("best.shared_values", F.lit(0)).cast("long").alias("shared_values"),
    )
