import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetwise.functions import cells
from sheetwise.functions.numeric import round_ratio
from sheetwise.session import writing


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


ACTIVITY = [
    (" cq ", "CQ"),
    ("\tCq ", "CQ"),
    ("REVISÃO", "Revisão"),
    ("revisao", "Revisão"),
    ("Revis", "Revisão"),
    ("revisado", "Revisãoado"),
    ("cq/revisao", "CQ/Revisão"),
    ("Tradução", "Tradução"),
    (None, None),
]


def test_normalize_activity(spark):
    got = _apply(spark, cells.normalize_activity, [a for a, _ in ACTIVITY])
    assert got == [b for _, b in ACTIVITY]


DATES = [
    ("05/03/2023", datetime.date(2023, 3, 5)),
    ("5/3/23", datetime.date(2023, 3, 5)),
    ("5-3-2023", datetime.date(2023, 3, 5)),
    ("05.03.2023", datetime.date(2023, 3, 5)),
    ("2023-03-05 10:00:00", datetime.date(2023, 3, 5)),
    (" 2024-03-05 00:00:00", datetime.date(2024, 3, 5)),
    ("31/02/2023", None),
    ("44990", None),
    ("sem data", None),
    ("5/3/202", None),
    ("05/03/20234", None),
    (None, None),
]


def test_parse_day_first(spark):
    got = _apply(spark, cells.parse_day_first, [a for a, _ in DATES])
    assert got == [b for _, b in DATES]


CLOCKS = [
    ("09:30:15", 9 * 3600 + 30 * 60 + 15),
    (" 9:30 ", 9 * 3600 + 30 * 60),
    ("0:00", 0),
    ("9:5:3", 9 * 3600 + 5 * 60 + 3),
    ("9:5", None),
    ("0 days 14:05:00", 14 * 3600 + 5 * 60),
    ("1 days 00:30:00", None),
    ("24:00", None),
    ("09:60", None),
    ("25:61:00", None),
    ("09:30:00.500000", None),
    ("1900-01-01 09:30:00", None),
    ("CANCELADA", None),
    (None, None),
]


def test_parse_clock(spark):
    got = _apply(spark, cells.parse_clock, [a for a, _ in CLOCKS])
    assert got == [b for _, b in CLOCKS]


PAGES = [
    (" 2.5 ", Decimal("2.5")),
    ("1e2", Decimal("100")),
    ("-1", Decimal("-1")),
    ("1,5", None),
    ("1d", None),
    ("aprox. 3", None),
    (".5", Decimal("0.5")),
    ("0.0000005", Decimal("0.000001")),
    ("-0.0000005", Decimal("-0.000001")),
    ("1e12", None),
    ("999999999999", Decimal("999999999999")),
    (None, None),
]


def test_parse_quantity(spark):
    got = _apply(spark, cells.parse_quantity, [a for a, _ in PAGES])
    assert got == [b for _, b in PAGES]


COUNTS = [
    ("3.0", (3, False)),
    ("3", (3, False)),
    ("dois", (0, False)),
    (None, (0, False)),
    ("", (0, False)),
    ("1,5", (0, False)),
    ("2.5", (None, True)),
    ("1e20", (None, True)),
    ("-2", (-2, False)),
    ("2147483648", (None, True)),
]


def test_parse_count(spark):
    got = _apply(spark, cells.parse_count, [a for a, _ in COUNTS])
    assert [(r.num_docs, r.error) for r in got] == [b for _, b in COUNTS]


MONTHS = [
    ("Março 2023", 3),
    (" Dezembro", 12),
    ("Janeiro", 1),
    ("março", None),
    ("MARÇO", None),
    ("Marco", None),
    ("Março/23", None),
    ("Extras", None),
    (" ", None),
    ("", None),
]


def test_month_number(spark):
    got = _apply(spark, cells.month_number, [a for a, _ in MONTHS])
    assert got == [b for _, b in MONTHS]


def test_month_name(spark):
    got = _apply(spark, cells.month_name, [0, 1, 3, 12, 13, None], "int")
    assert got == [None, "Janeiro", "Março", "Dezembro", None, None]


def test_placeholders(spark):
    got = _apply(spark, cells.null_placeholder, ["N/A", "#N/A", "", " N/A", "x", None])
    assert got == [None, None, None, " N/A", "x", None]


@pytest.mark.parametrize(
    "n,d,expected",
    [
        (603, 60, "10.05"),
        (1203, 120, "10.03"),
        (-1395, 60, "-23.25"),
        (-603, 60, "-10.05"),
        (1, 3, "0.33"),
        (2, 3, "0.67"),
        (5, 0, None),
        (0, 7, "0.00"),
    ],
)
def test_round_ratio(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    out = df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).first().r
    assert out == (None if expected is None else Decimal(expected))


def test_whole_document_counts_are_decided_by_their_digits(spark):
    texts = ["3", "3.0", "1e2", "2.50e1", "0.0e-5", "2.0000000000000000001", "1e-20", "25e-1", "2e0", ".0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.c.num_docs, r.c.error) for r in df.select(cells.parse_count(F.col("t")).alias("c")).collect()]
    assert got == [(3, False), (3, False), (100, False), (25, False), (0, False)] + [(None, True)] * 3 + [(2, False), (0, False)]


def test_the_count_rule_computes_its_text_once(spark):
    rows = spark.range(1).select(F.col("id").cast("string").alias("cell"))
    trimmed = cells.unicode_trim(F.col("cell"))
    count = rows.where(~cells.count_from_trimmed(trimmed)["error"])
    assert count._jdf.queryExecution().optimizedPlan().toString().count("trim(") <= 3
    assert count.count() == 1


def test_short_counts_equal_the_full_rule(spark):
    texts = [None, "", "7", "007", "3.0", "3.000000000", "3.0000000000", "3.5", "3.", ".0", "-2.0", "+4", "1e2", "999999999.0", "9999999999", "dois", "1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    full = F.struct(*[F.coalesce(cells._count_from_number(F.col("t"))[c].cast("string"), F.lit("none")) for c in ("num_docs", "error", "whole")])
    short = F.struct(*[F.coalesce(cells.count_from_trimmed(F.col("t"))[c].cast("string"), F.lit("none")) for c in ("num_docs", "error", "whole")])
    assert [r.short for r in rows.select(short.alias("short")).collect()] == [r.full for r in rows.select(full.alias("full")).collect()]


def test_tables_are_written_by_code_that_the_jvm_compiles(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    with writing(spark):
        assert int(spark.conf.get(limit)) <= 8000
    assert spark.conf.get(limit) == before
