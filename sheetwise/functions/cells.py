"""Column expressions that turn rendered cell text into typed values.

Every function takes and returns a ``Column`` and uses only built-in Spark
functions, so the whole standardisation runs inside whole-stage codegen.
The rules follow what a spreadsheet reader renders: dates as
``2024-03-05 00:00:00``, times as ``14:05:00``, durations as
``0 days 14:05:00`` and numbers in shortest form, plus what people type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.schema import LAUDAS_TYPE, MONTH_NAMES, PLACEHOLDER_TEXTS

# White space as Python's str.strip() sees it: the Unicode White_Space set
# (tab, no-break space, ideographic space ...) plus the ASCII separators
# U+001C-U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"

# A plain decimal number: optional sign, digits with an optional fraction or
# a bare fraction, optional exponent.  No thousands separators, no comma.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first date layouts, tried in this order, each with its parse pattern.
DATE_LAYOUTS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "d/M/yy"),
]

_CLOCK_SHORT_RE = r"^[0-9]{1,2}:[0-9]{2}$"
_CLOCK_RE = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


# The same set as characters, for trimming without a regular expression.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it.

    It also keeps long rules out of the generated code around them.  A method of more
    than 8,000 bytes is never compiled by the JVM, which makes every row slow.
    """
    return F.transform(F.array(value), use)[0]


def unicode_trim(col: Column) -> Column:
    """Strip Unicode white space at both ends (plain ``F.trim`` strips spaces
    only); a character-set trim, cheaper than a regular expression."""
    return F.trim(col, F.lit(WHITESPACE))


def null_placeholder(col: Column) -> Column:
    """A cell whose whole text is a missing-value placeholder becomes null."""
    return F.when(~col.isin(PLACEHOLDER_TEXTS), col)


def has_value(cells: Column) -> Column:
    """True when a row of cells holds at least one non-placeholder value."""
    return F.exists(cells, lambda c: c.isNotNull() & ~c.isin(PLACEHOLDER_TEXTS))


def activity_from_trimmed(text: Column) -> Column:
    """Respell ``cq`` as ``CQ`` and ``revis`` (with an optional ``ão``/``ao``)
    as ``Revisão`` wherever they occur, in any case (accents included)."""
    cq = F.regexp_replace(text, "(?iu)cq", "CQ")
    respelt = F.regexp_replace(cq, "(?iu)revis(ão|ao)?", "Revisão")
    # The two correct spellings are left unchanged by both replacements.
    return F.when(text.isin("CQ", "Revisão"), text).otherwise(respelt)


def normalize_activity(col: Column) -> Column:
    """Trim, then respell ``CQ`` and ``Revisão`` wherever they occur."""
    return activity_from_trimmed(unicode_trim(col))


def date_text(col: Column) -> Column:
    """The date part of a cell: trimmed and cut at its first inner white
    space, so a rendered ``2024-03-05 00:00:00`` keeps ``2024-03-05``."""
    spaced = F.translate(unicode_trim(col), WHITESPACE, " " * len(WHITESPACE))
    return F.substring_index(spaced, " ", 1)


def date_from_text(text: Column) -> Column:
    """Read a day-first date text with the first layout it matches; anything
    that is not a real calendar date is null."""
    parsed = None
    for layout, pattern in DATE_LAYOUTS:
        value = F.try_to_date(text, pattern)
        parsed = (
            F.when(text.rlike(layout), value)
            if parsed is None
            else parsed.when(text.rlike(layout), value)
        )
    return parsed


def parse_day_first(col: Column) -> Column:
    """Read a job date, day first; anything that is not a real date is null."""
    return date_from_text(date_text(col))


def clock_text(col: Column) -> Column:
    """A time cell repaired for parsing: duration renderings lose their
    ``0 days`` prefix, ``1 days`` becomes an hour of 24 (and so fails), the
    text is trimmed and ``H:mm`` gets ``:00`` appended."""
    text = F.replace(col, F.lit("0 days "), F.lit(""))
    text = F.replace(text, F.lit("1 days "), F.lit("24:00:00 "))
    text = unicode_trim(text)
    return F.when(text.rlike(_CLOCK_SHORT_RE), F.concat(text, F.lit(":00"))).otherwise(text)


def clock_from_text(text: Column) -> Column:
    """Seconds since midnight of ``H:M:S`` (one or two digits each, hours
    0-23, minutes and seconds 0-59); anything else is null."""
    parts = F.split(text, ":")
    h = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    s = F.get(parts, 2).try_cast("int")
    valid = text.rlike(_CLOCK_RE) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, h * 3600 + m * 60 + s)


def parse_clock(col: Column) -> Column:
    """Seconds since midnight of a start or end time; invalid text is null."""
    return clock_from_text(clock_text(col))


def quantity_from_trimmed(text: Column) -> Column:
    """A plain decimal number as ``decimal(18,6)``, rounded half away from
    zero; ``1,5``, ``1d``, words and values of 10^12 or more are null."""
    return F.when(text.rlike(NUMBER_RE), text.try_cast(LAUDAS_TYPE))


def parse_quantity(col: Column) -> Column:
    """Standard pages as ``decimal(18,6)``; unreadable text is null."""
    return quantity_from_trimmed(unicode_trim(col))


def count_from_trimmed(text: Column) -> Column:
    """Document count as ``struct<num_docs int, error boolean, whole boolean>``.

    Unreadable or missing text counts as 0 documents; a whole number within
    the int range is that count; any other number (a fraction) is an error.
    ``whole`` tells whether the text was such a whole number.
    """
    def found(num_docs: Column, whole: bool) -> Column:
        return F.struct(num_docs.alias("num_docs"), F.lit(False).alias("error"), F.lit(whole).alias("whole"))

    # Nearly all cells are short whole numbers or none at all, which need none of the other rules.
    short = found(F.substring_index(text, ".", 1).try_cast("int"), True)
    missing = found(F.lit(0), False)

    def other(text: Column) -> Column:
        unreadable = F.coalesce(~text.rlike(NUMBER_RE), F.lit(True))
        return F.when(unreadable, missing).otherwise(_count_from_number(text))

    return F.when(text.rlike(r"^[0-9]{1,9}(\.0{1,9})?$"), short).otherwise(computed_once(text, other))


def _count_from_number(text: Column) -> Column:
    readable = text.isNotNull() & text.rlike(NUMBER_RE)
    value = text.try_cast("decimal(38,18)")
    # Decided from the digits, as a decimal has only so many places: the digits
    # behind the point, after the exponent has moved it, are all zeros.
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    places = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)$", 1))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    whole = (
        readable
        & value.isNotNull()
        & ((places - exponent <= zeros) | (zeros == F.length(digits)))
        & value.between(F.lit(_INT_MIN), F.lit(_INT_MAX))
    )
    num_docs = F.when(~readable, F.lit(0)).when(whole, value.try_cast("int"))
    return F.struct(
        num_docs.alias("num_docs"), (readable & ~whole).alias("error"), whole.alias("whole")
    )


def parse_count(col: Column) -> Column:
    """Document count and error flag of a cell (see :func:`count_from_trimmed`)."""
    return count_from_trimmed(unicode_trim(col))


def _month_map() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _month_name_map() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(number), F.lit(name)]
    return F.create_map(*pairs)


def month_number(sheet_name: Column) -> Column:
    """Month 1-12 when the sheet name's first word is a Portuguese month name,
    exact in case and accents; otherwise null."""
    word = F.regexp_extract(sheet_name, rf"(?U)^{_WS}*([^\s\x{{1C}}-\x{{1F}}]+)", 1)
    return F.try_element_at(_month_map(), word)


def month_name(month: Column) -> Column:
    """Portuguese name of a month number; null outside 1-12."""
    return F.try_element_at(_month_name_map(), month)
