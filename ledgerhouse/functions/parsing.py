"""Column expressions that read dirty source text into typed values.

Source extracts arrive as text written by hand-maintained systems: dates in
several shapes, amounts with separators, NA tokens instead of NULL, stray
white space. Each reader here is one expression guarded by a regular
expression on the shape, followed by a ``try_`` cast, so a bad value becomes
NULL and the row is kept (Spark runs in ANSI mode, where a plain cast would
fail the job).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a landing file reader treats as missing: compared exactly,
# case as written, before trimming.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
    "None",
)

# Leading or trailing Unicode white space (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

_ISO_DATE_WITH_TIME = r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
_EIGHT_DIGITS = r"^\d{8}$"
_AMOUNT = r"^[+-]?\d+(\.\d+)?$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def na_to_null(col: Column | str, tokens=NA_TOKENS) -> Column:
    """NULL when the text is NULL or exactly one of ``tokens``."""
    c = _c(col)
    return F.when(c.isNull() | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def raw_text(col: Column | str, tokens=NA_TOKENS) -> Column:
    """Landing text to raw text: NA tokens become NULL, the rest is trimmed."""
    c = _c(col)
    return F.when(c.isNull() | c.isin(*tokens), F.lit(None).cast("string")).otherwise(
        trim_space(c)
    )


def cut(col: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters, as a fixed-width text column does."""
    return F.substring(_c(col), 1, width)


def staging_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` (optionally followed by a time) or ``yyyyMMdd``; else NULL."""
    c = _c(col)
    return (
        F.when(c.rlike(_ISO_DATE_WITH_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
        .otherwise(F.lit(None).cast("date"))
    )


def amount(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Signed decimal text to ``decimal(p, s)`` rounded half up; else NULL."""
    c = _c(col)
    return F.when(c.rlike(_AMOUNT), c.try_cast(f"decimal({precision},{scale})")).otherwise(
        F.lit(None).cast(f"decimal({precision},{scale})")
    )


def event_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd[ HH:mm[:ss[.f{1,7}]]]`` forming a valid value; else NULL."""
    c = _c(col)
    return F.when(c.rlike(_TIMESTAMP), c.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def _mdy(month: Column, day: Column, year: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def mixed_date(col: Column | str) -> Column:
    """Birth dates written in several shapes; the first matching shape decides.

    1. ``dddd-dd-dd`` followed by a space and anything: the first ten characters.
    2. Exactly eight characters without ``-`` or ``/``: ``yyyyMMdd``.
    3. ``dd/dd/dddd``: month first.
    4. ``dd-dd-dddd`` whose first part exceeds 12: day first.
    5. Other ``dd-dd-dddd``: month first.

    An impossible date under the chosen shape is NULL; there is no fall-through
    to a later shape, and text matching no shape is NULL.
    """
    c = _c(col)
    p1 = F.substring(c, 1, 2)
    p2 = F.substring(c, 4, 2)
    yr = F.substring(c, 7, 4)
    return (
        F.when(
            c.rlike(r"^\d{4}-\d{2}-\d{2} "),
            F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
        )
        .when(
            (F.length(c) == 8) & ~c.contains("-") & ~c.contains("/"),
            F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd")),
        )
        .when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), _mdy(p1, p2, yr))
        .when(
            c.rlike(r"^\d{2}-\d{2}-\d{4}$") & (p1.cast("int") > 12),
            _mdy(p2, p1, yr),
        )
        .when(c.rlike(r"^\d{2}-\d{2}-\d{4}$"), _mdy(p1, p2, yr))
        .otherwise(F.lit(None).cast("date"))
    )


def code_map(col: Column | str, mapping: dict[str, tuple[str, ...]], default: str) -> Column:
    """Map spellings (compared ignoring case) onto canonical codes."""
    c = F.upper(_c(col))
    expr = None
    for code, spellings in mapping.items():
        cond = c.isin(*[s.upper() for s in spellings])
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Spellings of client sex and the code each one means; anything else is U.
SEX_CODES = {"M": ("M", "MALE", "1"), "F": ("F", "FEMALE", "2")}


def client_sex(col: Column | str) -> Column:
    return code_map(col, SEX_CODES, "U")


# Category pairs that contradict each other: a level-1 category and the
# prefix of a level-2 sub-category that belongs to another category.
MISMATCH_RULES = (("PAYMENT", "TRANSFER"), ("TRANSFER", "PAYMENT"), ("WITHDRAWAL", "DEPOSIT"))


def category_mismatch(lv1: Column | str, lv2: Column | str, rules=MISMATCH_RULES) -> Column:
    """1 when (lv1, lv2) matches a contradicting rule, else 0 (inputs upper-cased)."""
    a, b = _c(lv1), _c(lv2)
    cond = F.lit(False)
    for cat, prefix in rules:
        cond = cond | ((a == F.lit(cat)) & b.startswith(prefix))
    return F.when(cond, 1).otherwise(0).cast("int")


def zoneless(value: dt.datetime) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
