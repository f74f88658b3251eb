"""Text parsing expressions for collector CSV lines and exported series files.

Numbers are decimal text (optionally signed, with a fraction and an exponent)
after trimming white space, and must be finite; anything else (``abc``,
``N/A``, empty, ``NaN``) does not parse.  Dates are ``M/d/yyyy`` with one- or
two-digit month and day and must be real calendar days (``2/30/2018`` does not
parse).

Each rule comes as a small validity predicate (``*_ok``) and a conversion
(``as_*``).  Jobs filter on the predicates and convert in the projection, so
the filter Spark pushes below the projection stays small and the whole stage
keeps its generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# decimal number text: sign, digits with an optional fraction, optional exponent
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# a date at the start of a timestamp, followed by the end or a space
DAY_PREFIX_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( |\z)"
# a whole field that is a date
DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

WHITESPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, carriage returns, line feeds)."""
    return F.trim(c, F.lit(WHITESPACE))


def number_ok(c: Column, dtype: str = "double") -> Column:
    """True when ``c`` is decimal text whose value is finite as ``dtype``."""
    t = trim_space(c)
    return F.coalesce(t.rlike(NUMBER_PATTERN) & (F.abs(t.try_cast(dtype)) < F.lit(float("inf"))),
                      F.lit(False))


def as_number(c: Column, dtype: str = "double") -> Column:
    """The value of number text (meaningful where :func:`number_ok` holds)."""
    return trim_space(c).try_cast(dtype)



def days_in_month(y: Column, m: Column) -> Column:
    """Calendar days of month ``m`` of year ``y`` (Gregorian leap years)."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(m.isin(4, 6, 9, 11), F.lit(30))
            .otherwise(F.lit(31)))


def _parts(text: Column):
    m = F.substring_index(text, "/", 1).try_cast("int")
    d = F.substring_index(F.substring_index(text, "/", 2), "/", -1).try_cast("int")
    y = F.substring(F.substring_index(F.substring_index(text, "/", 3), "/", -1), 1, 4).try_cast("int")
    return y, m, d


def day_ok(text: Column, whole: bool = False) -> Column:
    """True when ``text`` starts with (or, with ``whole``, is) a real ``M/d/yyyy`` day."""
    y, m, d = _parts(text)
    real = (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month(y, m))
    return F.coalesce(text.rlike(DAY_PATTERN if whole else DAY_PREFIX_PATTERN) & real, F.lit(False))


def as_day(text: Column) -> Column:
    """The ``M/d/yyyy`` day at the start of ``text`` (only where :func:`day_ok` holds)."""
    y, m, d = _parts(text)
    return F.make_date(y, m, d)

