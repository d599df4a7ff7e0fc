"""Null-safe arithmetic, parsing and calendar expressions.

Every ratio in the engine goes through these helpers so that a missing operand or a zero divisor
always yields NULL, never an error, an infinity or a NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a, b) -> Column:
    """a / b, NULL when either side is NULL or b is zero."""
    return F.try_divide(col(a), col(b))


def rel(a, b) -> Column:
    """Relative change (a - b) / b, NULL when either side is NULL or b is zero."""
    return F.try_divide(col(a) - col(b), col(b))


def nan_to_null(c) -> Column:
    """Turn a floating NaN into SQL NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def to_double(c) -> Column:
    """Parse a decimal string; NULL, empty or unparsable text gives NULL."""
    return F.expr("try_cast(trim({}) AS DOUBLE)".format(_sql(c)))


def to_long(c) -> Column:
    """Parse an integer string; anything else gives NULL."""
    return F.expr("try_cast(trim({}) AS BIGINT)".format(_sql(c)))


def _sql(c) -> str:
    if not isinstance(c, str):
        raise TypeError("expected a column name")
    return "`" + c.replace("`", "``") + "`"


def weekday(c) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col(c))


def utc_date(c) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def first_of_utc_month(c) -> Column:
    return F.trunc(utc_date(c), "month")
