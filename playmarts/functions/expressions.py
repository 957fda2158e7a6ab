"""Column expressions shared by the marts, analyses and checks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_two_point(flag: Column | str = "two_point_attempt") -> Column:
    """True unless the play is a two-point try; a NULL flag counts as 0.

    Official passing, rushing and receiving totals leave two-point tries out,
    so every mart does too.
    """
    return F.coalesce(col_or_name(flag), F.lit(0)) == 0


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def cast_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; text that is not a date becomes NULL."""
    return col_or_name(c).try_cast("date")


def cast_time_text(c: Column | str) -> Column:
    """``H:mm``, ``HH:mm`` or ``HH:mm:ss`` text to zero-padded ``HH:mm:ss`` text.

    Spark 4 keeps TIME values behind a flag, so a time of day is stored as
    validated text. Text that is not a time becomes NULL.
    """
    parsed = F.try_to_timestamp(col_or_name(c), F.lit("H:mm[:ss]"))
    return F.date_format(parsed, "HH:mm:ss")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even on the double scaled by ``10**digits``.

    ``rint`` rounds the scaled double exactly as it is stored, which is what
    display tables built with pandas-style rounding show.
    """
    scale = float(10 ** digits)
    return F.rint(col_or_name(c).cast("double") * F.lit(scale)) / F.lit(scale)


def season_kickoff(year: Column) -> Column:
    """The Thursday after Labor Day (first Monday of September) of ``year``."""
    first_monday = F.next_day(F.make_date(year, F.lit(8), F.lit(31)), "Mon")
    return F.date_add(first_monday, 3)


def current_season(as_of: Column) -> Column:
    """Season in progress on ``as_of``: its year from kickoff on, else the year before."""
    year = F.year(as_of)
    return F.when(as_of >= season_kickoff(year), year).otherwise(year - 1)
