"""Date rules of the reporting window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def is_valid_date(text: Column) -> Column:
    """True when ``text`` is yyyy-M-d and a real calendar date."""
    return F.coalesce(
        text.rlike(DATE_SHAPE) & F.try_to_date(text, "yyyy-M-d").isNotNull(), F.lit(False)
    )


def parse_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-M-d")


def default_thru_date(as_of: Column) -> Column:
    """Last quarter end with a full month elapsed before ``as_of``:
    Feb-Apr give 31 Dec, May-Jul 31 Mar, Aug-Oct 30 Jun, Nov-Jan 30 Sep."""
    return F.date_sub(F.trunc(F.add_months(as_of, -1), "quarter"), 1)


def default_from_date(thru: Column) -> Column:
    """1 January two years before the thru year."""
    return F.make_date(F.year(thru) - 2, F.lit(1), F.lit(1))
