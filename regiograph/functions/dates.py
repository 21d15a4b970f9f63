"""Date and time Column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_date_or_null(text) -> Column:
    """The trimmed text as a DATE when it is a real calendar date written
    YYYY-MM-DD; NULL otherwise ('2024/03/05', '03/05/2024', '2024-02-30')."""
    t = F.trim(_c(text))
    # The pattern pins the layout, so the plain cast (which checks the
    # calendar: 2024-02-30 gives NULL) is exact and cheaper than a formatter.
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def as_date(text, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date; NULL when it does not fit (no error under ANSI mode)."""
    return F.try_to_date(_c(text), fmt)


def as_timestamp(text, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a timestamp with a Spark pattern ('yyyy-MM-dd', not 'YYYY-MM-DD')."""
    return F.try_to_timestamp(_c(text), F.lit(fmt))


def query_time(as_of: dt.datetime | str | None = None) -> Column:
    """The query time: a fixed literal when given (text should carry its zone,
    e.g. '2026-01-01 00:00:00Z'), else ``current_timestamp()``."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def later(a, b) -> Column:
    """b when a <= b holds, else a: a NULL comparison picks a (CASE semantics,
    unlike ``greatest`` which skips NULLs)."""
    a_c, b_c = _c(a), _c(b)
    return F.when(a_c <= b_c, b_c).otherwise(a_c)


def earlier(a, b) -> Column:
    """a when a <= b holds, else b: a NULL comparison picks b."""
    a_c, b_c = _c(a), _c(b)
    return F.when(a_c <= b_c, a_c).otherwise(b_c)
