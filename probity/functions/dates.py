"""Date expressions: tolerant parsing, validity tests against an ``as_of`` instant, date parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with one- or two-digit day and month and a four-digit year.
DMY = "d/M/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of) -> Column:
    """``as_of`` as a zone-less timestamp literal (the type of every timestamp in the sources)."""
    # As text: a Python datetime would be read in the machine's time zone and shown in the session's.
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("timestamp_ntz")


def as_of_date(as_of) -> Column:
    return as_of_literal(as_of).cast("date")


def parse_date_or_null(value, fmt: str = DMY, bounds: tuple[dt.date, dt.date] | None = None) -> Column:
    """Parse text to a date; empty, malformed or impossible dates (31/02/2020) give null.

    Typed date or timestamp columns pass through as dates. With ``bounds`` dates outside the
    inclusive range also become null.
    """
    v = _col(value)
    if fmt == DMY:
        # Whole-string shape check first: the pattern parser alone would also accept odd widths.
        shaped = v.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
        parsed = F.when(shaped, F.try_to_date(v, fmt))
    else:
        parsed = F.try_to_date(v, fmt)
    if bounds is not None:
        lo, hi = bounds
        parsed = F.when(parsed.between(F.lit(lo), F.lit(hi)), parsed)
    return parsed


def in_force(start, end, at: Column, open_ended: bool = True) -> Column:
    """Interval test used by the impediment rule: ``start <= at`` and (``end`` null or ``end >= at``).

    With ``open_ended=False`` a null end is not in force.
    """
    s, e = _col(start), _col(end)
    end_ok = (e.isNull() | (e >= at)) if open_ended else (e >= at)
    return (s <= at) & end_ok


def ends_on_or_after(end, at: Column) -> Column:
    """``end >= at``; a null end is neither in force nor expired (null result)."""
    return _col(end) >= at


def date_of(value) -> Column:
    return _col(value).cast("date")
