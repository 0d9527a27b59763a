"""Parsing of the export's posting time, 'Www Mmm dd HH:MM:SS PDT yyyy'.

The weekday is not checked and the time is taken as written (no time-zone
shift), so the day of a post is the calendar date in its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsift.functions import patterns as P


def post_timestamp(c: Column | str) -> Column:
    """Local timestamp of a post, or null when the text does not parse.

    The shape is checked with a regex; dates that do not exist (Feb 30) give
    null as well.  No time zone takes part, so hours that a zone skips stay.
    """
    d = F.col(c) if isinstance(c, str) else c
    part = lambda i: F.regexp_extract(d, P.POST_DATE, i)
    month = F.array_position(F.array(*[F.lit(name) for name in P.MONTHS]), part(1))
    numbers = [part(i).try_cast("int") for i in (2, 3, 4, 5)]
    parsed = F.try_make_timestamp_ntz(part(6).try_cast("int"), month.cast("int"), *numbers)
    return F.when(d.isNotNull() & d.rlike(P.POST_DATE), parsed)


def post_day(c: Column | str) -> Column:
    """Calendar day of a post, or null when the text does not parse."""
    return F.to_date(post_timestamp(c))
