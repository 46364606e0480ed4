"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.casting import lenient_int

# English full day names and their codes, Sunday being 0.
WEEKDAY_CODES = {
    "sunday": 0,
    "monday": 1,
    "tuesday": 2,
    "wednesday": 3,
    "thursday": 4,
    "friday": 5,
    "saturday": 6,
}

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def weekday_code(col: Column | str) -> Column:
    """Reconcile weekday names and numbers into one 0..6 code, Sunday being 0.

    A full English day name (trimmed, any case) gives its code; otherwise the
    lenient integer reading when it lies in 0..6; anything else gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    names = F.create_map(*[x for k, v in WEEKDAY_CODES.items() for x in (F.lit(k), F.lit(v))])
    key = F.lower(F.regexp_replace(c, F.lit(r"^\s+|\s+$"), F.lit("")))
    number = lenient_int(c)
    return F.coalesce(
        F.try_element_at(names, key),
        F.when(number.between(0, 6), number),
    ).cast("int")
