"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.config import REGIMES, UNDEFINED_REGIME

_MICROS_PER_DAY = 86_400_000_000
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever ``spark.sql.session.timeZone`` is."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def strict_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else (other layouts, invalid days) is NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def regime_of(date: Column, regimes: Sequence[tuple[str, dt.date, dt.date]] = REGIMES,
              undefined: str = UNDEFINED_REGIME) -> Column:
    """Name of the first regime whose inclusive range contains ``date``; else ``undefined``."""
    expr = None
    for name, start, end in regimes:
        cond = date.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(undefined) if expr is None else expr.otherwise(F.lit(undefined))
