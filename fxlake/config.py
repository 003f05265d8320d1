"""Default parameters of the rate lake.

All values are plain defaults: every operator takes them as arguments, so a
deployment with other series, regimes or thresholds passes its own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The eleven core currencies. Which source label maps to which currency is data: see the label lookup table.
CORE_CURRENCIES = ("BRL", "EUR", "GBP", "JPY", "MXN", "CAD", "AUD", "CHF", "CNY", "INR", "KRW")

# Market regimes: ordered, inclusive date ranges; the first range containing a date wins.
REGIMES = (
    ("pre_pandemic", dt.date(2015, 1, 1), dt.date(2020, 2, 29)),
    ("pandemic", dt.date(2020, 3, 1), dt.date(2021, 12, 31)),
    ("post_pandemic", dt.date(2022, 1, 1), dt.date(9999, 12, 31)),
)
UNDEFINED_REGIME = "undefined"

BACKFILL_START = dt.date(2015, 1, 1)   # first observation date kept by a backfill load
INCREMENTAL_DATES = 45                 # distinct observation dates re-read by an incremental load
RECENT_DAYS = 30                       # recent window: date >= latest date - 30 days (31 calendar dates)
ROLLING_ROWS = 30                      # rolling frame: this observation and the 29 before it
SCD2_THRESHOLD_PCT = 2.0               # a dimension version changes when the rate moves more than this
ALERT_CURRENCY = "BRL"
ALERT_BELOW_PCT = -3.0
ALERT_FLAG = "FX_ALERT"
ANCHOR_CURRENCY = "BRL"
CHUNK_TARGET_CHARS = 600
RETRIEVAL_K = 3
HASHED_DIMENSIONS = 256
QUERY_ROW_CAP = 500
OPEN_VALID_TO = dt.date(9999, 12, 31)

HISTORY_SOURCE_TAG = "h10_daily_csv"
SNAPSHOT_SOURCE_TAG = "latest_rates_api"
BASE_CURRENCY = "USD"


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one pipeline run, passed explicitly so results are repeatable."""

    run_id: str = "manual-run"
    run_time: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

# Calendar span of the latest-rate polling, for day-by-day dimension lookups.
POLLING_SPAN = (dt.date(2024, 1, 2), dt.date(2024, 6, 28))
