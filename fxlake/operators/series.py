"""Analytics over keyed daily series: daily change, windows, summaries, correlations.

All operators take the fact table (or the daily changes derived from it) and are
lazy. Per-series windows partition by currency; a series holds at most one row per
calendar date, so a window partition is bounded by the date span however many
lines were landed. Global scalars (the latest date) are scalar subqueries, not
driver round trips.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from fxlake.config import (
    ALERT_BELOW_PCT, ALERT_CURRENCY, ALERT_FLAG, ANCHOR_CURRENCY, CORE_CURRENCIES,
    RECENT_DAYS, REGIMES, ROLLING_ROWS, UNDEFINED_REGIME,
)
from fxlake.functions.numeric import (
    exact_mean, exact_window_mean, pearson_from_sums, round_half_away, scaled_long,
)

CHANGE_PLACES = 4


def _by_series(key: str = "currency"):
    return Window.partitionBy(key).orderBy("date")


def latest_date(facts: DataFrame) -> Column:
    """Scalar subquery: the latest fact date over all series (evaluated once, on the executors)."""
    return facts.agg(F.max("date")).scalar()


def daily_change(facts: DataFrame) -> DataFrame:
    """Percentage change of each fact from the previous fact of its series, however old.

    ``change_pct = round((rate - prev_rate) / prev_rate * 100, 4)``; a series' first
    fact has no previous one and gives no row. The regime is the current date's, so a
    regime's first change is measured from the previous regime's last rate.
    """
    prev = F.lag("rate").over(_by_series())
    return (facts.select("currency", "date", "rate", "regime", prev.alias("prev_rate"))
            .filter(F.col("prev_rate").isNotNull())
            .select("currency", "date", "rate", "regime", "prev_rate",
                    round_half_away((F.col("rate") - F.col("prev_rate")) / F.col("prev_rate")
                                    * 100, CHANGE_PLACES).alias("change_pct")))


def recent_window(changes: DataFrame, facts: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Changes dated on or after (latest fact date over all series) - ``days``.

    Applied after :func:`daily_change`, so a window's first row still has its change.
    """
    return changes.filter(F.col("date") >= F.date_sub(latest_date(facts), days))


def recent_summary(recent: DataFrame) -> DataFrame:
    """Per series over the recent window: latest rate, mean/max/min/volatility of changes, count."""
    return (recent.groupBy("currency").agg(
        F.max_by("rate", "date").alias("latest_rate"),
        exact_mean(F.col("change_pct"), CHANGE_PLACES, CHANGE_PLACES).alias("mean_change"),
        F.max("change_pct").alias("max_change"),
        F.min("change_pct").alias("min_change"),
        round_half_away(F.stddev_samp("change_pct"), CHANGE_PLACES).alias("volatility"),
        F.count(F.lit(1)).alias("n_days"),
    ))


def change_ranking(summary: DataFrame, ascending: bool = True) -> DataFrame:
    """Rank series by mean change; ties share a rank and leave a gap.

    Ascending (the default) puts the lowest mean change, i.e. the currency that gained
    most against USD, first. Runs on one row per series, after aggregation.
    """
    order = F.col("mean_change").asc_nulls_last() if ascending \
        else F.col("mean_change").desc_nulls_last()
    return summary.select("currency", "latest_rate", "mean_change", "volatility",
                          F.rank().over(Window.orderBy(order)).alias("rank"))


def threshold_alerts(rows: DataFrame, currency: str = ALERT_CURRENCY,
                     below: float = ALERT_BELOW_PCT, flag: str = ALERT_FLAG) -> DataFrame:
    """Rows of one series whose change is strictly below ``below``, with a constant flag."""
    return (rows.filter((F.col("currency") == currency) & (F.col("change_pct") < below))
            .select("date", "currency", "rate", "change_pct", F.lit(flag).alias("flag")))


def mart_listing(ranking: DataFrame, alerts: DataFrame, correlations: DataFrame) -> DataFrame:
    """Three marts as one listing: each in its reading order, with the position of every row.

    The marts hold a row for each series, or for each day of the recent window, so each is numbered in one task.
    """
    def part(rows: DataFrame, listing: str, order: list[Column], **columns: Column) -> DataFrame:
        kinds = {"date": "date", "rate": "double", "value": "double", "volatility": "double", "n_days": "long"}
        return rows.select(F.lit(listing).alias("listing"), F.row_number().over(Window.orderBy(*order)).alias("position"), "currency",
                           *[columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    col = F.col
    parts = (part(ranking, "ranking", [col("rank"), col("currency")], rate=round_half_away(col("latest_rate"), 4),
                  value=col("mean_change"), volatility=col("volatility"))
             .unionByName(part(alerts, "alerts", [col("date").desc()], date=col("date"), rate=round_half_away(col("rate"), 4),
                               value=col("change_pct")))
             .unionByName(part(correlations, "correlations", [col("correlation").desc_nulls_last(), col("currency")],
                               value=col("correlation"), n_days=col("n_days"))))
    return parts.orderBy(F.array_position(F.array(*map(F.lit, ("ranking", "alerts", "correlations"))), col("listing")), "position")


def _paired_with_anchor(changes: DataFrame, anchor: str) -> DataFrame:
    # The anchor side is one series: at most one row per calendar date, so its size is
    # bounded by the date span, not by the number of series or lines.
    anchor_side = F.broadcast(
        changes.filter(F.col("currency") == anchor)
        .select("date", F.col("change_pct").alias("y_pct"), scaled_long(F.col("change_pct"), CHANGE_PLACES).alias("y"))
        .filter("y_pct is not null"))
    return (changes.filter(F.col("currency") != anchor)
            .select("currency", "date", "regime", F.col("change_pct").alias("x_pct"),
                    scaled_long(F.col("change_pct"), CHANGE_PLACES).alias("x"))
            .filter("x_pct is not null").join(anchor_side, "date"))


def _correlation_aggs() -> list[Column]:
    # decimal(38,0): squares of changes in 1e-4 units can exceed a long for extreme moves
    x, y = F.col("x").cast("decimal(38,0)"), F.col("y").cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n_days"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
            F.bool_or(F.col("x").isNull() | F.col("y").isNull()).alias("extreme"), _double_correlation().alias("in_doubles")]


def _double_correlation() -> Column:
    """Aggregate: correlation of x_pct and y_pct for changes too large for exact sums; NULL without variance."""
    spread = F.stddev_pop("x_pct") * F.stddev_pop("y_pct")
    return round_half_away(F.nullif(F.try_divide(F.covar_pop("x_pct", "y_pct"), spread), F.lit(float("nan"))), 4)


def _exact_or_double() -> Column:
    return F.when(F.col("extreme"), F.col("in_doubles")).otherwise(_correlation_value()).alias("correlation")


def _correlation_value() -> Column:
    return round_half_away(pearson_from_sums(F.col("n_days"), F.col("sx"), F.col("sy"),
                                             F.col("sxx"), F.col("syy"), F.col("sxy")),
                           4).alias("correlation")


def anchor_correlation(changes: DataFrame, anchor: str = ANCHOR_CURRENCY) -> DataFrame:
    """Pearson correlation of each series' changes with the anchor's, over shared dates.

    Sums are exact integers of 1e-4 units, so a pegged series has an exact zero
    variance and a NULL correlation rather than a division error. Pairs with a change too
    large for such sums are correlated in doubles.
    """
    return (_paired_with_anchor(changes, anchor).groupBy("currency").agg(*_correlation_aggs())
            .select("currency", _exact_or_double(), "n_days"))


def anchor_correlation_by_regime(changes: DataFrame, anchor: str = ANCHOR_CURRENCY) -> DataFrame:
    """:func:`anchor_correlation` per (currency, regime of the shared date)."""
    return (_paired_with_anchor(changes, anchor).groupBy("currency", "regime")
            .agg(*_correlation_aggs())
            .select("currency", "regime", _exact_or_double(), "n_days"))


def regime_summary(changes: DataFrame) -> DataFrame:
    """Per (currency, regime): mean, volatility, extremes, count and date span of changes."""
    return changes.groupBy("currency", "regime").agg(
        exact_mean(F.col("change_pct"), CHANGE_PLACES, CHANGE_PLACES).alias("mean_change"),
        round_half_away(F.stddev_samp("change_pct"), CHANGE_PLACES).alias("volatility"),
        F.min("change_pct").alias("min_change"),
        F.max("change_pct").alias("max_change"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def rolling_stats(changes: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Rolling sample deviation and mean of changes over this row and the ``rows - 1`` before.

    The frame counts observations, not days, and spans regimes. Partial frames count,
    so a series' first row has a NULL volatility.
    """
    frame = _by_series().rowsBetween(-(rows - 1), 0)
    return changes.select(
        "currency", "date", "regime", "rate", "change_pct",
        round_half_away(F.stddev_samp("change_pct").over(frame), CHANGE_PLACES)
        .alias("rolling_volatility"),
        exact_window_mean(F.col("change_pct"), frame, CHANGE_PLACES, CHANGE_PLACES)
        .alias("rolling_mean"),
    )


def extreme_days(changes: DataFrame) -> DataFrame:
    """Per series, the largest rise and fall in one day, each with its earliest date."""
    c, d = F.col("change_pct"), F.col("date")
    return changes.groupBy("currency").agg(
        F.min_by(d, F.struct((-c).alias("k"), d.alias("d"))).alias("max_date"),
        F.max(c).alias("max_change"),
        F.min_by(d, F.struct(c.alias("k"), d.alias("d"))).alias("min_date"),
        F.min(c).alias("min_change"),
    )


def trend_label(summary: DataFrame) -> DataFrame:
    """Devalued (mean change above 0), appreciated (below 0) or stable; highest mean first."""
    m = F.col("mean_change")
    trend = F.when(m > 0, "devalued").when(m < 0, "appreciated").otherwise("stable")
    return (summary.select("currency", "mean_change", trend.alias("trend"))
            .orderBy(m.desc_nulls_last(), F.col("currency")))


def top_n(rows: DataFrame, order: Sequence[Column], n: int, columns: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one merge of
    at most n rows per partition; the numbering then runs on those n rows only.
    """
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *columns)


def top_daily_moves(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest absolute daily changes over all series; ties by currency, date."""
    order = [F.abs(F.col("change_pct")).desc(), F.col("currency"), F.col("date")]
    return top_n(changes, order, n, ["currency", "date", "change_pct", "rate"])


def volatility_leaderboard(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` series with the highest recent volatility, NULL last, ties by currency."""
    order = [F.col("volatility").desc_nulls_last(), F.col("currency")]
    return top_n(summary, order, n, ["currency", "volatility", "mean_change"])


def peak_rolling_volatility(rolling: DataFrame) -> DataFrame:
    """Per (currency, regime): the peak rolling volatility and its earliest date."""
    v, d = F.col("rolling_volatility"), F.col("date")
    return (rolling.filter(v.isNotNull()).groupBy("currency", "regime").agg(
        F.max(v).alias("peak_volatility"),
        F.min_by(d, F.struct((-v).alias("k"), d.alias("d"))).alias("peak_date"),
        F.count(F.lit(1)).alias("n_days"),
    ))


def regime_level_pivot(facts: DataFrame, regimes=REGIMES) -> DataFrame:
    """Mean rate level per regime, one column per regime, 3 places; NULL without facts there."""
    names = [name for name, _, _ in regimes]
    return (facts.filter(F.col("regime") != UNDEFINED_REGIME)
            .groupBy("currency").pivot("regime", names)
            .agg(exact_mean(F.col("rate"), 6, 3)))


def resample_mean(facts: DataFrame, unit: str) -> DataFrame:
    """Mean rate per series and period (``week`` starting Monday, or ``year``), in period order."""
    start_col = {"week": "week_start", "year": "year_start"}[unit]
    return (facts.groupBy("currency", F.trunc("date", unit).alias(start_col))
            .agg(F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("n_days"))
            .orderBy("currency", start_col))


def default_pairs(currencies: Sequence[str] = CORE_CURRENCIES) -> list[tuple[str, str]]:
    return [(a, b) for a in currencies for b in currencies if a != b]


def cross_rate(facts: DataFrame, pairs: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``rate_a / rate_b`` (units of a per one b) on every date both series have a fact.

    The pair list is a parameter of bounded size and is broadcast; each side is a keyed
    equi-join on (currency, date).
    """
    spark = facts.sparkSession
    pair_df = spark.createDataFrame(list(pairs or default_pairs()),
                                    "currency_a string, currency_b string")
    a = facts.select(F.col("currency").alias("currency_a"), "date", F.col("rate").alias("rate_a"))
    b = facts.select(F.col("currency").alias("currency_b"), "date", F.col("rate").alias("rate_b"))
    return (a.join(F.broadcast(pair_df), "currency_a")
            .join(b, ["currency_b", "date"])
            .select("currency_a", "currency_b", "date",
                    F.try_divide(F.col("rate_a"), F.col("rate_b")).alias("cross_rate")))


def latest_quote(facts: DataFrame) -> DataFrame:
    """Each series' newest stored fact and how many days it lags the newest fact overall."""
    m = latest_date(facts)
    return (facts.groupBy("currency")
            .agg(F.max("date").alias("date"), F.max_by("rate", "date").alias("rate"))
            .select("currency", "date", "rate",
                    F.datediff(m, F.col("date")).alias("days_behind")))


def series_history(rolling: DataFrame, currency: str = ALERT_CURRENCY) -> DataFrame:
    """One series' rate and rolling volatility in date order, for charting."""
    return (rolling.filter(F.col("currency") == currency)
            .select("date", "rate", "rolling_volatility").orderBy("date"))


def _weekdays_through(d: Column) -> Column:
    # Monday-to-Friday dates from the Monday 1970-01-05 up to d (negative before it).
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(n / 7)
    return weeks * 5 + F.least(n - weeks * 7 + 1, F.lit(5))


def series_gaps(facts: DataFrame) -> DataFrame:
    """Per series: span, fact count, weekdays without a fact, and the longest gap in days."""
    gap = F.datediff(F.col("date"), F.lag("date").over(_by_series()))
    weekday = F.dayofweek("date").between(2, 6)
    per_row = facts.select("currency", "date", gap.alias("gap"), weekday.alias("weekday"))
    agg = per_row.groupBy("currency").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_facts"), F.count_if(F.col("weekday")).alias("n_weekday_facts"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"))
    weekdays = (_weekdays_through(F.col("last_date"))
                - _weekdays_through(F.date_sub(F.col("first_date"), 1)))
    return agg.select("currency", "first_date", "last_date", "n_facts",
                      (weekdays - F.col("n_weekday_facts")).cast("long").alias("n_missing"),
                      F.col("longest_gap_days").cast("int").alias("longest_gap_days"))


def stale_series(facts: DataFrame, max_lag_days: int = 10) -> DataFrame:
    """Series whose latest fact is more than ``max_lag_days`` before the newest fact overall."""
    m = latest_date(facts)
    last = facts.groupBy("currency").agg(F.max("date").alias("last_date"))
    return (last.select("currency", "last_date",
                        F.datediff(m, F.col("last_date")).alias("days_behind"))
            .filter(F.col("days_behind") > max_lag_days))


# --- all-pairs correlation -------------------------------------------------------

_PAIR_STATS = StructType([
    StructField("currency_a", StringType()), StructField("currency_b", StringType()),
    StructField("n_days", LongType()),
    *[StructField(c, DecimalType(38, 0)) for c in ("sx", "sy", "sxx", "syy", "sxy")],
])
_SAFE_INT64 = 2 ** 62


def _block_pair_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise-complete sums for the pairs (a < b) one (year, block pair) group owns.

    A group of two different blocks owns only the pairs across them; pairs inside a
    block belong to that block's own group, so no pair is counted twice.
    """
    wide = pdf.pivot_table(index="date", columns="currency", values="x", aggfunc="first")
    names = np.array(wide.columns, dtype=object)
    block_of = pdf.groupby("currency")["blk"].first().reindex(wide.columns).to_numpy()
    present = wide.notna().to_numpy(dtype=np.int64)
    # Values are exact integers of 1e-4 units; integer products keep every sum exact.
    # int64 is used only when no sum can overflow; otherwise Python integers are.
    x = wide.fillna(0).to_numpy(dtype=np.int64)
    peak = int(np.abs(x).max()) if x.size else 0
    if peak * peak * max(len(x), 1) >= _SAFE_INT64:
        x = x.astype(object)
        present = present.astype(object)
    n = present.T @ present
    sx = x.T @ present           # sum of a's values on dates where b is present
    sxx = (x * x).T @ present
    sxy = x.T @ x
    ia, ib = np.nonzero(n > 0)
    keep = names[ia] < names[ib]
    if pdf["blk_a"].iat[0] != pdf["blk_b"].iat[0]:
        keep &= block_of[ia] != block_of[ib]
    ia, ib = ia[keep], ib[keep]
    def exact(values) -> list:
        return [Decimal(int(v)) for v in values]

    return pd.DataFrame({
        "currency_a": names[ia], "currency_b": names[ib],
        "n_days": n[ia, ib].astype(np.int64),
        "sx": exact(sx[ia, ib]), "sy": exact(sx[ib, ia]), "sxx": exact(sxx[ia, ib]),
        "syy": exact(sxx[ib, ia]), "sxy": exact(sxy[ia, ib]),
    })


def _pairs_of_extreme_series(changes: DataFrame, extreme: DataFrame) -> DataFrame:
    """Correlations, in doubles, of each series in ``extreme`` with every other one."""
    known = changes.filter("change_pct is not null")
    own = known.join(extreme, "currency").select("date", F.col("currency").alias("own"), F.col("change_pct").alias("x_pct"))
    others = (known.join(extreme.withColumn("also", F.lit(True)), "currency", "left")
              .select("date", F.col("currency").alias("other"), F.col("change_pct").alias("y_pct"), "also"))
    # Two extreme series meet twice; one of the two pairs is enough.
    return (own.join(others, "date").filter("own < other or own > other and also is null")
            .groupBy(F.least("own", "other").alias("currency_a"), F.greatest("own", "other").alias("currency_b"))
            .agg(_double_correlation().alias("correlation"), F.count(F.lit(1)).alias("n_days")))


def correlation_matrix(changes: DataFrame, series_per_block: int = 256,
                       n_series: int | None = None) -> DataFrame:
    """Pearson correlation of every unordered pair of series over their shared dates.

    Instead of a self-join on date (which would emit every pair of series for every
    date), the changes are cut into (calendar year x series block pair) groups of
    bounded size; each group computes pairwise sums with one matrix product and
    emits one row per pair. The sums are added up per pair, and the correlation is
    formed from them exactly as for :func:`anchor_correlation`. Only series with a change
    too large for exact sums are joined with the others by date.
    """
    extreme = (changes.filter(F.col("change_pct").isNotNull() & scaled_long(F.col("change_pct"), CHANGE_PLACES).isNull())
               .select("currency").distinct())
    if not extreme.isEmpty():
        usual = correlation_matrix(changes.join(extreme, "currency", "left_anti"), series_per_block, n_series)
        return usual.unionByName(_pairs_of_extreme_series(changes, extreme))
    if n_series is None:
        n_series = changes.select("currency").distinct().count()
    n_blocks = max(1, -(-n_series // series_per_block))
    x = changes.select("currency", "date",
                       scaled_long(F.col("change_pct"), CHANGE_PLACES).alias("x"),
                       F.year("date").alias("year"),
                       F.pmod(F.xxhash64("currency"), F.lit(n_blocks)).alias("blk")).filter("x is not null")
    # Each row joins every block pair that contains its block: n_blocks copies.
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
    replicated = (x.select("*", other.alias("other"))
                  .select("currency", "date", "x", "year", "blk",
                          F.least("blk", "other").alias("blk_a"),
                          F.greatest("blk", "other").alias("blk_b")))
    stats = (replicated.groupBy("year", "blk_a", "blk_b")
             .applyInPandas(_block_pair_stats, _PAIR_STATS))
    totals = stats.groupBy("currency_a", "currency_b").agg(
        F.sum("n_days").alias("n_days"),
        *[F.sum(c).alias(c) for c in ("sx", "sy", "sxx", "syy", "sxy")])
    return totals.select("currency_a", "currency_b", _correlation_value(), "n_days")


def dollar_index(changes: DataFrame) -> DataFrame:
    """Broad strength of the dollar: an index of all series, each weighing the same on every date.

    A date's factor is the geometric mean of ``rate / prev_rate``; the level is 100 times the product of all factors
    so far, so it rises as the dollar does. The running product sees one row a date.
    """
    ratio = F.col("rate") / F.col("prev_rate")
    days = changes.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_currencies"), F.count_if(ratio > 1).alias("n_weaker"), F.avg(F.log(ratio)).alias("step"))
    level = F.exp(F.sum("step").over(Window.orderBy("date"))) * 100
    return days.select("date", "n_currencies", "n_weaker", level.alias("index_level"))


def depreciation_episodes(facts: DataFrame) -> DataFrame:
    """Every stretch in which a series was weaker than its strongest level so far.

    A stretch starts after the fact with the lowest rate so far and ends before the next fact at or below that rate;
    ``recovered_date`` is that fact's date, NULL while there is none. One shuffle, by series.
    """
    by_date = _by_series()
    lowest = F.min("rate").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    marked = (facts.select("currency", "date", "rate", F.coalesce(F.col("rate") > lowest, F.lit(False)).alias("under"))
              .withColumn("low_no", F.count_if(~F.col("under")).over(by_date)))
    # Each group is one low and the weaker facts that follow it.
    highest = F.max(F.when(F.col("under"), F.struct("rate", (-F.unix_date("date")).alias("earliest"))))
    groups = marked.groupBy("currency", "low_no").agg(
        F.min("date").alias("low_date"), F.min("rate").alias("low_rate"), highest.alias("peak"),
        F.count_if("under").alias("n_facts"))
    next_low = F.lead("low_date").over(Window.partitionBy("currency").orderBy("low_no"))
    return (groups.withColumn("recovered_date", next_low).filter("n_facts > 0")
            .select("currency", "low_date", "low_rate", F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"),
                    F.col("peak.rate").alias("peak_rate"),
                    ((F.col("peak.rate") - F.col("low_rate")) / F.col("low_rate") * 100).alias("rise_pct"),
                    "n_facts", "recovered_date"))
