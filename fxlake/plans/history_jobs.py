"""Jobs over the landed daily-rate lines: raw loads, facts, marts and their profiles.

Every job takes ``(spark, data_dir)`` and optional parameters and reads the landed
tables ``fx_history_rows`` and ``fx_labels`` of ``data_dir``. Jobs with a ``root``
parameter replace their table of the lake under that folder (a new one by default) and
return it read back; all others return a lazy DataFrame. The jobs share one definition
of facts and daily changes, so a mart is always derived exactly as the refresh derives it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import (
    BACKFILL_START, INCREMENTAL_DATES, RunContext,
)
from fxlake.functions.dates import strict_iso_date
from fxlake.operators import facts as facts_ops
from fxlake.operators import normalize, quality, series
from fxlake.sources import sinks, tables

log = logging.getLogger("fxlake")


def _run(run: RunContext | None) -> RunContext:
    return run or RunContext()


def valid_lines(spark: SparkSession, data_dir: str,
                start: dt.date | None = BACKFILL_START) -> DataFrame:
    """Cleaned landed lines with their landing time (the input of every history job)."""
    return normalize.valid_history_lines(tables.history_lines(spark, data_dir),
                                         tables.labels(spark, data_dir), start)


def raw_history(spark: SparkSession, data_dir: str, run: RunContext | None = None,
                start: dt.date = BACKFILL_START) -> DataFrame:
    """Raw-history rows from ``start``: cleaned, mapped, per USD, with lineage. Nothing is written."""
    return normalize.load_history_rows(tables.history_lines(spark, data_dir),
                                       tables.labels(spark, data_dir), _run(run), start=start)


def _replace_raw_history(rows: DataFrame, root: str | None) -> DataFrame:
    """Replace the raw history table, by month. Without rows the run stops and the old table stays."""
    return sinks.replace_table(quality.require_rows(rows, "history load"), "raw_history", root, ("year_month",))


def _log_coverage(lines: DataFrame, labels: DataFrame) -> None:
    for row in quality.coverage_audit(lines, labels).toLocalIterator():  # a dirty source can have any number of labels
        log.warning("%s label: %s", row["kind"], row["label"])


def load_history_backfill(spark: SparkSession, data_dir: str, run: RunContext | None = None,
                          start: dt.date = BACKFILL_START, root: str | None = None) -> DataFrame:
    """Load all landed lines from ``start`` into the raw history table.

    Logs the labels without a mapping and the expected labels that no line has.
    """
    loaded = _replace_raw_history(raw_history(spark, data_dir, run, start), root)
    _log_coverage(tables.history_lines(spark, data_dir), tables.labels(spark, data_dir))
    return loaded


def load_history_files(spark: SparkSession, folder: str, labels: DataFrame, run: RunContext | None = None,
                       start: dt.date = BACKFILL_START, root: str | None = None) -> DataFrame:
    """Load a folder of headed daily-rate CSV files into a raw history table, partitioned by month.

    Keeps and converts lines as :func:`load_history_backfill` does. Stops before writing if no line survives. Logs
    the labels without a mapping, the expected labels that no file has, and files that lack a needed column.
    """
    lines = tables.history_files(spark, folder)
    for row in tables.history_layouts(spark, folder).filter("size(missing_columns) > 0").toLocalIterator():
        log.warning("%s has no column %s and is left out", row["landing_file"], ", ".join(row["missing_columns"]))
    loaded = _replace_raw_history(normalize.load_history_rows(lines, labels, _run(run), start=start), root)
    _log_coverage(lines, labels)
    return loaded


def load_mixed_layouts(spark: SparkSession, folder: str, labels: DataFrame, run: RunContext | None = None,
                       start: dt.date = BACKFILL_START, root: str | None = None) -> DataFrame:
    """Load a folder of daily-rate CSV files as :func:`load_history_files` does, and report every file.

    One row per file: its name, the needed columns its first line lacks, and how many rows it added. A file that lacks one is set
    aside whole, without stopping the others.
    """
    load_history_files(spark, folder, labels, run, start, root)
    loaded = (normalize.valid_history_lines(tables.history_files(spark, folder), labels, start)
              .groupBy("landing_file").agg(F.count(F.lit(1)).alias("n_loaded")))
    return tables.history_layouts(spark, folder).join(loaded, "landing_file", "left").select(
        F.substring_index("landing_file", "/", -1).alias("file_name"), "missing_columns", F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"))


def daily_load_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write what each landing day brought: lines, kept lines, facts added, revisions ignored, and the dates covered."""
    lines, labels = tables.history_lines(spark, data_dir), tables.labels(spark, data_dir)
    return sinks.replace_table(quality.load_log(normalize.classify_history_lines(lines, labels)), "load_log", root)


def load_history_incremental(spark: SparkSession, data_dir: str, run: RunContext | None = None,
                             n_dates: int = INCREMENTAL_DATES, root: str | None = None) -> DataFrame:
    """Load the latest ``n_dates`` distinct dates into the raw history table and log their range."""
    rows = normalize.load_history_rows(tables.history_lines(spark, data_dir), tables.labels(spark, data_dir),
                                       _run(run), start=None, last_dates=n_dates)
    loaded = _replace_raw_history(rows, root)
    log.info("loaded dates %s to %s", *loaded.agg(F.min("date"), F.max("date")).first())
    return loaded


def rejected_lines_quarantine(spark: SparkSession, data_dir: str,
                              start: dt.date = BACKFILL_START, root: str | None = None) -> DataFrame:
    """Write every landed line the backfill load drops, with the first reason that applies."""
    rejected = normalize.rejected_history_lines(tables.history_lines(spark, data_dir),
                                                tables.labels(spark, data_dir), start)
    return sinks.replace_table(rejected, "rejected_lines", root)


def conform_history_facts(spark: SparkSession, data_dir: str,
                          run: RunContext | None = None, root: str | None = None) -> DataFrame:
    """Write the fact table: one rate per (currency, date), latest landing wins, tagged by regime.

    Fails when no valid line exists, i.e. when the fact table would be empty; the check
    stops at the first valid line instead of building the table twice.
    """
    valid = valid_lines(spark, data_dir)
    quality.require_rows(valid.select("currency"), "fact table")
    return sinks.replace_table(facts_ops.conform_facts(valid, _run(run).run_time), "facts", root, ("currency",))


def replay_history_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table daily insert-only loads leave behind: the earliest landing wins per key."""
    return facts_ops.first_landed_facts(valid_lines(spark, data_dir))


def conformed_facts(spark: SparkSession, data_dir: str, run: RunContext | None = None) -> DataFrame:
    """The fact table as a lazy plan over the landed lines, for jobs that read only part of it."""
    return facts_ops.conform_facts(valid_lines(spark, data_dir), _run(run).run_time)


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' percentage change from its previous fact."""
    return series.daily_change(conformed_facts(spark, data_dir))


def _recent(spark, data_dir):
    facts = conformed_facts(spark, data_dir)
    return series.recent_window(series.daily_change(facts), facts)


def recent_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the recent summary mart. Per series: latest rate and statistics of the last 30 days of daily changes.

    Fails when the fact table would be empty.
    """
    quality.require_rows(valid_lines(spark, data_dir).select("currency"), "fact table")
    return sinks.replace_table(_summary(spark, data_dir), "recent_summary", root)


def _summary(spark, data_dir):
    return series.recent_summary(_recent(spark, data_dir))


def change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series ranked by recent mean change, lowest first."""
    return series.change_ranking(_summary(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the alerts mart: recent days on which the alert currency's change fell below the bound."""
    return sinks.replace_table(series.threshold_alerts(_recent(spark, data_dir)), "threshold_alerts", root)


def mart_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking, the alerts and the anchor correlations in reading order, to review a mart run."""
    facts = conformed_facts(spark, data_dir)
    changes = series.daily_change(facts)
    recent = series.recent_window(changes, facts)
    return series.mart_listing(series.change_ranking(series.recent_summary(recent)), series.threshold_alerts(recent),
                               series.anchor_correlation(changes))


def anchor_correlation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the correlation mart: each series' changes against the anchor's over all history."""
    return sinks.replace_table(series.anchor_correlation(daily_change(spark, data_dir)), "anchor_correlation", root)


def anchor_correlation_by_regime(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the regime correlation mart: correlation with the anchor within each market regime."""
    return sinks.replace_table(series.anchor_correlation_by_regime(daily_change(spark, data_dir)),
                               "anchor_correlation_by_regime", root, ("regime",))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of series over their shared dates."""
    return series.correlation_matrix(daily_change(spark, data_dir))


def regime_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the regime summary mart: statistics of daily changes per series and market regime."""
    return sinks.replace_table(series.regime_summary(daily_change(spark, data_dir)), "regime_summary", root, ("regime",))


def rolling_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rolling mart: 30-observation volatility and mean of daily changes."""
    return sinks.replace_table(series.rolling_stats(daily_change(spark, data_dir)), "rolling_stats", root, ("currency",))


def peak_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series' rolling volatility peaked in each regime."""
    return series.peak_rolling_volatility(series.rolling_stats(daily_change(spark, data_dir)))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' largest one-day rise and fall."""
    return series.extreme_days(daily_change(spark, data_dir))


def top_daily_moves(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The largest absolute daily changes over all series and history."""
    return series.top_daily_moves(daily_change(spark, data_dir), n)


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent direction of each series against USD."""
    return series.trend_label(_summary(spark, data_dir))


def volatility_leaderboard(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The series with the highest recent volatility."""
    return series.volatility_leaderboard(_summary(spark, data_dir), n)


def series_history(spark: SparkSession, data_dir: str, currency: str = "BRL") -> DataFrame:
    """One series' rate and rolling volatility in date order."""
    return series.series_history(series.rolling_stats(daily_change(spark, data_dir)), currency)


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' newest stored rate and its lag behind the newest fact."""
    return series.latest_quote(conformed_facts(spark, data_dir))


def regime_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate level of each series per regime, side by side."""
    return series.regime_level_pivot(conformed_facts(spark, data_dir))


def weekly_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate per series and Monday-starting week."""
    return series.resample_mean(conformed_facts(spark, data_dir), "week")


def yearly_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate per series and calendar year."""
    return series.resample_mean(conformed_facts(spark, data_dir), "year")


def cross_rate(spark: SparkSession, data_dir: str, pairs=None) -> DataFrame:
    """Cross rates between pairs of series from their USD rates on shared dates."""
    return series.cross_rate(conformed_facts(spark, data_dir), pairs)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weekdays and longest gap of each stored series."""
    return series.series_gaps(conformed_facts(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str, max_lag_days: int = 10) -> DataFrame:
    """Series that stopped well before the newest fact."""
    return series.stale_series(conformed_facts(spark, data_dir), max_lag_days)


def freshness_check(spark: SparkSession, data_dir: str, run: RunContext | None = None) -> DataFrame:
    """Has the source stalled, or are the loads behind?"""
    lines = tables.history_lines(spark, data_dir)
    return quality.freshness_check(lines.select(strict_iso_date(F.col("obs_date")).alias("date")),
                                   conformed_facts(spark, data_dir, run))


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source labels that map to nothing, and expected labels never delivered."""
    return quality.coverage_audit(tables.history_lines(spark, data_dir),
                                  tables.labels(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct series and dates, and date range of the loaded raw history."""
    return quality.volume_profile(raw_history(spark, data_dir))


def approx_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`volume_profile` with sketch-based distinct counts for very large histories."""
    return quality.volume_profile(raw_history(spark, data_dir), approximate=True)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, first and last date, mean rate."""
    return quality.series_profile(raw_history(spark, data_dir))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partitions the raw history holds."""
    return quality.partition_profile(raw_history(spark, data_dir))


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(currency, date) keys whose rate was revised by a later landing."""
    return quality.revision_report(valid_lines(spark, data_dir))


def duplicate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files delivered more than once."""
    return quality.duplicate_landing_files(tables.history_lines(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str, late_after_days: int = 10) -> DataFrame:
    """How late valid lines land, per series."""
    return quality.late_lines_report(valid_lines(spark, data_dir), late_after_days)


def dollar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dollar's broad strength on every date, from all series' daily changes."""
    return series.dollar_index(daily_change(spark, data_dir))


def depreciation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how long each currency fell from its strongest level, and when it recovered."""
    return series.depreciation_episodes(conformed_facts(spark, data_dir))


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of every rate with the period in which it was known, for backtests."""
    return facts_ops.fact_versions(valid_lines(spark, data_dir))


def review_suspect_rates(facts: DataFrame, root: str | None = None, factor: float = 1.25) -> DataFrame:
    """Write the facts that lie far from their neighbours to a review table."""
    return sinks.replace_table(quality.suspect_rates(facts, factor), "suspect_rates", root)
