"""Exact rounding and statistics helpers.

Rates and changes are stored as doubles rounded to a fixed number of places. Means
and correlations over such values are computed on their scaled integer form, so a
result does not depend on summation order or partition count, and rounding of the
final value is exactly "half away from zero".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def round_half_away(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties away from zero (Spark's HALF_UP)."""
    return F.round(col, places)


def scaled_long(col: Column, places: int) -> Column:
    """The value as an exact integer count of 10**-places units (value must already be rounded).

    NULL beyond 10**16 units: sums of squares of such values would leave decimal(38,0).
    """
    units = F.round(col * (10 ** places))
    return F.when(F.abs(units) <= 1e16, units).cast("long")


def scaled_decimal(col: Column, places: int) -> Column:
    """Like :func:`scaled_long`, for sums of plain values: exact up to 10**30 units, NULL beyond."""
    units = F.round(col * (10 ** places))
    return F.when(F.abs(units) <= 1e30, units).cast("decimal(38,0)")


def half_away_ratio(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half away from zero, computed exactly.

    ``num`` and ``den`` are integral (long or decimal(38,0)); ``den`` must be positive.
    """
    num_d = num.cast("decimal(38,0)")
    den_d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(num_d) * 2 + den_d, den_d * 2)
    return F.when(num_d < 0, -q).otherwise(q)


def _mean_from_units(total: Column, count: Column, in_places: int, out_places: int) -> Column:
    shift = 10 ** (in_places - out_places)
    q = half_away_ratio(total, count * shift)
    return F.when(count > 0, q.cast("double") / (10 ** out_places))


def exact_mean(col: Column, in_places: int, out_places: int) -> Column:
    """Aggregate: mean of values held to ``in_places`` decimals, rounded to ``out_places``.

    The sum is taken over exact integers (decimal(38,0)), then divided and rounded
    half away from zero in integer arithmetic.
    """
    units = scaled_decimal(col, in_places)
    return _mean_from_units(F.sum(units), F.count(units), in_places, out_places)


def exact_window_mean(col: Column, window: WindowSpec, in_places: int, out_places: int) -> Column:
    """Window counterpart of :func:`exact_mean` over the frame of ``window``."""
    units = scaled_decimal(col, in_places)
    return _mean_from_units(F.sum(units).over(window), F.count(units).over(window),
                            in_places, out_places)


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                      sxy: Column) -> Column:
    """Pearson correlation from exact integer sums over paired observations.

    Numerator and variances are formed in decimal(38,0) so a constant series gives an
    exact zero variance; the result is NULL with fewer than two pairs or a zero variance.
    """
    d = "decimal(38,0)"
    n_, sx_, sy_ = n.cast(d), sx.cast(d), sy.cast(d)
    cov = n_ * sxy.cast(d) - sx_ * sy_
    vx = n_ * sxx.cast(d) - sx_ * sx_
    vy = n_ * syy.cast(d) - sy_ * sy_
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)
