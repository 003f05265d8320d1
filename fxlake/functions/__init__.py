"""Column-expression helpers shared by the operators. All run inside the JVM."""

from fxlake.functions.dates import regime_of, strict_iso_date, utc_date
from fxlake.functions.numeric import (
    exact_mean,
    exact_window_mean,
    half_away_ratio,
    pearson_from_sums,
    round_half_away,
    scaled_long,
)

__all__ = [
    "exact_mean", "exact_window_mean", "half_away_ratio", "pearson_from_sums",
    "regime_of", "round_half_away", "scaled_long", "strict_iso_date", "utc_date",
]
