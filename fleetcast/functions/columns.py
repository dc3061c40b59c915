"""Scalar column helpers: null handling, exact fixed-point levels, time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pool name given to rows whose GPU type is missing.
DEFAULT_POOL = "MISC"

# Measures carry two decimals; levels are accumulated as whole hundredths so
# running sums are exact and closed intervals return to exactly zero.
CENTS_PER_UNIT = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so comparisons such as ``x > 0`` treat it as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def pool_or_default(c: Column | str, default: str = DEFAULT_POOL) -> Column:
    """Replace a missing pool with the default pool name."""
    return F.coalesce(_col(c), F.lit(default))


def cents(c: Column | str) -> Column:
    """A two-decimal measure as an exact whole number of hundredths (bigint)."""
    return F.round(_col(c) * CENTS_PER_UNIT).cast("bigint")


def from_cents(c: Column | str, unit: float = 100.0) -> Column:
    """Hundredths of a percent back to a double in the given unit, with one division.

    With ``unit=100`` a level in hundredths of a percent becomes GPUs.
    """
    return _col(c).cast("double") / F.lit(float(CENTS_PER_UNIT * unit))


def local_wall_clock(epoch_seconds: Column | str, tz: str) -> Column:
    """Epoch seconds as a wall-clock ``TIMESTAMP_NTZ`` in the given zone.

    Built from an NTZ epoch so the session time zone never enters.
    """
    secs = _col(epoch_seconds).cast("bigint")
    utc = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def shortage(actual: Column | str, forecast: Column | str) -> Column:
    """GPUs missing when demand exceeds the forecast: ``max(0, actual - forecast)``.

    NULL when either side is NULL, so a missing value is never priced as zero.
    """
    a, f = _col(actual), _col(forecast)
    return F.when(a.isNotNull() & f.isNotNull(), F.greatest(F.lit(0.0), a - f))


def waste(actual: Column | str, forecast: Column | str) -> Column:
    """GPUs provisioned but unused: ``max(0, forecast - actual)``; NULL-propagating."""
    a, f = _col(actual), _col(forecast)
    return F.when(a.isNotNull() & f.isNotNull(), F.greatest(F.lit(0.0), f - a))


def ordered_sum(c: Column | str) -> Column:
    """Aggregate: the sum of a group's non-null values added in ascending order.

    The total is then the same whatever the partitioning or row order. It
    gathers the group's values, so use it only where groups are bounded
    (pools, half hours, weeks).
    """
    return F.aggregate(F.array_sort(F.collect_list(_col(c))), F.lit(0.0), lambda acc, x: acc + x)
