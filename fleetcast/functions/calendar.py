"""Calendar features of a half-hour bin in the cluster's local time."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcast.functions.columns import local_wall_clock

# The cluster's zone: UTC+8 all year.
CLUSTER_TZ = "Asia/Shanghai"


def _angle(epoch_seconds: Column | str, tz: str) -> Column:
    local = local_wall_clock(epoch_seconds, tz)
    fractional_hour = F.hour(local) + F.minute(local) / F.lit(60.0)
    return F.lit(2 * math.pi) * fractional_hour / F.lit(24.0)


def hour_sin(epoch_seconds: Column | str, tz: str = CLUSTER_TZ) -> Column:
    """``sin(2 pi (hour + minute / 60) / 24)`` of the local time."""
    return F.sin(_angle(epoch_seconds, tz))


def hour_cos(epoch_seconds: Column | str, tz: str = CLUSTER_TZ) -> Column:
    """``cos(2 pi (hour + minute / 60) / 24)`` of the local time."""
    return F.cos(_angle(epoch_seconds, tz))


def day_of_week(epoch_seconds: Column | str, tz: str = CLUSTER_TZ) -> Column:
    """Local weekday, Monday 0 through Sunday 6."""
    return F.weekday(local_wall_clock(epoch_seconds, tz)).cast("int")
