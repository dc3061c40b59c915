"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fleetcast.functions.columns import (
    cents,
    from_cents,
    local_wall_clock,
    nan_to_null,
    ordered_sum,
    pool_or_default,
    shortage,
    waste,
)
from fleetcast.functions.calendar import day_of_week, hour_cos, hour_sin

__all__ = [
    "cents",
    "from_cents",
    "local_wall_clock",
    "nan_to_null",
    "ordered_sum",
    "pool_or_default",
    "shortage",
    "waste",
    "day_of_week",
    "hour_cos",
    "hour_sin",
]
