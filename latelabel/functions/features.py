"""Feature expressions computed from a pick-up row.

The hour terms use the constant 3.1415 for pi, as the served features always
have; models trained on logged features expect exactly these values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value of pi used by the hour-of-day encoding.
PI_APPROX = 3.1415

# Names of the model features, in the order models see them.
FEATURE_NAMES = [
    "passenger_count",
    "is_weekend",
    "l1_distance",
    "avg_speed_by_hour",
    "hour_cos",
    "hour_sin",
]


def pick_up_hour(pick_up_at: Column) -> Column:
    """Whole hour 0-23 of the pick-up time in UTC."""
    return F.hour(pick_up_at)


def _angle(hour: Column, pi: float) -> Column:
    return F.lit(2.0 * pi) * hour.cast("double") / F.lit(24.0)


def hour_cos(hour: Column, pi: float = PI_APPROX) -> Column:
    return F.cos(_angle(hour, pi))


def hour_sin(hour: Column, pi: float = PI_APPROX) -> Column:
    return F.sin(_angle(hour, pi))


def l1_distance(
    pick_up_longitude: Column,
    pick_up_latitude: Column,
    drop_off_longitude: Column,
    drop_off_latitude: Column,
) -> Column:
    """Manhattan distance in degrees; NULL when any coordinate is NULL."""
    return F.abs(pick_up_longitude - drop_off_longitude) + F.abs(
        pick_up_latitude - drop_off_latitude
    )


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday (ISO weekday 6 or 7) in UTC."""
    return (F.weekday(ts) + F.lit(1)).isin(6, 7)
