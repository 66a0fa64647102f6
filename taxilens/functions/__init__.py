"""Column expressions built only from Spark's built-in functions."""

from taxilens.functions.columns import (
    count_where,
    duration_minutes,
    flag,
    pickup_date,
    pickup_hour,
    pickup_month,
    share_where,
    week_start,
    weekday_name,
)

__all__ = [
    "count_where",
    "duration_minutes",
    "flag",
    "pickup_date",
    "pickup_hour",
    "pickup_month",
    "share_where",
    "week_start",
    "weekday_name",
]
