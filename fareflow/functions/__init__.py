"""Column expressions shared by every report."""

from fareflow.functions.columns import (
    airport_label,
    day_type,
    hour_start,
    minute_boundaries,
    payment_label,
    pickup_hour,
    round_half_away,
    safe_divide,
    tip_percent,
    unguarded_tip_percent,
)
from fareflow.functions.predicates import is_valid_trip, reject_reason, valid_flag

__all__ = [
    "airport_label",
    "day_type",
    "hour_start",
    "is_valid_trip",
    "minute_boundaries",
    "payment_label",
    "pickup_hour",
    "reject_reason",
    "round_half_away",
    "safe_divide",
    "tip_percent",
    "unguarded_tip_percent",
    "valid_flag",
]
