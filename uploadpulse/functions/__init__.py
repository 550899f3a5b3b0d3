"""Column expressions shared by the operators."""

from uploadpulse.functions.time import (
    NS_PER_DAY, NS_PER_SECOND, US_PER_SECOND, day_of_micros, day_start_ns, elapsed_seconds, floor_div,
    from_nanos, int_div, month_start_ns, partition_key, shift_time, time_bucket, to_nanos, utc_day,
)

__all__ = [
    "NS_PER_DAY", "NS_PER_SECOND", "US_PER_SECOND", "day_of_micros", "day_start_ns",
    "elapsed_seconds", "floor_div", "from_nanos", "int_div", "month_start_ns",
    "partition_key", "shift_time", "time_bucket", "to_nanos", "utc_day",
]
