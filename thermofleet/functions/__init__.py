"""Column expressions shared by the operators. All are built-in Spark expressions."""

from thermofleet.functions.core import (
    as_instant, exact_mean, mean_of, cents_sum, liveness, local_day, local_time, sensor_error,
    in_types, measure_for, seconds_between, with_date_bounds,
)

__all__ = [
    "as_instant", "exact_mean", "mean_of", "cents_sum", "liveness", "local_day", "local_time",
    "sensor_error", "in_types", "measure_for", "seconds_between", "with_date_bounds",
]
