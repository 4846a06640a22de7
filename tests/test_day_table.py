"""Tables whose days are replaced whole: the hourly rollup and the cleanup of readings."""

import datetime as dt
import os
from decimal import Decimal
from thermofleet.plans.day_table import live_days, read_days
from thermofleet.plans.rollup_table import KEY, merge_hourly_rollup, read_hourly_rollup
from thermofleet.schemas import SENSOR_READINGS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """(id, hours after T0, temperature) as readings of two devices."""
    return spark.createDataFrame([(i, i % 2, Decimal(t), Decimal("50"), None, None, T0 + dt.timedelta(hours=h), T0, False)
                                  for i, h, t in rows], SENSOR_READINGS)


def test_rollup_stores_one_row_per_hour_and_touches_only_its_days(spark, scratch):
    assert merge_hourly_rollup(spark, readings(spark, []), scratch) == 0 and read_hourly_rollup(spark, scratch) is None
    merge_hourly_rollup(spark, readings(spark, [(2, 0, "10.00"), (4, 0.5, "20.01"), (6, 30, "5.00")]), scratch)
    before, _ = live_days(spark, scratch)
    run = readings(spark, [(8, 0.7, "30.00"), (9, 1, "1.00")])
    assert merge_hourly_rollup(spark, run, scratch) == 2 and merge_hourly_rollup(spark, run, scratch) == 0
    after, mark = live_days(spark, scratch)
    assert mark == 9 and [d for d in before if before[d] != after[d]] == [T0.date()]
    stored = read_days(spark, scratch)
    assert stored.count() == stored.select(*KEY).distinct().count() == 3
    rollup = {(r.device_id, r.bucket_start.day, r.bucket_start.hour): r for r in read_hourly_rollup(spark, scratch).collect()}
    first = rollup[0, 1, 0]
    assert first.reading_count == 3 and first.avg_temperature == 60.01 / 3 and first.max_temperature == 30
    assert read_hourly_rollup(spark, scratch, [T0.date()]).count() == 2
