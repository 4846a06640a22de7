"""Time-bucket history, per-device and fleet statistics over sensor readings.

Every aggregate is grouped on raw columns (device, truncated timestamp) so Spark runs
a partial aggregate before the shuffle; formatting of bucket labels happens after the
aggregate, once per group. Joins to the device dimension come after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thermofleet.functions import (
    as_instant, cents_sum, exact_mean, local_time, mean_of, sensor_error, with_date_bounds,
)
from thermofleet.operators.availability import offline_per_month

_BUCKET_FORMATS = {"minute": "yyyy-MM-dd HH:mm", "hour": "yyyy-MM-dd HH:00"}


def _measure_aggs(prefix: str = "") -> list:
    return [
        exact_mean("temperature").alias(f"{prefix}avg_temperature"),
        F.min("temperature").alias(f"{prefix}min_temperature"),
        F.max("temperature").alias(f"{prefix}max_temperature"),
        exact_mean("humidity").alias(f"{prefix}avg_humidity"),
        F.min("humidity").alias(f"{prefix}min_humidity"),
        F.max("humidity").alias(f"{prefix}max_humidity"),
    ]


def in_range(readings: DataFrame, start=None, end=None, column: str = "recorded_at") -> DataFrame:
    """Readings with ``column`` between start and end, both ends included (either may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= as_instant(start))
    if end is not None:
        cond = cond & (F.col(column) <= as_instant(end))
    if column == "recorded_at":
        readings = with_date_bounds(readings, start, end)
    return readings.filter(cond)


def for_devices(df: DataFrame, device_ids=None, column: str = "device_id") -> DataFrame:
    """Restrict to a list of device ids; ``None`` keeps every device."""
    return df if device_ids is None else df.filter(F.col(column).isin(list(device_ids)))


def reading_history(readings: DataFrame, start=None, end=None, interval: str = "hour",
                    tz: str = "UTC", device_ids=None, ordered: bool = True) -> DataFrame:
    """Per device and time bucket: mean, min and max of both measures and the reading count.

    ``interval`` is ``minute`` (bucket text ``yyyy-MM-dd HH:mm``), ``day`` (a local date in
    ``tz``) or anything else, which means hourly text ``yyyy-MM-dd HH:00``. The range
    includes both ends; empty buckets are absent. Every stored row counts, failed reads
    included (compose with :func:`thermofleet.operators.quality.without_sensor_errors`
    to leave them out).
    """
    df = for_devices(in_range(readings, start, end), device_ids)
    local = local_time("recorded_at", tz)
    if interval == "day":
        bucket = F.to_date(local)
    else:
        unit = "minute" if interval == "minute" else "hour"
        bucket = F.date_trunc(unit, local)
    out = (df.groupBy("device_id", bucket.alias("_bucket"))
           .agg(*_measure_aggs(), F.count(F.lit(1)).alias("reading_count")))
    label = (F.col("_bucket") if interval == "day"
             else F.date_format("_bucket", _BUCKET_FORMATS.get(interval, _BUCKET_FORMATS["hour"])))
    out = out.select("device_id", label.alias("time_bucket"), "avg_temperature", "min_temperature",
                     "max_temperature", "avg_humidity", "min_humidity", "max_humidity",
                     "reading_count")
    return out.orderBy("device_id", "time_bucket") if ordered else out


def clean_history(readings: DataFrame, start=None, end=None, interval: str = "hour",
                  tz: str = "UTC", device_ids=None) -> DataFrame:
    """History for charts: readings outside the sensor's physical range are left out."""
    return reading_history(readings.filter(~sensor_error()), start, end, interval, tz, device_ids)


def device_stats(readings: DataFrame, devices: DataFrame, since=None, device_ids=None, period: str | None = None,
                 as_of=None) -> DataFrame:
    """Per device in ``devices``: count, means, extremes and mean battery since ``since``
    (or over ``period`` before ``as_of``, as in :func:`time_range`).

    The window is ``recorded_at >= since`` with no upper bound (future-dated rows count).
    Devices without readings get a count of 0 and null statistics.
    """
    if since is None:
        since = as_instant(as_of) - F.make_dt_interval(secs=F.lit(PERIODS.get(period, PERIODS["24h"])))
    recent = for_devices(with_date_bounds(readings, since).filter(F.col("recorded_at") >= as_instant(since)),
                         device_ids)
    stats = (recent.groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("total_readings"), *_measure_aggs(),
                  exact_mean("battery_level").alias("avg_battery")))
    base = for_devices(devices.select(F.col("id").alias("device_id")), device_ids)
    return (base.join(stats, "device_id", "left")
            .select("device_id", F.coalesce("total_readings", F.lit(0)).alias("total_readings"),
                    "avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
                    "min_humidity", "max_humidity", "avg_battery"))


def lifetime_stats(readings: DataFrame, devices: DataFrame, device_ids=None) -> DataFrame:
    """All-time count, first and last reading time and means per device in ``devices``."""
    stats = (for_devices(readings, device_ids).groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("total_readings"),
                  F.min("recorded_at").alias("first_reading"),
                  F.max("recorded_at").alias("last_reading"),
                  exact_mean("temperature").alias("avg_temperature"),
                  exact_mean("humidity").alias("avg_humidity")))
    base = for_devices(devices.select(F.col("id").alias("device_id")), device_ids)
    return (base.join(stats, "device_id", "left")
            .select("device_id", F.coalesce("total_readings", F.lit(0)).alias("total_readings"),
                    "first_reading", "last_reading", "avg_temperature", "avg_humidity"))


def _owned_partials(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Per-device partial sums (count, hundredths sums) joined to the device's owner."""
    per_device = (readings.groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       cents_sum("temperature").alias("t_cents"), F.count("temperature").alias("t_n"),
                       cents_sum("humidity").alias("h_cents"), F.count("humidity").alias("h_n")))
    return devices.select(F.col("id").alias("device_id"), "user_id").join(per_device, "device_id", "left")


def fleet_stats(readings: DataFrame, devices: DataFrame, since) -> DataFrame:
    """One row: all devices (silent and deleted included), their readings since ``since``
    and reading-weighted means of both measures."""
    recent = with_date_bounds(readings, since).filter(F.col("recorded_at") >= as_instant(since))
    parts = _owned_partials(recent, devices)
    return parts.agg(
        F.count(F.lit(1)).alias("total_devices"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_readings"),
        mean_of(F.sum("t_cents"), F.sum("t_n")).alias("avg_temperature"),
        mean_of(F.sum("h_cents"), F.sum("h_n")).alias("avg_humidity"),
    )


def fleet_stats_per_user(readings: DataFrame, devices: DataFrame, users: DataFrame, since) -> DataFrame:
    """fleet_stats as each active user sees it: admins see every device, viewers their own.

    One ``rollup`` over per-device partials yields every owner's totals and the fleet
    total in a single aggregation; each user then joins to the row of their scope.
    """
    recent = with_date_bounds(readings, since).filter(F.col("recorded_at") >= as_instant(since))
    parts = _owned_partials(recent, devices)
    scopes = (parts.rollup("user_id")
              .agg(F.count(F.lit(1)).alias("total_devices"),
                   F.coalesce(F.sum("n"), F.lit(0)).alias("total_readings"),
                   mean_of(F.sum("t_cents"), F.sum("t_n")).alias("avg_temperature"),
                   mean_of(F.sum("h_cents"), F.sum("h_n")).alias("avg_humidity"),
                   F.grouping("user_id").alias("_all"))
              .filter((F.col("_all") == 1) | F.col("user_id").isNotNull())
              .select(F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("user_id").cast("string"))
                      .alias("_scope"), "total_devices", "total_readings", "avg_temperature",
                      "avg_humidity"))
    viewers = (users.filter(F.col("is_active"))
               .select(F.col("id").alias("user_id"),
                       F.when(F.col("role") == "admin", F.lit("all"))
                       .otherwise(F.col("id").cast("string")).alias("_scope")))
    return (viewers.join(scopes, "_scope", "left")
            .select("user_id", F.coalesce("total_devices", F.lit(0)).alias("total_devices"),
                    F.coalesce("total_readings", F.lit(0)).alias("total_readings"),
                    "avg_temperature", "avg_humidity"))


def _recent_readings(readings: DataFrame, as_of, hours: int) -> DataFrame:
    cutoff = as_instant(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return with_date_bounds(readings, cutoff).filter(F.col("recorded_at") > cutoff)


def recent_summary(readings: DataFrame, devices: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Dashboard summary over readings strictly newer than as_of minus ``hours``:
    devices with data, both means and the latest reading time (0 and nulls if none)."""
    known = devices.select(F.col("id").alias("device_id"))
    recent = _recent_readings(readings, as_of, hours).join(known, "device_id", "left_semi")
    return recent.agg(F.count_distinct("device_id").alias("devices_with_data"),
                      exact_mean("temperature").alias("avg_temperature"),
                      exact_mean("humidity").alias("avg_humidity"),
                      F.max("recorded_at").alias("last_reading_time"))


def recent_summary_per_user(readings: DataFrame, devices: DataFrame, users: DataFrame, as_of,
                            hours: int = 24) -> DataFrame:
    """recent_summary for every user over the devices they own, in one pass."""
    recent = _recent_readings(readings, as_of, hours)
    per_device = (recent.groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       cents_sum("temperature").alias("t_cents"), F.count("temperature").alias("t_n"),
                       cents_sum("humidity").alias("h_cents"), F.count("humidity").alias("h_n"),
                       F.max("recorded_at").alias("last")))
    per_user = (devices.select(F.col("id").alias("device_id"), "user_id")
                .join(per_device, "device_id")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("devices_with_data"),
                     mean_of(F.sum("t_cents"), F.sum("t_n")).alias("avg_temperature"),
                     mean_of(F.sum("h_cents"), F.sum("h_n")).alias("avg_humidity"),
                     F.max("last").alias("last_reading_time")))
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("devices_with_data", F.lit(0)).alias("devices_with_data"),
                    "avg_temperature", "avg_humidity", "last_reading_time"))


def compare_devices(readings: DataFrame, device_ids, start, end) -> DataFrame:
    """Hourly means of up to five devices side by side: columns ``t_<id>`` and ``h_<id>``.

    A conditional aggregate per device (what ``pivot`` plans to) in one pass; hours in
    which none of the devices report are absent.
    """
    ids = list(device_ids)
    if not 1 <= len(ids) <= 5:
        raise ValueError("compare between one and five devices")
    df = for_devices(in_range(readings, start, end), ids)
    aggs = []
    for d in ids:
        mine = F.col("device_id") == F.lit(d)
        aggs.append(exact_mean(F.when(mine, F.col("temperature"))).alias(f"t_{d}"))
        aggs.append(exact_mean(F.when(mine, F.col("humidity"))).alias(f"h_{d}"))
    return (df.groupBy(F.date_trunc("hour", "recorded_at").alias("time_bucket")).agg(*aggs)
            .orderBy("time_bucket"))


def daily_percentiles(readings: DataFrame, start, end, accuracy: int = 1_000) -> DataFrame:
    """Approximate daily median and 95th percentile of valid temperatures per device.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n/accuracy), so a hot device costs no more memory than a quiet one.
    """
    df = with_date_bounds(readings, start, end).filter(
        (F.col("recorded_at") >= as_instant(start)) & (F.col("recorded_at") < as_instant(end))
        & F.col("temperature").between(-40, 80))
    q = F.percentile_approx(F.col("temperature").cast("double"), [0.5, 0.95], accuracy)
    return (df.groupBy("device_id", F.to_date("recorded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("device_id", "day", "readings", F.col("_q")[0].alias("p50_temperature"),
                    F.col("_q")[1].alias("p95_temperature")))


def distinct_devices_daily(readings: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of reporting devices and the exact reading count."""
    df = with_date_bounds(readings, start, end).filter(
        (F.col("recorded_at") >= as_instant(start)) & (F.col("recorded_at") < as_instant(end)))
    return (df.groupBy(F.to_date("recorded_at").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"),
                 F.count(F.lit(1)).alias("readings")))


PERIODS = {"1h": 3600, "24h": 86_400, "7d": 7 * 86_400, "30d": 30 * 86_400}


def time_range(df: DataFrame, as_of, start=None, end=None, period: str | None = None,
               column: str = "recorded_at") -> DataFrame:
    """The dashboard's two time filters.

    With ``period`` (``1h``, ``24h``, ``7d``, ``30d``; anything else means ``24h``):
    ``column >= as_of - period`` with no upper bound. Otherwise an explicit range with
    both ends included, defaulting to the last 24 hours before ``as_of``.
    """
    now = as_instant(as_of)
    if period is not None:
        secs = PERIODS.get(period, PERIODS["24h"])
        lo = now - F.make_dt_interval(secs=F.lit(secs))
        if column == "recorded_at":
            df = with_date_bounds(df, lo)
        return df.filter(F.col(column) >= lo)
    lo = as_instant(start) if start is not None else now - F.make_dt_interval(hours=F.lit(24))
    hi = as_instant(end) if end is not None else now
    if column == "recorded_at":
        df = with_date_bounds(df, lo, hi)
    return df.filter(F.col(column).between(lo, hi))


def monthly_device_report(devices: DataFrame, readings: DataFrame, history: DataFrame, as_of, months: list[str],
                          tz: str = "UTC") -> DataFrame:
    """Per device and local month: climate without sensor errors, alerts fired and seconds offline.

    ``months`` are first days (``yyyy-MM-01``) of consecutive months in ``tz``. Every device has
    a row for each. Errors are counted, and left out of all other figures.
    """
    first, last = F.lit(months[0]).cast("date"), F.lit(months[-1]).cast("date")
    month = lambda ts: F.trunc(local_time(ts, tz), "month")
    failed = F.coalesce(sensor_error(), F.lit(False))
    good = [F.when(~failed, F.col(c)).alias(c) for c in ("temperature", "humidity")]
    climate = (readings.select("device_id", month("recorded_at").alias("month"), failed.alias("_failed"), *good)
               .filter(F.col("month").between(first, last)).groupBy("device_id", "month")
               .agg(F.count_if(~F.col("_failed")).alias("readings"), F.count_if("_failed").alias("sensor_errors"), *_measure_aggs()))
    fired = (history.select("device_id", month("triggered_at").alias("month")).filter(F.col("month").between(first, last))
             .groupBy("device_id", "month").agg(F.count(F.lit(1)).alias("alerts_fired")))
    grid = devices.select(F.col("id").alias("device_id"), F.explode(F.array(*[F.lit(m).cast("date") for m in months])).alias("month"),
                          "device_name", "location")
    key = ["device_id", "month"]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "sensor_errors", "alerts_fired")]
    return (grid.join(climate, key, "left").join(fired, key, "left")
            .join(offline_per_month(readings, as_of, months, tz), key, "left")
            .select(*key, "device_name", "location", *counts[:2], "avg_temperature", "min_temperature", "max_temperature",
                    "avg_humidity", "min_humidity", "max_humidity", counts[2], "offline_s"))
