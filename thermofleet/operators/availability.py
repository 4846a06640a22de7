"""Device availability: outages from arrival times and daily uptime.

A device is offline once ``timeout_s`` pass with nothing received. Arrivals are first
reduced to the earliest and latest arrival per device and bucket of ``timeout_s``
seconds (a partial aggregate, so a chatty device costs little), since a gap longer than
the timeout can only lie between one non-empty bucket's last arrival and the next
non-empty bucket's first. The ``lead`` that pairs them runs over this bucket summary,
whose size is bounded by time span, not by reading volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from thermofleet.functions import as_instant


def arrival_buckets(readings: DataFrame, timeout_s: int = 300) -> DataFrame:
    """Per device and bucket: first and last arrival (epoch microseconds)."""
    us = F.unix_micros("received_at")
    return (readings.filter(F.col("received_at").isNotNull())
            .groupBy("device_id", F.floor(us / (timeout_s * 1_000_000)).alias("_bucket"))
            .agg(F.min(us).alias("_first"), F.max(us).alias("_last")))


def offline_periods(readings: DataFrame, as_of, timeout_s: int = 300) -> DataFrame:
    """One row per outage: from last arrival + timeout to the next arrival (a gap of more
    than ``timeout_s``); after the final arrival an open outage (null end) if as_of is
    more than ``timeout_s`` later."""
    b = arrival_buckets(readings, timeout_s)
    nxt = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_bucket"))
    b = b.select("device_id", "_last", nxt.alias("_next"))
    limit = timeout_s * 1_000_000
    now = F.unix_micros(as_instant(as_of))
    gap = F.when(F.col("_next").isNotNull(), F.col("_next") - F.col("_last")).otherwise(now - F.col("_last"))
    out = b.filter(gap > limit)
    return out.select("device_id", F.timestamp_micros(F.col("_last") + limit).alias("offline_from"),
                      F.timestamp_micros("_next").alias("offline_until"),
                      ((F.col("_next") - F.col("_last") - limit) / 1_000_000).cast("bigint").alias("duration_s"))


def daily_uptime(readings: DataFrame, as_of, first_day: str, last_day: str, timeout_s: int = 300) -> DataFrame:
    """Per device with arrivals and per UTC day in [first_day, last_day]: offline seconds
    (outages clipped to the day, an open one ending at as_of) and the uptime share.

    Days are generated per device with ``sequence``/``explode`` and each outage is
    exploded over the days it touches; no cross join is involved.
    """
    outages = offline_periods(readings, as_of, timeout_s).withColumn(
        "_end", F.coalesce("offline_until", as_instant(as_of)))
    d0, d1 = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    per_day = (outages.select("device_id", "offline_from", "_end",
                              F.explode(F.sequence(F.to_date("offline_from"), F.to_date("_end"))).alias("day"))
               .filter(F.col("day").between(d0, d1))
               .select("device_id", "day",
                       (F.least(F.unix_seconds("_end"), F.unix_seconds(F.date_add("day", 1).cast("timestamp")))
                        - F.greatest(F.unix_seconds("offline_from"), F.unix_seconds(F.col("day").cast("timestamp"))))
                       .alias("_s"))
               .filter(F.col("_s") > 0)
               .groupBy("device_id", "day").agg(F.sum("_s").alias("offline_s")))
    devices = readings.filter(F.col("received_at").isNotNull()).select("device_id").distinct()
    grid = devices.select("device_id", F.explode(F.sequence(d0, d1)).alias("day"))
    return (grid.join(per_day, ["device_id", "day"], "left")
            .select("device_id", "day", F.coalesce("offline_s", F.lit(0)).cast("bigint").alias("offline_s"),
                    (1 - F.coalesce("offline_s", F.lit(0)) / F.lit(86_400.0)).alias("uptime_ratio")))


def outage_recovery(readings: DataFrame, as_of, timeout_s: int = 300, sample_s: int = 60) -> DataFrame:
    """Per closed outage: samples due (``slots``), ``recovered`` by buffered data, and ``lost``.

    A device takes a sample every ``sample_s`` seconds. One is recovered if a buffered reading
    recorded in its slot arrived when the outage had ended, or later. Readings meet outages by
    device and day, and count once per second recorded, so replays add nothing to the join.
    """
    outages = (offline_periods(readings, as_of, timeout_s).filter("offline_until IS NOT NULL")
               .select("device_id", "offline_from", "offline_until"))
    buffered = (readings.filter(F.col("is_synced_late") & F.col("received_at").isNotNull())
                .groupBy("device_id", "recorded_at").agg(F.max("received_at").alias("_arrived"))
                .withColumn("_day", F.to_date("recorded_at")))
    step = sample_s * 1_000_000
    slot = F.floor((F.unix_micros("recorded_at") - F.unix_micros("offline_from")) / step)
    days = F.explode(F.sequence(F.to_date("offline_from"), F.to_date("offline_until")))
    found = (outages.withColumn("_day", days).join(buffered, ["device_id", "_day"])
             .filter((F.col("recorded_at") >= F.col("offline_from")) & (F.col("recorded_at") < F.col("offline_until"))
                     & (F.col("_arrived") >= F.col("offline_until")))
             .select("device_id", "offline_from", slot.alias("_slot")).distinct()
             .groupBy("device_id", "offline_from").agg(F.count(F.lit(1)).alias("_found")))
    slots = F.ceil((F.unix_micros("offline_until") - F.unix_micros("offline_from")) / step)
    recovered = F.coalesce("_found", F.lit(0))
    return (outages.join(found, ["device_id", "offline_from"], "left")
            .select("device_id", "offline_from", "offline_until", slots.alias("slots"), recovered.alias("recovered"),
                    (slots - recovered).alias("lost")))


def offline_per_month(readings: DataFrame, as_of, months: list[str], tz: str, timeout_s: int = 300) -> DataFrame:
    """Seconds offline per device and local month (named by its first day), for devices with arrivals.

    An outage still open at ``as_of`` runs on to the month's end.
    """
    outages = offline_periods(readings, as_of, timeout_s)
    month = F.explode(F.array(*[F.lit(m).cast("date") for m in months]))
    start, end = (F.unix_seconds(F.to_utc_timestamp(d.cast("timestamp"), tz)) for d in (F.col("month"), F.add_months("month", 1)))
    within = F.least(F.coalesce(F.unix_seconds("offline_until"), end), end) - F.greatest(F.unix_seconds("offline_from"), start)
    spent = (outages.select("*", month.alias("month")).select("device_id", "month", within.alias("_s")).filter("_s > 0")
             .groupBy("device_id", "month").agg(F.sum("_s").alias("offline_s")))
    seen = readings.filter(F.col("received_at").isNotNull()).select("device_id").distinct()
    return (seen.select("device_id", month.alias("month")).join(spent, ["device_id", "month"], "left")
            .select("device_id", "month", F.coalesce("offline_s", F.lit(0)).alias("offline_s")))
