"""A stored hourly rollup table kept current by merging runs of new readings.

The table holds one row per device and UTC hour, split by the hour's date, with exact sums in
hundredths, counts and extremes, so that later readings of an hour can be added to it. A run of
new readings replaces the days it touches (:mod:`thermofleet.plans.day_table`); other days are
neither read nor written. Readings arrive in id order, so the largest merged id, published with
the table, makes re-running a run a no-op.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermofleet.functions import cents_sum, mean_of
from thermofleet.plans.day_table import live_days, read_days, replace_days
from thermofleet.session import materialize

KEY = ["device_id", "bucket_start"]


#: About the most rows that a task groups in memory, where several groupings at once take some hundred bytes a row each.
TASK_ROWS = 100_000


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to more tasks the more rows there are, so a task's memory stays the same.

    Groups by all of ``keys``, and others, are then made without another shuffle.
    """
    tasks = math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def _sums() -> list[Column]:
    """Mergeable sums and extremes of readings."""
    return [F.count(F.lit(1)).alias("reading_count"),
            cents_sum("temperature").alias("t_cents"), F.count("temperature").alias("t_n"),
            F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
            cents_sum("humidity").alias("h_cents"), F.count("humidity").alias("h_n"),
            F.min("humidity").alias("min_humidity"), F.max("humidity").alias("max_humidity")]


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Mergeable sums and extremes per device and UTC hour."""
    timed = readings.withColumn("bucket_start", F.date_trunc("hour", "recorded_at"))
    return dealt_out(timed, *KEY).groupBy(*KEY).agg(*_sums()).withColumn("bucket_date", F.to_date("bucket_start"))


def chart_partials(readings: DataFrame, day_zone: str) -> DataFrame:
    """Mergeable sums and extremes per device, ``interval_unit`` and bucket.

    Hours and days (which break at midnight in ``day_zone``) are summed from the minutes. An hour
    in which a day of ``day_zone`` breaks has a row for each of the two days.
    """
    day = F.to_utc_timestamp(F.date_trunc("day", F.from_utc_timestamp("bucket_start", day_zone)), day_zone)
    timed = readings.withColumn("bucket_start", F.date_trunc("minute", "recorded_at")).withColumn("_day", day)
    minutes = dealt_out(timed, "device_id", "_day").groupBy("device_id", "_day", "bucket_start").agg(*_sums())
    buckets = {"minute": F.col("bucket_start"), "hour": F.date_trunc("hour", "bucket_start"), "day": F.col("_day")}
    spread = F.inline(F.array(*[F.struct(F.lit(u).alias("interval_unit"), b.alias("_start")) for u, b in buckets.items()]))
    rest = [c for c in minutes.columns if c != "bucket_start"]
    return combine(minutes.select(*rest, spread).withColumnRenamed("_start", "bucket_start"),
                   ["device_id", "_day", "interval_unit", "bucket_start"]).drop("_day")


def combine(parts: DataFrame, keys: list[str]) -> DataFrame:
    return (parts.groupBy(*keys)
            .agg(F.sum("reading_count").alias("reading_count"), F.sum("t_cents").alias("t_cents"),
                 F.sum("t_n").alias("t_n"), F.min("min_temperature").alias("min_temperature"),
                 F.max("max_temperature").alias("max_temperature"), F.sum("h_cents").alias("h_cents"),
                 F.sum("h_n").alias("h_n"), F.min("min_humidity").alias("min_humidity"),
                 F.max("max_humidity").alias("max_humidity")))


def means_of(keys: list[str]) -> list[Column | str]:
    """The columns of a history row, with exact means from the sums."""
    return [*keys, "reading_count", mean_of("t_cents", "t_n").alias("avg_temperature"), "min_temperature", "max_temperature",
            mean_of("h_cents", "h_n").alias("avg_humidity"), "min_humidity", "max_humidity"]


def merged_buckets(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Stored partials merged to one row per bucket, with exact means."""
    return combine(dealt_out(parts, *keys), keys).select(*means_of(keys))


def merged_hours(parts: DataFrame) -> DataFrame:
    """Partials merged to one row per device and hour, with exact means."""
    return merged_buckets(parts, KEY)


def merge_hourly_rollup(spark: SparkSession, readings: DataFrame, table_path: str) -> int:
    """Merge a run of readings into the rollup table at ``table_path``; returns readings merged.

    Readings up to the largest id merged so far are skipped. A run that stopped before its days
    were published is merged in full when it is run again.
    """
    _, merged_id = live_days(spark, table_path)
    new = readings if merged_id is None else readings.filter(F.col("id") > merged_id)
    count, last = new.agg(F.count(F.lit(1)), F.max("id")).first()
    if not count:
        return 0
    hours = materialize(hourly_partials(new))
    days = {day for day, in hours.select("bucket_date").distinct().collect()}
    stored = read_days(spark, table_path, days)
    if stored is not None:
        hours = combine(hours.unionByName(stored), [*KEY, "bucket_date"])
    replace_days(spark, table_path, hours, "bucket_date", days, mark=last)
    return count


def read_hourly_rollup(spark: SparkSession, table_path: str, dates=None) -> DataFrame | None:
    """The rollup with exact means, one row per device and hour, of all or some ``dates``; None if there is none."""
    hours = read_days(spark, table_path, dates)
    return None if hours is None else hours.select(*means_of(KEY))
