"""Retention and export of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thermofleet.functions import as_instant, exact_mean, with_date_bounds


def retention_cutoff(as_of, days: int = 730):
    return as_instant(as_of) - F.make_dt_interval(days=F.lit(days))


def expired_readings(readings: DataFrame, as_of, days: int = 730) -> DataFrame:
    """Readings strictly older than the cutoff (1970 clock rows included)."""
    return readings.filter(F.col("recorded_at") < retention_cutoff(as_of, days))


def expired_alerts(history: DataFrame, as_of, days: int = 730) -> DataFrame:
    """Fired alerts older than the cutoff that are closed (acknowledged or resolved)."""
    return history.filter((F.col("triggered_at") < retention_cutoff(as_of, days))
                          & F.col("status").isin("acknowledged", "resolved"))


def retention_summary(readings: DataFrame, history: DataFrame, as_of, days: int = 730) -> DataFrame:
    """One row: cutoff, deleted and kept counts of readings and alerts.

    Both tables are scanned once (only the time and status columns) into a single
    aggregate over their union, so no join combines the two counts.
    """
    cutoff = retention_cutoff(as_of, days)
    r = readings.select(F.lit(0).alias("_table"), (F.col("recorded_at") < cutoff).alias("_gone"))
    h = history.select(F.lit(1).alias("_table"),
                       ((F.col("triggered_at") < cutoff) & F.col("status").isin("acknowledged", "resolved"))
                       .alias("_gone"))
    both = r.unionByName(h)
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    return both.agg(
        F.count_if((F.col("_table") == 0) & gone).alias("deleted_readings"),
        F.count_if((F.col("_table") == 1) & gone).alias("deleted_alerts"),
        F.count_if((F.col("_table") == 0) & ~gone).alias("kept_readings"),
        F.count_if((F.col("_table") == 1) & ~gone).alias("kept_alerts"),
    ).select(cutoff.alias("cutoff"), "deleted_readings", "deleted_alerts", "kept_readings", "kept_alerts")


def export_rows(readings: DataFrame, devices: DataFrame, start, end) -> DataFrame:
    """Readings of known devices with recorded_at in [start, end], with the device name,
    ordered by device, time and id."""
    names = devices.select(F.col("id").alias("device_id"), "device_name")
    rows = with_date_bounds(readings, start, end).filter(
        F.col("recorded_at").between(as_instant(start), as_instant(end)))
    return (rows.join(names, "device_id")
            .select("id", "device_id", "device_name", "recorded_at", "temperature", "humidity", "battery_level",
                    "signal_strength")
            .orderBy("device_id", "recorded_at", "id"))


def export_summary(rows: DataFrame) -> DataFrame:
    """Per device of an export: row count and min, max and mean of both measures."""
    return rows.groupBy("device_id", "device_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        exact_mean("temperature").alias("avg_temperature"),
        F.min("humidity").alias("min_humidity"), F.max("humidity").alias("max_humidity"),
        exact_mean("humidity").alias("avg_humidity"))
