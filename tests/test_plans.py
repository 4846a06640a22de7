"""Physical plans keep the properties the library relies on at scale."""

import os

import pytest
from pyspark.sql import functions as F

from thermofleet.operators import fleet
from thermofleet.plans import reports
from thermofleet.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Reports whose work is an ordered fold or a random token: they run Python by design.
WITH_PYTHON = {"fire_alerts", "fire_alerts_all_channels", "refresh_rule_counters", "login_lockouts",
               "rate_limit_requests", "apply_rule_changes", "register_devices"}


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_is_pushed_down_and_pruned(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = reports.reading_history_hourly(spark, os.path.join(data_root, "sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "GreaterThanOrEqual(recorded_at" in scan and "LessThanOrEqual(recorded_at" in scan
    assert "ReadSchema: struct<device_id:bigint,temperature:decimal(5,2),humidity:decimal(5,2)," \
           "recorded_at:timestamp>" in scan


@pytest.mark.parametrize("name", ["reading_history_hourly", "device_status", "device_counts", "recent_summary",
                                  "recent_alerts", "alert_summary", "offline_periods", "parse_batch_requests",
                                  "parse_app_logs", "alarm_state_changes", "apply_alert_actions", "daily_uptime"])
def test_stateless_reports_run_without_python(spark, data_root, name):
    assert name not in WITH_PYTHON
    plan = executed(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_reading_is_a_hash_aggregate(spark, data_root):
    readings = read_table(spark, os.path.join(data_root, "sf0.001"), "sensor_readings")
    plan = executed(fleet.latest_readings(readings, reports.AS_OF))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Window" not in plan


def test_partitioned_store_is_pruned_by_date(spark, data_root, scratch):
    from thermofleet.operators import rollups
    location = os.path.join(data_root, "sf0.01")
    readings = read_table(spark, location, "sensor_readings")
    readings.withColumn("recorded_date", F.to_date("recorded_at")).write.partitionBy("recorded_date") \
        .parquet(os.path.join(scratch, "store"))
    store = spark.read.parquet(os.path.join(scratch, "store"))
    week = rollups.reading_history(store, "2026-03-24 00:00:00", "2026-03-31 00:00:00", "hour")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = week._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    partition_filters = scan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert ">= 2026-03-24)" in partition_filters and "<= 2026-03-31)" in partition_filters
    plain = rollups.reading_history(readings, "2026-03-24 00:00:00", "2026-03-31 00:00:00", "hour")
    assert sorted(map(tuple, week.collect())) == sorted(map(tuple, plain.collect()))
    recent = rollups.recent_summary(store, read_table(spark, location, "devices"), "2026-04-01 00:00:00")
    assert tuple(recent.first()) == tuple(rollups.recent_summary(
        readings, read_table(spark, location, "devices"), "2026-04-01 00:00:00").first())


def test_constraints_scan_readings_once(spark, data_root):
    plan = executed(reports.check_constraints(spark, os.path.join(data_root, "odd")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "sensor_readings.parquet" in line]
    assert len(scans) == 1
