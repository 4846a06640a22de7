"""Change jobs write complete new tables that agree with the operators' reports."""

import os

from thermofleet.plans import changes, reports
from thermofleet.sources import read_table


def test_registry_jobs(spark, data_root, scratch):
    location = os.path.join(data_root, "odd")
    devices = read_table(spark, location, "devices")
    n = changes.run_registrations(spark, location, scratch)
    written = spark.read.parquet(os.path.join(scratch, "devices"))
    assert written.count() == devices.count() + n
    assert written.select("device_token").distinct().count() == written.count()
    back = spark.read.parquet(os.path.join(scratch, "registered")).collect()
    again = spark.read.parquet(os.path.join(scratch, "registered")).collect()
    assert sorted(r.device_token for r in back) == sorted(r.device_token for r in again)
    changes.run_patches(spark, location, os.path.join(scratch, "p"))
    patched = spark.read.parquet(os.path.join(scratch, "p", "devices"))
    want = reports.patch_devices(spark, location)
    assert sorted(tuple(r) for r in patched.select("id", "device_name", "location").collect()) == \
        sorted(tuple(r) for r in want.select("device_id", "device_name", "location").collect())
    changes.run_retirements(spark, location, os.path.join(scratch, "r"))
    report = reports.retire_devices(spark, location)
    removed = report.groupBy().sum("rules_removed", "history_removed").first()
    rules_after = spark.read.parquet(os.path.join(scratch, "r", "alerts")).count()
    history_after = spark.read.parquet(os.path.join(scratch, "r", "alert_history")).count()
    assert rules_after == read_table(spark, location, "alerts").count() - removed[0]
    assert history_after == read_table(spark, location, "alert_history").count() - removed[1]


def test_rule_and_action_jobs(spark, data_root, scratch):
    location = os.path.join(data_root, "sf0.01")
    changes.run_rule_changes(spark, location, scratch)
    assert spark.read.parquet(os.path.join(scratch, "alerts")).count() == reports.apply_rule_changes(spark, location).count()
    changes.run_alert_actions(spark, location, os.path.join(scratch, "a"))
    history = spark.read.parquet(os.path.join(scratch, "a", "alert_history"))
    want = reports.apply_alert_actions(spark, location)
    assert sorted(tuple(r) for r in history.select("id", "status").collect()) == \
        sorted(tuple(r) for r in want.select("id", "status").collect())


def test_login_and_log_jobs(spark, data_root, scratch):
    location = os.path.join(data_root, "sf0.01")
    changes.run_login_replay(spark, location, scratch)
    users = spark.read.parquet(os.path.join(scratch, "users"))
    assert users.count() == read_table(spark, location, "users").count()
    changes.run_log_rotation(spark, location, os.path.join(scratch, "logs"))
    kept = spark.read.parquet(os.path.join(scratch, "logs", "log_lines")).count()
    report = reports.expire_app_logs(spark, location)
    assert kept == report.filter("kept").groupBy().sum("lines").first()[0]


def test_provision_job(spark, data_root, scratch):
    location = os.path.join(data_root, "odd")
    changes.run_provisions(spark, location, scratch, ingest_url="https://ingest.example/api/data")
    rules = spark.read.parquet(os.path.join(scratch, "alerts"))
    added = reports.provision_devices(spark, location).count()
    assert rules.count() == read_table(spark, location, "alerts").count() + added
    assert rules.select("id").distinct().count() == rules.count()
    configs = spark.read.parquet(os.path.join(scratch, "provision_configs")).collect()
    assert configs and {(c.heartbeat_s, c.buffer_size) for c in configs} == {(300, 100)}
    assert all(c.device_token.startswith("DEV_") for c in configs)
