"""Jobs that apply tables of requested changes and write the new tables.

Each job reads the stored tables under ``location``, computes the new state with the
operators, and writes the changed tables plus a ``rejected`` table (key and reason)
under ``out``, which must be a new location: nothing is overwritten or deleted. The
new tables are complete, so a run over the same inputs into a new location writes the
same result. Random device tokens are materialised by
the first write and read back, so every later step sees the same token.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession, functions as F

from thermofleet.operators import access, alerts, logs, registry
from thermofleet.sources import read_table
from thermofleet.session import shared_dir


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def _write(df, out, name):
    df.write.parquet(os.path.join(out, name))


def run_registrations(spark: SparkSession, location: str, out: str) -> int:
    """Append accepted registrations to a new devices table; tokens are written once,
    then the table is read back (never recomputed)."""
    devices, ops, users = _t(spark, location, "devices", "device_ops", "users")
    decided = registry.registration_decisions(devices, ops, users)
    _write(decided.filter(F.col("reason").isNotNull()).select("seq", "reason"), out, "rejected_registrations")
    new = registry.register_devices(devices, ops, users)
    staged = os.path.join(out, "registered")
    _write(new, out, "registered")
    new = spark.read.parquet(staged)
    rows = new.select(F.col("device_id").alias("id"), "user_id", "device_token", "device_name", "device_type",
                      "description", "location", "is_active", F.lit(None).cast("timestamp").alias("last_seen"),
                      F.lit(None).cast("string").alias("firmware_version"), "created_at",
                      F.col("created_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    _write(devices.unionByName(rows), out, "devices")
    return new.count()


def run_patches(spark: SparkSession, location: str, out: str) -> None:
    devices, ops, users = _t(spark, location, "devices", "device_ops", "users")
    _write(registry.patch_decisions(devices, ops, users).filter(F.col("reason").isNotNull()).select("seq", "reason"),
           out, "rejected_patches")
    patched = registry.patch_devices(devices, ops, users)
    cols = [c for c in devices.columns if c not in ("device_name", "description", "location", "is_active", "updated_at")]
    _write(devices.select(*cols).withColumnRenamed("id", "device_id").join(patched, "device_id")
           .withColumnRenamed("device_id", "id").select(*devices.columns), out, "devices")


def run_retirements(spark: SparkSession, location: str, out: str) -> None:
    devices, rules, history, ops, users = _t(spark, location, "devices", "alerts", "alert_history", "device_ops",
                                             "users")
    _write(registry.retire_decisions(devices, ops, users).filter(F.col("reason").isNotNull()).select("seq", "reason"),
           out, "rejected_retirements")
    devices_after, rules_after, history_after = registry.retire_devices(devices, rules, history, ops, users)
    _write(devices_after, out, "devices")
    _write(rules_after, out, "alerts")
    _write(history_after, out, "alert_history")


def run_provisions(spark: SparkSession, location: str, out: str, ingest_url: str) -> None:
    """Append provisioned rules (ids: largest stored id plus the request's number times 2**31, more than a list can hold, plus the place) and write
    each accepted provision's configuration."""
    devices, rules, ops = _t(spark, location, "devices", "alerts", "device_ops")
    _write(registry.provision_decisions(devices, ops).filter(F.col("reason").isNotNull()).select("seq", "reason"),
           out, "rejected_provisions")
    new = registry.provision_rules(devices, ops)
    base = rules.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rows = new.select((base + F.col("seq") * (1 << 31) + F.col("pos") + 1).alias("id"), "device_id", "alert_type",
                      "threshold_value", "hysteresis", "status", F.lit(None).cast("timestamp").alias("last_triggered"),
                      F.lit(0).alias("trigger_count"), "created_at", F.col("created_at").alias("updated_at"))
    _write(rules.unionByName(rows), out, "alerts")
    _write(registry.provision_configs(devices, ops, ingest_url), out, "provision_configs")


def run_alert_actions(spark: SparkSession, location: str, out: str) -> None:
    history, actions, users = _t(spark, location, "alert_history", "alert_actions", "users")
    _write(alerts.rejected_alert_actions(history, actions, users), out, "rejected_actions")
    applied = alerts.apply_alert_actions(history, actions, users)
    _write(history.drop("status", "acknowledged_at", "acknowledged_by").join(
        applied.select("id", "status", "acknowledged_at", "acknowledged_by"), "id").select(*history.columns),
        out, "alert_history")


def run_rule_changes(spark: SparkSession, location: str, out: str, max_rules: int = 10) -> None:
    rules, history, changes, devices, users = _t(spark, location, "alerts", "alert_history", "rule_changes",
                                                 "devices", "users")
    shared_dir(spark)
    rules_after, history_after, decisions = alerts.apply_rule_changes(rules, history, changes, devices, users,
                                                                      max_rules)
    _write(decisions.filter(F.col("reason").isNotNull()), out, "rejected_rule_changes")
    _write(rules_after, out, "alerts")
    _write(history_after, out, "alert_history")


def run_login_replay(spark: SparkSession, location: str, out: str, max_attempts: int = 5, lock_s: int = 900) -> None:
    """Write users with failure counts, lock expiry and last login after replaying attempts."""
    attempts, users = _t(spark, location, "login_attempts", "users")
    labelled = access.login_lockouts(access.resolve_logins(attempts, users), max_attempts, lock_s)
    last = labelled.groupBy("user_id").agg(
        F.max_by(F.struct("failures", "lockout_until"), F.struct("attempted_at", "attempt_id")).alias("_s"),
        F.max(F.when(F.col("result") == "success", F.col("attempted_at"))).alias("_login"))
    updated = (users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
               .withColumn("failed_login_attempts", F.coalesce(F.col("_s.failures"), F.col("failed_login_attempts")))
               .withColumn("lockout_until", F.when(F.col("_s").isNotNull(), F.col("_s.lockout_until"))
                           .otherwise(F.col("lockout_until")))
               .withColumn("last_login", F.greatest("_login", "last_login"))
               .select(*users.columns))
    _write(updated, out, "users")
    _write(labelled, out, "login_results")


def run_log_rotation(spark: SparkSession, location: str, out: str, keep_periods: int = 30) -> None:
    """Write the log store without the dropped files' lines, and the per-file report."""
    lines = read_table(spark, location, "log_lines")
    report = logs.expire_logs(lines, keep_periods)
    _write(report, out, "rotation")
    kept = report.filter("kept").select("file_name")
    _write(lines.join(kept, "file_name", "left_semi"), out, "log_lines")
