"""Reports over the stored tables, with the deployment's standard parameters.

``AS_OF`` is the reporting instant of the stored data set: every "last 24 hours",
"online" or retention window is measured back from it, never from the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from thermofleet.operators import (
    access, alerts, availability, fleet, ingest, intake, logs, quality, registry, retention, rollups,
)
from thermofleet.session import configure, materialize
from thermofleet.sources import read_table as _read_table

def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a stored table for a report; reports bucket and format times in UTC, so the
    session is pinned to UTC (and adaptive execution) first."""
    configure(spark)
    return _read_table(spark, location, name)


AS_OF = "2026-04-01 00:00:00"
HISTORY_START = "2026-01-01 00:00:00"
LOCAL_TZ = "Asia/Ho_Chi_Minh"


def reading_history_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Hourly history of every device over the quarter ending at AS_OF."""
    readings = read_table(spark, location, "sensor_readings")
    return rollups.reading_history(readings, HISTORY_START, AS_OF, "hour")


def reading_history_minute(spark: SparkSession, location: str) -> DataFrame:
    """Per-minute history of the last day before AS_OF."""
    readings = read_table(spark, location, "sensor_readings")
    return rollups.reading_history(readings, "2026-03-31 00:00:00", AS_OF, "minute")


def reading_history_daily_local(spark: SparkSession, location: str) -> DataFrame:
    """Daily history with days breaking at local midnight of the deployment zone."""
    readings = read_table(spark, location, "sensor_readings")
    return rollups.reading_history(readings, HISTORY_START, AS_OF, "day", tz=LOCAL_TZ)


def clean_hourly_history(spark: SparkSession, location: str) -> DataFrame:
    """Hourly history without sensor errors, for charts."""
    readings = read_table(spark, location, "sensor_readings")
    return rollups.clean_history(readings, HISTORY_START, AS_OF, "hour")


def device_stats_24h(spark: SparkSession, location: str) -> DataFrame:
    return rollups.device_stats(read_table(spark, location, "sensor_readings"),
                                read_table(spark, location, "devices"), "2026-03-31 00:00:00")


def device_stats_30d(spark: SparkSession, location: str) -> DataFrame:
    return rollups.device_stats(read_table(spark, location, "sensor_readings"),
                                read_table(spark, location, "devices"), "2026-03-02 00:00:00")


def fleet_stats(spark: SparkSession, location: str) -> DataFrame:
    return rollups.fleet_stats(read_table(spark, location, "sensor_readings"),
                               read_table(spark, location, "devices"), "2026-03-31 00:00:00")


def fleet_stats_per_user(spark: SparkSession, location: str) -> DataFrame:
    return rollups.fleet_stats_per_user(read_table(spark, location, "sensor_readings"),
                                        read_table(spark, location, "devices"),
                                        read_table(spark, location, "users"), "2026-03-31 00:00:00")


def lifetime_stats(spark: SparkSession, location: str) -> DataFrame:
    return rollups.lifetime_stats(read_table(spark, location, "sensor_readings"),
                                  read_table(spark, location, "devices"))


def recent_summary(spark: SparkSession, location: str) -> DataFrame:
    return rollups.recent_summary(read_table(spark, location, "sensor_readings"),
                                  read_table(spark, location, "devices"), AS_OF)


def recent_summary_per_user(spark: SparkSession, location: str) -> DataFrame:
    return rollups.recent_summary_per_user(read_table(spark, location, "sensor_readings"),
                                           read_table(spark, location, "devices"),
                                           read_table(spark, location, "users"), AS_OF)


def compare_devices(spark: SparkSession, location: str) -> DataFrame:
    """Devices 1 to 5 side by side over the last full week before AS_OF's day."""
    return rollups.compare_devices(read_table(spark, location, "sensor_readings"), [1, 2, 3, 4, 5],
                                   "2026-03-24 00:00:00", "2026-03-31 00:00:00")


def approx_daily_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return rollups.daily_percentiles(read_table(spark, location, "sensor_readings"), HISTORY_START, AS_OF)


def approx_distinct_devices_daily(spark: SparkSession, location: str) -> DataFrame:
    return rollups.distinct_devices_daily(read_table(spark, location, "sensor_readings"),
                                          HISTORY_START, AS_OF)


# ---- devices -------------------------------------------------------------------------

def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def latest_reading(spark: SparkSession, location: str) -> DataFrame:
    return fleet.latest_readings(read_table(spark, location, "sensor_readings"), AS_OF)


def device_liveness(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_liveness(read_table(spark, location, "devices"), AS_OF)


def device_counts(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_counts(read_table(spark, location, "devices"), AS_OF)


def device_counts_per_user(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_counts_per_user(*_t(spark, location, "devices", "users"), AS_OF)


def device_owners(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_owners(*_t(spark, location, "devices", "users"))


def device_status(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_status(*_t(spark, location, "devices", "users", "sensor_readings", "alert_history"),
                               AS_OF)


def kanban_board(spark: SparkSession, location: str) -> DataFrame:
    return fleet.kanban_board(device_status(spark, location))


def device_detail(spark: SparkSession, location: str) -> DataFrame:
    return fleet.device_detail(*_t(spark, location, "devices", "users", "sensor_readings", "alerts"))


def list_devices_page(spark: SparkSession, location: str) -> DataFrame:
    return fleet.list_devices(*_t(spark, location, "devices", "users", "sensor_readings"), AS_OF,
                              page=1, limit=20)


def firmware_updates(spark: SparkSession, location: str) -> DataFrame:
    return fleet.firmware_updates(*_t(spark, location, "devices", "ota_firmware"))


# ---- alerts --------------------------------------------------------------------------

def rule_breaches(spark: SparkSession, location: str) -> DataFrame:
    return alerts.rule_breaches(*_t(spark, location, "sensor_readings", "alerts"))


def fire_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Firings from live readings with the 600 s per-rule cooldown, seeded by stored history."""
    readings, rules, history = _t(spark, location, "sensor_readings", "alerts", "alert_history")
    return alerts.fire_alerts(alerts.live_breaches(alerts.rule_breaches(readings, rules)), history, 600)


def fire_alerts_all_channels(spark: SparkSession, location: str) -> DataFrame:
    """As fire_alerts, but batch-synced (late) readings may fire too."""
    readings, rules, history = _t(spark, location, "sensor_readings", "alerts", "alert_history")
    breaches = alerts.live_breaches(alerts.rule_breaches(readings, rules), include_late=True)
    return alerts.fire_alerts(breaches, history, 600)


def refresh_rule_counters(spark: SparkSession, location: str) -> DataFrame:
    return alerts.refresh_rule_counters(read_table(spark, location, "alerts"), fire_alerts(spark, location))


def alarm_state_changes(spark: SparkSession, location: str) -> DataFrame:
    return alerts.alarm_state_changes(*_t(spark, location, "sensor_readings", "alerts"))


def alert_summary(spark: SparkSession, location: str) -> DataFrame:
    return alerts.alert_summary(*_t(spark, location, "devices", "alerts", "alert_history"))


def recent_alerts(spark: SparkSession, location: str) -> DataFrame:
    return alerts.recent_alerts(*_t(spark, location, "alert_history", "alerts", "devices"), k=10)


def recent_alerts_per_user(spark: SparkSession, location: str) -> DataFrame:
    return alerts.recent_alerts_per_user(*_t(spark, location, "alert_history", "alerts", "devices", "users"),
                                         k=10)


def active_rules(spark: SparkSession, location: str) -> DataFrame:
    return alerts.active_rules(read_table(spark, location, "alerts"))


def apply_alert_actions(spark: SparkSession, location: str) -> DataFrame:
    return alerts.apply_alert_actions(*_t(spark, location, "alert_history", "alert_actions", "users"))


# ---- ingest --------------------------------------------------------------------------

def _parsed(spark, location):
    """Attributed requests and their decoded single and batch rows."""
    requests, devices = _t(spark, location, "requests", "devices")
    attributed = ingest.attribute_requests(requests, devices)
    return attributed, ingest.parse_single(attributed), ingest.parse_batch(attributed)


def _decoded(spark, location):
    """As :func:`_parsed`, stored: for reports that use these rows more than once."""
    requests, devices = _t(spark, location, "requests", "devices")
    attributed = materialize(ingest.attribute_requests(requests, devices))
    return attributed, materialize(ingest.parse_single(attributed)), materialize(ingest.parse_batch(attributed))


def attribute_requests(spark: SparkSession, location: str) -> DataFrame:
    attributed, _, _ = _parsed(spark, location)
    return attributed.select("request_id", "received_at", "device_id", "user_id", "token_prefix", "reason")


def parse_single_requests(spark: SparkSession, location: str) -> DataFrame:
    return _parsed(spark, location)[1]


def parse_batch_requests(spark: SparkSession, location: str) -> DataFrame:
    return _parsed(spark, location)[2]


def _outcomes(spark, location):
    attributed, singles, batches = _parsed(spark, location)
    incoming = ingest.accepted_readings(singles, batches)
    outcomes = ingest.dedup_readings(incoming, read_table(spark, location, "sensor_readings"))
    return attributed, singles, batches, outcomes


def dedup_batch_readings(spark: SparkSession, location: str) -> DataFrame:
    outcomes = _outcomes(spark, location)[3]
    return outcomes.select("request_id", "pos", "channel", "device_id", "recorded_at", "outcome")


def sync_receipts(spark: SparkSession, location: str) -> DataFrame:
    attributed, singles, batches = _decoded(spark, location)
    outcomes = ingest.dedup_readings(ingest.accepted_readings(singles, batches), read_table(spark, location, "sensor_readings"))
    return ingest.sync_receipts(attributed, batches, outcomes)


def refresh_last_seen(spark: SparkSession, location: str) -> DataFrame:
    attributed, singles, batches = _decoded(spark, location)
    return ingest.refresh_last_seen(read_table(spark, location, "devices"), attributed, singles, batches)


def request_rejects_by_reason(spark: SparkSession, location: str) -> DataFrame:
    return ingest.rejects_by_reason(*_decoded(spark, location))


def ingest_single_readings(spark: SparkSession, location: str) -> DataFrame:
    """Readings the single-reading ingest stores: every accepted single request, never de-duplicated."""
    singles = _parsed(spark, location)[1]
    return (singles.filter("reason IS NULL")
            .select("request_id", "device_id", *ingest.READING_COLUMNS, "received_at")
            .withColumn("is_synced_late", F.lit(False)))


def sync_batch_readings(spark: SparkSession, location: str) -> DataFrame:
    """Readings the batch sync stores: accepted elements of whole-accepted batches seen first."""
    outcomes = _outcomes(spark, location)[3]
    return (outcomes.filter((F.col("channel") == "batch") & (F.col("outcome") == "inserted"))
            .select("request_id", "pos", "device_id", *ingest.READING_COLUMNS, "received_at",
                    "is_synced_late"))


# ---- logs ----------------------------------------------------------------------------

def parse_app_logs(spark: SparkSession, location: str) -> DataFrame:
    return logs.parse_logs(read_table(spark, location, "log_lines"), LOCAL_TZ)


def search_app_logs(spark: SparkSession, location: str) -> DataFrame:
    """ERROR lines whose message mentions 'failed', newest file first, at most 100."""
    return logs.search_logs(parse_app_logs(spark, location), level="ERROR", search="failed", limit=100)


def write_app_logs(spark: SparkSession, location: str) -> DataFrame:
    """Formatted INFO-and-above lines with their local-day period (the rows a daily log
    writer stores; see :func:`thermofleet.plans.jobs.write_daily_logs`)."""
    return logs.format_logs(parse_app_logs(spark, location), "INFO", LOCAL_TZ)


def expire_app_logs(spark: SparkSession, location: str) -> DataFrame:
    return logs.expire_logs(read_table(spark, location, "log_lines"), keep_periods=30)


def log_level_counts(spark: SparkSession, location: str) -> DataFrame:
    return logs.level_counts(parse_app_logs(spark, location), LOCAL_TZ)


# ---- access --------------------------------------------------------------------------

def resolve_logins(spark: SparkSession, location: str) -> DataFrame:
    resolved = access.resolve_logins(*_t(spark, location, "login_attempts", "users"))
    return resolved.select("attempt_id", "attempted_at", "user_id", "outcome")


def login_lockouts(spark: SparkSession, location: str) -> DataFrame:
    return access.login_lockouts(access.resolve_logins(*_t(spark, location, "login_attempts", "users")))


def rate_limit_requests(spark: SparkSession, location: str) -> DataFrame:
    return access.rate_limit(read_table(spark, location, "requests"), limit=100, window_s=60)


def login_failures_by_ip(spark: SparkSession, location: str) -> DataFrame:
    return access.login_failures_by_ip(read_table(spark, location, "login_attempts"))


def filter_allowed_ips(spark: SparkSession, location: str) -> DataFrame:
    requests = read_table(spark, location, "requests")
    return access.filter_allowed_ips(requests, ("10.0.0.0/8", "192.168.0.0/16")).select(
        "request_id", "received_at", "ip")


# ---- quality, retention, export ------------------------------------------------------

STORED = ("users", "devices", "sensor_readings", "alerts", "alert_history", "ota_firmware")


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_constraints({n: read_table(spark, location, n) for n in STORED})


def flag_sensor_errors(spark: SparkSession, location: str) -> DataFrame:
    return quality.flag_sensor_errors(read_table(spark, location, "sensor_readings"))


def flag_late_readings(spark: SparkSession, location: str) -> DataFrame:
    return quality.flag_late(read_table(spark, location, "sensor_readings"))


def duplicate_readings_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_readings(read_table(spark, location, "sensor_readings"))


def apply_retention(spark: SparkSession, location: str) -> DataFrame:
    """Counts of the daily cleanup at AS_OF with the 730-day retention (nothing written;
    see :func:`thermofleet.plans.jobs.run_retention` for the job that rewrites)."""
    return retention.retention_summary(*_t(spark, location, "sensor_readings", "alert_history"), AS_OF, 730)


def export_readings(spark: SparkSession, location: str) -> DataFrame:
    """The week 2026-03-24 .. 2026-03-31 of every known device, as exported."""
    return retention.export_rows(*_t(spark, location, "sensor_readings", "devices"),
                                 "2026-03-24 00:00:00", "2026-03-31 00:00:00")


# ---- availability --------------------------------------------------------------------

def offline_periods(spark: SparkSession, location: str) -> DataFrame:
    return availability.offline_periods(read_table(spark, location, "sensor_readings"), AS_OF, 300)


def daily_uptime(spark: SparkSession, location: str) -> DataFrame:
    return availability.daily_uptime(read_table(spark, location, "sensor_readings"), AS_OF,
                                     "2026-01-01", "2026-03-31", 300)


# ---- registry ------------------------------------------------------------------------

def register_devices(spark: SparkSession, location: str) -> DataFrame:
    return registry.register_devices(*_t(spark, location, "devices", "device_ops", "users"))


def patch_devices(spark: SparkSession, location: str) -> DataFrame:
    return registry.patch_devices(*_t(spark, location, "devices", "device_ops", "users"))


def retire_devices(spark: SparkSession, location: str) -> DataFrame:
    return registry.retirement_report(*_t(spark, location, "devices", "alerts", "alert_history", "device_ops",
                                          "users"))


def provision_devices(spark: SparkSession, location: str) -> DataFrame:
    return registry.provision_rules(*_t(spark, location, "devices", "device_ops"))


def audit_device_changes(spark: SparkSession, location: str) -> DataFrame:
    return registry.audit_events(*_t(spark, location, "devices", "device_ops", "users"))


def apply_rule_changes(spark: SparkSession, location: str) -> DataFrame:
    rules, history, changes, devices, users = _t(spark, location, "alerts", "alert_history", "rule_changes",
                                                 "devices", "users")
    return alerts.apply_rule_changes(rules, history, changes, devices, users, max_rules=10)[0]


def device_health_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per device and arrival day: volume and shares of failed, late and clock-broken readings."""
    return quality.device_health_daily(read_table(spark, location, "sensor_readings"))


def alert_ack_latency(spark: SparkSession, location: str) -> DataFrame:
    """Per device: how quickly fired alerts were acknowledged."""
    return alerts.acknowledgement_latency(read_table(spark, location, "alert_history"))


def alert_resolution_times(spark: SparkSession, location: str) -> DataFrame:
    """Per alert rule and admin: how long alerts waited for acknowledgement and resolution."""
    return alerts.resolution_times(*_t(spark, location, "alert_history", "alert_actions", "users"))


def expire_logs_by_age(spark: SparkSession, location: str) -> DataFrame:
    """Log files with the newest entry over 30 days before AS_OF, and those that stay."""
    return logs.expire_logs_by_age(read_table(spark, location, "log_lines"), parse_app_logs(spark, location), AS_OF, 30)


def load_audit_logs(spark: SparkSession, location: str) -> DataFrame:
    """Audit events found in the application logs that fit the audit table."""
    events = logs.audit_events(parse_app_logs(spark, location), read_table(spark, location, "users"))
    return events.filter("reason IS NULL").drop("reason")


def outage_data_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Per closed outage: one-minute samples delivered afterwards, and those lost."""
    return availability.outage_recovery(read_table(spark, location, "sensor_readings"), AS_OF, 300, 60)


def monthly_device_report(spark: SparkSession, location: str) -> DataFrame:
    """Every device in the first three months of 2026, in the deployment zone."""
    return rollups.monthly_device_report(*_t(spark, location, "devices", "sensor_readings", "alert_history"), AS_OF,
                                         ["2026-01-01", "2026-02-01", "2026-03-01"], LOCAL_TZ)


def restore_boot_clock_times(spark: SparkSession, location: str) -> DataFrame:
    """Readings sent with seconds since boot, with their real times."""
    return ingest.restore_boot_times(_outcomes(spark, location)[3]).select(
        "request_id", "pos", "device_id", "uptime_s", "restored_at", "temperature", "humidity")


def intake_all_requests(spark: SparkSession, location: str) -> DataFrame:
    """What became of every request: refusals by address, rate, token and body, and readings stored."""
    return intake.account_for_requests(*_t(spark, location, "requests", "devices", "sensor_readings"))


def point_in_time_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Alerts that live readings would have fired under the rules in force at their time."""
    readings, rules, history, changes, devices, users = _t(
        spark, location, "sensor_readings", "alerts", "alert_history", "rule_changes", "devices", "users")
    return alerts.point_in_time_alerts(readings, alerts.rule_versions(rules, changes, devices, users), history, 600)
