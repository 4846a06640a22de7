"""Declared schemas of the stored tables and the change and event inputs.

Types follow the backend's DDL: ids are 64-bit, measures and thresholds are
DECIMAL(5,2), times are UTC instants. Reading with these schemas (never inferring)
keeps every job's types stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(5, 2)
L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


USERS = _schema(
    ("id", L), ("username", S), ("email", S), ("full_name", S), ("role", S), ("is_active", B),
    ("failed_login_attempts", I), ("lockout_until", TS), ("last_login", TS),
    ("created_at", TS), ("updated_at", TS),
)

DEVICES = _schema(
    ("id", L), ("user_id", L), ("device_token", S), ("device_name", S), ("device_type", S),
    ("description", S), ("location", S), ("is_active", B), ("last_seen", TS),
    ("firmware_version", S), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
)

SENSOR_READINGS = _schema(
    ("id", L), ("device_id", L), ("temperature", MEASURE), ("humidity", MEASURE),
    ("battery_level", MEASURE), ("signal_strength", I), ("recorded_at", TS),
    ("received_at", TS), ("is_synced_late", B),
)

ALERTS = _schema(
    ("id", L), ("device_id", L), ("alert_type", S), ("threshold_value", MEASURE),
    ("hysteresis", MEASURE), ("status", S), ("last_triggered", TS), ("trigger_count", I),
    ("created_at", TS), ("updated_at", TS),
)

ALERT_HISTORY = _schema(
    ("id", L), ("alert_id", L), ("device_id", L), ("triggered_at", TS), ("acknowledged_at", TS),
    ("acknowledged_by", L), ("value", MEASURE), ("threshold", MEASURE), ("status", S),
)

OTA_FIRMWARE = _schema(
    ("id", L), ("version", S), ("device_type", S), ("file_path", S), ("file_size", I),
    ("checksum", S), ("release_notes", S), ("is_current", B), ("created_at", TS), ("created_by", L),
)

AUDIT_LOGS = _schema(
    ("id", L), ("user_id", L), ("action", S), ("entity_type", S), ("entity_id", L),
    ("old_values", S), ("new_values", S), ("ip_address", S), ("user_agent", S), ("created_at", TS),
)

REQUESTS = _schema(
    ("request_id", L), ("received_at", TS), ("channel", S), ("token", S), ("ip", S), ("body", S),
)

LOGIN_ATTEMPTS = _schema(
    ("attempt_id", L), ("attempted_at", TS), ("login", S), ("password_ok", B), ("ip", S),
)

LOG_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

RULE_SPEC = T.StructType([
    T.StructField("type", S, True), T.StructField("threshold", MEASURE, True),
    T.StructField("hysteresis", MEASURE, True),
])

DEVICE_OPS = _schema(
    ("seq", L), ("requested_at", TS), ("op", S), ("actor_id", L), ("device_id", L),
    ("device_name", S), ("device_type", S), ("description", S), ("location", S),
    ("is_active", B), ("alert_rules", T.ArrayType(RULE_SPEC, True)),
)

ALERT_ACTIONS = _schema(
    ("action_id", L), ("acted_at", TS), ("history_id", L), ("actor_id", L), ("action", S),
)

RULE_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("op", S), ("actor_id", L), ("rule_id", L),
    ("device_id", L), ("alert_type", S), ("threshold_value", MEASURE), ("hysteresis", MEASURE),
    ("status", S),
)

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "devices": DEVICES,
    "sensor_readings": SENSOR_READINGS,
    "alerts": ALERTS,
    "alert_history": ALERT_HISTORY,
    "ota_firmware": OTA_FIRMWARE,
    "audit_logs": AUDIT_LOGS,
    "requests": REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "log_lines": LOG_LINES,
    "device_ops": DEVICE_OPS,
    "alert_actions": ALERT_ACTIONS,
    "rule_changes": RULE_CHANGES,
}

# Allowed values of the enumerated columns.
USER_ROLES = ("admin", "viewer")
RULE_TYPES = ("temperature_high", "temperature_low", "humidity_high", "humidity_low")
RULE_STATUSES = ("active", "inactive")
HISTORY_STATUSES = ("active", "acknowledged", "resolved")
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
