"""Data quality: schema rule checks, sensor-range and clock flags, duplicate readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from thermofleet.functions import sensor_error
from thermofleet.schemas import HISTORY_STATUSES, RULE_STATUSES, RULE_TYPES, USER_ROLES

# Declared rules of the stored tables: columns that may not be null, maximum text
# lengths in characters, allowed values, unique columns and references to other tables.
NOT_NULL = {
    "users": ["id", "username", "email"],
    "devices": ["id", "user_id", "device_token", "device_name"],
    "sensor_readings": ["id", "device_id", "temperature", "humidity", "recorded_at"],
    "alerts": ["id", "device_id", "alert_type", "threshold_value"],
    "alert_history": ["id", "alert_id", "device_id", "triggered_at", "value", "threshold"],
    "ota_firmware": ["id", "version", "device_type", "file_path", "file_size", "checksum"],
}
MAX_LENGTH = {
    "users": {"username": 50, "email": 100, "full_name": 100},
    "devices": {"device_token": 64, "device_name": 100, "device_type": 50, "description": 500,
                "location": 200, "firmware_version": 20},
    "ota_firmware": {"version": 20, "device_type": 50, "checksum": 64},
}
ALLOWED = {
    "users": {"role": USER_ROLES},
    "alerts": {"alert_type": RULE_TYPES, "status": RULE_STATUSES},
    "alert_history": {"status": HISTORY_STATUSES},
}
UNIQUE = {
    "users": ["id", "username", "email"],
    "devices": ["id", "device_token"],
    "sensor_readings": ["id"],
    "alerts": ["id"],
    "alert_history": ["id"],
    "ota_firmware": ["id", "version"],
}
REFERENCES = {
    "devices": [("user_id", "users")],
    "sensor_readings": [("device_id", "devices")],
    "alerts": [("device_id", "devices")],
    "alert_history": [("alert_id", "alerts"), ("device_id", "devices"), ("acknowledged_by", "users")],
    "ota_firmware": [("created_by", "users")],
}


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"))


#: Most copies of one violation that a single array is made for.
COPIES = 100_000


def _scan_rules(df: DataFrame, table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """All rules of one table but its unique texts, in one scan and one grouped count.

    Each row yields the rules it breaks, and its id as a candidate for a repeated one. Counted
    by (id, rule), candidates seen once drop out and every other row gets its violation.
    """
    checks = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(table, [])]
    checks += [(F.length(c) > n, "length", c) for c, n in MAX_LENGTH.get(table, {}).items()]
    checks += [(F.col(c).isNotNull() & ~F.col(c).isin(*values), "allowed", c) for c, values in ALLOWED.get(table, {}).items()]
    for c, target in REFERENCES.get(table, []):
        if target in tables:
            known = tables[target].select(F.col("id").alias(f"_known_{c}")).distinct()
            df = df.join(known, F.col(c) == F.col(f"_known_{c}"), "left")
            checks.append((F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), "foreign_key", c))
    if "id" in UNIQUE.get(table, []):
        checks.append((F.col("id").isNotNull(), "unique", "id"))
    numbers = F.array_compact(F.array(*[F.when(broken, F.lit(i)) for i, (broken, _, _) in enumerate(checks)]))
    repeatable = [i for i, (_, rule, _) in enumerate(checks) if rule == "unique"]
    found = (df.select(F.col("id").alias("row_id"), F.explode(numbers).alias("_check"))
             .groupBy("row_id", "_check").agg(F.count(F.lit(1)).alias("_n"))
             .filter(~F.col("_check").isin(repeatable) | (F.col("_n") > 1)))
    # An id that a large part of the table shares is written out by several tasks.
    found = (found.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES).cast("int"))).alias("_part"))
             .repartition("row_id", "_part")
             .select("*", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(COPIES), F.col("_n") - F.col("_part") * COPIES).cast("int")))))
    names = [F.array(*[F.lit(check[i]) for check in checks])[F.col("_check")] for i in (1, 2)]
    return found.select(F.lit(table).alias("table_name"), "row_id", names[0].alias("rule"), names[1].alias("column_name"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, rule, column) that breaks a declared rule.

    Rules: ``not_null``, ``length`` (characters), ``allowed`` (nulls pass), ``unique``
    (every row sharing a non-null value is reported) and ``foreign_key`` (nulls pass).
    A table is scanned once for all its rules; only unique texts (names, tokens, versions of
    users, devices and firmware) take a grouped count of their own, joined back.
    """
    parts = []
    for table, df in tables.items():
        parts.append(_scan_rules(df, table, tables))
        for c in UNIQUE.get(table, []):
            if c != "id":
                repeated = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                            .filter(F.col("_n") > 1).select(c))
                parts.append(_violations(df.join(repeated, c, "left_semi"), table, "unique", c))
    return reduce(DataFrame.unionByName, parts)


def flag_sensor_errors(readings: DataFrame) -> DataFrame:
    """Each reading with ``sensor_error``: outside -40..80 degrees or 0..100 % (bounds valid)."""
    return readings.select(F.col("id").alias("reading_id"), "device_id", "recorded_at",
                           F.coalesce(sensor_error(), F.lit(False)).alias("sensor_error"))


def without_sensor_errors(readings: DataFrame) -> DataFrame:
    """Readings inside the sensor's physical range."""
    return readings.filter(~sensor_error())


def flag_late(readings: DataFrame, clock_floor: str = "2000-01-01 00:00:00") -> DataFrame:
    """Each reading with its late flag (null as false), delivery delay in seconds, and
    ``clock_suspect`` for device times before ``clock_floor`` (seconds since boot)."""
    from thermofleet.functions import as_instant, seconds_between
    return readings.select(F.col("id").alias("reading_id"), "device_id",
                           F.coalesce("is_synced_late", F.lit(False)).alias("is_synced_late"),
                           seconds_between("received_at", "recorded_at").alias("delay_s"),
                           (F.col("recorded_at") < as_instant(clock_floor)).alias("clock_suspect"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Keys ``(device_id, recorded_at)`` stored more than once, with copy and value counts."""
    return (readings.groupBy("device_id", "recorded_at")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("temperature", "humidity").alias("value_variants"),
                 F.min("id").alias("first_id"), F.max("received_at").alias("last_received"))
            .filter(F.col("copies") > 1))


def device_health_daily(readings: DataFrame, clock_floor: str = "2000-01-01 00:00:00") -> DataFrame:
    """Per device and UTC day of arrival: readings, sensor errors, late-synced and
    clock-suspect readings, and the share of readings that are sensor errors.

    Grouped by arrival day (``received_at``) so rows with broken device clocks land on
    the day they were received; legacy rows without an arrival time are left out.
    """
    from thermofleet.functions import as_instant
    err = F.coalesce(sensor_error(), F.lit(False))
    return (readings.filter(F.col("received_at").isNotNull())
            .groupBy("device_id", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(err).alias("sensor_errors"),
                 F.count_if(F.coalesce("is_synced_late", F.lit(False))).alias("late_readings"),
                 F.count_if(F.col("recorded_at") < as_instant(clock_floor)).alias("clock_suspect"))
            .withColumn("error_share", F.col("sensor_errors") / F.col("readings")))
