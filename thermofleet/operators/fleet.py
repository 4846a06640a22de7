"""Device registry views: liveness, latest readings, status board, detail, paging, firmware.

The newest reading per device is a grouped ``max_by`` over a fixed-width key ordered by
``(recorded_at, id)``: a hash aggregate with a map-side partial, so a device holding
a large share of all readings costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from thermofleet.functions import as_instant, liveness
from thermofleet.operators.rollups import lifetime_stats

ACTIVE_RULES_TYPE = ("array<struct<id:bigint,alert_type:string,threshold_value:decimal(5,2),"
                     "hysteresis:decimal(5,2),last_triggered:timestamp,trigger_count:int>>")


def newest_key(time_col: str = "recorded_at", id_col: str = "id"):
    """One sortable number for the order (time, id): microseconds * 10^19 + id as DECIMAL(38,0).

    A fixed-width key lets ``max``/``max_by`` run as a hash aggregate with a map-side
    partial (a struct key would force a sort-based aggregate over every reading).
    """
    return (F.unix_micros(time_col).cast("decimal(38,0)") * F.lit(str(10 ** 19)).cast("decimal(38,0)")
            + F.col(id_col).cast("decimal(38,0)")).cast("decimal(38,0)")


def latest_readings(readings: DataFrame, as_of, online_s: int = 600) -> DataFrame:
    """Newest reading per device (greatest recorded_at, then greatest id) and whether that
    reading is newer than ``as_of - online_s``. Devices without readings are absent."""
    keyed = readings.withColumn("_k", newest_key())
    newest = keyed.groupBy("device_id").agg(
        *[F.max_by(c, "_k").alias(c) for c in ("id", "temperature", "humidity", "battery_level", "recorded_at")])
    cutoff = as_instant(as_of) - F.make_dt_interval(secs=F.lit(online_s))
    return newest.select(
        "device_id", F.col("id").alias("reading_id"), "temperature", "humidity", "battery_level", "recorded_at",
        (F.col("recorded_at") > cutoff).alias("is_online"))


def device_liveness(devices: DataFrame, as_of) -> DataFrame:
    """Every device with its connection status from ``last_seen``."""
    return devices.select(F.col("id").alias("device_id"), "last_seen",
                          liveness("last_seen", as_of).alias("connection_status"))


def _count_aggs(as_of, online_s: int = 600) -> list:
    online = F.col("last_seen") > as_instant(as_of) - F.make_dt_interval(secs=F.lit(online_s))
    return [F.count(F.lit(1)).alias("total_devices"),
            F.sum(F.when(F.col("is_active"), 1).otherwise(0)).alias("active_devices"),
            F.sum(F.when(online, 1).otherwise(0)).alias("online_devices")]


def device_counts(devices: DataFrame, as_of) -> DataFrame:
    """Totals of all, active, and recently heard devices (deleted ones included).

    With no devices the result is 0, null, null, as SQL sums over no rows are null.
    """
    return devices.agg(*_count_aggs(as_of))


def device_counts_per_user(devices: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """device_counts for every user over the devices they own, in one aggregation."""
    per_user = devices.groupBy("user_id").agg(*_count_aggs(as_of))
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("total_devices", F.lit(0)).alias("total_devices"),
                    "active_devices", "online_devices"))


def device_owners(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Devices whose owner exists, with the owner's username."""
    owners = users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_username"))
    return (devices.join(owners, "user_id")
            .select(F.col("id").alias("device_id"), "user_id", "device_name", "is_active", "owner_username"))


def open_alert_counts(history: DataFrame) -> DataFrame:
    """Per device: number of fired alerts still ``active``."""
    return (history.filter(F.col("status") == "active").groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("active_alerts")))


def device_status(devices: DataFrame, users: DataFrame, readings: DataFrame, history: DataFrame,
                  as_of) -> DataFrame:
    """Status board row per owned device: liveness, owner, last measures, open alerts."""
    owned = devices.join(users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_username")),
                         "user_id")
    last = latest_readings(readings, as_of).select(
        "device_id", F.col("temperature").alias("last_temperature"), F.col("humidity").alias("last_humidity"))
    return (owned.withColumnRenamed("id", "device_id")
            .join(last, "device_id", "left")
            .join(open_alert_counts(history), "device_id", "left")
            .select("device_id", "device_name", "device_type", "location", "is_active",
                    liveness("last_seen", as_of).alias("connection_status"), "last_seen", "owner_username",
                    "last_temperature", "last_humidity",
                    F.coalesce("active_alerts", F.lit(0)).alias("active_alerts")))


def kanban_board(status: DataFrame) -> DataFrame:
    """Board column per device: ``disconnected`` unless online, then ``alert`` if any open
    alert, else ``normal``."""
    column = (F.when(F.col("connection_status") != "online", "disconnected")
              .when(F.col("active_alerts") > 0, "alert").otherwise("normal"))
    return status.select("device_id", "device_name", "connection_status", "active_alerts",
                         column.alias("board_column"))


def rules_by_recency(rules: DataFrame) -> DataFrame:
    """Active rules per device as an array, newest trigger first (never-triggered last), then id."""
    keyed = F.struct(F.col("last_triggered").isNull().alias("k0"),
                     (-F.unix_micros("last_triggered")).alias("k1"), F.col("id").alias("k2"),
                     "id", "alert_type", "threshold_value", "hysteresis", "last_triggered", "trigger_count")
    grouped = (rules.filter(F.col("status") == "active").groupBy("device_id")
               .agg(F.sort_array(F.collect_list(keyed)).alias("_rules")))
    return grouped.select("device_id", F.transform("_rules", lambda r: F.struct(
        r["id"].alias("id"), r["alert_type"].alias("alert_type"), r["threshold_value"].alias("threshold_value"),
        r["hysteresis"].alias("hysteresis"), r["last_triggered"].alias("last_triggered"),
        r["trigger_count"].alias("trigger_count"))).alias("active_alerts"))


def device_detail(devices: DataFrame, users: DataFrame, readings: DataFrame, rules: DataFrame,
                  device_ids=None) -> DataFrame:
    """Detail record per owned device with nested lifetime statistics and active rules."""
    owned = (devices.join(users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_username")),
                          "user_id").withColumnRenamed("id", "device_id"))
    if device_ids is not None:
        owned = owned.filter(F.col("device_id").isin(list(device_ids)))
    stats = lifetime_stats(readings, devices, device_ids)
    stats = stats.select("device_id", F.struct("total_readings", "first_reading", "last_reading",
                                               "avg_temperature", "avg_humidity").alias("statistics"))
    return (owned.join(stats, "device_id", "left").join(rules_by_recency(rules), "device_id", "left")
            .select("device_id", "device_name", "device_type", "description", "location", "is_active",
                    "firmware_version", "owner_username", "statistics",
                    F.coalesce("active_alerts", F.array().cast(ACTIVE_RULES_TYPE)).alias("active_alerts")))


def list_devices(devices: DataFrame, users: DataFrame, readings: DataFrame, as_of, page: int = 1,
                 limit: int = 20, max_limit: int = 100, user_id=None) -> DataFrame:
    """One page of owned devices, newest first (created_at, then id, descending).

    The page is a top-k (TakeOrderedAndProject); the latest reading is computed only for
    the page's devices, and the total is a scalar subquery, so no step grows with the
    product of devices and pages. With ``user_id`` the list is what that user may see
    (all devices for an admin, their own for a viewer); ``None`` is the admin view.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    limit = min(limit, max_limit)
    if user_id is not None:
        devices = scope_to_user(devices, devices, users, user_id, column="id")
    owners = users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_username"))
    listed = devices.join(owners, "user_id").select(
        F.col("id").alias("device_id"), "device_name", "owner_username", "created_at")
    total = listed.select(F.count(F.lit(1))).scalar()
    top = listed.orderBy(F.desc("created_at"), F.desc("device_id")).offset((page - 1) * limit).limit(limit)
    order = Window.orderBy(F.desc("created_at"), F.desc("device_id"))
    top = top.withColumn("rank", (F.row_number().over(order) + (page - 1) * limit).cast("int"))
    page_readings = readings.join(top.select("device_id"), "device_id", "left_semi")
    last = latest_readings(page_readings, as_of)
    return (top.join(last, "device_id", "left")
            .select("rank", "device_id", "device_name", "owner_username", "created_at",
                    F.col("temperature").alias("latest_temperature"),
                    F.col("humidity").alias("latest_humidity"),
                    F.col("recorded_at").alias("latest_recorded_at"),
                    F.coalesce("is_online", F.lit(False)).alias("is_online"),
                    total.alias("total_items"), F.ceil(total / F.lit(limit)).cast("bigint").alias("total_pages"))
            .orderBy("rank"))


def firmware_updates(devices: DataFrame, firmware: DataFrame) -> DataFrame:
    """Per device, the newest current release for its type and whether it differs from the
    installed version (a missing installed version differs; no release means no update)."""
    latest = (firmware.filter(F.col("is_current")).groupBy("device_type")
              .agg(F.max_by("version", F.struct("created_at", "id")).alias("latest_version")))
    out = devices.join(latest, "device_type", "left")
    update = F.col("latest_version").isNotNull() & ~F.col("firmware_version").eqNullSafe(F.col("latest_version"))
    return out.select(F.col("id").alias("device_id"), "device_type", "firmware_version", "latest_version",
                      update.alias("update_available"))


def visible_devices(devices: DataFrame, users: DataFrame, user_id) -> DataFrame:
    """Device ids a user may see: all for an active admin, their own for an active
    viewer, none for an inactive or unknown user."""
    me = users.filter((F.col("id") == F.lit(user_id)) & F.col("is_active")).select(
        F.col("role").alias("_role"), F.col("id").alias("_me"))
    return (devices.join(me, (me["_role"] == "admin") | (devices["user_id"] == me["_me"]), "left_semi")
            .select(F.col("id").alias("device_id")))


def scope_to_user(df: DataFrame, devices: DataFrame, users: DataFrame, user_id=None,
                  column: str = "device_id") -> DataFrame:
    """Restrict any device-keyed DataFrame to what ``user_id`` may see; ``None`` is unscoped.

    The user's row is at most one row, so the visibility test joins a one-row side (a
    broadcast) and the result is a semi join on the device key.
    """
    if user_id is None:
        return df
    return df.join(visible_devices(devices, users, user_id).withColumnRenamed("device_id", column), column,
                   "left_semi")


def kanban_totals(board: DataFrame) -> DataFrame:
    """Board totals: devices per column, online and offline devices and open alerts."""
    return board.agg(
        F.count_if(F.col("board_column") == "normal").alias("normal"),
        F.count_if(F.col("board_column") == "alert").alias("alert"),
        F.count_if(F.col("board_column") == "disconnected").alias("disconnected"),
        F.count_if(F.col("connection_status") == "online").alias("online"),
        F.count_if(F.col("connection_status") != "online").alias("offline"),
        F.coalesce(F.sum("active_alerts"), F.lit(0)).alias("active_alerts"))
