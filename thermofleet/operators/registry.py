"""Device registry changes from a table of requested operations (``device_ops``).

Each operator checks every request against the stored tables and returns the new
state plus a decision per request; nothing is updated in place. Requests apply in
``(requested_at, seq)`` order.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from thermofleet.functions import in_types

AUDIT_MESSAGES = {"register": "Device Registered", "update": "Device Updated", "delete": "Device Deleted",
                  "provision": "Device Provisioned"}


def _new_tokens(seq: pd.Series) -> pd.Series:
    """``DEV_`` + 32 hex digits from the operating system's secure random source."""
    return pd.Series([f"DEV_{secrets.token_hex(16)}" for _ in range(len(seq))])


def new_device_tokens(col):
    """A fresh random token per row (nondeterministic: write the result once before use)."""
    return F.pandas_udf(_new_tokens, T.StringType()).asNondeterministic()(col)


def _blank(c):
    """Empty in the backend's sense: null, the empty string or ``"0"``."""
    return F.col(c).isNull() | (F.col(c) == "") | (F.col(c) == "0")


def _active_users(users: DataFrame) -> DataFrame:
    return users.filter(F.col("is_active")).select(F.col("id").alias("actor_id"), F.col("role").alias("_role"),
                                                   F.lit(True).alias("_known"))


def registration_decisions(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Every ``register`` request with a ``reason`` (null when accepted).

    ``unknown_user`` for an actor that is not an active user, ``missing_field`` for an
    empty name or type, ``duplicate_name`` when the owner already has that name
    (ignoring case, deleted devices included) or an earlier request in this run took it.
    """
    regs = ops.filter(F.col("op") == "register").join(_active_users(users), "actor_id", "left")
    owned = devices.select(F.col("user_id").alias("actor_id"), F.lower("device_name").alias("_lname")).distinct() \
        .withColumn("_taken", F.lit(True))
    regs = regs.withColumn("_lname", F.lower("device_name")).join(owned, ["actor_id", "_lname"], "left")
    valid = F.col("_known").isNotNull() & ~_blank("device_name") & ~_blank("device_type")
    first = Window.partitionBy("actor_id", "_lname", valid).orderBy("requested_at", "seq")
    reason = (F.when(F.col("_known").isNull(), "unknown_user")
              .when(_blank("device_name") | _blank("device_type"), "missing_field")
              .when(F.col("_taken").isNotNull() | (F.row_number().over(first) > 1), "duplicate_name"))
    return regs.withColumn("reason", reason)


def register_devices(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted registrations as new device rows, each with a fresh token and id.

    Ids are the largest stored id plus the request's ``seq`` (unique, no global
    numbering pass). Tokens are random; a job must write them once before use.
    """
    decided = registration_decisions(devices, ops, users).filter(F.col("reason").isNull())
    base = devices.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return decided.select("seq", (base + F.col("seq")).alias("device_id"), F.col("actor_id").alias("user_id"),
                          new_device_tokens(F.col("seq")).alias("device_token"), "device_name", "device_type",
                          "description", "location", F.lit(True).alias("is_active"),
                          F.col("requested_at").alias("created_at"))


def _owner_checked(ops: DataFrame, op: str, devices: DataFrame, users: DataFrame) -> DataFrame:
    dev = devices.select(F.col("id").alias("device_id"), F.col("user_id").alias("_owner"))
    return (ops.filter(F.col("op") == op).join(dev, "device_id", "left")
            .join(_active_users(users), "actor_id", "left"))


def _authorised_reason():
    return (F.when(F.col("_owner").isNull(), "unknown_device").when(F.col("_known").isNull(), "unknown_user")
            .when((F.col("_owner") != F.col("actor_id")) & ~F.coalesce(F.col("_role") == "admin", F.lit(False)),
                  "forbidden"))


PATCH_FIELDS = ("device_name", "description", "location", "is_active")


def patch_decisions(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Every ``update`` request with a reason: the owner or an admin must send at least one field."""
    checked = _owner_checked(ops, "update", devices, users)
    empty = F.lit(True)
    for c in PATCH_FIELDS:
        empty = empty & F.col(c).isNull()
    reason = F.coalesce(_authorised_reason(), F.when(empty, F.lit("empty_patch")))
    return checked.withColumn("reason", reason)


def patch_devices(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Devices after accepted partial updates: each field takes the last non-null value sent."""
    accepted = patch_decisions(devices, ops, users).filter(F.col("reason").isNull())
    order = F.struct("requested_at", "seq")
    latest = accepted.groupBy("device_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_{c}") for c in PATCH_FIELDS],
        F.max("requested_at").alias("_updated"))
    return (devices.withColumnRenamed("id", "device_id").join(latest, "device_id", "left")
            .select("device_id", *[F.coalesce(f"_{c}", c).alias(c) for c in PATCH_FIELDS],
                    F.coalesce("_updated", "updated_at").alias("updated_at")))


def retire_decisions(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Every ``delete`` request with a reason: the owner or an admin may delete, again too."""
    return _owner_checked(ops, "delete", devices, users).withColumn("reason", _authorised_reason())


def retire_devices(devices: DataFrame, rules: DataFrame, history: DataFrame, ops: DataFrame,
                   users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Soft-delete devices; returns (devices after, rules after, history after).

    A retired device becomes inactive with ``deleted_at`` of its last accepted deletion;
    its rules go, and with them (cascade) their fired alerts. Readings stay.
    """
    retired = (retire_decisions(devices, ops, users).filter(F.col("reason").isNull())
               .groupBy("device_id").agg(F.max("requested_at").alias("_deleted")))
    devices_after = (devices.join(retired.withColumnRenamed("device_id", "id"), "id", "left")
                     .withColumn("is_active", F.when(F.col("_deleted").isNotNull(), F.lit(False))
                                 .otherwise(F.col("is_active")))
                     .withColumn("deleted_at", F.coalesce("_deleted", "deleted_at")).drop("_deleted"))
    rules_after = rules.join(retired, "device_id", "left_anti")
    removed_rules = rules.join(retired, "device_id", "left_semi").select(F.col("id").alias("alert_id"))
    history_after = history.join(removed_rules, "alert_id", "left_anti")
    return devices_after, rules_after, history_after


def retirement_report(devices: DataFrame, rules: DataFrame, history: DataFrame, ops: DataFrame,
                      users: DataFrame) -> DataFrame:
    """Per device: active flag and deletion time after retirements, rules and history removed."""
    devices_after, _, _ = retire_devices(devices, rules, history, ops, users)
    retired = (retire_decisions(devices, ops, users).filter(F.col("reason").isNull())
               .select("device_id").distinct())
    gone_rules = rules.join(retired, "device_id", "left_semi").select(F.col("id").alias("alert_id"), "device_id")
    rule_counts = gone_rules.groupBy("device_id").agg(F.count(F.lit(1)).alias("rules_removed"))
    hist_counts = (history.groupBy("alert_id").agg(F.count(F.lit(1)).alias("_n"))
                   .join(gone_rules, "alert_id").groupBy("device_id").agg(F.sum("_n").alias("history_removed")))
    return (devices_after.select(F.col("id").alias("device_id"), "is_active", "deleted_at")
            .join(rule_counts, "device_id", "left").join(hist_counts, "device_id", "left")
            .select("device_id", "is_active", "deleted_at",
                    F.coalesce("rules_removed", F.lit(0)).cast("bigint").alias("rules_removed"),
                    F.coalesce("history_removed", F.lit(0)).cast("bigint").alias("history_removed")))


def provision_decisions(devices: DataFrame, ops: DataFrame) -> DataFrame:
    """Every ``provision`` request with a reason: only the device's owner may provision."""
    dev = devices.select(F.col("id").alias("device_id"), F.col("user_id").alias("_owner"))
    checked = ops.filter(F.col("op") == "provision").join(dev, "device_id", "left")
    reason = F.when(F.col("_owner").isNull(), "unknown_device").when(F.col("_owner") != F.col("actor_id"),
                                                                     "forbidden")
    return checked.withColumn("reason", reason)


def provision_rules(devices: DataFrame, ops: DataFrame) -> DataFrame:
    """Rules appended by accepted provisions, in list order with defaults filled.

    Type defaults to ``temperature_high``, threshold to 0, hysteresis to 2.00. The first
    element whose type is not a known rule type ends its list.
    """
    accepted = provision_decisions(devices, ops).filter(F.col("reason").isNull())
    rules = F.coalesce("alert_rules", F.array().cast("array<struct<type:string,threshold:decimal(5,2),"
                                                      "hysteresis:decimal(5,2)>>"))
    types = F.transform(rules, lambda r: F.coalesce(r["type"], F.lit("temperature_high")))
    bad_at = F.array_position(F.transform(types, lambda t: ~in_types(t)), True)
    kept = F.when(bad_at > 0, F.slice(rules, 1, bad_at - 1)).otherwise(rules)
    return (accepted.select("seq", "device_id", "requested_at", F.posexplode(kept).alias("pos", "_r"))
            .select("seq", F.col("pos").cast("int").alias("pos"), "device_id",
                    F.coalesce(F.col("_r.type"), F.lit("temperature_high")).alias("alert_type"),
                    F.coalesce(F.col("_r.threshold"), F.lit(0).cast("decimal(5,2)")).alias("threshold_value"),
                    F.coalesce(F.col("_r.hysteresis"), F.lit(2).cast("decimal(5,2)")).alias("hysteresis"),
                    F.lit("active").alias("status"), F.col("requested_at").alias("created_at")))


def provision_configs(devices: DataFrame, ops: DataFrame, ingest_url: str, heartbeat_s: int = 300,
                      buffer_size: int = 100) -> DataFrame:
    """Configuration returned to each accepted provision: token, ingest URL, heartbeat, buffer."""
    accepted = provision_decisions(devices, ops).filter(F.col("reason").isNull())
    tokens = devices.select(F.col("id").alias("device_id"), "device_token")
    return accepted.join(tokens, "device_id").select(
        "seq", "device_id", "device_token", F.lit(ingest_url).alias("ingest_url"),
        F.lit(heartbeat_s).alias("heartbeat_s"), F.lit(buffer_size).alias("buffer_size"))


def audit_events(devices: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """INFO ``AUDIT:`` events for accepted device changes, naming the actor.

    The actor's username comes from active users (``anonymous`` otherwise); the address
    and user agent are ``unknown`` as the requests do not carry them. No token appears.
    """
    accepted = (registration_decisions(devices, ops, users).select("seq", "reason")
                .unionByName(patch_decisions(devices, ops, users).select("seq", "reason"))
                .unionByName(retire_decisions(devices, ops, users).select("seq", "reason"))
                .unionByName(provision_decisions(devices, ops).select("seq", "reason"))
                .filter(F.col("reason").isNull()).select("seq"))
    names = users.filter(F.col("is_active")).select(F.col("id").alias("actor_id"), "username")
    message = F.concat(F.lit("AUDIT: "), F.coalesce(*[F.when(F.col("op") == k, F.lit(v))
                                                      for k, v in AUDIT_MESSAGES.items()]))
    return (ops.join(accepted, "seq", "left_semi").join(names, "actor_id", "left")
            .select("seq", F.col("requested_at").alias("logged_at"), F.lit("INFO").alias("level"),
                    message.alias("message"), F.col("actor_id").alias("user_id"),
                    F.coalesce("username", F.lit("anonymous")).alias("username"),
                    F.when(F.col("op") != "register", F.col("device_id")).alias("device_id"),
                    F.lit("unknown").alias("ip_address"), F.lit("unknown").alias("user_agent")))
