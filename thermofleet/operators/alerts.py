"""Threshold alerts: rule tests, cooldown firing, latching alarms, summaries and actions.

Rules are a small dimension keyed by device; readings are the large fact. Rule tests
join them on ``device_id`` and let adaptive execution broadcast the rules or split a
hot device's partition (skew join) at run time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from thermofleet.functions import measure_for, seconds_between
from thermofleet.operators.sequential import gap_segments, key_changes, sorted_fold
from thermofleet.session import materialize

HIGH_TYPES = ("temperature_high", "humidity_high")


def rule_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (reading, active rule of its device) that the reading breaches.

    High rules breach when the value exceeds threshold + hysteresis, low rules when it is
    below threshold - hysteresis; strict, on the stored two-decimal values, with a null
    hysteresis counting as 0. Every reading takes part, late and failed reads included.
    """
    active = rules.filter(F.col("status") == "active").select(
        F.col("id").alias("alert_id"), "device_id", "alert_type", "threshold_value",
        F.coalesce("hysteresis", F.lit(0).cast("decimal(5,2)")).alias("_margin"))
    joined = readings.select(F.col("id").alias("reading_id"), "device_id", "temperature", "humidity",
                             "recorded_at", "received_at", "is_synced_late").join(active, "device_id")
    value = measure_for("alert_type")
    high = F.col("alert_type").isin(*HIGH_TYPES)
    breached = F.when(high, value > F.col("threshold_value") + F.col("_margin")) \
        .otherwise(value < F.col("threshold_value") - F.col("_margin"))
    return (joined.filter(breached)
            .select("reading_id", "alert_id", "device_id", "alert_type", value.alias("value"),
                    "threshold_value", "recorded_at", "received_at", "is_synced_late"))


def live_breaches(breaches: DataFrame, include_late: bool = False) -> DataFrame:
    """Breaches that may fire: live readings only, or with ``include_late`` every reading.

    A firing is stamped with the arrival time, so readings without one never fire.
    """
    arrived = F.col("received_at").isNotNull()
    if include_late:
        return breaches.filter(arrived)
    return breaches.filter(arrived & (F.col("is_synced_late") == F.lit(False)))


FIRED_SCHEMA = ("alert_id bigint, reading_id bigint, device_id bigint, triggered_at timestamp, "
                "value decimal(5,2), threshold decimal(5,2), status string")


def _cooldown_kernel(cooldown_us: int):
    def kernel(batch: pd.DataFrame, state: dict) -> pd.DataFrame:
        starts = key_changes(batch, ["alert_id", "_segment"], state)
        t = batch["_t"].to_numpy()
        kind = batch["_kind"].to_numpy()
        fire = np.zeros(len(batch), dtype=bool)
        last = state.get("last")
        for i in range(len(batch)):
            if starts[i]:
                last = None
            if kind[i] == 0:
                last = t[i]
            elif last is None or t[i] - last >= cooldown_us:
                fire[i] = True
                last = t[i]
        state["last"] = last
        out = batch.loc[fire, ["alert_id", "reading_id", "device_id", "triggered_at", "value", "threshold"]]
        return out.assign(status="active")
    return kernel


def fire_alerts(breaches: DataFrame, history: DataFrame, cooldown_s: int = 600) -> DataFrame:
    """Fire alerts from breaches with a per-rule cooldown measured from the last firing.

    Per rule, earlier firings (``history.triggered_at``, any status) and breaches (at their
    arrival time ``received_at``) are taken in time order, history first on ties and
    breaches by reading id. A breach fires unless a firing lies less than ``cooldown_s``
    before it; suppressed breaches do not restart the clock. Pass breaches already
    restricted with :func:`live_breaches`.
    """
    b = breaches.select("alert_id", "reading_id", "device_id", F.col("received_at").alias("triggered_at"),
                        "value", F.col("threshold_value").alias("threshold"), F.lit(1).alias("_kind"))
    if cooldown_s > 0:
        # of breaches at one time only the first can fire, so a busy rule's fold is bounded by time
        first = F.min(F.struct("reading_id", "device_id", "value", "threshold")).alias("_first")
        b = (b.groupBy("alert_id", "triggered_at").agg(first)
             .select("alert_id", "_first.reading_id", "_first.device_id", "triggered_at", "_first.value", "_first.threshold",
                     F.lit(1).alias("_kind")))
    seeds = (history.select("alert_id", "triggered_at")
             .select("alert_id", F.lit(0).cast("bigint").alias("reading_id"),  # a null would turn ids into floats
                     F.lit(0).cast("bigint").alias("device_id"), "triggered_at",
                     F.lit(None).cast("decimal(5,2)").alias("value"),
                     F.lit(None).cast("decimal(5,2)").alias("threshold"), F.lit(0).alias("_kind")))
    events = b.unionByName(seeds).withColumn("_t", F.unix_micros("triggered_at"))
    events = gap_segments(events, ["alert_id"], "triggered_at", cooldown_s)
    return sorted_fold(events, ["alert_id", "_segment"], ["_t", "_kind", "reading_id"],
                       _cooldown_kernel(cooldown_s * 1_000_000), FIRED_SCHEMA)


def as_history(fired: DataFrame) -> DataFrame:
    """Firings with the columns that stored alert history has beside theirs."""
    return (fired.withColumn("id", F.xxhash64("alert_id", "reading_id").bitwiseAND(F.lit((1 << 63) - 1)))
            .withColumn("acknowledged_at", F.lit(None).cast("timestamp"))
            .withColumn("acknowledged_by", F.lit(None).cast("bigint")))


def refresh_rule_counters(rules: DataFrame, fired: DataFrame) -> DataFrame:
    """Rules' trigger counts and last trigger times after new firings (null count as 0)."""
    per_rule = fired.groupBy("alert_id").agg(F.count(F.lit(1)).alias("_n"),
                                             F.max("triggered_at").alias("_last"))
    return (rules.select(F.col("id").alias("alert_id"), "trigger_count", "last_triggered")
            .join(per_rule, "alert_id", "left")
            .select("alert_id",
                    (F.coalesce("trigger_count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("int")
                    .alias("trigger_count"),
                    F.coalesce("_last", "last_triggered").alias("last_triggered")))


def alarm_state_changes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Latching hysteresis alarm per active rule; one row per reading where it switches.

    A high rule's alarm turns on above the threshold and off below threshold -
    hysteresis; low rules mirror that; the alarm starts off and readings go in
    (recorded_at, id) order. Only decisive readings (those that set a state) can switch
    it, so the state before each decisive reading is the previous decisive reading's
    signal: a lag within each (rule, day), carried across days from a per-day summary.
    """
    active = rules.filter(F.col("status") == "active").select(
        F.col("id").alias("alert_id"), "device_id", "alert_type", "threshold_value",
        F.coalesce("hysteresis", F.lit(0).cast("decimal(5,2)")).alias("_margin"))
    ev = readings.select(F.col("id").alias("reading_id"), "device_id", "temperature", "humidity",
                         "recorded_at").join(active, "device_id")
    value = measure_for("alert_type")
    thr, margin = F.col("threshold_value"), F.col("_margin")
    high = F.col("alert_type").isin(*HIGH_TYPES)
    signal = (F.when(high & (value > thr), True).when(high & (value < thr - margin), False)
              .when(~high & (value < thr), True).when(~high & (value > thr + margin), False))
    dec = (ev.select("alert_id", "reading_id", "device_id", "recorded_at", value.alias("value"),
                     signal.alias("is_on"), F.to_date("recorded_at").alias("_day"))
           .filter(F.col("is_on").isNotNull()))
    in_day = Window.partitionBy("alert_id", "_day").orderBy("recorded_at", "reading_id")
    dec = dec.withColumn("_prev", F.lag("is_on").over(in_day))
    days = dec.groupBy("alert_id", "_day").agg(
        F.max_by("is_on", F.struct("recorded_at", "reading_id")).alias("_last"))
    carry = days.select("alert_id", "_day",
                        F.lag("_last").over(Window.partitionBy("alert_id").orderBy("_day")).alias("_carry"))
    prev = F.coalesce("_prev", "_carry", F.lit(False))
    return (dec.join(carry, ["alert_id", "_day"]).filter(F.col("is_on") != prev)
            .select("alert_id", "reading_id", "device_id", "recorded_at", "value", "is_on"))


def alert_summary(devices: DataFrame, rules: DataFrame, history: DataFrame) -> DataFrame:
    """Per device: active and acknowledged alert counts, last alert time and its rule types.

    History is aggregated per rule first, then joined to the (small) rules and rolled up
    per device, so the fact table is shuffled once as partial aggregates.
    """
    per_rule = history.groupBy("alert_id").agg(
        F.count_if(F.col("status") == "active").alias("_active"),
        F.count_if(F.col("status") == "acknowledged").alias("_ack"),
        F.max("triggered_at").alias("_last"))
    per_device = (rules.select(F.col("id").alias("alert_id"), "device_id", "alert_type")
                  .join(per_rule, "alert_id", "left")
                  .groupBy("device_id")
                  .agg(F.coalesce(F.sum("_active"), F.lit(0)).alias("active_alerts"),
                       F.coalesce(F.sum("_ack"), F.lit(0)).alias("acknowledged_alerts"),
                       F.max("_last").alias("last_alert_time"),
                       F.array_join(F.array_sort(F.collect_set("alert_type")), ", ").alias("alert_types")))
    return (devices.select(F.col("id").alias("device_id"), "device_name").join(per_device, "device_id", "left")
            .select("device_id", "device_name",
                    F.coalesce("active_alerts", F.lit(0)).cast("bigint").alias("active_alerts"),
                    F.coalesce("acknowledged_alerts", F.lit(0)).cast("bigint").alias("acknowledged_alerts"),
                    "last_alert_time", "alert_types"))


def _named_history(history: DataFrame, rules: DataFrame, devices: DataFrame) -> DataFrame:
    return (history.join(rules.select(F.col("id").alias("alert_id"), "alert_type"), "alert_id")
            .join(devices.select(F.col("id").alias("device_id"), "device_name", F.col("user_id").alias("_owner")),
                  "device_id"))


def recent_alerts(history: DataFrame, rules: DataFrame, devices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest fired alerts (triggered_at, then id, descending) with device name and
    rule type; a top-k, so only k rows per task reach the final merge."""
    top = (_named_history(history, rules, devices)
           .orderBy(F.desc("triggered_at"), F.desc("id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("triggered_at"), F.desc("id"))).cast("int")
    return top.select(rank.alias("rank"), "id", "device_id", "device_name", "alert_type", "value", "threshold",
                      "triggered_at", "status")


def recent_alerts_per_user(history: DataFrame, rules: DataFrame, devices: DataFrame, users: DataFrame,
                           k: int = 10) -> DataFrame:
    """For each owner, the ``k`` newest alerts on their devices.

    The per-owner rank filter plans as a window group limit, which keeps only the top
    ``k`` rows per owner in each task before the shuffle.
    """
    named = (_named_history(history, rules, devices)
             .join(users.select(F.col("id").alias("_owner")), "_owner", "left_semi"))
    w = Window.partitionBy("_owner").orderBy(F.desc("triggered_at"), F.desc("id"))
    return (named.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select(F.col("_owner").alias("user_id"), "rank", "id", "device_id", "device_name", "alert_type",
                    "value", "triggered_at", "status"))


def active_rules(rules: DataFrame) -> DataFrame:
    """Each device's active rules ranked by last trigger (newest first, never last), then id."""
    w = Window.partitionBy("device_id").orderBy(F.desc_nulls_last("last_triggered"), "id")
    return (rules.filter(F.col("status") == "active")
            .select("device_id", F.row_number().over(w).cast("int").alias("rank"), "id", "alert_type",
                    "threshold_value", "hysteresis", "last_triggered", "trigger_count"))


def _admin_actions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Actions with their plain verb, and whether an active admin took them."""
    admins = users.filter((F.col("role") == "admin") & F.col("is_active")).select(
        F.col("id").alias("actor_id"), F.lit(True).alias("_admin"))
    return actions.withColumn("_verb", F.lower(F.trim(F.col("action")))).join(admins, "actor_id", "left")


VERBS = ("acknowledge", "resolve")


def rejected_alert_actions(history: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Actions that change nothing because of their verb, actor or target, with a reason."""
    # the few alerts that actions name are looked up before the join, so the history is not shuffled for them
    named = actions.select(F.col("history_id").alias("id")).distinct()
    known = history.select("id").join(named, "id", "left_semi").select(F.col("id").alias("history_id"), F.lit(True).alias("_known"))
    reason = (F.when(~F.col("_verb").isin(*VERBS), "unknown_action")
              .when(F.col("_admin").isNull(), "not_admin")
              .when(F.col("_known").isNull(), "unknown_alert"))
    return (_admin_actions(actions, users).join(known, "history_id", "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()).select("action_id", "history_id", "actor_id", "reason"))


def _with_effective_actions(history: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Alert history with ``_ack`` and ``_res``, the actions that changed each alert's status.

    With actions in (acted_at, action_id) order, an acknowledgement applies only while
    the alert is still ``active``: that is the first acknowledgement, if it precedes
    every resolve. Any resolve closes an open alert. So per alert only the first valid
    acknowledgement and the first valid resolve matter: two ``min`` aggregates.
    """
    valid = _admin_actions(actions, users).filter(F.col("_verb").isin(*VERBS) & F.col("_admin").isNotNull())
    order = F.struct("acted_at", "action_id", "actor_id")
    per_alert = valid.groupBy(F.col("history_id").alias("id")).agg(
        F.min(F.when(F.col("_verb") == "acknowledge", order)).alias("_ack"),
        F.min(F.when(F.col("_verb") == "resolve", order)).alias("_res"))
    ack_applies = (F.col("status") == "active") & (F.col("_res").isNull() | (F.col("_ack") < F.col("_res")))
    resolves = F.col("status").isin("active", "acknowledged")
    return (history.join(per_alert, "id", "left")
            .select(*history.columns, F.when(ack_applies, F.col("_ack")).alias("_ack"),
                    F.when(resolves, F.col("_res")).alias("_res")))


def apply_alert_actions(history: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Alert history after admins' acknowledge and resolve actions; status only moves forward."""
    h = _with_effective_actions(history, actions, users)
    status = (F.when(F.col("_res").isNotNull(), "resolved").when(F.col("_ack").isNotNull(), "acknowledged")
              .otherwise(F.col("status")))
    return h.select("id", "alert_id", "device_id", "triggered_at", status.alias("status"),
                    F.coalesce("_ack.acted_at", "acknowledged_at").alias("acknowledged_at"),
                    F.when(F.col("_ack").isNotNull(), F.col("_ack.actor_id")).otherwise(F.col("acknowledged_by"))
                    .alias("acknowledged_by"))


def resolution_times(history: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per rule and admin: the alerts they acknowledged and resolved, and the mean and longest wait.

    Waits run from the firing to the action, in seconds, and count only actions that
    changed the alert's status; an action dated before the firing has a negative wait.
    """
    h = _with_effective_actions(history, actions, users)
    wait = lambda taken: F.when(F.col(taken).isNotNull(), seconds_between(f"{taken}.acted_at", "triggered_at"))
    none = F.lit(None).cast("bigint")
    taken = F.array(F.struct(F.col("_ack.actor_id").alias("admin_id"), wait("_ack").alias("ack_s"), none.alias("resolve_s")),
                    F.struct(F.col("_res.actor_id").alias("admin_id"), none.alias("ack_s"), wait("_res").alias("resolve_s")))
    return (h.select("alert_id", F.inline(taken)).filter("admin_id IS NOT NULL").groupBy("alert_id", "admin_id")
            .agg(F.count("ack_s").alias("acknowledged"), F.avg("ack_s").alias("avg_ack_s"), F.max("ack_s").alias("max_ack_s"),
                 F.count("resolve_s").alias("resolved"), F.avg("resolve_s").alias("avg_resolve_s"),
                 F.max("resolve_s").alias("max_resolve_s")))


RULE_DECISION_SCHEMA = "change_id bigint, reason string"


def _rule_change_kernel(max_rules: int):
    def kernel(batch: pd.DataFrame, state: dict) -> pd.DataFrame:
        starts = key_changes(batch, ["_device"], state)
        kind = batch["_kind"].to_numpy()
        op = batch["op"].to_numpy()
        rule = batch["rule_id"].to_numpy()
        static = batch["_static"].to_numpy()
        change = batch["change_id"].to_numpy()
        live = state.get("live") or set()
        ids, reasons = [], []
        for i in range(len(batch)):
            if starts[i]:
                live = set()
            if kind[i] == 0:
                live.add(rule[i])
                continue
            reason = static[i]
            if reason is None:
                if op[i] == "create":
                    if len(live) >= max_rules:
                        reason = "rule_limit"
                    else:
                        live.add(("new", change[i]))
                elif rule[i] not in live:
                    reason = "unknown_rule"
                elif op[i] == "delete":
                    live.discard(rule[i])
            ids.append(change[i])
            reasons.append(reason)
        state["live"] = live
        return pd.DataFrame({"change_id": pd.array(ids, dtype="Int64"), "reason": pd.array(reasons, dtype=object)})
    return kernel


def rule_change_decisions(rules: DataFrame, changes: DataFrame, devices: DataFrame, users: DataFrame,
                          max_rules: int = 10) -> DataFrame:
    """Every rule change with a reason (null when accepted), in (changed_at, change_id) order.

    Checks that need no history (actor rights, device state, field values) are plain
    column expressions. Whether a rule still exists, and whether a device is below
    ``max_rules`` rules, depend on earlier accepted changes: a fold per device, seeded
    with the device's stored rules.
    """
    ch = changes.withColumn("op", F.lower(F.trim("op")))
    stored = rules.select(F.col("id").alias("rule_id"), F.col("device_id").alias("_rule_device"))
    ch = ch.join(stored, "rule_id", "left")
    device = F.when(ch["op"] == "create", F.col("device_id")).otherwise(F.col("_rule_device"))
    ch = ch.withColumn("_device", device)
    dev = devices.select(F.col("id").alias("_device"), F.col("user_id").alias("_owner"), "deleted_at")
    act = users.filter(F.col("is_active")).select(F.col("id").alias("actor_id"), F.col("role").alias("_role"),
                                                  F.lit(True).alias("_known"))
    ch = ch.join(dev, "_device", "left").join(act, "actor_id", "left")
    lowered = F.lower("alert_type")
    static = (F.when(~ch["op"].isin("create", "update", "delete"), "unknown_op")
              .when(F.col("_device").isNull() & (ch["op"] != "create"), "unknown_rule")
              .when(F.col("_owner").isNull(), "unknown_device")
              .when(F.col("_known").isNull(), "unknown_user")
              .when((F.col("_owner") != F.col("actor_id")) & ~F.coalesce(F.col("_role") == "admin", F.lit(False)),
                    "forbidden")
              .when((ch["op"] == "create") & F.col("deleted_at").isNotNull(), "device_deleted")
              .when((ch["op"] == "create") & ~F.coalesce(lowered.isin(*RULE_TYPES_LOWER), F.lit(False)),
                    "invalid_type")
              .when((ch["op"] == "create") & F.col("threshold_value").isNull(), "missing_threshold")
              .when((ch["op"] == "update") & F.col("alert_type").isNotNull() & ~lowered.isin(*RULE_TYPES_LOWER),
                    "invalid_type")
              .when((ch["op"] != "delete") & F.col("status").isNotNull()
                    & ~F.col("status").isin("active", "inactive"), "invalid_status"))
    ch = ch.withColumn("_static", static)
    rejected_early = ch.filter(F.col("_device").isNull()).select("change_id", F.col("_static").alias("reason"))
    events = ch.filter(F.col("_device").isNotNull()).select(
        "_device", "change_id", "op", "rule_id", "_static", "changed_at", F.lit(1).alias("_kind"))
    seeds = (rules.select(F.col("device_id").alias("_device"), F.col("id").alias("rule_id"))
             .join(events.select("_device").distinct(), "_device", "left_semi")
             .select("_device", F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("string").alias("op"),
                     "rule_id", F.lit(None).cast("string").alias("_static"),
                     F.lit(None).cast("timestamp").alias("changed_at"), F.lit(0).alias("_kind")))
    folded = sorted_fold(events.unionByName(seeds), ["_device"], ["_kind", "changed_at", "change_id"],
                         _rule_change_kernel(max_rules), RULE_DECISION_SCHEMA)
    return folded.unionByName(rejected_early)


RULE_TYPES_LOWER = ("temperature_high", "temperature_low", "humidity_high", "humidity_low")


def apply_rule_changes(rules: DataFrame, history: DataFrame, changes: DataFrame, devices: DataFrame,
                       users: DataFrame, max_rules: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rules after accepted changes, the history without deleted rules' alerts, and decisions.

    New rules take id ``max(stored id) + change_id`` (unique without a numbering pass),
    the lower-cased type, hysteresis 2.00 and status ``active`` unless given. Updates set
    each given field to its last accepted value.
    """
    # decided once; rules, history and the caller all go by it
    decisions = materialize(rule_change_decisions(rules, changes, devices, users, max_rules))
    ok = changes.join(decisions.filter(F.col("reason").isNull()), "change_id", "left_semi") \
        .withColumn("op", F.lower(F.trim("op")))
    base = rules.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    created = ok.filter(F.col("op") == "create").select(
        (base + F.col("change_id")).alias("id"), "device_id", F.lower("alert_type").alias("alert_type"),
        "threshold_value", F.coalesce("hysteresis", F.lit(2).cast("decimal(5,2)")).alias("hysteresis"),
        F.coalesce("status", F.lit("active")).alias("status"), F.col("change_id").alias("created_by_change"))
    deleted = ok.filter(F.col("op") == "delete").select(F.col("rule_id").alias("id"))
    order = F.struct("changed_at", "change_id")
    fields = ("alert_type", "threshold_value", "hysteresis", "status")
    updates = (ok.filter(F.col("op") == "update").withColumn("alert_type", F.lower("alert_type"))
               .groupBy(F.col("rule_id").alias("id"))
               .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_{c}") for c in fields]))
    kept = (rules.join(deleted, "id", "left_anti").join(updates, "id", "left")
            .select("id", "device_id", *[F.coalesce(f"_{c}", c).alias(c) for c in fields],
                    F.lit(None).cast("bigint").alias("created_by_change")))
    history_after = history.join(deleted.withColumnRenamed("id", "alert_id"), "alert_id", "left_anti")
    return kept.unionByName(created), history_after, decisions


def acknowledgement_latency(history: DataFrame) -> DataFrame:
    """Per device: acknowledged alerts (with an acknowledgement time not before the
    firing), and the mean and longest seconds from firing to acknowledgement."""
    acked = history.filter(F.col("acknowledged_at").isNotNull() & (F.col("acknowledged_at") >= F.col("triggered_at")))
    wait = F.unix_seconds("acknowledged_at") - F.unix_seconds("triggered_at")
    return (acked.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("acknowledged"), F.avg(wait.cast("double")).alias("avg_seconds"),
                 F.max(wait).alias("max_seconds")))


_ALWAYS = "0001-01-01 00:00:00"


def rule_versions(rules: DataFrame, changes: DataFrame, devices: DataFrame, users: DataFrame, max_rules: int = 10) -> DataFrame:
    """Every state that an alert rule was in, with the time ``[since, until)`` it held.

    Stored rules start when they were created, rules added by a change at its time; each
    accepted change ends one state and, unless it deletes the rule, starts the next. ``rule``
    numbers stored rules (even) and added ones (odd) without a clash. Times are whole seconds:
    a change already holds for everything in its second.
    """
    decisions = rule_change_decisions(rules, changes, devices, users, max_rules)
    done = (changes.join(decisions.filter(F.col("reason").isNull()), "change_id", "left_semi")
            .withColumn("op", F.lower(F.trim("op"))).withColumn("alert_type", F.lower("alert_type")))
    fields = ["alert_type", "threshold_value", "hysteresis", "status"]
    none = F.lit(None).cast("bigint")
    added = F.col("op") == "create"
    stored = rules.select((2 * F.col("id")).alias("rule"), F.lit(0).alias("_nth"), none.alias("change_id"), "device_id", *fields,
                          F.coalesce("created_at", F.lit(_ALWAYS).cast("timestamp")).alias("_at"), F.lit(False).alias("_gone"))
    changed = done.select(
        F.when(added, 2 * F.col("change_id") + 1).otherwise(2 * F.col("rule_id")).alias("rule"), F.lit(1).alias("_nth"), "change_id",
        F.when(added, F.col("device_id")).alias("device_id"), "alert_type", "threshold_value",
        F.coalesce("hysteresis", F.when(added, F.lit(2).cast("decimal(5,2)"))).alias("hysteresis"),
        F.coalesce("status", F.when(added, F.lit("active"))).alias("status"),
        F.col("changed_at").alias("_at"), (F.col("op") == "delete").alias("_gone"))
    order = Window.partitionBy("rule").orderBy("_nth", "_at", "change_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = stored.unionByName(changed).select(
        "rule", "_nth", "change_id", "_gone", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("device_id", *fields)],
        F.date_trunc("second", F.greatest("_at", F.first("_at").over(so_far))).alias("since"), "_at")
    return (states.withColumn("until", F.lead("since").over(order)).filter(~F.col("_gone"))
            .select("rule", "device_id", *fields, "since", "until"))


def point_in_time_alerts(readings: DataFrame, versions: DataFrame, history: DataFrame, cooldown_s: int = 600) -> DataFrame:
    """The alerts that live readings would have fired under the rules of their time.

    ``versions`` come from :func:`rule_versions`. A rule's cooldown runs on across its changes
    and counts its stored firings. Firings of an added rule name the change that added it
    (``created_by_change``) instead of an ``alert_id``.
    """
    named = versions.withColumn("id", F.struct("rule", "since", "until"))
    held = (F.col("received_at") >= F.col("alert_id.since")) & (
        F.col("alert_id.until").isNull() | (F.col("received_at") < F.col("alert_id.until")))
    breaches = live_breaches(rule_breaches(readings, named)).filter(held).withColumn("alert_id", F.col("alert_id.rule"))
    fired = fire_alerts(breaches, history.withColumn("alert_id", 2 * F.col("alert_id")), cooldown_s)
    added = F.pmod("alert_id", F.lit(2)) == 1
    return fired.select("reading_id", F.when(~added, F.shiftright("alert_id", 1)).alias("alert_id"),
                        F.when(added, F.shiftright("alert_id", 1)).alias("created_by_change"),
                        "device_id", "triggered_at", "value", "threshold")
