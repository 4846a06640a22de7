"""Ordered folds (cooldown, rate limit, lockouts) against plain sequential models."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import models
from thermofleet.operators import alerts
from thermofleet.sources import read_table

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def _breaches(spark, times, rule=1):
    rows = [(i + 1, rule, 7, at(t), 31.0) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "reading_id long, alert_id long, device_id long, received_at timestamp, v double") \
        .select("reading_id", "alert_id", "device_id", "received_at",
                F.col("v").cast("decimal(5,2)").alias("value"), F.lit(30).cast("decimal(5,2)").alias("threshold_value"))


def _history(spark, times, rule=1):
    return spark.createDataFrame([(rule, at(t)) for t in times], "alert_id long, triggered_at timestamp")


def _fired_times(df):
    return sorted(int((r.triggered_at.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())
                  for r in df.collect())


def test_cooldown_runs_from_last_firing(spark):
    fired = alerts.fire_alerts(_breaches(spark, [0, 300, 599, 600, 900, 1200]), _history(spark, []), 600)
    assert _fired_times(fired) == [0, 600, 1200]


def test_cooldown_is_seeded_by_stored_firings(spark):
    # a stored firing at 100 blocks breaches until 700; equal times count as earlier
    fired = alerts.fire_alerts(_breaches(spark, [100, 650, 700, 1299, 1300]), _history(spark, [100]), 600)
    assert _fired_times(fired) == [700, 1300]


def test_long_cooldown_differs_from_gap_detection(spark):
    # a steady breach every 10 minutes for two days fires once a day with a day-long cooldown
    times = list(range(0, 2 * 86_400, 600))
    fired = alerts.fire_alerts(_breaches(spark, times), _history(spark, []), 86_400)
    assert _fired_times(fired) == [0, 86_400]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("cooldown_s", [600, 86_400])
def test_fire_alerts_matches_sequential_model(spark, data_root, scale, cooldown_s):
    location = os.path.join(data_root, scale)
    readings, rules, history = (read_table(spark, location, n) for n in ("sensor_readings", "alerts", "alert_history"))
    breaches = alerts.live_breaches(alerts.rule_breaches(readings, rules))
    got = {(r.alert_id, r.reading_id) for r in alerts.fire_alerts(breaches, history, cooldown_s).collect()}
    rule_ids = {r.alert_id for r in breaches.select("alert_id").distinct().collect()}
    events = [(r.alert_id, r.received_at.timestamp(), 1, r.reading_id)
              for r in breaches.select("alert_id", "received_at", "reading_id").collect()]
    events += [(r.alert_id, r.triggered_at.timestamp(), 0, None)
               for r in history.select("alert_id", "triggered_at").collect() if r.alert_id in rule_ids]
    assert got == models.cooldown(events, cooldown_s)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_changes_match_sequential_model(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    rules, history, changes, devices, users = (read_table(spark, location, n) for n in (
        "alerts", "alert_history", "rule_changes", "devices", "users"))
    after, _, decisions = alerts.apply_rule_changes(rules, history, changes, devices, users, 10)
    got = sorted([(None if r.created_by_change is not None else r.id, r.device_id, r.alert_type,
                   float(r.threshold_value) if r.threshold_value is not None else None,
                   float(r.hysteresis) if r.hysteresis is not None else None, r.status, r.created_by_change)
                  for r in after.collect()], key=repr)
    final, reasons = models.rule_changes(
        [r.asDict() for r in rules.collect()], [c.asDict() for c in changes.collect()],
        {d.id: (d.user_id, d.deleted_at) for d in devices.collect()},
        {u.id: (u.role, u.is_active) for u in users.collect()})
    assert {r.change_id: r.reason for r in decisions.collect()} == reasons
    assert got == final


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_channel_firing_and_counters(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    readings, rules, history = (read_table(spark, location, n) for n in ("sensor_readings", "alerts", "alert_history"))
    breaches = alerts.live_breaches(alerts.rule_breaches(readings, rules), include_late=True)
    fired = alerts.fire_alerts(breaches, history, 600)
    got = {(r.alert_id, r.reading_id) for r in fired.collect()}
    events = [(r.alert_id, r.received_at.timestamp(), 1, r.reading_id)
              for r in breaches.select("alert_id", "received_at", "reading_id").collect()]
    events += [(r.alert_id, r.triggered_at.timestamp(), 0, None) for r in history.collect()]
    assert got == models.cooldown(events, 600)
    counters = {r.alert_id: r for r in alerts.refresh_rule_counters(rules, fired).collect()}
    per_rule = {}
    for rule, _ in got:
        per_rule[rule] = per_rule.get(rule, 0) + 1
    for r in rules.collect():
        assert counters[r.id].trigger_count == (r.trigger_count or 0) + per_rule.get(r.id, 0)
        if r.id not in per_rule:
            assert counters[r.id].last_triggered == r.last_triggered
