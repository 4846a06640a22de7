"""Alerts under the rules of their time equal a reading-by-reading replay."""

import os
from collections import defaultdict

import pytest

from tests import models
from thermofleet.operators import alerts
from thermofleet.plans import reports
from thermofleet.sources import read_table

FIELDS = ("alert_type", "threshold_value", "hysteresis", "status")


def _states(rules, changes):
    """Per (stored id, None) or (None, change id): the device and its states in order of time."""
    timeline = {(r.id, None): [(r.created_at.timestamp() if r.created_at else float("-inf"), {f: r[f] for f in FIELDS})] for r in rules}
    device = {(r.id, None): r.device_id for r in rules}
    for c in sorted(changes, key=lambda c: (c.changed_at, c.change_id)):
        op, at = c.op.strip().lower(), c.changed_at.timestamp()
        given = {f: c[f] for f in FIELDS if c[f] is not None}
        if "alert_type" in given:
            given["alert_type"] = given["alert_type"].lower()
        if op == "create":
            timeline[None, c.change_id] = [(at, {"hysteresis": 2, "status": "active", **given})]
            device[None, c.change_id] = c.device_id
        else:
            states = timeline[c.rule_id, None]
            states.append((max(at, states[0][0]), None if op == "delete" else {**states[-1][1], **given}))
    return timeline, device


def _breaches(state, reading):
    kind, margin = state["alert_type"], state["hysteresis"] or 0
    value = reading.temperature if kind.startswith("temperature") else reading.humidity
    limit = state["threshold_value"]
    return value > limit + margin if kind.endswith("high") else value < limit - margin


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_replay(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    tables = {n: read_table(spark, location, n) for n in ("alerts", "rule_changes", "devices", "users", "alert_history", "sensor_readings")}
    decisions = alerts.rule_change_decisions(*[tables[n] for n in ("alerts", "rule_changes", "devices", "users")])
    accepted = {r.change_id for r in decisions.filter("reason IS NULL").collect()}
    timeline, device = _states(tables["alerts"].collect(), [c for c in tables["rule_changes"].collect() if c.change_id in accepted])
    of_device = defaultdict(list)
    for rule, d in device.items():
        of_device[d].append(rule)
    order = {rule: i for i, rule in enumerate(timeline)}
    events = [(order[h.alert_id, None], h.triggered_at.timestamp(), 0, None) for h in tables["alert_history"].collect() if (h.alert_id, None) in order]
    for r in tables["sensor_readings"].filter("NOT is_synced_late AND received_at IS NOT NULL").collect():
        at = r.received_at.timestamp()
        for rule in of_device[r.device_id]:
            held = [state for since, state in timeline[rule] if since <= at]
            if held and held[-1] and held[-1]["status"] == "active" and _breaches(held[-1], r):
                events.append((order[rule], at, 1, r.id))
    names = list(timeline)
    want = sorted(((rid, *names[rule]) for rule, rid in models.cooldown(events)), key=repr)
    got = reports.point_in_time_alerts(spark, location).collect()
    assert sorted(((r.reading_id, r.alert_id, r.created_by_change) for r in got), key=repr) == want and (want or scale == "odd")
