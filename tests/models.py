"""Plain sequential models of the ordered folds, for checking the distributed versions."""

from __future__ import annotations

import collections


def cooldown(events, cooldown_s=600):
    """events: (rule, t_seconds, kind, reading_id) with kind 0 = stored firing, 1 = breach.
    Returns the set of (rule, reading_id) that fire."""
    fired, last = set(), {}
    for rule, t, kind, rid in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3] if e[3] is not None else -1)):
        if kind == 0:
            last[rule] = t
        elif rule not in last or t - last[rule] >= cooldown_s:
            fired.add((rule, rid))
            last[rule] = t
    return fired


def rate_limit(requests, limit=100, window_s=60):
    """requests: (client, t_seconds, request_id). Returns {request_id: (admitted, remaining)}."""
    out, windows = {}, collections.defaultdict(collections.deque)
    for client, t, rid in sorted(requests, key=lambda r: (r[0], r[1], r[2])):
        w = windows[client]
        while w and w[0] <= t - window_s:
            w.popleft()
        if len(w) < limit:
            w.append(t)
            out[rid] = (True, limit - len(w))
        else:
            out[rid] = (False, 0)
    return out


def lockouts(attempts, max_attempts=5, lock_s=900):
    """attempts: (user, t_seconds, attempt_id, ok). Returns {attempt_id: (result, failures, until, minutes)}."""
    out, state = {}, {}
    for user, t, aid, ok in sorted(attempts, key=lambda a: (a[0], a[1], a[2])):
        f, lock = state.get(user, (0, None))
        minutes = None
        if lock is not None and lock > t:
            result = "locked_out"
            minutes = (lock - t) // 60
        elif ok:
            result, f, lock = "success", 0, None
        else:
            f += 1
            if f >= max_attempts:
                result, lock = "locked_now", t + lock_s
            else:
                result = "failed"
        state[user] = (f, lock)
        out[aid] = (result, f, lock, minutes)
    return out


RULE_TYPES = {"temperature_high", "temperature_low", "humidity_high", "humidity_low"}


def rule_changes(rules, changes, devices, users, max_rules=10):
    """rules: dicts of stored rules; changes: dicts of changes; devices: {id: (owner, deleted_at)};
    users: {id: (role, is_active)}. Returns (final rules as tuples, {change_id: reason})."""
    live = {r["id"]: dict(r, created_by_change=None) for r in rules}
    reasons = {}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        op = (c["op"] or "").strip().lower()
        reason = None
        rule = live.get(c["rule_id"]) if c["rule_id"] is not None else None
        stored_rule = next((r for r in rules if r["id"] == c["rule_id"]), None)
        device = c["device_id"] if op == "create" else (stored_rule["device_id"] if stored_rule else None)
        user = users.get(c["actor_id"])
        if op not in ("create", "update", "delete"):
            reason = "unknown_op"
        elif device is None and op != "create":
            reason = "unknown_rule"
        elif device not in devices:
            reason = "unknown_device"
        elif user is None or not user[1]:
            reason = "unknown_user"
        elif devices[device][0] != c["actor_id"] and user[0] != "admin":
            reason = "forbidden"
        elif op == "create" and devices[device][1] is not None:
            reason = "device_deleted"
        elif op == "create" and (c["alert_type"] or "").lower() not in RULE_TYPES:
            reason = "invalid_type"
        elif op == "create" and c["threshold_value"] is None:
            reason = "missing_threshold"
        elif op == "update" and c["alert_type"] is not None and c["alert_type"].lower() not in RULE_TYPES:
            reason = "invalid_type"
        elif op != "delete" and c["status"] is not None and c["status"] not in ("active", "inactive"):
            reason = "invalid_status"
        elif op == "create" and sum(1 for r in live.values() if r["device_id"] == device) >= max_rules:
            reason = "rule_limit"
        elif op in ("update", "delete") and rule is None:
            reason = "unknown_rule"
        reasons[c["change_id"]] = reason
        if reason is not None:
            continue
        if op == "create":
            live[("new", c["change_id"])] = {
                "id": None, "device_id": device, "alert_type": c["alert_type"].lower(),
                "threshold_value": c["threshold_value"],
                "hysteresis": c["hysteresis"] if c["hysteresis"] is not None else 2,
                "status": c["status"] or "active", "created_by_change": c["change_id"]}
        elif op == "delete":
            del live[c["rule_id"]]
        else:
            for f in ("threshold_value", "hysteresis", "status"):
                if c[f] is not None:
                    rule[f] = c[f]
            if c["alert_type"] is not None:
                rule["alert_type"] = c["alert_type"].lower()
    final = sorted([(r["id"] if r["created_by_change"] is None else None, r["device_id"], r["alert_type"],
                    float(r["threshold_value"]) if r["threshold_value"] is not None else None,
                    float(r["hysteresis"]) if r["hysteresis"] is not None else None, r["status"],
                    r["created_by_change"]) for r in live.values()], key=repr)
    return final, reasons
