"""Keyed-state stream operators (``applyInPandasWithState``).

Rows of a key reach the state function unsorted within a micro-batch, so each function
sorts its rows by time and id first. Streams are expected in arrival order across
micro-batches, as the batch operators they mirror process them.

Most keys have a row or two in a micro-batch, so a function's cost is its pandas calls and the
columns it is passed, not its rows. What Spark can work out from other columns stays outside.
"""

from __future__ import annotations

import collections

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from thermofleet.operators import access, alerts


def _rows(batches) -> pd.DataFrame:
    """All rows of a key; they come in several batches only if there are many."""
    frames = list(batches)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


# ---- alert cooldown ----------------------------------------------------------------


#: Stands for "no firing yet": earlier than any time, with room to subtract.
NEVER = -2 ** 62


def _cooldown_state(cooldown_us: int):
    def fn(key, batches, state):
        pdf = _rows(batches)
        last, ahead = state.get if state.exists else (NEVER, [])
        t, is_stored = pdf["_t"].to_numpy(), pdf["value"].isna().to_numpy()
        stored = np.unique(np.concatenate([np.array(ahead, np.int64), t[is_stored]]))
        order = np.lexsort((pdf["reading_id"].to_numpy(), t))
        order = order[~is_stored[order]]
        before = np.searchsorted(stored, t[order], "right")
        fired = []
        for i, n in zip(order, before):
            if n:
                last = max(last, int(stored[n - 1]))
            if t[i] - last >= cooldown_us:
                fired.append(i)
                last = int(t[i])
        if len(order):
            stored = stored[before[-1]:]
        state.update((last, stored.tolist()))
        if fired:
            yield pdf.take(fired)
    return fn


def alert_stream(readings: DataFrame, rules: DataFrame, history: DataFrame, cooldown_s: int = 600,
                 include_late: bool = False) -> DataFrame:
    """Firings from a reading stream, tested against static rules.

    ``history`` is a stream over the stored firings: the first micro-batch reads them all into
    the rules' state, later ones only what was added since. State per rule is the time of its
    last firing and those stored firings that lie ahead of its latest breach. It has no
    timeout, as a rule's cooldown clock never expires by itself.
    """
    columns = ["alert_id", "reading_id", "device_id", "value", "threshold_value"]
    breaches = alerts.live_breaches(alerts.rule_breaches(readings, rules), include_late).select(
        *columns, F.unix_micros("received_at").alias("_t"))
    types = dict(breaches.dtypes)
    # Stored firings are told from breaches by having no value. Their ids are zero, not null: a
    # null would turn the column of ids into floats.
    stored = history.filter("alert_id is not null and triggered_at is not null").select(
        "alert_id", *[F.lit(0).cast(types[c]).alias(c) for c in ("reading_id", "device_id")],
        *[F.lit(None).cast(types[c]).alias(c) for c in ("value", "threshold_value")], F.unix_micros("triggered_at").alias("_t"))
    fired = breaches.union(stored).groupBy("alert_id").applyInPandasWithState(
        _cooldown_state(cooldown_s * 1_000_000), breaches.schema, "last long, ahead array<long>", "append", GroupStateTimeout.NoTimeout)
    return fired.select("alert_id", "reading_id", "device_id", F.timestamp_micros("_t").alias("triggered_at"), "value",
                        F.col("threshold_value").alias("threshold"), F.lit("active").alias("status"))


# ---- outages -----------------------------------------------------------------------

OUTAGE_SCHEMA = "device_id bigint, offline_from timestamp, offline_until timestamp, duration_s bigint"


def _outage_state(timeout_us: int):
    def fn(key, batches, state):
        times = np.unique(np.concatenate([b["_t"].to_numpy() for b in batches]))
        last = state.get[0] if state.exists else None
        if last is not None:
            times = times[times > last] if len(times) else times
            seq = np.concatenate([[last], times])
        else:
            seq = times
        gaps = np.diff(seq)
        idx = np.nonzero(gaps > timeout_us)[0]
        if len(seq):
            state.update((int(seq[-1]),))
        start = seq[idx] + timeout_us
        end = seq[idx + 1]
        yield pd.DataFrame({
            "device_id": np.full(len(idx), key[0], dtype=np.int64),
            "offline_from": pd.to_datetime(start, unit="us", utc=True),
            "offline_until": pd.to_datetime(end, unit="us", utc=True),
            "duration_s": ((end - start) // 1_000_000).astype(np.int64)})
    return fn


def offline_stream(readings: DataFrame, timeout_s: int = 300) -> DataFrame:
    """Closed outages from an arrival stream: per device the last arrival is state, and a
    gap of more than ``timeout_s`` to the next arrival closes an outage."""
    arrivals = readings.filter(F.col("received_at").isNotNull()).select(
        "device_id", F.unix_micros("received_at").alias("_t"))
    return arrivals.groupBy("device_id").applyInPandasWithState(
        _outage_state(timeout_s * 1_000_000), OUTAGE_SCHEMA, "last long", "append", GroupStateTimeout.NoTimeout)


# ---- rate limit ----------------------------------------------------------------------

#: Stands for the requests that remain to a client when one was refused.
REFUSED = -1


def _rate_state(limit: int, window_us: int, window_s: int):
    def fn(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _rows(batches)
        sent = pdf["_t"].to_numpy()
        window = collections.deque(state.get[0]) if state.exists else collections.deque()
        # A request older than the client's last admitted one is judged as if made at that one's time.
        t = np.maximum(sent, window[-1] if window else np.iinfo(np.int64).min)
        remaining = np.full(len(pdf), REFUSED, dtype=np.int32)
        for i in np.lexsort((pdf["request_id"].to_numpy(), sent)):
            while window and window[0] <= t[i] - window_us:
                window.popleft()
            if len(window) < limit:
                window.append(int(t[i]))
                remaining[i] = limit - len(window)
        state.update((list(window),))
        state.setTimeoutTimestamp(max(int(t.max() // 1000), state.getCurrentWatermarkMs()) + window_s * 1000)
        yield pd.DataFrame({"request_id": pdf["request_id"], "client_key": key[0], "_t": sent, "_judged": t, "remaining": remaining})
    return fn


def rate_limit_stream(requests: DataFrame, limit: int = 100, window_s: int = 60,
                      lateness: str = "10 minutes") -> DataFrame:
    """Sliding-window limiter over a request stream: every request gets a label, however late.

    State per client is at most the admitted times of the last window. Clients idle for the
    window and ``lateness`` are evicted; a request that comes later still opens a new window.
    """
    df = requests.withWatermark("received_at", lateness)
    # Spark drops rows that are late by the column marked as event time. Idle clients need the
    # watermark, but no request may be dropped: the mark moves to a column that is never late.
    never_late = F.lit("2200-01-01").cast("timestamp").alias("_event_time", metadata=df.schema["received_at"].metadata)
    df = df.select("request_id", access.client_key().alias("client_key"), F.unix_micros("received_at").alias("_t"), never_late)
    judged = df.groupBy("client_key").applyInPandasWithState(
        _rate_state(limit, window_s * 1_000_000, window_s),
        "request_id bigint, client_key string, _t bigint, _judged bigint, remaining int", "window array<long>", "append",
        GroupStateTimeout.EventTimeTimeout)
    admitted = F.col("remaining") != REFUSED
    return judged.select("request_id", "client_key", F.timestamp_micros("_t").alias("received_at"), admitted.alias("admitted"),
                         F.when(admitted, F.col("remaining")).otherwise(0).alias("remaining"),
                         F.when(admitted, F.timestamp_micros(F.col("_judged") + window_s * 1_000_000)).alias("reset_at"),
                         F.when(~admitted, window_s).alias("retry_after"))


# ---- login lockouts ------------------------------------------------------------------


def _lockout_state(max_attempts: int, lock_us: int):
    def fn(key, batches, state):
        pdf = pd.concat(list(batches)).sort_values(["_t", "attempt_id"], ignore_index=True)
        f, lock = state.get if state.exists else (0, -1)
        rows = []
        for att, uid, at, t, ok in zip(pdf["attempt_id"], pdf["user_id"], pdf["attempted_at"], pdf["_t"],
                                       pdf["password_ok"]):
            minutes = None
            if lock >= 0 and lock > t:
                result = "locked_out"
                minutes = (lock - t) // 60_000_000
            elif ok:
                result, f, lock = "success", 0, -1
            else:
                f += 1
                if f >= max_attempts:
                    result, lock = "locked_now", int(t + lock_us)
                else:
                    result = "failed"
            rows.append((att, uid, at, result, f, lock, minutes))
        if f == 0 and lock < 0:
            state.remove()
        else:
            state.update((int(f), int(lock)))
        out = pd.DataFrame(rows, columns=["attempt_id", "user_id", "attempted_at", "result", "failures", "_lock",
                                          "minutes_left"])
        out["failures"] = out["failures"].astype("int32")
        out["lockout_until"] = access._instants(out["_lock"].to_numpy(), out["_lock"].to_numpy() >= 0)
        out["minutes_left"] = pd.array(out["minutes_left"], dtype="Int64")
        yield out[["attempt_id", "user_id", "attempted_at", "result", "failures", "lockout_until", "minutes_left"]]
    return fn


def lockout_stream(attempts: DataFrame, users: DataFrame, max_attempts: int = 5, lock_s: int = 900) -> DataFrame:
    """Lockout labels over an attempt stream: users resolved by a stream-static join,
    state ``(failures, lockout_until)`` per user with no timeout, dropped on success."""
    resolved = access.resolve_logins(attempts, users).filter(F.col("user_id").isNotNull())
    return (resolved.select("attempt_id", "user_id", "attempted_at", "password_ok",
                            F.unix_micros("attempted_at").alias("_t"))
            .groupBy("user_id")
            .applyInPandasWithState(_lockout_state(max_attempts, lock_s * 1_000_000), access.LOCKOUT_SCHEMA,
                                    "failures int, lockout_until long", "append", GroupStateTimeout.NoTimeout))
