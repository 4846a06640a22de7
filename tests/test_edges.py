"""Boundary cases of reports and operators on small hand-built inputs."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from thermofleet.operators import alerts, fleet, quality, registry, rollups
from thermofleet.plans import reports
from thermofleet.schemas import ALERTS, DEVICES, DEVICE_OPS, SENSOR_READINGS, USERS
from thermofleet.sources import read_log_files, read_table

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def ago(seconds):
    return AS_OF - dt.timedelta(seconds=seconds)


def device_rows(spark, rows):
    return spark.createDataFrame([(i, u, f"DEV_{i:032x}", n, "t", None, None, a, seen, None, created, None, deleted)
                                  for i, u, n, a, seen, created, deleted in rows], DEVICES)


def test_liveness_boundaries(spark):
    devs = device_rows(spark, [(1, 1, "a", True, ago(599), None, None), (2, 1, "b", True, ago(600), None, None),
                               (3, 1, "c", True, ago(86_400), None, None), (4, 1, "d", True, None, None, None),
                               (5, 1, "e", True, AS_OF + dt.timedelta(hours=1), None, None)])
    got = {r.device_id: r.connection_status for r in fleet.device_liveness(devs, AS_OF).collect()}
    assert got == {1: "online", 2: "offline_recent", 3: "offline", 4: "offline", 5: "online"}


def test_device_counts_without_devices(spark):
    empty = spark.createDataFrame([], DEVICES)
    assert tuple(fleet.device_counts(empty, AS_OF).first()) == (0, None, None)


def test_paging(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    devs = device_rows(spark, [(i, 1, f"d{i}", True, None, base + dt.timedelta(hours=i), None) for i in range(1, 46)])
    users = spark.createDataFrame([(1, "ana", "a@x", None, "admin", True, 0, None, None, None, None)], USERS)
    readings = spark.createDataFrame([], SENSOR_READINGS)
    page3 = fleet.list_devices(devs, users, readings, AS_OF, page=3, limit=20).collect()
    assert [r.device_id for r in page3] == [5, 4, 3, 2, 1]
    assert {(r.total_items, r.total_pages) for r in page3} == {(45, 3)}
    assert [r.rank for r in page3] == [41, 42, 43, 44, 45] and not any(r.is_online for r in page3)
    big = fleet.list_devices(devs, users, readings, AS_OF, page=1, limit=500).collect()
    assert len(big) == 45 and big[0].total_pages == 1
    with pytest.raises(ValueError):
        fleet.list_devices(devs, users, readings, AS_OF, page=0)


def test_rule_margin_is_strict(spark):
    rules = spark.createDataFrame([(1, 9, "temperature_high", Decimal("30"), Decimal("2"), "active", None, None, None, None),
                                   (2, 9, "temperature_low", Decimal("10"), Decimal("2"), "active", None, None, None, None),
                                   (3, 9, "humidity_low", Decimal("10"), None, "active", None, None, None, None),
                                   (4, 9, "humidity_high", Decimal("1"), None, "inactive", None, None, None, None)], ALERTS)
    vals = ["32.00", "32.01", "8.00", "7.99"]
    readings = spark.createDataFrame([(i + 1, 9, Decimal(v), Decimal("50"), None, None, ago(i), ago(i), False)
                                      for i, v in enumerate(vals)], SENSOR_READINGS)
    got = sorted((r.reading_id, r.alert_id) for r in alerts.rule_breaches(readings, rules).collect())
    assert got == [(2, 1), (4, 2)]


def test_latching_alarm_example(spark):
    rules = spark.createDataFrame([(1, 9, "temperature_high", Decimal("30"), Decimal("1"), "active", None, None, None,
                                    None)], ALERTS)
    vals = ["29.9", "30.5", "29.9", "30.1", "29.0", "28.9"]
    # one reading a day so the per-day carry is exercised
    readings = spark.createDataFrame([(i + 1, 9, Decimal(v), Decimal("50"), None, None, ago(86_400 * (10 - i)), None,
                                       None) for i, v in enumerate(vals)], SENSOR_READINGS)
    got = [(r.reading_id, r.is_on) for r in alerts.alarm_state_changes(readings, rules).orderBy("recorded_at").collect()]
    assert got == [(2, True), (6, False)]


def test_sensor_error_bounds(spark):
    temps = ["-40", "80", "80.01", "-999"]
    readings = spark.createDataFrame([(i + 1, 1, Decimal(t), Decimal("50"), None, None, ago(i), None, None)
                                      for i, t in enumerate(temps)], SENSOR_READINGS)
    got = [r.sensor_error for r in quality.flag_sensor_errors(readings).orderBy("reading_id").collect()]
    assert got == [False, False, True, True]


def test_history_range_includes_both_ends(spark):
    start, end = ago(7200), AS_OF
    readings = spark.createDataFrame([(1, 1, Decimal("1"), Decimal("2"), None, None, start, None, None),
                                      (2, 1, Decimal("3"), Decimal("4"), None, None, end, None, None),
                                      (3, 1, Decimal("5"), Decimal("6"), None, None, end + dt.timedelta(seconds=1),
                                       None, None)], SENSOR_READINGS)
    out = rollups.reading_history(readings, start, end, "week").collect()
    assert [(r.time_bucket, r.reading_count) for r in out] == [("2026-03-31 22:00", 1), ("2026-04-01 00:00", 1)]


def test_recent_windows_differ_at_24_hours(spark):
    readings = spark.createDataFrame([(1, 1, Decimal("1"), Decimal("2"), None, None, ago(86_400), None, None)],
                                     SENSOR_READINGS)
    devs = device_rows(spark, [(1, 1, "a", True, None, None, None)])
    assert rollups.device_stats(readings, devs, ago(86_400)).first().total_readings == 1
    assert rollups.recent_summary(readings, devs, AS_OF).first().devices_with_data == 0


def test_alert_summary_rule_never_fired(spark):
    devs = device_rows(spark, [(1, 1, "a", True, None, None, None), (2, 1, "b", True, None, None, None)])
    rules = spark.createDataFrame([(1, 1, "humidity_low", Decimal("10"), None, "inactive", None, None, None, None)], ALERTS)
    history = spark.createDataFrame([], "id long, alert_id long, device_id long, triggered_at timestamp, status string")
    got = {r.device_id: tuple(r)[2:] for r in alerts.alert_summary(devs, rules, history).collect()}
    assert got == {1: (0, 0, None, "humidity_low"), 2: (0, 0, None, None)}


def test_log_files_are_numbered_exactly(spark, scratch):
    os.makedirs(os.path.join(scratch, "node1"))
    lines = [f"[2026-03-01 00:00:{i:02d}] [INFO] line {i}" for i in range(50)]
    with open(os.path.join(scratch, "node1", "app_2026-03-01.log"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "node1", "notes.txt"), "w") as fh:
        fh.write("skip me\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_log_files(spark, scratch).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.file_name, r.line_no, r.line) for r in got] == [
        ("node1/app_2026-03-01.log", i + 1, l) for i, l in enumerate(lines)]


def test_registration_rules(spark):
    users = spark.createDataFrame([(1, "ana", "a@x", None, "viewer", True, 0, None, None, None, None),
                                   (2, "bo", "b@x", None, None, False, 0, None, None, None, None)], USERS)
    devs = device_rows(spark, [(1, 1, "Kitchen", False, None, None, AS_OF)])
    t = AS_OF

    def op(seq, actor, name, kind="t"):
        return (seq, t + dt.timedelta(seconds=seq), "register", actor, None, name, kind, None, None, None, None)

    ops = spark.createDataFrame([op(1, 1, "KITCHEN"), op(2, 1, "Hall"), op(3, 1, "hall"), op(4, 2, "X"),
                                 op(5, 1, "0"), op(6, 1, "Attic", ""), op(7, 1, " Hall")], DEVICE_OPS)
    decided = {r.seq: r.reason for r in registry.registration_decisions(devs, ops, users).collect()}
    assert decided == {1: "duplicate_name", 2: None, 3: "duplicate_name", 4: "unknown_user", 5: "missing_field",
                       6: "missing_field", 7: None}
    new = registry.register_devices(devs, ops, users).collect()
    assert sorted(r.seq for r in new) == [2, 7] and len({r.device_id for r in new}) == 2
    assert all(len(r.device_token) == 36 and r.device_token.startswith("DEV_")
               and all(c in "0123456789abcdef" for c in r.device_token[4:]) for r in new)


def test_check_constraints_reports_each_rule(spark):
    tables = {
        "users": spark.createDataFrame([(1, "ana", "a@x", None, "root", True, 0, None, None, None, None),
                                        (2, "ana", "b@x", None, "viewer", True, 0, None, None, None, None)], USERS),
        "devices": device_rows(spark, [(7, 3, "x" * 101, True, None, None, None)]),
    }
    got = sorted(tuple(r) for r in quality.check_constraints(tables).collect())
    assert got == [("devices", 7, "foreign_key", "user_id"), ("devices", 7, "length", "device_name"),
                   ("users", 1, "allowed", "role"), ("users", 1, "unique", "username"),
                   ("users", 2, "unique", "username")]


def test_approximations_are_close(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    approx = {r.day: r.devices for r in reports.approx_distinct_devices_daily(spark, location).collect()}
    readings = read_table(spark, location, "sensor_readings")
    exact = {r.day: r.n for r in readings.filter(F.col("recorded_at").between("2026-01-01", "2026-03-31 23:59:59"))
             .groupBy(F.to_date("recorded_at").alias("day")).agg(F.count_distinct("device_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    pct = reports.approx_daily_percentiles(spark, location).limit(200).collect()
    for r in pct[:50]:
        vals = sorted(float(x.temperature) for x in readings.filter(
            (F.col("device_id") == r.device_id) & (F.to_date("recorded_at") == r.day)
            & F.col("temperature").between(-40, 80)).collect())
        n = len(vals)
        assert n == r.readings
        for q, got in ((0.5, r.p50_temperature), (0.95, r.p95_temperature)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_scope_and_periods(spark):
    users = spark.createDataFrame([(1, "adm", "a@x", None, "admin", True, 0, None, None, None, None),
                                   (2, "vi", "v@x", None, "viewer", True, 0, None, None, None, None),
                                   (3, "off", "o@x", None, "admin", False, 0, None, None, None, None)], USERS)
    devs = device_rows(spark, [(10, 1, "a", True, None, None, None), (20, 2, "b", True, None, None, None)])
    readings = spark.createDataFrame([(1, 10, Decimal("1"), Decimal("1"), None, None, ago(10), None, None),
                                      (2, 20, Decimal("1"), Decimal("1"), None, None, ago(7200), None, None)],
                                     SENSOR_READINGS)
    seen = {u: sorted(r.device_id for r in fleet.scope_to_user(readings, devs, users, u).collect())
            for u in (1, 2, 3, 99, None)}
    assert seen == {1: [10, 20], 2: [20], 3: [], 99: [], None: [10, 20]}
    ids = {p: sorted(r.id for r in rollups.time_range(readings, AS_OF, period=p).collect())
           for p in ("1h", "24h", "bogus")}
    assert ids == {"1h": [1], "24h": [1, 2], "bogus": [1, 2]}
    assert [r.id for r in rollups.time_range(readings, AS_OF, start=ago(7200), end=ago(7200)).collect()] == [2]


def test_device_detail_nests_stats_and_rules(spark, data_root):
    location = os.path.join(data_root, "odd")
    detail = {r.device_id: r for r in reports.device_detail(spark, location).collect()}
    stats = {r.device_id: r for r in reports.lifetime_stats(spark, location).collect()}
    ranked = {}
    for r in reports.active_rules(spark, location).orderBy("device_id", "rank").collect():
        ranked.setdefault(r.device_id, []).append(r.id)
    owners = {r.device_id for r in reports.device_owners(spark, location).collect()}
    assert set(detail) == owners
    for d, row in detail.items():
        s = stats[d]
        assert tuple(row.statistics) == (s.total_readings, s.first_reading, s.last_reading, s.avg_temperature,
                                         s.avg_humidity)
        assert [a.id for a in row.active_alerts] == ranked.get(d, [])


def test_retention_boundaries(spark):
    from thermofleet.operators import retention
    cutoff = AS_OF - dt.timedelta(days=730)
    readings = spark.createDataFrame([(1, 1, Decimal("1"), Decimal("1"), None, None, cutoff, None, None),
                                      (2, 1, Decimal("1"), Decimal("1"), None, None, cutoff - dt.timedelta(seconds=1),
                                       None, None),
                                      (3, 1, Decimal("1"), Decimal("1"), None, None,
                                       dt.datetime(1970, 1, 1, 1, tzinfo=dt.timezone.utc), None, None)],
                                     SENSOR_READINGS)
    history = spark.createDataFrame([(1, 1, 1, cutoff - dt.timedelta(days=1), "active"),
                                     (2, 1, 1, cutoff - dt.timedelta(days=1), "resolved"),
                                     (3, 1, 1, cutoff - dt.timedelta(days=1), None)],
                                    "id long, alert_id long, device_id long, triggered_at timestamp, status string")
    row = retention.retention_summary(readings, history, AS_OF).first()
    assert (row.deleted_readings, row.kept_readings, row.deleted_alerts, row.kept_alerts) == (2, 1, 1, 2)
    assert row.cutoff.replace(tzinfo=dt.timezone.utc) == cutoff


def test_patch_keeps_unsent_fields(spark):
    users = spark.createDataFrame([(1, "ana", "a@x", None, "viewer", True, 0, None, None, None, None)], USERS)
    devs = spark.createDataFrame([(7, 1, "DEV_x", "Hall", "t", "d", "north", True, None, None, None, None, None)],
                                 DEVICES)
    ops = spark.createDataFrame([(1, AS_OF, "update", 1, 7, None, None, None, None, False, None),
                                 (2, AS_OF, "update", 1, 7, None, None, None, None, None, None)], DEVICE_OPS)
    row = registry.patch_devices(devs, ops, users).first()
    assert (row.location, row.is_active, row.device_name) == ("north", False, "Hall")
    reasons = {r.seq: r.reason for r in registry.patch_decisions(devs, ops, users).collect()}
    assert reasons == {1: None, 2: "empty_patch"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_receipts_add_up_to_batch_length(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    receipts = {r.request_id: r.inserted + r.skipped for r in reports.sync_receipts(spark, location).collect()}
    elements = reports.parse_batch_requests(spark, location).filter("pos IS NOT NULL") \
        .groupBy("request_id").count().collect()
    lengths = {r.request_id: r["count"] for r in elements}
    assert all(receipts[k] == lengths.get(k, 0) for k in receipts)


def test_viewer_page_and_period_stats(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    devices, users, readings = (read_table(spark, location, n) for n in ("devices", "users", "sensor_readings"))
    viewer = users.filter("role = 'viewer' AND is_active").orderBy("id").first().id
    page = fleet.list_devices(devices, users, readings, AS_OF, user_id=viewer).collect()
    own = devices.filter(F.col("user_id") == viewer).count()
    assert page and page[0].total_items == own and len(page) == min(own, 20)
    by_period = rollups.device_stats(readings, devices, period="30d", as_of=AS_OF)
    by_since = rollups.device_stats(readings, devices, since="2026-03-02 00:00:00")
    assert sorted(map(tuple, by_period.collect())) == sorted(map(tuple, by_since.collect()))
