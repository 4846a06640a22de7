"""Audit events in logs, log files by age, request intake, and readings with seconds since boot, on made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up log lines of several files."""
    texts = {
        "n1/app_2026-03-01.log": ['[2026-03-01 10:00:00] [INFO] AUDIT: device renamed {"user_id": 7, "device_id": 3, "ip": "10.0.0.1"}',
                                  '[2026-03-01 10:00:01] [WARN] AUDIT: login {"user_id": "99", "ip_address": "::1", "user_agent": "cli"}',
                                  "[2026-03-01 10:00:02] [INFO] AUDIT: bare", "", "[2026-03-01 10:00:03] [INFO] audit: not one {}",
                                  "[no time] [INFO] AUDIT: x {}", f"[2026-03-01 10:00:04] [INFO] AUDIT: {'y' * 101} {{}}"],
        "n1/app_2026-03-02.log": ["[2026-03-02 07:00:00] [INFO] on the edge"],
        "n2/app_old.log": ["[2026-02-01 07:00:00] [INFO] old", "  a stack trace"],
        "n2/app_undated.log": ["nothing dated"],
        "n2/other.log": ["[2020-02-01 07:00:00] [INFO] not an application file"],
    }
    rows = [(name, i, line) for name, found in texts.items() for i, line in enumerate(found, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("body, kept", [
    ('{"a": 1}', '{"a":1}'), (' {"a": 1} ', '{"a":1}'), ('{"a": 1} x', None), ('{"a": 1}, {"b": 2}', None), ('{"a": 1}}', None),
    ('{"a": 1}] x', None), ('{"a": 1, "a": 2}', '{"a":2}'), ("", None), (None, None)])
def test_bodies_are_whole_json(spark, body, kept):
    from thermofleet.functions.json_values import parse_body
    row = spark.createDataFrame([(body,)], "b string").select(F.to_json(parse_body(F.col("b")))).first()
    assert row[0] == kept
