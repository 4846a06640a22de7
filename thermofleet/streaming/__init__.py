"""Structured Streaming forms of ingest, alerting, availability and access control.

Each builder takes a streaming DataFrame (any source) plus static dimension tables and
returns a streaming DataFrame, or starts a query whose sink is exactly-once
(file sink or an idempotent ``foreachBatch``). Keyed state lives in
``applyInPandasWithState``; every query needs a checkpoint location on shared storage.
"""
