"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermofleet.schemas import TABLES


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``location``: ``<location>/<name>.<fmt>``."""
    return os.path.join(location, f"{name}.{fmt}")


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               path: str | None = None, options: dict | None = None) -> DataFrame:
    """Scan one table with its declared schema (no inference).

    Filters and projections applied later reach the scan, so a query that needs two
    columns reads two columns and date predicates prune row groups or partitions.
    With ``fmt="jdbc"``, ``location`` is the JDBC URL and ``options`` carries the
    connection settings; the table is loaded and cast to the declared schema.
    """
    schema = TABLES[name]
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").options(url=location, dbtable=name, **(options or {})).load()
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path or table_path(location, name, fmt))


def schema_mismatches(spark: SparkSession, location: str, names=None, fmt: str = "parquet") -> list[str]:
    """Compare the files' own schemas with the declared ones, from metadata only.

    Returns one message per missing column or type that differs; an empty list
    means every table can be read with its declared schema.
    """
    problems = []
    for name in names or TABLES:
        path = table_path(location, name, fmt)
        try:
            found = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
        except Exception as exc:  # a missing table is itself a mismatch
            problems.append(f"{name}: unreadable ({type(exc).__name__})")
            continue
        for field in TABLES[name].fields:
            if field.name not in found:
                problems.append(f"{name}.{field.name}: missing")
            elif found[field.name] != field.dataType:
                problems.append(f"{name}.{field.name}: {found[field.name].simpleString()} "
                                f"instead of {field.dataType.simpleString()}")
    return problems
