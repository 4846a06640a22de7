"""Tables split by day whose days are replaced whole.

Rows lie in ``<path>/rows/run=<random>/<column>=<day>``. A list under ``<path>/live`` says which
folder holds each day; a change writes new folders for the days it touches and then publishes the
next list. Readers see the table as it was before or after a change, never between, folders of
other days stay as they are, and a change that stops half-way leaves nothing that is read. A
table has one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

LIST = "day date, folder string, mark long"


def _newest(spark: SparkSession, path: str) -> int:
    """The number of the newest finished list, 0 before the first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/live/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in files), default=0)


def live_days(spark: SparkSession, path: str) -> tuple[dict[date | None, str], int | None]:
    """The folder of each day, under ``rows``, and the mark that the last change left."""
    version = _newest(spark, path)
    rows = spark.read.schema(LIST).parquet(f"{path}/live/version={version}").collect() if version else []
    return {row.day: row.folder for row in rows if row.folder}, max((row.mark for row in rows if row.mark is not None), default=None)


def read_days(spark: SparkSession, path: str, days=None) -> DataFrame | None:
    """The table, or only some of its ``days``; None if it has none of them."""
    live, _ = live_days(spark, path)
    root = os.path.join(path, "rows")
    folders = [os.path.join(root, folder) for day, folder in live.items() if days is None or day in days]
    return spark.read.option("basePath", root).parquet(*folders).drop("run") if folders else None


def replace_days(spark: SparkSession, path: str, rows: DataFrame, column: str, days, mark: int | None = None) -> None:
    """Make ``rows`` the whole content of ``days``; a day without rows is gone.

    ``column`` holds each row's day. ``mark`` is kept with the list, for a writer to know what it
    has worked in.
    """
    live, before = live_days(spark, path)
    run = f"run={uuid.uuid4().hex}"
    target = os.path.join(path, "rows", run)
    rows.filter(F.col(column).isin([d for d in days if d]) | (F.col(column).isNull() if None in days else F.lit(False))) \
        .repartitionByRange(column, *[c for c in rows.columns if c != column][:2]).write.partitionBy(column).parquet(target)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target)
    written = {f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)}
    names = {day: f"{column}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days}
    live = {day: f for day, f in live.items() if day not in names} | {day: f"{run}/{n}" for day, n in names.items() if n in written}
    # the mark has a row of its own, so that it outlasts the last day
    entries = [(day, f, None) for day, f in live.items()] + [(None, None, before if mark is None else mark)]
    spark.createDataFrame(entries, LIST).coalesce(1).write.parquet(f"{path}/live/version={_newest(spark, path) + 1}")
