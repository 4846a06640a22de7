"""Output of micro-batches: merged by levels, whole at any time, few lookups."""

import os

from pyspark.sql import functions as F
from thermofleet.plans.rollup_table import dealt_out


def test_tasks_group_no_more_rows_of_a_larger_table(spark):
    sizes = dealt_out(spark.range(2_000_000), "id").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 120_000 and sum(r["count"] for r in sizes) == 2_000_000
