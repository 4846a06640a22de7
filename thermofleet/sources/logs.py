"""Application log files as a ``(file_name, line_no, line)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_log_files(spark: SparkSession, path: str, pattern: str = "app_*.log") -> DataFrame:
    """Read every file named like ``pattern`` under ``path`` (recursively), one row per line.

    ``file_name`` is the path relative to ``path``; ``line_no`` is the 1-based line number
    within the file. Large files are split across tasks, so numbering is exact without
    reading a file in one task: each split numbers its own lines and adds the line
    counts of the same file's earlier splits (a small per-split summary).
    """
    root = path.rstrip("/")
    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .text(root)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    per_block = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_path", "_block", "_first",
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _escape(root) + "/", "")
    return (raw.join(offsets, ["_path", "_block"])
            .select(rel.alias("file_name"),
                    (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
                    "line"))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
