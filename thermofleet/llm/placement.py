"""Placement of rows on shards through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table in its own order (a start and a step
derived from its name). Shards take turns; each claims its most preferred free slot until
the table is full. Shards then own nearly equal numbers of slots, and when a shard joins or
leaves, few of the other shards' slots change hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def lookup_table(spark: SparkSession, shards: list[str], slots: int = 4093) -> DataFrame:
    """The filled table: one row per slot with ``slot int`` and ``shard string``.

    ``slots`` must be a prime well above the number of shards (about 100 for each). The table's
    size depends on this setting only, never on data. Shard names must differ.
    """
    if not shards or len(set(shards)) != len(shards) or None in shards:
        raise ValueError("shards must be distinct names, at least one")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime of at least the number of shards")
    start = F.pmod(F.xxhash64(F.col("name"), F.lit("start")), F.lit(slots))
    step = F.pmod(F.xxhash64(F.col("name"), F.lit("step")), F.lit(slots - 1)) + 1
    ranked = (spark.createDataFrame([(i, s) for i, s in enumerate(shards)], "place int, name string")
              .select("place", "name", start.alias("start"), step.alias("step"))
              .select("place", "name", F.transform(F.sequence(F.lit(0), F.lit(slots - 1)),
                                                   lambda j: ((F.col("start") + j * F.col("step")) % slots).cast("int")).alias("order")))
    # One row: the shards' names and preference orders, bounded by shards x slots.
    whole = ranked.agg(F.array_sort(F.collect_list(F.struct("place", "name", "order"))).alias("shards"))
    claimed = F.aggregate(
        F.sequence(F.lit(0), F.lit(slots - 1)), F.array().cast("array<int>"),
        lambda taken, turn: F.array_append(taken, F.element_at(F.array_except(
            F.element_at(F.col("shards.order"), (turn % len(shards) + 1).cast("int")), taken), 1)))
    return (whole.select(F.col("shards.name").alias("names"), F.posexplode(claimed).alias("turn", "slot"))
            .select("slot", F.element_at("names", (F.col("turn") % len(shards) + 1).cast("int")).alias("shard")))


def place_rows(rows: DataFrame, key: str, shards: list[str], slots: int = 4093) -> DataFrame:
    """``key``, its ``slot`` and ``shard`` for every row, in any number and order of partitions.

    The table is broadcast (``slots`` rows), so rows are placed where they are, without a
    shuffle. Equal keys share a shard; null keys take the slot of the hash seed.
    """
    table = F.broadcast(lookup_table(rows.sparkSession, shards, slots))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return rows.select(F.col(key), slot.alias("slot")).join(table, "slot").select(key, "slot", "shard")
