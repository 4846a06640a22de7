"""Documents drawn so that their n-grams are distributed like those of target texts.

Every run of 1 to 3 words falls into one of ``buckets`` by its checksum. How much more common a
bucket is in the target than in the corpus is its gain; a document's weight is the sum of gains
over its runs, and the draw takes the highest weights after adding Gumbel noise, which draws
without replacement in proportion to the weights' exponentials.

Counting and weighing both have to find the bucket of each run. Runs repeat, so each batch
interns them in an open-addressed table of numpy arrays: a run's slot is found by its xxhash64,
and its bytes are compared with those of the slot's first run. Checksums are then needed once a
slot, and occurrences gather what their slot holds.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from thermofleet.llm.words import slices
from thermofleet.session import scratch_path

LONGEST_RUN = 3
#: Words whose runs are interned together; bounds memory however long a text is.
BATCH_WORDS = 1 << 16
LEAST_WORDS = 20

#: The five multipliers of xxhash64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Where the four sums of runs from 32 bytes on begin.
SEEDS = np.array([int(P1) + int(P2) & (1 << 64) - 1, int(P2), 0, (1 << 64) - int(P1)], np.uint64)
#: Masks of the first 0 to 8 bytes of a little-endian lane.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: What a byte adds to the checksum of eight bytes, by its place among them: checksums of equally
#: long runs are linear, so that of zeros is taken off here and put back once for each run.
ADDED = np.array([[zlib.crc32(bytes([value]) + bytes(7 - place)) ^ zlib.crc32(bytes(8 - place)) for value in range(256)]
                  for place in range(8)], np.uint64)

#: A byte as it counts in words: letters A-Z in lower case, all that parts words as a blank.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[48:58], FOLDED[97:123], FOLDED[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
FOLDED[65:91] = np.arange(97, 123)


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return h << np.uint64(bits) | h >> np.uint64(64 - bits)


def _scramble(lane: np.ndarray) -> np.ndarray:
    return _turn(lane * P2, 31) * P1


def lanes_of(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number; past the end there are zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def xxhash64(lanes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """xxhash64 with seed 0 of many byte runs, given by start and size in the data of ``lanes``."""
    h = size.astype(np.uint64) + P5
    at, left = start.copy(), size.copy()
    long = np.flatnonzero(size >= 32)
    if len(long):
        sums = [np.zeros(len(long), np.uint64) + seed for seed in SEEDS]
        going = np.arange(len(long))
        while len(going):
            runs = long[going]
            for i in range(4):
                sums[i][going] = _turn(sums[i][going] + lanes[at[runs] + 8 * i] * P2, 31) * P1
            at[runs] += 32
            left[runs] -= 32
            going = going[left[runs] >= 32]
        merged = sum(_turn(s, bits) for s, bits in zip(sums, (1, 7, 12, 18)))
        for s in sums:
            merged = (merged ^ _scramble(s)) * P1 + P4
        h[long] = merged + size[long].astype(np.uint64)
    some = np.flatnonzero(left >= 8)
    while len(some):
        h[some] = _turn(h[some] ^ _scramble(lanes[at[some]]), 27) * P1 + P4
        at[some] += 8
        left[some] -= 8
        some = some[left[some] >= 8]
    some = np.flatnonzero(left >= 4)
    h[some] = _turn(h[some] ^ (lanes[at[some]] & FIRST_BYTES[4]) * P1, 23) * P2 + P3
    at[some] += 4
    left[some] -= 4
    some = np.flatnonzero(left)
    while len(some):
        h[some] = _turn(h[some] ^ (lanes[at[some]] & FIRST_BYTES[1]) * P5, 11) * P1
        at[some] += 1
        left[some] -= 1
        some = some[left[some] > 0]
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)


def _same_bytes(lanes: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the runs of equal ``size`` that start at ``a`` and ``b`` are equal."""
    same = np.ones(len(a), bool)
    open_, done = np.arange(len(a)), 0
    while len(open_):
        left = size[open_] - done
        differ = (lanes[a[open_] + done] ^ lanes[b[open_] + done]) & FIRST_BYTES[np.minimum(left, 8)]
        same[open_[differ != 0]] = False
        open_ = open_[(differ == 0) & (left > 8)]
        done += 8
    return same


def checksums(lanes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """crc32 of many byte runs, given by start and size in the data of ``lanes``."""
    rest = size & 7  # these bytes come first, after zeros, which add nothing
    lane = np.where(rest > 0, lanes[start] << (8 * (8 - rest) & 63).astype(np.uint64), np.uint64(0))
    sums = np.zeros(len(start), np.uint64)
    going, at, left = np.arange(len(start)), start + rest, size >> 3
    while True:
        lane ^= sums[going]
        added = ADDED[0][lane & np.uint64(255)]
        for place in range(1, 8):
            added ^= ADDED[place][lane >> np.uint64(8 * place) & np.uint64(255)]
        sums[going] = added
        more = left > 0
        going, at, left = going[more], at[more], left[more] - 1
        if not len(going):
            break
        lane = lanes[at]
        at = at + 8
    sizes = np.flatnonzero(np.bincount(size))
    of_zeros = np.zeros(int(size.max(initial=0)) + 1, np.uint64)
    of_zeros[sizes] = [zlib.crc32(bytes(n)) for n in sizes.tolist()]
    return (sums ^ of_zeros[size]).astype(np.int64)


class Interned(NamedTuple):
    """Runs of one batch: the ``slot`` of each occurrence, and per slot its bucket and count.

    Free slots have count 0. ``text`` is the number of the text that an occurrence is in.
    """

    text: np.ndarray
    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern_runs(data: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray, buckets: int) -> Interned:
    """Give equal byte runs one slot. At most half of the table is filled."""
    lanes = lanes_of(data)
    hashes = xxhash64(lanes, start, size)
    table = 1 << max(2 * len(start), 2).bit_length()
    first = np.full(table, -1, np.int64)
    slot = (hashes & np.uint64(table - 1)).astype(np.int64)
    waiting = np.arange(len(start))
    while len(waiting):
        tried = slot[waiting]
        free = first[tried] < 0
        first[tried[free]] = waiting[free]  # of several that want it, one gets the slot
        holder = first[tried]
        met = holder == waiting
        equal = np.flatnonzero(~met & (hashes[holder] == hashes[waiting]) & (size[holder] == size[waiting]))
        met[equal] = _same_bytes(lanes, start[holder[equal]], start[waiting[equal]], size[waiting[equal]])
        waiting = waiting[~met]
        slot[waiting] = slot[waiting] + 1 & table - 1
    used = np.flatnonzero(first >= 0)
    bucket = np.zeros(table, np.int64)
    bucket[used] = checksums(lanes, start[first[used]], size[first[used]]) % buckets
    return Interned(text, slot, bucket, np.bincount(slot, minlength=table))


def word_runs(texts: pa.Array, buckets: int) -> tuple[np.ndarray, Iterator[Interned]]:
    """Words in each text, and the interned runs of all texts in batches. Nulls have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    folded = np.full(len(raw) + len(texts), 32, np.uint8)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        folded[a + i: b + i] = FOLDED[raw[a:b]]  # and a blank after each text
    inside = folded != 32
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    after = np.flatnonzero(kept & ~inside)
    counts = np.diff(np.searchsorted(after, offsets + np.arange(len(texts) + 1)))
    data = folded[kept]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])[: len(ends)]
    owner = np.repeat(np.arange(len(texts)), counts)

    def batches() -> Iterator[Interned]:
        for low in range(0, len(ends), BATCH_WORDS):
            high = min(low + BATCH_WORDS, len(ends))
            runs = []
            for more in range(LONGEST_RUN):
                first = np.arange(low, min(high, len(ends) - more))
                first = first[owner[first] == owner[first + more]]
                runs.append((starts[first], ends[first + more] - starts[first], owner[first]))
            start, size, text = (np.concatenate(part) for part in zip(*runs))
            origin = starts[low]
            last = ends[min(high + LONGEST_RUN, len(ends)) - 1]
            yield intern_runs(data[origin:last], start - origin, size, text, buckets)

    return counts, batches()


def bucket_counts(df: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all of ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for runs in word_runs(part.column(0), buckets)[1]:
                    total += np.bincount(runs.bucket, runs.count, buckets).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in df.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    buckets, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (of_corpus + buckets) / ((s + 1.0) * (of_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words, n_features (its runs) and weight (the sum of their gains)."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, found = word_runs(part.column(1), len(gains))
                features, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for runs in found:
                    features += np.bincount(runs.text, minlength=len(words))
                    weight += np.bincount(runs.text, gains[runs.bucket][runs.slot], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words), pa.array(features), pa.array(weight)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weights, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and, if it is drawn, ``rank`` from 1.

    Drawn are ``percent`` of the documents that have LEAST_WORDS words or more, rounded down, by
    highest score; of equal scores the smaller doc_id comes first. Both tables have a column
    ``text``; null and empty texts have no words and weigh 0. Rows with equal ids get equal noise,
    and a null id counts as an empty one. Noise depends on ``seed`` and doc_id alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    spark = docs.sparkSession
    scored, ordered = scratch_path(spark, "scored"), scratch_path(spark, "ordered")
    (weigh(docs, gains).select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= LEAST_WORDS).alias("able"))
     .write.parquet(scored))
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    # The id holds the number of the task, in the order of ranges, and the row's place in it.
    (spark.read.parquet(scored).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(ordered))
    rows = spark.read.parquet(ordered).withColumn("part", F.shiftright("place", 33))
    sizes = sorted(rows.groupBy("part").agg(F.count("*"), F.count_if("able")).collect())
    draws = sum(able for _, _, able in sizes) * percent // 100
    before = np.cumsum([0] + [n for _, n, _ in sizes]).tolist()
    offsets = spark.createDataFrame([(part, first) for (part, _, _), first in zip(sizes, before)], "part long, first long")
    rank = F.col("first") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (rows.join(F.broadcast(offsets), "part")  # a row for each task that sorted
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= draws, rank).alias("rank")))
