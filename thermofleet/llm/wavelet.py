"""Token files as wavelet matrices: access, counting and search without decompression.

A shard holds the ids of consecutive documents. Its ids are split into bit planes from the
highest bit down; after each plane the ids are regrouped, those with a 0 before those with a
1, so a rank on each plane leads from a position to its place in the next. With a count kept
for every 512 bits, reading an id, counting an id before a position and finding its k-th
occurrence take a few steps per plane.

Shards are rows of Parquet files (one file each), so Spark's commit protocol, compression and
any file store apply to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from thermofleet.llm.tokens import encode_words, load_tokenizer

BLOCK = 512

SHARD_SCHEMA = ("part int, shard int, n_tokens long, width int, doc_ids array<long>, lengths array<long>, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """A sequence of unsigned ids below 2**32 in bit planes."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, planes
        self.bits = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(r, np.uint32) for r in ranks]
        self.ranks = ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        now = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (now & now.dtype.type(1 << level)) != 0
            packed = np.packbits(ones)
            whole = np.zeros(-(-max(len(packed), 1) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            whole[: len(packed)] = packed
            per_block = np.bitwise_count(whole).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
            before = np.zeros(len(per_block) + 1, np.uint32)
            np.cumsum(per_block, out=before[1:])
            planes.append(packed.tobytes())
            ranks.append(before.tobytes())
            low = np.compress(~ones, now)  # bits in no order make indexing by a mask slow
            zeros.append(len(low))
            now = np.concatenate([low, np.compress(ones, now)])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        count = int(self.counts[level][block])
        rest = self.bits[level][block * (BLOCK // 8): i // 8]
        count += int(np.bitwise_count(rest).sum())
        return count + (int(self.bits[level][i // 8]) >> (8 - i % 8)).bit_count() if i % 8 else count

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.bits[level][i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _descend(self, token: int, i: int) -> tuple[int, int]:
        """Start of ``token`` in the last regrouping, and where the first ``i`` ids' end there."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            before, upto = self._ones(level, start), self._ones(level, i)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, i = zeros + before, zeros + upto
            else:
                start, i = start - before, i - upto
        return start, i

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` occurs among the first ``i`` ids."""
        if token < 0 or token >> len(self.zeros):
            return 0
        start, end = self._descend(token, i)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._descend(token, 0)[0] + k
        for level in range(len(self.zeros) - 1, -1, -1):
            if token >> (len(self.zeros) - 1 - level) & 1:
                i = self._find(level, 1, i - self.zeros[level])
            else:
                i = self._find(level, 0, i)
        return i

    def decode(self) -> np.ndarray:
        """All ids in order."""
        now = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for shift, level in enumerate(range(len(self.zeros) - 1, -1, -1)):
            ones = np.unpackbits(self.bits[level], count=self.n).view(bool)
            above = np.empty_like(now)
            above[np.flatnonzero(~ones)] = now[: self.zeros[level]]
            above[np.flatnonzero(ones)] = now[self.zeros[level]:] | now.dtype.type(1 << shift)
            now = above
        return now.astype(np.uint32)


def _build(tokenizer_path: str, end_id: int, shard_tokens: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, shard = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        names = [f.split()[0] for f in SHARD_SCHEMA.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
        docs, lengths, held, size_now = [], [], [], 0

        def flush():
            matrix = WaveletMatrix.build(np.concatenate(held))
            row = [part, shard, matrix.n, len(matrix.zeros), list(docs), list(lengths), matrix.zeros, matrix.planes, matrix.ranks]
            for waiting in (docs, lengths, held):
                waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 8000):
                piece = batch.slice(at, 8000)
                ids, sizes = encode_words(piece.column("text"), tokenizer)
                ends = np.cumsum(sizes)
                for doc, size, end in zip(piece.column("doc_id").to_pylist(), sizes.tolist(), ends.tolist()):
                    docs.append(doc)
                    lengths.append(size + 1)
                    held += [ids[end - size: end], np.array([end_id], np.uint32)]
                    size_now += size + 1
                    if size_now >= shard_tokens:
                        yield flush()
                        shard, size_now = shard + 1, 0
        if docs:
            yield flush()

    return shards


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = 4_000_000) -> None:
    """Encode every whole text, end it with ``end_id`` and write shards in ascending doc_id order.

    A shard takes documents until it has ``shard_tokens`` ids, and is one file. Null texts are
    empty; rows with a null doc_id come first; repeated ids stay side by side. ``path`` must not
    exist yet.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_build(tokenizer_path, end_id, shard_tokens), SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shard(row) -> WaveletMatrix:
    """The matrix of one row of a token file."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), list(row["planes"]), list(row["ranks"]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = read_shard(row).decode()
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            view = memoryview(ids).cast("B")
            sums = [zlib.crc32(view[4 * (e - n): 4 * e]) for n, e in zip(lengths.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k]] * len(lengths), pa.int32()) for k in ("part", "shard")]
                + [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, ``start`` among all ids, n_tokens, ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # A row per shard of some million tokens, so one task can add up where each shard starts.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("first"))
    found = shards.mapInArrow(_documents, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
