"""Similarity join of documents on their runs of five words, through a forest of MinHash tries.

Every tree of the forest orders documents by a sequence of minimum hashes; documents that
share a long prefix in some tree are likely alike. Prefixes are shortened from full length
until documents at the wanted similarity meet with the wanted probability. Documents that
meet form a candidate group, in which all pairs are then compared exactly, block by block,
so that no pair ever becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from thermofleet.llm.components import connected_groups
from thermofleet.llm.words import Words, mix, slices
from thermofleet.session import materialize

SHINGLE, BLOCK = 5, 128


def prefix_length(similarity: float, recall: float, trees: int, depth: int) -> int:
    """The longest prefix at which the forest finds pairs of ``similarity`` often enough."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of SHINGLE words of each text, in order, and where each text's start.

    A shorter text with words is one run of all it has.
    """
    at, owner = words.text_of_window(SHINGLE)
    runs = words.windows(SHINGLE)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [int(mix(np.cumsum(words.hashes[a:b] * np.arange(3, 3 + 2 * (b - a), 2, dtype=np.uint64))[-1:])[0])
             for a, b in zip(words.bounds[short].tolist(), words.bounds[short + 1].tolist())]
    runs, owner = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[fresh], owner[fresh]
    return runs, np.searchsorted(owner, np.arange(len(counts) + 1))


def _signatures(trees: int, length: int):
    random = np.random.default_rng(20260301)
    factors = random.integers(1 << 62, 1 << 63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                runs, starts = _shingles(Words(part.column("text")))
                some = np.flatnonzero(np.diff(starts))
                labels = np.zeros((len(some), trees), np.uint64)
                total = np.zeros((len(some), 2), np.uint64)
                if len(some):
                    first = starts[:-1][some]
                    total[:, 0], total[:, 1] = np.add.reduceat(runs, first), np.add.reduceat(mix(runs + np.uint64(1)), first)
                    for tree in range(trees):
                        for level in range(length):
                            least = np.minimum.reduceat(runs * factors[tree * length + level], first)
                            labels[:, tree] = mix(labels[:, tree] * np.uint64(31) + least + np.uint64(tree + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(some)), *[pa.array(c.view(np.int64)) for c in np.ascontiguousarray(total.T)],
                     pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * trees), pa.array(labels.reshape(-1).view(np.int64)))],
                    ["doc_id", "set_a", "set_b", "labels"])

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text as bytes, once for each pair of blocks that its block is in."""
    for batch in batches:
        for part in slices(batch, "text"):
            runs, starts = _shingles(Words(part.column("text")))
            rows = []
            columns = [part.column(c).to_pylist() for c in ("doc_id", "copies", "head", "block", "blocks")]
            for i, (doc, copies, head, block, blocks) in enumerate(zip(*columns)):
                data = runs[starts[i]: starts[i + 1]].tobytes()
                rows += [(head, min(block, other), max(block, other), block, doc, copies, data) for other in range(blocks)]
                if len(rows) >= 2000:
                    yield _set_rows(rows)
                    rows = []
            yield _set_rows(rows)


def _set_rows(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 7
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:6]], pa.array(columns[6], pa.binary())],
                                      ["head", "low", "high", "block", "doc_id", "copies", "runs"])


def _shared(left: list[np.ndarray], right: list[np.ndarray], width: int = 1 << 15) -> np.ndarray:
    """How many runs each text of one list shares with each of the other."""
    every, place = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(r) for r in left + right])
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(every), width):
        near = (place >= start) & (place < start + width)
        table = np.zeros((len(left) + len(right), min(width, len(every) - start)), np.float32)
        table[owner[near], place[near] - start] = 1
        common += table[: len(left)] @ table[len(left):].T
    return common


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of each text across two blocks, and enough of them to connect what is linked."""
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        block = np.asarray(table.column("block"))
        docs, copies = np.asarray(table.column("doc_id")), np.asarray(table.column("copies"))
        runs = [np.frombuffer(r.as_buffer(), np.uint64) for r in table.column("runs").combine_chunks()]
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(a) or not len(b):
            return pa.table({"doc_id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        common = _shared([runs[i] for i in a], [runs[i] for i in b])
        size = np.array([len(r) for r in runs], np.float64)
        linked = common >= similarity * (size[a][:, None] + size[b][None, :] - common) - 1e-6
        if low == high:
            np.fill_diagonal(linked, False)
        counts = np.zeros(len(docs), np.int64)
        counts[a] = linked @ copies[b]
        if low != high:
            counts[b] = linked.T @ copies[a]
        # A breadth-first walk over the linked texts leaves one link for each text it reaches.
        other, seen = docs.copy(), np.zeros(len(docs), bool)
        whole = np.zeros((len(docs), len(docs)), bool)
        whole[np.ix_(a, b)] = linked
        whole |= whole.T
        for root in range(len(docs)):
            if not seen[root]:
                seen[root], edge = True, [root]
                while edge:
                    new = np.flatnonzero(whole[edge].any(0) & ~seen)
                    other[new], seen[new], edge = docs[root], True, new.tolist()
        return pa.table({"doc_id": docs, "other": other, "links": counts})

    return compare


def similar_documents(docs: DataFrame, similarity: float = 0.8, recall: float = 0.995, trees: int = 32, depth: int = 12) -> DataFrame:
    """One row per document: doc_id, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of runs of five words have a Jaccard similarity of
    ``similarity`` or more. A class is what links connect, named by its smallest doc_id;
    ``n_links`` counts the documents linked with this one, exact copies included. Each pair
    at the threshold is found with probability ``recall``, closer ones almost surely; what is
    found is exact. Texts without words, null ones too, are classes of their own; doc_ids
    must be unique and rows with a null one are classes of their own.
    """
    docs = docs.select("doc_id", "text")
    length = prefix_length(similarity, recall, trees, depth)
    signed = docs.where("doc_id is not null").mapInArrow(_signatures(trees, length), "doc_id long, set_a long, set_b long, labels array<long>")
    # Documents with equal sets are copies; the smallest stands for them from here on.
    signed = materialize(signed)
    texts = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    members = materialize(signed.select("doc_id", "set_a", "set_b").join(texts, ["set_a", "set_b"]).select("doc_id", "text_id", "copies"))
    alone = members.where("doc_id = text_id").select("doc_id", "copies")
    labels = signed.join(alone, "doc_id").select("doc_id", F.explode("labels").alias("label"))
    hubs = labels.groupBy("label").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    groups = connected_groups(labels.join(hubs, "label").where("doc_id != hub").select("doc_id", "hub").distinct())
    links = _links(docs, alone, groups, similarity)
    classes = connected_groups(links.select("doc_id", "other"))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (members.join(counts.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
             .join(classes.select(F.col("node").alias("text_id"), "head"), "text_id", "left")
             .select("doc_id", F.coalesce("head", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _links(docs: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Exact links within candidate groups: doc_id, ``other`` (connected with it), ``links``."""
    placed = groups.select(F.col("node").alias("doc_id"), "head").union(groups.select("head", "head").distinct())
    sizes = placed.groupBy("head").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # Texts are dealt to blocks by hash, so no group needs to be numbered in one task.
    placed = placed.join(sizes, "head").join(texts, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    sets = docs.join(placed, "doc_id").select("doc_id", "text", "copies", "head", "block", "blocks").mapInArrow(
        _sets, "head long, low long, high long, block long, doc_id long, copies long, runs binary")
    return materialize(sets.groupBy("head", "low", "high").applyInArrow(_compare(similarity), "doc_id long, other long, links long"))
