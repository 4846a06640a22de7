"""Benchmark passages in documents, found through spaced seeds that tolerate changed words.

A seed looks at six words of a run and ignores those between. With the three patterns below,
any 20 aligned words of which at most four differ share a seed. Seeds of the documents are
looked up among those of the benchmark; around each hit, the two texts are compared word by
word at that alignment. Shorter items get further seeds, chosen for their length so that no
allowed change hides them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from thermofleet.llm.words import STEP, Words, mix, slices

#: Word places that each seed looks at.
SEEDS = ((0, 1, 3, 4, 5, 6), (0, 1, 5, 7, 8, 9), (0, 1, 2, 3, 7, 10))
STRETCH, MATCHING = 20, 0.8
#: Items of fewer words are only found unchanged.
LEAST_CHANGED = 7

SCHEMA = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_matching long"


@cache
def _further_seeds(n: int) -> tuple[tuple[int, ...], ...]:
    """Places in items of ``n`` words to look at besides SEEDS, so that every allowed change leaves a seed."""
    if n < LEAST_CHANGED:
        return (tuple(range(n)),)
    changes = int(n * (1 - MATCHING) + 1e-9)
    usual = [{at + place for place in places} for places in SEEDS for at in range(n - places[-1])]
    hidden = [set(c) for c in combinations(range(n), changes) if all(seed.intersection(c) for seed in usual)]
    found = []
    while hidden:
        found.append(max(combinations(range(n), min(6, n - changes - 1)), key=lambda places: sum(c.isdisjoint(places) for c in hidden)))
        hidden = [c for c in hidden if not c.isdisjoint(found[-1])]
    return tuple(found)


def _seeds(words: Words, lengths: Iterable[int], items: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pattern, the starts within one text and the seeds there.

    ``lengths`` are those of the short items; with ``items``, only texts of such a length get its seeds.
    """
    patterns = [(places[-1] + 1, places, None) for places in SEEDS]
    patterns += [(n, places, n) for n in sorted(lengths) for places in _further_seeds(n)]
    sizes = np.diff(words.bounds)
    for number, (size, places, only) in enumerate(patterns):
        at, text = words.text_of_window(size)
        if items and only:
            at = at[sizes[text] == only]
        seed = np.full(len(at), np.uint64(number + 1))
        for place in places:
            seed = seed * STEP + words.hashes[at + place]
        yield at, mix(seed)


def _lower(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))


def _agreeing(same: np.ndarray, least: int) -> tuple[int, int] | None:
    """Start and end of the words in stretches of ``least`` of which enough agree."""
    upto = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(upto[least:] - upto[:-least] >= MATCHING * least)
    return (int(good[0]), int(good[-1]) + least) if len(good) else None


def _search(item_ids: list, texts: pa.Array):
    items = _lower(texts)
    lengths = {n for n in np.diff(items.bounds).tolist() if 0 < n < STRETCH}
    seeds, places = (np.concatenate(x) for x in zip(*[(s, a) for a, s in _seeds(items, lengths, items=True)]))
    order = np.argsort(seeds, kind="stable")
    seeds, places = seeds[order], places[order]
    hashes, bounds = items.hashes, items.bounds
    maybe = np.zeros(1 << 24, bool)
    maybe[seeds >> np.uint64(40)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, found = _lower(part.column("text")), set()
                for at, seed in _seeds(words, lengths):
                    near = maybe[seed >> np.uint64(40)]
                    at, seed = at[near], seed[near]
                    low, high = np.searchsorted(seeds, seed, "left"), np.searchsorted(seeds, seed, "right")
                    hit = np.flatnonzero(high > low)
                    for a, first, last in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
                        text = int(np.searchsorted(words.bounds, a, "right")) - 1
                        found.update((text, int(np.searchsorted(bounds, p, "right")) - 1, a - int(p)) for p in places[first:last])
                rows = []
                for text, item, shift in sorted(found):
                    a, b = int(bounds[item]), int(bounds[item + 1])
                    low, high = max(a, int(words.bounds[text]) - shift), min(b, int(words.bounds[text + 1]) - shift)
                    least = min(STRETCH, b - a)
                    if high - low >= least:
                        same = words.hashes[low + shift: high + shift] == hashes[low:high]
                        if span := _agreeing(same, least):
                            rows.append((text, item_ids[item], low + span[0] + shift - int(words.bounds[text]), low + span[0] - a,
                                         span[1] - span[0], int(same[span[0]: span[1]].sum())))
                columns = list(zip(*rows)) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                    [f.split()[0] for f in SCHEMA.split(", ")])

    return search


def find_overlaps(docs: DataFrame, benchmark: DataFrame, block_chars: int = 20_000_000) -> DataFrame:
    """One row for each alignment at which a document repeats a benchmark item.

    That is where 20 words in a row (or the whole item, if shorter) agree in four of five,
    without regard to case. ``doc_word`` and ``item_word`` say where the agreeing words start.
    Documents without overlaps have no row. Items of fewer than seven words are found only where
    all words agree; one of a word or two is found wherever these occur, so filter by ``n_words``
    to judge documents. Null texts have no words and are never found.

    The benchmark goes to every task, ``block_chars`` characters at a time: a larger one takes
    several passes over the documents, each with the same bounded memory.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    found = docs.sparkSession.createDataFrame([], SCHEMA) if not blocks else None
    for block in range(blocks):
        items = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                 .select("item_id", "text").toArrow().combine_chunks())
        if not items.num_rows:
            continue
        texts = pa.array(items.column("text").to_pylist(), pa.large_string())
        hits = docs.select("doc_id", "text").mapInArrow(_search(items.column("item_id").to_pylist(), texts), SCHEMA)
        found = hits if found is None else found.union(hits)
    return found
