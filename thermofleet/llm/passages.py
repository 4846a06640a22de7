"""Removal of word passages that an earlier document already has.

Every run of 13 words is hashed by a rolling hash. A run repeats if a document with a smaller
id has it too; repeated runs merge into maximal intervals, which are removed.

Most runs are unique and need not leave the task that hashed them. Each run has a key: the
smallest hash among its runs of 5 words. Equal runs have equal keys and neighbouring runs
mostly share one, so documents first exchange their few keys, and then only the runs whose
key occurs in another document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from thermofleet.llm.words import Words, slices

WINDOW, KEY = 13, 5


def _keyed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and key of every run of WINDOW words."""
    small = words.windows(KEY)
    span, width = WINDOW - KEY + 1, 1
    while 2 * width <= span:
        small = np.minimum(small[:-width], small[width:])
        width *= 2
    small = np.minimum(small[: len(small) - (span - width)], small[span - width:])
    at, owner = words.text_of_window(WINDOW)
    return at, owner, small[at].view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and part of a batch; keys that two of its documents have are ``known``.

    All of a known key's documents are listed, and one of them again to meet other parts'.
    So a passage that stands in very many documents brings one row per part to its key.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            _, owner, key = _keyed(Words(part.column("text")))
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            key, owner = key[fresh], owner[fresh]
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            key, owner = key[fresh], owner[fresh]
            first = np.ones(len(key), bool)
            first[1:] = key[1:] != key[:-1]
            group = np.cumsum(first) - 1
            known = (np.bincount(group, minlength=1) > 1)[group] if len(key) else first
            key = np.concatenate([key[first], key[known]])
            owner = np.concatenate([owner[first], owner[known]])
            flag = np.arange(len(key)) >= first.sum()
            yield pa.RecordBatch.from_arrays([pa.array(key), part.column("doc_id").take(pa.array(owner)), pa.array(flag)],
                                             ["key", "doc_id", "known"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of every run whose key the document shares with others.

    A run is ``known`` to repeat if a smaller document of the same part has it. Only the
    smallest document's need to meet those of other parts.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            at, owner, key = _keyed(words)
            shared = part.column("keys")
            sizes = np.diff(shared.offsets.to_numpy())
            marks = np.stack([np.repeat(np.arange(len(sizes)), sizes), shared.flatten().to_numpy()], 1)
            # A document and key become one number; a rare false match only lets a run through.
            tag = lambda text, k: k ^ (text.astype(np.int64) * np.int64(0x5851F42D4C957F2D))
            keep = np.isin(tag(owner, key), tag(marks[:, 0], marks[:, 1]))
            at, owner = at[keep], owner[keep]
            run = words.windows(WINDOW)[at].view(np.int64) if len(at) else np.zeros(0, np.int64)
            doc = part.column("doc_id").fill_null(0).to_numpy()[owner]  # null ids never have keys
            order = np.lexsort((doc, run))
            first = np.ones(len(run), bool)
            first[1:] = run[order][1:] != run[order][:-1]
            low = doc[order][np.flatnonzero(first)[np.cumsum(first) - 1]] if len(run) else doc
            known = np.zeros(len(run), bool)
            known[order] = doc[order] > low
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(doc), pa.array((at - words.bounds[owner]).astype(np.int32)), pa.array(known)],
                                             ["run", "doc_id", "place", "known"])


def _kept(digest: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                places = part.column("places")
                sizes = np.diff(places.offsets.to_numpy())
                at = places.flatten().to_numpy().astype(np.int64) + np.repeat(words.bounds[:-1], sizes)
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + WINDOW, -1)
                gone = np.cumsum(cover)[:-1] > 0
                data, found = words.data.tobytes(), []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    found.append(b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist())]))
                removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.bounds[:-1]) * (np.diff(words.bounds) > 0) if len(sizes) else sizes
                last = (pa.array([hashlib.sha256(t).hexdigest() for t in found]) if digest
                        else pa.array(found, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(removed.astype(np.int64)), last],
                    ["doc_id", "n_words", "n_removed", "kept_sha256" if digest else "kept"])

    return remove


def _meeting(value: str) -> Window:
    """Rows of one value meet, at most one from each part; known ones are dealt out by document."""
    return Window.partitionBy(value, F.when(F.col("known"), F.col("doc_id")).otherwise(-1))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document, ``places``: word numbers at which a run of an earlier document starts.

    Documents without any are left out. A list is bounded by its document's words.
    """
    keys = docs.mapInArrow(_keys, "key long, doc_id long, known boolean")
    low, high = (f("doc_id").over(_meeting("key")) for f in (F.min, F.max))
    marks = (keys.select("key", "doc_id", "known", low.alias("low"), high.alias("high"))
             .where("known or low < high").groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
    # A left join, so that this exchange of the texts is the one that remove_repeats() reads too.
    runs = (docs.join(marks, "doc_id", "left").select("doc_id", "text", F.coalesce("keys", F.array().cast("array<long>")).alias("keys"))
            .mapInArrow(_runs, "run long, doc_id long, place int, known boolean"))
    first = F.min("doc_id").over(_meeting("run"))
    return (runs.select("doc_id", "place", "known", first.alias("first")).where("known or first < doc_id")
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Every document without the passages that documents with smaller ids have.

    Returns doc_id, n_words, n_removed and ``kept``, the words left joined by one blank, or
    with ``digest`` their SHA-256 as ``kept_sha256``. Runs are judged on the input, so the
    result does not depend on any order. Null texts have no words; rows with a null doc_id
    are kept whole and repeat nothing; rows with equal doc_ids count as one document.
    """
    docs = docs.select("doc_id", "text")
    places = F.coalesce("places", F.array().cast("array<int>")).alias("places")
    kept = "kept_sha256 string" if digest else "kept string"
    return (docs.join(repeated_runs(docs), "doc_id", "left").select("doc_id", "text", places)
            .mapInArrow(_kept(digest), f"doc_id long, n_words long, n_removed long, {kept}"))
