"""The language of texts, by a small convolutional network over bytes.

A text is cut into windows of WINDOW bytes, each with the last bytes of the one before it, so
that no run of bytes is missed. Filters of several widths slide over a window, the strongest
answer of each filter goes to a softmax over the languages, and a text's windows are averaged by
length. The network is trained in numpy on a bounded sample of labelled texts; applying it takes
no exchange of data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from thermofleet.llm.words import slices

WINDOW = 256
CODE = 8
#: Widths of the filters in bytes, and how many there are of each.
WIDTHS, FILTERS = (2, 3, 4), 12
WIDEST = max(WIDTHS)
STEP = WINDOW - WIDEST + 1
#: Windows that go through the network together.
TOGETHER = 64
#: Languages that can be learned; the commonest are.
MOST_LANGUAGES = 200
UNKNOWN = "und"


class Network(NamedTuple):
    """Weights: codes of bytes, filters over WIDEST codes, their offsets, and the last layer."""

    languages: list[str]
    codes: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    constant: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's answers at all places of each window, and the codes they looked at."""
        coded = self.codes[windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(coded, WIDEST * CODE, 1)[:, ::CODE]
        seen = np.ascontiguousarray(seen)
        return seen @ self.filters, seen

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        scores = np.maximum(strongest + self.offsets, 0) @ self.output + self.constant
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def classify(self, windows: np.ndarray) -> np.ndarray:
        """Chances of each language for windows of bytes, filled up with zeros."""
        parts = [self.chances(self.pooled(windows[i: i + TOGETHER])[0].max(1)) for i in range(0, len(windows), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a batch of texts, the number of each one's text, and the bytes it holds."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    sizes = np.diff(offsets)
    many = np.maximum(-(-(sizes - WIDEST + 1) // STEP), sizes > 0)
    text = np.repeat(np.arange(len(sizes)), many)
    before = STEP * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    length = np.minimum(sizes[text] - before, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[(offsets[:-1] - offsets[0])[text] + before]
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return windows, text, length


def train(windows: np.ndarray, labels: list[str], rounds: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to labelled windows by Adam steps on random batches.

    Every other window is cut short at random, so that short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    languages, target = np.unique(labels, return_inverse=True)
    filters = rng.normal(0, 0.3, (WIDEST * CODE, len(WIDTHS) * FILTERS))
    reach = np.repeat(WIDTHS, FILTERS) * CODE
    open_ = np.arange(WIDEST * CODE)[:, None] < reach  # narrow filters don't see the last bytes
    weights = [rng.normal(0, 0.5, (256, CODE)), filters * open_, np.zeros(filters.shape[1]),
               rng.normal(0, 0.1, (filters.shape[1], len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1):
        picked = rng.integers(0, len(windows), batch)
        shown, truth = windows[picked].copy(), target[picked]
        ends = np.where(rng.random(batch) < 0.5, rng.integers(8, WINDOW, batch), WINDOW)
        shown[np.arange(WINDOW) >= ends[:, None]] = 0
        network = Network(languages.tolist(), *weights)
        answers, seen = network.pooled(shown)
        place = answers.argmax(1)
        strongest = np.take_along_axis(answers, place[:, None], 1)[:, 0]
        active = np.maximum(strongest + network.offsets, 0)
        error = network.chances(strongest)
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ network.output.T) * (active > 0)
        met = seen[np.arange(batch)[:, None], place]  # window, filter, codes
        to_codes = (back[:, :, None] * network.filters.T).reshape(batch, -1, WIDEST, CODE)
        at = shown[np.arange(batch)[:, None, None], place[:, :, None] + np.arange(WIDEST)]
        codes = np.stack([np.bincount(at.ravel(), to_codes[..., i].ravel(), 256) for i in range(CODE)], 1)
        slopes = [codes, np.einsum("wf,wfc->cf", back, met) * open_, back.sum(0), active.T @ error, error.sum(0)]
        speed = rate * min(1, 2 * (1 - step / (rounds + 1)))
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
            weights[i] = (weights[i] - speed * change).astype(np.float32)
    return Network(languages.tolist(), *weights)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(labelled: DataFrame, per_language: int = 1000, windows_each: int = 4) -> Network | None:
    """A network for the languages in ``labelled`` (text, lang), or None if it has no labelled text.

    It is trained on about ``per_language`` random texts of each of the MOST_LANGUAGES commonest
    languages, and of each on at most ``windows_each`` evenly spread windows. No more than
    ``per_language * MOST_LANGUAGES`` texts are ever taken, whatever the table's size.
    """
    usable = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    share = F.broadcast(sizes.select("lang", (per_language / F.col("count")).alias("share")))
    chosen = usable.join(share, "lang").where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) + 0.5) / (1 << 20) < F.col("share"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows, text, _ = cut_windows(part.column(1))
                many = np.bincount(text, minlength=part.num_rows)
                place = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
                taken = np.flatnonzero(place * windows_each // many[text] != (place - 1) * windows_each // many[text])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text[taken])), pa.array([w.tobytes() for w in windows[taken]], pa.binary())], ["lang", "bytes"])

    rows = chosen.select("lang", "text").limit(per_language * MOST_LANGUAGES).mapInArrow(spread, "lang string, bytes binary").collect()
    if not rows:
        return None
    rows = sorted((row["lang"], bytes(row["bytes"])) for row in rows)
    return train(np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW), [lang for lang, _ in rows])


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with its text replaced by ``lang_pred`` and ``score``, the language and its chance.

    Null texts and texts without a letter are UNKNOWN with score 0, and so is every text if there
    is no network. Whole texts are read, however long, a few million bytes at a time.
    """
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows, text, length = cut_windows(part.column(at))
                chances = network.classify(windows) * length[:, None]
                summed = np.stack([np.bincount(text, c, part.num_rows) for c in chances.T], 1)
                whole = np.maximum(np.bincount(text, length, part.num_rows), 1)
                columns = part.columns
                columns[at] = pa.array(summed.argmax(1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.minimum(summed.max(1) / whole, 1))], [*part.schema.names, "_score"])

    if network is None:
        return docs.select(*[F.lit(UNKNOWN).alias("lang_pred") if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.lit(0.0).alias("score"))
    # Texts without a letter go in as nulls, which have no window and so score 0.
    lettered = docs.withColumn("text", F.when(_has_letter(F.col("text")), F.col("text")))
    schema = ", ".join(f"`{f.name}` {'int' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)
    found = lettered.mapInArrow(predict, f"{schema}, _score double")
    names = F.array(*map(F.lit, network.languages))
    language = F.when(F.col("_score") > 0, F.get(names, F.col("text"))).otherwise(F.lit(UNKNOWN)).alias("lang_pred")
    return found.select(*[language if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.col("_score").alias("score"))
