"""Hashes of words and word windows over batches of texts, in numpy.

Words are runs of bytes other than blanks and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    full = np.full(n, base)
    back = np.full(n, np.uint64(pow(int(base), -1, 1 << 64)))
    full[:1] = back[:1] = 1
    return np.cumprod(full, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


class Words:
    """The words of a batch of texts: ``hashes``, byte ``starts`` and ``ends`` in ``data``.

    Text i has words ``bounds[i]`` to ``bounds[i + 1]``. Nulls have none.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(inside))]  # a text's end parts words too
        first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        if len(self.starts):
            letters = mix(np.arange(1, 257, dtype=np.uint64))
            letters[SPACE] = 0
            powers, inverses = _powers(BASE, len(self.data))
            sums = np.add.reduceat(letters[self.data] * powers, self.starts)
            self.hashes = mix(sums * inverses[self.starts])
        else:
            self.hashes = np.zeros(0, np.uint64)

    def windows(self, size: int) -> np.ndarray:
        """Rabin-Karp hashes of all runs of ``size`` words, those across two texts included."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        powers, inverses = _powers(STEP, len(self.hashes))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers, dtype=np.uint64)])
        return mix((sums[size:] - sums[:n]) * inverses[:n])

    def text_of_window(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of ``size`` words within one text, and the text's number."""
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        n = max(len(owner) - size + 1, 0)
        at = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
        return at, owner[at]


def slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text; a longer text is a part."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield batch.slice(a, b - a)
