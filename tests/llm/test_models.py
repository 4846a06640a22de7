"""Whitening, language identification and resampling against brute force, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from thermofleet.llm import language, resampling, whitening

VECTORS = "vec_id long, embedding array<float>, component string"


def whitened(spark, vectors):
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], VECTORS).repartition(3)
    return whitening.whiten(rows).collect()


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 7)) * [3, 2.5, 2, 1, 1, 0.5, 0.2]).astype(np.float32).tolist()
    good += good[:40] * 3
    odd = [None, [None] * 7, [float("nan")] + [0.0] * 6, [float("inf")] * 7]
    got = whitened(spark, good + odd)
    x = np.floor(256 * np.array(good)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = ((n * x - sums) / n @ directions / np.sqrt(values))[:, :2:-1]
    places = np.array([r.whitened for r in sorted(got, key=lambda r: (r.vec_id, r.component))]).reshape(-1, 4)
    assert np.abs(np.abs(places) - np.abs(want)).max() < 1e-9 and len(got) == 4 * len(good)
    assert {(r.vec_id, r.n, int(r.deviation)) for r in got} == {(i, n, int(((n * v - sums) ** 2).sum())) for i, v in enumerate(x)}
    assert all(abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9 for r in got)


def test_whitening_finds_deviations_that_directions_share(spark):
    """Corners of a box: two directions have the same largest deviation, three the next."""
    sides = [2, 2, 1, 1, 1, 0]
    corners = [[s if k >> i & 1 else -s for i, s in enumerate(sides)] for k in range(32)]
    shares = {r.component: r.explained for r in whitened(spark, [list(map(float, c)) for c in corners])}
    assert [round(shares[k] * 11, 6) for k in (1, 2, 3, 4)] == [4, 4, 1, 1]


def test_whitening_without_spread(spark):
    assert whitened(spark, []) == whitened(spark, [None]) == whitened(spark, [[], []]) == whitened(spark, [[1.0, 2.0]] * 3) == []


def test_hashes_equal_the_library(spark):
    rng = random.Random(1)
    runs = [rng.randbytes(size) for size in range(1, 130)]
    size = np.array(list(map(len, runs)))
    start, lanes = np.cumsum(size) - size, resampling.lanes_of(np.frombuffer(b"".join(runs), np.uint8))
    assert resampling.xxhash64(lanes, start, size).tolist() == list(map(xxhash.xxh64_intdigest, runs))
    assert resampling.checksums(lanes, start, size).tolist() == list(map(zlib.crc32, runs))


def runs_of(text, buckets):
    w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(w), [zlib.crc32(b" ".join(w[i:i + k])) % buckets for k in (1, 2, 3) for i in range(len(w) - k + 1)]


@pytest.mark.parametrize("batch", [5, 1 << 16])
def test_resampling_equals_brute_force(spark, monkeypatch, batch):
    monkeypatch.setattr(resampling, "BATCH_WORDS", batch)
    rng, buckets = random.Random(3), 50
    prose = lambda n: " ".join(rng.choice(["Été", "sand", "SAND", "x9", "über-all", "a" * 50]) for _ in range(n))
    docs = [(i, prose(rng.randrange(60))) for i in range(80)] + [(80, None), (81, ""), (82, "- ?\n"), (3, prose(30)), (None, prose(25))]
    target = [(prose(30),), (None,), ("sand x9",)]
    got = resampling.resample(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
                              spark.createDataFrame(target, "text string"), percent=20, buckets=buckets).collect()
    counts = [(i, *runs_of(t, buckets)) for i, t in docs]
    s, t = Counter(b for _, _, r in counts for b in r), Counter(b for x, in target for b in runs_of(x, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = []
    for i, words, found in counts:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append((words >= 20, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((w for w in want if w[0]), key=lambda w: (-w[4], w[1] is None, w[1]))
    ranks = {w: k + 1 for k, w in enumerate(able[: len(able) * 20 // 100])}
    assert Counter(map(tuple, got)) == Counter((*w[1:], ranks.get(w)) for w in want)


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0


def test_windows_hold_every_run_of_bytes():
    texts = [None, "", "a", "abcd" * 200, "é" * 126 + "xyz", "q" * language.WINDOW]
    windows, text, length = language.cut_windows(pa.array(texts))
    for i, t in enumerate(texts):
        data = (t or "").encode()
        parts = [w[:n].tobytes() for w, n in zip(windows[text == i], length[text == i])]
        if data:
            step = language.STEP
            assert parts[0] + b"".join(p[language.WIDEST - 1:] for p in parts[1:]) == data and all(len(p) <= step + 3 for p in parts)
        else:
            assert not parts


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(5)
    words = {"aa": ["kato", "mila", "sano", "rema"], "bb": ["thrunk", "blesh", "world", "stig"], "cc": ["żółw", "łąka", "świt", "gęś"]}
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    learned = spark.createDataFrame([(prose(k, rng.randrange(3, 90)), k) for k in words for _ in range(60)] + [(None, "aa"), ("...", "bb"), ("x", None)],
                                    "text string, lang string")
    network = language.learn(learned, per_language=50)
    rows = [(i, prose(k, n), k) for i, (k, n) in enumerate((k, n) for k in words for n in (2, 5, 40, 3000) for _ in range(5))]
    rows += [(900, None, "und"), (901, "", "und"), (902, "12 !?", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(docs, network).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.9 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {900, 901, 902}
    assert language.learn(learned.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
