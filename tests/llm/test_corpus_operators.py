"""Corpus operators against brute force on small invented texts, odd rows included."""

import hashlib
import html
import itertools
import os
import random
import re
import time
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermofleet.llm import (
    bpe, components, contamination, extraction, lines, neighbours, passages, placement, quality, reputation, tokens, wavelet,
)

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean prairie quarry ridge shore tundra".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages and lines, null and empty texts, one very long."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(20, 120)) for _ in range(60)]
    texts += texts[:8] + [texts[3]] * 5
    near = texts[9].split(" ")
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (0, 5)]
    shared = prose(rng, 30)
    texts += [f"{prose(rng, 12)} {shared} {prose(rng, 9)}" for _ in range(12)]
    texts += [f"{prose(rng, 15)}\n{shared}\n{prose(rng, 15)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one", "été 中文 \U0001f600 ok", "again " * 50, prose(rng, 6000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, "clash") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, empty):
    first = {}
    for i, text in rows:
        w = split(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        w = split(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert passages.remove_repeats(empty).count() == 0


def test_similar_documents(docs, rows, empty):
    sets = {i: {tuple(split(t)[k:k + 5]) for k in range(max(1, len(split(t)) - 4))} if split(t) else set() for i, t in rows}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    heads = {i: i for i in sets}
    for _ in rows:
        heads = {i: min([heads[i], *(heads[j] for j in links[i])]) for i in heads}
    got = {r.doc_id: (r.class_id, r.n_links) for r in neighbours.similar_documents(docs).collect()}
    assert got == {i: (heads[i], len(links[i])) for i in sets}
    assert neighbours.similar_documents(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    """300 different near copies: every one is linked with every other."""
    base = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(300)]
    got = neighbours.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 299)}


def test_connected_groups(spark):
    rng = random.Random(2)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    heads = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in heads:
        for a, b in links:
            if a != b:
                heads[a] = heads[b] = min(heads[a], heads[b])
    got = components.connected_groups(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    assert {r.node: r["head"] for r in got} == {n: h for n, h in heads.items() if n != h}


def test_groups_around_their_heads_take_no_rounds(spark, monkeypatch):
    tables, store = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: tables.append(store(df)) or tables[-1])
    links = [(n % 5, n) for n in range(5, 50)] + [(60, 60), (49, 4)]
    got = components.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r["head"] for r in got} == {n: n % 5 for n in range(5, 50)} and len(got) == 45
    assert len(tables) == 1


def test_keys_without_a_mark_are_compiled(spark):
    marks = [[1, 2, 3, 4], [1, 2, 9, 4], [4, 3, 2, 1], list(range(11)), [*range(10), 99]]
    df = spark.createDataFrame([(m,) for m in marks], "marks array<long>").select(lines._without_each(F.col("marks")).alias("keys"))
    assert "lambda" not in df._jdf.queryExecution().toString()
    keys = [set(r["keys"]) for r in df.collect()]
    assert [len(k) for k in keys] == [5, 5, 5, 12, 12]
    assert [len(keys[a] & keys[b]) for a, b in [(0, 1), (0, 2), (3, 4)]] == [1, 0, 1]


def test_benchmark_overlaps_tolerate_changed_words(spark, empty):
    rng = random.Random(8)
    item = prose(rng, 40).split(" ")
    changed = [w if k % 6 else "other" for k, w in enumerate(item)]
    docs = [(1, f"{prose(rng, 30)} {' '.join(item)} {prose(rng, 5)}"), (2, " ".join(changed).upper()), (3, prose(rng, 200)),
            (4, None), (5, " ".join(item[:15])), (5, " ".join(item))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (None, prose(rng, 30)), (11, None), (12, "short")], "item_id long, text string")
    found = contamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 9), (2, 9), (5, 9)]
    assert [(r.doc_word, r.item_word, r.n_words, r.n_matching) for r in found if r.doc_id == 1] == [(30, 0, 40, 40)]
    parts = contamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, block_chars=50).collect()
    assert sorted(map(tuple, parts)) == sorted(map(tuple, found))
    assert contamination.find_overlaps(empty, benchmark).count() == 0
    assert contamination.find_overlaps(docs=spark.createDataFrame(docs, "doc_id long, text string"), benchmark=benchmark.limit(0)).count() == 0


def test_benchmark_items_of_every_length(spark):
    """Every choice of changed words, for items of 1 to 20 words (a random 60 of them at each length)."""
    rng, items, docs, expected = random.Random(4), [], [], set()
    for n in range(1, 21):
        item = [f"item{n}word{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        for changes in range(n // 5 + 2):
            choices = list(itertools.combinations(range(n), changes))
            for gone in rng.sample(choices, min(60, len(choices))):
                doc = len(docs)
                docs.append((doc, " ".join([prose(rng, 3), *("other" if k in gone else w for k, w in enumerate(item)), prose(rng, 3)])))
                if not changes or n >= 7 and 5 * (n - changes) >= 4 * n:
                    expected.add((doc, n))
    found = contamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_repeated_lines(spark, empty):
    rng = random.Random(4)
    line = prose(rng, 8)
    texts = [(1, f"{line}\nfirst own line is here"), (2, f"{line.upper()}\nyes"), (3, "yes\nyes"), (4, None), (5, ""),
             (6, f"{line}\n{line}\nlast own words stay in place"), (None, line)]
    frame = spark.createDataFrame([(i, t, "c") for i, t in texts], "doc_id long, text string, line string")
    got = {r.doc_id: (r.text, r.n_removed, r.line) for r in lines.remove_repeated_lines(frame).collect()}
    assert got == {1: (texts[0][1], 0, "c"), 2: ("yes", 1, "c"), 3: ("yes\nyes", 0, "c"), 4: (None, 0, "c"), 5: ("", 0, "c"),
                   6: ("last own words stay in place", 2, "c"), None: (line, 0, "c")}
    assert lines.remove_repeated_lines(empty).count() == 0


def test_nearly_equal_lines(spark):
    """Of lines of 6 words or more, most are found by a line with one other word, and no others go."""
    rng = random.Random(6)
    invent = lambda: "".join(rng.choice("abcdefghiklmnoprstuvwz") for _ in range(rng.randrange(2, 10)))
    known, texts, sizes = [invent() for _ in range(3000)], [], {}
    for size, least in ((6, 0.75), (12, 0.9), (40, 0.9), (80, 0.9)):
        for _ in range(60):
            words = rng.choices(known, k=size)
            sizes[len(texts) + 1] = size, least
            k = rng.randrange(size)
            texts += [" ".join(words), " ".join(words[:k] + [invent()] + words[k + 1:])]
    texts += [" ".join(rng.choices(known, k=12)) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id for r in lines.repeated_lines(frame).collect()}
    assert removed <= set(sizes)
    for size, least in set(sizes.values()):
        assert len([i for i in removed if sizes[i][0] == size]) >= least * 60


def test_common_words_make_no_lines_meet(spark):
    """Unrelated lines, short and long, share three common words but no key."""
    rng = random.Random(8)
    own = lambda: "".join(rng.choice("abcdefghiklmnoprstuvwz") for _ in range(9))
    texts = [" ".join(rng.sample(["with", "that", "from", *(own() for _ in range(size))], size + 3)) for size in (4, 8, 30) for _ in range(150)]
    keys = lines.line_keys(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).selectExpr("line_id", "explode(keys) key")
    assert keys.select("line_id").distinct().count() == len(texts)
    assert keys.groupBy("key").agg(F.countDistinct("line_id").alias("n")).where("n > 1").count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    files = lambda: {f for f in map(str, spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                                    .getAllFiles().mkString("\n").split("\n")) if "shuffle_" in f}
    before = files()
    table = lines._stored(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    assert len(table.collect()) == 100
    deadline = time.time() + 20
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not {f for f in files() - before if f.endswith(".data")}


def test_long_lines_are_compared_in_order(spark):
    rng = random.Random(2)
    words = prose(rng, 6000).split(" ")
    mixed = rng.sample(words, len(words))
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(mixed)), (3, " ".join(words[:-1] + ["end"]))], "doc_id long, text string")
    assert [r.doc_id for r in lines.repeated_lines(frame).collect()] == [3]


def test_unrelated_line_between_near_copies(spark):
    """Four lines share a key, and line 2 lies between 1 and 3 and is like neither."""
    met = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, 8)], "line_id long, key long")
    links = spark.createDataFrame([(4, 1)], "line_id long, other long")
    assert {tuple(r) for r in lines._other_meetings(met, links).collect()} == {(2, 1), (3, 1), (3, 2), (4, 2), (4, 3)}


def test_lines_keep_columns_of_any_name(spark):
    frame = spark.createDataFrame([(1, "one and the same line here", 7, 8, "x"), (2, "one and the same line here", 7, 8, "y")],
                                  "doc_id long, text string, gone int, n_removed int, `lines.row` string")
    got = sorted(map(tuple, lines.remove_repeated_lines(frame).select("doc_id", "text", "gone", "`lines.row`", "n_removed").collect()))
    assert got == [(1, "one and the same line here", 7, "x", 0), (2, "", 7, "y", 1)]


def test_short_lines_and_scripts_without_blanks(spark):
    texts = ["Read more", "read more!", "yes", "yes", "今天天气很好我们去公园散步吧", "今天天气很好我们去公园散步吧", "}", "}", "Read mare"]
    removed = {r.doc_id for r in lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert removed == {1, 5}


def test_quality_measurements(docs, rows, empty):
    got = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for i, text in rows:
        w, t = split(text), text or ""
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        repeated = {j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(k, k + 8)} if len(w) < 3000 else set()
        full = [line for line in t.split("\n") if split(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(repeated)), i
    assert quality.ledger(empty).count() == 0
    kept = quality.accepted(docs, "2026-03")
    assert kept.columns == docs.columns and kept.count() == quality.apply_policy(quality.ledger(docs), "2026-03").where("kept").count()
    report = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablations(quality.ledger(docs), "2026-01").collect()}
    failed = [r.failed & 3 for r in got.values()]
    assert report == {"few_words": (sum(f & 1 for f in failed), failed.count(1)), "repeated_windows": (sum(f >> 1 for f in failed), failed.count(2))}


def test_placement_is_even_and_stable(spark, docs):
    names = [f"s{i}" for i in range(8)]
    table = {r.slot: r.shard for r in placement.lookup_table(spark, names, 1009).collect()}
    sizes = [list(table.values()).count(n) for n in names]
    assert len(table) == 1009 and max(sizes) - min(sizes) <= 1
    fewer = {r.slot: r.shard for r in placement.lookup_table(spark, names[:-1], 1009).collect()}
    moved = sum(table[s] != fewer[s] for s in table if table[s] != "s7")
    assert moved < 0.2 * 1009
    placed = placement.place_rows(docs, "doc_id", names, 1009)
    assert placed.count() == docs.count() and all(table[r.slot] == r.shard for r in placed.collect())
    with pytest.raises(ValueError):
        placement.lookup_table(spark, names, 1000)


def test_page_verdicts(spark):
    outcomes = [("http://bad.site.org/1", True)] * 60 + [("http://good.site.com/1", False)] * 60 + [(None, True), ("http://x.com", None)]
    pages = [(1, "http://bad.site.org/9?q"), (2, "https://A.bad.SITE.org/en/x#y"), (3, "http://good.site.com/"), (4, None), (5, "no url"),
             (6, "ftp://a.net/en/1"), (7, "http://a.example.net/en/1"), (8, "http://net"), (9, "http://new.web/")]
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad boolean"), rules).collect()}
    assert got == {1: ("bad.site.org", "/9", None, "block"), 2: ("a.bad.site.org", "/en/x", None, "block"), 3: ("good.site.com", "/", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.net", "/en/1", "net/", "block"),
                   7: ("a.example.net", "/en/1", "example.net/en/", "allow"), 8: ("net", "", None, "allow"), 9: ("new.web", "/", None, "allow")}


def _posteriors(outcomes):
    """Beta parameters of hosts, domains and suffixes, worked out one group at a time."""
    counts = {}
    for host, domain, suffix, bad in outcomes:
        n, b = counts.get((host, domain, suffix), (0, 0))
        counts[host, domain, suffix] = n + 1, b + bad
    total = sum(n for n, _ in counts.values())
    means, found = {"all": (sum(b for _, b in counts.values()) + 1) / (total + 2)}, {}
    for place in (2, 1, 0):
        members = {}
        for key, (n, b) in counts.items():
            parent = key[place + 1] if place < 2 else "all"
            old = members.setdefault(parent, {}).get(key[place], (0, 0))
            members[parent][key[place]] = old[0] + n, old[1] + b
        below = {}
        for parent, group in members.items():
            p, sizes = means[parent], [n for n, _ in group.values()]
            spread = sum(n * (b / n - p) ** 2 for n, b in group.values()) / (p * (1 - p))
            room = sum(sizes) - sum(n * n for n in sizes) / sum(sizes) - len(group) + 1
            rho = min(max((spread - len(group) + 1) / room if room > 0.5 else 0.1, 0.001), 0.9)
            for key, (n, b) in group.items():
                found[place, key] = b + (1 / rho - 1) * p, n - b + (1 / rho - 1) * (1 - p)
                below[key] = found[place, key][0] / sum(found[place, key])
        means = below
    return found


def test_page_verdicts_equal_a_plain_model(spark):
    rng = random.Random(3)
    sites = [(f"{h}.{d}.{s}", f"{d}.{s}", s) for s in ("co.uk", "uk", "org") for d in ("oak", "elm", "fir") for h in ("a", "b", "www")]
    sites += [("10.0.0.7", "10.0.0.7", "7")]
    share = {site: rng.random() ** 2 for site in sites}
    outcomes = [(*site, rng.random() < share[site]) for site in sites[1:] for _ in range(rng.randrange(1, 80))]
    found = _posteriors(outcomes)
    pages = [(i, f"http://{host}/") for i, (host, _, _) in enumerate(sites)] + [(90, "http://new.oak.co.uk/"), (91, "http://new.ash.org:80/")]
    levels = sites + [("new.oak.co.uk", "oak.co.uk", "co.uk"), ("new.ash.org", "ash.org", "org")]
    got = reputation.judge_pages(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame([(f"http://{host}/x", bad) for host, _, _, bad in outcomes], "url string, bad boolean"), [])
    got = {r.page_id: r for r in got.collect()}
    for (page, _), keys in zip(pages, levels):
        a, b = next(found[place, key] for place, key in enumerate(keys) if (place, key) in found)
        bound = max(a / (a + b) - 1.645 * (a * b / (a + b) ** 2 / (a + b + 1)) ** 0.5, 0)
        assert got[page].bad_share == pytest.approx(a / (a + b)) and got[page].bad_share_bound == pytest.approx(bound)
        assert got[page].verdict == ("block" if bound > 0.5 else "allow")


def test_page_text(spark):
    """Invented pages of one site: declared furniture, and an unnamed box that recurs on it."""
    box = "<div class=x>Opening hours: nine to five</div>"
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-bar notice'>ok</div>"
            "<article><header><h1>Head {0} &amp; more</h1></header><p>Text \n {0}<br>goes<b> on</b><p>Second {0} &copy" + box
            + "<div id=comments><p>Reader {0}</p></div><form>f</form></article><aside>s</aside><footer>foot</footer>")
    pages = [(i, f"http://a.org/{i}", page.format(i)) for i in range(12)] + [(20, "http://b.org", "<p>plain<p>text"), (21, None, None), (22, "http://b.org", "")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} & more\nText {i} goes on\nSecond {i} ©" for i in range(12)} | {20: "plain\ntext", 21: "", 22: ""}


def test_token_files(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, out = Tokenizer.from_file(path), str(tmp_path / uuid.uuid4().hex)
    wavelet.write_tokens(docs, out, path, end_id=1, shard_tokens=3000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_documents(spark, out).collect()}
    start, every = 0, []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start, every = start + len(ids), every + ids
    shards = [wavelet.read_shard(r) for r in spark.read.parquet(out).orderBy("part", "shard").collect()]
    assert len(shards) > 1 and sum(s.count(1) for s in shards) == len(rows)
    shard = shards[0]
    for token in {1, every[0], every[50]}:
        places = [i for i, t in enumerate(every[: shard.n]) if t == token]
        assert [shard.select(token, k) for k in range(len(places))] == places and shard.rank(token, 40) == sum(p < 40 for p in places)
    assert [shard.access(i) for i in range(0, shard.n, 97)] == every[: shard.n: 97]
    wavelet.write_tokens(empty, out + "-empty", path, end_id=1)
    assert wavelet.read_documents(spark, out + "-empty").count() == 0


def test_byte_pair_encoding(docs, rows, empty):
    from tokenizers import Tokenizer
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, table, rng = Tokenizer.from_file(path), bpe.Vocabulary(path), random.Random(1)
    letters = list("aab de thes  \n\t'str.,!?é中\x00\x1f0 ") + ["<|endoftext|>", "'s", " the", "  ", "\U0001f600"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)] + ["a" * 3000, " " * 90]
    for text, ids in zip(texts, table.encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and table.decode(ids) == text
    got = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    assert all(got[i].decoded == (t or "") for i, t in rows)
    digest = {r.doc_id: r.ids_sha256 for r in bpe.encoding_digests(docs, path).collect()}
    assert all(digest[i] == hashlib.sha256(np.array(got[i].ids, "<u4").tobytes()).hexdigest() for i, _ in rows)
    assert bpe.encode_documents(empty, path).count() == 0


@pytest.mark.parametrize("scale", ["odd"])
def test_pipeline(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    encoded = corpus_pipeline.run(spark, location)
    stored = spark.read.parquet(os.path.join(location, "documents.parquet"))
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert 0 < encoded.count() < stored.count() and encoded.where(F.size("ids") != F.col("n_tokens")).count() == 0


def test_token_ids_equal_the_tokenizers():
    """Texts of random letters, marks and punctuation, made up to be hard to cut into words."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = tokens.load_tokenizer(path), random.Random(8)
    letters = "aAéÉzZ.,'!?;: \n\t5½<|>İΣsStT́̇ 中Я"
    texts = ["A.B. İ! <|ENDOFTEXT|>. x<|endoftext|>Y. It'S ok?! é.", "", None]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for _ in range(2):  # the second time, frequent parts are known
        ids, sizes = tokens.encode_words(pa.array(texts), tokenizer)
        ends = np.cumsum(sizes)
        for text, start, end in zip(texts, ends - sizes, ends):
            assert ids[start:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
