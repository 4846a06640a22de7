"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

A line is known by its marks, its longer words. Lines meet by keys that hold much of their marks
unchanged: a short line has one key for each mark left out, so lines that differ in one always
meet; the marks of a longer line are dealt to four classes by their hash, and a class with enough
of them is a key, or else two classes together, of which a changed word touches two at most.
Lines that merely share some common words have no common key. Lines that meet are compared by the
edit distance of their words, and of each connected group the first occurrence stays.

Everything is SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from thermofleet.llm.components import connected_groups
from thermofleet.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Line numbers take the last digits of a place in the corpus.
LINE_DIGITS = 10**10
#: Words of this length are marks. Most shorter ones are in every text.
TELLING = 4
#: Lines with fewer marks are known by all their words.
LEAST_MARKS = 6
#: Up to this number of marks, each is left out in turn; more are dealt to classes.
MOST_LEFT_OUT = 11
CLASSES = 4
#: So many marks, in one class or two, make a key.
ENOUGH = 4
#: The most keys that a line may have.
KEYS = MOST_LEFT_OUT + 1
#: Scripts without blanks between words: each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: All characters of these scripts, and others: telling scripts apart is slow, so it is left for lines that have some.
MAYBE_UNSPACED = r"[\x{E00}-\x{1DFF}\x{2E80}-\x{3FFFF}]"
#: Lines with fewer letters and digits stay: short answers, list marks, brackets.
LEAST_LETTERS = 4
#: Lines of fewer words are compared by edit distance only from this length on.
LEAST_CHARS = 20


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once, however often it is used."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder: as safe as a checkpoint, in less than half the space.

    What Spark shuffled to make it is deleted at once, not when the driver next collects garbage.
    """
    path, conf = scratch_path(df.sparkSession, "lines"), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _words(line: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without blanks, single characters."""
    foreign = (F.octet_length(line) > F.length(line)) & line.rlike(MAYBE_UNSPACED) & line.rlike(UNSPACED)
    spaced = F.when(foreign, F.regexp_replace(line, f"({UNSPACED})", " $1 ")).otherwise(line)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _without_each(marks: Column) -> Column:
    """Hashes of all the marks, MOST_LEFT_OUT at most, and of the marks without each one.

    Marks are picked one by one, as Spark compiles that but not functions over arrays; a hash passes over nulls.
    """
    each = [F.get(marks, F.lit(i)) for i in range(MOST_LEFT_OUT)]
    return F.array_distinct(F.array(*[F.xxhash64(*each[:i], *each[i + 1:]) for i in range(MOST_LEFT_OUT + 1)]))


def _by_class(classes: Column) -> Column:
    """Hashes of the classes that hold enough marks, and of pairs of others that do together."""
    parts = [F.get(classes, F.lit(c)) for c in range(CLASSES)]
    single = [F.when(F.size(p) >= ENOUGH, F.xxhash64(p)) for p in parts]
    double = [F.when((F.size(p) < ENOUGH) & (F.size(q) < ENOUGH) & (F.size(p) + F.size(q) >= ENOUGH), F.xxhash64(p, q))
              for p, q in combinations(parts, 2)]
    return F.array_compact(F.array(*single, *double))


def _by_lot(marks: Column) -> Column:
    """Hashes of ENOUGH marks drawn by KEYS different orders, which lines with two other marks often share."""
    drawn = lambda lot: F.slice(F.sort_array(F.transform(marks, lambda h: F.xxhash64(h, lot))), 1, ENOUGH)
    return F.transform(F.sequence(F.lit(1), F.lit(KEYS)), lambda lot: F.xxhash64(drawn(lot)))


def line_keys(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Lines of LEAST_LETTERS letters and digits or more: doc_id, line_no, line_id, ``view``, ``keys``.

    ``line_id`` is the hash of the words. Every line has a row of ``view`` 0. A line has more views
    if a mark more or less changes the way that keys are made, or if two marks are a large part of it. Lines
    of fewer than ``least_words`` words and LEAST_CHARS characters have no keys.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    named = (_once(lines, "words", _words(F.col("line")))
             .where((F.size("words") >= LEAST_LETTERS) | (F.length(F.array_join("words", "")) >= LEAST_LETTERS))
             .select("doc_id", "line_no", F.xxhash64("words").alias("line_id"), "words",
                     ((F.size("words") >= least_words) | (F.length("line") >= LEAST_CHARS)).alias("long")))
    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    telling = _once(named, "telling", F.when(F.col("long"), hashes(F.filter("words", lambda w: F.length(w) >= TELLING))))
    n, line = F.size("telling"), ["doc_id", "line_no", "line_id", "view"]
    marked = _once(telling.select("doc_id", "line_no", "line_id", "long", "telling", F.when(n <= LEAST_MARKS, F.col("words")).alias("words")),
                   "all", F.when(F.col("long") & F.col("words").isNotNull(), hashes("words")))
    main, other = F.when(n >= LEAST_MARKS, F.col("telling")).otherwise(F.col("all")), F.when((n == LEAST_MARKS) & (F.size("all") > n), F.col("all"))
    again = lambda marks: F.when(F.size(marks) == MOST_LEFT_OUT, marks)
    drawn = F.when(F.size(main).between(ENOUGH + 3, MOST_LEFT_OUT), main)
    hashed = (marked.select("doc_id", "line_no", "line_id", "long", F.posexplode(F.array(main, again(main), other, again(other), drawn)).alias("view", "marks"))
              .where("view = 0 or marks is not null"))
    many = F.size("marks") + F.col("view") % 2 > MOST_LEFT_OUT
    lots = F.when(F.col("view") == 4, _by_lot(F.col("marks")))
    held = lambda c: F.filter("marks", lambda h: h.bitwiseAND(F.lit(CLASSES - 1)) == c)
    dealt = _once(hashed, "classes", F.when(many, F.array(*map(held, range(CLASSES)))))
    none = F.array().cast("array<bigint>")
    return dealt.select(*line, lots.when(many, _by_class(F.col("classes"))).when(F.col("long"), _without_each(F.col("marks"))).otherwise(none).alias("keys"))


def _meetings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that share a key with others, and first pairs of them: ``line_id`` and ``other``.

    Of the lines with one key, each is paired with the one before it and with the first: enough
    to connect a group of near copies without all pairs.
    """
    order = Window.partitionBy("key").orderBy("line_id")
    keys = lines.select("line_id", F.explode(F.array_compact(F.array(*[f"key_{i}" for i in range(KEYS)]))).alias("key"))
    met = _stored(keys.select("key", "line_id", F.lag("line_id").over(order).alias("before"), F.first("line_id").over(order).alias("first"),
                              F.lead("line_id").over(order).alias("after")).where("before is not null or after is not null").drop("after"))
    pairs = met.select("line_id", F.explode(F.array("before", "first")).alias("other")).where("line_id > other").distinct()
    return met.select("key", "line_id"), pairs


def _other_meetings(met: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of lines with a common key that are not in one of the ``groups`` yet."""
    placed = met.join(_with_heads(groups), "line_id", "left").withColumn("head", F.coalesce("head", "line_id"))
    mixed = placed.groupBy("key").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low < high").select("key")
    placed = _stored(placed.join(mixed, "key"))
    # Groups are paired first, so the lines of a large one are never paired among themselves.
    groups = placed.select("key", "head").distinct()
    apart = groups.join(groups.select("key", F.col("head").alias("other_head")), "key").where("head < other_head")
    near = placed.select("key", F.col("head").alias("other_head"), F.col("line_id").alias("near"))
    return (apart.join(placed, ["key", "head"]).join(near, ["key", "other_head"])
            .select(F.greatest("line_id", "near").alias("line_id"), F.least("line_id", "near").alias("other")).distinct())


def _as_letters(words: Column) -> Column:
    """A text with a character for each word, so that its edit distance counts words."""
    code = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD000))), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _texts(docs: DataFrame, distinct: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line_id`` and ``text``, the words as letters, of ``wanted`` lines; each document is split once."""
    places = (distinct.join(wanted, "line_id", "left_semi")
              .select("line_id", F.pmod("first", F.lit(LINE_DIGITS)).cast("int").alias("line_no"), "first")
              .groupBy(F.expr("(first - line_no) div 10000000000").alias("doc_id")).agg(F.collect_list(F.struct("line_no", "line_id")).alias("places")))
    split = _once(docs.join(places, "doc_id").select("places", "text"), "lines", F.split("text", "\n"))
    lines = split.select("lines", F.explode("places").alias("place")).select("place.line_id", F.get("lines", F.col("place.line_no")).alias("line"))
    return lines.select("line_id", _as_letters(_words(F.col("line"))).alias("text")).dropDuplicates(["line_id"])


def _links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` of which at most a share of 1 - ``similarity`` of the longer line's words differ."""
    most = F.floor(F.greatest(F.length("text"), F.length("other_text")) * (1 - similarity) + 1e-9).cast("int")
    return (pairs.join(texts, "line_id").join(texts.select(F.col("line_id").alias("other"), F.col("text").alias("other_text")), "other")
            .where(F.call_function("levenshtein", "text", "other_text", most) >= 0).select("line_id", "other"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """Lines to remove: doc_id, ``line_no`` from 0.

    Lines are connected if they are equal in their words, or share a key and reach ``similarity``; of
    each connected group, all but the occurrence with the smallest doc_id and line go.
    """
    views = _stored(line_keys(docs.where("doc_id is not null"), least_words))
    # One number for a line's place, as Spark finds the least number by hashing and the least pair only by sorting.
    place = F.col("doc_id").cast("decimal(19,0)") * F.lit(LINE_DIGITS).cast("decimal(11,0)") + F.col("line_no")
    # Keys are separate columns there for the same reason; they are equal wherever the line occurs.
    distinct = _stored(views.groupBy("line_id", "view").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), *[F.max(F.get("keys", F.lit(i))).alias(f"key_{i}") for i in range(KEYS)]))
    met, pairs = _meetings(distinct)
    lines, distinct = (df.where("view = 0") for df in (views, distinct))
    pairs = _stored(pairs)
    texts = _stored(_texts(docs, distinct, met.select("line_id").distinct()))
    groups = connected_groups(_stored(_links(texts, pairs, similarity)))
    others = _stored(_other_meetings(met, groups).join(pairs, ["line_id", "other"], "left_anti"))
    # A group's links to its head connect it as well as those it was found by.
    groups = _with_heads(connected_groups(groups.union(_links(texts, others, similarity))))
    grouped = distinct.join(groups, "line_id", "left").withColumn("head", F.coalesce("head", "line_id"))
    kept = grouped.groupBy("head").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    return (lines.join(grouped.select("line_id", "head").join(kept, "head"), "line_id")
            .where(place != F.col("kept")).select("doc_id", "line_no"))


def _with_heads(groups: DataFrame) -> DataFrame:
    """``line_id`` and ``head`` of all grouped lines, heads included."""
    line, head = groups.columns
    return groups.select(F.col(line).alias("line_id"), F.col(head).alias("head")).union(groups.select(head, head).distinct())


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """The documents, all columns, without repeated lines in ``text``; and ``n_removed``.

    Lines of fewer than ``least_words`` words and LEAST_CHARS characters go only if their words
    are equal to another's, and those of fewer than LEAST_LETTERS letters and digits stay. Null texts stay null; rows with a null
    doc_id stay as they are, and rows that share a doc_id lose the same lines. A column that is
    already named ``n_removed`` is replaced.
    """
    gone = (repeated_lines(docs.select("doc_id", "text"), similarity, least_words)
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    # The rows travel as one column, so that their other columns may have any names.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    rows = _once(rows.select("row", "gone"), "lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"],
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))
