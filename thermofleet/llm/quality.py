"""Quality rules evaluated once into a ledger of failure bits, and policies applied to it.

The ledger keeps one row per document: the measurements and one bit per failed rule. A
policy is a versioned set of rules that reject; changing it, or asking what each rule costs,
reads the ledger's bits and never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rule name -> condition of failure over the measurements; a rule's bit is its place here.
#: New rules are added at the end, so stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "stuttering": "n_words >= 20 and 100 * n_stutters > 30 * n_words",
    "shouting": "word_chars >= 50 and 2 * n_capitals > word_chars",
    "repeated_lines": "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines",
    "table_rows": "n_words >= 20 and 5 * n_bars > n_words",
}

BASE = ("few_words", "repeated_windows")

#: Policy version -> rules that reject a document.
POLICIES = {
    "2026-01": BASE,
    "2026-03": BASE + ("symbols", "stuttering", "shouting", "repeated_lines", "table_rows"),
}


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def _given(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Sorted (hash, start) pairs put equal windows side
    by side; the starts of repeated ones, in order, cover min(gap, WINDOW) words each.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def starts(windows):
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _given(pairs, lambda p: F.array_sort(F.transform(F.filter(
            p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(at):
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return F.when(F.size(hashes) <= WINDOW, F.lit(0)).otherwise(_given(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_given(starts(w), covered))))


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Measurements of every whole text: one row per document, with no shuffle.

    ``carried`` columns go along unchanged.

    Words are runs of characters other than blanks and the control characters 9 to 13. A null
    text has no words and zero everywhere.
    """
    # explode() of one array element keeps the split from being repeated in each measurement.
    text = docs.select("doc_id", *carried, F.coalesce(F.col("text"), F.lit("")).alias("text"))
    split = text.select("*", F.explode(F.array(F.filter(F.split("text", SPACE), lambda w: w != ""))).alias("words"))
    hashed = split.select("*", F.explode(F.array(F.transform("words", lambda w: F.xxhash64(w)))).alias("hashes"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = hashed.select("*", F.explode(F.array(lines)).alias("lines"))
    only = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")
    return hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only(r"#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter(F.zip_with("hashes", F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(1))), lambda a, b: a == b), lambda same: same)).cast("long").alias("n_stutters"),
        only(r"\p{Lu}").alias("n_capitals"),
        only("|").alias("n_bars"), *carried)


def ledger(docs: DataFrame, *carried: str) -> DataFrame:
    """The measurements of every document and ``failed bigint``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measure(docs, *carried).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(entries: DataFrame, version: str) -> DataFrame:
    """The ledger with ``kept``: false where a rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0)


def accepted(docs: DataFrame, version: str) -> DataFrame:
    """The documents, with all their columns, that a policy keeps."""
    whole = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return apply_policy(ledger(whole, "_row"), version).where("kept").select("_row.*")


def ablations(entries: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those kept without it.

    Documents are first counted per combination of bits, so the rest works on a few rows.
    """
    policy = F.lit(mask(POLICIES[version])).cast("long")
    combos = entries.groupBy(F.col("failed").bitwiseAND(policy).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[version]]))
    return (combos.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"))
            .withColumn("policy", F.lit(version)))
