"""Host reputation from labelled pages, and page filtering by rules and reputation.

A host's share of bad pages is estimated with beta-binomial shrinkage along the chain
public suffix -> registered domain -> host: a host with few labelled pages leans on its domain, a
domain with few on its suffix, a suffix on the whole web. How strongly each level leans on
the one above is itself estimated from how much the level's members differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from thermofleet.session import materialize

#: Labels under which country registries sell names.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gov", "govt", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; the path from there to ``?``, ``#`` or the end.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), ASCII_UPPER, ASCII_UPPER.lower())
    return host, F.regexp_extract(text, parts, 2)


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host.

    The suffix is the last label, or the last two where a country's registry sells names below
    a label of SECOND_LEVEL (``co.uk``); the registered domain has one label more. Ports don't
    count. A numeric address is its own domain.
    """
    name = F.regexp_replace(host, ":[0-9]*$", "")
    shared = name.rlike(rf"(^|\.)({'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}$")
    suffix = F.when(shared, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(shared, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(name.rlike(r"^[0-9.]+$"), name).otherwise(domain), suffix


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(size, rule, verdict), or null.

    ``rules`` holds (verdict, host, path prefix). A rule fits its host and all subdomains when
    the URL's path starts with the rule's path. The list is configuration and is inlined.
    """
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"),
                               F.lit(verdict).alias("verdict")))
               for verdict, h, p in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(*fitting, none) if fitting else none


def _strengths(members: DataFrame, parent: str) -> DataFrame:
    """Per parent, ``strength``: how many labelled pages the parent's mean is worth.

    Moment estimate of the beta-binomial concentration: how much more the members' bad
    shares spread around their parent's mean than sampling alone explains.
    """
    n, p = F.col("n"), F.col("mean")
    stats = members.groupBy(parent).agg(
        F.sum(n * F.pow(F.col("bad") / n - p, F.lit(2)) / (p * (1 - p))).alias("spread"),
        F.count("*").alias("k"), F.sum("n").alias("total"), F.sum(n * n).alias("squares"))
    room = F.col("total") - F.col("squares") / F.col("total") - F.col("k") + 1
    rho = F.when(room > 0.5, (F.col("spread") - F.col("k") + 1) / room)
    rho = F.least(F.greatest(F.coalesce(rho, F.lit(0.1)), F.lit(0.001)), F.lit(0.9))
    return stats.select(parent, (1 / rho - 1).alias("strength"))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior bad-page shares per ``host``, ``domain`` and ``suffix``.

    ``outcomes`` has ``url`` and ``bad boolean``; rows with a null outcome or without a host
    are left out. Each result has its key, ``a_<key>`` and ``b_<key>`` (beta parameters).
    Pages are counted per host first, so a host with most of the pages costs one row per task.
    """
    host, _ = split_url(F.col("url"))
    domain, suffix = site_levels(F.col("host"))
    counts = (outcomes.where("bad is not null").select(host.alias("host"), F.col("bad").cast("double").alias("bad"))
              .where("host != ''").groupBy("host").agg(F.count("*").cast("double").alias("n"), F.sum("bad").alias("bad"))
              .withColumns({"domain": domain, "suffix": suffix, "web": F.lit("all")}))
    counts = materialize(counts)  # a row per host, which every level reads again
    # One labelled page of each kind is added to the whole, so no mean is ever 0 or 1.
    means = counts.groupBy("web").agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"))
    found, levels = {}, ["web", "suffix", "domain", "host"]
    for parent, key in zip(levels, levels[1:]):
        members = counts.groupBy(parent, key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(means, parent)
        fitted = members.join(_strengths(members, parent), parent).select(
            key, (F.col("bad") + F.col("strength") * F.col("mean")).alias(f"a_{key}"),
            (F.col("n") - F.col("bad") + F.col("strength") * (1 - F.col("mean"))).alias(f"b_{key}"))
        found[key] = fitted
        means = fitted.select(key, (F.col(f"a_{key}") / (F.col(f"a_{key}") + F.col(f"b_{key}"))).alias("mean"))
    return found


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]],
                limit: float = 0.5, z: float = 1.645) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page.

    A fitting rule decides. Otherwise a page is blocked when the lower posterior bound of its
    host's bad share (mean less ``z`` standard deviations) exceeds ``limit``; hosts without
    labelled pages use their domain's posterior, then their suffix's, and unknown sites are
    allowed. Null URLs have empty host and path and are allowed. Returns page_id, host, path,
    rule, verdict, bad_share and bad_share_bound; repeated pages give repeated rows.
    """
    host, path = split_url(F.col("url"))
    domain, suffix = site_levels(F.col("host"))
    judged = (pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
              .withColumns({"domain": domain, "suffix": suffix}))
    levels = host_reputation(outcomes)
    sites = judged.select("host", "domain", "suffix").distinct()
    for key in ("host", "domain", "suffix"):
        sites = sites.join(levels[key], key, "left")
    a = F.coalesce("a_host", "a_domain", "a_suffix")
    b = F.coalesce("b_host", "b_domain", "b_suffix")
    share = a / (a + b)
    bound = F.greatest(share - z * F.sqrt(share * (1 - share) / (a + b + 1)), F.lit(0.0))
    sites = sites.select("host", share.alias("bad_share"), bound.alias("bad_share_bound"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_share_bound") > limit, "block").otherwise("allow")
    return (judged.join(sites, "host", "left").withColumn("match", rule)
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", own).alias("verdict"), "bad_share", "bad_share_bound"))
