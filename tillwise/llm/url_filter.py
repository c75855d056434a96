"""Judging web pages by their address: explicit rules first, then host reputation.

A rule names a host and a path prefix, and fits that host and all its
subdomains.  Pages that no rule fits are judged by what is known about their
host.  Few hosts have enough labelled pages to be judged alone, so each host's
share of good pages is shrunk towards its registered domain, the domain towards
its suffix and the suffix towards the whole web.  How strongly is estimated from
the labelled pages themselves: the less the hosts of a domain differ beyond
chance, the more the domain counts (empirical Bayes with beta-binomial priors).
A page passes when even the lower bound of its host's posterior is high enough.

Everything runs as DataFrame operations.  Labelled pages are summed per host
before anything is shuffled, and pages meet reputations through one join on the host.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables

#: Public suffixes of two labels, under which anyone can register a domain: the most used ones, not all there are.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "ltd.uk", "me.uk", "net.uk", "org.uk", "plc.uk",
    "com.au", "edu.au", "gov.au", "id.au", "net.au", "org.au", "ac.nz", "co.nz", "govt.nz", "net.nz", "org.nz",
    "ac.jp", "co.jp", "go.jp", "ne.jp", "or.jp", "ac.kr", "co.kr", "go.kr", "or.kr",
    "com.cn", "edu.cn", "gov.cn", "net.cn", "org.cn", "com.hk", "com.tw", "org.tw", "com.sg", "com.my", "co.id", "co.th",
    "ac.in", "co.in", "gov.in", "net.in", "org.in", "ac.il", "co.il", "org.il", "com.tr", "gov.tr", "org.tr",
    "ac.za", "co.za", "gov.za", "org.za", "com.br", "gov.br", "net.br", "org.br", "com.ar", "com.mx", "gob.mx", "org.mx",
    "com.pl", "com.ua",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for addresses under ``site``, written ``host/path``."""

    verdict: str
    site: str


SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), pattern, 1)).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (length, site, verdict), or null."""
    fits = []
    for rule in rules:
        rule_host, slash, rest = rule.site.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest),
                           F.struct(F.lit(len(rule.site)).alias("length"), F.lit(rule.site).alias("site"),
                                    F.lit(rule.verdict).alias("verdict"))))
    if len(fits) < 2:
        fits += [F.lit(None).cast("struct<length:int,site:string,verdict:string>")] * 2
    return F.greatest(*fits)


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _domain_and_suffix(host: Column) -> dict[str, Column]:
    """The public suffix that ``host`` ends with, and the registered domain, which has one label more."""
    long = _last_labels(host, 2).isin(*TWO_LABEL_SUFFIXES)
    return {"domain": F.when(long, _last_labels(host, 3)).otherwise(_last_labels(host, 2)),
            "suffix": F.when(long, _last_labels(host, 2)).otherwise(_last_labels(host, 1))}


def host_reputation(outcomes: DataFrame, bound_sds: float = 1.645) -> DataFrame:
    """Posterior share of good pages for every level of host names.

    ``outcomes`` has ``host`` and ``good`` (1 or 0; null rows count as unlabelled).
    Returns ``level`` (host, domain, suffix or all), ``name``, ``mean`` and
    ``bound``: the mean less ``bound_sds`` standard deviations.  With no labelled
    page at all, the one row for ``all`` has the uniform prior's mean.
    """
    labelled = outcomes.where("good is not null and host is not null")
    level = tables.settled(labelled.groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("k"))
                           .withColumns(_domain_and_suffix(F.col("host"))))
    # One good and one bad page stand for what is known before any label.
    everything = level.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("k"), F.lit(0)).alias("k"))
    parents = everything.select(F.lit("all").alias("level"), F.lit("").alias("name"),
                                *_posterior(F.lit(0.5), F.lit(2.0), bound_sds))
    found = parents
    for name, parent in (("suffix", F.lit("")), ("domain", F.col("suffix")), ("host", F.col("domain"))):
        groups = (level.withColumn("parent", parent).groupBy(F.col(name).alias("name"), "parent")
                  .agg(F.sum("n").alias("n"), F.sum("k").alias("k")))
        groups = groups.join(parents.select(F.col("name").alias("parent"), F.col("mean").alias("prior")), "parent")
        # How much the groups differ beyond chance: the within-group correlation, by moments.
        strength = groups.agg(
            F.sum((F.col("k") - F.col("n") * F.col("prior")) ** 2 / (F.col("prior") * (1 - F.col("prior")))).alias("spread"),
            F.sum("n").alias("total"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"),
        ).select((1 / F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce(
            F.expr("try_divide(spread - total, pairs)"), F.lit(0.1)))) - 1).alias("strength"))
        parents = tables.settled(groups.join(F.broadcast(strength))  # one row
                                 .select(F.lit(name).alias("level"), "name",
                                         *_posterior(F.col("prior"), F.col("strength"), bound_sds)))
        found = found.unionByName(parents)
    return found


def _posterior(prior: Column, strength: Column, sds: float) -> list[Column]:
    a = prior * strength + F.col("k")
    b = (1 - prior) * strength + F.col("n") - F.col("k")
    mean = a / (a + b)
    return [mean.alias("mean"), (mean - sds * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bound")]


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = SITE_RULES,
               least_bound: float = 0.5) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``) with its verdict and the reasons.

    Adds ``host``, ``path``, ``rule`` (the longest fitting one, else null),
    ``verdict``, and ``good_bound``, the lower bound of the share of good pages at
    the nearest level that has labelled pages.  ``outcomes`` has ``page_id`` and
    ``good`` for the labelled pages.  An address that is null or has no ``://`` has
    an empty host and path.  Other columns of ``pages`` do not matter.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id")
    known = host_reputation(labelled)
    bounds = {}
    for level in ("host", "domain", "suffix", "all"):
        bounds[level] = known.where(F.col("level") == level).select(
            F.col("name").alias(level), F.col("bound").alias(f"{level}_bound"))
    hosts = judged.select("host").distinct().withColumns(
        _domain_and_suffix(F.col("host")) | {"all": F.lit("")})
    for level, bound in bounds.items():
        hosts = hosts.join(bound, level, "left")
    hosts = hosts.select("host", F.coalesce(*[f"{level}_bound" for level in bounds]).alias("good_bound"))
    by_host = F.when(F.col("good_bound") >= least_bound, "allow").otherwise("block")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fit.site").alias("rule"),
        F.coalesce("fit.verdict", by_host).alias("verdict"), "good_bound")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all ``pages``; a page's labelled outcome is the quality label under its id."""
    outcomes = tables.read(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_urls(tables.read(spark, data_dir, "pages"), outcomes)
