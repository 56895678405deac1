"""Judging page addresses by written rules and by the reputation of their host.

Reputation comes from labelled pages. The share of good pages of a suffix
(``org``) is shrunk towards that of all pages, a registered domain's
(``example.org``) towards its suffix's, and a host's towards its domain's, each
by a beta prior whose strength is estimated from how much the groups of that
level differ. A host is blocked when even the upper bound of its posterior
share of good pages lies below a threshold, so hosts with few labelled pages
pass unless their domain is bad.

Defined cases: a null address, or one without ``://``, has an empty host and
path. A host without labelled pages takes its domain's reputation, then its
suffix's, then that of all pages. Repeated outcomes count each time. Outcomes
with a null label are ignored; without any outcome every host passes. Extra
columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second-level labels under which names are registered in country domains.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "or", "org")


class Rule(NamedTuple):
    """``verdict`` for all pages of ``host`` and its subdomains below ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def domain(host: Column) -> Column:
    """The registered domain: two labels, or three below a country's registry label."""
    pattern = r"([^.]+\.(?:(?:" + "|".join(REGISTRY_LABELS) + r")\.[a-z]{2}|[^.]+))$"
    found = F.regexp_extract(host, pattern, 1)
    return F.when(found == "", host).otherwise(found)


def suffix(host: Column) -> Column:
    """What stands behind the registered domain's first label."""
    return F.regexp_replace(domain(host), r"^[^.]*\.", "")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or null. ``rules`` is a short written list."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):  # longer ones are asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _shrunk(groups: DataFrame, parents: DataFrame, parent_key: str) -> DataFrame:
    """Adds ``alpha`` and ``beta`` of each group's posterior to ``key, <parent_key>, good, n``.

    The prior's mean is the parent's posterior mean. Its strength is the one
    that explains the observed spread: groups that differ from their parent no
    more than chance lets them give a strong prior.
    """
    joined = groups.join(parents.select(F.col("key").alias(parent_key),
                                        (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean")),
                         parent_key)
    share = F.col("good") / F.col("n")
    chance = F.col("mean") * (1 - F.col("mean"))
    moments = joined.where("n > 1").agg(
        F.sum(F.col("n") * (share - F.col("mean")) ** 2).alias("spread"),
        F.sum(chance).alias("expected"), F.sum(F.col("n") * chance).alias("most"))
    # E[spread] = expected + (most - expected) / (strength + 1)
    extra = F.greatest(F.col("spread") - F.col("expected"), F.lit(0.0))
    strength = F.coalesce(F.least(F.greatest(F.try_divide(F.col("most") - F.col("expected"), extra) - 1,
                                             F.lit(1.0)), F.lit(1000.0)), F.lit(1000.0))
    return (joined.join(F.broadcast(moments.select(strength.alias("strength"))))  # a single row
            .withColumn("alpha", F.col("mean") * F.col("strength") + F.col("good"))
            .withColumn("beta", (1 - F.col("mean")) * F.col("strength") + F.col("n") - F.col("good")))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior ``key, alpha, beta`` per ``host``, ``domain`` and ``suffix``, and for ``all`` pages.

    ``outcomes`` has a row per labelled page: ``host`` and ``good`` (0 or 1).
    """
    hosts = saved(outcomes.where(F.col("good").isNotNull()).groupBy("host").agg(
        F.sum("good").alias("good"), F.count("*").alias("n"))
        .select(F.col("host").alias("key"), domain(F.col("host")).alias("domain"),
                suffix(F.col("host")).alias("suffix"), "good", "n"), "host_outcomes")
    total = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    domains = hosts.groupBy(F.col("domain").alias("key"), "suffix").agg(*total)
    suffixes = domains.groupBy(F.col("suffix").alias("key")).agg(*total).withColumn("all", F.lit(""))
    everything = suffixes.agg(*total).select(
        F.lit("").alias("key"), (F.coalesce("good", F.lit(0)) + 1.0).alias("alpha"),
        (F.coalesce(F.col("n") - F.col("good"), F.lit(0)) + 1.0).alias("beta"))
    levels = {"all": saved(everything, "reputation_all")}
    for name, groups, parent in (("suffix", suffixes, "all"), ("domain", domains, "suffix"),
                                 ("host", hosts, "domain")):
        levels[name] = saved(_shrunk(groups, levels[parent], parent).select("key", "alpha", "beta"),
                             f"reputation_{name}")
    return levels


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_good: float = 0.5,
                deviations: float = 1.64) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's expected share of good pages.

    The rule's verdict holds where one fits. Else a page is blocked if its
    host's posterior mean plus ``deviations`` standard deviations is below
    ``least_good``.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("domain", domain(F.col("host"))).withColumn("suffix", suffix(F.col("host"))))
    levels = host_reputation(outcomes)
    for name in ("host", "domain", "suffix"):
        judged = judged.join(levels[name].select(F.col("key").alias(name), F.struct("alpha", "beta").alias(
            f"{name}_beta")), name, "left")
    judged = judged.join(F.broadcast(levels["all"].select(F.struct("alpha", "beta").alias("all_beta"))))
    found = F.coalesce("host_beta", "domain_beta", "suffix_beta", "all_beta")
    a, b = found["alpha"], found["beta"]
    mean = a / (a + b)
    bound = mean + deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        ruled, F.when(bound < least_good, "block").otherwise("allow")).alias("verdict"), mean.alias("good_share"))
