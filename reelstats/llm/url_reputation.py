"""Allow or block pages by URL: explicit rules first, then the reputation of the host.

A host's share of good pages is estimated from labelled ones. Hosts with few labels lean on
their registered domain, domains on their suffix, suffixes on all pages: each level's
beta-binomial posterior is the prior of the next. How much a level leans on the one above
is estimated from how widely its shares vary.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule],
    key: str = "page_id",
    url_col: str = "url",
    min_good: float = 0.5,
    z: float = 1.96,
    double_suffixes: Sequence[str] = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "org.uk"),
) -> DataFrame:
    """``(key, host, path, rule, good_share, good_bound, verdict)`` for every page.

    ``outcomes`` holds ``(key, good)`` for labelled pages, ``good`` being 0 or 1; repeated
    ones count as often as they occur. The longest rule that fits decides. Without one a page
    is blocked if the upper posterior bound of its host's good share (``z`` standard
    deviations above the mean) lies under ``min_good``: unknown hosts pass. Pages without a
    host share one reputation. ``rules`` is a short list; it becomes part of the plan.
    """
    url = F.col(url_col)
    pages = pages.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    votes = outcomes.select(F.col(key), F.col("good")).where("good in (0, 1)")
    hosts = pages.join(votes, key, "left").groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    )
    in_suffix = F.when(F.substring_index("host", ".", -2).isin(*double_suffixes), 2).otherwise(1)
    hosts = hosts.withColumns({"suffix": _last_labels(in_suffix), "domain": _last_labels(in_suffix + 1)})
    ensure_checkpoint_dir(pages.sparkSession)
    hosts = hosts.checkpoint()
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    hosts = _with_posterior(hosts, "suffix", F.lit(((good or 0) + 1) / ((n or 0) + 2)))
    hosts = _with_posterior(hosts, "domain", F.col("suffix_mean"))
    hosts = _with_posterior(hosts, "host", F.col("domain_mean"))
    a = F.col("host_mean") * F.col("host_weight")
    deviation = F.sqrt(a * (F.col("host_weight") - a) / (F.col("host_weight") + 1)) / F.col("host_weight")
    bound = F.col("host_mean") + z * deviation
    known = hosts.select("host", F.col("host_mean").alias("good_share"), bound.alias("good_bound"))

    fits = {r: _fits(r) for r in sorted(rules, key=lambda r: -len(r.name))}
    rule = F.coalesce(F.lit(None).cast("string"), *[F.when(fit, r.name) for r, fit in fits.items()])
    ruled = F.coalesce(F.lit(None).cast("string"), *[F.when(fit, r.verdict) for r, fit in fits.items()])
    judged = F.when(F.col("good_bound") < min_good, "block").otherwise("allow")
    return pages.join(known, "host").select(
        key, "host", "path", rule.alias("rule"), "good_share", "good_bound", F.coalesce(ruled, judged).alias("verdict")
    )


def _last_labels(n: Column) -> Column:
    labels = F.split("host", r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")


def _with_posterior(hosts: DataFrame, level: str, prior_mean: Column) -> DataFrame:
    """Adds the mean and weight (pages seen and believed) of the beta posterior of each host's ``level``."""
    nodes = hosts.groupBy(level).agg(
        F.sum("n").alias("_n"), F.sum("good").alias("_good"), F.first(prior_mean).alias("_prior")
    )
    spread = F.col("_n") * (F.col("_good") / F.col("_n") - F.col("_prior")) ** 2
    seen, n, total = nodes.where("_n > 0").agg(
        F.sum(spread / (F.col("_prior") * (1 - F.col("_prior")))), F.count("*"), F.sum("_n")
    ).first()
    # pages of a node agree by this much more than chance; its inverse is the weight of the prior
    agreement = min(max((seen - n) / (total - n), 0.001), 0.99) if n and total > n else 0.1
    weight = 1 / agreement - 1
    mean = (F.col("_good") + weight * F.col("_prior")) / (F.col("_n") + weight)
    nodes = nodes.select(level, mean.alias(f"{level}_mean"), (F.col("_n") + weight).alias(f"{level}_weight"))
    return hosts.join(nodes, level)


def _fits(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)
