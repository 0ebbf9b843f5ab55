"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes (good or bad) are counted per host.  Each host's share
of bad pages is shrunk towards its registered domain, the domain's towards its
suffix, the suffix's towards all pages: at every level the parent's mean is
the mean of a beta prior whose strength is estimated from how much siblings
differ.  A host with few or no labelled pages is so judged by its relatives.
A page is blocked where even the lower posterior bound is above the limit.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("site", "domain", "suffix")
#: Second-level labels under which countries register domains, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct ``(rule, verdict)``, else null.  The rules become part of the plan."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fit = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits = F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _levels(host: Column) -> list[Column]:
    """Site (host without user and port), registered domain and suffix of a host."""
    site = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":\d*$", "")
    labels = F.split(site, r"\.")
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_LABELS)
    def last(n):
        return F.concat_ws(".", F.slice(labels, -F.least(F.lit(n), F.size(labels)), F.lit(n)))

    return [site.alias("site"), F.when(two, last(3)).otherwise(last(2)).alias("domain"), F.when(two, last(2)).otherwise(last(1)).alias("suffix")]


def _strength() -> Column:
    """One row: the beta prior's strength, by the moments of the children's shares around their parent's."""
    n, total = F.col("pages"), F.nullif(F.col("all_pages"), F.lit(0.0))
    share, mean = F.col("bad") / n, F.col("all_bad") / total
    even = mean * (1 - mean)
    spread, free, room = (F.sum(x) for x in (n * (share - mean) ** 2, even * (1 - n / total), even * (n - 1) * (1 - n / total)))
    alike = (spread - free) / F.nullif(room, F.lit(0.0))  # correlation of pages under one child
    return F.least(F.greatest(1 / F.greatest(alike, F.lit(1e-4)) - 1, F.lit(1.0)), F.lit(1e4))


def reputations(outcomes: DataFrame) -> tuple[list[DataFrame], float]:
    """Shrunken shares of bad pages per site, domain and suffix, and for all pages.

    ``outcomes`` has ``url`` and ``bad`` (0 or 1; other rows are ignored).
    Each table has the level's name, ``a`` and ``b`` of the posterior.
    """
    rows = outcomes.where("bad in (0, 1)").select(*_levels(host_of(F.col("url"))), F.col("bad").cast("double").alias("bad"))
    sites = rows.groupBy(*LEVELS).agg(F.count("*").cast("double").alias("pages"), F.sum("bad").alias("bad"))
    whole = sites.agg(F.sum("bad"), F.sum("pages")).first()
    mean = ((whole[0] or 0.0) + 0.5) / ((whole[1] or 0.0) + 1.0)
    above, found = None, []
    for k in (2, 1, 0):
        level = sites.groupBy(*LEVELS[k:]).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if k == 2:
            children = level.select("*", F.lit(whole[0] or 0.0).alias("all_bad"), F.lit(whole[1] or 0.0).alias("all_pages"))
        else:
            parents = sites.groupBy(*LEVELS[k + 1 :]).agg(F.sum("pages").alias("all_pages"), F.sum("bad").alias("all_bad"))
            children = level.join(parents, list(LEVELS[k + 1 :]))
        strength = children.agg(_strength().alias("s")).first().s or 1e4
        prior = level.withColumn("prior", F.lit(mean)) if above is None else level.join(
            above.select(*LEVELS[k + 1 :], (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), list(LEVELS[k + 1 :]))
        above = prior.select(*LEVELS[k:], (strength * F.col("prior") + F.col("bad")).alias("a"),
                             (strength * (1 - F.col("prior")) + F.col("pages") - F.col("bad")).alias("b"))
        found.insert(0, above)
    return found, mean


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), limit: float = 0.5, z: float = 1.64) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_bound`` from their ``url``.

    The longest fitting rule decides.  Without one, a page is blocked if the
    posterior mean of its nearest known relative (site, domain, suffix, all)
    less ``z`` standard deviations is above ``limit``.  A null url has an empty
    host and path and is judged by the mean of all pages.  Columns of ``pages``
    with these names are replaced.
    """
    made = ["host", "path", "rule", "verdict", "bad_share", "bad_bound"]
    levels, mean = reputations(outcomes)
    pages = pages.drop(*made).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    keys = dict(zip(LEVELS, _levels(F.col("host")), strict=True))
    own = pages.withColumns({f"_{name}": key for name, key in keys.items()})
    for name, table in zip(LEVELS, levels, strict=True):
        on = [F.col(f"_{x}") == F.col(f"{name}_{x}") for x in LEVELS[LEVELS.index(name) :]]
        shape = [F.col(x).alias(f"{name}_{x}") for x in LEVELS[LEVELS.index(name) :]]
        own = own.join(table.select(*shape, F.struct("a", "b").alias(f"_of_{name}")), on, "left").drop(*(f"{name}_{x}" for x in LEVELS))
    known = F.coalesce(*(F.col(f"_of_{name}") for name in LEVELS), F.struct(F.lit(mean).alias("a"), F.lit(1 - mean).alias("b")))
    share = known.a / (known.a + known.b)
    bound = share - z * F.sqrt(share * (1 - share) / (known.a + known.b + 1))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = own.withColumns({"bad_share": share, "bad_bound": bound, "rule": rule.rule,
                           "verdict": F.coalesce(rule.verdict, F.when(bound > limit, "block").otherwise("allow"))})
    return own.select(*pages.columns, *made[2:])
