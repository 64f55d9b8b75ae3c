"""URL filtering by rules and by the reputation of hosts.

Rules decide the pages they fit. The pages they decide are labelled outcomes
from which every other host gets a reputation by empirical Bayes: the share of
blocked pages of a host is shrunk towards that of its registered domain, that
towards its suffix, and that towards the whole, each through a beta-binomial
prior whose weight is estimated from the data. A page no rule fits is blocked
when the lower bound of its host's posterior share exceeds a limit, so little
evidence never blocks a host.

Outcomes are summed per host inside each task before they are shuffled.

Edge cases: a null url, or one without ``://``, has an empty host and path, no
rule, and the reputation of the whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventaflow.session import materialize

#: (host and path prefix, verdict). A rule fits its host and all subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Public suffixes of more than one label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.mx", "gov.uk", "org.uk")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_suffix(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    long = F.substring_index(host, ".", -2).isin(*long_suffixes)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(groups: DataFrame, least_weight: float, most_weight: float) -> DataFrame:
    """Adds ``mean`` and ``weight``, the posterior of each group's share.

    ``groups`` has n, blocked and prior (the parent's share). The prior's weight
    follows from how much more the groups' shares scatter around their parents'
    than binomial draws would (the method of moments).
    """
    share = F.col("blocked") / F.col("n")
    noise = F.col("prior") * (1 - F.col("prior"))
    moments = groups.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(share - F.col("prior"), 2)).alias("scatter"),
        F.sum(noise).alias("noise"),
        F.sum((F.col("n") - 1) * noise).alias("room"),
    )
    # scatter = noise + rho * room; a beta prior of weight w has rho = 1 / (w + 1).
    rho = F.when(F.col("room") > 0, (F.col("scatter") - F.col("noise")) / F.col("room"))
    weight = F.when(rho > 0, 1 / rho - 1).otherwise(most_weight)
    strength = moments.select(F.greatest(F.lit(least_weight), F.least(F.lit(most_weight), weight)).alias("strength")).first()[0]
    strength = most_weight if strength is None else strength
    total = F.col("n") + strength
    return groups.withColumns({"mean": (F.col("blocked") + strength * F.col("prior")) / total, "weight": total})


def host_reputation(outcomes: DataFrame, least_weight: float = 2.0, most_weight: float = 1000.0) -> DataFrame:
    """The posterior share of blocked pages of every host.

    ``outcomes`` has ``host`` and ``blocked`` (boolean, null for an unlabelled
    page). Columns: ``host``, ``mean`` and ``weight`` of a beta distribution.
    """
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("blocked"))
    hosts = materialize(hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}), "hosts")
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    start = ((whole["blocked"] or 0) + 0.5) / ((whole["n"] or 0) + 1)

    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(start)), least_weight, most_weight)
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    domains = materialize(_shrunk(domains, least_weight, most_weight), "domains")
    hosts = hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain")
    return _shrunk(hosts, least_weight, most_weight).select("host", "mean", "weight")


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES,
    limit: float = 0.5, deviations: float = 1.64,
) -> DataFrame:
    """Allow or block every url.

    ``deviations`` standard deviations below the posterior mean lies the bound
    that must exceed ``limit`` to block. Columns: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``reputation`` (the posterior mean).
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("hit", fitting_rule(F.col("host"), F.col("path"), rules))
    reputation = materialize(host_reputation(urls.select("host", (F.col("hit.verdict") == "block").alias("blocked"))), "reputation")
    bound = F.col("mean") - deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    by_host = F.when(bound > limit, "block").otherwise("allow")
    return urls.join(reputation, "host").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", by_host).alias("verdict"), F.col("mean").alias("reputation")
    )
