"""URL filters: explicit host and path rules, then host reputation learnt from labelled pages.

Reputation is empirical Bayes: the share of bad pages of a host is shrunk
towards that of its registered domain, which is shrunk towards that of its
suffix, which is shrunk towards the whole. Each level's beta-binomial prior has
its parent's mean, and a strength fitted from how much the level's members
differ. A host is blocked when even the lower posterior bound of its bad share
is above a limit, so a few bad pages of a little-known host do not block it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower
from tidemark.sources.tables import read_table

# (host, path, verdict): a rule holds for its host and all subdomains below its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    fits = [F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _strength(groups: DataFrame) -> float:
    """Prior pages of a beta-binomial level by the method of moments.

    ``groups`` has n and bad per member and the parent's mean. The excess of the
    members' spread over binomial spread is the correlation of pages within a
    member; its inverse is how many pages the prior counts for.
    """
    noise = F.col("mean") * (1 - F.col("mean"))
    row = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - F.col("n") * noise).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("scale")).first()
    if not row.scale:
        return 10.0
    correlation = min(max(row.excess / row.scale, 1e-3), 0.9)
    return (1 - correlation) / correlation


def host_reputation(outcomes: DataFrame, suffix_labels: int = 1, z: float = 1.64) -> DataFrame:
    """Posterior share of bad pages per host, with its lower bound.

    ``outcomes`` has host and bad (boolean; null means not labelled), one row
    per page, and lists every host to judge. Returns host, pages (labelled
    ones), bad_share and bad_share_low, ``z`` posterior standard deviations
    below it. Without any label all shares are 0.5 with a bound near 0. Only
    counts per host are shuffled, so a host with most of the pages costs one
    row per task.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
             .withColumn("domain", _last_labels(F.col("host"), suffix_labels + 1))
             .withColumn("suffix", _last_labels(F.col("host"), suffix_labels)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)

    def shrunk(groups: DataFrame) -> tuple[DataFrame, float]:
        strength = _strength(groups)
        share = (F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)
        return groups.withColumn("share", share), strength

    suffixes, _ = shrunk(suffixes.withColumn("mean", F.lit(overall)))
    domains, _ = shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("mean")), "suffix"))
    hosts, strength = shrunk(hosts.join(domains.select("domain", F.col("share").alias("mean")), "domain"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return hosts.select("host", F.col("n").alias("pages"), F.col("share").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("share") - z * spread).alias("bad_share_low"))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                limit: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block) and the host's bad_share_low.

    The longest fitting rule decides; a page without one is blocked when its
    host's lower bound of the bad share exceeds ``limit``. A null url and one
    without ``://`` have an empty host and path. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    learnt = F.when(F.col("bad_share_low") > limit, "block").otherwise("allow")
    return (ruled.join(reputation.select("host", "bad_share_low"), "host", "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", learnt).alias("verdict"), "bad_share_low"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by rules, then by its host's reputation.

    A page's outcome is the label of the document it shows, whose number stands
    in the url's path: bad if that is of low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = (read_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    shown = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)[^/0-9]*/?$', 1), '') as bigint)")
    outcomes = (pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                .select("host", shown.alias("doc_id")).join(labels, "doc_id", "left").select("host", "bad"))
    return filter_urls(pages, host_reputation(outcomes))
