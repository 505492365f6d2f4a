"""Page filter by host reputation with empirical-Bayes shrinkage.

Rules decide the pages they fit. Those decided pages are labelled outcomes from
which every other page's host is judged: a host's share of good pages is shrunk
toward that of its registered domain, which is shrunk toward its suffix, and
that toward all pages. Few outcomes move a host little, many speak for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import fold_ascii

#: (verdict, rule): a host with all its subdomains, then the start of the path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Suffixes of two labels, under which domains are registered as under `com`.
SUFFIXES = tuple("ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.sg com.tr com.tw com.vn gov.uk net.au org.au org.uk".split())
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a url without `://`."""
    url = F.coalesce(url, F.lit(""))
    return fold_ascii(F.regexp_extract(url, _URL, 1)), F.regexp_extract(url, _URL, 2)


def longest_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, r in sorted(rules, key=lambda x: len(x[1])):
        name, slash, start = r.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(r)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame) -> float:
    """Pseudo-outcomes of a beta prior over the groups' shares of good pages,
    by moments: how far the shares vary beyond what their sizes explain."""
    p = F.sum("good") / F.sum("n")
    m = groups.agg(p.alias("p"), F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * F.col("n")).alias("n2"),
                   F.sum(F.col("good") * F.col("good") / F.col("n")).alias("g2")).first()
    if not m.n or m.k < 2 or m.p in (0.0, 1.0):
        return 1.0
    noise = m.p * (1 - m.p)
    between = (m.g2 - m.n * m.p * m.p - (m.k - 1) * noise) / (m.n - m.n2 / m.n)
    return float(min(max(noise / max(between, 1e-9) - 1, 1.0), 1000.0))


def host_reputation(outcomes: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """(host, mean, weight) of every host in `outcomes` (host, good), where
    good is 1, 0 or null (no outcome): the posterior share of good pages and
    the outcomes, prior included, behind it. `suffixes`: public suffixes of two labels."""
    last, two, three = (F.substring_index("host", ".", -k) for k in (1, 2, 3))
    double = two.isin(*suffixes)
    hosts = outcomes.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
    hosts = hosts.withColumns({"domain": F.when(double, three).otherwise(two), "suffix": F.when(double, two).otherwise(last)})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    tops = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    by_host, by_domain, by_suffix = (_strength(x.filter("n > 0")) for x in (hosts, domains, tops))
    total = tops.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    start = (total.good + 1) / (total.n + 2)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    tops = tops.select("suffix", shrunk(F.lit(start), by_suffix).alias("suffix_mean"))
    domains = domains.join(tops, "suffix").select("domain", shrunk(F.col("suffix_mean"), by_domain).alias("domain_mean"))
    return hosts.join(domains, "domain").select(
        "host", shrunk(F.col("domain_mean"), by_host).alias("mean"), (F.col("n") + by_host).alias("weight")
    )


def judge_pages(pages: DataFrame, rules=RULES, least: float = 0.5, z: float = 1.645) -> DataFrame:
    """(page_id, host, path, rule, verdict, reputation) of every page (page_id, url).

    The longest fitting rule gives the verdict. Elsewhere a page is blocked when
    the upper bound of its host's posterior share of good pages lies below
    `least`; so unknown hosts pass unless all that is known of their domain and
    suffix is bad. A null url, or one without a host, has an empty host, which
    is judged like any other. Repeated rows stay; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "says": verdict})
    good = F.when(F.col("says") == "allow", 1).when(F.col("says") == "block", 0)
    known = host_reputation(rows.select("host", good.alias("good")))
    upper = F.col("mean") + z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    verdict = F.coalesce("says", F.when(upper < least, "block").otherwise("allow"))
    return rows.join(known, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.col("mean").alias("reputation"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the url of every crawled page."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
