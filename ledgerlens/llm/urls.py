"""URL filtering by host rules and by the hosts' measured reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdict, then host and path prefix as one string.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

# Public suffixes of two labels; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*two_label), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    """The registered domain: the public suffix and one label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*two_label),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def page_outcomes(pages: DataFrame, min_words: int = 50, min_different: float = 0.2) -> DataFrame:
    """``page_id`` and ``bad`` of the rows of ``pages`` that have html.

    A page is bad if its visible text has under ``min_words`` words, or if under the share ``min_different`` of
    them are different: pages without content, and pages stuffed with a few phrases.
    """
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    words = F.filter(F.split(F.lower(F.regexp_replace("html", hidden, " ")), r"\s+"), lambda w: w != "")
    counts = pages.where("html is not null").select("page_id", F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))[0].alias("words"))
    thin = (F.col("words.n") < min_words) | (F.col("words.different") < min_different * F.col("words.n"))
    return counts.select("page_id", thin.cast("int").alias("bad"))


def _shrunk(groups: DataFrame, prior: Column, limits: tuple[float, float]) -> DataFrame:
    """Add ``strength`` and ``mean`` to groups with ``n`` outcomes, ``bad`` of them bad.

    ``strength`` is the weight, in outcomes, of the beta prior whose mean is ``prior``.
    It follows from how far the groups' rates spread beyond what binomial sampling
    alone gives (method of moments), and is kept within ``limits``.
    """
    p = F.greatest(F.least(prior, F.lit(1 - 1e-6)), F.lit(1e-6))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) / (p * (1 - p)) - F.col("n")).alias("over"),
        F.sum(F.col("n") * (F.col("n") - 1.0)).alias("pairs")).first()
    spread = (row.over or 0.0) / row.pairs if row.pairs else 0.0
    strength = min(limits[1], max(limits[0], 1 / spread - 1)) if spread > 0 else limits[1]
    return groups.withColumn("strength", F.lit(strength)).withColumn(
        "mean", (F.col("bad") + strength * p) / (F.col("n") + strength))


def host_reputation(outcomes: DataFrame, limits: tuple[float, float] = (2.0, 1000.0)) -> DataFrame:
    """Beta posterior of each host's share of bad pages.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1), one row per labelled page. A host's
    prior is its registered domain's posterior, a domain's is its suffix's, and a
    suffix's is the overall share. A prior weighs as much as at least and at most ``limits`` outcomes: so few
    outcomes can't outweigh it, and many do even where groups hardly differ. Returns ``host``, ``n``, ``mean`` and ``sd``. Only the
    spread of each level passes through Spark's driver, as two numbers.
    """
    hosts = stored(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
                   .select("host", domain_of(F.col("host")).alias("domain"),
                           suffix_of(F.col("host")).alias("suffix"), "n", "bad"), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    by_suffix = _shrunk(suffixes, F.lit(total), limits).select("suffix", F.col("mean").alias("prior"))
    by_domain = _shrunk(domains.join(by_suffix, "suffix"), F.col("prior"), limits).select(
        "domain", F.col("mean").alias("prior"))
    posterior = _shrunk(hosts.join(by_domain, "domain"), F.col("prior"), limits)
    m = F.col("mean")
    return posterior.select("host", "n", "mean", F.sqrt(
        m * (1 - m) / (F.col("n") + F.col("strength") + 1)).alias("sd"))


def rule_for(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; both null when none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        at, slash, rest = text.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, max_bad: float = 0.5,
                z: float = 1.645) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by rule, else by reputation.

    ``outcomes`` (``page_id``, ``bad``) labels some pages; repeated ids count once, as bad
    if any row says so. A page that no rule fits is blocked when the lower bound, ``z``
    deviations below the mean, of its host's bad share exceeds ``max_bad``. Hosts without
    labelled pages are allowed.

    Null urls and urls without ``://`` have an empty host and path and are allowed.
    Repeated rows each get a row; an empty table gives an empty result; other columns
    are ignored.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    labels = (outcomes.where("page_id is not null and bad is not null").groupBy("page_id")
              .agg(F.max("bad").cast("long").alias("bad")))
    seen = parsed.where("host != ''").dropDuplicates(["page_id"]).join(labels, "page_id")
    bad_hosts = stored(host_reputation(seen.select("host", "bad"))
                       .where(F.col("mean") - z * F.col("sd") > max_bad)
                       .select("host", F.col("mean").alias("bad_share")), "bad-hosts")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return parsed.join(bad_hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("bad_share").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"), "bad_share")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by rule, else by what its host's pages are like."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return filter_urls(pages, page_outcomes(pages))
