"""URL filter: explicit rules first, then the reputation of the host.

Some pages have a known outcome, good or bad. The share of bad pages of a host
is estimated by empirical Bayes: a beta-binomial model shrinks it towards the
share of its registered domain, that one towards its public suffix, and that
one towards all pages. The prior of each level mixes ordinary members, whose
shares lie near that of the level above, with outliers, whose shares can be
anything. How near, and how rare outliers are, is fitted to all members. So a
few bad pages are shrunk away, but a host with strong evidence keeps its own
share, however many ordinary hosts there are. A page is blocked if its host is
bad beyond reasonable doubt, that is, if the lower bound of the posterior is high.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stored, table_path

#: Public suffixes of two labels that are common on the web, used unless the full public suffix list is given.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")

#: Priors to choose from: pseudo-observations that tie ordinary members to the level above, and shares of outliers.
STRENGTHS = tuple(2.0**i for i in range(14))
OUTLIERS = (0.5, *(10.0**-i for i in range(1, 10)))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty if the URL is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, value(rule)).otherwise(found)
    return found


def suffix_labels(host: Column, suffixes: Sequence[str]) -> Column:
    """Number of labels in the public suffix of a host: one, unless a longer rule of ``suffixes`` fits.

    Rules are written as in the public suffix list: ``co.uk``, ``*.ck`` for any
    label before ``ck``, and ``!www.ck`` for a domain that such a rule leaves out.
    """
    groups: dict[tuple, list[str]] = {}
    for rule in suffixes:
        name = rule.removeprefix("!").removeprefix("*.")
        labels = name.count(".") + 1
        groups.setdefault((rule.startswith("!"), labels + rule.startswith("*.") - rule.startswith("!"), labels), []).append(name)
    found = F.lit(1)
    for (_, size, labels), names in sorted(groups.items()):  # longer rules win, and exceptions over all others
        found = F.when(F.substring_index(host, ".", -labels).isin(*names), F.lit(size)).otherwise(found)
    return found


def public_suffix(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """Public suffix of a host by the rules in ``suffixes``, else its last label."""
    return F.call_function("substring_index", host, F.lit("."), -suffix_labels(host, suffixes))


def registered_domain(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """Public suffix of a host with the label before it."""
    return F.call_function("substring_index", host, F.lit("."), -suffix_labels(host, suffixes) - 1)


def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Logarithm of the beta function, by Stirling's series after eight steps of the recurrence."""
    def log_gamma(x):
        z = x + 8
        series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
        return series - sum(np.log(x + i) for i in range(8))
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def log_likelihoods(n: np.ndarray, k: np.ndarray, share: np.ndarray, strength: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of k bad pages among n for an ordinary child of a parent with this ``share``, and for an outlier."""
    a, b = strength * share, strength * (1 - share)
    return log_beta(k + a, n - k + b) - log_beta(a, b), log_beta(k + 1.0, n - k + 1.0)


def _prior_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log-likelihood of all children for each pair of ``STRENGTHS`` and ``OUTLIERS``."""
    fits = np.zeros((len(STRENGTHS), len(OUTLIERS)))
    for batch in batches:
        n, k, share = (batch[c].to_numpy().astype(float) for c in ("n", "k", "share"))
        for i, strength in enumerate(STRENGTHS):
            ordinary, outlier = log_likelihoods(n, k, share, strength)
            for j, rate in enumerate(OUTLIERS):
                fits[i, j] += np.logaddexp(np.log1p(-rate) + ordinary, np.log(rate) + outlier).sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(fits.size)), pa.array(fits.ravel())], ["prior", "fit"])


def _posteriors(strength: float, rate: float):
    """Arrow function from children to the mean and standard deviation of their bad share."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, k, share = (batch[c].to_numpy().astype(float) for c in ("n", "k", "share"))
            ordinary, outlier = log_likelihoods(n, k, share, strength)
            odd = np.exp(-np.logaddexp(0, np.log1p(-rate) + ordinary - np.log(rate) - outlier))
            mean = square = 0.0
            for part, a, total in ((1 - odd, k + strength * share, n + strength), (odd, k + 1, n + 2)):
                mean = mean + part * a / total
                square = square + part * a / total * (a + 1) / (total + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["name"], pa.array(mean), pa.array(np.sqrt(np.maximum(square - mean**2, 0)))], ["name", "share", "deviation"])
    return judge


def host_reputation(outcomes: DataFrame, doubt: float = 1.645, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """(level, name, bad_share, lower_bound) for each host, domain and suffix with outcomes, and for all pages.

    ``outcomes`` has one row per labelled page: host and bad (0 or 1).
    ``lower_bound`` lies ``doubt`` posterior standard deviations below the mean.
    """
    hosts = outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("k"))
    hosts = stored(hosts.withColumn("domain", registered_domain(F.col("host"), suffixes)).withColumn(
        "suffix", public_suffix(F.col("host"), suffixes)).withColumn("all", F.lit("")), "hosts")
    levels = ["host", "domain", "suffix", "all"]
    a, b = F.coalesce(F.sum("k"), F.lit(0)) + 0.5, F.coalesce(F.sum("n") - F.sum("k"), F.lit(0)) + 0.5
    above = hosts.agg(F.lit("").alias("name"), (a / (a + b)).alias("share"),
                      F.sqrt(a * b / (a + b + 1) / F.pow(a + b, F.lit(2))).alias("deviation"))
    found = above.withColumn("level", F.lit("all"))
    for child, parent in (("suffix", "all"), ("domain", "suffix"), ("host", "domain")):
        counts = hosts.groupBy(*levels[levels.index(child):]).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        counts = stored(counts.join(above.select(F.col("name").alias(parent), "share"), parent).select(
            F.col(child).alias("name"), "n", "k", "share"), child)
        best = counts.mapInArrow(_prior_fits, "prior long, fit double").groupBy("prior").agg(
            F.sum("fit").alias("fit")).orderBy(F.desc("fit"), "prior").first()
        i, j = divmod(best["prior"] if best else 0, len(OUTLIERS))
        above = counts.mapInArrow(_posteriors(STRENGTHS[i], OUTLIERS[j]), "name string, share double, deviation double")
        found = found.unionByName(above.withColumn("level", F.lit(child)))
    return found.select("level", "name", F.col("share").alias("bad_share"),
                        (F.col("share") - doubt * F.col("deviation")).alias("lower_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = (), most_bad: float = 0.5,
                suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict, bad_share).

    ``verdict`` is that of the longest rule that fits the URL. Without one the
    page is blocked if the lower bound of its host's bad share exceeds
    ``most_bad``; a host without outcomes uses its domain, suffix or all pages.
    ``outcomes`` has the columns url and bad (0 or 1, null if unknown). A null
    URL or one without ``://`` has an empty host and path. Repeated rows are
    judged each; other columns are ignored; no pages give no rows. ``suffixes`` takes the rules of the
    public suffix list; the built-in ones are few, and unrelated sites below any
    other suffix of several labels count as one domain.
    """
    known = stored(host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "bad"), suffixes=suffixes), "reputation")
    out = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    out = out.withColumn("domain", registered_domain(F.col("host"), suffixes)).withColumn("suffix", public_suffix(F.col("host"), suffixes)).withColumn("all", F.lit(""))
    for level in ("host", "domain", "suffix", "all"):
        out = out.join(known.where(F.col("level") == level).select(
            F.col("name").alias(level), F.struct("bad_share", "lower_bound").alias(f"_{level}")), level, "left")
    best = F.coalesce("_host", "_domain", "_suffix", "_all")
    ruled = [match_rule(F.col("host"), F.col("path"), rules, pick) for pick in
             (lambda r: r.host + r.path, lambda r: r.verdict)]
    return out.select("page_id", "host", "path", ruled[0].alias("rule"), F.coalesce(
        ruled[1], F.when(best["lower_bound"] > most_bad, "block").otherwise("allow")).alias("verdict"),
        best["bad_share"].alias("bad_share"))


#: The standing rules of the page filter.
PAGE_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
              UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page. A page's outcome is the label of the document whose number ends its URL path."""
    pages = spark.read.parquet(table_path(root, "pages"))
    labels = spark.read.parquet(table_path(root, "labels")).groupBy(F.col("doc_id").alias("document")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = pages.select("url", number.try_cast("long").alias("document")).join(labels, "document")
    return filter_urls(pages, outcomes, PAGE_RULES)
