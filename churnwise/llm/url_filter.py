"""Judge URLs by a list of host and path rules.

Each URL is expanded into the pairs of its host suffixes and path folders.  The
pairs meet the rules in an equi-join on a short prefix of their SHA-256 digest;
the full digest and the rule's whole path then confirm a match, and the longest
matching rule decides.  Each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest prefix that the join compares.
PREFIX = 8

_RESULTS = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that
    decides, else NULL) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's.  The longest path
    on the longest host wins, and of equal rules ``block``.  URLs that fit no
    rule, NULL and URLs without ``://`` get ``otherwise``.
    """
    labels = lambda host: F.size(F.split(host, r"\."))
    folders = lambda path: F.size(F.split(path, "/"))
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rules = rules.where("host is not null and path is not null").select(lower.alias("__rule_host"), F.col("path").alias("__rule_path"), F.col("verdict").alias("__rule_verdict"))
    keyed = rules.withColumn("__rule_digest", _digest(F.col("__rule_host"), _folder(F.col("__rule_path"))))
    # No URL needs more labels or folders than the deepest rule has.
    deepest = rules.agg(F.max(labels(F.col("__rule_host"))), F.max(folders(F.col("__rule_path")))).first()
    most_labels, most_folders = deepest[0] or 1, deepest[1] or 1

    urls = pages.select(F.col("url").alias("__url")).distinct()
    urls = urls.withColumn("host", url_host(F.col("__url"))).withColumn("path", url_path(F.col("__url")))
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most_labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    steps = F.split("path", "/")
    inside = F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps), F.lit(most_folders))),
        lambda n: F.array_join(F.slice(steps, 1, n), "/"),
    )
    # A folder ends with its slash; the first step is what stands before the first slash.
    folder = F.filter(F.transform(inside, lambda f: F.concat(f, F.lit("/"))), lambda f: F.startswith(F.col("path"), f))
    folder = F.concat(F.array(F.lit("")), folder)
    expanded = urls.withColumn("__host", F.explode(hosts)).withColumn("__folder", F.explode(folder))
    expanded = expanded.withColumn("__digest", _digest(F.col("__host"), F.col("__folder")))
    short = lambda digest: F.substring(digest, 1, PREFIX)
    found = expanded.join(keyed, short(F.col("__digest")) == short(F.col("__rule_digest"))).where(
        (F.col("__digest") == F.col("__rule_digest")) & F.startswith("path", F.col("__rule_path"))
    )
    best = F.max(
        F.struct(F.length("__rule_host").alias("h"), F.length("__rule_path").alias("p"), F.col("__rule_verdict").alias("verdict"), F.concat("__rule_host", "__rule_path").alias("rule"))
    )
    decided = found.groupBy(F.col("__url").alias("__found")).agg(best.alias("__best"))
    return (
        pages.drop(*_RESULTS)
        .join(decided, F.col("url") == F.col("__found"), "left")
        .withColumn("host", url_host(F.col("url")))
        .withColumn("path", url_path(F.col("url")))
        .withColumn("rule", F.col("__best.rule"))
        .withColumn("verdict", F.coalesce("__best.verdict", F.lit(otherwise)))
        .drop("__found", "__best")
    )
