"""URL filtering with pattern rules found through their rarest literal token."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates the literal tokens of an address.
BETWEEN_TOKENS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words in host names that mark gambling, adult, tracking and spam sites.
UNWANTED_HOST_WORDS = ("adult", "porn", "casino", "bets", "pills", "spam", "track")


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over ``host/path`` and what it decides.

    ``tokens`` are words that stand whole in every address the pattern fits;
    without any, the pattern is tried on every address. Of the fitting rules
    the one of the highest ``tier`` wins, then the one with the longest
    ``name``, then the first by name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    tier: int = 0


def address_rule(address: str, verdict: str) -> UrlRule:
    """Rule for a host with its subdomains and a start of the path: ``example.net/en/``."""
    host, slash, path = address.partition("/")
    tokens = re.split(BETWEEN_TOKENS, address)
    if tokens[-1]:  # the path may go on within its last word
        tokens = tokens[:-1]
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return UrlRule(address, verdict, pattern, tuple(t for t in tokens if t), tier=1)


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """Rule for hosts that hold ``word`` between dots or hyphens."""
    return UrlRule(word, verdict, rf"^(?:[^/]*[.\-])?{re.escape(word)}(?:[.\-/]|$)", (word,))


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased.

    Null and addresses without ``://`` give an empty string.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rules_by_token(spark: SparkSession, rules: list[UrlRule], tokens: DataFrame) -> DataFrame:
    """``token, priority, pattern``: each rule under its rarest token in ``tokens``."""
    ranked = sorted(rules, key=lambda r: (-r.tier, -len(r.name), r.name))
    rows = [(len(ranked) - i, r.pattern, t) for i, r in enumerate(ranked) for t in r.tokens or ("",)]
    listed = spark.createDataFrame(rows, "priority int, pattern string, token string")
    seen = (
        tokens.join(F.broadcast(listed.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    )
    return (
        listed.join(seen, "token", "left")
        .groupBy("priority", "pattern")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id, url``; the rest is ignored).

    The tokens of an address fetch the rules filed under them, and only those
    run their regular expression. Returns one row per page: ``page_id, host,
    path, rule, tier, verdict``; ``rule`` and ``tier`` are null and ``verdict``
    is ``default`` where no rule fits. A null url, or one without ``://``, has an
    empty host and path. Repeated rows are judged one by one.

    ``rules`` is a list of the caller's, so its broadcast does not grow with the
    pages. Pages are never shuffled by host: each row's tokens are gathered in
    the task that made them.
    """
    spark = pages.sparkSession
    ranked = sorted(rules, key=lambda r: (-r.tier, -len(r.name), r.name))
    decisions = spark.createDataFrame(
        [(len(ranked) - i, r.name, r.tier, r.verdict) for i, r in enumerate(ranked)],
        "priority int, rule string, tier int, verdict string",
    )
    addresses = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    address = F.concat("host", "path")
    # The empty token stands for rules that have none, and keeps pages that meet no rule.
    tokens = F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, BETWEEN_TOKENS))))
    index = _rules_by_token(spark, rules, addresses.select(tokens.alias("token")))
    met = addresses.select("row", "page_id", "host", "path", tokens.alias("token")).join(
        F.broadcast(index), "token", "left"
    )
    fits = F.when(F.regexp_like(address, F.col("pattern")), F.col("priority"))
    return (
        met.groupBy("row", "page_id", "host", "path")
        .agg(F.max(fits).alias("priority"))
        .join(F.broadcast(decisions), "priority", "left")
        .select("page_id", "host", "path", "rule", "tier", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
