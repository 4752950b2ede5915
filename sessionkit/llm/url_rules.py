"""Allowing and blocking URLs by host and path rules, with hashed look-ups.

Each URL is expanded into the host suffixes and path prefixes that a rule could name, and each rule
into the one such expression that all URLs it fits share. Both sides meet in an equi-join on the
first bytes of the expression's digest; the full digest and the rule's whole path then confirm the
match, and the longest rule wins. Everything is a built-in DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
HASH_DIGITS = 8  # hex digits of a digest that the join compares


def url_host(url: Column) -> Column:
    """Between the first :// and the next /, ?, # or end, ASCII letters in lower case; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; '' without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column, most_labels: Column) -> Column:
    """The host and its parent domains of at most ``most_labels`` labels."""
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), F.least(n, most_labels)), lambda k: F.array_join(F.slice(labels, n - k + 1, k), ".")
    )


def _path_folders(path: Column, most_parts: Column) -> Column:
    """The path's prefixes that end in a slash, of at most ``most_parts`` slashes, and the empty one."""
    slashes = F.size(F.split(path, "/", -1)) - 1
    return F.transform(
        F.sequence(F.lit(0), F.least(slashes, most_parts)),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))),
    )


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each row's URL.

    ``rules`` has host, path (starting with a slash, or empty) and action, ``allow`` or ``block``. A
    rule fits its host and all subdomains where the URL's path starts with the rule's. The longest
    rule wins (host and path together, then the host); of equal rules, ``block``. Where none fits,
    ``rule`` is null and ``verdict`` is ``default``. Null URLs and those without :// have an empty
    host and path, which no rule fits. Rules with a null host, path or action are ignored. Columns
    of ``pages`` named host, path, rule or verdict are replaced; repeated rows are judged each.
    """
    rules = rules.select("host", "path", "action").dropna()
    key = F.sha2(F.concat(F.col("rule_host"), F.lit("\n"), _folder(F.col("rule_path"))), 256)
    named = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
    named = named.withColumn("rule_digest", key).withColumn("rule_hash", F.substring("rule_digest", 1, HASH_DIGITS))
    # How deep rules go: URLs need no longer expressions than that.
    depth = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\.", -1))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("path", "/", -1)) - 1), F.lit(0)),
    ).first()
    new = ("host", "path", "rule", "verdict")
    kept = [pages[f"`{c}`"] for c in pages.columns if c not in new]
    names = [c for c in pages.columns if c not in new]
    source = pages.select(
        F.struct(*kept).alias("page"),
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    expressions = F.flatten(
        F.transform(
            _host_suffixes(F.col("host"), F.lit(depth[0])),
            lambda h: F.transform(
                _path_folders(F.col("path"), F.lit(depth[1])), lambda p: F.sha2(F.concat(h, F.lit("\n"), p), 256)
            ),
        )
    )
    tried = source.withColumn("digest", F.explode_outer(F.when(F.col("host") != "", expressions)))
    fits = (
        (F.substring("digest", 1, HASH_DIGITS) == F.col("rule_hash"))
        & (F.col("digest") == F.col("rule_digest"))
        & F.col("path").startswith(F.col("rule_path"))
    )
    found = F.when(
        F.col("rule_host").isNotNull(),
        F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("length"),
            F.length("rule_host").alias("host_length"),
            F.concat("rule_host", "rule_path").alias("rule"),
            F.col("action").alias("action"),  # "block" sorts after "allow"
        ),
    )
    best = (
        tried.join(named, fits, "left")
        .groupBy("row")
        .agg(*[F.first(c).alias(c) for c in ("page", "host", "path")], F.max(found).alias("best"))
    )
    return best.select(
        *[F.col("page").getField(c).alias(c) for c in names],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
