"""URL filter: allow and block rules for hosts and path prefixes, found by hash lookup.

A URL is expanded into every expression a rule could be written as: each
suffix of its host at a dot, with each prefix of its path.  Expressions meet
the rules in an equi-join on a short hash; full digests then confirm the match
and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as host and path: the host with all its subdomains, and paths that start so.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DEFAULT_VERDICT = "allow"
PREFIX_HEX = 8
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first :// up to a slash, question mark, hash or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules (verdict, host/path) as a table; of rules written twice the first counts."""
    first = {rule: verdict for verdict, rule in reversed(rules)}
    return spark.createDataFrame([(verdict, rule) for rule, verdict in first.items()], "verdict string, rule string")


def _expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix joined to every path prefix of a length that some rule has."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n)
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct url that a rule fits.

    rules(verdict, rule) may be of any size.  Only the lengths of their paths
    come to the driver, at most as many as the longest path has characters.
    """
    split_at = F.locate("/", F.col("rule"))
    rules = rules.where(split_at > 0).withColumn("digest", F.sha2("rule", 256))
    lengths = [r[0] for r in rules.select(F.length("rule") - split_at + 1).distinct().collect()]
    if not lengths:
        return urls.sparkSession.createDataFrame([], "url string, rule string, verdict string")
    parts = urls.select("url").where(F.col("url").isNotNull()).distinct()
    parts = parts.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = parts.where("host <> ''").select("url", F.explode(_expressions(F.col("host"), F.col("path"), sorted(lengths))).alias("expression"))
    expressions = expressions.select("url", F.sha2("expression", 256).alias("own_digest"))
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX)
    met = expressions.withColumn("short", short(F.col("own_digest"))).join(rules.withColumn("short", short(F.col("digest"))), "short")
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return met.where("own_digest = digest").groupBy("url").agg(longest).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of pages(page_id, url), whatever its other columns.

    Null urls and urls without :// have an empty host and path, fit no rule
    and get the default verdict, as does any url that no rule fits.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    judged = pages.join(judge_urls(pages, rules), "url", "left")
    return judged.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rule_table(spark))
