"""Allow and block URLs by rules that are looked up by their rarest word.

A rule can match a URL only if all whole words in the rule occur in the URL. Each
rule is therefore filed under that one of its words which the fewest URLs have. A URL
fetches the rules filed under its own words, and regular expressions run for those
alone, so a list of a million rules costs little more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.unwanted_sites import PATTERNS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Site rules: a host (with its subdomains), then the beginning of the path.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no "://"."""
    cut = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(part, F.lit("")) for part in (
        F.translate(F.regexp_extract(url, cut, 1), UPPER, LOWER), F.regexp_extract(url, cut, 2)))


def words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("([a-z0-9]+)"), F.lit(1)))


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]], patterns: list[tuple[str, str, str]]) -> DataFrame:
    """``rule, verdict, is_site, regex, whole``: the regular expression for host and path
    together, and the text whose words a matching URL must have.

    The last word of a site rule may go on in the URL, so it counts only if a
    separator follows.
    """
    rows = [(rule, verdict, True, None) for verdict, rule in site_rules] + [(regex, verdict, False, text) for verdict, text, regex in patterns]
    site = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?\Q"), F.col("rule"), F.lit(r"\E"))
    return spark.createDataFrame(rows, "rule string, verdict string, is_site boolean, whole string").select(
        "rule", "verdict", "is_site", F.when(F.col("is_site"), site).otherwise(F.concat(F.lit("(?i)"), "rule")).alias("regex"),
        F.coalesce("whole", F.regexp_replace("rule", r"[A-Za-z0-9]+\z", "")).alias("whole"))


def filed_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``rules`` with the ``word`` that the fewest of ``urls`` have. Rules without a whole
    word stop the job: they would have to be tried on every URL."""
    wanted = rules.select("rule", "is_site", F.explode_outer(words(F.col("whole"))).alias("word"))
    seen = urls.select(F.explode(words(F.concat("host", "path"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarest = (wanted.join(seen, "word", "left").groupBy("rule", "is_site")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("least")))
    return (rules.join(rarest, ["rule", "is_site"])
            .withColumn("word", F.coalesce("least.word", F.raise_error(F.concat(F.lit("no whole word in rule "), "rule")).cast("string")))
            .drop("least", "whole"))


def judged(pages: DataFrame, site_rules: list[tuple[str, str]] = SITE_RULES, patterns: list[tuple[str, str, str]] = PATTERNS) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern`` for each row of ``pages``
    (``page_id``, ``url``; other columns are ignored).

    The longest site rule that fits decides. Where none does, ``rule`` is null and a URL
    that matches a pattern, in upper or lower case, gets that pattern's verdict, block
    before allow; all others are allowed. Each of ``patterns`` is a verdict, the words that
    every match has, and the regular expression; a spelling with other words, such as
    "freebets" for "free-bets", is a pattern of its own. Null and malformed URLs have an empty host and path and are allowed.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = pages.select("host", "path").where("host != ''").distinct()
    rules = filed_rules(rule_table(pages.sparkSession, site_rules, patterns), urls)
    best = (urls.select("host", "path", F.explode(words(F.concat("host", "path"))).alias("word"))
            .join(rules, "word").where(F.expr("concat(host, path) rlike regex"))
            .groupBy("host", "path")
            .agg(F.max(F.struct("is_site", F.when(F.col("is_site"), F.length("rule")).alias("size"), "verdict", "rule")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet"))
