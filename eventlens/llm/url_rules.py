"""Allow and block rules for URLs, matched by host suffix and path prefix.

A rule such as ``example.com/de/`` fits its host, all subdomains of it, and
every path that starts with its path.  Each URL expands into its host suffixes
times its directory prefixes, and each rule has one such expression.  Both sides
join on a short hash of the expression.  The full digest and the rest of the
path then confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text_blocks import free_name, quoted
from eventlens.sources.tables import read_table

PAGE_RULES = [("block", "net/"), ("allow", "example.net/en/"),
              ("block", "example.com/de/"), ("allow", "org/fr/")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def short_hash(expression: Column) -> Column:
    return F.substring(F.sha2(expression, 256), 1, 8)


def rule_expressions(rules: DataFrame) -> DataFrame:
    """Rules ``(action, rule)`` with the host and directory that a fitting URL must have."""
    host = F.translate(F.regexp_extract("rule", r"^([^/]*)", 1), UPPER, LOWER)
    path = F.regexp_extract("rule", r"^[^/]*((?s:.*))$", 1)
    directory = F.regexp_extract(path, r"^((?s:.*)/)", 1)
    return (rules.where("rule is not null and action in ('allow', 'block')")
            .select("action", "rule", path.alias("rule_path"), F.concat(host, F.lit("\n"), directory).alias("e"))
            .select("action", "rule", "rule_path", F.sha2("e", 256).alias("rule_digest"), short_hash(F.col("e")).alias("short"),
                    (F.length("e") - F.length(F.replace("e", F.lit("/")))).alias("slashes")))


def url_expressions(urls: DataFrame, most_slashes: int) -> DataFrame:
    """Distinct ``(host, path)`` pairs times their host suffixes and directory prefixes.

    Prefixes with more slashes than any rule has can't match and are left out.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.expr(f"transform(sequence(0, {int(most_slashes)}), "
                      "i -> if(i = 0, '', concat(substring_index(path, '/', i), '/')))")
    within = F.length("path") - F.length(F.replace("path", F.lit("/")))
    return (urls.where("host != ''")
            .withColumn("suffix", F.explode(suffixes))
            .withColumn("prefix", F.explode(F.slice(prefixes, 1, F.least(within, F.lit(most_slashes)) + 1)))
            .withColumn("e", F.concat("suffix", F.lit("\n"), "prefix"))
            .select("host", "path", F.sha2("e", 256).alias("digest"), short_hash(F.col("e")).alias("short")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and the ``verdict``.

    ``rules`` has columns ``action`` (allow or block) and ``rule`` (host, then
    path).  The longest fitting rule wins; among equally long ones allow beats
    block, then the alphabetically last wins.  A URL without a fitting rule gets a
    null rule and the ``default`` verdict, and so does a null URL or one without
    ``://``, whose host and path are empty.  An empty path fits only rules without
    a path.  Input columns named like the new ones are replaced.
    """
    expressions = rule_expressions(rules)
    most_slashes = expressions.agg(F.max("slashes")).first()[0] or 0
    new = ("host", "path", "rule", "verdict")
    parsed = pages.withColumns({"host": url_host(F.col(quoted(url))), "path": url_path(F.col(quoted(url)))})
    urls = parsed.select("host", "path").distinct()
    fits = (url_expressions(urls, most_slashes).join(expressions, "short")
            .where(F.col("digest") == F.col("rule_digest"))
            .where(F.col("path").startswith(F.col("rule_path"))))
    winner = free_name(pages, "winner")
    winners = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("n"), (F.col("action") == "allow").alias("allowed"), "rule", "action")).alias(winner))
    kept = [c for c in pages.columns if c.lower() not in new]
    return parsed.join(winners, ["host", "path"], "left").select(
        *map(quoted, kept), "host", "path", F.col(winner)["rule"].alias("rule"),
        F.coalesce(F.col(winner)["action"], F.lit(default)).alias("verdict"))


def page_url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, "action string, rule string"))
