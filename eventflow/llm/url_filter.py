"""Allow and block lists for web addresses, matched through short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares


def url_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from ``(action, host, path)`` triples, such as ``("block", "example.org", "/es/")``."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("action", "host", "path"), r)]) for r in rules])
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?`` or ``#``; empty if the address has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has the columns ``action``, ``host`` and ``path``.  A rule fits its host and all
    subdomains where the path starts with the rule's; the longest rule wins, and of equal rules with
    two actions the alphabetically later action (``block``).  An address no rule fits, also a null or
    malformed one, has a null rule and the ``default`` verdict.  Repeated rows stay repeated; input
    columns named like a result column are replaced.

    Each distinct address is expanded into the host suffixes and path prefixes whose lengths occur
    among the rules.  The expressions meet the rules in an equi-join on the first digits of their
    SHA-256 digests; the full digests then confirm the match.
    """
    text = F.concat("host", "path")
    listed = rules.select(
        F.col("action"), text.alias("rule"), F.sha2(text, 256).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("letters"),
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # one row for each combination of label count and path length, however many rules there are
    shapes = [tuple(r) for r in listed.select("labels", "letters").distinct().collect()]

    judged = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.size(F.split("host", r"\."))
    expressions = F.array(*[
        F.when(
            (labels >= k) & (F.char_length("path") >= n),
            F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n)),
        )
        for k, n in sorted(shapes)
    ])
    expanded = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(expressions)).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    best = (
        expanded.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.char_length("rule").alias("length"), "rule", "action")).alias("url_filter_match"))
    )
    return (
        judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
        .withColumns({
            "rule": F.col("url_filter_match.rule"),
            "verdict": F.coalesce("url_filter_match.action", F.lit(default)),
        })
        .drop("url_filter_match")
    )
