"""Allow or block web pages by rules on their host and path.

A rule ``(host, path, verdict)`` fits the pages of its host and of all its
subdomains whose path starts with the rule's path.  Of the rules that fit, the
longest decides: most characters of host and path together, then the longer
host, then ``block`` before other verdicts.  Pages that no rule fits get the
default verdict.

Each URL is expanded into host suffixes and path prefixes of the shapes that
occur among the rules.  The expressions meet the rules by a short hash prefix;
a full digest confirms each meeting.  All of it runs in SQL functions.

Defined cases: a null URL, or one without ``://``, has an empty host and path and
fits no rule; rows that repeat both page and URL are judged once; a null page_id
is kept; URLs of any length are judged whole; an empty table gives an empty
result, and without rules every page gets the default; other columns, whatever
their names, are ignored; rules without a host are ignored, and a null path
counts as empty.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest on which URLs and rules are joined.
SHORT_DIGEST = 8


def _lower(text: Column) -> Column:
    """A-Z in lower case; other characters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: after ``://`` up to ``/``, ``?`` or ``#``, then up to ``?`` or ``#``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    page = F.coalesce(F.substring_index(F.substring_index(rest, "#", 1), "?", 1), F.lit(""))
    host = F.substring_index(page, "/", 1)
    return _lower(host), F.substring(page, F.length(host) + 1, F.length(page))


def _rule_digests(rules: DataFrame) -> DataFrame:
    """``short, digest, rank`` of every rule; ``rank`` grows with precedence."""
    host, path = _lower(F.col("host")), F.coalesce("path", F.lit(""))
    expression = F.concat(host, path)
    return rules.where("host <> ''").select(
        F.sha2(expression, 256).substr(1, SHORT_DIGEST).alias("short"),
        F.sha2(expression, 256).alias("digest"),
        F.struct(
            F.length(expression).alias("length"),
            F.length(host).alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            expression.alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("rank"),
    )


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of ``pages (page_id, url, ...)``.

    ``rule`` is the host and path of the rule that decided, null without one.
    """
    # How many host labels and path characters rules have: few pairs, as both are short numbers.
    shapes = (
        rules.where("host <> ''")
        .select(F.size(F.split("host", r"\.")).alias("labels"), F.length(F.coalesce("path", F.lit(""))).alias("length"))
        .distinct()
        .collect()
    )
    shapes = F.array(*(F.struct(F.lit(-labels).alias("labels"), F.lit(length).alias("length")) for labels, length in shapes or [(0, 0)]))
    host, path = url_parts(F.col("url"))
    suffix = lambda labels: F.call_function("substring_index", F.col("host"), F.lit("."), labels)
    prefix = lambda length: F.substring("path", F.lit(1), length)
    expressions = F.transform(shapes, lambda s: F.sha2(F.concat(suffix(s["labels"]), prefix(s["length"])), 256))
    expanded = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .select("page_id", "host", "path", F.explode(F.array_distinct(expressions)).alias("page_digest"))
        .withColumn("short", F.col("page_digest").substr(1, SHORT_DIGEST))
    )
    # The left join keeps pages without a rule; the full digest discards chance meetings.
    best = F.max(F.when(F.col("page_digest") == F.col("digest"), F.col("rank")))
    return (
        expanded.join(_rule_digests(rules), "short", "left")
        .groupBy("page_id", "host", "path")
        .agg(best.alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
