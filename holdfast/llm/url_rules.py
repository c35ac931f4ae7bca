"""Allow and block rules for URLs.

A rule names a host and the start of a path, and holds for the host's
subdomains too. Each URL is spelled out as the host suffixes and path prefixes
that a rule could have; rules and expressions meet on the first characters of
their digests, full digests confirm them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with host and path; both are empty for a null url or one without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.col("url").substr(start + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``pages`` has page_id and url, ``rules`` has host, path and action (allow or
    block); more columns are ignored. Of the rules that fit, the longest decides
    (host and path together, then the longer host; block before allow). Pages
    without a fitting rule get a null rule and the verdict ``otherwise``. Null
    and repeated pages keep their rows, rules with a null host or path fit
    nothing.
    """
    rules = rules.where("host is not null and path is not null")
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "action")
    rules = rules.select(
        F.concat("rule_host", "rule_path").alias("rule"),
        F.length("rule_host").alias("host_length"),
        F.size(F.split("rule_host", r"\.")).alias("labels"),
        F.length("rule_path").alias("path_length"),
        "action",
    )
    digest = F.sha2(F.concat("labels", F.lit(" "), "rule"), 256)
    rules = rules.withColumn("rule_digest", digest).withColumn("prefix", F.substring("rule_digest", 1, PREFIX))

    # Distinct shapes of rules, not rules: label counts by path lengths.
    shapes = rules.select("labels", "path_length").distinct().orderBy("labels", "path_length").collect()
    shape = "array<struct<labels:int,path_length:int>>"
    shapes = F.from_json(F.lit("[" + ",".join(f'{{"labels":{a},"path_length":{b}}}' for a, b in shapes) + "]"), shape)

    pages = split_url(pages.select("page_id", "url")).drop("url")
    sites = pages.select("host", "path").distinct().withColumn("parts", F.split("host", r"\."))
    fitting = F.filter(
        shapes, lambda s: (s["labels"] <= F.size("parts")) & (s["path_length"] <= F.length("path"))
    )
    spelled = sites.select("host", "path", "parts", F.explode(fitting).alias("shape"))
    suffix = F.array_join(F.slice("parts", -F.col("shape.labels"), F.col("shape.labels")), ".")
    expression = F.concat(suffix, F.col("path").substr(F.lit(1), F.col("shape.path_length")))
    spelled = spelled.select(
        "host", "path", F.sha2(F.concat("shape.labels", F.lit(" "), expression), 256).alias("digest")
    )
    met = spelled.withColumn("prefix", F.substring("digest", 1, PREFIX)).join(rules, "prefix")
    met = met.where("digest = rule_digest")
    best = met.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "host_length", "action", "rule")).alias("best")
    )
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(otherwise)).alias("verdict"),
    )
