"""Parse URLs and match them against allowlist and blocklist rules, using built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


class UrlRule(NamedTuple):
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased `host` and its `path`. Both are empty if the URL is null or has no `://`."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that `match_url_rules` expects."""
    rules_array = F.array(*(F.lit(list(rule)) for rule in rules)).cast(
        "array<array<string>>"
    )
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("rule")
    )
    return rules_df.select(
        *(F.col("rule")[i].alias(field) for i, field in enumerate(UrlRule._fields))
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule`, as a string, and its `verdict` for each distinct matched `host` and `path`.

    `rules` is a DataFrame of `UrlRule` rows of any size, joined on each host's domain suffixes. Ties are broken by the
    longer host, then in favor of `block`. A rule without a host matches nothing, a rule without a path matches all
    paths, and a verdict other than `allow` or `block` raises `ValueError`.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")), F.coalesce("path", F.lit("")), "verdict"
    )
    rules = rules.toDF("domain", "start", "verdict")
    is_valid = F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    max_depth, invalid_count = rules.agg(
        F.max(F.size(F.split("domain", r"\."))), F.count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    levels = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth or 1))
    )
    domains = urls.select("host", "path", F.explode(levels).alias("level"))
    domains = domains.withColumn("domain", F.expr("substring_index(host, '.', -level)"))
    matches = lookup_join(domains, rules.distinct(), "domain").filter(
        F.col("path").startswith(F.col("start"))
    )
    rule = F.concat("domain", "start")
    best_match = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return matches.groupBy("host", "path").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
