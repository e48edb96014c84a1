"""Detect credentials in text with many regular expressions, using a trigram index to prefilter candidates.

Each rule's trigram query is evaluated against an inverted index, and its regex runs only on the candidate texts.
A rule without mandatory trigrams scans every text. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.frames import left_join_as_struct, stored
from mostrador.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query

SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


class Rule(NamedTuple):
    """A detection rule: capture group `group` of `pattern` is a secret if it has at least `min_length` characters.

    The group must end where the match does, and a match must not be empty. With `whole_match`, the span also covers
    the part of the match before the secret, such as the variable name it is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Additional credential types, based on their publicly documented formats.
PROVIDER_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*",
    ),
    Rule("github", r"\b(?:gh[pousr]_|github_pat_)[A-Za-z0-9_]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i)\bbearer\x20+([A-Za-z0-9._~+/=-]+)", 1, 20),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 3),
)
DEFAULT_RULES = BASE_RULES + PROVIDER_RULES


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of a non-empty array of counts with a Hillis-Steele scan, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return _evaluate_once(values, scan)


def _find_secret_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the secret spans for a rule that is known to match `text`.

    Each end offset is the cumulative length of all gaps and matches up to and including that match.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, rule.pattern)
    lengths = F.zip_with(
        gaps,
        matches,
        lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)),
    )
    ends = _prefix_scan(lengths, operator.add)

    def span_width(secret: Column, match: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, F.length(match))

    def build_span(end: Column, width: Column) -> Column:
        fields = {
            "start": end - width,
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    secrets = F.regexp_extract_all(text, pattern, rule.group)
    widths = (
        F.zip_with(secrets, matches, span_width)
        if rule.whole_match
        else F.transform(secrets, lambda s: span_width(s, s))
    )
    return F.filter(
        F.zip_with(ends, widths, build_span), lambda span: span["start"].isNotNull()
    )


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each `key` whose `postings` satisfy an indexed rule's query, with the indices of those `rules`."""
    queries = {
        index: build_trigram_query(rule.pattern) for index, rule in enumerate(rules)
    }
    trigram_sets = postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present")
    )
    hits = (
        F.when(query.holds(F.col("present")), index)
        for index, query in queries.items()
        if query != MATCH_ALL
    )
    rule_indices = F.array_compact(F.array(*hits).cast("array<int>"))
    return trigram_sets.select("key", rule_indices.alias("rules")).filter(
        "size(rules) > 0"
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add `secrets` to `docs` (`doc_id`, `text`): spans with `start`, `end`, `kind` and `rule` index, sorted by start.

    Offsets are zero-based code point positions and ends are exclusive. A rule's matches are leftmost and
    non-overlapping, and a match that is too short still consumes its text. Matches of different rules may overlap,
    with ties broken by rule order. Null and empty texts have no secrets, and duplicate rows get identical results.
    Long texts are scanned in full, and empty input returns no rows.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    # Key collisions only add false-positive candidates, which regex verification then rejects.
    key = F.xxhash64("doc_id", "text")
    text = F.col("text")
    query_trigrams = set().union(*(query.trigrams() for query in queries))
    postings = build_trigram_index(
        docs.select(key.alias("key"), "text"), only=query_trigrams
    )
    docs, lookup_col = left_join_as_struct(
        docs, {"key": key}, stored(candidates(postings, rules))
    )

    secrets = [F.array().cast(SPANS_SCHEMA)]
    for index, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        is_candidate = (
            F.lit(True)
            if query == MATCH_ALL
            else F.array_contains(F.col(lookup_col)["rules"], index)
        )
        is_match = F.when(is_candidate, text.rlike(rule.pattern))
        secrets.append(
            F.when(is_match, _find_secret_spans(text, rule, index)).otherwise(
                secrets[0]
            )
        )
    return docs.withColumn("secrets", F.sort_array(F.concat(*secrets))).drop(lookup_col)


def redact_secrets(scanned_docs: DataFrame) -> DataFrame:
    """Add `redacted_text` to the output of `find_secrets`, replacing each secret with a placeholder like `[ACCESS]`.

    Overlapping secrets are merged and labelled with the kind of the first. All other text is unchanged, and a null
    text stays null.
    """
    secrets = F.col("secrets")

    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(secret: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(secret["kind"]))
            return F.when(
                secret["start"] >= prev_end,
                F.concat(slice_text(prev_end, secret["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(secrets, build_segment), ""),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    # Split the text into characters once, because each lookup by character offset rescans the string from the start.
    max_ends = _prefix_scan(secrets["end"], F.greatest)
    redacted = _evaluate_once(
        F.split("text", ""),
        lambda chars: _evaluate_once(max_ends, lambda ends: redact(chars, ends)),
    )
    return scanned_docs.withColumn(
        "redacted_text", F.when(F.size(secrets) > 0, redacted).otherwise(F.col("text"))
    )
