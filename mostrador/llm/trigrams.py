"""A trigram inverted index, and Boolean trigram queries that prefilter candidates for a regular expression search.

Query construction follows Cox, "Regular Expression Matching with a Trigram Index". Every text that matches the regex
satisfies its query, so only those candidates need to be searched. The index and queries ignore ASCII case.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce
from itertools import product
from re import _constants as node
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRING_VARIANTS = 16
CHUNK_BYTES = 4096


class TrigramQuery(NamedTuple):
    """An AND (if `needs_all`) or OR over `parts`, which are trigrams or subqueries."""

    needs_all: bool
    parts: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, trigram_array: Column) -> Column:
        """Return a Boolean column that evaluates the query against a text's `trigram_array`."""
        parts = sorted(self.parts, key=str)
        terms = (
            (
                F.array_contains(trigram_array, part)
                if isinstance(part, str)
                else part.holds(trigram_array)
            )
            for part in parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            terms,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _combine_queries(
    needs_all: bool, parts: Collection[str | TrigramQuery]
) -> TrigramQuery:
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts = frozenset(parts) - {MATCH_ALL}
    if len(parts) == 1 and isinstance(only := next(iter(parts)), TrigramQuery):
        return only
    return TrigramQuery(needs_all, parts)


def _to_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a set of strings to a query for all trigrams of any one. A string with no trigrams gives `MATCH_ALL`."""
    if isinstance(known, TrigramQuery):
        return known
    return _combine_queries(
        False,
        [
            _combine_queries(True, [text[i : i + 3] for i in range(len(text) - 2)])
            for text in known
        ],
    )


def _analyze_item(opcode: object, value: object) -> set[str] | TrigramQuery:
    """Return the set of strings a regex node can match if it is small, or else a query that all its matches satisfy."""
    if opcode is node.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is node.AT:
        return {""}
    if opcode is node.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (node.IN, node.BRANCH):
        options = (
            [_analyze_item(*member) for member in value]
            if opcode is node.IN
            else list(map(_analyze_sequence, value[1]))
        )
        if (
            all(isinstance(option, set) for option in options)
            and len(set().union(*options)) <= MAX_STRING_VARIANTS
        ):
            return set().union(*options)
        return _combine_queries(False, list(map(_to_query, options)))
    if opcode in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT):
        min_count, max_count, body = value
        body_result = _analyze_sequence(body)
        if (min_count, max_count) == (0, 1) and isinstance(body_result, set):
            return body_result | {""}
        repeated = _analyze_sequence(list(body) * min(min_count, 3))
        return repeated if min_count == max_count <= 3 else _to_query(repeated)
    return MATCH_ALL


def _analyze_sequence(items: Collection[tuple]) -> set[str] | TrigramQuery:
    variants, required = {""}, []
    for result in (_analyze_item(*item) for item in items):
        if isinstance(result, TrigramQuery):
            variants, required = {""}, [*required, _to_query(variants), result]
        elif len(variants) * len(result) > MAX_STRING_VARIANTS:
            variants, required = result, [*required, _to_query(variants)]
        else:
            variants = set(map("".join, product(variants, result)))
    return (
        _combine_queries(True, [*required, _to_query(variants)])
        if required
        else variants
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed as a Python regex but executed as a Java regex, so it must mean the same in both dialects.
    """
    return _to_query(_analyze_sequence(regex_parser.parse(pattern)))


def build_trigram_index(
    texts: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of `texts` (`key`, `text`), with one (`trigram`, `key`) row per distinct pair.

    A trigram is three bytes of the lowercased text. If `only` is given, just those posting lists are built, which is
    enough for a single scan. Null texts and texts shorter than three bytes have no postings.
    """
    # Cast to binary: byte offsets allow random access, whereas each character offset requires a scan from the start.
    texts = texts.select("key", F.lower("text").cast("binary").alias("bytes"))
    starts = F.explode(
        F.sequence(
            F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(CHUNK_BYTES)
        )
    )
    chunks = texts.select("key", "bytes", starts.alias("start"))
    chunks = chunks.select(
        "key", F.substring("bytes", F.col("start"), CHUNK_BYTES + 2).alias("chunk")
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("chunk") - 2, F.lit(1)))
    )
    trigram = F.substring("chunk", F.col("place"), 3).cast("string")
    postings = chunks.select("key", "chunk", positions.alias("place")).select(
        trigram.alias("trigram"), "key"
    )
    trigram_filter = (
        F.octet_length("trigram") == 3
        if only is None
        else F.col("trigram").isin(sorted(only))
    )
    return postings.filter(trigram_filter).distinct()
