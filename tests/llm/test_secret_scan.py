"""Test trigram queries and secret spans against Python's re module. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mostrador.llm.queries import secret_findings
from mostrador.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    candidates,
    find_secrets,
    redact_secrets,
)
from mostrador.llm.trigrams import (
    MATCH_ALL,
    CHUNK_BYTES,
    TrigramQuery,
    build_trigram_index,
    build_trigram_query,
)
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    lower_ascii,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
EXTRA_PATTERNS = [
    r"(ab|c)?d+e{3}f{2,}",
    r"(?i)ab[cd]e|x.z",
    r"a(bc)*d[^e]fgh",
    r"abc(?!d)é?xyz",
]
PATTERNS = [rule.pattern for rule in DEFAULT_RULES] + EXTRA_PATTERNS


def holds(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


def reference_secret_scan(text: str | None, rules) -> list[tuple]:
    matches = (
        (rule_index, rule, match)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    return sorted(
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert holds(build_trigram_query(pattern), lower_ascii(text))


def test_queries_are_selective_unless_no_trigram_is_required():
    assert build_trigram_query("AKIA[A-Z0-9]+") == TrigramQuery(
        True, frozenset({"aki", "kia"})
    )
    assert (
        build_trigram_query("[0-9a-f]{24,}")
        == build_trigram_query("abc|d")
        == MATCH_ALL
    )
    assignment_query = build_trigram_query(BASE_RULES[0].pattern)
    assert holds(assignment_query, "apikey=") and not holds(
        assignment_query, "pass the tok, secretly".replace("cre", "c re")
    )


def test_index_contains_all_trigrams_across_chunk_boundaries(spark):
    texts = {
        1: "x" * (CHUNK_BYTES - 2) + "ABCD",
        2: "ab",
        3: None,
        4: "my token: x",
        5: "AKI KIA",
    }
    postings = build_trigram_index(
        create_local_df(spark, texts.items(), "key long, text string")
    )
    expected = {
        (lower_ascii(text)[pos : pos + 3], key)
        for key, text in texts.items()
        for pos in range(len(text or "") - 2)
    }
    assert to_sorted_tuples(postings.collect()) == to_sorted_tuples(expected)
    assert to_sorted_tuples(candidates(postings, BASE_RULES).collect()) == [
        (4, [0]),
        (5, [1]),
    ]


def test_spans_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "'",
        " ",
        "=",
        ":",
        "abc",
        "😀",
        "\n",
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
    ]
    texts = [
        f'😀é Token" : "{HEX}" {ACCESS}',
        "token=token: abcdefg",
        f"ghp_{'a1B' * 12} xoxb-{'1' * 12} https://user:letmein@example.com Bearer {'Z' * 30}",
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        f"{random_text(1, 300_000)} secret=abcdef",
        f"é {HEX} " * 20_000,
        *("".join(random.Random(seed).choices(fragments, k=40)) for seed in range(150)),
    ]
    rows = with_edge_case_rows(texts)
    actual = find_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.secrets))) for row in actual
    ) == to_sorted_tuples(
        (doc_id, reference_secret_scan(text, DEFAULT_RULES)) for doc_id, text in rows
    )


def test_finds_secrets_when_all_rules_require_full_scan(spark):
    spans = (
        find_secrets(documents(spark, [(1, "a 12 b 3")]), [Rule("number", r"\d+")])
        .first()
        .secrets
    )
    assert [(span.start, span.end) for span in spans] == [(2, 4), (7, 8)]


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assignment_rule = BASE_RULES[0]._replace(whole_match=True)
    rules = (
        assignment_rule,
        Rule("access", "AKIA[A-Z0-9]+", 0, 20),
        Rule("hex", "[0-9a-f]+", 0, 24),
    )
    expected = []
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        spans = reference_secret_scan(doc.text, rules)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [sum(span[3] == rule.kind for span in spans) for rule in rules]
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert to_sorted_tuples(
        secret_findings(spark, data_dir).drop("spans").collect()
    ) == to_sorted_tuples(expected)


def test_report_assignment_span_includes_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, f'😀 Token = "{HEX}"'), (2, "password=abcde secret:abcdef"), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {1: "assign:2:43,hex:11:43", 2: "assign:15:28", 3: ""}
    actual = (
        secret_findings(spark, str(tmp_path))
        .select("doc_id", "spans", "base_sha256")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans.items()
    )


def test_redaction_replaces_secrets_and_preserves_other_text(spark):
    cases = {
        f"😀é {ACCESS} and\n{HEX}": "😀é [ACCESS] and\n[HEX]",
        f"token: x{HEX}-{ACCESS}x!": "token: [ASSIGN]!",
        f"{HEX}{ACCESS}.": "[HEX][ACCESS].",
        f"é {HEX} " * 20_000: "é [HEX] " * 20_000,
        "clean": "clean",
        "": "",
        None: None,
    }
    docs = documents(spark, [*enumerate(cases), (None, "clean")]).withColumn(
        "redacted_text", F.lit(0)
    )
    redacted = (
        redact_secrets(find_secrets(docs)).select("text", "redacted_text").collect()
    )
    assert to_sorted_tuples(redacted) == to_sorted_tuples(
        [*cases.items(), ("clean", "clean")]
    )
    assert redact_secrets(find_secrets(docs.limit(0))).collect() == []
