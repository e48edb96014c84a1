"""Test token counts against the `tokenizers` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mostrador.llm.queries import token_counts
from mostrador.llm.tokens import TokenCounter, count_tokens, find_single_token_strings
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sé1.😀",
    "  ",
    "'re",
    "the",
    "Hello",
    "<|endoftext|>",
    "<|end",
    "中文",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(path, tokenizer) -> TokenCounter:
    return TokenCounter(
        Path(path).read_text("utf-8"), find_single_token_strings(tokenizer)
    )


def expected(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_counts_match_tokenizer_on_arbitrary_text(counter, tokenizer, texts):
    assert counter.count(pa.array(texts, pa.string())[1:]).tolist() == expected(
        tokenizer, texts[1:]
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(path):
    tokenizer_config = json.loads(Path(path).read_text("utf-8"))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer_config["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    tokenizer_config = json.dumps(tokenizer_config | {"added_tokens": []})
    single_tokens = find_single_token_strings(Tokenizer.from_str(tokenizer_config))
    assert single_tokens == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tokenizer_config, single_tokens).count(
        pa.array(["abc", "bc"])
    ).tolist() == [2, 1]


def test_handles_edge_case_rows_and_very_long_texts(spark, path, tokenizer):
    rows = with_edge_case_rows(
        ["Hello <|endoftext|> world's  end ", random_text(1, 600_000), "x" * 50_000]
    )
    counts = expected(tokenizer, [text for _, text in rows])
    actual = (
        count_tokens(documents(spark, rows), path)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, count) for (doc_id, _), count in zip(rows, counts, strict=True)
    )


def test_token_counts_on_sample_data(spark, sample_dir, tokenizer):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    counts = expected(tokenizer, [doc.text for doc in docs])
    expected_rows = [
        (doc.doc_id, len(doc.text.encode()), count, count > 1024)
        for doc, count in zip(docs, counts, strict=True)
    ]
    assert to_sorted_tuples(
        token_counts(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected_rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
