"""Test behaviour shared by corpus operators: extra columns, empty input, query plans and SQL parity."""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from mostrador.llm import frames, queries
from mostrador.llm.decontamination import find_contamination
from mostrador.llm.fill_in_middle import fill_in_middle
from mostrador.llm.licenses import detect_licenses
from mostrador.llm.mixing import mix_sources, named_weights, repeat_rows
from mostrador.llm.periodic_runs import find_periodic_runs
from mostrador.llm.quality import fit_quality_model, score_quality
from mostrador.llm.secret_scan import find_secrets
from mostrador.llm.sharding import assign_shards
from mostrador.llm.simhash import drop_near_duplicates
from mostrador.llm.substrings import remove_repeated_passages
from mostrador.llm.tokens import count_tokens
from mostrador.llm.url_rules import create_rules_df
from mostrador.llm.url_templates import filter_urls, is_junk_page
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    random_text,
)

OPERATORS = {
    "contaminated": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "license": lambda docs: detect_licenses(docs.withColumn("path", F.col("source"))),
    "repeats": lambda docs: repeat_rows(mix_sources(docs, named_weights({"web": 1}))),
    "score": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS label"))
    ),
    "secrets": find_secrets,
    "shard": lambda docs: assign_shards(docs, 2, F.col("text")),
    "text": drop_near_duplicates,
    "kept_text": lambda docs: remove_repeated_passages(docs, 5),
    "n_tokens": lambda docs: count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    ),
    "runs": find_periodic_runs,
    "output": fill_in_middle,
    "verdict": lambda docs: filter_urls(
        docs.withColumn("url", F.concat(F.lit("https://a.example/"), "source")),
        create_rules_df(docs.sparkSession, queries.URL_RULES),
        is_junk_page(F.col("text")),
    ),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_column(spark, result):
    docs = documents(spark, [(1, random_text(1, 30)), (2, random_text(2, 30))])
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, result) if name not in docs.columns
    ]
    actual = OPERATORS[result](
        docs.select("*", *(F.lit("theirs").alias(name) for name in extra_columns))
    )
    rows = actual.collect()
    assert len(rows) == 2 and len(set(actual.columns)) == len(actual.columns)
    assert not [name for name in actual.columns if name.startswith("_")]
    assert (
        all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)
        and rows[0][result] != "theirs"
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    actual = OPERATORS[result](documents(spark, []))
    assert result in actual.columns and actual.collect() == []


@pytest.mark.parametrize("result", ["license", "secrets", "shard", "verdict"])
def test_native_operators_run_without_python_on_executors(spark, monkeypatch, result):
    plans = []
    original_materialize = frames.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(frames, "materialize", spy_materialize)
    frames.stored(
        OPERATORS[result](
            documents(spark, [(doc_id, "All rights reserved.") for doc_id in range(4)])
        )
    )
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.infill_examples,
    ],
)
def test_reports_match_duckdb_sql(spark, data_root, report):
    data_dir = str(data_root / "sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.crosscheck_sql(report))
    actual = report(spark, data_dir)
    assert actual.columns == expected.columns and to_sorted_tuples(
        actual.collect()
    ) == to_sorted_tuples(expected.fetchall())
