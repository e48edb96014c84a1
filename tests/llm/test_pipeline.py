"""Test the corpus pipeline stage by stage on synthetic rows, and end to end."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mostrador.llm.frames import read_table, stored
from mostrador.operators.scratch import stored_steps
from mostrador.sources.storage import Location
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_injected_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    labelled = labelled.filter("quality = 1 AND n_chars > 3000")
    clean_text = labelled.orderBy("doc_id").first().text
    benchmark_text = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    # Synthetic rows: junk, an exact duplicate, a duplicate with different whitespace, and a leaked benchmark item.
    injected_rows = [
        (5000, "BUY!! NOW!! " * 90),
        (5001, clean_text),
        (5002, clean_text.replace(" ", "  ")),
        (5003, f"{clean_text[:900]}\n{benchmark_text}"),
    ]
    docs, ids_by_stage = docs.unionByName(documents(spark, injected_rows)), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
        assert docs.columns == [
            *corpus_pipeline.DOCUMENT_COLUMNS,
            *(["shard", "slot"] if name == "sharding" else []),
        ]
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    remaining_injected_ids = [
        sorted(doc_id for doc_id in stage_ids if doc_id >= 5000)
        for stage_ids in ids_by_stage.values()
    ]
    assert remaining_injected_ids == [[5001, 5002, 5003], [5003], [], [], []]
    assert len(ids_by_stage["decontamination"]) > 700
    assert (
        set(ids_by_stage["mixing"].values()) == {1, 2}
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )
    shard_sizes = [row["count"] for row in docs.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 40 and max(shard_sizes) - min(shard_sizes) <= 1


@pytest.fixture(scope="module")
def odd_rows(spark, sample_dir) -> dict[str, list[tuple]]:
    """Odd rows by the first stage that would remove them. The junk and the leak are made up for the test."""
    docs, labels, benchmark = (
        read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_docs = corpus_pipeline.decontaminate(
        spark, docs.join(labels.filter("quality = 1"), "doc_id"), sample_dir
    )
    texts = [
        text
        for (text,) in clean_docs.filter("n_chars > 1500")
        .select("text")
        .distinct()
        .orderBy(F.md5("text"))
        .take(5)
    ]
    return {
        "none": [
            (1, texts[0], "web"),
            (1, texts[1], None),
            (None, texts[2], "web"),
            (2, f"{texts[3]} " * 300, None),
        ],
        "quality": [
            (3, None, "web"),
            (4, "", None),
            (None, " \t\r\n", None),
            (5, "BUY!! NOW!! " * 90, "web"),
        ],
        "near_duplicates": [(1, texts[0], "web")],
        "decontamination": [(6, f"{texts[4]}\n{benchmark.first().text}", None)],
    }


def run_stage(spark, sample_dir, stage_name: str, rows: list[tuple]) -> list:
    extra_columns = (
        F.lit(0).alias(column)
        for column in (*CONFLICTING_COLUMNS, "score", "shard", "repeats")
    )
    return STAGES[stage_name](
        spark, documents(spark, rows).select("*", *extra_columns), sample_dir
    ).collect()


@pytest.mark.parametrize("name", [name for name in STAGES if name != "mixing"])
def test_stages_drop_only_expected_edge_case_rows(spark, sample_dir, odd_rows, name):
    rows = [row for group in odd_rows.values() for row in group]
    # Texts without words are near duplicates of each other.
    expected_dropped = odd_rows.get(name, []) + odd_rows["quality"][1:3] * (
        name == "near_duplicates"
    )
    actual = Counter(
        (row.doc_id, row.text, row.source)
        for row in run_stage(spark, sample_dir, name, rows)
    )
    assert actual == Counter(rows) - Counter(expected_dropped)


def test_mixing_repeats_edge_case_rows_as_expected(spark, sample_dir):
    # The budget is 150% of 200,080 words. The source with weight 3 is capped at twice its 80 words, so the other
    # source's only document would need 1.4998 repeats.
    web_rows = [
        (1, random_text(1, 20), "web"),
        (1, random_text(1, 20), "web"),
        (1, random_text(2, 20), "web"),
        (None, random_text(3, 20), "web"),
    ]
    long_row = (2, random_text(2, 200_000), None)
    blank_rows = [(3, None, "web"), (4, "", None), (None, " \n", None)]
    actual = run_stage(spark, sample_dir, "mixing", [*web_rows, long_row, *blank_rows])
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        [*web_rows, *web_rows, long_row]
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(
    spark, sample_dir, tmp_path
):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    with stored_steps() as steps:
        result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and len(steps) > 20
    assert [
        step
        for step in steps
        if any(Location(spark, file).exists() for file in step.inputFiles())
    ] == [result]


def test_cli_writes_shards_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    args = ["--data", sample_dir, "--output", str(tmp_path / "shards")]
    corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    output_df, docs = (
        spark.read.parquet(path)
        for path in (args[-1], f"{sample_dir}/documents.parquet")
    )
    assert output_df.select("shard").distinct().count() == 40
    assert output_df.select(*docs.columns).subtract(docs).isEmpty()
