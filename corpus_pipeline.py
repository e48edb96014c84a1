"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. Results are materialized as Parquet and read back, so losing an
executor only reruns its tasks. `sf_dir` is the directory containing `documents`, `labels` and `benchmark`.

    spark-submit corpus_pipeline.py --data hdfs:///corpus --output hdfs:///corpus/shards
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import queries
from mostrador.llm.decontamination import find_contamination
from mostrador.llm.frames import read_table, materialize_and_cleanup, configure_session
from mostrador.llm.mixing import repeat_rows
from mostrador.llm.sharding import assign_shards, write_shards
from mostrador.llm.simhash import drop_near_duplicates
from mostrador.operators.scratch import release
from mostrador.session import build_session
from mostrador.sources.storage import Location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Configure the session and select only the document columns, to avoid name collisions with a stage's columns."""
    configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents whose quality score meets the threshold.

    Null and blank texts are dropped, long texts are scored without truncation, and duplicate rows are all kept or all
    dropped. Empty input returns an empty DataFrame.
    """
    scored_df = queries.with_quality_scores(
        _select_document_columns(spark, docs), sf_dir
    )
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Texts without words form one group, long texts are compared without truncation, and duplicate rows are reduced to
    one. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs),
        queries.SHINGLE_WORDS,
        queries.MAX_BIT_DISTANCE,
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept.

    The whole document is dropped because the text around a test question often contains its answer. Long texts are
    searched in full, and duplicate rows are all kept or all dropped. Empty input returns an empty DataFrame.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _select_document_columns(spark, docs), benchmark, queries.BENCHMARK_WINDOW
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the data mix, preserving their ids. Each row is emitted at most twice.

    Texts without words are dropped, long texts are never truncated, and duplicate rows get the same repeat count.
    Empty input returns an empty DataFrame.
    """
    return repeat_rows(
        queries.with_mix_repeats(_select_document_columns(spark, docs))
    ).select(*DOCUMENT_COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`, balancing row counts and co-locating identical texts where possible.

    Null is treated as empty text, text length is ignored, and each duplicate row gets its own slot. Empty input
    returns an empty DataFrame.
    """
    return assign_shards(
        _select_document_columns(spark, docs), queries.SHARDS, queries.text_digest()
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Only the final result stays materialized. Empty input returns an empty DataFrame.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    sharded_df = run(spark, args.data)
    write_shards(sharded_df, args.output)
    print(f"Wrote {sharded_df.count()} documents to {args.output}")


if __name__ == "__main__":
    main()
