"""Reports that run each corpus operator on a directory of tables, using the corpus pipeline's settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Reports return hashes instead of
full texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.decontamination import find_contamination
from mostrador.llm.fill_in_middle import fill_in_middle, restore_text
from mostrador.llm.frames import read_table, text_or_empty
from mostrador.llm.mixing import cyclic_weights, mix_sources
from mostrador.llm.neighbours import nearest_neighbours
from mostrador.llm.quality import fit_quality_model, score_quality
from mostrador.llm.secret_scan import BASE_RULES, PROVIDER_RULES, find_secrets
from mostrador.llm.sharding import assign_shards
from mostrador.llm.simhash import near_duplicate_groups
from mostrador.llm.substrings import remove_repeated_passages
from mostrador.llm.tokens import count_tokens
from mostrador.llm.url_rules import ALLOW, BLOCK, UrlRule, create_rules_df
from mostrador.llm.url_templates import filter_urls, is_junk_page

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
INFILL_SEED = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from quality training. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS
    ).eqNullSafe(0)


def with_quality_scores(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality `score` to `docs`, using a model trained on the documents in `data_dir` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(
        _read_documents(docs.sparkSession, data_dir),
        labels.selectExpr("doc_id", "quality AS label"),
    )
    return score_quality(docs, model)


def with_mix_repeats(docs: DataFrame) -> DataFrame:
    """Add each document's `repeats` for a data mix of 1.5 times the total word count, capped at two epochs."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def text_digest() -> Column:
    """Return the binary MD5 hash of the text, treating null as empty."""
    return F.unhex(F.md5(text_or_empty()))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's word count and target, and the words it adds to the mix."""
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return with_mix_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark 10-gram, and which items they match."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        BENCHMARK_WINDOW,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, whether it meets the threshold, and whether it is in the holdout set."""
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    docs = with_quality_scores(_read_documents(spark, data_dir), data_dir)
    return docs.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(_read_documents(spark, data_dir), path)
    return counts_df.select(
        "doc_id", _n_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in duplicated 35-word passages, and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per base kind, a hash of those findings, and the spans of all kinds.

    Base rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("secrets", lambda span: span["rule"] < len(BASE_RULES))
    rules = (*(rule._replace(whole_match=True) for rule in BASE_RULES), *PROVIDER_RULES)
    return find_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(count_kind(rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count, co-locating identical texts."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(records, SHARDS, F.col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, by an explicit rule or else by its path template's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_rules_df(spark, URL_RULES)
    verdicts = filter_urls(pages, rules, is_junk_page(F.col("html")))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle format and split points, with hashes of the output and restored text."""
    examples = fill_in_middle(
        _read_documents(spark, data_dir),
        INFILL_PERCENT,
        SUFFIX_FIRST_PERCENT,
        seed=INFILL_SEED,
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        *(
            F.length(part).cast("long").alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def crosscheck_sql(report: Callable) -> str | None:
    """Return an independent DuckDB SQL implementation of a report over views of the tables, or None if it has none."""
    sql_path = files("mostrador.llm") / "sql" / f"{report.__name__}.sql"
    return (
        sql_path.read_text("utf-8")
        if report.__module__ == __name__ and sql_path.is_file()
        else None
    )
