"""Detect each file's license from its own notice, falling back to the nearest ancestor directory with a license file.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors, computed with a join
on terms. SPDX identifiers require an exact match. Everything runs as built-in Spark functions, and only paths,
notices and license files are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.frames import (
    left_join_as_struct,
    materialize_and_cleanup,
    temp_column_name,
    stored,
    text_or_empty,
)
from mostrador.llm.license_templates import (
    LICENSE_NAME_TERMS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from mostrador.operators.joins import lookup_join
from mostrador.session import SHUFFLE_PARTITIONS

SOURCE_FILE_PATTERN = r"\.(?:[ch](?:pp)?|cc|cs|css|go|java|kt|scala|py[ci]?|rb|rs|[jt]sx?|php|pl|sh|sql|swift|json|xml|ya?ml|toml|csv)$"
# Matches names such as LICENSE, licence.md, COPYING.LESSER, LICENSE-2.0.txt and MIT-LICENSE, but not license.py.
LICENSE_FILE_PATTERN = rf"(?i)(?:^|/)(?![^/]*{SOURCE_FILE_PATTERN})(?:(?:un)?licen[sc]e|copying\d?|[^/]*[-_](?-i:LICEN[SC]E))(?:[-_.][^/]*)?$"
LICENSE_REFERENCE_PATTERN = r"(?i)(?:licen[sc]e|copying)(?:\.\w+)?\W+file\b|\b(?:see|file|in)\W+(?-i:LICEN[SC]E|COPYING)\b"
SPDX_LABEL = r"(?i)SPDX-License-Identifier:[ \t]*+"
SPDX_ID = r"\w(?:[\w.:-]*\w)?\+?"
SPDX_TAG = rf"{SPDX_LABEL}\(*+{SPDX_ID}(?:\)*+ ++(?:AND|OR|WITH) ++\(*+{SPDX_ID})*+\)*+"
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights\W+reserved|permission|permitted|redistribut|public\W+domain|free\W+software"
    r"|hereby|conditions|disclaimer|endorse|creative\W+commons|\b[al]?gpl|\bcc\W+by"
)
# Match consecutive line comments with a possessive quantifier; otherwise Java's regex engine uses a stack frame per line.
COMMENT_BLOCK = (
    r"(?ms)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|\"{3}.*?(?:\"{3}|\z)|'{3}.*?(?:'{3}|\z)"
    r"|(?:^[ \t]*+(?:#|//|--|[;%!*])[^\n]*+\n?)++"
)
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
LINE_WRAP = r"\r?\n[^\p{L}\p{N}]*+"
SENTENCE_BREAK = r"\n|(?<=[.!?]) +(?=[A-Z])"
UNKNOWN_LICENSE = "NOASSERTION"


def _grants_rights(license_id: Column) -> Column:
    return ~license_id.isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE)


def _compute_term_frequencies(passages: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term `frequency`, 1 + log(count), of the unigrams and bigrams in each passage's `text`."""
    words = passages.select(
        key,
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\d+"), 0).alias("words"),
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    terms = words.select(
        key, F.explode(F.concat("words", bigrams)).alias("term")
    ).filter(F.col("term").isNotNull())
    return terms.groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("frequency"))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build TF-IDF vectors with one row per `template` and `term`, holding its `idf` and L2-normalized weight (`share`).

    The `template` struct includes the `license`. `identifies` flags terms that name the license, or every term if
    the template contains no license name.
    """
    rows = [
        F.struct(
            F.struct(F.lit(license_id).alias("license"), F.lit(index)).alias(
                "template"
            ),
            F.lit(text).alias("text"),
        )
        for license_id, texts in templates.items()
        for index, text in enumerate(texts)
    ]
    terms = _compute_term_frequencies(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*rows))), "template"
    )
    idf = terms.groupBy("term").agg(
        F.log(1 + len(templates) / F.count_distinct("template.license")).alias("idf")
    )
    terms = terms.join(F.broadcast(idf), "term").withColumn(
        "weight", F.col("frequency") * F.col("idf")
    )
    is_name_term = F.col("term").isin(*LICENSE_NAME_TERMS)
    norm = F.sqrt(F.sum(F.col("weight") ** 2))
    norms = terms.groupBy("template").agg(
        norm.alias("length"), F.bool_or(is_name_term).alias("is_named")
    )
    terms = terms.join(F.broadcast(norms), "template").withColumn(
        "identifies", is_name_term | ~F.col("is_named")
    )
    return stored(
        terms.selectExpr(
            "template", "term", "idf", "weight / length AS share", "identifies"
        )
    )


def match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Return the best-matching `license` and its `similarity` for each passage that shares a term with a template.

    `passages` must have a unique `passage` key and a `text` column. IDF is computed across licenses, and
    out-of-vocabulary terms, such as an author's name, get an IDF of 1. If the best template names its license but the
    passage does not, the passage is treated as a different license with similar wording and yields NOASSERTION.
    Ties resolve to the license name that sorts last.

    The templates are in-code literals, so they are small enough to broadcast.
    """
    return _find_best_matches(
        passages, _build_template_vectors(passages.sparkSession, templates)
    )


def _find_best_matches(passages: DataFrame, template_vectors: DataFrame) -> DataFrame:
    # Repartition by passage once so the term and dot-product aggregations need no further shuffle. Set the partition
    # count explicitly, or AQE would coalesce partitions by input size, which is far smaller than the exploded terms.
    num_partitions = int(passages.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    terms = _compute_term_frequencies(
        passages.repartition(num_partitions, "passage"), "passage"
    )
    terms = terms.join(
        F.broadcast(template_vectors.select("term", "idf").distinct()), "term", "left"
    )
    terms = terms.select(
        "passage",
        "term",
        (F.col("frequency") * F.coalesce("idf", F.lit(1.0))).alias("weight"),
    )
    norms = terms.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    dot_products = terms.join(F.broadcast(template_vectors), "term").groupBy(
        "passage", "template"
    )
    license_id = (
        F.when(F.bool_or("identifies"), F.col("template.license"))
        .otherwise(UNKNOWN_LICENSE)
        .alias("license")
    )
    dot_products = dot_products.agg(
        F.round(F.sum(F.col("weight") * F.col("share")), 9).alias("product"), license_id
    )
    best_matches = dot_products.groupBy("passage").agg(
        F.max(F.struct("product", "license")).alias("best")
    )
    similarity = F.round(F.col("best.product") / F.col("length"), 6)
    return best_matches.join(norms, "passage").select(
        "passage", "best.license", similarity.alias("similarity")
    )


def _extract_legal_fragments(texts: Column, separator: str) -> Column:
    """Split `texts` on `separator` and return the distinct fragments with a legal keyword, each unwrapped to one line."""
    fragments = F.flatten(F.transform(texts, lambda text: F.split(text, separator)))
    fragments = F.filter(
        fragments, lambda fragment: fragment.rlike(LEGAL_KEYWORD_PATTERN)
    )
    return F.array_distinct(
        F.transform(
            fragments, lambda fragment: F.regexp_replace(fragment, LINE_WRAP, " ")
        )
    )


def _append_concatenation(fragments: Column) -> Column:
    """Return `fragments` with their space-separated concatenation as an extra element."""
    return F.transform(
        F.array(fragments),
        lambda parts: F.array_union(parts, F.array(F.array_join(parts, " "))),
    )[0]


def _extract_candidate_passages() -> Column:
    """Extract passages that may declare a license from anywhere in the text.

    Legal keywords only locate a notice. Candidates are the full comment block and paragraph around each keyword, with
    lines unwrapped; its sentence and line, to catch notices embedded in other text; and the concatenations of those
    paragraphs or sentences. If the text contains SPDX tags, only the tags are returned.
    """
    text = text_or_empty()
    comments = F.filter(
        F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0),
        lambda block: block.rlike(LEGAL_KEYWORD_PATTERN),
    )

    def build_candidates(blocks: Column, paragraphs: Column) -> Column:
        comment_paragraphs = _extract_legal_fragments(blocks, PARAGRAPH_BREAK)
        return F.concat(
            F.transform(blocks, lambda block: F.regexp_replace(block, LINE_WRAP, " ")),
            comment_paragraphs,
            _extract_legal_fragments(comment_paragraphs, SENTENCE_BREAK),
            _append_concatenation(paragraphs),
            _append_concatenation(_extract_legal_fragments(paragraphs, SENTENCE_BREAK)),
            _append_concatenation(
                _extract_legal_fragments(F.array(text), SENTENCE_BREAK)
            ),
        )

    candidates = F.zip_with(
        F.array(comments),
        F.array(_extract_legal_fragments(F.array(text), PARAGRAPH_BREAK)),
        build_candidates,
    )[0]
    candidates = F.when(
        text.rlike(SPDX_TAG), F.regexp_extract_all(text, F.lit(SPDX_TAG), 0)
    ).otherwise(candidates)
    return F.when(
        text.rlike(LEGAL_KEYWORD_PATTERN), F.array_distinct(candidates)
    ).otherwise(F.array().cast("array<string>"))


def _parse_spdx_tags(tags: Column, known_ids: Iterable[str]) -> Column:
    """Combine SPDX tags into one license expression, or return NOASSERTION if any ID is not in `known_ids`.

    `WITH` exceptions and the `-only`, `-or-later` and `+` suffixes are stripped.
    """
    canonical_tokens = {token.lower(): token for token in (*known_ids, "(", ")")} | {
        "and": " AND ",
        "or": " OR ",
    }
    token_map = F.create_map(
        *(F.lit(part) for entry in canonical_tokens.items() for part in entry)
    )
    strip_pattern = rf"{SPDX_LABEL}| +WITH +{SPDX_ID}|-only\b|-or-later\b|\+"
    normalized = F.array_distinct(
        F.transform(tags, lambda tag: F.lower(F.regexp_replace(tag, strip_pattern, "")))
    )
    combined = F.when(F.size(normalized) == 1, normalized[0]).otherwise(
        F.format_string("(%s)", F.array_join(normalized, ") and ("))
    )
    tokens = F.regexp_extract_all(combined, F.lit(r"[()]|[^() ]+"), 0)
    expression = F.array_join(
        F.transform(tokens, lambda token: F.try_element_at(token_map, token)),
        "",
        UNKNOWN_LICENSE,
    )
    return F.when(expression.contains(UNKNOWN_LICENSE), UNKNOWN_LICENSE).otherwise(
        expression
    )


def _match_notice_passages(
    notices: DataFrame, template_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the best `license` and `similarity` per distinct `notice`, among its `passages` that meet `threshold`."""
    passages = notices.select("notice", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.unhex(F.md5("text")))
    matches = _find_best_matches(
        stored(passages.select("passage", "text").distinct()), template_vectors
    )
    matches = matches.filter(F.col("similarity") >= threshold)
    matches = lookup_join(
        passages.select("notice", "passage").distinct(), matches, "passage"
    )
    # Prefer matches that grant rights: "All rights reserved" often precedes a grant and only applies if there is none.
    best_match = F.max(
        F.struct(
            _grants_rights(F.col("license")).alias("grants"), "similarity", "license"
        )
    )
    return stored(
        matches.groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.license", "best.similarity")
    )


def _detect_declared_licenses(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return `license` and `similarity` for each distinct `notice` whose `passages` declare a license.

    Rows with `is_whole` hold a license file's full text as their only passage. A full-text match takes precedence,
    because license texts mention other licenses in individual lines. Passages within the text are only a fallback.
    """
    template_vectors = _build_template_vectors(notices.sparkSession, templates)
    full_texts = (
        notices.filter("is_whole")
        .select("notice", F.col("passages")[0].alias("text"))
        .distinct()
    )
    full_matches = _find_best_matches(
        full_texts.toDF("passage", "text"), template_vectors
    ).withColumnRenamed("passage", "notice")
    full_matches = stored(
        full_matches.filter(
            (F.col("similarity") >= threshold) & _grants_rights(F.col("license"))
        )
    )
    unmatched = lookup_join(full_texts, full_matches, "notice", "left_anti")
    untagged_text = F.filter(F.array("text"), lambda text: ~text.rlike(SPDX_TAG))
    unmatched = unmatched.select(
        "notice",
        F.array_union(_extract_candidate_passages(), untagged_text).alias("passages"),
    )
    remaining = (
        notices.filter("NOT is_whole")
        .select("notice", "passages")
        .union(stored(unmatched))
    )
    has_spdx_tag = F.get("passages", 0).rlike(f"^{SPDX_TAG}$")
    spdx_matches = remaining.filter(has_spdx_tag).distinct()
    spdx_matches = spdx_matches.select(
        "notice", _parse_spdx_tags(F.col("passages"), templates).alias("license")
    )
    spdx_matches = stored(
        spdx_matches.withColumn(
            "similarity", (F.col("license") != UNKNOWN_LICENSE).cast("double")
        )
    )
    return full_matches.union(spdx_matches).union(
        _match_notice_passages(
            remaining.filter(~has_spdx_tag), template_vectors, threshold
        )
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return each distinct `directory`'s best `license` from the nearest ancestor (or itself) with a license file."""
    # Prefer the LGPL: it only adds permissions to the GPL, so the GPL text is shipped in the same directory.
    precedence = (F.col("license").startswith("LGPL").alias("is_lesser"), "similarity")
    rank = F.struct(*precedence, "license", F.col("path").alias("license_path"))
    declared = license_files.groupBy(F.col("directory").alias("ancestor")).agg(
        F.max(rank).alias("best")
    )
    segments = F.filter(F.split("directory", "/"), lambda segment: segment != "")
    ancestors = directories.select("directory", segments.alias("steps"))
    ancestors = ancestors.select(
        "directory",
        "steps",
        F.explode(F.sequence(F.lit(0), F.size("steps"))).alias("depth"),
    )
    ancestor_path = F.array_join(F.slice("steps", 1, F.col("depth")), "/")
    ancestors = ancestors.select("directory", "depth", ancestor_path.alias("ancestor"))
    nearest = (
        lookup_join(ancestors, declared, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("best", "depth").alias("best"))
    )
    return stored(nearest.select("directory", "best.*"))


def detect_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `license`, `similarity`, `origin` and `license_path` to `files` (`path`, `text`) and drop `text`.

    A file whose own text matches a license with cosine similarity of at least `threshold` has origin `notice`. Other
    files use the license file (LICENSE, COPYING, etc.) in the nearest enclosing directory and have origin `inherited`.
    If that directory has several, the LGPL takes precedence, then the best match. Otherwise all four columns are null.

    Unknown SPDX IDs, notices for unknown licenses and unrecognized license files yield NOASSERTION and override
    licenses higher in the tree. A notice that grants no rights but references the license file inherits from it.
    License files are matched on their full text first, falling back to individual passages if no license matches.

    Paths are split on `/`, ignoring empty segments. Null or empty text declares no license, long text is never
    truncated, and a file with a null path inherits no license. Rows with the same path are each evaluated on their
    own text, and duplicate rows get the same result. Empty input returns no rows.
    """
    return materialize_and_cleanup(lambda: _with_licenses(files, templates, threshold))


def _with_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    passages_col, notice_col, directory_col, is_license_file_col, has_reference_col = (
        temp_column_name() for _ in range(5)
    )
    segments = F.filter(F.split("path", "/"), lambda segment: segment != "")
    files = files.withColumns(
        {
            is_license_file_col: F.coalesce(
                F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
            ),
            directory_col: F.array_join(
                F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
            ),
        }
    )
    files = files.withColumn(
        passages_col,
        F.when(F.col(is_license_file_col), F.array(text_or_empty())).otherwise(
            _extract_candidate_passages()
        ),
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(is_license_file_col, passages_col))))
    files = stored(
        files.withColumn(notice_col, F.when(F.size(passages_col) > 0, digest)).drop(
            "text"
        )
    )
    notices = files.filter(F.col(notice_col).isNotNull()).select(
        notice_col, passages_col, is_license_file_col
    )
    notices = notices.toDF("notice", "passages", "is_whole")
    declared = _detect_declared_licenses(notices, templates, threshold)

    license_files = (
        files.filter(is_license_file_col)
        .select("path", directory_col, notice_col)
        .toDF("path", "directory", "notice")
    )
    license_files = lookup_join(license_files, declared, "notice", "left").fillna(
        {"license": UNKNOWN_LICENSE}
    )
    directories = (
        files.select(F.col(directory_col).alias("directory")).dropna().distinct()
    )
    files = files.withColumn(
        has_reference_col,
        F.exists(
            passages_col, lambda passage: passage.rlike(LICENSE_REFERENCE_PATTERN)
        ),
    )
    files, declared_col = left_join_as_struct(
        files.drop(passages_col), {"notice": F.col(notice_col)}, declared
    )
    files, inherited_col = left_join_as_struct(
        files,
        {"directory": F.col(directory_col)},
        _resolve_inherited_licenses(directories, license_files),
    )

    def resolve_value(declared_value: Column, inherited_value: Column) -> Column:
        should_inherit = F.col(declared_col).isNull() | F.col(
            has_reference_col
        ) & ~_grants_rights(F.col(declared_col)["license"])
        return F.when(
            should_inherit & F.col(inherited_col).isNotNull(), inherited_value
        ).when(F.col(declared_col).isNotNull(), declared_value)

    output_columns = {
        field: resolve_value(F.col(declared_col)[field], F.col(inherited_col)[field])
        for field in ("license", "similarity")
    }
    output_columns["origin"] = resolve_value(F.lit("notice"), F.lit("inherited"))
    output_columns["license_path"] = resolve_value(
        F.col("path"), F.col(inherited_col)["license_path"]
    )
    return files.withColumns(output_columns).drop(
        declared_col,
        inherited_col,
        notice_col,
        directory_col,
        is_license_file_col,
        has_reference_col,
    )
