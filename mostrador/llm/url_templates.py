"""Filter pages by URL, applying explicit rules first and falling back to the labels of pages with similar URLs.

Each host's paths form a tree, which is built from the root, one level per iteration:

1. Variable segments become wildcards: numbers and long hexadecimal IDs are detected by pattern, others by low support.
2. Sibling branches whose bad-page rates do not differ significantly are merged along with their subtrees, pooling
   their labels.
3. A node whose labels all agree is not split further.

The leaves are templates such as `/{de,+2}/tag/**`. A template is rejected if its purity, the smoothed bad-page rate,
is high. Everything runs as built-in Spark functions on URLs and counts alone. A learned tree can be saved as a
`PathTree` to classify new URLs without rereading the labelled pages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.frames import left_join_as_struct, materialize_and_cleanup, stored
from mostrador.llm.url_rules import ALLOW, BLOCK, match_url_rules, parse_host_and_path
from mostrador.operators.frames import union_all
from mostrador.operators.joins import SALT_BUCKETS, lookup_join
from mostrador.operators.scratch import release, stored_steps

# Patterns for variable path components. A hexadecimal ID has a digit and at least 16 characters, including dashes.
WILDCARD_PATTERNS = {
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![g-z])": "{id}",
    r"[0-9]++": "{n}",
}
ANY_SEGMENT, ANY_REST, PATH_END = "*", "/**", "/"
# Paths never contain a question mark, so this sentinel cannot match any template.
UNKNOWN_SEGMENT = "?"
SINGLE_LEVELS = 8
RATE_BINS = 20

INVISIBLE_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[a-z/!][^>]*+>?|&#?\w++;"
# Removing these characters leaves symbols and digits, which are rare in prose.
PROSE_CHARS_PATTERN = r"[a-zA-Z\s.,;:'\"?\p{L}\p{M}\p{Pd}\p{Pi}\p{Pf}、。，]++"


class TreeSettings(NamedTuple):
    """Parameters for building a path tree and scoring its templates.

    A segment is variable if fewer than `min_support` distinct paths pass through it. Branches are not merged if their
    bad-page rates differ by more than `significance` standard errors. Purity is smoothed with `smoothing`
    pseudo-counts at the global bad-page rate, and a template is rejected if its purity is at least `max_purity`.
    """

    min_support: int = 3
    significance: float = 3.0
    smoothing: float = 4.0
    max_purity: float = 0.7


class PathTree(NamedTuple):
    """The path trees of all hosts, stored as two DataFrames of any size.

    `branches` maps (`host`, `depth`, `node`, `branch`) to a `child` node and whether its labels are mixed (`is_mixed`).
    All variable segments of a node share one row. `templates` holds each leaf's `purity` and `is_rejected`.
    """

    branches: DataFrame
    templates: DataFrame

    def save(self, folder: str) -> None:
        """Write both DataFrames as Parquet under `folder`. Fails if a tree already exists there."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{folder.rstrip('/')}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PathTree:
        """Load the tree saved in `folder`."""
        return cls(
            *(
                spark.read.parquet(f"{folder.rstrip('/')}/{name}")
                for name in cls._fields
            )
        )


def is_junk_page(html: Column, max_symbol_share: float = 0.05) -> Column:
    """Return a weak label: true if the visible text has too many symbols and digits, null if there is no such text."""
    text = F.regexp_replace(html, INVISIBLE_HTML_PATTERN, "")
    symbol_count = F.length(F.regexp_replace(text, PROSE_CHARS_PATTERN, ""))
    return (
        F.try_divide(symbol_count, F.length(F.btrim(text, F.lit(" \t\r\n"))))
        > max_symbol_share
    )


def _normalize_path(path: Column) -> Column:
    """Drop empty path segments and replace numbers and hexadecimal IDs with wildcards."""
    path = F.regexp_replace(F.btrim(path, F.lit("/")), "/++", "/")
    for pattern, wildcard in WILDCARD_PATTERNS.items():
        path = F.regexp_replace(path, pattern, wildcard)
    return path


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("paths", "labelled", "bad")]


def _proportions_differ(left: Column, right: Column, significance: float) -> Column:
    """Apply a two-proportion z-test to two structs of `bad` and `labelled` counts. False if either has no labels."""
    bad, labelled = (left[name] + right[name] for name in ("bad", "labelled"))
    diff = left["bad"] * right["labelled"] - right["bad"] * left["labelled"]
    return diff * diff * labelled > significance**2 * left["labelled"] * right[
        "labelled"
    ] * bad * (labelled - bad)


def _merge_similar_bins(branches: DataFrame, significance: float) -> DataFrame:
    """Map each `bin` of a node's branches to `lead`, the lowest bin in its merged group.

    Bins are processed in ascending order of bad-page rate. Each joins the preceding group unless it differs
    significantly from that group's pooled counts. Bin -1 holds the unlabelled branches and is never merged, since
    there is no evidence that they resemble any others.
    """
    bins = branches.groupBy("host", "node", "bin").agg(*_count_aggregates())
    label_counts = [
        F.col(name).cast("double").alias(name) for name in ("bad", "labelled")
    ]
    entry = F.struct("bin", F.col("bin").alias("lead"), *label_counts)
    nodes = bins.groupBy("host", "node").agg(
        F.sort_array(F.collect_list(entry)).alias("bins")
    )

    def append_bin(acc: Column, entry: Column) -> Column:
        last = F.element_at(acc, -1)
        pooled = (
            (last[name] + entry[name]).alias(name) for name in ("bad", "labelled")
        )
        merged_entry = F.struct(
            entry["bin"].alias("bin"), last["lead"].alias("lead"), *pooled
        )
        starts_new_group = (last["bin"] < 0) | _proportions_differ(
            last, entry, significance
        )
        return F.array_append(
            acc, F.when(starts_new_group, entry).otherwise(merged_entry)
        )

    initial = F.slice("bins", 1, 1).cast(
        "array<struct<bin long, lead long, bad double, labelled double>>"
    )
    merged = F.aggregate(F.slice("bins", 2, RATE_BINS), initial, append_bin)
    return nodes.select("host", "node", F.inline(merged)).select(
        "host", "node", "bin", "lead"
    )


def _build_child_nodes(active_paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `branch`, `child` node and `is_mixed` flag for each path segment (`step`) that follows a `node`."""
    steps = active_paths.groupBy("host", "node", "step").agg(*_count_aggregates())
    is_variable = (F.col("paths") < settings.min_support) & (F.col("step") != PATH_END)
    steps = stored(
        steps.withColumn(
            "branch", F.when(is_variable, ANY_SEGMENT).otherwise(F.col("step"))
        )
    )
    # Bin branches by bad-page rate so that the list collected per node stays small, regardless of its fan-out.
    branches = (
        steps.filter(F.col("step") != PATH_END)
        .groupBy("host", "node", "branch")
        .agg(*_count_aggregates())
    )
    branches = branches.withColumn(
        "bin", F.expr(f"if(labelled = 0, -1, {RATE_BINS} * bad DIV labelled)")
    )
    branches = stored(
        lookup_join(
            branches,
            _merge_similar_bins(branches, settings.significance),
            ["host", "node", "bin"],
        )
    )

    first_branch = F.min("branch")
    other_count = F.count("*") - 1
    name = F.when(F.bool_or(F.col("branch") == ANY_SEGMENT), ANY_SEGMENT).when(
        other_count == 0, first_branch
    )
    name = name.otherwise(F.format_string("{%s,+%d}", first_branch, other_count))
    is_mixed = F.sum("bad").between(1, F.sum("labelled") - 1)
    merged = branches.groupBy("host", "node", "lead").agg(
        name.alias("name"), is_mixed.alias("is_mixed")
    )
    branches = lookup_join(
        branches.select("host", "node", "branch", "lead"),
        merged,
        ["host", "node", "lead"],
    )
    steps = lookup_join(
        steps.select("host", "node", "branch", "step"),
        branches,
        ["host", "node", "branch"],
    )
    return steps.select(
        "host",
        "node",
        "step",
        "branch",
        F.concat_ws("/", "node", "name").alias("child"),
        "is_mixed",
    )


def _assign_leaf_templates(
    shapes: DataFrame, descend: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Traverse each host's tree and add the leaf `template` to `shapes` (`host`, `shape` and any other columns).

    `shape` is the normalized path. `descend` adds `child` and `is_mixed` for each `node` and `step` at the given depth.
    After the first `SINGLE_LEVELS` levels the depth doubles with each iteration, so very deep paths, such as those in
    crawler traps, are fully traversed in a few iterations.
    """
    segments = F.array_remove(F.split("shape", "/"), "")
    active_paths = shapes.withColumn("node", F.lit(""))
    leaves = []
    depth = 0
    while not leaves or not active_paths.isEmpty():
        width = 1 if depth < SINGLE_LEVELS else depth
        step = F.when(
            F.size(segments) > depth,
            F.array_join(F.slice(segments, depth + 1, width), "/"),
        )
        active_paths = descend(
            active_paths.withColumn("step", step.otherwise(PATH_END)), depth
        )
        depth = depth + width
        child = F.coalesce("child", F.lit(PATH_END))
        has_more_segments = F.size(segments) > depth
        template = F.when(~has_more_segments, child).when(
            ~F.col("is_mixed"), F.concat(child, F.lit(ANY_REST))
        )
        level = stored(
            active_paths.select(
                *shapes.columns, child.alias("node"), template.alias("template")
            )
        )
        leaves.append(level.filter(F.col("template").isNotNull()).drop("node"))
        active_paths = level.filter(F.col("template").isNull()).drop("template")
    return union_all(leaves)


def _salted_shape_keys() -> dict[str, Column]:
    """Return `shape` and `salt` keys. Salting limits aggregation and join skew when a host's URLs share one shape."""
    return {
        "shape": _normalize_path(F.col("path")),
        "salt": F.pmod(F.xxhash64("path"), F.lit(SALT_BUCKETS)),
    }


def _build_tree(
    pages: DataFrame, is_bad: Column, settings: TreeSettings
) -> tuple[DataFrame, DataFrame, PathTree]:
    """Return the distinct URLs of `pages` with their shapes, the leaf template of each shape, and the learned tree."""
    votes = pages.select(*parse_host_and_path(F.col("url")).values(), is_bad).toDF(
        "host", "path", "vote"
    )
    urls = votes.groupBy("host", "path").agg(
        (F.avg(F.col("vote").cast("int")) > 0.5).alias("vote")
    )
    urls = stored(urls.withColumns(_salted_shape_keys()))
    counts = (
        F.count("*").alias("paths"),
        F.count("vote").alias("labelled"),
        F.count_if("vote").alias("bad"),
    )
    shapes = stored(urls.groupBy("host", *_salted_shape_keys()).agg(*counts))
    branches = []

    def descend(active_paths: DataFrame, depth: int) -> DataFrame:
        children = _build_child_nodes(active_paths, settings)
        branches.append(children.drop("step").withColumn("depth", F.lit(depth)))
        return lookup_join(
            active_paths, children.drop("branch"), ["host", "node", "step"], "left"
        )

    _, labelled, bad = shapes.agg(*_count_aggregates()).first()
    prior = ((bad or 0) + 1) / ((labelled or 0) + 2)
    purity = (F.col("bad") + settings.smoothing * prior) / F.greatest(
        F.col("labelled") + settings.smoothing, F.lit(1)
    )
    is_rejected = (F.col("bad") > 0) & (purity >= settings.max_purity)
    leaves = _assign_leaf_templates(shapes, descend)
    templates = leaves.groupBy("host", "template").agg(*_count_aggregates())
    templates = templates.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("is_rejected")
    )
    return (
        urls.drop("vote"),
        leaves,
        PathTree(union_all(branches).distinct(), templates),
    )


def _join_templates(
    urls: DataFrame, leaves: DataFrame, templates: DataFrame
) -> DataFrame:
    """Left join the template columns onto `urls` by shape, leaving nulls where no template matches."""
    join_keys = ["host", *_salted_shape_keys()]
    leaves = lookup_join(
        leaves.select(*join_keys, "template"), templates, ["host", "template"]
    )
    return lookup_join(urls, leaves, join_keys, "left").drop(*_salted_shape_keys())


def judge_addresses(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return `template`, `purity` and `is_rejected` for each distinct `host` and `path` in `pages` (`url`).

    `is_bad` is the page label, or null if unlabelled. Each host and path counts once, with the majority label of its
    pages (good on a tie), so a frequently fetched page cannot skew the result. Unlabelled templates are not rejected.
    """
    urls, leaves, tree = _build_tree(pages, is_bad, settings)
    return _join_templates(urls, leaves, tree.templates)


def learn_path_tree(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> PathTree:
    """Learn and materialize the tree that `filter_urls` builds from `pages` (`url`), for `filter_by_tree` or saving.

    Labels, malformed URLs and duplicate rows are handled as in `filter_urls`. Empty input returns an empty tree.
    """
    with stored_steps() as intermediates:
        *_, learned_tree = _build_tree(pages, is_bad, settings)
    tree = PathTree(*map(stored, learned_tree))
    release(*intermediates)
    return tree


def _classify_by_tree(links: DataFrame, tree: PathTree) -> DataFrame:
    """Classify `links` (`url`) like `judge_addresses`, using an existing tree without updating it."""
    urls = (
        links.select(*parse_host_and_path(F.col("url")).values())
        .toDF("host", "path")
        .distinct()
    )
    urls = stored(urls.withColumns(_salted_shape_keys()))

    def descend(active_paths: DataFrame, depth: int) -> DataFrame:
        level = tree.branches.filter(F.col("depth") == depth)
        edge = F.struct("child", "is_mixed")
        literals = level.select(
            "host", "node", F.col("branch").alias("step"), edge.alias("named")
        )
        wildcards = level.filter(F.col("branch") == ANY_SEGMENT).select(
            "host", "node", edge.alias("wildcard")
        )
        active_paths = lookup_join(
            lookup_join(active_paths, literals, ["host", "node", "step"], "left"),
            wildcards,
            ["host", "node"],
            "left",
        )
        unknown_child = F.concat_ws("/", "node", F.lit(UNKNOWN_SEGMENT))
        fallback_edge = F.struct(
            unknown_child.alias("child"), F.lit(False).alias("is_mixed")
        )
        selected_edge = F.when(
            F.col("step") != PATH_END, F.coalesce("named", "wildcard", fallback_edge)
        )
        return active_paths.withColumns(
            {name: selected_edge[name] for name in ("child", "is_mixed")}
        )

    return _join_templates(
        urls,
        _assign_leaf_templates(urls.drop("path").distinct(), descend),
        tree.templates,
    )


def _with_verdicts(
    pages: DataFrame, rules: DataFrame, classify: Callable[[], DataFrame]
) -> DataFrame:
    def compute_verdicts() -> DataFrame:
        classified = stored(classify())
        classified = classified.join(
            match_url_rules(classified, rules), ["host", "path"], "left"
        )
        return classified.withColumn(
            "verdict",
            F.coalesce("verdict", F.when(F.col("is_rejected"), BLOCK).otherwise(ALLOW)),
        )

    pages, struct_col = left_join_as_struct(
        pages,
        parse_host_and_path(F.col("url")),
        materialize_and_cleanup(compute_verdicts),
    )
    output_cols = ("host", "path", "rule", "verdict", "template", "purity")
    return pages.withColumns(
        {name: F.col(struct_col)[name] for name in output_cols}
    ).drop(struct_col)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `verdict` (`allow` or `block`) and the columns that explain it to `pages` (`url`).

    The longest matching rule takes precedence and is reported in `rule`; see `match_url_rules`. Any other page is
    blocked if its `template` is rejected based on the `purity` learned from the `is_bad` labels; see `judge_addresses`.

    Null URLs and URLs without `://` have an empty host and path and are treated as a single URL. Pages with the same
    host and path, including duplicate rows, share a verdict, and empty input returns no rows. URLs of any length or
    depth are evaluated in full. `pages` is scanned twice, and only the columns selected downstream are shuffled.
    """
    return _with_verdicts(
        pages, rules, partial(judge_addresses, pages, is_bad, settings)
    )


def filter_frontier(
    links: DataFrame,
    fetched: DataFrame,
    rules: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add verdicts to the crawl frontier `links` (`url`) like `filter_urls`, using the `is_bad` labels of `fetched`.

    The links help detect variable segments but contribute no labels, so a link on an unlabelled host or branch is
    allowed unless a rule blocks it. Malformed URLs, duplicate rows and empty input are handled as in `filter_urls`.
    """
    all_urls = fetched.select("url", is_bad.alias("is_bad")).unionByName(
        links.select("url"), allowMissingColumns=True
    )
    return _with_verdicts(
        links, rules, partial(judge_addresses, all_urls, F.col("is_bad"), settings)
    )


def filter_by_tree(links: DataFrame, tree: PathTree, rules: DataFrame) -> DataFrame:
    """Add verdicts to `links` (`url`) like `filter_urls`, using a learned `tree` without reading its training pages.

    A segment that is not in the tree falls back to its node's wildcard. A link that matches no template, such as one
    on a new host, has a null `template` and `purity` and is allowed unless a rule blocks it. Links are classified
    independently, so results do not depend on batching, and the training pages get the same results as from
    `filter_urls`. Malformed URLs, duplicate rows and empty input are also handled the same way.
    """
    return _with_verdicts(links, rules, partial(_classify_by_tree, links, tree))


def summarize_blocked_templates(classified: DataFrame) -> DataFrame:
    """Summarize pages blocked without a rule, for review: `purity`, `pages` and `example` per `host` and `template`.

    Every row counts as a page, and the example is the lexicographically smallest path. Counts are partially
    aggregated before the shuffle.
    """
    blocked = classified.filter(F.col("rule").isNull() & (F.col("verdict") == BLOCK))
    templates = blocked.groupBy("host", "template", "purity")
    return templates.agg(F.count("*").alias("pages"), F.min("path").alias("example"))
