"""Rules against a plain search, and path templates on sites that are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mostrador.llm.queries import URL_RULES, url_verdicts
from mostrador.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    match_url_rules,
    create_rules_df,
)
from mostrador.llm.url_templates import (
    PathTree,
    summarize_blocked_templates,
    filter_by_tree,
    filter_frontier,
    filter_urls,
    learn_path_tree,
    is_junk_page,
)
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, to_sorted_tuples, random_text

PAGE_SCHEMA = "url string, is_bad boolean"


def reference_rule_match(url: str | None, rules: tuple[UrlRule, ...]) -> tuple:
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matches,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    return host, path, best and best.host + best.path, best and best.verdict


def reference_templates(
    path_labels: dict[str, bool | None], node: str = "", depth: int = 0
) -> dict[str, str]:
    """Recursively map one host's paths to templates using the default settings. Assumes no path is the bare root."""
    segments = {
        path: re.sub("[0-9]+", "{n}", path).split("/")[1 + depth :]
        for path in path_labels
    }
    support = Counter(remaining[0] for remaining in segments.values())
    branches = defaultdict(list)
    for path, (segment, *_) in segments.items():
        branches[segment if support[segment] >= 3 else "*"].append(path)

    def get_labels(names: list[str]) -> list[bool]:
        return [
            path_labels[path]
            for name in names
            for path in branches[name]
            if path_labels[path] is not None
        ]

    def have_similar_rates(left: list[bool], right: list[bool]) -> bool:
        pooled_rate = sum(left + right) / len(left + right)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(left) + 1 / len(right))
        )
        return (
            abs(sum(left) / len(left) - sum(right) / len(right))
            <= 3 * std_error + 1e-12
        )

    bins = defaultdict(list)
    groups = []
    templates = {}
    for name in branches:
        bins[
            20 * sum(labels) // len(labels) if (labels := get_labels([name])) else -1
        ].append(name)
    for _, names in sorted(bins.items()):
        if (
            groups
            and get_labels(groups[-1])
            and have_similar_rates(get_labels(groups[-1]), get_labels(names))
        ):
            groups[-1] += names
        else:
            groups.append(names)
    for names in groups:
        merged = (
            "*"
            if "*" in names
            else names[0] if len(names) == 1 else f"{{{min(names)},+{len(names) - 1}}}"
        )
        child, paths = f"{node}/{merged}", [
            path for name in names for path in branches[name]
        ]
        deeper_paths = {
            path: path_labels[path] for path in paths if len(segments[path]) > 1
        }
        is_mixed = len(set(get_labels(names))) > 1
        templates |= dict.fromkeys(paths, child)
        templates |= (
            reference_templates(deeper_paths, child, depth + 1)
            if is_mixed
            else dict.fromkeys(deeper_paths, f"{child}/**")
        )
    return templates


def random_slug(seed: int) -> str:
    return random_text(seed, 3).replace(" ", "-")


def test_longest_rule_takes_precedence_and_malformed_urls_get_a_verdict(spark):
    rules = (
        *URL_RULES,
        UrlRule("tie.io", "", ALLOW),
        UrlRule("tie.io", "", BLOCK),
        UrlRule("io", "/abc", ALLOW),
    )
    hosts = [
        "net",
        "Example.NET",
        "a.b.example.net",
        "notexample.net",
        "magnet",
        "a.net:80",
        "İ.ORG",
        "tie.io",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/fr/1?q=/de/#x",
        "?/en/",
        "#/en/",
        "/abc",
        "/en/\nhttp://x.org/fr/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        urls[3],
        f"x://{'a.' * 50_000}example.com/de/{'b/' * 50_000}",
    ]
    verdicts_df = filter_urls(
        create_local_df(spark, zip(urls), "url string"),
        create_rules_df(spark, rules),
        F.lit(None),
    )
    expected = (
        (url, *match_fields, verdict or ALLOW)
        for url in urls
        for *match_fields, verdict in [reference_rule_match(url, rules)]
    )
    assert to_sorted_tuples(
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_sorted_tuples(expected)
    with pytest.raises(ValueError, match="verdict"):
        match_url_rules(
            verdicts_df, create_rules_df(spark, [UrlRule("net", "/", "deny")])
        )


def test_templates_merge_similar_branches_and_classify_unlabelled_pages(spark):
    rng = random.Random(0)
    pages = []
    ground_truth = {}
    for i in range(3000):
        # Tag pages are junk on one host but not on the other. Labels have 5% noise.
        host = rng.choice(["shop", "shop", "wiki"])
        language = rng.choice(["de", "en", "es", "fr"])
        section = rng.choice(["news", "guide", "tag", "search"])
        name = {"news": f"{i}.html", "search": uuid.UUID(int=rng.getrandbits(128))}.get(
            section, random_slug(i)
        )
        url = f"https://{host}.example/{language}/{section}/{name}"
        ground_truth[url] = host == "shop" and section in ("tag", "search")
        pages.append(
            (url, ground_truth[url] != (rng.random() < 0.05) if i % 3 == 0 else None)
        )
    # One bad page is not enough evidence to block, however often it was fetched. Explicit rules override any evidence.
    pages += [("https://once.example/a", True)] * 2000 + [
        ("https://shop.example/en/tag/kept", True)
    ]
    rules_df = create_rules_df(spark, [UrlRule("shop.example", "/en/tag/kept", ALLOW)])
    rows = filter_urls(
        create_local_df(spark, pages, PAGE_SCHEMA), rules_df, F.col("is_bad")
    ).collect()

    assert len(rows) == len(pages) and all(
        (row.verdict == BLOCK) == ground_truth.get(row.url, False) for row in rows
    )
    assert {row.template for row in rows if row.host == "shop.example"} == {
        "/{de,+3}/{guide,+1}/*",
        "/{de,+3}/{search,+1}/*",
    }
    labels = {row.url: row.is_bad for row in rows if row.is_bad is not None}
    junk_rows = [
        row
        for row in rows
        if row.template == "/{de,+3}/{search,+1}/*" and row.url in labels
    ]
    purity = (
        sum(row.is_bad for row in junk_rows)
        + 4 * (sum(labels.values()) + 1) / (len(labels) + 2)
    ) / (len(junk_rows) + 4)
    assert junk_rows[0].purity == pytest.approx(purity)


def test_prunes_pure_and_unlabelled_branches_and_finds_deep_splits(spark):
    deep_prefix = "/x" * 9
    prefix_labels = [
        ("/docs/a/b", False),
        ("/new", None),
        (f"{deep_prefix}/print", True),
        (f"{deep_prefix}/read", False),
    ]
    pages = [
        (f"http://a.example{prefix}/{i}", is_bad)
        for prefix, is_bad in prefix_labels
        for i in range(40)
    ]
    verdicts_df = filter_urls(
        create_local_df(spark, pages, PAGE_SCHEMA),
        create_rules_df(spark, []),
        F.col("is_bad"),
    )
    assert dict(verdicts_df.select("template", "verdict").distinct().collect()) == {
        "/docs/**": ALLOW,
        "/new/**": ALLOW,
        f"{deep_prefix}/print/{{n}}": BLOCK,
        f"{deep_prefix}/read/{{n}}": ALLOW,
    }


def random_sites() -> dict[str, dict[str, bool | None]]:
    """Generate synthetic sites as a mapping of host to path to label."""
    rng, sites = random.Random(1), defaultdict(dict)
    for i in range(4000):
        host = f"site{int(rng.random() ** 2 * 12)}.example"
        segments = rng.choices(
            ["a", "b", "c", "d", f"p{i}", random_slug(i)], k=rng.randint(1, 4)
        )
        junk_rate = random.Random(f"{host}{segments[:2]}").choice([0, 0, 0.3, 0.9, 1])
        is_labelled = segments[0] != "d" and rng.random() < 0.7
        sites[host]["/" + "/".join(segments)] = (
            rng.random() < junk_rate if is_labelled else None
        )
    return sites


def test_filter_frontier_matches_reference_on_random_sites(spark):
    sites = random_sites()
    labels = {
        f"http://{host}{path}": label
        for host, path_labels in sites.items()
        for path, label in path_labels.items()
    }
    fetched = {url: label for url, label in labels.items() if label is not None}
    prior = (sum(fetched.values()) + 1) / (len(fetched) + 2)
    expected = {}
    for host, path_labels in sites.items():
        templates = reference_templates(path_labels)
        counts = Counter(
            (template, path_labels[path]) for path, template in templates.items()
        )
        for path, template in templates.items():
            num_bad = counts[template, True]
            num_good = counts[template, False]
            purity = (num_bad + 4 * prior) / (num_bad + num_good + 4)
            expected[host, path] = (
                template,
                pytest.approx(purity),
                BLOCK if num_bad and purity >= 0.7 else ALLOW,
            )
    expected["", ""] = "/", pytest.approx(prior), ALLOW

    urls = 2 * [None, *(url for url in labels if url not in fetched)]
    links_df = create_local_df(spark, zip(urls), "url string").withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "is_bad"], F.lit("own"))
    )
    verdicts_df = filter_frontier(
        links_df,
        create_local_df(spark, fetched.items(), PAGE_SCHEMA),
        create_rules_df(spark, []),
        F.col("is_bad"),
    )
    rows = verdicts_df.collect()
    assert to_sorted_tuples(
        row[: len(links_df.columns)] for row in rows
    ) == to_sorted_tuples(links_df.collect())
    assert all(
        (row.template, row.purity, row.verdict) == expected[row.host, row.path]
        for row in rows
    )
    blocked_counts = Counter(
        (row.host, row.template) for row in rows if row.verdict == BLOCK
    )
    assert (
        blocked_counts
        and {
            row[:2]: row.pages
            for row in summarize_blocked_templates(verdicts_df).collect()
        }
        == blocked_counts
    )


def test_saved_tree_matches_reference_on_training_pages_and_applies_wildcards_to_unseen_urls(
    spark, tmp_path
):
    sites = random_sites()
    sites["shop"] = {
        f"/{section}/{random_slug(seed)}": section == "tag"
        for section in ("tag", "news")
        for seed in range(40)
    }
    sites["shop"] |= {f"/mixed/{random_slug(seed)}": False for seed in range(40)}
    sites["shop"] |= {f"/mixed/print/{i}": True for i in range(40)}
    pages = [
        (f"http://{host}{path}", label)
        for host, path_labels in sites.items()
        for path, label in path_labels.items()
    ]
    learned_tree = learn_path_tree(
        create_local_df(spark, [*pages, (None, None)], PAGE_SCHEMA), F.col("is_bad")
    )
    learned_tree.save(str(tmp_path / "path tree"))
    with pytest.raises(AnalysisException, match="already exists"):
        learned_tree.save(str(tmp_path / "path tree"))
    tree = PathTree.load(spark, str(tmp_path / "path tree"))
    assert tree.branches.filter("host = 'shop'").count() == 5

    expected = {
        "http://shop/tag/never/seen": ("/tag/**", BLOCK),
        "http://shop/tag/kept": ("/tag/**", ALLOW),
        "http://SHOP//mixed/print/123456?page=2": ("/mixed/print/**", BLOCK),
        "http://shop/mixed/never-seen": ("/mixed/*", ALLOW),
        "http://shop/tag": (None, ALLOW),
        "http://shop/": (None, ALLOW),
        f"http://shop/other/{'a/' * 50_000}": (None, ALLOW),
        "http://new.example/tag/a": (None, ALLOW),
        "http://blocked.example/a": (None, BLOCK),
        None: ("/", ALLOW),
    }
    prior = (sum(label is True for _, label in pages) + 1) / (
        sum(label is not None for _, label in pages) + 2
    )
    for host, path_labels in sites.items():
        templates = reference_templates(path_labels)
        counts = Counter(
            (template, path_labels[path]) for path, template in templates.items()
        )
        for path, template in templates.items():
            num_bad = counts[template, True]
            num_good = counts[template, False]
            is_blocked = (
                num_bad and (num_bad + 4 * prior) / (num_bad + num_good + 4) >= 0.7
            )
            expected[f"http://{host}{path}"] = template, BLOCK if is_blocked else ALLOW

    rules_df = create_rules_df(
        spark,
        [UrlRule("shop", "/tag/kept", ALLOW), UrlRule("blocked.example", "/", BLOCK)],
    )
    links_df = create_local_df(spark, zip(2 * list(expected)), "url string")
    links_df = links_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "node", "depth"], F.lit("own"))
    )
    rows = filter_by_tree(links_df, tree, rules_df).collect()
    assert to_sorted_tuples(
        row[: len(links_df.columns)] for row in rows
    ) == to_sorted_tuples(links_df.collect())
    assert all((row.template, row.verdict) == expected[row.url] for row in rows)
    assert all((row.template is None) == (row.purity is None) for row in rows)


def test_empty_tree_falls_back_to_rules_and_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], PAGE_SCHEMA)
    rules_df = create_rules_df(spark, URL_RULES)
    tree = learn_path_tree(empty_df, F.col("is_bad"))
    verdicts_df = filter_by_tree(
        create_local_df(spark, zip(["http://a.net/x", "http://a.io/x"]), "url string"),
        tree,
        rules_df,
    )
    assert dict(verdicts_df.select("host", "verdict").collect()) == {
        "a.net": BLOCK,
        "a.io": ALLOW,
    }
    assert filter_by_tree(empty_df, tree, rules_df).collect() == []


def test_weak_labels_use_only_visible_text(spark):
    pages = {
        "<script>a = {b: [1, 2]} || '</p>';</script><!-- $$$ --><p>Plain words &amp; 文字, in prose.</p>": False,
        "<p>Home | News | 24/7 | $$$</p>": True,
        "<html>\n<style>p{margin:0}</style> </html>": None,
        None: None,
    }
    labelled_df = create_local_df(spark, zip(pages), "html string").select(
        "html", is_junk_page(F.col("html"))
    )
    assert dict(labelled_df.collect()) == pages


def test_url_verdicts_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    urls = dict(
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    rows = url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        *match_fields, verdict = reference_rule_match(urls[row.page_id], URL_RULES)
        assert row[1:5] == (
            *match_fields,
            verdict or (BLOCK if row.purity >= 0.7 else ALLOW),
        )
