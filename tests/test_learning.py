"""Tests for the ML models: invariants on edge-case data, and accuracy on held-out sales against simple baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mostrador import Model
from mostrador.entities import LINES, ORDERS
from mostrador.learning.categories import category_fill, predict_categories
from mostrador.learning.forecast import compute_seasonal_factors, demand_forecast
from mostrador.learning.propensity import cancellation_model, repurchase_model
from mostrador.learning.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
    recommend,
)
from mostrador.learning.segments import customer_clusters, k_means, product_communities
from mostrador.operators.frames import create_local_df
from mostrador.sources.raw import RawTables
from tests.compare import query_model, collect_sorted_rows

CUTOFF = "(SELECT max(fecha) - 90 FROM sales)"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    """Check invariants on both datasets, but accuracy only on the large one, as the edge-case data has no signal."""
    return request.getfixturevalue(request.param)


def area_under_curve(scores, labels):
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def build_model_with_override(spark, data_dir, entity, order_ids, field, value):
    """Return a `Model` with one raw field overwritten for the given orders."""
    raw = RawTables(spark, data_dir)
    override_col = F.when(
        F.col("order_id").try_cast("bigint").isin(order_ids), value
    ).otherwise(F.col(field))
    return Model(
        lambda requested: (
            raw.read(requested).withColumn(field, override_col)
            if requested is entity
            else raw.read(requested)
        )
    )


def test_customer_clusters_are_compact_and_converged(spark, data_dir):
    query = """SELECT customer_key, (SELECT max(fecha) FROM sales) - max(fecha), count(DISTINCT order_id),
                          sum(monto_total)
                   FROM sales GROUP BY customer_key ORDER BY 1"""
    rows = collect_sorted_rows(customer_clusters(spark, data_dir))
    assert [row[:4] for row in rows] == query_model(data_dir, query)
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((points - points[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert distances[clusters, range(len(rows))].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_k_means_finds_rare_points_among_many_duplicates(spark, distinct_points):
    points_df = spark.range(3000).selectExpr(
        f"array(if(id < {distinct_points}, pow(30, id), 1D), 0D) AS point"
    )
    assignments = collect_sorted_rows(
        k_means(points_df, 5).selectExpr("point[0]", "cluster").distinct()
    )
    assert len(assignments) == distinct_points
    assert {cluster for _, cluster in assignments} == set(
        range(min(distinct_points, 5))
    )


def test_product_communities_align_with_subcategories(spark, data_dir, large_dir):
    subcategories = dict(
        query_model(data_dir, "SELECT DISTINCT product_key, subcategoria FROM sales")
    )
    rows = collect_sorted_rows(product_communities(spark, data_dir))
    members = defaultdict(list)
    for key, community, *_ in rows:
        members[community].append(key)
    assert [key for key, *_ in rows] == sorted(subcategories)
    assert all(
        (community_id, size) == (min(members[community_id]), len(members[community_id]))
        for _, community_id, size, _ in rows
    )
    if data_dir == large_dir:
        groups = [
            [subcategories[key] for key in keys]
            for keys in members.values()
            if len(keys) >= 20
        ]
        assert len(groups) <= 2 * len(set(subcategories.values()))
        assert sum(
            Counter(group).most_common(1)[0][1] for group in groups
        ) >= 0.7 * len(rows)


def test_recommendations_match_brute_force_ranking(spark):
    rng = np.random.default_rng(6)
    purchases = {
        (buyer, int(key))
        for buyer in range(40)
        for key in rng.zipf(1.3, rng.integers(1, 15)) % 60
    }
    products = {key for _, key in purchases}
    purchases |= {(100, key) for key in products} | {
        (101, key) for key in sorted(products)[3:]
    }
    subcategories = {key: [None, "a", "b", "c"][key % 4] for key in products}
    product_counts = Counter(key for _, key in purchases)
    subcategory_counts = Counter(subcategories[key] for _, key in purchases)
    affinity_counts = Counter((buyer, subcategories[key]) for buyer, key in purchases)

    def get_top_products(buyer):
        def score(key):
            return product_counts[key] * (
                affinity_counts[buyer, subcategories[key]]
                / subcategory_counts[subcategories[key]]
                + PRIOR_PURCHASES / len(purchases)
            )

        return sorted(
            (key for key in products if (buyer, key) not in purchases),
            key=lambda key: (-score(key), key),
        )[:10]

    schema = "customer_key bigint, product_key bigint, subcategoria string"
    actual_df = recommend(
        create_local_df(
            spark,
            [(buyer, key, subcategories[key]) for buyer, key in purchases],
            schema,
        ),
        10,
    )
    customers = sorted({buyer for buyer, _ in purchases})
    assert collect_sorted_rows(actual_df) == [
        (buyer, rank, key)
        for buyer in customers
        for rank, key in enumerate(get_top_products(buyer), 1)
    ]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir, large_dir
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    query = f"SELECT customer_key, product_key, fecha <= {CUTOFF} FROM sales"
    for buyer, key, is_train in query_model(data_dir, query):
        (train_purchases if is_train else test_purchases)[buyer].add(key)
    popularity = Counter(key for keys in train_purchases.values() for key in keys)
    for buyer, _, key in collect_sorted_rows(product_recommendations(spark, data_dir)):
        recommendations[buyer].append(key)
    for buyer, purchased in train_purchases.items():
        assert (
            len(set(recommendations[buyer]) - purchased)
            == len(recommendations[buyer])
            == min(10, len(popularity) - len(purchased))
        )
    assert (
        recommendations.keys() == train_purchases.keys()
        and set().union(*recommendations.values()) <= popularity.keys()
    )
    if data_dir == large_dir:
        ranking = sorted(popularity, key=lambda key: (-popularity[key], key))
        hits = sum(
            not test_purchases[buyer].isdisjoint(recommendations[buyer])
            for buyer in train_purchases
        )
        baseline_hits = sum(
            not test_purchases[buyer].isdisjoint(
                islice((key for key in ranking if key not in purchased), 10)
            )
            for buyer, purchased in train_purchases.items()
        )
        assert hits >= 1.05 * baseline_hits


def test_forecast_beats_recent_mean_baseline(spark, data_dir, large_dir):
    query = "SELECT categoria, (SELECT max(fecha) FROM sales) - fecha, fecha, sum(cantidad) FROM sales GROUP BY ALL"
    daily_sales = query_model(data_dir, query)
    actual_units = {
        (category, day): units
        for category, age_days, day, units in daily_sales
        if age_days < 28
    }
    recent_means = Counter()
    for category, age_days, _, units in daily_sales:
        if age_days >= 28:
            recent_means[category] += units / 28 if age_days < 56 else 0
    rows = collect_sorted_rows(demand_forecast(spark, data_dir))
    assert Counter(category for category, *_ in rows) == dict.fromkeys(recent_means, 28)
    assert all(
        units == actual_units.get((category, day), 0) and 0 <= predicted < np.inf
        for category, day, units, predicted in rows
    )
    if data_dir == large_dir:
        baseline_error = sum(
            abs(units - recent_means[category]) for category, _, units, _ in rows
        )
        assert (
            sum(abs(units - predicted) for *_, units, predicted in rows)
            <= 0.95 * baseline_error
        )


def test_seasonal_factors_ramp_up_smoothly_with_history_length():
    # A year ago, sales were 50% higher during the four-week forecast horizon and the ten days after it.
    history = np.ones(500)
    history[-364:-326] = 1.5
    midpoint_factors = [
        compute_seasonal_factors(history[-days:])[14] for days in range(360, 470)
    ]
    assert midpoint_factors[0] == pytest.approx(1, abs=0.01) and midpoint_factors[
        -1
    ] == pytest.approx(1.5, abs=0.02)
    assert np.abs(np.diff(midpoint_factors)).max() < 0.01


def test_forecast_does_not_leak_holdout_quantities(spark, sample_dir):
    query = "SELECT DISTINCT order_id FROM sales WHERE fecha > (SELECT max(fecha) - 28 FROM sales)"
    holdout_ids = [key for (key,) in query_model(sample_dir, query)]
    model = build_model_with_override(
        spark, sample_dir, LINES, holdout_ids, "cantidad", "77"
    )
    original, modified = (
        collect_sorted_rows(demand_forecast(spark, source).drop("actual_units"))
        for source in (sample_dir, model)
    )
    assert original == modified


ORDER_OUTCOMES_SQL = """SELECT order_id, canal_venta, estado_pedido = 'cancelado', fecha_pedido > max(fecha_pedido) OVER () - 90
             FROM current_orders WHERE fecha_pedido IS NOT NULL AND estado_pedido != 'en_proceso' ORDER BY 1"""


def test_cancellation_model_beats_channel_baseline_auc(spark, data_dir, large_dir):
    orders = query_model(data_dir, ORDER_OUTCOMES_SQL)
    holdout_orders = [row for row in orders if row[3]]
    order_ids, labels, scores = zip(
        *collect_sorted_rows(cancellation_model(spark, data_dir)), strict=True
    )
    assert list(zip(order_ids, labels, strict=True)) == [
        (key, cancelled) for key, _, cancelled, _ in holdout_orders
    ]
    assert 0 <= min(scores) <= max(scores) <= 1
    if data_dir == large_dir:
        labels_by_channel = defaultdict(list)
        for _, channel, cancelled, is_holdout in orders:
            labels_by_channel[channel] += [] if is_holdout else [cancelled]
        cancellation_rates = {
            channel: np.mean(train_labels or [0])
            for channel, train_labels in labels_by_channel.items()
        }
        baseline_auc = area_under_curve(
            [cancellation_rates[channel] for _, channel, *_ in holdout_orders], labels
        )
        assert area_under_curve(scores, labels) >= baseline_auc + 0.02


def test_cancellation_model_does_not_leak_holdout_labels(spark, sample_dir):
    holdout_ids = [
        key
        for key, *_, is_holdout in query_model(sample_dir, ORDER_OUTCOMES_SQL)
        if is_holdout
    ]
    flipped_status = F.when(
        F.col("estado_pedido") == "completado", "cancelado"
    ).otherwise(F.col("estado_pedido"))
    model = build_model_with_override(
        spark, sample_dir, ORDERS, holdout_ids, "estado_pedido", flipped_status
    )
    original_df, modified_df = (
        cancellation_model(spark, source).drop("cancelled")
        for source in (sample_dir, model)
    )
    assert dict(collect_sorted_rows(modified_df)) == pytest.approx(
        dict(collect_sorted_rows(original_df)), abs=1e-4
    )


def test_repurchase_model_matches_recency_auc_and_beats_constant_baseline(
    spark, data_dir, large_dir
):
    query = f"""SELECT customer_key, {CUTOFF} - max(fecha) FILTER (fecha <= {CUTOFF}), max(fecha) > {CUTOFF}
                    FROM sales GROUP BY customer_key HAVING min(fecha) <= {CUTOFF} ORDER BY 1"""
    rows = collect_sorted_rows(repurchase_model(spark, data_dir))
    assert [row[:3] for row in rows] == query_model(data_dir, query)
    _, recency, labels, scores = map(np.array, zip(*rows, strict=True))
    assert 0 <= scores.min() <= scores.max() <= 1
    if data_dir == large_dir:
        assert (
            area_under_curve(scores, labels)
            >= area_under_curve(-recency, labels) - 0.03
        )
        assert ((scores - labels) ** 2).mean() < labels.var()


def test_category_fill_imputes_nulls_and_meets_accuracy_threshold(
    spark, awkward_dir, data_root
):
    for data_dir, min_accuracy in [(awkward_dir, 0), (str(data_root / "sf0.01"), 0.7)]:
        rows = collect_sorted_rows(category_fill(spark, data_dir))
        products = query_model(
            data_dir, "SELECT product_id, categoria FROM current_products ORDER BY 1"
        )
        assert [row[:2] for row in rows] == products
        labels = {stored for _, stored, *_ in rows} - {None}
        assert all(predicted in labels for _, _, predicted, _ in rows)
        assert all(
            filled == (predicted if stored is None else stored)
            for _, stored, predicted, filled in rows
        )
        assert (
            np.mean(
                [
                    stored == predicted
                    for _, stored, predicted, _ in rows
                    if stored is not None
                ]
            )
            >= min_accuracy
        )


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        ([("Taza", "Hogar"), (None, None)], [None, "Hogar"]),
        ([("Taza", "Hogar"), ("Red", "Deporte")], ["Deporte", "Hogar"]),
        (
            [
                ("TAZA", "Rara"),
                ("taza", "Hogar"),
                ("Taza", "Hogar"),
                *[("Red", "Deporte")] * 3,
            ],
            ["Hogar"] * 3 + ["Deporte"] * 3,
        ),
    ],
)
def test_category_prediction_excludes_each_products_own_label(
    spark, products, expected
):
    schema = "product_id int, nombre_producto string, categoria string, proveedor string, precio_unitario double"
    products_df = create_local_df(
        spark,
        [(key, *product, None, 3.0**key) for key, product in enumerate(products)],
        schema,
    )
    assert [
        predicted
        for *_, predicted in collect_sorted_rows(predict_categories(products_df))
    ] == expected
