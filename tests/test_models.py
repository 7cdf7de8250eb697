"""Test model accuracy on held-out data."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.models import queries, recommendations
from ordermill.models.demand import forecast_weekday_units
from ordermill.plans.settings import read_settings
from ordermill.schemas import ORDER_ITEMS, ORDERS, SHOP_TABLES
from tests.comparison import connect_duckdb, collect_sorted_rows, fetch_sql_rows
from tests.shops import SMALL_SHOP, create_dataframe, write_tables

NEXT_QUARTER_REVENUE_SQL = """
    SELECT customer_id, sum(line_total)::DOUBLE FROM ${valid_lines}
    WHERE order_date BETWEEN '2024-10-01' AND '2024-12-31' GROUP BY ALL
"""


@pytest.fixture
def run(spark, larger_shop, tmp_path):
    """Provide a function that runs a model query and returns its result and quality report."""

    def run_model(query):
        result = query(spark, larger_shop, str(tmp_path)).toPandas()
        return result, next(map(read_settings, tmp_path.glob("*_quality.json")), None)

    return run_model


def copy_shop_with_overrides(source, folder, **sql_overrides):
    """Copy the shop dataset, replacing the given tables with SQL query results."""
    Path(folder).mkdir()
    with connect_duckdb(source) as connection:
        for table in SHOP_TABLES:
            relation = connection.sql(
                sql_overrides.get(table.name, f"FROM {table.name}")
            )
            relation.write_parquet(f"{folder}/{table.name}.parquet")
    return str(folder)


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_segments_form_compact_clusters(run):
    customers, _ = run(queries.customer_segments)
    features = np.log(
        customers[["recency_days", "total_orders", "total_revenue"]] + [1, 0, 1]
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids.values]
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=0) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.segment, customers.index].sum()
        <= 0.35 * (features**2).values.sum()
    )


@pytest.mark.parametrize("quantities", [[1], [1, 1, 1], [1, 9], [1, 1, 9, 9, 50]])
def test_fewer_distinct_points_than_clusters_get_one_segment_each(
    spark, tmp_path, quantities
):
    tables = {
        ORDERS: [(n, n, date(2024, 5, 1), "shipped") for n in range(len(quantities))],
        ORDER_ITEMS: [(n, n, 10, quantity) for n, quantity in enumerate(quantities)],
    }
    segments_df = queries.customer_segments(
        spark, write_tables(tmp_path, SMALL_SHOP | tables)
    )
    segment_revenues = collect_sorted_rows(
        segments_df.select("segment", "total_revenue").distinct()
    )
    assert [segment for segment, _ in segment_revenues] == list(
        range(len(set(quantities)))
    )


def test_repeat_purchase_model_beats_recency_baseline(run, larger_shop):
    customers, report = run(queries.repeat_purchase_model)
    labels = customers.customer_id.isin(
        dict(fetch_sql_rows(larger_shop, NEXT_QUARTER_REVENUE_SQL))
    )
    assert report["model_auc"] == pytest.approx(
        compute_roc_auc(customers.probability, labels)
    )
    assert report["baseline_auc"] == pytest.approx(
        compute_roc_auc(-customers.recency_days, labels)
    )
    assert report["model_auc"] > report["baseline_auc"]
    assert customers.probability.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_revenue_forecast_beats_last_quarter_baseline(run, larger_shop):
    customers, report = run(queries.customer_value_forecast)
    actual = customers.customer_id.map(
        dict(fetch_sql_rows(larger_shop, NEXT_QUARTER_REVENUE_SQL))
    ).fillna(0)
    assert report["model_mae"] == pytest.approx(
        (customers.predicted_revenue - actual).abs().mean()
    )
    assert report["model_mae"] < (customers.last_quarter_revenue - actual).abs().mean()
    assert customers.predicted_revenue.sum() == pytest.approx(actual.sum(), rel=0.3)
    assert customers.predicted_revenue.min() > 0


def test_cancellation_risk_beats_customer_cancellation_rate_baseline(run, larger_shop):
    orders, report = run(queries.cancellation_risk)
    holdout_sql = "SELECT order_id, status = 'cancelled' FROM shop_orders WHERE order_date > '2024-09-30'"
    outcomes = dict(fetch_sql_rows(larger_shop, holdout_sql))
    labels = orders.order_id.map(outcomes)
    assert sorted(orders.order_id) == sorted(outcomes)
    assert report["model_auc"] == pytest.approx(
        compute_roc_auc(orders.probability, labels)
    )
    assert report["model_auc"] > report["baseline_auc"]
    assert orders.probability.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_demand_forecast_beats_mean_baseline(run, larger_shop):
    forecast, report = run(queries.category_demand_forecast)
    daily_units_sql = (
        "SELECT (category, order_date), sum(quantity) FROM ${valid_lines} GROUP BY ALL"
    )
    daily_units = dict(fetch_sql_rows(larger_shop, daily_units_sql))
    keys = zip(forecast.category, forecast.forecast_date)
    actual = pd.Series([daily_units.get(key, 0) for key in keys])
    absolute_error = (forecast.predicted_units - actual).abs().sum()
    assert set(forecast.groupby("category").size()) == {28}
    assert report["model_absolute_error"] == pytest.approx(absolute_error)
    assert absolute_error < (forecast.baseline_units - actual).abs().sum()


def test_demand_forecast_captures_seasonality_and_is_robust_to_spikes():
    units = {
        age: (20 if age % 7 else 40) * (3 if age % 364 >= 336 else 1)
        for age in range(1456)
    }
    assert forecast_weekday_units(units) == pytest.approx([120] + [60] * 6, rel=0.01)
    assert forecast_weekday_units(units | {3: 2000}) == pytest.approx(
        [120] + [60] * 6, rel=0.12
    )


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    run, larger_shop
):
    recommended, report = run(queries.product_recommendations)
    top_k_sql = """
        WITH history AS (
            SELECT DISTINCT customer_id, product_id, category FROM ${valid_lines}
            WHERE order_date <= '2024-09-30'
        ),
        popularity AS (
            SELECT product_id, category, count(*) / sum(count(*)) OVER () AS overall,
                   count(*) / sum(count(*)) OVER (PARTITION BY category) AS in_category
            FROM history GROUP BY product_id, category
        ),
        tastes AS (SELECT customer_id, category, count(*) AS bought FROM history GROUP BY ALL)
        SELECT customer_id, product_id
        FROM (FROM (SELECT DISTINCT customer_id FROM history), popularity)
        ANTI JOIN history USING (customer_id, product_id)
        LEFT JOIN tastes USING (customer_id, category)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY SCORE DESC, product_id) <= 10
    """
    score_expr = "10 * overall + coalesce(bought, 0) * in_category"
    expected = set(fetch_sql_rows(larger_shop, top_k_sql.replace("SCORE", score_expr)))
    baseline = set(fetch_sql_rows(larger_shop, top_k_sql.replace("SCORE", "overall")))
    holdout_sql = "SELECT customer_id, product_id FROM ${valid_lines} WHERE order_date > '2024-09-30'"
    purchases = set(fetch_sql_rows(larger_shop, holdout_sql))
    assert set(zip(recommended.customer_id, recommended.product_id)) == expected
    assert report == {
        "model_hits": len(expected & purchases),
        "baseline_hits": len(baseline & purchases),
    }
    assert report["model_hits"] > 1.2 * report["baseline_hits"]


def test_candidate_pruning_preserves_top_k_recommendations(spark, store):
    purchases = {n: range(n, 330, n + 2) for n in range(1, 30)} | {
        0: range(300),
        None: range(9),
    }
    rows = [
        (customer_id, n, str(n % 7))
        for customer_id, products in purchases.items()
        for n in products
    ]
    history_df = create_dataframe(
        spark, rows, "customer_id bigint, product_id bigint, category string"
    )
    store.replace("shelves", recommendations._fit_group_rankings(history_df))
    rankings_df = store.read("shelves")
    store.replace(
        "kept", recommendations._generate_candidates(history_df, rankings_df, 3)
    )
    store.replace(
        "every",
        recommendations._generate_distributed_candidates(history_df, rankings_df, 3),
    )
    pruned_df = store.read("kept")
    unpruned_df = store.read("every")
    counts = pruned_df.where("customer_id > 0").groupBy("customer_id").count().collect()
    assert len(counts) == 29 and max(count for _, count in counts) <= 6
    for score in map(F.col, ("score", "prior")):
        expected = collect_sorted_rows(
            recommendations._top_k_per_customer(unpruned_df, score, 3)
        )
        assert (
            len(expected) == 93
            and collect_sorted_rows(
                recommendations._top_k_per_customer(pruned_df, score, 3)
            )
            == expected
        )


def test_category_model_accuracy_on_held_out_products(run, larger_shop):
    products, report = run(queries.product_category_model)
    holdout_sql = "SELECT product_id, category FROM products WHERE product_id % 5 = 0"
    actual = products.product_id.map(
        dict(fetch_sql_rows(larger_shop, holdout_sql))
    ).dropna()
    assert (products.predicted_category[actual.index] == actual).mean() >= 0.75
    assert report["accuracy"] >= 0.75
    assert products.predicted_category.notna().all()


def test_injected_anomalies_are_detected_with_correct_signal(
    spark, sample_shop, tmp_path
):
    # Four synthetic customers, each anomalous on one signal. One has 3,000 orders, the rest 30.
    anomalies_sql = """
        (SELECT -who AS customer_id, -10000 * who - n AS order_id, who
         FROM range(1, 5) AS people (who), range(3000) AS orders (n) WHERE n < 30 OR who = 1)
    """
    source = copy_shop_with_overrides(
        sample_shop,
        tmp_path / "shop",
        shop_orders=f"""FROM shop_orders UNION ALL
            SELECT order_id, customer_id, DATE '2020-01-01', if(who = 4, 'cancelled', 'completed')
            FROM {anomalies_sql}""",
        order_items=f"""FROM order_items UNION ALL
            SELECT 100 * order_id - line, order_id, 1, if(who = 3, 80, 1)
            FROM {anomalies_sql}, range(40) AS lines (line) WHERE line < 2 OR who = 2""",
    )
    scores = (
        queries.customer_anomaly_scores(spark, source)
        .toPandas()
        .set_index("customer_id")
    )
    signals = [
        "orders_per_month",
        "lines_per_order",
        "units_per_line",
        "cancelled_share",
    ]
    assert list(scores.main_signal.loc[[-1, -2, -3, -4]]) == signals
    assert scores.is_anomaly.loc[[-1, -2, -3, -4]].all()
    assert scores.is_anomaly.mean() < 0.06


def test_anomaly_score_increases_with_quantity_and_is_zero_for_refunds(spark, tmp_path):
    quantities = [100, 5000, -100, *[1] * 60]
    tables = {
        ORDERS: [
            (n, 10 + n, date(2024, 5, 1), "shipped") for n in range(len(quantities))
        ],
        ORDER_ITEMS: [(n, n, 10, quantity) for n, quantity in enumerate(quantities)],
    }
    scores_df = queries.customer_anomaly_scores(
        spark, write_tables(tmp_path, SMALL_SHOP | tables)
    )
    large, huge, refund = first_rows = sorted(scores_df.collect())[:3]
    assert [row.units_per_line for row in first_rows] == quantities[:3]
    assert huge.anomaly_score > large.anomaly_score > refund.anomaly_score == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.repeat_purchase_model,
        queries.customer_value_forecast,
        queries.cancellation_risk,
        queries.product_recommendations,
        queries.category_demand_forecast,
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_shop, tmp_path, query
):
    cutoff = "2024-11-30" if query is queries.category_demand_forecast else "2024-09-30"
    status_expr = f"if(order_date > '{cutoff}', 'cancelled', status) AS status"
    modified_shop = copy_shop_with_overrides(
        sample_shop,
        tmp_path / "shop",
        shop_orders=f"SELECT * REPLACE ({status_expr}) FROM shop_orders",
    )
    assert collect_sorted_rows(query(spark, modified_shop)) == collect_sorted_rows(
        query(spark, sample_shop)
    )
