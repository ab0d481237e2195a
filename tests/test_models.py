"""Models outperform simple baselines on held-out data, with no data leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.domain import CATEGORIES
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs import models
from tallyhouse.models import (
    DEFAULT_CUTOFF,
    catalogue,
    forecast,
    outliers,
    outlook,
    recommendations,
    segments,
)
from tallyhouse.models.return_risk import return_risk_model
from tallyhouse.plans.affinity import product_communities, get_product_transitions
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    query_duckdb,
    collect_rows,
    get_sample_folder,
)

LINES_SQL = """(
    SELECT *, order_date < TIMESTAMP '2025-10-01' AS earlier,
           CAST(order_date AS DATE) - DATE '2025-10-01' AS day,
           coalesce(quantity * CAST(price AS DECIMAL(24, 2)), 0) AS revenue
    FROM store_orders JOIN store_products USING (product_id)
    WHERE order_date IS NOT NULL
)"""
NEXT_QUARTER_SQL = f"""
    SELECT customer_id, bool_or(day BETWEEN 0 AND 91) AS bought,
           CAST(sum(if(day BETWEEN 0 AND 91, revenue, 0)) AS DOUBLE) AS spend
    FROM {LINES_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(earlier)"""


def table(df):
    return df.toArrow().to_pandas()


def get_products_by_customer(folder, condition: str) -> dict[int, set[int]]:
    sql = f"SELECT customer_id, list(product_id) FROM {LINES_SQL} WHERE customer_id IS NOT NULL AND {condition} GROUP BY 1"
    return {
        customer: set(products)
        for customer, products in collect_rows(query_duckdb(folder, sql))
    }


def test_repeat_purchase_model_auc_and_calibration(spark, store):
    result = models.repeat_purchase_model(spark, store)
    assert_same_rows(
        result.select("customer_id", "bought"),
        query_duckdb(store, NEXT_QUARTER_SQL).drop_columns("spend"),
    )
    scored = table(result)
    assert scored.probability.between(0, 1).all()
    if len(scored) >= 300:
        positives = scored.bought.sum()
        negatives = (~scored.bought).sum()
        auc = (
            scored.probability.rank()[scored.bought].sum()
            - positives * (positives + 1) / 2
        ) / (positives * negatives)
        assert auc >= 0.75
        assert scored.probability.mean() == pytest.approx(scored.bought.mean(), abs=0.1)


def test_predicted_spend_beats_mean_baseline_and_approximates_total(spark, store):
    result = models.customer_value_model(spark, store)
    assert_same_rows(
        result.select("customer_id", "actual_spend"),
        query_duckdb(store, NEXT_QUARTER_SQL).drop_columns("bought"),
    )
    scored = table(result)
    predicted = scored.predicted_spend
    actual = scored.actual_spend
    assert (predicted >= 0).all() and np.isfinite(predicted).all()
    if len(scored) >= 1000:
        assert (predicted - actual).abs().mean() <= 0.8 * (
            actual.mean() - actual
        ).abs().mean()
        assert 0.5 <= predicted.sum() / actual.sum() <= 2


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 1.25), ("sf0.1", 0.8)])
def test_forecast_error_is_bounded_relative_to_trailing_mean_baseline(
    spark, size, allowed
):
    folder = get_sample_folder(size)
    sql = f"SELECT category, sum(if(day BETWEEN -28 AND -1, revenue, 0)) / 28.0 FROM {LINES_SQL} GROUP BY category"
    baseline = {
        category: float(mean)
        for category, mean in collect_rows(query_duckdb(folder, sql))
    }
    forecasts = table(models.category_revenue_forecast(spark, folder))
    error = (forecasts.forecast_revenue - forecasts.actual_revenue).abs().sum()
    assert (
        error
        <= allowed
        * (forecasts.category.map(baseline) - forecasts.actual_revenue).abs().sum()
    )


def test_forecast_covers_every_category_and_day(spark, store):
    sql = f"""
        SELECT category, DATE '2025-10-01' + CAST(range AS INTEGER), CAST(sum(if(day = range, revenue, 0)) AS DOUBLE)
        FROM {LINES_SQL}, range(28) WHERE category IS NOT NULL GROUP BY category, range HAVING bool_or(earlier)"""
    result = models.category_revenue_forecast(spark, store)
    assert_same_rows(result.drop("forecast_revenue"), query_duckdb(store, sql))
    assert table(result).forecast_revenue.between(0, 1e12).all()


@pytest.mark.parametrize("cutoff", [DEFAULT_CUTOFF, date(2024, 7, 1)], ids=str)
def test_recommendations_are_complete_exclude_purchases_and_beat_popularity_baseline(
    spark, store, cutoff
):
    before_cutoff = f"order_date < DATE '{cutoff}'"
    past_purchases = get_products_by_customer(store, before_cutoff)
    future_purchases = get_products_by_customer(store, f"NOT {before_cutoff}")
    sql = f"""SELECT product_id FROM store_products LEFT JOIN {LINES_SQL} USING (product_id)
              GROUP BY product_id ORDER BY count(DISTINCT customer_id) FILTER ({before_cutoff}) DESC, product_id"""
    popularity_ranking = query_duckdb(store, sql)[0].to_pylist()
    result = table(models.product_recommendations(spark, store, cutoff=cutoff))
    recommendations_by_customer = (
        result.sort_values("position").groupby("customer_id").agg(list)
    )
    assert set(recommendations_by_customer.index) == past_purchases.keys()
    hits = baseline_hits = 0
    for customer, positions, recommended in recommendations_by_customer.itertuples():
        eligible = [
            product
            for product in popularity_ranking
            if product not in past_purchases[customer]
        ]
        assert positions == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(recommended)) == len(recommended) and set(recommended) <= set(
            eligible
        )
        hits += not future_purchases.get(customer, set()).isdisjoint(recommended)
        baseline_hits += not future_purchases.get(customer, set()).isdisjoint(
            eligible[:10]
        )
    assert len(future_purchases) < 500 or hits > baseline_hits


def test_small_catalogue_recommends_all_unpurchased_products(spark):
    products = make_df(
        spark,
        PRODUCTS,
        [(product, None, None, None, None, None) for product in (1, 2, 3, 4)],
    )
    purchases = [(1, 1), (1, 2), (1, 3), (2, 3)]
    orders = make_df(
        spark,
        ORDERS,
        [
            (order_id, *pair, 1, parse_ts("2025-01-01"))
            for order_id, pair in enumerate(purchases)
        ],
    )
    expected = [(1, 1, 4), (2, 1, 1), (2, 2, 2), (2, 3, 4)]
    assert_same_rows(
        recommendations.product_recommendations(orders, products), expected
    )


def test_recommendations_match_brute_force_scoring(spark, store):
    past_purchases = get_products_by_customer(store, "earlier")
    catalogue_ids = query_duckdb(store, "FROM store_products")[0].to_pylist()
    sql = f"""
        SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS later
        FROM (SELECT DISTINCT * FROM {LINES_SQL}) WHERE customer_id IS NOT NULL AND earlier QUALIFY later <> product_id"""
    neighbours = defaultdict(Counter)
    for source, target in collect_rows(query_duckdb(store, sql)):
        neighbours[source][target] += 1
        neighbours[target][source] += 1
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popularity = {
        product: int(buyer_counts[product] / buyer_counts.total() * 1e12)
        for product in catalogue_ids
    }
    rules = defaultdict(dict)
    for product, counts in neighbours.items():
        for neighbour, count in counts.items():
            gain = int(count / (counts.total() + 5) * 1e12) - popularity[neighbour]
            if count >= 3 and gain >= 0.015e12:
                rules[product][neighbour] = gain
    expected = []
    for customer, products in past_purchases.items():
        scores = Counter(popularity)
        for product in products:
            scores.update(
                {
                    neighbour: gain // len(products)
                    for neighbour, gain in rules[product].items()
                }
            )
        top_products = sorted(
            scores.keys() - products, key=lambda product: (-scores[product], product)
        )[:10]
        expected += [
            (customer, position, product)
            for position, product in enumerate(top_products, 1)
        ]
    assert any(rules.values())
    assert_same_rows(models.product_recommendations(spark, store), expected)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (outlook.repeat_purchase_model, "bought"),
        (outlook.customer_value_model, "actual_spend"),
        (forecast.category_revenue_forecast, "actual_revenue"),
        (recommendations.product_recommendations, ""),
    ],
)
def test_orders_on_or_after_cutoff_do_not_leak_into_predictions(spark, model, outcome):
    raw = RawFolder(spark, get_sample_folder("sf0.001"))

    def predict(orders):
        result = model(orders, raw.products).drop(outcome)
        return result.withColumns(
            {
                name: F.round(name, 5)
                for name, dtype in result.dtypes
                if dtype == "double"
            }
        )

    pre_cutoff_orders = raw.orders.where(
        col("order_date") < timestamp_ntz_literal(DEFAULT_CUTOFF)
    )
    assert_same_rows(predict(raw.orders), predict(pre_cutoff_orders))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, size):
    buyers = table(models.customer_segments(spark, get_sample_folder(size)))
    log_features = np.log1p(buyers[["recency_days", "frequency", "total_spend"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centers = scaled_features.groupby(buyers.segment).mean()
    assert (
        list(centers.index) == [0, 1, 2, 3, 4]
        and centers.total_spend.is_monotonic_increasing
    )
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centers.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers)), buyers.segment].sum()
        <= 0.35 * (scaled_features**2).to_numpy().sum()
    )


def test_segments_cover_buyers_with_positive_spend(spark, store):
    sql = f"""SELECT customer_id, 92 - max(day), count(*), CAST(sum(revenue) AS DOUBLE) FROM {LINES_SQL}
              WHERE customer_id IS NOT NULL AND day < 92 GROUP BY customer_id HAVING sum(revenue) > 0"""
    assert_same_rows(
        models.customer_segments(spark, store).drop("segment"), query_duckdb(store, sql)
    )


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [([2], [0]), ([2, 2, 2], [0, 0, 0]), ([5, 2, 2], [1, 0, 0])],
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    spark, quantities, expected
):
    orders = make_df(
        spark,
        ORDERS,
        [
            (i, i, 1, quantity, parse_ts("2025-01-01"))
            for i, quantity in enumerate(quantities)
        ],
    )
    result = segments.customer_segments(
        orders, make_df(spark, PRODUCTS, [(1, "thing", "Toys", 10.0, 1, 1.0)])
    )
    assert_same_rows(result.select("customer_id", "segment"), enumerate(expected))


def test_category_model_accuracy_on_held_out_products(spark, store):
    products = query_duckdb(
        store, "SELECT product_id, category FROM store_products"
    ).to_pandas()
    scored = products.merge(
        table(models.product_category_model(spark, store)), how="outer", validate="1:1"
    )
    is_labelled = scored.category.isin(CATEGORIES)
    assert (
        len(scored) == len(products)
        and scored.predicted_category.isin(CATEGORIES).all()
    )
    assert (scored.held_out == (is_labelled & (scored.product_id % 5 == 0))).all()
    if is_labelled.sum() >= 400:
        assert (scored.predicted_category == scored.category)[
            scored.held_out
        ].mean() >= 0.5


def test_category_model_excludes_holdout_from_training_and_ignores_name_case(spark):
    product_rows = [
        (1, "red kite", "Toys"),
        (2, "ripe plum", "Grocery"),
        (3, "PLUM", None),
        (4, "KITE", "toys"),
    ]
    product_rows += [(held_out_id, "kite", "Sports") for held_out_id in (5, 10, 15)]
    products = make_df(spark, PRODUCTS, [(*row, 9.0, 1, 1.0) for row in product_rows])
    predicted = dict(
        collect_rows(catalogue.product_category_model(products).drop("held_out"))
    )
    assert predicted == {
        1: "Toys",
        2: "Grocery",
        3: "Grocery",
        4: "Toys",
        5: "Toys",
        10: "Toys",
        15: "Toys",
    }


def test_demand_coefficients_are_null_for_constant_or_collinear_features(spark):
    features_by_category = {
        "one price": [(19.99, rating) for rating in (1.1, 2.0, 3.3, 4.0, 4.7)],
        "one rating": [(price, 3.3) for price in (5.0, 6.1, 7.0, 80.3, 900.0)],
        "in step": [(5.0 * 2**step, 1.1 + 0.7 * step) for step in range(5)],
        "too few": [(5.0, 1.0), (9.0, 4.0), (7.0, 2.0), (8.0, 2.0)],
    }
    rows = [
        (category, price, 1, rating)
        for category, features in features_by_category.items()
        for price, rating in features
    ]
    products = make_df(
        spark,
        PRODUCTS,
        [(product_id, "thing", *row) for product_id, row in enumerate(rows)],
    ).repartition(3)
    orders = make_df(spark, ORDERS, [(i, 1, i * i % 19, 1, None) for i in range(50)])
    expected = [
        (category, 5, None, None, None)
        for category in ("one price", "one rating", "in step")
    ]
    assert_same_rows(catalogue.product_demand_drivers(orders, products), expected)


def test_only_injected_outliers_are_flagged_as_unusual(spark):
    normal_orders = [
        (customer, 2, f"2025-01-{day + 1:02}")
        for customer in range(200)
        for day in range(1 + customer % 6)
    ]
    outlier_orders = [(500, 1, "2025-02-02")] * 400 + [
        (501, -1, "2025-02-02"),
        (501, 1, "2025-02-03"),
    ] * 30
    orders = [
        (order_id, customer, 1, quantity, parse_ts(day))
        for order_id, (customer, quantity, day) in enumerate(
            normal_orders + outlier_orders
        )
    ]
    scores = outliers.unusual_customer_scores(
        make_df(spark, ORDERS, orders),
        make_df(spark, PRODUCTS, [(1, "thing", "Toys", 10.0, 1, 1.0)]),
        make_df(
            spark,
            CUSTOMERS,
            [(customer, *[None] * 6) for customer in [*range(200), 500]],
        ),
    )
    assert scores.count() == 202
    flagged_df = scores.where("unusual").select(
        "customer_id", "known_account", "main_signal"
    )
    assert_same_rows(flagged_df, [(500, True, "busiest_day"), (501, False, "returns")])


def test_every_buyer_is_scored_with_features_matching_sql(spark, store):
    sql = """
        WITH lines AS (
            SELECT *, count(order_date) OVER (PARTITION BY customer_id, CAST(order_date AS DATE)) AS that_day
            FROM store_orders JOIN store_products USING (product_id) WHERE customer_id IS NOT NULL),
        accounts AS (
            SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS mailbox,
                   count(mailbox) OVER (PARTITION BY mailbox) AS users FROM store_customers)
        SELECT customer_id, count(users) > 0, count(*),
               CAST(coalesce(sum(quantity * CAST(price AS DECIMAL(24, 2))), 0) AS DOUBLE),
               count(DISTINCT CAST(order_date AS DATE)), max(that_day), count(*) FILTER (quantity > 5),
               count(*) FILTER (quantity < 0), greatest(max(users) - 1, 0)
        FROM lines LEFT JOIN accounts USING (customer_id) GROUP BY customer_id"""
    result = models.unusual_customer_scores(spark, store)
    assert_same_rows(
        result.drop("score", "main_signal", "unusual"), query_duckdb(store, sql)
    )
    scored = table(result)
    assert (scored.score >= 0).all() and scored.unusual[scored.line_count.idxmax()]


def test_return_risk_model_auc_and_calibration(spark, store):
    sql = f"""SELECT DISTINCT order_id, EXISTS (
                  FROM order_returns r WHERE r.order_id = o.order_id AND r.quantity > 0
                  AND return_date >= order_date AND return_date < order_date + INTERVAL 30 DAY)
              FROM {LINES_SQL} o WHERE quantity > 0 AND day BETWEEN 0 AND 91"""
    result = models.return_risk_model(spark, store)
    assert_same_rows(result.drop("probability"), query_duckdb(store, sql))
    scored = table(result)
    assert scored.probability.between(0, 1).all()
    if len(scored) >= 5000:
        positives = scored.returned.sum()
        negatives = (~scored.returned).sum()
        concordant_pairs = (
            scored.probability.rank()[scored.returned].sum()
            - positives * (positives + 1) / 2
        )
        assert concordant_pairs / (positives * negatives) >= 0.7
        assert scored.probability.mean() == pytest.approx(
            scored.returned.mean(), rel=0.3
        )


def test_future_returns_and_orders_do_not_leak_into_return_risk(spark):
    raw = RawFolder(spark, get_sample_folder("sf0.001"))
    end_ts = timestamp_ntz_literal(date(2025, 11, 1))

    def predict_risks(orders, returns) -> dict[int, float]:
        return dict(
            collect_rows(
                return_risk_model(orders, returns, raw.products).drop("returned")
            )
        )

    pre_cutoff_returns = raw.returns.where(
        col("return_date") < timestamp_ntz_literal(DEFAULT_CUTOFF)
    )
    partial_data_risks = predict_risks(
        raw.orders.where(col("order_date") < end_ts), pre_cutoff_returns
    )
    full_data_risks = predict_risks(raw.orders, raw.returns)
    assert partial_data_risks and partial_data_risks == pytest.approx(
        {order_id: full_data_risks[order_id] for order_id in partial_data_risks}
    )


def test_product_community_modularity_meets_category_baseline(spark, sample_store):
    raw = RawFolder(spark, sample_store)
    communities = table(product_communities(raw.orders, raw.products)).set_index(
        "product_id"
    )
    members = communities.reset_index().groupby("community_id").product_id
    assert (
        len(communities) == raw.products.count()
        and (members.min() == members.min().index).all()
    )
    assert (
        communities.community_id.map(members.size()) == communities.community_size
    ).all()
    edges = table(get_product_transitions(raw.orders, raw.products))

    def compute_modularity(groups) -> float:
        endpoint_groups = edges.apply(lambda product_ids: product_ids.map(groups))
        return (
            endpoint_groups.product_id == endpoint_groups.next_product_id
        ).mean() - (endpoint_groups.stack().value_counts(normalize=True) ** 2).sum()

    categories = table(raw.products).set_index("product_id").category.fillna("none")
    assert compute_modularity(communities.community_id) >= compute_modularity(
        categories
    )
