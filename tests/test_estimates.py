"""Tests that compare models with held-out data or direct solutions, and sketches with exact aggregates."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cardlake.duckdb_sql import load_sql
from cardlake.models import (
    ask_price,
    forecast,
    grade_values,
    match_classifier,
    queries,
    trend_clusters,
)
from cardlake.plans.asks import queries as asks
from cardlake.plans.asks import sketches
from cardlake.plans.catalog.history import to_quotes
from cardlake.plans.listings.queries import load_match_cards, load_scored_titles
from cardlake.plans.listings.titles import rate_titles
from cardlake.sources.inputs import read_input
from cardlake.tables import CARD_MASTER, MATCH_REVIEWS, RAW_LISTINGS, STAGED_PRICES
from tests.building import (
    card,
    make_date,
    create_table_df,
    make_listing,
    price,
    create_df,
)
from tests.comparing import assert_rows, connect

ASKS_DDL = """card_id string, listing_id string, ingestion_date date, ask double, grade_value int,
    condition_label string, is_latest boolean"""


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(getattr(request, "param", "small_tables"))


parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small_tables", "awkward_tables"], indirect=True
)


@pytest.fixture
def select(data_dir):
    with connect(data_dir) as connection:
        yield lambda sql: connection.execute(sql).df()


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def test_grade_values_match_full_least_squares(spark):
    rng = random.Random(2)
    card_ids = list("abcdefgh")
    grades = [0, 9, 10, 99]
    samples = [(card_id, None, 1.0) for card_id in card_ids] + [("a", 9, 1e8)]
    samples += [
        (rng.choice(card_ids), rng.choice([None, *grades]), rng.lognormvariate(3, 2))
        for _ in range(150)
    ]
    design_matrix = [
        [card_id == c for c in card_ids] + [grade == g for g in grades]
        for card_id, grade, _ in samples
    ]
    solution = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([ask for *_, ask in samples]), rcond=None
    )[0]
    factors = dict(zip([*card_ids, *grades], np.exp(solution).tolist())) | {None: 1.0}

    rows = [
        (card_id, "x", make_date(0), ask, grade, "", True)
        for card_id, grade, ask in [*samples, ("graded only", 9, 5.0)]
    ]
    result_df = grade_values.fit_grade_values(
        create_df(spark, ASKS_DDL, [*rows, ("a", "x", make_date(0), 7.0, 3, "", False)])
    )
    expected = {
        (c, "UNGRADED" if g is None else f"PSA_{g}", factors[c], factors[g])
        for c, g, _ in samples
    }
    assert_rows(result_df.drop("listing_count"), expected)


def test_classifier_generalizes_to_held_out_reviews(spark, lake, data_dir):
    reviews_df, raw_df = (
        read_input(spark, data_dir, table) for table in (MATCH_REVIEWS, RAW_LISTINGS)
    )
    cards_df = load_match_cards(spark, data_dir)
    model, metrics = match_classifier.train_classifier(
        lake, reviews_df, raw_df, cards_df
    )

    loaded_model = match_classifier.load_classifier(lake)
    scores_df = match_classifier.score_titles(
        loaded_model, load_scored_titles(spark, data_dir)
    )
    held_out_df = reviews_df.where("review_id % 5 = 0 AND is_match IS NOT NULL").fillna(
        {"title": ""}
    )
    eval_pdf = held_out_df.join(scores_df, ["card_id", "title"]).toPandas()
    positive_scores, negative_scores = (
        eval_pdf.match_probability[eval_pdf.is_match == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    accuracy = (eval_pdf.predicted_match == eval_pdf.is_match).mean()
    assert auc >= 0.9 and accuracy >= 0.87
    assert (metrics.reviews, metrics.area_under_roc, metrics.accuracy) == pytest.approx(
        (len(eval_pdf), auc, accuracy)
    )

    flipped_labels_df = reviews_df.withColumn(
        "is_match", col("is_match") != (col("review_id") % 5 == 0)
    )
    retrained_model, _ = match_classifier.train_classifier(
        lake, flipped_labels_df, raw_df, cards_df
    )
    assert np.allclose(
        retrained_model.stages[-1].coefficients.toArray(),
        model.stages[-1].coefficients.toArray(),
        atol=1e-6,
    )


def test_classifier_learns_keyword_not_covered_by_rules(spark, lake):
    labeled_titles = [
        ("Emberwing 4/102", True),
        ("Emberwing 4/102 keychain", False),
        (None, False),
    ] * 7
    labeled_titles += [
        ("Emberwing 4/102", False),
        ("Emberwing 4/102 keychain", None),
        *[("unlisted keychain", True)] * 50,
    ]
    reviews = [
        {"review_id": n, "card_id": "c1", "title": title, "is_match": is_match}
        for n, (title, is_match) in enumerate(labeled_titles)
    ]
    expected = {"Emberwing 4/102": True, "Emberwing 4/102 keychain": False, "": False}
    expected |= {
        "4/102 EMBERWING 😀 mint": True,
        "KEYCHAIN! Emberwing 4/102 mint": False,
    }
    raw_df = create_table_df(
        spark,
        RAW_LISTINGS,
        [make_listing("x", title=title or None) for title in expected],
    )
    cards_df = create_table_df(spark, CARD_MASTER, [card("c1", card_number="4/102")])
    model, _ = match_classifier.train_classifier(
        lake, create_table_df(spark, MATCH_REVIEWS, reviews), raw_df, cards_df
    )
    scores_df = match_classifier.score_titles(model, rate_titles(raw_df, cards_df))
    assert_rows(scores_df.select("title", "predicted_match"), expected.items())


def test_ask_model_beats_median_baseline_on_new_listings(spark, data_dir, select):
    predictions_pdf = queries.ask_price_model(spark, data_dir).toPandas()
    asks_pdf = select(load_sql("daily_asks"))
    train_pdf = asks_pdf[
        asks_pdf.ingestion_date <= asks_pdf.ingestion_date.max() - pd.Timedelta(days=7)
    ]
    new_listings_pdf = asks_pdf[
        ~asks_pdf.listing_id.isin(train_pdf.listing_id)
    ].sort_values("ingestion_date")
    key_columns = ["card_id", "listing_id"]
    assert (
        predictions_pdf.set_index(key_columns).ask.to_dict()
        == new_listings_pdf.groupby(key_columns).ask.first().to_dict()
    )
    baseline = predictions_pdf.card_id.map(
        train_pdf.groupby("card_id").ask.median()
    ).fillna(train_pdf.ask.median())
    assert mean_absolute_log_error(
        predictions_pdf.predicted_ask, predictions_pdf.ask
    ) <= 0.85 * mean_absolute_log_error(baseline, predictions_pdf.ask)


def test_ask_model_holds_out_last_week_and_handles_unseen_categories(spark, lake):
    def run_backtest(recent_price):
        rows = [
            ("a", f"old{n}", make_date(0), 10.0 + n, None, "used", True)
            for n in range(3)
        ]
        rows += [
            (c, f"new{c}{g}", make_date(7), recent_price, g, "used", True)
            for c in ("a", "unseen")
            for g in (None, 42)
        ]
        quotes_df = to_quotes(
            create_table_df(
                spark, STAGED_PRICES, [price("a", 11), price("a", recent_price, 1)]
            )
        )
        report = ask_price.backtest_new_listings(
            lake, create_df(spark, ASKS_DDL, rows), quotes_df
        )
        assert (report.rows, report.baseline_error) == pytest.approx(
            (4, mean_absolute_log_error(11, np.array(recent_price)))
        )
        return lake.read(ask_price.PREDICTED_ASKS).select("predicted_ask")

    for recent_price in (5.0, 5000.0):
        assert_rows(run_backtest(recent_price), [(11.0,)] * 4)


def test_forecast_beats_last_price_baseline(spark, data_dir, select):
    forecast_df = queries.price_forecast(spark, data_dir)
    expected_pdf = select(
        f"""SELECT card_id, price_type, arg_max(market_price, price_date) FILTER (price_date < target) AS last_price,
            max(market_price) FILTER (price_date = target) AS actual_price
        FROM (SELECT *, max(price_date) OVER () AS target FROM ({load_sql("variant_prices")}) WHERE market_price > 0)
        GROUP BY card_id, price_type HAVING last_price IS NOT NULL"""
    )
    assert_rows(
        forecast_df.select(*expected_pdf.columns),
        expected_pdf.replace(np.nan, None).values.tolist(),
    )
    eval_pdf = forecast_df.dropna().toPandas()
    baseline_error = mean_absolute_log_error(eval_pdf.last_price, eval_pdf.actual_price)
    assert (
        mean_absolute_log_error(eval_pdf.predicted_price, eval_pdf.actual_price)
        <= 0.9 * baseline_error
    )


def test_forecast_follows_trend_and_ignores_spikes_and_target_date(spark):
    rows = [price("rising", 1.1**week, 7 * week) for week in range(8)] + [
        price("rising", 900, 56)
    ]
    rows += [
        price("spiked", market, 7 * week)
        for week, market in enumerate([4, 4, 4, 0, 40])
    ] + [price("once", 3)]
    forecast_df = forecast.forecast_prices(
        to_quotes(create_table_df(spark, STAGED_PRICES, rows)), make_date(56)
    )
    assert_rows(
        forecast_df.select("card_id", "predicted_price"),
        [("rising", 1.1**8), ("spiked", 4.0), ("once", 3.0)],
    )


def test_trend_clusters_have_low_inertia_and_correct_distances(spark, data_dir, select):
    clusters_pdf = (
        queries.price_trend_clusters(spark, data_dir)
        .toPandas()
        .set_index("card_id")
        .sort_index()
    )
    quotes_pdf = select("SELECT * FROM staged_prices WHERE market > 0")
    prices_pdf = quotes_pdf.pivot_table("market", "card_id", "ingestion_date", "max")
    prices_pdf = prices_pdf[2 * prices_pdf.count(axis=1) >= prices_pdf.shape[1]]
    trends_pdf = (
        np.log(prices_pdf.div(prices_pdf.median(axis=1), axis=0))
        .clip(-0.5, 0.5)
        .ffill(axis=1)
        .bfill(axis=1)
    )
    assert clusters_pdf.observed_count.to_dict() == prices_pdf.count(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    centroids_pdf = trends_pdf.groupby(clusters_pdf.cluster_id).transform("mean")
    assert np.allclose(
        clusters_pdf.squared_distance, ((trends_pdf - centroids_pdf) ** 2).sum(axis=1)
    )
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.3 * ((trends_pdf - trends_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_warns_when_not_converged(spark, small_tables):
    with pytest.warns(RuntimeWarning, match="not settled"):
        trend_clusters.cluster_trends(
            to_quotes(read_input(spark, small_tables, STAGED_PRICES)), max_passes=1
        )


def test_clustering_is_scale_invariant(spark):
    rows = [
        price(f"c{scale}", scale * base_price, day)
        for scale in (1, 4, 64)
        for day, base_price in enumerate([1, 1, 8])
    ]
    clusters_df = trend_clusters.cluster_trends(
        to_quotes(create_table_df(spark, STAGED_PRICES, rows))
    )
    assert_rows(clusters_df.select("cluster_id", "squared_distance"), [(0, 0.0)] * 3)


@parametrize_datasets
def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, select):
    prices_pdf = select(
        f"""SELECT card_id AS card, set_id AS "set", '' AS "all", price_value
        FROM ({load_sql("snapshot_history")}) JOIN ({load_sql("card_master")}) USING (card_id)
        WHERE currency = 'USD' AND price_value IS NOT NULL"""
    )
    groups = {
        (level, key): group.price_value
        for level in ("card", "set", "all")
        for key, group in prices_pdf.groupby(level)
    }
    estimates = asks.approx_market_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(prices)) for key, prices in groups.items()
    )
    for row in estimates:
        prices = groups[row[:2]]
        for name, quantile in sketches.PRICE_QUANTILES.items():
            assert (prices < row[name]).sum() <= (quantile + 0.002) * len(prices) + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.002) * len(prices) - 1


@parametrize_datasets
def test_approx_distinct_listings_are_within_tolerance(spark, data_dir, select):
    listings_pdf = select(
        f"""SELECT set_id, price_date, listing_id FROM raw_listings JOIN ({load_sql("card_master")}) USING (card_id)
        WHERE listing_id IS NOT NULL"""
    )
    expected = {}
    for (set_id, week), group in listings_pdf.groupby(["set_id", "price_date"]):
        cumulative_ids = listings_pdf.listing_id[
            (listings_pdf.set_id == set_id) & (listings_pdf.price_date <= week)
        ]
        counts = group.listing_id.nunique(), cumulative_ids.nunique()
        expected[set_id, week.date(), len(group)] = pytest.approx(counts, rel=0.04)
    assert {
        row[:3]: row[3:]
        for row in asks.approx_distinct_listings(spark, data_dir).collect()
    } == expected


def test_distinct_counts_are_approximate_for_large_sets_and_exact_for_tiny_sets(spark):
    def create_weekly_listings_df(day, first_id):
        ids_df = spark.range(first_id, first_id + 150_000)
        return ids_df.select(lit("a"), lit(make_date(day)), col("id").cast("string"))

    large_set_df = create_weekly_listings_df(0, 0).union(
        create_weekly_listings_df(7, 70_000)
    )
    edge_case_rows = [
        ("b", make_date(0), ""),
        ("b", make_date(0), ""),
        ("b", make_date(0), None),
        ("b", make_date(7), "x"),
        ("ghost", make_date(7), "x"),
    ]
    raw_df = create_df(
        spark, "card_id string, price_date date, listing_id string", edge_case_rows
    ).union(large_set_df)
    cards_df = create_df(
        spark, "card_id string, set_id string", [("a", "large"), ("b", "tiny")]
    )
    estimates = {
        row[:2]: row[2:]
        for row in sketches.estimate_distinct_listings(raw_df, cards_df).collect()
    }
    assert estimates == {
        ("large", make_date(0)): pytest.approx((150_000, 150_000, 150_000), rel=0.04),
        ("large", make_date(7)): pytest.approx((150_000, 150_000, 220_000), rel=0.04),
        ("tiny", make_date(0)): (2, 1, 1),
        ("tiny", make_date(7)): (1, 1, 2),
    }
