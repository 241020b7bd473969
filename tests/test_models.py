"""Model tests: holdout accuracy, no data leakage, and valid output on dirty data."""

import math
import random
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martlet.models import forecast, predictions, recommendations, scoring, segments
from martlet.models.quality import quality_table_name
from martlet.plans.star import DerivedStar, Star
from martlet.sources.catalog import DELIVERED, PURCHASED
from martlet.sources.extracts import Extracts
from tests import brute_force
from tests.support import (
    run_reference_query,
    collect_records,
    collect_tuples,
    write_extracts,
)

CUTOFF = datetime(2023, 10, 1)
PREDICTIONS = {
    "low_probability": (predictions.query_predict_low_review, "order_dataset"),
    "predicted_days": (predictions.query_predict_delivery_days, "order_dataset"),
    "predicted_freight": (predictions.query_predict_item_freight, "item_dataset"),
}


def split_at_cutoff(name: str, folder: str) -> tuple[list[dict], list[dict]]:
    rows = [
        row for row in run_reference_query(name, folder).to_pylist() if row[PURCHASED]
    ]
    train_rows = [row for row in rows if row[PURCHASED] < CUTOFF]
    return train_rows, [row for row in rows if row[PURCHASED] >= CUTOFF]


def key_of(row: dict) -> tuple:
    return row["order_id"], row.get("order_item_id")


def get_model_report(warehouse, model_name: str) -> dict:
    (report,) = collect_records(warehouse.read(quality_table_name(model_name)))
    return report


def assert_beats_median_baseline(
    pairs: list[tuple], train_labels: list[float], max_ratio: float, report: dict
):
    labeled = [
        (predicted, float(actual)) for predicted, actual in pairs if actual is not None
    ]
    train_median = median(train_labels)
    mae = fmean(abs(predicted - actual) for predicted, actual in labeled)
    baseline_mae = fmean(abs(train_median - actual) for _, actual in labeled)
    assert mae <= max_ratio * baseline_mae
    expected = {
        "examples": len(labeled),
        "mean_absolute_error": mae,
        "baseline_error": baseline_mae,
    }
    assert report == pytest.approx(expected, rel=1e-9)


def area_under_roc(scored: list[dict]) -> float:
    positives = [row["low_probability"] for row in scored if row["is_low"]]
    negatives = sorted(
        row["low_probability"] for row in scored if row["is_low"] is False
    )
    return (
        fmean(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
        / len(negatives)
    )


def test_low_review_model_meets_auc_threshold(spark, large_folder, warehouse):
    scored = collect_records(
        predictions.predict_low_review(Star.derived(spark, large_folder), warehouse)
    )
    auc = area_under_roc(scored)
    assert auc >= 0.75
    assert get_model_report(warehouse, "low_review")["area_under_roc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_delivery_predictions_beat_median_baseline(spark, large_folder, warehouse):
    star = Star.derived(spark, large_folder)
    scored = collect_records(predictions.predict_delivery_days(star, warehouse))
    orders_with_items = set(
        run_reference_query("order_dataset", large_folder)["order_id"].to_pylist()
    )
    train_labels = [
        (row[DELIVERED] - row[PURCHASED]).total_seconds() / 86_400
        for row in split_at_cutoff("dim_orders_context", large_folder)[0]
        if row["order_id"] in orders_with_items
        and row[DELIVERED]
        and row[DELIVERED] >= row[PURCHASED]
    ]
    pairs = [(row["predicted_days"], row["actual_days"]) for row in scored]
    assert_beats_median_baseline(
        pairs, train_labels, 0.8, get_model_report(warehouse, "delivery_days")
    )


def test_freight_predictions_beat_median_baseline(spark, sample_folder, warehouse):
    star = Star.derived(spark, sample_folder)
    scored = collect_records(predictions.predict_item_freight(star, warehouse))
    train_rows, _ = split_at_cutoff("item_dataset", sample_folder)
    train_labels = [
        float(row["freight_value"])
        for row in train_rows
        if row["freight_value"] is not None
    ]
    pairs = [(row["predicted_freight"], row["freight_value"]) for row in scored]
    assert_beats_median_baseline(
        pairs, train_labels, 0.7, get_model_report(warehouse, "item_freight")
    )


@pytest.mark.parametrize(
    ("column", "table", "outcome"),
    [
        ("low_probability", "raw_reviews", {"review_score": "1"}),
        (
            "predicted_days",
            "raw_orders",
            {DELIVERED: "2030-01-01 00:00:00", "order_status": "x"},
        ),
        ("predicted_freight", "raw_order_items", {"freight_value": "999"}),
    ],
)
def test_predicts_every_holdout_row_without_target_leakage(
    spark, awkward_folder, tmp_path, column, table, outcome
):
    query, dataset = PREDICTIONS[column]
    _, holdout_rows = split_at_cutoff(dataset, awkward_folder)
    rows = collect_records(query(spark, awkward_folder))
    assert Counter(map(key_of, rows)) == Counter(map(key_of, holdout_rows))
    assert all(math.isfinite(row[column]) and row[column] >= 0 for row in rows)

    modified_dir = Path(shutil.copytree(awkward_folder, tmp_path / "altered"))
    source = pq.read_table(modified_dir / f"{table}.parquet")
    holdout_order_ids = {row["order_id"] for row in holdout_rows}
    modified_rows = [
        row | outcome if row["order_id"] in holdout_order_ids else row
        for row in source.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_rows, source.schema),
        modified_dir / f"{table}.parquet",
    )
    rescored = {
        key_of(row): row[column]
        for row in collect_records(query(spark, str(modified_dir)))
    }
    assert rescored == pytest.approx(
        {key_of(row): row[column] for row in rows}, rel=1e-9
    )


def test_stored_models_meet_holdout_accuracy_thresholds(spark, large_folder):
    scored = collect_records(scoring.query_score_new_orders(spark, large_folder))
    assert area_under_roc(scored) >= 0.75
    labeled = [row for row in scored if row["actual_days"] is not None]
    median_days = median(row["actual_days"] for row in labeled)
    mae = fmean(abs(row["predicted_days"] - row["actual_days"]) for row in labeled)
    assert mae <= 0.8 * fmean(abs(median_days - row["actual_days"]) for row in labeled)


def test_scoring_preserves_models_and_existing_predictions(
    spark, awkward_folder, warehouse
):
    extracts = Extracts.from_parquet(spark, awkward_folder)
    train_star = DerivedStar(extracts.before(date(2023, 7, 1)))
    full_star = DerivedStar(extracts)
    scoring.train_order_models(train_star, warehouse)
    model_tables = warehouse.snapshot().tables
    first_run, second_run, rerun = (
        collect_tuples(scoring.score_new_orders(star, warehouse))
        for star in (train_star, full_star, full_star)
    )
    assert set() < set(first_run) < set(second_run) == set(rerun)
    assert len({row[0] for row in rerun}) == len(rerun) and None not in sum(rerun, ())
    assert all(
        warehouse.snapshot().tables[name] == table
        for name, table in model_tables.items()
    )


def test_forecast_tracks_daily_totals(spark, large_folder, warehouse):
    rows = collect_records(
        forecast.forecast_daily_orders(Star.derived(spark, large_folder), warehouse)
    )
    daily_errors = Counter()
    for row in rows:
        daily_errors[row["forecast_date"]] += (
            row["forecast_orders"] - row["actual_orders"]
        )
    wape = sum(map(abs, daily_errors.values())) / sum(
        row["actual_orders"] for row in rows
    )
    assert wape <= 0.2
    assert get_model_report(warehouse, forecast.FORECAST_TABLE)[
        "error_share"
    ] == pytest.approx(wape)


def test_forecast_covers_four_weeks_for_each_state_with_history(spark, folder):
    actual_orders = Counter(
        (order["customer_state"], order[PURCHASED].date())
        for order in run_reference_query("order_dataset", folder).to_pylist()
        if order["customer_state"] and order[PURCHASED]
    )
    states = {state for state, day in actual_orders if day < forecast.DEFAULT_START}
    days = [date(2023, 12, day) for day in range(4, 32)]
    rows = collect_records(forecast.query_forecast_daily_orders(spark, folder))
    assert sorted(
        (r["customer_state"], r["forecast_date"], r["actual_orders"]) for r in rows
    ) == [
        (state, day, actual_orders[state, day])
        for state in sorted(states)
        for day in days
    ]
    assert all(0 <= row["forecast_orders"] < math.inf for row in rows)


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tmp_path
):
    start = forecast.DEFAULT_START.toordinal()
    history = range(start - 210, start)
    orders_per_day = {
        day: 2 if date.fromordinal(day).weekday() > 4 else 8 for day in history
    }
    orders_per_day |= {start - 10: 200, start + 3: 500}
    orders = [
        {
            "order_id": f"{day}-{n}",
            "customer_id": "c",
            PURCHASED: str(datetime.fromordinal(day)),
        }
        for day, count in orders_per_day.items()
        for n in range(count)
    ]
    folder = write_extracts(
        tmp_path,
        orders=orders,
        order_items=[
            {"order_id": order["order_id"], "order_item_id": "1"} for order in orders
        ],
        customers=[{"customer_id": "c", "customer_state": "AA"}],
    )
    for row in collect_records(forecast.query_forecast_daily_orders(spark, folder)):
        expected = 2 if row["forecast_date"].weekday() > 4 else 8
        assert row["forecast_orders"] == pytest.approx(expected, rel=0.06)


def test_recommendations_beat_popularity_baseline(spark, large_folder, warehouse):
    rows = collect_records(
        recommendations.recommend_products(Star.derived(spark, large_folder), warehouse)
    )
    train_purchases, holdout_purchases = (
        brute_force.group_by_key(
            (item["customer_unique_id"], item["product_id"]) for item in items
        )
        for items in split_at_cutoff("item_dataset", large_folder)
    )
    recommended = brute_force.group_by_key(
        (row["customer_unique_id"], row["product_id"]) for row in rows
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for buyer in train_purchases.keys() & holdout_purchases.keys():
        baseline = [
            p
            for p in popular[: 10 + len(train_purchases[buyer])]
            if p not in train_purchases[buyer]
        ][:10]
        hits += not holdout_purchases[buyer].isdisjoint(recommended[buyer])
        baseline_hits += not holdout_purchases[buyer].isdisjoint(baseline)
    assert hits > baseline_hits
    report = get_model_report(warehouse, recommendations.RECOMMENDATIONS_TABLE)
    assert report == {"hits": hits, "baseline_hits": baseline_hits}


def test_recommends_top_scoring_unpurchased_products(spark, folder):
    train_rows, _ = split_at_cutoff("item_dataset", folder)
    history = [item for item in train_rows if item["customer_unique_id"]]
    purchases = brute_force.group_by_key(
        (row["customer_unique_id"], row["product_id"]) for row in history
    )
    baskets = brute_force.group_by_key(
        (item["order_id"], item["product_id"]) for item in history
    )
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    total_purchases = buyer_counts.total()
    pair_weights = defaultdict(Counter)
    for (left, right), pair_count in brute_force.count_frequent_pairs(
        baskets.values()
    ).items():
        pair_weights[left][right] = pair_weights[right][left] = pair_count - 1

    rows_by_buyer = defaultdict(list)
    for row in collect_records(
        recommendations.query_recommend_products(spark, folder).orderBy("position")
    ):
        rows_by_buyer[row["customer_unique_id"]].append(row)
    assert rows_by_buyer.keys() <= purchases.keys()
    for buyer, products in purchases.items():
        scores = {
            product: count / total_purchases for product, count in buyer_counts.items()
        }
        for product in products:
            for target, count in pair_weights[product].items():
                confidence = count / (
                    pair_weights[product].total() + recommendations.CONFIDENCE_PRIOR
                )
                scores[target] += confidence / len(products)
        candidates = {
            product: score
            for product, score in scores.items()
            if product not in products
        }
        top_scores, rows = (
            sorted(candidates.values(), reverse=True)[:10],
            rows_by_buyer[buyer],
        )
        assert [row["position"] for row in rows] == list(range(1, len(top_scores) + 1))
        assert [row["score"] for row in rows] == pytest.approx(top_scores)
        assert [candidates.pop(row["product_id"]) for row in rows] == pytest.approx(
            top_scores
        )


def test_rule_search_depth_increases_only_when_needed(spark, monkeypatch):
    # Three best sellers have rules for all other products. Buyers 0 to 2 bought one, the rest two.
    rng, ranks = random.Random(1), range(1, 401)
    shares = {rank: 1e-4 / rank for rank in ranks}
    rules = {
        (source, rank): rng.random() / 400
        for source in (1, 2, 3)
        for rank in ranks
        if rank != source
    }
    baskets = [(1,), (2,), (3, 50), (1, 2), (1, 3), (2, 3)]
    buyers_by_round = []
    best_to_depth = recommendations._best_to_depth

    def spy_best_to_depth(purchases_df, *args):
        buyers_by_round.append(
            {buyer for buyer, _ in collect_tuples(purchases_df.select("buyer", "rank"))}
        )
        return best_to_depth(purchases_df, *args)

    monkeypatch.setattr(recommendations, "_best_to_depth", spy_best_to_depth)
    purchases = [
        (buyer, rank) for buyer, basket in enumerate(baskets) for rank in basket
    ]
    recommended_df = recommendations.recommend_by_rules(
        spark.createDataFrame(purchases, ["buyer", "rank"]),
        spark.createDataFrame(
            [(n, n, shares[n]) for n in ranks], ["item", "rank", "share"]
        ),
        spark.createDataFrame(
            [(*pair, value) for pair, value in rules.items()],
            ["rank", "target_rank", "confidence"],
        ),
        length=5,
    )
    actual = collect_tuples(recommended_df.orderBy("position").select("buyer", "item"))
    for buyer, basket in enumerate(baskets):
        scores = {
            n: shares[n] + fmean(rules.get((source, n), 0) for source in basket)
            for n in ranks
        }
        expected = sorted(set(ranks) - set(basket), key=scores.get, reverse=True)[:5]
        assert [item for buyer_id, item in actual if buyer_id == buyer] == expected
    assert buyers_by_round[1] == {3, 4, 5}


def test_segments_are_compact_in_standardized_feature_space(spark, folder, warehouse):
    rows = collect_records(
        segments.cluster_buyers(Star.derived(spark, folder), warehouse)
    )
    buyers = {
        row["customer_unique_id"]: row
        for row in run_reference_query("rfm_scores", folder).to_pylist()
    }
    assert sorted(row["customer_unique_id"] for row in rows) == sorted(buyers)
    feature_names = ("recency_days", "orders", "spend")
    features = [
        [float(buyers[row["customer_unique_id"]][name]) for name in feature_names]
        for row in rows
    ]
    log_features = np.log1p(np.maximum(features, 0))
    points = np.array(
        [[row["recency_z"], row["orders_z"], row["spend_z"]] for row in rows]
    )
    assert np.allclose(
        points, (log_features - log_features.mean(0)) / log_features.std(0)
    )

    labels = np.array([row["segment"] for row in rows])
    centres = collect_records(warehouse.read(segments.CENTRES_TABLE).orderBy("segment"))
    assert [centre["buyers"] for centre in centres] == [
        (labels == n).sum() for n in range(5)
    ]
    means = np.array(
        [[row["recency_z"], row["orders_z"], row["spend_z"]] for row in centres]
    )
    assert ((points - means[labels]) ** 2).sum() <= 0.42 * (points**2).sum()


def test_identical_buyers_share_one_segment(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        customers=[{"customer_id": name, "customer_unique_id": name} for name in "abc"],
        orders=[
            {"order_id": name, "customer_id": name, PURCHASED: str(CUTOFF)}
            for name in "abc"
        ],
        order_items=[{"order_id": name, "order_item_id": "1"} for name in "abc"],
    )
    rows = collect_records(
        segments.query_cluster_buyers(spark, folder).drop("customer_unique_id")
    )
    assert rows == [{"recency_z": 0, "orders_z": 0, "spend_z": 0, "segment": 0}] * 3
