"""Test analyses that plain SQL cannot express against brute-force results or their guarantees."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from martlet.analytics import baskets, buyers, payments, sketches
from martlet.crosscheck import with_dependencies
from martlet.plans.star import DerivedStar, Star
from martlet.plans.tables import FACT
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_extracts,
    collect_records,
    run_duckdb,
)


@pytest.fixture(scope="module")
def items(folder) -> list[dict]:
    return run_reference_query("item_dataset", folder).to_pylist()


@pytest.fixture(scope="module")
def links(items) -> dict[tuple, int]:
    orders = brute_force.group_by_key(
        (item["order_id"], item["product_id"]) for item in items
    )
    return brute_force.count_frequent_pairs(orders.values())


def assert_proportional_allocation(allocations: list[dict], items: list[dict]) -> None:
    allocations_by_key = {
        (row["order_id"], row["order_item_id"]): row for row in allocations
    }
    assert len(allocations_by_key) == len(allocations) == len(items)
    orders = defaultdict(list)
    for item in items:
        orders[item["order_id"], item["payment_value"]].append(item)
    for (order_id, payment_total), order_items in orders.items():
        rows = [
            allocations_by_key[order_id, item["order_item_id"]] for item in order_items
        ]
        if payment_total is None:
            assert {(row["exact_share"], row["allocated_value"]) for row in rows} == {
                (None, None)
            }
            continue
        weights = [
            max((item["price"] or 0) + (item["freight_value"] or 0), 0)
            for item in order_items
        ]
        weights = weights if any(weights) else [1] * len(order_items)
        assert sum(row["allocated_value"] for row in rows) == payment_total
        payment_per_weight = Fraction(payment_total) / Fraction(sum(weights))
        for row, weight in zip(rows, weights):
            share = payment_per_weight * Fraction(weight)
            assert row["exact_share"] == pytest.approx(float(share), rel=1e-12)
            assert abs(Fraction(row["allocated_value"]) - share) < Fraction(1, 100)


def test_allocations_sum_to_payment_and_are_within_a_cent_of_exact_share(
    spark, folder, items
):
    assert_proportional_allocation(
        collect_records(payments.query_allocate_payments_to_items(spark, folder)), items
    )


def test_allocation_handles_large_free_and_refunded_orders(spark, tmp_path):
    prices = {
        "huge": [f"{i % 97}.13" for i in range(3_000)],
        "free": ["0", "-5", None],
        "refunded": ["1", "1", "1", "-2"],
        "dear": ["9999999999.99", "9999999999.98", "0.01"],
    }
    payment_totals = {
        "huge": "1234.56",
        "free": "1.00",
        "refunded": "-1.00",
        "dear": "9999999999.99",
    }
    extracts = create_extracts(
        spark,
        tmp_path,
        order_items=[
            {"order_id": order_id, "order_item_id": str(7 * i - 900), "price": price}
            for order_id, item_prices in prices.items()
            for i, price in enumerate(item_prices)
        ],
        payments=[
            {"order_id": order_id, "payment_value": value}
            for order_id, value in payment_totals.items()
        ],
    )
    star = DerivedStar(extracts)
    assert_proportional_allocation(
        collect_records(payments.allocate_payments(star)),
        collect_records(star.table(FACT)),
    )


def test_allocated_seller_revenue_sums_to_total_payments(spark, folder):
    sellers = collect_records(payments.query_allocated_revenue_by_seller(spark, folder))
    revenue_by_seller = defaultdict(int)
    for item in collect_records(
        payments.query_allocate_payments_to_items(spark, folder)
    ):
        revenue_by_seller[item["seller_id"]] += item["allocated_value"] or 0
    assert {
        row["seller_id"]: row["allocated_revenue"] or 0 for row in sellers
    } == revenue_by_seller
    (totals,) = run_reference_query("revenue_per_order", folder).to_pylist()
    assert sum(revenue_by_seller.values()) == totals["order_revenue"]
    assert (
        sum(row["reported_revenue"] or 0 for row in sellers) == totals["item_revenue"]
    )


def test_identity_resolution_matches_connected_components(spark, folder):
    sql = "-- uses: typed_customers\nFROM typed_customers WHERE customer_id IS NOT NULL"
    customers = run_duckdb(with_dependencies(sql), folder).to_pylist()
    edges = [
        (("record", row["customer_id"]), ("buyer", row["customer_unique_id"]))
        for row in customers
    ]
    nodes = {node for edge in edges for node in edge}
    components = brute_force.find_connected_components(
        nodes, (edge for edge in edges if edge[1][1] is not None)
    )
    expected = []
    for (node_type, node_id), component in components.items():
        if node_type == "record":
            ids = [
                member_id
                for member_type, member_id in component
                if member_type == "record"
            ]
            counts = {
                "customer_records": len(ids),
                "buyer_ids": len(component) - len(ids),
            }
            expected.append({"customer_id": node_id, "person_id": min(ids), **counts})
    assert_same_rows(
        collect_records(buyers.query_resolve_buyer_identities(spark, folder)), expected
    )


def test_product_groups_match_connected_components(spark, folder, items, links):
    products = {item["product_id"] for item in items} - {None}
    degrees = Counter(product for pair in links for product in pair)
    expected = [
        {
            "product_id": product,
            "group_id": min(component),
            "group_size": len(component),
            "linked_products": degrees[product],
        }
        for product, component in brute_force.find_connected_components(
            products, links
        ).items()
    ]
    assert_same_rows(
        collect_records(baskets.query_group_copurchased_products(spark, folder)),
        expected,
    )


def test_product_ranks_match_reference_pagerank(spark, folder, links):
    expected = [
        {"product_id": product, "link_weight": weight, "score": score}
        for product, (weight, score) in brute_force.page_rank(
            links, iterations=20
        ).items()
    ]
    assert_same_rows(
        collect_records(baskets.query_rank_copurchased_products(spark, folder)),
        expected,
    )


def test_frequent_category_sets_match_brute_force(spark, folder, items):
    orders = brute_force.group_by_key(
        (row["order_id"], row["product_category_name"]) for row in items
    )
    counts = Counter(
        subset
        for basket in orders.values()
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [
        {
            "categories": ",".join(subset),
            "set_size": len(subset),
            "orders": count,
            "support": count / len(orders),
        }
        for subset, count in counts.items()
        if count >= 2 and count * 1000 >= len(orders)
    ]
    assert_same_rows(
        collect_records(baskets.query_frequent_category_sets(spark, folder)), expected
    )


def assert_approx_distinct_counts(estimate: dict, items: list[dict]) -> None:
    assert estimate["items"] == len(items)
    for entity in ("order", "customer", "product"):
        exact_count = len({item[f"{entity}_id"] for item in items} - {None})
        assert abs(estimate[f"{entity}s"] - exact_count) <= max(2, 0.05 * exact_count)


def period_of(item: dict) -> str:
    return item["month"].isoformat()[:7] if item["month"] else "unknown"


def test_approx_distinct_counts_are_within_five_percent(spark, folder, items):
    estimates = collect_records(
        sketches.query_approx_monthly_distinct_counts(spark, folder)
    )
    assert sorted(row["period"] for row in estimates) == sorted(
        {"all", *map(period_of, items)}
    )
    for row in estimates:
        period_items = [
            item for item in items if row["period"] in ("all", period_of(item))
        ]
        assert_approx_distinct_counts(row, period_items)


def test_stored_sketches_merge_across_months(spark, folder, items, warehouse):
    sketches.publish_distinct_counts(Star.derived(spark, folder), warehouse)
    year_df = warehouse.read(sketches.SKETCH_TABLE).filter("period LIKE '2023%'")
    (year_estimate,) = collect_records(
        sketches.estimate_distinct_counts(year_df).filter("period = 'all'")
    )
    assert_approx_distinct_counts(
        year_estimate, [item for item in items if period_of(item).startswith("2023")]
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_by_score = defaultdict(list)
    for order in run_reference_query("order_dataset", folder).to_pylist():
        if order["payment_value"] is not None:
            values_by_score[order["review_score"]].append(order["payment_value"])
    quantiles = collect_records(
        sketches.query_approx_order_value_quantiles(spark, folder)
    )
    assert Counter(
        (row["review_score"], row["percentile"]) for row in quantiles
    ) == Counter(
        (score, percentile)
        for score in values_by_score
        for percentile in (25, 50, 75, 90, 99)
    )
    for row in quantiles:
        values, estimate = values_by_score[row["review_score"]], row["order_value"]
        assert row["orders"] == len(values)
        assert estimate in values
        upper_rank = sum(v <= estimate for v in values)
        lower_rank = sum(v < estimate for v in values)
        assert 100 * upper_rank >= (row["percentile"] - 0.5) * len(values)
        assert 100 * lower_rank <= (row["percentile"] + 0.5) * len(values)


def assert_best_sellers(estimates: list[dict], units: Counter) -> None:
    total = units.total()
    heavy_hitters = {
        product for product, count in units.items() if count * 1000 >= total
    }
    assert heavy_hitters and heavy_hitters <= {row["product_id"] for row in estimates}
    for row in estimates:
        assert row["total_units"] == total
        assert units[row["product_id"]] * 2000 >= total
        assert abs(row["estimated_units"] - units[row["product_id"]]) * 2000 <= total


def test_best_sellers_include_all_heavy_hitters(spark, folder, items):
    units = Counter(
        item["product_id"] for item in items if item["product_id"] is not None
    )
    assert_best_sellers(
        collect_records(sketches.query_approx_best_selling_products(spark, folder)),
        units,
    )


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    sold_products = [f"rare{i}" for i in range(150_000)]
    sold_products += [
        f"common{count}" for count in range(40, 400, 10) for _ in range(count)
    ]
    order_items = [
        {"order_id": str(i), "order_item_id": "1", "product_id": product}
        for i, product in enumerate(sold_products)
    ]
    star = DerivedStar(create_extracts(spark, tmp_path, order_items=order_items))
    assert_best_sellers(
        collect_records(sketches.best_selling_products(star)), Counter(sold_products)
    )
