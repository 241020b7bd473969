"""Test generic operators against brute-force results, with settings that force multiple partitions."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from martlet.operators import joins
from martlet.operators.changes import with_change_type
from martlet.operators.dedupe import (
    KeyViolationError,
    count_keys,
    keep_first,
    keep_last,
    require_unique_keys,
)
from martlet.operators.frames import from_records
from martlet.operators.graph import find_component_roots, page_rank
from martlet.operators.joins import (
    semi_join,
    lookup_join,
    prefilter_by_keys,
    salted_lookup,
)
from martlet.operators.ordered import (
    SLICE_COLUMN,
    exact_quantiles,
    with_running_totals,
    slice_by_range,
)
from martlet.operators.pairs import find_frequent_pairs
from martlet.operators.sizing import find_hot_keys
from tests import brute_force
from tests.support import (
    LARGE_TABLE_CONF,
    get_final_plan,
    session_settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def like_large_tables(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


def create_df(spark, rows, schema: str):
    columns = [field.split()[0] for field in schema.split(",")]
    return from_records(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(5)


def create_skewed_df(spark, num_rows: int = 30_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(0, num_rows, 1, 8)
    return ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v")


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    rows = [("a", 5, None, 1), ("a", 9, "y", None), ("a", 7, "x", 2), ("A", 8, "z", 3)]
    df = create_df(spark, rows, "key STRING, row_pos BIGINT, text STRING, number INT")
    assert set(collect_tuples(keep_first(df, ["key"]))) == {rows[0], rows[3]}
    assert set(collect_tuples(keep_last(df, ["key"]))) == {rows[1], rows[3]}


def test_keep_first_deduplicates_before_shuffle(spark):
    plan = get_final_plan(keep_first(create_skewed_df(spark), ["key"], "v"))
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("keys", [[("a", 1), ("a", 1)], [("a", 1), ("a", None)]])
def test_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(KeyViolationError, match="things"):
        require_unique_keys(
            {
                "things": create_df(spark, keys, "a STRING, b INT"),
                "sound": create_skewed_df(spark).select("v"),
            }
        )


def test_key_uniqueness_is_checked_per_table(spark):
    ids_df = create_df(spark, [("a",), ("b",)], "id STRING")
    keys = {
        "one": ids_df,
        "other": ids_df,
        "pairs": ids_df.selectExpr("id", "1"),
        "empty": ids_df.limit(0),
    }
    require_unique_keys(keys)
    assert set(collect_tuples(count_keys(keys))) == {
        (name, 2, 2, 0) for name in ("one", "other", "pairs")
    }


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    skewed_df = create_skewed_df(spark)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("count").alias("copies"), F.max("v"))
    assert "skew=true" in get_final_plan(result_df)
    assert result_df.filter("key = 0").first().copies == 10_000


def test_salted_lookup_balances_partitions_without_aqe_skew_join(spark):
    skewed_df = create_skewed_df(spark)
    lookup_df = skewed_df.filter("key % 2 = 0").groupBy("key").count()
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = salted_lookup(
            skewed_df, lookup_df, "key", hot=[0, 1, -5], spread_by="v"
        )
        partition_sizes = Counter(
            collect_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 1.2 * partition_sizes.total() / len(
        partition_sizes
    )
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(skewed_df.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize(
    ("words", "most_rows"), [(2**21, 1_010), (128, 5_000), (1, 100_000)]
)
def test_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    filtered_rows = collect_tuples(prefilter_by_keys(df, keys_df, ["id"]))
    assert set(collect_tuples(keys_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most_rows
    assert sorted(
        collect_tuples(semi_join(df, keys_df.union(keys_df), ["id"]))
    ) == collect_tuples(keys_df)


def test_finds_hot_keys_by_sampling(spark):
    assert find_hot_keys(create_skewed_df(spark), "key", limit=2_000) == [0]
    assert not find_hot_keys(create_skewed_df(spark), "key", limit=50_000)
    assert not find_hot_keys(create_skewed_df(spark), F.nullifzero("key"), limit=2_000)


def test_change_detection_is_null_safe(spark):
    stored_df = create_df(
        spark, [(1, None), (2, None), (3, "x")], "key INT, value STRING"
    )
    incoming_df = create_df(
        spark, [(1, None), (2, "x"), (3, None), (4, None)], "key INT, value STRING"
    )
    changes_df = with_change_type(incoming_df, stored_df, ["key"], ["value"]).select(
        "key", "change_type"
    )
    assert dict(collect_tuples(changes_df)) == {
        1: "unchanged",
        2: "updated",
        3: "updated",
        4: "inserted",
    }


def test_running_totals_accumulate_across_range_slices(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabc"), position, rng.randint(-5, 9)) for position in range(400)
    ]
    df = create_df(spark, rows, "name STRING, place INT, value INT")
    sliced_df = slice_by_range(df, "name", "place")
    assert sliced_df.filter("name = 'a'").select(SLICE_COLUMN).distinct().count() > 2

    expected = []
    for name in "abc":
        group = [row for row in rows if row[0] == name]
        sums = list(accumulate(value for _, _, value in group))
        expected += [
            (name, row[1], running_total, sums[-1])
            for row, running_total in zip(group, sums)
        ]
    totals_df = with_running_totals(sliced_df, ["name"], ["place"], "value")
    assert (
        sorted(
            collect_tuples(
                totals_df.select("name", "place", "running_value", "total_value")
            )
        )
        == expected
    )


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(0, 90) for _ in range(size))
        for size in (1, 2, 10, 301)
    }
    counts = Counter(
        (size, value) for size, values in groups.items() for value in values
    )
    histogram_df = create_df(
        spark,
        [(*key, n) for key, n in counts.items()],
        "size INT, value INT, frequency INT",
    )
    fractions = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    assert sorted(
        collect_tuples(exact_quantiles(histogram_df, ["size"], "value", fractions))
    ) == [
        (
            size,
            *(
                values[math.ceil(size * fraction) - 1]
                for fraction in fractions.values()
            ),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_pair_counts_are_independent_of_block_size(spark, block_size):
    rng = random.Random(3)
    sizes = [60, 25, 25, 12, 12, *rng.choices(range(1, 7), k=60)]
    baskets = [set(rng.sample(range(70), size)) for size in sizes]
    baskets.append(baskets[1])
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_df(spark, basket_items, "basket INT, item INT"), block_size
    )
    expected = brute_force.count_frequent_pairs(baskets)
    assert sorted(collect_tuples(pairs_df)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_counts_large_basket_without_enumerating_all_pairs(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_df(
        spark, [(1, 5), (1, 6), (2, 6), (2, -1)], "basket BIGINT, item BIGINT"
    )
    assert collect_tuples(find_frequent_pairs(large_df.union(small_df))) == [(5, 6, 2)]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:400]
    hub = nodes[400:690]
    cycle = nodes[690:]
    edges = [*zip(chain, chain[1:]), *((hub[0], leaf) for leaf in hub)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (cycle[1], cycle[0])]
    roots_df = find_component_roots(create_df(spark, edges, "a INT, b INT"), "a", "b")
    components = brute_force.find_connected_components(nodes, edges)
    assert sorted(collect_tuples(roots_df)) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_page_rank_uses_edge_weights(spark):
    weights = {(1, 2): 5, (2, 3): 2, (1, 3): 3, (3, 4): 9, (7, 8): 2}
    edges_df = create_df(
        spark, [(*pair, w) for pair, w in weights.items()], "a INT, b INT, w INT"
    )
    expected = brute_force.page_rank(weights, iterations=7)
    actual = collect_tuples(
        page_rank(edges_df, "a", "b", "w", iterations=7, damping=0.85)
    )
    assert {
        node: pytest.approx((strength, score)) for node, strength, score in actual
    } == expected
