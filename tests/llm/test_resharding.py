"""Tests for minimum-cost resharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import assume, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.llm.resharding import NO_SHARD, query_resharding, reshard
from martlet.llm.transfers import Arc, min_cost_flow, plan_transfers
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records

SHARDS = st.dictionaries(st.integers(0, 7), st.integers(0, 50))


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_min_cost_flow_reroutes_suboptimal_greedy_path():
    terminal_arcs = [
        Arc("s", "a", 1),
        Arc("s", "b", 1),
        Arc("x", "t", 1),
        Arc("y", "t", 1),
    ]
    transfer_arcs = [
        Arc("a", "x", 1, 1),
        Arc("a", "y", 1, 2),
        Arc("b", "x", 1, 2),
        Arc("b", "y", 1, 9),
    ]
    assert min_cost_flow(terminal_arcs + transfer_arcs, "s", "t") == [
        1,
        1,
        1,
        1,
        0,
        1,
        1,
        0,
    ]


@given(SHARDS, SHARDS)
def test_plan_moves_only_data_exceeding_shard_or_zone_capacity(sizes, capacities):
    assume(sum(sizes.values()) <= sum(capacities.values()))
    transfers = plan_transfers(
        sizes, capacities, {shard: shard % 2 for shard in range(8)}
    )
    outflow, inflow = Counter(), Counter()
    for old_shard, shard, size in transfers:
        outflow[old_shard] += size
        inflow[shard] += size
    assert outflow == Counter(sizes) and inflow <= Counter(capacities)

    for n_groups in (8, 2):
        excess = Counter()
        for shard in range(8):
            excess[shard % n_groups] += sizes.get(shard, 0) - capacities.get(shard, 0)
        assert (
            sum(
                size
                for source, target, size in transfers
                if (source - target) % n_groups
            )
            == (+excess).total()
        )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError):
        plan_transfers({0: 2}, {0: 1})


def test_sample_is_balanced_across_24_shards(spark, sample_folder):
    actual = collect_records(query_resharding(spark, sample_folder))
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_folder)
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(actual)
    sizes = [
        sum(row["size"] for row in actual if row["shard"] == shard)
        for shard in range(24)
    ]
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row["size"] for row in actual
    )


def test_rewrites_only_changed_shards(spark, tmp_path):
    docs = create_documents_df(spark, make_document_rows(["x" * 92] * 400)).withColumn(
        "shard", F.col("doc_id") % 4
    )
    capacities = {0: 10_000, 1: 7_000, 2: 10_000, 4: 13_000}
    result = reshard(docs, capacities, str(tmp_path / "new"), file_bytes=400)
    rows = collect_records(result.rows)

    assert result.rewritten == [1, 3, 4]
    assert sorted(path.name for path in tmp_path.glob("new/shard=*")) == [
        "shard=1",
        "shard=4",
    ]
    transfer_counts = Counter((row["old_shard"], row["shard"]) for row in rows)
    assert transfer_counts == pytest.approx(
        {(0, 0): 100, (2, 2): 100, (3, 4): 100, (1, 1): 70, (1, 4): 30}, abs=2
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(400))
    assert_contiguous_slots(rows)


def test_preserves_edge_case_rows_and_handles_empty_input(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    sharded_df = docs.withColumns(
        {"shard": F.col("doc_id") % 2, "slot": F.lit("stale")}
    )
    resharded_df = reshard(sharded_df, 3, str(tmp_path / "new")).rows
    assert_same_rows(
        collect_records(resharded_df.select(docs.columns)), collect_records(docs)
    )
    assert {row["old_shard"] for row in collect_records(resharded_df)} == {
        NO_SHARD,
        0,
        1,
    }
    assert_contiguous_slots(collect_records(resharded_df))
    assert collect_records(query_resharding(spark, write_corpus(tmp_path, []))) == []
