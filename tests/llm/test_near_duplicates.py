"""Tests for near-duplicate document detection and removal."""

from itertools import combinations

import numpy as np

from martlet.llm.corpus import DOC_KEY_TYPE
from martlet.llm.near_duplicates import (
    SignatureLayout,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
    query_near_duplicates,
)
from tests.llm.brute_force import (
    find_near_duplicate_roots,
    find_component_roots,
    build_shingles,
)
from tests.llm.corpora import (
    replace_random_words,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, collect_tuples


def assert_matches_all_pairs(spark, folder: str) -> None:
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(folder)}
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(build_shingles(texts[doc_id])),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in find_near_duplicate_roots(texts, 85).items()
    ]
    assert_same_rows(collect_records(query_near_duplicates(spark, folder)), expected)


def test_sample_matches_all_pairs_comparison(spark, sample_folder):
    assert_matches_all_pairs(spark, sample_folder)


def test_handles_large_sparse_cluster_and_pairs_at_threshold(spark, tmp_path):
    variants = [generate_text(1, 150)]
    for seed in range(600):
        variants.append(replace_random_words(variants[seed // 6], seed, 1 + seed % 3))
    words = generate_text(2, 104).split()
    threshold_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    assert_matches_all_pairs(
        spark,
        write_corpus(
            tmp_path, make_document_rows(variants + threshold_texts + short_texts)
        ),
    )


def test_hamming_join_finds_pairs_with_mismatches_in_every_chunk(spark):
    layout = SignatureLayout.for_similarity(0.85, miss_rate=1e-5)
    rng, signatures = np.random.default_rng(1), []
    for single_mismatch_chunk in range(2 * layout.n_chunks):
        mismatch_mask = np.zeros((layout.n_chunks, layout.chunk_symbols), "<u2")
        for chunk, row in enumerate(mismatch_mask):
            row[
                rng.choice(
                    len(row), 1 if chunk == single_mismatch_chunk else 2, replace=False
                )
            ] = 1
        signatures.append(rng.integers(2**16, size=layout.n_symbols, dtype="<u2"))
        signatures.append(signatures[-1] ^ mismatch_mask.ravel())

    node_ids = range(len(signatures))
    similar_pairs = [
        (a, b)
        for a, b in combinations(node_ids, 2)
        if (signatures[a] != signatures[b]).sum() <= layout.max_distance
    ]
    assert len(similar_pairs) == layout.n_chunks
    rows = [((node_id, 0), signatures[node_id].tobytes()) for node_id in node_ids]
    components_df = find_hamming_components(
        spark.createDataFrame(rows, f"node {DOC_KEY_TYPE}, signature binary"), layout
    )
    expected = {
        node: root
        for node, root in find_component_roots(node_ids, similar_pairs).items()
        if node != root
    }
    assert (
        dict(collect_tuples(components_df.selectExpr("node.id", "root.id AS root")))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    duplicates = [
        rows[9] | {"doc_id": 99},
        rows[5] | {"doc_id": 98, "text": replace_random_words(rows[5]["text"], 1, 9)},
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows + duplicates))
    expected_df = with_conflicting_columns(
        create_documents_df(spark, rows[:9] + rows[10:-1] + duplicates[:1])
    )
    assert_same_rows(
        collect_records(drop_near_duplicates(docs)), collect_records(expected_df)
    )
    assert (
        collect_records(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )
