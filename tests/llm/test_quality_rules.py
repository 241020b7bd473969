"""Tests for quality rules with adaptive thresholds."""

import re
from collections import Counter

from martlet.llm.quality_rules import (
    compute_adaptive_thresholds,
    apply_quality_rules,
    drop_low_quality,
    compute_text_stats,
    query_quality_rules,
    sketch_signals,
)
from tests.llm.brute_force import split_on_whitespace, sliding_windows
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records


def counts_of(row: dict) -> dict:
    text = row["text"] or ""
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeat_starts = [
        start
        for start, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def make_two_source_corpus() -> list[dict]:
    """Build 60 plain web documents, 60 symbol-heavy code documents and three symbol-heavy edge cases."""
    texts = [
        generate_text(seed, 50).replace(" ", " # " if seed >= 60 else " ")
        for seed in range(123)
    ]
    rows = make_document_rows(texts)
    for row in rows[60:120]:
        row.update(source="code", lang=None)
    rows[121] |= {"source": "small"}
    rows[122] |= {"source": None, "lang": None}
    return rows


def test_text_stats_match_reference_implementation(spark, sample_folder, tmp_path):
    five_gram = generate_text(1, 5)
    edge_case_texts = [
        "a a a a a",
        "a a a a a a",
        f"{five_gram} {generate_text(2, 40)} {five_gram}",
        f"{five_gram} {generate_text(2, 39)}\n{five_gram}",
        "x\n \n \nx\nx\r\n\n\n😀 <#>\x1c\x85",
    ]
    rows = (
        read_table_rows(sample_folder)
        + make_edge_case_rows()
        + make_document_rows(edge_case_texts)
    )
    result_df = query_quality_rules(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        collect_records(result_df.drop("kept", "outliers")), list(map(counts_of, rows))
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_predictions_agree_with_quality_labels(spark, large_folder):
    predictions = {
        row["doc_id"]: row
        for row in collect_records(query_quality_rules(spark, large_folder))
    }
    confusion_matrix = Counter(
        (label["quality"], predictions[label["doc_id"]]["kept"])
        for label in read_table_rows(large_folder, "labels")
        if not predictions[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    rejected_df = apply_quality_rules(
        create_documents_df(spark, make_two_source_corpus())
    ).filter("NOT kept")
    assert {row["doc_id"] for row in collect_records(rejected_df)} == {120, 121}
    assert all("symbols" in row["outliers"] for row in collect_records(rejected_df))


def test_merged_sketches_give_same_thresholds_as_full_corpus(spark):
    stats_df = compute_text_stats(create_documents_df(spark, make_two_source_corpus()))
    first_sketches, second_sketches = (
        sketch_signals(stats_df.filter(predicate))
        for predicate in ("doc_id < 40", "doc_id >= 40")
    )
    actual_df = compute_adaptive_thresholds(first_sketches.union(second_sketches))
    expected_df = compute_adaptive_thresholds(sketch_signals(stats_df))
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_filter_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    expected = [
        row for row in collect_records(docs) if not counts_of(row)["base_failed"]
    ]
    assert_same_rows(collect_records(drop_low_quality(docs)), expected)
    assert collect_records(drop_low_quality(create_documents_df(spark, []))) == []
