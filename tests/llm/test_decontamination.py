"""Tests for the positional inverted index and benchmark decontamination."""

import random

import duckdb
import pytest

from martlet.llm.corpus import staged
from martlet.llm.decontamination import (
    CONTAMINATION_SQL,
    measure_contamination,
    drop_contaminated,
    query_benchmark_contamination,
)
from martlet.llm.inverted_index import build_index, find_phrases
from tests.llm.brute_force import plain_words
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_records,
    collect_tuples,
)


def assert_matches_naive_join(spark, folder: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(CONTAMINATION_SQL).to_arrow_table()
    assert_same_table(query_benchmark_contamination(spark, folder), expected)


def test_sample_matches_naive_ngram_join(spark, sample_folder):
    assert read_table_rows(sample_folder, "benchmark")
    assert_matches_naive_join(spark, sample_folder)


def test_handles_short_items_overlaps_and_document_boundaries(spark, tmp_path):
    words = generate_text(1, 14).split()
    items = (
        *(generate_text(seed, 12) for seed in range(2, 10)),
        " ".join(words),
        "Be it",
        "é",
        "la " * 11,
        "",
        None,
    )
    texts = [
        " ".join(words[:7]),
        " ".join(words[7:]),
        " ".join(words[:9]),
        "—x, " + "!\n".join(words[2:13]).upper(),
        "la " * 30 + "so BE IT: É é",
        "",
        None,
    ]
    assert_matches_naive_join(
        spark, write_corpus(tmp_path, make_document_rows(texts), items)
    )


@pytest.mark.parametrize(
    "texts, items", [([], ("a b",)), (["a b"], ()), ([None, ""], ("a",))]
)
def test_empty_tables(spark, tmp_path, texts, items):
    assert_matches_naive_join(
        spark, write_corpus(tmp_path, make_document_rows(texts), items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_full_scan_across_segments_and_blocks(spark, slop):
    rng = random.Random(1)

    def generate_random_text(n_words: int) -> str:
        return " ".join(rng.choices("abcdef", [20, 10, 5, 2, 1, 1], k=n_words))

    texts = [generate_random_text(n) for n in range(60)]
    phrases = {generate_random_text(1 + n % 5) for n in range(40)} | {"a z"}
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        for phrase in phrases:
            terms = phrase.split()
            for start in (
                position for position, word in enumerate(words) if word == terms[0]
            ):
                lookahead = iter(
                    enumerate(words[start : start + len(terms) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in lookahead if word == term), None)
                    for term in terms
                ]
                expected += [(doc_id, phrase, start, ends[-1])] if all(ends) else []

    index = staged(
        build_index(
            create_documents_df(spark, make_document_rows(texts)), segment_bytes=300
        )
    )
    queries_df = spark.createDataFrame(
        [(phrase,) for phrase in [*phrases, "?", None]], "phrase string"
    )
    matches_df = find_phrases(index, queries_df, slop, block_bytes=100)
    assert sorted(
        collect_tuples(matches_df.select("doc_key.id", "phrase", "start", "end"))
    ) == sorted(expected)


def test_contamination_is_measured_per_row_with_null_and_duplicate_ids(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    contaminated_texts = [rows[i]["text"] for i in (5, 7, 9, 12)]
    passages = [" ".join(text.split()[-15:]) for text in contaminated_texts]
    benchmark_df = spark.createDataFrame(
        zip([1, 1, 2, None], passages), "item_id long, text string"
    )

    report_df = measure_contamination(staged(build_index(docs)), benchmark_df)
    assert report_df.count() == len(rows)
    hits = collect_tuples(
        report_df.filter("n_hit > 0")
        .orderBy("doc_id")
        .select("doc_id", "n_hit", "items")
    )
    assert hits == [
        (None, 15, [2]),
        (5, 15, [1]),
        (7, 15, [1]),
        (7, 15, [1]),
        (11, 15, []),
    ]
    clean_rows = [
        row for row in collect_records(docs) if row["text"] not in contaminated_texts
    ]
    assert_same_rows(collect_records(drop_contaminated(docs, benchmark_df)), clean_rows)
