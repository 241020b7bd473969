"""Tests for the Kneser-Ney language model and the perplexity filter."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martlet.llm import arrays, shards
from martlet.llm import kneser_ney as training
from martlet.llm import perplexity as scoring
from martlet.llm.arrays import WHITESPACE, distinct, hash_words
from martlet.llm.kneser_ney import train
from martlet.llm.perplexity import (
    classify_by_perplexity,
    query_perplexity_filter,
    score,
)
from martlet.storage.scratch import CHECKPOINT_DIR_KEY
from tests.llm.brute_force import fit_kneser_ney, split_on_whitespace, sliding_windows
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, traffic


@pytest.mark.parametrize("n_trusted", [3, 200])
def test_perplexities_match_reference_model(spark, sample_folder, n_trusted):
    sample = read_table_rows(sample_folder)
    trusted_rows = sample[:n_trusted] + make_edge_case_rows()[:7]
    rows = sample[150:300] + make_edge_case_rows()
    reference_perplexity = fit_kneser_ney([row["text"] for row in trusted_rows])
    model = train(create_documents_df(spark, trusted_rows))
    actual = collect_records(
        score(with_conflicting_columns(create_documents_df(spark, rows)), model)
    )

    assert Counter((row["doc_id"], row["n_words"]) for row in actual) == Counter(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in rows
    )
    expected = sorted(
        reference_perplexity(row["text"])
        for row in rows
        if split_on_whitespace(row["text"])
    )
    assert sorted(filter(None, (row["perplexity"] for row in actual))) == pytest.approx(
        expected, 1e-5
    )


def test_scoring_shuffles_far_fewer_rows_than_words(spark, sample_folder):
    sample = read_table_rows(sample_folder)
    model = train(create_documents_df(spark, sample[:200]))
    with traffic(spark) as metrics:
        scored_rows = collect_records(
            score(create_documents_df(spark, sample[100:400]), model)
        )
    assert (
        0 < metrics["shuffled_rows"] < sum(row["n_words"] for row in scored_rows) / 20
    )


def test_scores_do_not_depend_on_shards_chunks_or_rounds(
    spark, sample_folder, monkeypatch
):
    sample = read_table_rows(sample_folder)

    def train_and_score(rounds: int) -> list[dict]:
        model = train(create_documents_df(spark, sample[:60]))
        return collect_records(
            score(create_documents_df(spark, sample[40:100]), model, rounds).orderBy(
                "doc_id"
            )
        )

    expected = train_and_score(1)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 1_000)
    monkeypatch.setattr(scoring, "CHUNK_BYTES", 5_000)
    assert train_and_score(3) == expected


def test_each_round_prunes_row_groups_of_other_rounds(spark, tmp_path):
    docs = create_documents_df(
        spark, make_document_rows([generate_text(seed, 30) for seed in range(2_000)])
    )
    model = train(docs.filter("doc_id < 20"))
    pq.write_table(docs.toArrow(), tmp_path / "docs.parquet", row_group_size=20)

    def count_rows_read(rounds: int) -> int:
        with traffic(spark) as metrics:
            assert (
                len(
                    collect_records(
                        score(spark.read.parquet(str(tmp_path)), model, rounds)
                    )
                )
                == 2_000
            )
        return metrics["read_rows"]

    assert 2_000 < count_rows_read(6) < count_rows_read(2) + 2_000


def test_rounds_score_each_row_once_with_null_duplicate_and_extreme_ids(spark):
    ids = [None] * 30 + [7] * 60 + [-(2**63), 2**63 - 1, *range(40)]
    rows = make_document_rows([generate_text(seed, 200) for seed in range(len(ids))])
    docs = create_documents_df(
        spark, [row | {"doc_id": doc_id} for row, doc_id in zip(rows, ids)]
    )
    model = train(docs.filter("doc_id < 5"))
    for input_docs in (docs, docs.filter("doc_id IS NULL")):
        assert_same_rows(
            collect_records(score(input_docs, model, 5)),
            collect_records(score(input_docs, model, 1)),
        )


def test_model_deduplicates_probability_terms(spark):
    texts = [f"a{i} b{i} c{i}" for i in range(500)]
    rows = collect_records(
        train(create_documents_df(spark, make_document_rows(texts * 2))).grams
    )
    assert (
        0
        < sum(len(row["own"]) for row in rows)
        < sum(len(row["keys"]) for row in rows) / 100
    )


def test_lookup_deduplicates_probability_terms_per_chunk(spark):
    # Synthetic words, each used once.
    texts = [f"a{i} b{i} c{i}" for i in range(500)]
    model = train(create_documents_df(spark, make_document_rows(texts)))
    chunk = pa.table({"text": texts, "chunk": [0] * len(texts)})
    requested_ngrams = scoring._distinct_ngrams(chunk, model.n_shards)
    assert (
        scoring._lookup_probability_terms(
            requested_ngrams, model.grams.toArrow()
        ).nbytes
        < requested_ngrams.nbytes / 4
    )


def test_large_model_has_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 100)
    texts = [
        generate_text(seed, 400)
        for seed in range(spark.sparkContext.defaultParallelism)
    ]
    model = train(create_documents_df(spark, make_document_rows(texts)))
    assert (
        model.grams.groupBy("shard").count().rdd.getNumPartitions() < model.n_shards / 4
    )


def test_stored_model_is_smaller_than_raw_keys_and_is_not_shuffled(
    spark, sample_folder
):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).rglob("*.parquet"))

    sample = read_table_rows(sample_folder)
    files_before = list_checkpoint_files()
    tables_before = spark.catalog.listTables()
    tokenized_texts = [split_on_whitespace(row["text"]) for row in sample]
    ngram_count = len(
        {
            ngram
            for words in tokenized_texts
            for order in (1, 2, 3)
            for ngram in sliding_windows(words, order)
        }
    )
    model = train(create_documents_df(spark, sample))
    assert (
        ngram_count
        < sum(file.stat().st_size for file in list_checkpoint_files() - files_before)
        < 8 * ngram_count
    )
    assert spark.catalog.listTables() == tables_before
    with traffic(spark) as metrics:
        assert (
            len(collect_records(score(create_documents_df(spark, sample[:3]), model)))
            == 3
        )
    assert 0 < metrics["shuffled_bytes"] < ngram_count


def test_multi_round_training_matches_reference_model(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 5_000)
    monkeypatch.setattr(training, "ROUND_BYTES", 10_000)
    sample = read_table_rows(sample_folder)
    reference_perplexity = fit_kneser_ney([row["text"] for row in sample[:60]])
    rows = make_document_rows([row["text"] for row in sample[40:100]])
    scores_df = score(
        create_documents_df(spark, rows),
        train(create_documents_df(spark, sample[:60])),
        rounds=1,
    ).orderBy("doc_id")
    expected = [reference_perplexity(row["text"]) for row in rows]
    assert [row["perplexity"] for row in collect_records(scores_df)] == pytest.approx(
        expected, 1e-5
    )


def test_word_hash_depends_on_every_byte_and_its_position():
    # Synthetic words that differ in one byte, in their length or in the order of their halves.
    words = [
        "\0" * prefix_len + "a" + "\0" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    words += ["\0" * n for n in range(1, 20)] + ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    hashes, offsets = hash_words(
        pa.array([" ".join(words), "", "\n\t".join(words)]), WHITESPACE
    )
    assert offsets.tolist() == [0, len(words), len(words), 2 * len(words)]
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()
    assert len(set(hashes)) == len(words)


def test_hashes_differing_only_in_low_bits_stay_distinct():
    hashes = np.array([3, -1, 2**62 + 1, 1, 3, 2**62, -2, 1])
    values, indices, inverse_indices = distinct(hashes)
    assert values.tolist() == hashes[indices].tolist() == sorted(set(hashes))
    assert values[inverse_indices].tolist() == hashes.tolist()


@pytest.mark.parametrize("spacing", [1, 2**20, 2**53])
def test_hash_matching_is_exact_regardless_of_distribution(spacing):
    random_hashes = np.random.default_rng(1).integers(-900, 900, 2_000) * spacing
    hashes = np.concatenate([random_hashes, [-(2**63), 2**63 - 1]])
    unique_indices, representative_indices = arrays.find_representatives(hashes)
    assert sorted(hashes[unique_indices]) == sorted(set(hashes)) and set(
        representative_indices
    ) == set(unique_indices)
    assert hashes[representative_indices].tolist() == hashes.tolist()
    for known_hashes in map(
        np.unique, (hashes[:1], hashes[:500], hashes[-500:], hashes[-2:])
    ):
        hit_indices, known_indices = arrays.find_hashes(known_hashes, hashes)
        assert (
            hit_indices.tolist()
            == np.flatnonzero(np.isin(hashes, known_hashes)).tolist()
        )
        assert known_hashes[known_indices].tolist() == hashes[hit_indices].tolist()


def test_rare_and_long_trusted_words_have_lower_perplexity_than_unseen_words(spark):
    # Synthetic words, each used once.
    words = [f"w{i:06}" for i in range(520_000)] + ["x" * 100]
    trusted_texts = [
        " ".join(words[start : start + 1_000]) for start in range(0, len(words), 1_000)
    ]
    texts = [
        "w000500 w000501",
        "w519500 w519501",
        "never seen",
        "x" * 100,
        "y" * 100,
        "y",
    ]
    docs = create_documents_df(spark, make_document_rows(texts))
    scored_rows = collect_records(
        score(
            docs, train(create_documents_df(spark, make_document_rows(trusted_texts)))
        ).orderBy("doc_id")
    )

    early_seen, late_seen, unseen, long_seen, long_unseen, short_unseen = (
        row["perplexity"] for row in scored_rows
    )
    assert early_seen == late_seen < unseen
    assert long_seen < long_unseen == short_unseen


def test_filter_separates_held_out_documents_by_quality(spark, large_folder):
    docs = spark.read.parquet(f"{large_folder}/documents.parquet")
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_folder, "labels")
    }
    high_quality_ids = [doc_id for doc_id, label in quality_by_id.items() if label == 1]
    predictions = collect_records(
        classify_by_perplexity(
            docs, docs.filter(docs["doc_id"].isin(high_quality_ids[::2]))
        )
    )

    held_out = [
        row
        for row in predictions
        if row["doc_id"] in quality_by_id and not row["is_trusted"]
    ]
    confusion_matrix = Counter(
        (quality_by_id[row["doc_id"]], row["kept"]) for row in held_out
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
    assert len({(row["lang"], row["threshold"]) for row in predictions}) == 4
    assert len({row["threshold"] for row in predictions}) == 4


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_all_rows_with_words_when_no_text_is_trusted(spark, tmp_path, rows):
    actual = collect_records(
        query_perplexity_filter(spark, write_corpus(tmp_path, rows))
    )
    assert Counter((row["doc_id"], row["kept"]) for row in actual) == Counter(
        (row["doc_id"], bool(split_on_whitespace(row["text"]))) for row in rows
    )
