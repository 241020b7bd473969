"""Tests for the corpus pipeline stages, run in sequence."""

from hashlib import sha256

from corpus_pipeline import STAGES, run, tokenize
from martlet.llm.bpe import decode, read_ranks
from martlet.llm.corpus import staged
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_records, collect_tuples


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = generate_text(100, 8)
    benchmark_text = generate_text(101, 20)
    clean_texts = [generate_text(seed, 150) for seed in range(200, 260)]
    dirty_texts = [
        generate_text(102, 80).replace(" ", "### "),
        f"{generate_text(103, 60)}\n{footer}",
        f"{footer.title()}!\n{generate_text(104, 60)}",
        clean_texts[0],
        clean_texts[1].replace(" ", "\n", 75),
        f"{generate_text(105, 60)} {benchmark_text}",
    ]
    extra_rows = [
        row | {"doc_id": 40 + row["doc_id"]}
        for row in make_document_rows(clean_texts + dirty_texts)
    ]
    rows = make_edge_case_rows() + extra_rows
    folder = write_corpus(tmp_path, rows, (benchmark_text,))
    docs = with_conflicting_columns(create_documents_df(spark, rows))

    dropped_ids = {}
    remaining_ids = {row["doc_id"] for row in rows}
    for name, stage in STAGES[:-1]:
        input_docs, docs = docs, staged(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = remaining_ids - {
            row["doc_id"] for row in collect_records(docs)
        }
        remaining_ids -= dropped_ids[name]
    assert dropped_ids == {
        "quality_rules": {0, 1, 2, 3, 4, 6, 100},
        "line_dedup": {103},
        "near_duplicates": {104},
        "decontamination": {105},
    }
    output_rows = collect_tuples(docs.select("doc_id", "text", "n_chars"))
    assert (
        102,
        generate_text(104, 60),
        len(generate_text(104, 60)),
    ) in output_rows and len(set(output_rows)) == len(output_rows)

    decoded = collect_tuples(decode(STAGES[-1][1](spark, docs, folder), read_ranks()))
    assert set(decoded) == {(doc_id, text.encode()) for doc_id, text, _ in output_rows}


def test_tokenization_round_trips_text(spark, tmp_path):
    texts = [generate_text(1, 50), "İK ß é 😀\n", "", None]
    tokens_df = tokenize(
        spark, create_documents_df(spark, make_document_rows(texts)), str(tmp_path)
    )
    assert dict(collect_tuples(tokens_df.select("doc_id", "decoded_sha256"))) == {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in enumerate(texts)
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = run(spark, write_corpus(tmp_path, []))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert collect_records(result_df) == []
