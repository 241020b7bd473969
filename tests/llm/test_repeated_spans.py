"""Tests for repeated span removal."""

import random
import re
from hashlib import sha256

import pytest

from martlet.llm.repeated_spans import query_repeated_spans, remove_repeated_spans
from tests.llm.brute_force import build_repeated_byte_masks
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


def compute_expected_results(rows: list[dict], window: int) -> list[dict]:
    return [
        {
            "doc_id": row["doc_id"],
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\x01+", mask)
            ],
            "n_bytes": len(mask),
            "kept": bytes(
                byte
                for byte, is_repeated in zip((row["text"] or "").encode(), mask)
                if not is_repeated
            ),
        }
        for row, mask in zip(
            rows, build_repeated_byte_masks([row["text"] for row in rows], window)
        )
    ]


def test_digests_match_brute_force_window_counting(spark, sample_folder, tmp_path):
    passage_a, passage_b, passage_c = (
        generate_text(seed, 100)[:400] for seed in range(20, 23)
    )
    edge_case_texts = [
        *(f"A{passage_a}B", f"C{passage_a}D"),
        *(f"A{passage_b[1:]}B", f"C{passage_b[1:]}D"),
        *(passage_c[:200], passage_c[200:], passage_c),
        *("é" + "ü" * 199 + "xé", "ĩ" + "ü" * 199 + "xè"),
        *("b" * 400, "c" * 401),
        make_edge_case_rows()[5]["text"][2**18 - 300 : 2**18 + 300],
    ]
    rows = (
        read_table_rows(sample_folder)[:300]
        + make_edge_case_rows()
        + make_document_rows(edge_case_texts)
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in compute_expected_results(rows, 400)
    ]
    assert_same_rows(
        collect_records(query_repeated_spans(spark, write_corpus(tmp_path, rows))),
        expected,
    )


@pytest.mark.parametrize("runs_per_task", [2, 4_096])
def test_splitting_skewed_keys_does_not_change_result(spark, runs_per_task):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(300))) for _ in range(100)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(texts))
    )
    result_df = remove_repeated_spans(docs, window=27, runs_per_task=runs_per_task)
    assert_same_rows(
        collect_records(result_df.drop("doc_key")),
        compute_expected_results(make_document_rows(texts), 27),
    )


def test_handles_empty_input_and_rejects_short_window(spark):
    assert collect_records(remove_repeated_spans(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        remove_repeated_spans(create_documents_df(spark, []), window=8)
