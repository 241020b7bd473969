"""Tests for license detection."""

import pytest

from martlet.llm.license_templates import MAIN_TITLES, NOTICES, Template
from martlet.llm.licenses import query_license_scan, detect_licenses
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
from tests.support import assert_same_rows, collect_records


def named_titles(row: dict) -> dict:
    words = plain_words(row["text"])
    matches = [
        (start, label)
        for title, label in MAIN_TITLES.items()
        for start in range(len(words))
        if words[start : start + len(title.split())] == title.split()
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_detects_titles_as_consecutive_words(spark, sample_folder, tmp_path):
    edge_case_texts = [
        "MIT license mit-LICENSE\nMit_License",
        "general public general public license apache",
        "permit license, MİT license, general license, apache 2 license",
        "license mit",
        "GNU Lesser General Public License",
        generate_text(1, 30_000) + " Apache License",
    ]
    rows = (
        read_table_rows(sample_folder)
        + make_edge_case_rows()
        + make_document_rows(edge_case_texts)
    )
    result_df = query_license_scan(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        collect_records(result_df.drop("labels", "score")),
        list(map(named_titles, rows)),
    )
    for row in collect_records(result_df):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])


def test_notice_matching_tolerates_small_edits_and_reports_offsets(spark):
    words = plain_words(NOTICES["mit"])
    texts = [
        f"{generate_text(1, 40)} {NOTICES['mit']} {generate_text(2, 5)}",
        " ".join(
            [
                *words[:20],
                "two",
                "more",
                *words[20:40],
                *words[41:50],
                "other",
                *words[51:],
            ]
        ),
        NOTICES["mit"] + "\n" + NOTICES["mit"],
        " ".join(words[5:]),
        " ".join(words[:35]),
        " ".join(words[35:] + words[:35]),
        NOTICES["lgpl"],
    ]
    spans = {
        row["doc_id"]: [
            tuple(span.values())
            for span in row["spans"]
            if "notice" in span["template"]
        ]
        for row in collect_records(
            detect_licenses(create_documents_df(spark, make_document_rows(texts)))
        )
    }
    n_words = len(words)
    template_and_label = ("mit notice", "mit")
    assert spans[0] == [(40, 40 + n_words, *template_and_label, 1.0)]
    assert spans[1] == [(0, n_words + 1, *template_and_label, 1 - 4 / n_words)]
    assert spans[2] == [
        (0, n_words, *template_and_label, 1.0),
        (n_words, 2 * n_words, *template_and_label, 1.0),
    ]
    assert spans[3] == [(0, n_words - 5, *template_and_label, 1 - 5 / n_words)]
    assert spans[4] == spans[5] == []
    assert [span[3] for span in spans[6]] == ["lgpl"]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(["MIT License", None]) * 2)
    )
    span_counts = [
        (row["doc_id"], len(row["spans"]))
        for row in collect_records(detect_licenses(docs))
    ]
    assert sorted(span_counts) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert collect_records(detect_licenses(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    "templates", [[], [Template("a", "a", "--")], [Template("a", "a", "x")] * 2]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        detect_licenses(create_documents_df(spark, []), templates)
