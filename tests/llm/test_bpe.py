"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import os
import random
import unicodedata
from hashlib import sha256

import pytest
import tiktoken

from martlet.llm.bpe import (
    MAX_RECURSIVE_BYTES,
    SPLIT_PATTERN,
    decode,
    encode,
    query_bpe_round_trip,
    read_ranks,
)
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, collect_tuples


def build_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(1)
    chars = "ab 'sdltIÉß中ع٣½²1\n\t\r\x00\x1c\x85 ​́﻿😀.-"
    texts = [
        "I'll say it's 12345.678 <|endoftext|>   done  \n\n ",
        generate_text(1, 3_000).replace(" ", ""),
        *(
            char * size
            for char in "a= "
            for size in range(MAX_RECURSIVE_BYTES - 1, MAX_RECURSIVE_BYTES + 2)
        ),
        *("".join(rng.choices(chars, k=200)) for _ in range(50)),
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    reference_encode = build_reference_encoder(ranks)
    expected = [
        {
            "doc_id": row["doc_id"],
            "token_ids": reference_encode(text),
            "decoded": text.encode(),
        }
        for row in rows
        for text in [row["text"] or ""]
    ]
    encoded = encode(
        with_conflicting_columns(create_documents_df(spark, rows)), ranks, verify=True
    )
    assert_same_rows(collect_records(encoded), expected)
    assert_same_rows(
        collect_records(decode(encoded, ranks)),
        collect_records(encoded.drop("token_ids")),
    )


def test_splitting_matches_tiktoken_for_assigned_code_points(spark):
    ranks = read_ranks()
    # The two regex engines use different Unicode versions, both newer than Python's.
    chars = [
        c
        for c in map(chr, range(0x34000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{char}'s" for char in chars[i : i + 512])
        for i in range(0, len(chars), 512)
    ]
    actual = dict(
        collect_tuples(
            encode(create_documents_df(spark, make_document_rows(texts)), ranks)
        )
    )
    reference_encode = build_reference_encoder(ranks)
    assert [
        hex(ord(text[0]))
        for i, text in enumerate(texts)
        if actual[i] != reference_encode(text)
    ] == []


def test_round_trip_digests_match_reference_on_sample(spark, sample_folder):
    reference_encode = build_reference_encoder(read_ranks())
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_table_rows(sample_folder)
        for token_ids in [reference_encode(row["text"])]
    ]
    assert_same_rows(
        collect_records(query_bpe_round_trip(spark, sample_folder)), expected
    )


def test_unknown_ids_empty_tables_and_incomplete_vocabularies(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    token_id_lists = [[104, 255], [], None, [104, 256], [104, None]]
    encoded = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    assert dict(collect_tuples(decode(encoded, ranks))) == {
        0: b"h\xff",
        1: b"",
        2: b"",
        3: None,
        4: None,
    }
    assert (
        collect_records(decode(encode(create_documents_df(spark, []), ranks), ranks))
        == []
    )
    with pytest.raises(ValueError):
        encode(create_documents_df(spark, []), {b"a": 0})
