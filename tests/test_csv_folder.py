"""Test reading the eight extracts from CSV files. All file contents are synthetic."""

import gzip
import os
from pathlib import Path

import pytest

from martlet.sources.catalog import CATEGORY_NAMES, ORDER_ITEMS, REVIEWS, SELLERS
from martlet.sources.csv_folder import (
    BROKEN_QUOTING,
    LONG_RECORD,
    InputError,
    MalformedCsvError,
    read_csv_folder,
)
from tests.awkward import generate_csv_edge_cases
from tests.support import (
    LARGE_TABLE_CONF,
    session_settings,
    collect_tuples,
    write_csv_files,
)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def read_in_file_order(spark, folder: str, source) -> list[tuple]:
    df = read_csv_folder(spark, folder).typed(source)
    assert df.select("row_pos").distinct().count() == df.count()
    return collect_tuples(df.orderBy("row_pos").select(*source.columns))


def csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text


def test_preserves_quotes_whitespace_and_line_breaks(spark, tmp_path):
    records = [
        's1,01409,"a, ""b""\nc\r\nd", AA ',
        '" s2",1.5,back\\,NA',
        '#s3,,"back\\",""',
        "s4,7",
    ]
    folder = write_csv_files(tmp_path, sellers=SELLER_HEADER + "\n".join(records))
    assert read_in_file_order(spark, folder, SELLERS) == [
        ("s1", 1409, 'a, "b"\nc\r\nd', " AA "),
        (" s2", None, "back\\", None),
        ("#s3", None, "back\\", None),
        ("s4", 7, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "line_breaks", ["", "\r", "\r\n"], ids=["none", "returns", "any"]
)
def test_edge_case_text_round_trips(spark, tmp_path, line_end, line_breaks):
    texts = generate_csv_edge_cases(line_breaks)
    rows = list(zip(texts, texts[1:], texts[2:], texts[3:]))
    lines = (",".join(map(csv_field, row)) for row in [SELLERS.columns, *rows])
    folder = write_csv_files(tmp_path, sellers=line_end.join(lines))
    sellers_df = read_csv_folder(spark, folder).raw(SELLERS)
    assert (
        collect_tuples(sellers_df.orderBy("row_pos").select(*SELLERS.columns)) == rows
    )


def test_duplicate_columns_use_first_occurrence(spark, tmp_path):
    header = ",_metadata,SELLER_ID,a.b," + SELLER_HEADER.replace("\n", ",seller_id,\n")
    folder = write_csv_files(tmp_path, sellers=header + "x,x,x,x,s,1,a,AA,x,x")
    assert read_in_file_order(spark, folder, SELLERS) == [("s", 1, "a", "AA")]


def test_handles_bom_crlf_and_nonstandard_path_names(spark, tmp_path):
    folder = write_csv_files(tmp_path / "odd [name] 100%", category_names=None)
    Path(folder, "shop category_name list.csv").write_bytes(
        '\ufeff"product_category_name",product_category_name_english\r\n\r\nlá,there'.encode()
    )
    assert read_in_file_order(spark, folder, CATEGORY_NAMES) == [("lá", "there")]


def test_accepts_folder_as_relative_path_or_uri(spark, tmp_path):
    folder = write_csv_files(tmp_path / "orders", sellers=SELLER_HEADER + "s,1,a,AA")
    for path in (os.path.relpath(folder), f"{folder}/", Path(folder).as_uri()):
        assert read_in_file_order(spark, path, SELLERS) == [("s", 1, "a", "AA")]


def test_reads_each_file_with_its_own_header(spark, tmp_path):
    folder = write_csv_files(tmp_path, reviews=None)
    reviews_dir = tmp_path / "reviews"
    reviews_dir.mkdir()
    (reviews_dir / "1.csv").write_text("order_id,review_score\no1,1\n")
    (reviews_dir / "2.csv").write_text(
        'extra,review_score,order_id,review_id\n"x\ny",2,o2,r2\n'
    )
    (reviews_dir / "3.csv").write_text("")
    (reviews_dir / "4.csv.gz").write_bytes(
        gzip.compress(b"order_id,review_score\no3,3\n")
    )
    assert [row[:3] for row in read_in_file_order(spark, folder, REVIEWS)] == [
        (None, "o1", 1),
        ("r2", "o2", 2),
        (None, "o3", 3),
    ]


def test_accepts_legacy_name_for_shipping_limit_date(spark, tmp_path):
    header = ",".join(ORDER_ITEMS.columns).replace(
        "shipping_limit_date", "shipping_date_limit"
    )
    folder = write_csv_files(
        tmp_path, order_items=f"{header}\no,1,p,s,2023-01-02 03:04:05,1,2\n"
    )
    assert (
        str(read_in_file_order(spark, folder, ORDER_ITEMS)[0][4])
        == "2023-01-02 03:04:05"
    )


def test_splits_large_file_across_tasks_and_preserves_row_order(spark, tmp_path):
    records = "".join(f's{i},{i},"city, {i}",AA\n' for i in range(5_000))
    folder = write_csv_files(tmp_path, sellers=SELLER_HEADER + records)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert len(read_csv_folder(spark, folder).raw(SELLERS).inputFiles()) > 5
        assert [row[1] for row in read_in_file_order(spark, folder, SELLERS)] == list(
            range(5_000)
        )


def test_splits_large_file_with_multiline_fields(spark, tmp_path):
    # Some fields span several splits and contain lines that look like records or end in a quote.
    texts = [*generate_csv_edge_cases("\r\n"), "s,1,a,AA\n" * 1_000, '",\n' * 2_000] * 2
    rows = [(f"s{i}", "1", text, "AA") for i, text in enumerate(texts)]
    lines = "\n".join(",".join(map(csv_field, row)) for row in rows)
    folder = write_csv_files(tmp_path, sellers=SELLER_HEADER + lines)
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.files.maxPartitionBytes": "2k"}
    ):
        sellers_df = read_csv_folder(spark, folder).raw(SELLERS)
    assert len(sellers_df.inputFiles()) > 5
    assert (
        collect_tuples(sellers_df.orderBy("row_pos").select(*SELLERS.columns)) == rows
    )


def test_accepts_carriage_return_line_endings(spark, tmp_path):
    content = SELLER_HEADER.strip() + '\rs1,1,"a\rb",AA\rs2,2,c,BB\r'
    folder = write_csv_files(tmp_path, sellers=content)
    assert read_in_file_order(spark, folder, SELLERS) == [
        ("s1", 1, "a\rb", "AA"),
        ("s2", 2, "c", "BB"),
    ]


@pytest.mark.parametrize(
    ("record", "cause"),
    [
        ('s,1,"never closed,AA', BROKEN_QUOTING),
        ('s,1,"closed"early,AA', BROKEN_QUOTING),
        ('s,1,"closed\nlate" ,AA', BROKEN_QUOTING),
        ("s,12,50,a,AA", LONG_RECORD),
        ('s,1,"a,b",AA,', LONG_RECORD),
        ('s,1,"a\nb",AA,x', LONG_RECORD),
    ],
)
def test_rejects_file_with_single_malformed_record(spark, tmp_path, record, cause):
    valid_records = "s,1,a,AA\n" * 500
    folder = write_csv_files(
        tmp_path, sellers=f"{SELLER_HEADER}{valid_records}{record}\n{valid_records}"
    )
    with (
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}),
        pytest.raises(MalformedCsvError, match="sellers.csv") as exc_info,
    ):
        read_csv_folder(spark, folder)
    assert (exc_info.value.source, exc_info.value.cause) == (SELLERS, cause)


@pytest.mark.parametrize(
    ("sellers", "message"),
    [
        (None, "'sellers' in its name"),
        ("", "sellers input has no header"),
        ("seller_id,SELLER_CITY,seller_state\n", "seller_zip_code_prefix, seller_city"),
    ],
)
def test_reports_missing_file_header_or_columns(spark, tmp_path, sellers, message):
    with pytest.raises(InputError, match=message):
        read_csv_folder(spark, write_csv_files(tmp_path, sellers=sellers))
