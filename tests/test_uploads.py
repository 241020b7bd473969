"""Tests that compare CSV upload handling against a character-by-character reference parser."""

from martlet.quality import uploads
from martlet.sources.catalog import REVIEWS
from martlet.sources.uploads import REJECTED_TABLE, read_uploads
from martlet.streaming.loads import query_stream_ingest_item_csv_files
from tests import brute_force
from tests.support import assert_same_rows, collect_records, collect_tuples


def test_each_file_gets_first_matching_status(spark, folder):
    expected = list(map(brute_force.upload_verdict, brute_force.uploads_in(folder)))
    assert len({result["status"] for result in expected}) == 5
    assert_same_rows(
        collect_records(uploads.query_validate_csv_files(spark, folder)), expected
    )


def test_rejected_files_are_stored_with_full_content(spark, awkward_folder, warehouse):
    uploads.validate_uploads(read_uploads(spark, awkward_folder), warehouse)
    assert dict(
        collect_tuples(warehouse.read(REJECTED_TABLE).select("file_no", "content"))
    ) == {
        upload["file_no"]: upload["content"]
        for upload in brute_force.uploads_in(awkward_folder)
        if brute_force.upload_verdict(upload)["status"] != "ok"
    }


def test_review_ingestion_preserves_text_and_position(spark, folder):
    reviews_df = uploads.query_ingest_review_csv_files(spark, folder)
    assert_same_rows(
        collect_records(reviews_df), brute_force.read_uploaded_records(folder, REVIEWS)
    )


def test_rejected_review_files_are_quarantined(spark, awkward_folder, warehouse):
    uploads.ingest_review_uploads(read_uploads(spark, awkward_folder), warehouse)
    rejected = [
        row["file_no"]
        for row in collect_records(warehouse.read(uploads.REJECTED_REVIEWS_TABLE))
    ]
    assert rejected and sorted(rejected) == brute_force.get_rejected_uploads(
        awkward_folder, "reviews"
    )


def test_item_stream_keeps_first_record_per_key(spark, folder):
    items_df = query_stream_ingest_item_csv_files(spark, folder)
    assert_same_rows(
        collect_records(items_df), brute_force.get_first_uploaded_items(folder)
    )
