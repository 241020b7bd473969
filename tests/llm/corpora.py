"""Small synthetic corpora for tests."""

import random
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row node root words size key_hash copy_no order kept spans n_words firsts block file "
    "word limits group start content"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def make_document_rows(texts: list[str | None]) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows with nulls in each column, empty/blank/long texts, and duplicate ids and rows."""
    rows = make_document_rows(
        [
            None,
            "",
            " \t\n\r\n",
            "x",
            "İK ß é\x00 😀 ",
            generate_text(1, 60_000),
            "a" * 50_000,
        ]
        + [generate_text(seed, 120) for seed in range(2, 8)]
    )
    rows[8] |= {"lang": None, "source": None, "n_chars": None}
    rows[9]["doc_id"] = rows[10]["doc_id"] = None
    rows[12]["doc_id"] = 11
    return [*rows, rows[7]]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_corpus(
    folder: Path, rows: list[dict], benchmark: tuple[str | None, ...] = ()
) -> str:
    """Write the documents, benchmark items and an empty labels table, and return the folder."""
    item_ids = pa.array(range(len(benchmark)), pa.int64())
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENT_SCHEMA),
        "benchmark": pa.table(
            {"item_id": item_ids, "text": pa.array(benchmark, pa.string())}
        ),
        "labels": pa.table(dict.fromkeys(("doc_id", "quality", "toxic"), item_ids[:0])),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
