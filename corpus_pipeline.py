"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
The first stage drops rows with null or empty text, and the second removes exact duplicate rows.
Nulls in other columns, and any extra columns, pass through.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode, read_ranks
from martlet.llm.corpus import read_table, staged
from martlet.llm.decontamination import drop_contaminated
from martlet.llm.expressions import RAW_WORD_PATTERN
from martlet.llm.line_dedup import dedupe_lines
from martlet.llm.near_duplicates import drop_near_duplicates
from martlet.llm.quality_rules import drop_low_quality
from martlet.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and drop documents this leaves with no words."""
    passthrough = F.struct("*").dropFields("text").alias("others")
    deduped = dedupe_lines(docs.select("doc_id", "text", passthrough))
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return deduped.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(RAW_WORD_PATTERN)
    ).select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, ``token_ids``, token count and SHA-256 of the decoded bytes."""
    return encode(docs, read_ranks(), verify=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_folder, output = sys.argv[1:]
    run(session_builder("martlet-corpus").getOrCreate(), corpus_folder).write.parquet(
        output
    )
