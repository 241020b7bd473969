"""Detect training documents that contain benchmark passages.

The corpus is stored as a positional inverted index, and each word n-gram in the benchmark is run
against it as a phrase query. A persisted index can be reused for later benchmarks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.corpus import DOC_KEY, read_table, staged, drop_rejected
from martlet.llm.expressions import (
    covered_length,
    let,
    join_sorted_distinct,
    normalized_words,
)
from martlet.llm.inverted_index import build_index, find_phrases, indexed_documents
from martlet.operators.joins import lookup_join
from martlet.storage.scratch import delete_materialized

# DuckDB reference query that produces the same report with a plain join on all n-grams.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda n: array_to_string(words[n + 1 : n + size], ' ')
    )) AS phrase
    FROM worded JOIN sizes ON side = 'doc' OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE doc.side = 'doc' AND item.side = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'doc'
GROUP BY id, len(words)
"""


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 10) -> DataFrame:
    """Return a row per ``item_id`` and n-gram ``phrase``. Shorter items become a single phrase."""

    def distinct_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        ngrams = F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
        )
        return F.when(F.size(words) > 0, F.array_distinct(ngrams))

    return benchmark.select(
        "item_id",
        F.explode(let(normalized_words("text"), distinct_ngrams)).alias("phrase"),
    )


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return key, id, ``n_words`` and benchmark overlap for each document in a materialized index.

    ``n_hit`` counts the words covered by any matching n-gram, and ``items`` lists the benchmark
    items that matched. A match may contain up to ``slop`` intervening words.

    Null and empty texts in either input have no words, and long texts are never truncated. Items
    with a null id count toward hits but are not listed, and rows sharing an ``item_id`` are one item.
    Duplicate documents and null ids are processed like any other row. Extra columns are ignored.
    """
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    matches = find_phrases(index, ngrams, slop)
    spans = matches.select(DOC_KEY, F.struct("start", "end").alias("span")).distinct()
    hits = spans.groupBy(DOC_KEY).agg(
        covered_length(F.collect_list("span")).alias("n_hit")
    )
    items = (
        lookup_join(
            matches.select(DOC_KEY, "phrase").distinct(), ngrams, ["phrase"], "inner"
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return lookup_join(
        indexed_documents(index), hits.join(items, DOC_KEY), [DOC_KEY]
    ).withColumns(
        {"n_hit": F.zeroifnull("n_hit"), "items": F.coalesce("items", F.array())}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows in which ``measure_contamination`` would find a hit, preserving all columns."""
    index = staged(build_index(docs))
    matches = find_phrases(index, build_benchmark_ngrams(benchmark, ngram_size), slop)
    delete_materialized(index)
    return drop_rejected(docs, matches)


def query_benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    index = staged(build_index(read_table(spark, corpus_dir)))
    return measure_contamination(
        index, read_table(spark, corpus_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(join_sorted_distinct(F.col("items").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
