"""Shared helpers for corpus operators: document keys and materialized intermediate results.

A corpus has an integer ``doc_id`` and a ``text`` column. Ids may be duplicated or null. Documents
are identified by ``doc_key``, a composite of the id and a hash of the text, so rows with the same
id but different text stay distinct. Keys sort by id, with null ids last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.dedupe import keep_first
from martlet.operators.joins import lookup_join, prefilter_by_keys
from martlet.storage.scratch import materialize

DOC_KEY = "doc_key"
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
MAX_BROADCAST_ROWS = 1_000_000

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def doc_key() -> Column:
    """Build the document key from the ``doc_id`` and ``text`` columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    # Match the materialized key's type, or joins would add a cast and reshuffle the text.
    return F.struct(doc_id, F.xxhash64("text")).cast(DOC_KEY_TYPE).alias(DOC_KEY)


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_key``, ``doc_id``, ``text`` (empty if null) and the given ``columns``."""
    return docs.select(
        doc_key(),
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *columns,
    )


def with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one ``text`` per ``doc_key`` to a materialized ``df``, prefiltering to limit shuffle."""
    texts = prefilter_by_keys(keyed(docs).drop("doc_id"), df, [DOC_KEY])
    return _deduplicate_by_key(texts, F.col(DOC_KEY)["id"]).join(df, DOC_KEY)


def join_materialized(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow materialized ``lookup``, shuffling only if it is too large to broadcast."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), join_keys, how)
    return lookup_join(df, lookup, join_keys, how)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` with all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def pack_deduplicated_rows(docs: DataFrame) -> DataFrame:
    """Like ``pack_rows``, but keep the first row per id and text, ordered by the other columns."""
    return _deduplicate_by_key(
        pack_rows(docs), F.col("row").dropFields("text").cast("string")
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_key`` is in ``rejected``, preserving all columns."""
    keys = staged(rejected.select(DOC_KEY).distinct())
    return join_materialized(pack_rows(docs), keys, [DOC_KEY], "left_anti").select(
        "row.*"
    )


def staged(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so the shuffle output of
    successive steps, each about as large as the corpus, would accumulate on executor disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_duplicate_keys(df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Return rows whose ``key`` is duplicated, with the group's ``size`` and any ``aggregations``.

    Most keys are expected to be unique, so keys are counted separately and full rows are
    prefiltered, which keeps most non-matching rows out of the shuffle. ``df`` is read twice.
    """
    duplicate_keys = staged(
        df.groupBy(key)
        .agg(F.count("*").alias("size"), *aggregations)
        .filter("size > 1")
    )
    return lookup_join(
        prefilter_by_keys(df, duplicate_keys, [key]), duplicate_keys, [key], "inner"
    )


def _deduplicate_by_key(df: DataFrame, order_by: Column) -> DataFrame:
    return keep_first(df.withColumn("order", order_by), [DOC_KEY], "order").drop(
        "order"
    )
