"""Filter out documents with high perplexity under a language model trained on trusted text.

Scoring joins the corpus n-grams with the bucketed model, which stays in place. N-grams are
deduplicated within each chunk of documents, so frequent ones do not skew a shard. The matched
probability terms are dictionary-encoded and cogrouped with their chunk, so individual n-gram
occurrences are never shuffled.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.llm.arrays import (
    lengths_to_offsets,
    find_hashes,
    parent_indices,
    concat_ranges,
    find_representatives,
    run_offsets,
)
from martlet.llm.corpus import DOC_KEY, join_materialized, keyed, read_table, staged
from martlet.llm.kneser_ney import (
    CHUNK_BYTES,
    NGRAM_ORDERS,
    UNITS_PER_NAT,
    WORD_BYTES,
    LanguageModel,
    shard_ngrams,
    extract_ngrams,
    choose_num_rounds,
    choose_num_tasks,
    text_size,
    train,
    compute_log_prob_weights,
)
from martlet.llm.shards import (
    binary_vectors,
    concat_vectors,
    get_shard_ids,
    choose_num_shards,
)
from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join, prefilter_by_keys
from martlet.storage.scratch import delete_materialized

_MAX_ROUNDS = 11
_KEY_BYTES = _SHARE_BYTES = 8
# When computing id range boundaries, each id is counted once per this many bytes of its text.
_BYTES_PER_COUNT = 1_024
# An unseen n-gram has no probability mass of its own and backs off fully to the lower order.
_UNSEEN_DEFAULTS = {"own": 0.0, "taken": 1.0, "total": 1.0}
_LOOKUP_COLUMNS = ("kinds", *_UNSEEN_DEFAULTS)
_LOOKUP_SCHEMA = "shard int, length int, chunk int, " + ", ".join(
    f"{name} binary" for name in _LOOKUP_COLUMNS
)


def score(
    docs: DataFrame, model: LanguageModel, rounds: int | None = None
) -> DataFrame:
    """Return the key, id, ``lang``, ``n_words`` and ``perplexity`` of each row.

    The end-of-text token is also scored. Perplexity is null for texts without words. The full set
    of n-grams needs more disk than the corpus, so the join runs in sequential ``rounds``. By
    default there are up to eleven, depending on corpus size.
    """
    texts = keyed(docs, "lang")
    score_schema = (
        StructType(list(texts.drop("text").schema))
        .add("n_words", "long")
        .add("weight", "long")
    )
    sizes = staged(texts.select("doc_id", text_size().alias("size")))
    n_bytes = sizes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    rounds = choose_num_rounds(n_bytes, _MAX_ROUNDS) if rounds is None else rounds
    round_filters = _balanced_range_filters(sizes, rounds)
    n_chunks = n_bytes // rounds // CHUNK_BYTES + 1
    delete_materialized(sizes)
    texts = texts.withColumn(
        "chunk", F.pmod(F.xxhash64(DOC_KEY), F.lit(n_chunks)).cast("int")
    )
    n_tasks = choose_num_tasks(docs.sparkSession, n_chunks)

    ngrams, n_shards, spare, total = (
        model.grams,
        model.n_shards,
        model.spare,
        model.total,
    )
    # A chunk has about two distinct n-grams per word. If these would overload the shards of a
    # small model, replicate each shard so that every replica serves a subset of the chunks.
    n_replicas = choose_num_shards(2 * n_bytes // WORD_BYTES // rounds // n_shards)
    group_keys = ["shard", "copy"] if n_replicas > 1 else ["shard"]
    if n_replicas > 1:
        ngrams = ngrams.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
    replica_id = F.col("chunk") % n_replicas

    def score_round(predicate: Column) -> DataFrame:
        by_chunk = (
            texts.filter(predicate).repartitionById(n_tasks, "chunk").groupBy("chunk")
        )
        requests = by_chunk.applyInArrow(
            lambda chunk: _distinct_ngrams(chunk, n_shards),
            "shard int, length int, keys binary, chunk int",
        )
        lookup_results = (
            requests.withColumn("copy", replica_id)
            .groupBy(group_keys)
            .cogroup(ngrams.groupBy(group_keys))
            .applyInArrow(_lookup_probability_terms, _LOOKUP_SCHEMA)
            .repartitionById(n_tasks, "chunk")
        )
        return by_chunk.cogroup(lookup_results.groupBy("chunk")).applyInArrow(
            lambda chunk, terms: _score_texts(chunk, terms, n_shards, spare, total),
            score_schema,
        )

    n_words = F.col("n_words")
    perplexity = F.exp(
        -model.log_unseen - F.col("weight") / UNITS_PER_NAT / (n_words + 1)
    )
    return union_all(
        staged(score_round(predicate)) for predicate in round_filters
    ).select(
        DOC_KEY,
        "doc_id",
        "lang",
        n_words,
        F.when(n_words > 0, perplexity).alias("perplexity"),
    )


def classify_by_perplexity(
    docs: DataFrame, trusted: DataFrame, fence: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Score each row with a model trained on the ``trusted`` documents and flag the rows to keep.

    A row is ``kept`` if its perplexity is at most its language's ``threshold``. The threshold is
    Q3 + ``fence`` * IQR on a log scale, so a fence of zero rejects a quarter of the rows. Training
    texts are flagged ``is_trusted`` and excluded from the approximate quartiles because their
    perplexity is biased low. A language with fewer than ``min_docs`` remaining texts falls back to
    the corpus-wide threshold. If there is none, every row with words is kept.

    Null and empty texts are rejected, and long texts are not truncated. A null language forms its
    own group. Duplicate rows and null ids are treated like any other row. Extra columns are ignored.
    """
    text_hash = F.col(DOC_KEY)["text_hash"].alias("text_hash")
    trusted_hashes = (
        keyed(trusted).select(text_hash, F.lit(True).alias("is_trusted")).distinct()
    )
    scores = score(docs, train(trusted)).select("*", text_hash)
    scores = staged(
        lookup_join(scores, trusted_hashes, ["text_hash"]).withColumn(
            "is_trusted", F.isnotnull("is_trusted")
        )
    )

    quartiles = F.percentile_approx(F.log("perplexity"), [0.25, 0.75])
    upper_bound = F.exp(quartiles[1] + fence * (quartiles[1] - quartiles[0]))
    threshold = F.when(F.count("perplexity") >= min_docs, upper_bound).alias(
        "threshold"
    )
    language = F.struct("lang").alias("language")
    held_out = scores.filter(~F.col("is_trusted"))
    lang_thresholds = held_out.groupBy(language).agg(threshold)
    corpus_threshold = held_out.agg(threshold).scalar()
    is_kept = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.col("n_words") > 0
    )
    return (
        lookup_join(scores.select("*", language), staged(lang_thresholds), ["language"])
        .withColumn("threshold", F.coalesce("threshold", corpus_threshold))
        .withColumn("kept", is_kept)
        .drop("language", "text_hash")
    )


def _balanced_range_filters(sizes: DataFrame, n_parts: int) -> list[Column]:
    """Return predicates that split all rows into partitions of similar total ``size``.

    Partitions are id ranges, which allows row group pruning on read. Rows with a null id, or with
    an id large enough to fill a partition by itself, are hash-partitioned instead.
    """
    if n_parts == 1:
        return [F.lit(True)]
    doc_id = F.col("doc_id")
    weight = (F.col("size") / _BYTES_PER_COUNT + F.rand(0)).cast("int")
    weighted_ids = sizes.select(
        F.explode(F.array_repeat(doc_id, weight)).alias("doc_id")
    )
    quantiles = F.percentile_approx(doc_id, [i / n_parts for i in range(n_parts + 1)])
    bounds = weighted_ids.agg(quantiles).first()[0] or [0] * (n_parts + 1)
    use_hash = doc_id.isNull() | doc_id.isin(
        [low for low, high in pairwise(bounds) if low == high]
    )
    starts = [F.lit(True), *(doc_id >= bound for bound in bounds[1:-1]), F.lit(False)]
    return [
        (use_hash | (start & ~end))
        & (~use_hash | (F.pmod(F.hash(DOC_KEY), n_parts) == i))
        for i, (start, end) in enumerate(pairwise(starts))
    ]


def _distinct_ngrams(chunk: pa.Table, n_shards: int) -> pa.Table:
    """Return a chunk's distinct n-gram ``keys``, grouped by shard and n-gram length."""
    tables = []
    for length, (keys, shard_keys) in zip(
        NGRAM_ORDERS, extract_ngrams(chunk["text"])[0]
    ):
        unique_idx, _ = find_representatives(keys)
        columns = {"keys": keys[unique_idx]}
        tables.append(
            shard_ngrams(
                length, shard_keys[unique_idx], n_shards, columns, binary_vectors
            )
        )
    rows = pa.concat_tables(tables)
    return rows.append_column("chunk", pa.repeat(chunk["chunk"][0], len(rows)))


def _probability_term_names(length: int) -> list[str]:
    """Return the term names for an n-gram length. The highest order is never used as a context."""
    return ["own"] if length == NGRAM_ORDERS[-1] else list(_UNSEEN_DEFAULTS)


def _lookup_probability_terms(wanted: pa.Table, shard: pa.Table) -> pa.Table:
    """Replace each row's ``keys`` with dictionary codes (``kinds``) and one set of terms per code."""
    requests = wanted.select(["shard", "length", "chunk"])
    lengths = wanted["length"].to_numpy()
    for name in _LOOKUP_COLUMNS:
        requests = requests.append_column(name, pa.nulls(len(requests), pa.binary()))
    tables = [requests[:0]]
    key_counts = pc.binary_length(wanted["keys"]).to_numpy() // _KEY_BYTES
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        shard_codes, terms = _lookup_dictionary_codes(
            concat_vectors(wanted["keys"], row_idx, np.int64), length, shard
        )
        request_idx = parent_indices(key_counts[row_idx])
        bounds = lengths_to_offsets(key_counts[row_idx])
        unique_idx, representative_idx = find_representatives(
            request_idx * len(terms["own"]) + shard_codes
        )
        starts = np.searchsorted(unique_idx, bounds)
        codes = np.empty(len(shard_codes), np.min_scalar_type(np.diff(starts).max()))
        codes[unique_idx] = concat_ranges(0, np.diff(starts))
        encoded = {
            name: binary_vectors(terms[name][shard_codes[unique_idx]], starts)
            for name in terms
        }
        encoded["kinds"] = binary_vectors(codes.take(representative_idx), bounds)
        rows = requests.take(row_idx)
        tables.append(
            pa.table(dict(zip(rows.column_names, rows.columns)) | encoded, rows.schema)
        )
    return pa.concat_tables(tables)


def _lookup_dictionary_codes(
    keys: np.ndarray, length: int, shard: pa.Table
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each key's dictionary code and the shard's term arrays. Code 0 means unseen."""
    codes = np.zeros(len(keys), np.int64)
    terms = {
        name: np.array([_UNSEEN_DEFAULTS[name]])
        for name in _probability_term_names(length)
    }
    for row in np.flatnonzero(shard["length"].to_numpy() == length).tolist():
        hits, positions = find_hashes(shard["keys"][row].values.to_numpy(), keys)
        stored_codes = shard["kinds"][row]
        row_codes = (
            stored_codes.values.to_numpy()[positions] if stored_codes.is_valid else 0
        )
        codes[hits] = len(terms["own"]) + row_codes
        for name, values in terms.items():
            terms[name] = np.concatenate([values, shard[name][row].values.to_numpy()])
    return codes, terms


def _probability_term_indices(
    lookup_results: pa.Table, row_idx: np.ndarray, key_counts: np.ndarray
) -> np.ndarray:
    """Return each key's index into the concatenated term arrays of the given lookup rows."""
    buffers = (lookup_results["kinds"][row].as_buffer() for row in row_idx)
    codes = [
        np.frombuffer(data, f"u{len(data) // n_keys}")
        for data, n_keys in zip(buffers, key_counts)
    ]
    dictionary_sizes = (
        pc.binary_length(lookup_results["own"]).to_numpy()[row_idx] // _SHARE_BYTES
    )
    return np.repeat(
        lengths_to_offsets(dictionary_sizes)[:-1], key_counts
    ) + np.concatenate(codes)


def _score_texts(
    chunk: pa.Table, lookup_results: pa.Table, n_shards: int, spare: float, total: int
) -> pa.Table:
    """Replace each text in a chunk with ``n_words`` and the summed ``weight`` of its n-grams."""
    (ngrams, bounds), terms = extract_ngrams(chunk["text"]), []
    shard_order = np.argsort(lookup_results["shard"].to_numpy())
    for length, (keys, shard_keys) in zip(NGRAM_ORDERS, ngrams):
        row_idx = shard_order[
            lookup_results["length"].to_numpy()[shard_order] == length
        ]
        unique_idx, representative_idx = find_representatives(keys)
        shard_ids = get_shard_ids(shard_keys[unique_idx], n_shards)
        request_order, codes = np.argsort(shard_ids, kind="stable"), np.empty_like(
            representative_idx
        )
        key_counts = np.diff(run_offsets(shard_ids[request_order]))
        codes[unique_idx[request_order]] = _probability_term_indices(
            lookup_results, row_idx, key_counts
        )
        codes = codes.take(representative_idx)
        names = _probability_term_names(length)
        terms.append(
            {
                name: concat_vectors(lookup_results[name], row_idx, float)[codes]
                for name in names
            }
        )
    token_weights = compute_log_prob_weights(terms, spare, total)
    token_weights[bounds[:-1]] = token_weights[bounds[:-1] + 1] = 0
    n_words = np.diff(bounds) - 3
    doc_weights = np.add.reduceat(token_weights, bounds[:-1])
    rows = chunk.drop_columns(["text", "chunk"])
    return rows.append_column("n_words", pa.array(n_words)).append_column(
        "weight", pa.array(doc_weights)
    )


def query_perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify documents by perplexity, training on those labelled high-quality and non-toxic."""
    docs = read_table(spark, folder)
    trusted_labels = read_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    doc_id = F.col("doc_id").cast("bigint")
    trusted_ids = staged(trusted_labels.select(doc_id).distinct())
    # Prefilter so that few untrusted texts are shuffled when there are too many ids to broadcast.
    candidates = prefilter_by_keys(
        docs.withColumn("doc_id", doc_id), trusted_ids, ["doc_id"]
    )
    return classify_by_perplexity(
        docs, join_materialized(candidates, trusted_ids, ["doc_id"])
    ).drop(DOC_KEY)
