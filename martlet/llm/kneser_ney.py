"""A distributed trigram model with interpolated modified Kneser-Ney smoothing.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Texts are tokenized on ASCII whitespace and padded with two start markers and one end marker. Words
and n-grams are identified by 64-bit hashes and are never pruned or collected to the driver.

The model stores each n-gram's discounted count (``own``). Unigrams and bigrams also act as
contexts, so they store the summed count of their successors (``total``) and the discount mass
subtracted from it (``taken``). These values are dictionary-encoded, with the codes in ``kinds``.
The orders are interpolated only at scoring time, so training never joins them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martlet.llm.arrays import (
    WHITESPACE,
    lengths_to_offsets,
    chunks,
    distinct,
    factorize_rows,
    hash_words,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from martlet.llm.corpus import keyed, staged
from martlet.llm.shards import (
    SHARD_WRITE_OPTIONS,
    VectorEncoder,
    array_vectors,
    binary_vectors,
    flatten_group,
    concat_vectors,
    get_shard_ids,
    shard_rows,
    choose_num_shards,
)
from martlet.operators.frames import union_all
from martlet.storage.scratch import delete_materialized, materialize_buckets

CHUNK_BYTES = 2 * 2**20
# Estimated size of a word plus its separator, used only to size the shards.
WORD_BYTES = 6
# Minimum amount of text that justifies an additional round.
ROUND_BYTES = 48 * 2**20
# Weights are fixed-point integers so that sums do not depend on the order of addition.
UNITS_PER_NAT = 2**20

NGRAM_ORDERS = (1, 2, 3)

# Relative number of shards per round. Earlier rounds get more, as fewer counts are on disk yet.
_ROUND_SPLITS = (4, 3, 2)
# Task startup costs about as much as processing one shard or chunk in a round.
_GROUPS_PER_TASK = 6
# Words never contain a space, so they cannot be mistaken for these markers.
_START, _END = (
    np.uint64(xxh3_64_intdigest(marker)).view(np.int64)
    for marker in (b"<s> ", b"</s> ")
)
# Fallback discounts for counts of 1, 2 and 3+, when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_NEIGHBOURS_SCHEMA = "shard int, " + ", ".join(f"{name} binary" for name in "uvwxn")
# An n-gram's count, its number of successors with counts of 1, 2 and 3+, and their summed count.
_COUNT_COLUMNS = ("n", "n1", "n2", "n3", "total")
# The counts of an n-gram that occurs once. Rows of singletons store nulls instead.
_SINGLETON_COUNTS = (1, 1, 0, 0, 1)
_NGRAMS_SCHEMA = "shard int, length int, keys array<bigint>, kinds array<int>"
# Adds, for each dictionary entry, the number of keys that use it (``alike``) and its counts.
_COUNTS_SCHEMA = f"{_NGRAMS_SCHEMA}, " + ", ".join(
    f"{name} array<bigint>" for name in ("alike", *_COUNT_COLUMNS)
)


@dataclass(frozen=True)
class LanguageModel:
    """The materialized ``grams`` table, bucketed by ``shard``, and the model-wide constants.

    Each row holds sorted ``keys`` of one order (``length``) in one of the ``n_shards``. ``kinds``
    indexes into the row's probability terms ``own``, ``taken`` and ``total``, and is omitted for
    singleton rows. Every word, seen or unseen, gets a pseudo-count ``spare`` out of the ``total``
    unigram count.
    """

    grams: DataFrame
    n_shards: int
    spare: float
    total: int

    @property
    def log_unseen(self) -> float:
        """The log probability of an unseen word."""
        return math.log(self.spare / self.total)


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on every trigram of every row, without pruning rare or long words.

    The shuffle needs several times the disk space of the input text, so the shards are counted in
    a few rounds, each of which rescans the input.
    """
    texts = keyed(docs).select("text")
    n_bytes = texts.agg(F.zeroifnull(F.sum(text_size()))).first()[0]
    n_shards = choose_num_shards(2 * n_bytes // WORD_BYTES)
    n_rounds = choose_num_rounds(n_bytes, len(_ROUND_SPLITS))
    round_by_slot = parent_indices(np.array(_ROUND_SPLITS[:n_rounds]))
    round_by_shard = round_by_slot[np.arange(n_shards) * len(round_by_slot) // n_shards]

    def count_round(round_id: int) -> DataFrame:
        count_partition = partial(_count_neighbours, is_due=round_by_shard == round_id)
        shards = texts.mapInArrow(count_partition, _NEIGHBOURS_SCHEMA).groupBy("shard")
        counts = shards.applyInArrow(
            lambda shard: _counts(shard, n_shards), _COUNTS_SCHEMA
        )
        return staged(counts, **SHARD_WRITE_OPTIONS)

    round_counts = [count_round(round_id) for round_id in range(n_rounds)]
    unigram_shards = union_all(round_counts).filter("length = 1").groupBy("shard")
    unigram_counts = staged(
        unigram_shards.applyInArrow(
            lambda shard: _merge_unigram_counts(shard, n_shards), _COUNTS_SCHEMA
        ),
        **SHARD_WRITE_OPTIONS,
    )
    all_counts = [unigram_counts, *(df.filter("length > 1") for df in round_counts)]
    frequencies, total = _counts_of_counts(union_all(all_counts))
    discounts = {
        length: _estimate_discounts(frequencies[length]) for length in NGRAM_ORDERS
    }

    def apply_discounts() -> Iterator[DataFrame]:
        for counts, materialized in zip(all_counts, [unigram_counts, *round_counts]):
            yield counts.select(
                "shard", "length", "keys", "kinds", *_probability_terms(discounts)
            )
            delete_materialized(materialized)

    n_buckets = choose_num_tasks(docs.sparkSession, n_shards)
    ngrams = materialize_buckets(
        apply_discounts(), "shard", n_buckets, **SHARD_WRITE_OPTIONS
    )
    vocab_size, n1, n2 = sum(frequencies[1].values()), *(
        frequencies[1].get(n, 0) for n in (1, 2)
    )
    # The unseen word and the end marker can be predicted even without any training text.
    uniform_prob = 1 / (max(vocab_size, 1) + 1)
    discount_mass = (
        _discount_mass([n1, n2, vocab_size - n1 - n2], discounts[1]) if total else 1
    )
    return LanguageModel(ngrams, n_shards, uniform_prob * discount_mass, total or 1)


def text_size() -> Column:
    """Return the size of ``text`` in bytes, plus one word's worth for the end marker."""
    return F.octet_length("text").cast("bigint") + WORD_BYTES


def choose_num_rounds(n_bytes: int, max_rounds: int) -> int:
    """Return the number of rounds for ``n_bytes`` of text, capped to keep the scan cost linear."""
    return min(n_bytes // ROUND_BYTES + 1, max_rounds)


def choose_num_tasks(spark: SparkSession, n_groups: int) -> int:
    """Return the task count for ``n_groups`` shards or chunks, batching once all cores are busy."""
    busy_cores = min(n_groups, spark.sparkContext.defaultParallelism)
    return max(busy_cores, math.ceil(n_groups / _GROUPS_PER_TASK))


def extract_ngrams(
    texts: pa.Array,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the n-grams of each order that end at each word or marker, and the text offsets.

    Each order is a pair of n-gram keys and shard keys. Trigrams are sharded by their context.
    """
    words, offsets = _hash_words_with_markers(texts)
    bigrams = _key(np.roll(words, 1), words)
    contexts = np.roll(bigrams, 1)
    return [
        (words, words),
        (bigrams, bigrams),
        (_key(contexts, words), contexts),
    ], offsets


def compute_log_prob_weights(
    terms_by_order: list[dict[str, np.ndarray]], pseudo_count: float, total: int
) -> np.ndarray:
    """Return each word's fixed-point log probability relative to an unseen word with no context.

    ``terms_by_order`` holds the probability terms for each order from ``extract_ngrams``. The
    result is undefined at start markers.
    """

    def quantize_log(factors: np.ndarray) -> np.ndarray:
        return np.rint(np.log(factors) * UNITS_PER_NAT)

    weights = quantize_log(1 + terms_by_order[0]["own"] / pseudo_count)
    probs = (terms_by_order[0]["own"] + pseudo_count) / total
    for lower_terms, terms in zip(terms_by_order, terms_by_order[1:]):
        discount_mass, context_total = (
            np.roll(lower_terms[name], 1) for name in ("taken", "total")
        )
        backoff_mass = discount_mass * probs
        weights += quantize_log(discount_mass / context_total) + quantize_log(
            1 + terms["own"] / backoff_mass
        )
        probs = (terms["own"] + backoff_mass) / context_total
    return weights.astype(np.int64)


def shard_ngrams(
    length: int,
    shard_keys: np.ndarray,
    n_shards: int,
    columns: dict[str, np.ndarray],
    encoder: VectorEncoder = array_vectors,
) -> pa.Table:
    """Partition n-grams by ``shard_keys`` with ``shard_rows`` and add their order as ``length``."""
    table = pa.table(shard_rows(shard_keys, n_shards, columns, encoder))
    return table.add_column(
        1, "length", pa.repeat(pa.scalar(length, pa.int32()), len(table))
    )


def _hash_words_with_markers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and markers in order, and each text's offsets into them."""
    hashes, offsets = hash_words(texts, WHITESPACE)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + 3)
    words = np.full(padded_offsets[-1], _START, np.int64)
    words[concat_ranges(padded_offsets[:-1] + 2, lengths)] = hashes
    words[padded_offsets[1:] - 1] = _END
    return words, padded_offsets


def _key(*words: np.ndarray) -> np.ndarray:
    """Combine word hashes into n-gram keys. The first array may itself hold n-gram keys."""
    unsigned = (column.view(np.uint64) for column in words)
    return reduce(lambda keys, word: (keys << 1 | keys >> 63) ^ word, unsigned).view(
        np.int64
    )


def _count_neighbours(
    batches: Iterable[pa.RecordBatch], is_due: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the windows ``u v w x`` whose bigram ``v w`` is in a shard selected by ``is_due``."""
    n_shards = len(is_due)
    for batch in chunks(batches, "text", CHUNK_BYTES):
        words, _ = _hash_words_with_markers(batch["text"])
        shard_ids = get_shard_ids(_key(words[:-1], words[1:]), n_shards)
        positions = np.flatnonzero(is_due[shard_ids] & (words[:-1] != _END))
        columns = [
            words.take(positions + shift, mode="wrap") for shift in (-1, 0, 1, 2)
        ]
        windows = distinct(_key(*columns))
        u, v, w, x = (column[windows.places] for column in columns)
        window_counts = {
            "u": u,
            "v": v,
            "w": w,
            "x": x,
            "n": np.bincount(windows.codes),
        }
        yield shard_rows(_key(v, w), n_shards, window_counts, binary_vectors)


def _counts(shard: pa.Table, n_shards: int) -> pa.Table:
    """Count a shard's bigrams and the trigrams they start, and compute partial unigram counts.

    Lower orders use continuation counts: the number of distinct words that precede an n-gram.
    """
    u, v, w, x, n = (
        concat_vectors(shard[name], range(len(shard)), np.int64) for name in "uvwxn"
    )
    bigrams = distinct(_key(v, w))
    non_final_indices = np.flatnonzero(w != _END)
    trigrams = distinct(_key(v, w, x)[non_final_indices])
    context_codes = bigrams.codes[non_final_indices[trigrams.places]]
    trigram_counts = {
        "keys": trigrams.values,
        "n": _sum_by_code(trigrams.codes, n[non_final_indices], len(context_codes)),
    }

    continuation_indices = distinct(_key(u, v, w)).places
    suffix_codes = bigrams.codes[
        continuation_indices[w[continuation_indices] != _START]
    ]
    bigram_counts = _aggregate_ngram_counts(
        bigrams.values, suffix_codes, context_codes, trigram_counts["n"]
    )

    unigrams = distinct(np.concatenate([v[bigrams.places], w[bigrams.places]]))
    v_codes, w_codes = np.split(unigrams.codes, 2)
    unigram_counts = _aggregate_ngram_counts(
        unigrams.values, w_codes[bigram_counts["n"] > 0], v_codes, bigram_counts["n"]
    )
    return pa.concat_tables(
        [
            _dictionary_encode_counts(1, unigrams.values, n_shards, unigram_counts),
            *_shard_by_frequency(2, bigrams.values, n_shards, bigram_counts),
            *_shard_by_frequency(
                3, bigrams.values[context_codes], n_shards, trigram_counts
            ),
        ],
        promote_options="default",
    )


def _shard_by_frequency(
    length: int, shard_keys: np.ndarray, n_shards: int, counts: dict[str, np.ndarray]
) -> Iterator[pa.Table]:
    """Yield the singleton n-grams without counts, then the remaining n-grams with their counts."""
    is_singleton = (counts["n"] == 1) & (counts.get("total", 1) == 1)
    singletons = shard_ngrams(
        length,
        shard_keys[is_singleton],
        n_shards,
        {"keys": counts["keys"][is_singleton]},
    )
    n_keys = pc.list_value_length(singletons["keys"]).to_numpy().astype(np.int64)
    yield singletons.append_column(
        "alike", array_vectors(n_keys, np.arange(len(singletons) + 1))
    )
    remaining_indices = np.flatnonzero(~is_singleton)
    remaining_counts = {
        name: values[remaining_indices] for name, values in counts.items()
    }
    yield _dictionary_encode_counts(
        length, shard_keys[remaining_indices], n_shards, remaining_counts
    )


def _dictionary_encode_counts(
    length: int, shard_keys: np.ndarray, n_shards: int, counts: dict[str, np.ndarray]
) -> pa.Table:
    """Build shard rows with dictionary-encoded counts. The n-grams must be sorted by shard."""
    shard_ids = get_shard_ids(shard_keys, n_shards)
    names = [name for name in _COUNT_COLUMNS if name in counts]
    unique_indices, codes = factorize_rows(shard_ids, *(counts[name] for name in names))
    dictionary = {"alike": np.bincount(codes)} | {
        name: counts[name][unique_indices] for name in names
    }
    offsets = run_offsets(shard_ids)
    codes = codes - np.repeat(codes[offsets[:-1]], np.diff(offsets))
    return (
        shard_ngrams(length, shard_keys[unique_indices], n_shards, dictionary)
        .add_column(2, "keys", array_vectors(counts["keys"], offsets))
        .add_column(3, "kinds", array_vectors(codes, offsets))
    )


def _aggregate_ngram_counts(
    keys: np.ndarray, suffix_codes: np.ndarray, context_codes: np.ndarray, n: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute continuation and successor counts for ``keys`` from the next higher order.

    ``suffix_codes`` and ``context_codes`` index into ``keys``. ``n`` holds the higher-order counts,
    aligned with ``context_codes``.
    """
    contributions = {"n1": n == 1, "n2": n == 2, "n3": n >= 3, "total": n}
    successor_counts = {
        name: _sum_by_code(context_codes, values, len(keys))
        for name, values in contributions.items()
    }
    return {
        "keys": keys,
        "n": np.bincount(suffix_codes, minlength=len(keys)),
        **successor_counts,
    }


def _sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(codes, values, size).astype(np.int64)


def _merge_unigram_counts(shard: pa.Table, n_shards: int) -> pa.Table:
    """Sum a shard's partial unigram counts by key."""
    partial_counts = flatten_group(shard.drop_columns("length"))
    n_keys, n_entries = (
        pc.list_value_length(shard[name]).to_numpy() for name in ("keys", "alike")
    )
    entry_indices = partial_counts["kinds"] + np.repeat(
        lengths_to_offsets(n_entries)[:-1], n_keys
    )
    keys, _, codes = distinct(partial_counts["keys"])
    counts = {
        name: _sum_by_code(codes, partial_counts[name][entry_indices], len(keys))
        for name in _COUNT_COLUMNS
    }
    return _dictionary_encode_counts(1, keys, n_shards, {"keys": keys, **counts})


def _counts_of_counts(counts: DataFrame) -> tuple[dict[int, dict[int, int]], int]:
    """Return how many n-grams per order have counts of 1 to 4 and 5+, and the unigram total."""
    entries = F.arrays_zip("alike", F.coalesce("n", F.array(F.lit(1))).alias("n"))
    rows = (
        counts.select("length", F.inline(entries))
        .filter("n > 0")
        .groupBy("length", F.least("n", F.lit(5)).alias("level"))
        .agg(F.sum("alike").alias("grams"), F.expr("sum(n * alike)").alias("total"))
        .collect()
    )
    frequencies = {
        n: {row.level: row.grams for row in rows if row.length == n}
        for n in NGRAM_ORDERS
    }
    return frequencies, sum(row.total for row in rows if row.length == 1)


def _estimate_discounts(n: dict[int, int]) -> tuple[float, ...]:
    """Estimate one order's discounts from the number of n-grams with counts of 1 to 4."""
    if not n.keys() >= {1, 2, 3, 4}:
        return _DEFAULT_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in range(1, 4)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _discount_mass(frequencies: Iterable, discounts: Iterable) -> Column | float:
    """Return the total discount, given the number of n-grams with counts of 1, 2 and 3+."""
    return sum(
        frequency * discount for frequency, discount in zip(frequencies, discounts)
    )


def _probability_terms(discounts: dict[int, tuple[float, ...]]) -> list[Column]:
    """Derive ``own``, ``taken`` and ``total`` from a row's counts. Trigrams use only ``own``."""
    n, n1, n2, n3, total = (
        F.when(F.isnull("n"), F.array(F.lit(singleton_count))).otherwise(
            F.coalesce(name, F.array())
        )
        for name, singleton_count in zip(_COUNT_COLUMNS, _SINGLETON_COUNTS)
    )
    # Indexed by order and count. The discount is zero for a zero count and above the highest order.
    discount_table = F.lit(
        [*([0.0, *discounts[length]] for length in NGRAM_ORDERS), [0.0] * 4]
    )
    order_discounts = discount_table[F.col("length") - 1]
    next_order_discounts = discount_table[F.col("length")]
    successor_counts = F.arrays_zip(
        n1.alias("n1"), n2.alias("n2"), n3.alias("n3"), total.alias("total")
    )

    def context_discount_mass(entry: Column) -> Column:
        frequencies, successor_discounts = zip(
            *((entry[f"n{count}"], next_order_discounts[count]) for count in (1, 2, 3))
        )
        # The end marker has no successors, so it backs off entirely to the lower order.
        return F.when(
            entry["total"] > 0, _discount_mass(frequencies, successor_discounts)
        ).otherwise(1.0)

    return [
        F.transform(
            n, lambda count: count - order_discounts[F.least(count, F.lit(3))]
        ).alias("own"),
        F.transform(successor_counts, context_discount_mass).alias("taken"),
        F.transform(total, lambda count: F.greatest(count, F.lit(1.0))).alias("total"),
    ]
