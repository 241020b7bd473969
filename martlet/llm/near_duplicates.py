"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Two signatures differ at each position with probability at most one minus the Jaccard similarity, so
similar documents have signatures at a small Hamming distance. A signature is split into ``m``
chunks. By the pigeonhole principle, two signatures at a distance below ``2m`` have a chunk with at
most one mismatch. Each chunk is indexed once per position, with that position left out, so every
such pair is guaranteed to share a key (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). Candidates are then verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from martlet.llm.arrays import (
    WHITESPACE,
    lengths_to_offsets,
    chunks,
    concat_ranges,
    split_words,
)
from martlet.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    doc_id_from_key,
    keyed,
    pack_deduplicated_rows,
    read_table,
    staged,
    with_text,
)
from martlet.llm.linking import Matcher, find_roots_blockwise, with_roots
from martlet.operators.dedupe import keep_first
from martlet.operators.joins import lookup_join

# A signature keeps the lowest 16 bits of each MinHash value.
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_SYMBOLS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2 * 2**20
# Target size of one comparison block.
_BLOCK_SIGNATURES = 2_048
_BLOCK_TEXTS = 128
_BLOCK_SHINGLES = 2**19


@dataclass(frozen=True)
class SignatureLayout:
    """The layout of a signature: ``n_chunks`` chunks of ``chunk_symbols`` symbols each."""

    n_chunks: int
    chunk_symbols: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "SignatureLayout":
        """Choose a layout within ``miss_rate``, preferring longer chunks and then fewer chunks."""
        for chunk_symbols in range(8, 2, -1):
            for n_chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (layout := cls(n_chunks, chunk_symbols)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return layout
        raise ValueError(
            f"no signature finds a similarity of {similarity} that reliably"
        )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which a pair of signatures is guaranteed to be found."""
        return 2 * self.n_chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair at this Jaccard similarity exceeds ``max_distance``."""
        n = self.n_symbols
        return sum(
            math.comb(n, distance)
            * (1 - similarity) ** distance
            * similarity ** (n - distance)
            for distance in range(self.max_distance + 1, n + 1)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return each row's key, id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. Texts are split on ASCII whitespace with A-Z lowercased, and shingles are
    compared as 64-bit hashes. ``miss_rate`` bounds the false negative rate at the threshold; more
    similar pairs are missed far less often. Each connected component keeps its smallest id.

    A text shorter than ``shingle_words`` is a single shingle, and texts are never truncated. Null
    and empty texts match nothing. Null ids sort last, and ties are broken by a hash of the text.
    Duplicate rows all get the same result. Extra columns are ignored.
    """
    layout = SignatureLayout.for_similarity(similarity, miss_rate)
    signatures = staged(
        keyed(docs).mapInArrow(
            partial(
                _compute_signatures,
                shingle_words=shingle_words,
                n_symbols=layout.n_symbols,
            ),
            f"{DOC_KEY} {DOC_KEY_TYPE}, n_shingles bigint, digest binary, signature binary",
        )
    )
    # Deduplicate documents with identical shingle sets into a single node.
    unique_docs = staged(
        keep_first(
            signatures.filter("n_shingles > 0"), ["digest"], DOC_KEY
        ).withColumnRenamed(DOC_KEY, "node")
    )
    candidate_roots = find_hamming_components(unique_docs, layout)
    roots = _verify_components(
        docs, unique_docs, candidate_roots, Fraction(str(similarity)), shingle_words
    )

    root = F.coalesce("root", DOC_KEY)
    roots_by_digest = with_roots(unique_docs.select("digest", "node"), roots)
    return lookup_join(
        signatures.drop("signature"), roots_by_digest, ["digest"]
    ).select(
        DOC_KEY,
        doc_id_from_key(F.col(DOC_KEY)).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(root).alias("component_id"),
        (root == F.col(DOC_KEY)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``."""
    duplicate_keys = staged(
        find_near_duplicate_groups(docs, similarity)
        .filter(~F.col("kept"))
        .select(DOC_KEY)
    )
    return (
        pack_deduplicated_rows(docs)
        .join(duplicate_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def find_hamming_components(
    signatures: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return the ``root`` of each ``node`` with a signature within ``max_distance`` of another."""
    position = F.col("place")
    symbol_bytes = _SYMBOL_DTYPE.itemsize
    prefix_len = position % layout.chunk_symbols
    suffix_len = layout.chunk_symbols - 1 - prefix_len
    bucket = F.xxhash64(
        position,
        F.substring(
            "signature",
            (position - prefix_len) * symbol_bytes + 1,
            prefix_len * symbol_bytes,
        ),
        F.substring(
            "signature", (position + 1) * symbol_bytes + 1, suffix_len * symbol_bytes
        ),
    )
    members = signatures.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(layout.n_symbols - 1)))
    ).select(bucket.alias("bucket"), "node", F.lit(1).alias("weight"))
    payloads = signatures.select("node", F.col("signature").alias("payload"))
    matcher_factory = partial(_hamming_matcher, max_distance=layout.max_distance)
    return find_roots_blockwise(members, payloads, matcher_factory, _BLOCK_SIGNATURES)


def _verify_components(
    docs: DataFrame,
    unique_docs: DataFrame,
    candidate_roots: DataFrame,
    similarity: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Split each candidate component using the exact Jaccard similarity of its shingle sets."""
    nodes = candidate_roots.union(candidate_roots.select("root", "root").distinct())
    candidates = lookup_join(
        nodes, unique_docs.select("node", "n_shingles"), ["node"]
    ).select(
        F.col("node").alias(DOC_KEY),
        F.xxhash64("root").alias("bucket"),
        F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_TEXTS)).alias(
            "weight"
        ),
    )
    members = staged(with_text(staged(candidates), docs)).withColumnRenamed(
        DOC_KEY, "node"
    )
    payloads = members.select("node", F.col("text").alias("payload"))
    matcher_factory = partial(
        _jaccard_matcher, similarity=similarity, shingle_words=shingle_words
    )
    return find_roots_blockwise(
        members.drop("text"), payloads, matcher_factory, _BLOCK_SHINGLES
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, WHITESPACE)
    lengths = np.diff(words.bounds)
    term_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.terms.to_pylist()), np.uint64
    )
    # Zero-pad each text so that a short text still fills one shingle.
    offsets = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = term_hashes[words.codes]

    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    def sort_and_deduplicate(values: np.ndarray) -> np.ndarray:
        values.sort()
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

    shingle_counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    return [
        sort_and_deduplicate(hashes[start : start + n])
        for start, n in zip(offsets.tolist(), shingle_counts.tolist())
    ]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_symbols: int
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 32-bit values.
    seeds = [xxh3_64_intdigest(b"", seed) | 1 for seed in range(n_symbols)]
    multipliers = np.array(seeds, np.uint64).astype(np.uint32)[:, None]

    def compute_minhash(shingles: np.ndarray) -> bytes:
        values = shingles.astype(np.uint32)
        min_hashes = np.full(n_symbols, 2**32 - 1, np.uint32)
        for start, end in pairwise([*range(0, len(values), 2_048), len(values)]):
            np.minimum(
                min_hashes,
                (multipliers * values[start:end]).min(axis=1),
                out=min_hashes,
            )
        return min_hashes.astype(_SYMBOL_DTYPE).tobytes()

    for batch in chunks(batches, "text", _CHUNK_BYTES):
        shingle_sets = _shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "signature": pa.array(map(compute_minhash, shingle_sets), pa.binary()),
            }
        )


def _hamming_matcher(signatures: pa.Array, max_distance: int) -> Matcher:
    symbols = np.frombuffer(b"".join(signatures.to_pylist()), _SYMBOL_DTYPE).reshape(
        len(signatures), -1
    )
    return (
        lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
            1, np.uint8
        )
        <= max_distance
    )


def _jaccard_matcher(
    texts: pa.Array, similarity: Fraction, shingle_words: int
) -> Matcher:
    shingle_sets = _shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    shingles, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    in_query = np.zeros(len(shingles), bool)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = codes[offsets[query] : offsets[query + 1]]
        in_query[query_codes] = True
        hits = in_query[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_query[query_codes] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[query] + sizes[candidates] - intersection
        return intersection * similarity.denominator >= union * similarity.numerator

    return is_similar


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.85 similarity over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), similarity=0.85
    ).drop(DOC_KEY)
