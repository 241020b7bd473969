"""Byte-level BPE encoding and decoding, using DuckDB queries inside each Spark task.

Text is pre-tokenized into words with a regex. Each distinct word is expanded into one (token,
position) row per byte. A recursive CTE joins these rows to the merge table and merges each word's
leftmost lowest-ranked pair until no merges remain. Decoding is an ordered aggregation of token
bytes. Token ids match tiktoken's for the same rank file, without special tokens. They can differ
only around recently added Unicode characters that just one of the two regex engines supports.
"""

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    chunks,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from martlet.llm.corpus import read_table

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast, so its size is capped.
MAX_TOKENS = 2**20
# The recursive CTE is quadratic in word length. Longer words use an equivalent heap-based merge.
MAX_RECURSIVE_BYTES = 128

_CHUNK_BYTES = 2 * 2**20
_CHUNK_TOKENS = 2**18
_REMEMBERED_WORDS = 300_000

# Each row holds a token and its successor. A token's id is its rank.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, successor, is_final) AS (
    SELECT word, place, token, successor, false FROM single_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged) AS merged, arg_min(place, (merged << 8) + place) AS spot
            FROM tokens JOIN merges USING (token, successor)
            GROUP BY word
        )
        SELECT
            word,
            CASE WHEN place > spot THEN place - 1 ELSE place END,
            CASE WHEN place = spot + 1 THEN merged ELSE token END,
            CASE WHEN place = spot - 1 THEN merged ELSE successor END,
            spot IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT is_final AND place IS DISTINCT FROM spot
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM encoded LEFT JOIN vocabulary USING (token)
GROUP BY doc
HAVING count(digits) = count(*)
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from ``path``, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    fields = file.read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row's text and return its ``doc_id`` and ``token_ids``.

    With ``verify``, the same task also decodes the ids into a binary ``decoded`` column. Null and
    empty texts produce no tokens, and long texts and words are never truncated. Duplicate rows
    and null ids are processed like any other row. Extra columns are ignored.
    """

    def encode_batches(
        codec: _Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            ids = codec.encode(batch["text"].to_pylist(), pattern)
            verify_columns = {"decoded": codec.decode(ids)} if verify else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **verify_columns}
            )

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    output_fields = (
        "token_ids array<int>, decoded binary" if verify else "token_ids array<int>"
    )
    return _map_with_codec(docs, text, ranks, encode_batches, output_fields)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and ``decoded`` bytes.

    An empty or null array decodes to empty bytes. A null or unknown token id makes the result null.
    """

    def decode_batches(
        codec: _Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )

    ids = F.coalesce("token_ids", F.array()).alias("ids")
    return _map_with_codec(encoded, ids, ranks, decode_batches, "decoded binary")


def _map_with_codec(
    df: DataFrame,
    input_col: Column,
    ranks: Mapping[bytes, int],
    map_batches: Callable,
    output_fields: str,
) -> DataFrame:
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= MAX_TOKENS
    ):
        raise ValueError(
            f"a vocabulary needs all 256 bytes, and ranks below {MAX_TOKENS}"
        )
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(
        (dict(ranks), _build_merge_table(ranks))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*vocab_broadcast.value)) as codec:
            yield from map_batches(codec, batches)

    inputs = df.select(F.col("doc_id").cast("bigint"), input_col)
    return inputs.mapInArrow(process_partition, f"doc_id bigint, {output_fields}")


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs that concatenate to another vocabulary token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(dict(zip(("token", "successor", "merged"), columns)))


class _Codec:
    """Per-task BPE codec with an embedded DuckDB database and a cache of recently encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._known: dict[str, bytes] = {}
        self._database = duckdb.connect(config={"threads": 1})
        self._database.from_arrow(merges).create("merges")
        vocabulary = {
            "token": list(ranks.values()),
            "digits": [token.hex() for token in ranks],
        }
        self._database.from_arrow(pa.table(vocabulary)).create("vocabulary")

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: Sequence[str], pattern: str) -> pa.ListArray:
        splitter = regex.compile(pattern)
        words = [splitter.findall(text, concurrent=False) for text in texts]
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        uncached = [word for word in set().union(*words) if word not in self._known]
        self._known.update(
            zip(uncached, self._encode_words([word.encode() for word in uncached]))
        )

        id_buffers = [
            b"".join(map(self._known.__getitem__, doc_words)) for doc_words in words
        ]
        ids = np.frombuffer(b"".join(id_buffers), np.int32)
        offsets = lengths_to_offsets(
            [len(buffer) // ids.itemsize for buffer in id_buffers]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed int32 ids. Words in the vocabulary map to a single token."""
        ids_by_word, short_words = {}, []
        for word in words:
            if word in self._ranks:
                ids_by_word[word] = np.int32(self._ranks[word]).tobytes()
            elif len(word) > MAX_RECURSIVE_BYTES:
                ids_by_word[word] = np.array(
                    _merge_long_word(word, self._ranks), np.int32
                ).tobytes()
            else:
                short_words.append(word)
        if short_words:
            ids_by_word.update(zip(short_words, self._merge_pairs(short_words)))
        return [ids_by_word[word] for word in words]

    def _merge_pairs(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(word) for word in words])
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        successors = np.roll(tokens, -1)
        successors[np.cumsum(lengths) - 1] = -1
        columns = {
            **_position_columns("word", lengths),
            "token": tokens,
            "successor": successors,
        }
        self._database.register("single_bytes", pa.table(columns))
        merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
        offsets = (
            lengths_to_offsets(np.bincount(merged["word"])) * merged["token"].itemsize
        )
        return binary_array(merged["token"], offsets).to_pylist()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        decoded = []
        for batch_slice in slice_by_weight(lengths, _CHUNK_TOKENS):
            columns = {
                **_position_columns("doc", lengths[batch_slice]),
                "token": ids[batch_slice].flatten(),
            }
            self._database.register("encoded", pa.table(columns))
            result = self._database.sql(DECODE_SQL).to_arrow_table()
            order = pc.index_in(
                np.arange(len(lengths[batch_slice])), result["doc"].combine_chunks()
            )
            decoded += result["content"].take(order).chunks
        return pc.if_else(
            lengths > 0, pa.chunked_array(decoded, pa.binary()).combine_chunks(), b""
        )


def _position_columns(parent_col: str, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Return parent index and position columns for flattened sequences of the given lengths."""
    return {
        parent_col: parent_indices(lengths).astype(np.int32),
        "place": concat_ranges(0, lengths).astype(np.int32),
    }


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked pair using a heap, in ``O(n log n)`` time."""
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, ends[start], end))

    for pos in range(size):
        push_pair(pos)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def query_bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode(read_table(spark, corpus_dir), read_ranks(), verify=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
