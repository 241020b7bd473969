"""A positional inverted index of a corpus, with phrase and proximity search.

The corpus is indexed in segments of a few megabytes, each with its own posting lists. This avoids
skew from frequent terms and lets searches run on all segments in parallel. Words are delimited by
non-alphanumeric ASCII characters, and A-Z is lowercased.

An index is a DataFrame that can be stored as Parquet. It has one row per ``segment`` and ``term``,
with the term's ``positions`` in the segment. A sentinel row with an empty term lists the segment's
``docs``.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import (
    NON_ALPHANUMERIC,
    binary_array,
    lengths_to_offsets,
    chunks,
    concat_binary,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    split_words,
)
from martlet.llm.corpus import DOC_KEY, DOC_KEY_TYPE, keyed, staged
from martlet.operators.frames import union_all

_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 2**20


def build_index(docs: DataFrame, segment_bytes: int = 8 * 2**20) -> DataFrame:
    """Index every word of every document. A document is never split across segments."""
    return keyed(docs).mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes),
        "segment bigint, term binary, positions binary, "
        f"docs array<struct<{DOC_KEY}: {DOC_KEY_TYPE}, doc_id: bigint, n_words: bigint>>",
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_key``, ``doc_id`` and ``n_words`` of every indexed row."""
    return index.select(F.inline("docs"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return the ``doc_key`` and ``[start, end)`` word span of every match of each ``phrase``.

    Words must appear in order, with at most ``slop`` intervening words in total. The shortest match
    is returned for each start position. Phrases with no words match nothing. Phrases are broadcast
    in blocks of about ``block_bytes``, and each block requires one scan of the index.
    """
    phrases = staged(phrases.select("phrase").filter(F.isnotnull("phrase")).distinct())
    total_bytes = phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("phrase"), F.lit(n_blocks))
    return union_all(
        _search_phrase_block(index, phrases.filter(block_id == n), slop)
        for n in range(n_blocks)
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        chunks(batches, "text", segment_bytes), first_segment_id
    ):
        terms, term_ids, word_offsets = split_words(batch["text"], NON_ALPHANUMERIC)
        postings = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(_POSITION_DTYPE)
        list_bytes = (
            np.bincount(term_ids, minlength=len(terms) + 1) * _POSITION_DTYPE.itemsize
        )
        docs = batch.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(word_offsets))
        )
        doc_list_offsets = np.append(
            np.zeros(len(terms) + 1, np.int32), np.int32(len(docs))
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(terms) + 1, segment_id),
                "term": pa.concat_arrays([terms.cast(pa.binary()), pa.array([b""])]),
                "positions": binary_array(
                    postings, lengths_to_offsets(list_bytes)
                ).cast(pa.binary()),
                "docs": pa.ListArray.from_arrays(
                    doc_list_offsets, docs.to_struct_array()
                ),
            }
        )


def _search_phrase_block(index: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    spark = index.sparkSession
    phrases = block.toArrow()["phrase"].combine_chunks()
    words = split_words(phrases, NON_ALPHANUMERIC)
    terms = pa.concat_arrays([words.terms.cast(pa.binary()), pa.array([b""])])
    query_terms = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))
    phrases_broadcast = spark.sparkContext.broadcast((phrases, *words))
    matches = staged(
        index.join(query_terms, "term", "left_semi")
        .groupBy("segment")
        .applyInArrow(
            lambda segment: _match_segment(segment, phrases_broadcast, slop),
            f"{DOC_KEY} {DOC_KEY_TYPE}, phrase string, start bigint, end bigint",
        )
    )
    phrases_broadcast.destroy()
    return matches


def _match_segment(
    segment: pa.Table, phrases_broadcast: Broadcast, slop: int
) -> pa.Table:
    phrases, terms, term_ids, offsets = phrases_broadcast.value
    is_docs_row = pc.equal(segment["term"], b"")
    docs = segment.filter(is_docs_row)["docs"].combine_chunks().flatten()
    doc_offsets = lengths_to_offsets(docs.field("n_words").to_numpy())

    postings = _PostingLists(segment.filter(pc.invert(is_docs_row)), terms)
    phrase_idx, start, end = np.hstack(
        [np.empty((3, 0), int), *postings.occurrences(term_ids, offsets, slop)]
    )
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    matches = pa.table(
        {
            DOC_KEY: docs.field(DOC_KEY).take(doc_idx),
            "phrase": phrases.take(phrase_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
        }
    )
    return matches.filter(end <= doc_offsets[doc_idx + 1])


class _PostingLists:
    """A segment's posting lists for the given terms, as one sorted array of (term id, position)."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        data, offsets = concat_binary(rows["positions"])
        term_ids = (
            pc.index_in(rows["term"].cast(terms.type), terms)
            .to_numpy()
            .astype(np.int64)
        )
        posting_term_ids = np.repeat(
            term_ids, np.diff(offsets) // _POSITION_DTYPE.itemsize
        )
        self._counts = np.bincount(posting_term_ids, minlength=len(terms))
        self._starts = lengths_to_offsets(self._counts)
        postings = np.sort(
            posting_term_ids << 32 | np.frombuffer(data, _POSITION_DTYPE)
        )
        self._postings = np.append(postings, len(terms) << 32)

    def occurrences(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield phrase indices, starts and ends. Phrase n is ``term_ids[offsets[n] : offsets[n + 1]]``."""
        lengths = np.diff(offsets)
        frequencies = self._counts[term_ids]
        has_missing_term = np.diff(lengths_to_offsets(frequencies == 0)[offsets]) > 0
        candidates = np.flatnonzero((lengths > 0) & ~has_missing_term)
        # Word positions within each phrase, ordered by ascending term frequency.
        word_idx = concat_ranges(offsets[candidates], lengths[candidates])
        positions = np.zeros(len(term_ids), int)
        frequency_order = np.lexsort(
            (frequencies[word_idx], parent_indices(lengths[candidates]))
        )
        positions[word_idx] = concat_ranges(0, lengths[candidates])[frequency_order]

        rarest_terms = term_ids[offsets[candidates] + positions[offsets[candidates]]]
        for batch_slice in slice_by_weight(
            self._counts[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            counts = self._counts[rarest_terms[batch_slice]]
            phrase_idx = np.repeat(candidates[batch_slice], counts)
            anchors = (
                self._postings[
                    concat_ranges(self._starts[rarest_terms[batch_slice]], counts)
                ]
                & 0xFFFFFFFF
            )
            starts = (anchors - positions[offsets[phrase_idx]])[:, None] - np.arange(
                slop + 1
            )
            phrase_idx, start = np.divmod(
                np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0]), 2**32
            )

            rank = 1
            while len(pending := np.flatnonzero(lengths[phrase_idx] > rank)):
                phrase_offsets = offsets[phrase_idx[pending]]
                expected = start[pending] + positions[phrase_offsets + rank]
                is_missing = (
                    self._next(
                        term_ids[phrase_offsets + positions[phrase_offsets + rank]],
                        expected,
                    )
                    > expected + slop
                )
                phrase_idx, start = (
                    np.delete(array, pending[is_missing])
                    for array in (phrase_idx, start)
                )
                rank += 1

            length = lengths[phrase_idx]
            end = (
                self._ends(term_ids, offsets[phrase_idx], length, start)
                if slop
                else start + length
            )
            yield np.stack([phrase_idx, start, end])[:, end - start <= length + slop]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (term_ids.astype(int) << 32) + positions)
        ]
        return np.minimum(next_postings - (term_ids.astype(int) << 32), 2**32 - 2)

    def _ends(
        self,
        term_ids: np.ndarray,
        phrase_offsets: np.ndarray,
        lengths: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return phrase end positions, matching words in order at their earliest positions."""
        ends = np.where(
            self._next(term_ids[phrase_offsets], starts) == starts,
            starts + 1,
            2**32 - 1,
        )
        for pos in range(1, lengths.max(initial=0)):
            active = lengths > pos
            ends[active] = (
                self._next(term_ids[phrase_offsets[active] + pos], ends[active]) + 1
            )
        return ends
