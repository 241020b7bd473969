"""Remove long duplicate substrings using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. Those still
equal at that depth are exactly the repeated windows.

The leading digit partitions suffixes across tasks, using a minimizer so that adjacent suffixes stay
together. A window's anchor is the position with the smallest hash among its first ``reach``
positions, and its *core* is the ``window - reach + 1`` bytes from the anchor, which always fit in
the window. Equal windows have equal cores. Consecutive suffixes with the same anchor form a *run*,
which is shuffled as one row. A run with a unique core has no repeats, and identical runs are
repeated in full. Only distinct runs that share a core are re-read and sorted, eight bytes per pass.
A skewed core, with too many distinct runs for one task, is split by reducing the reach, down to a
reach of one, where the core is the whole window.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from martlet.llm.arrays import (
    chunks,
    concat_binary,
    parent_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from martlet.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    keyed,
    read_table,
    staged,
    filter_duplicate_keys,
    with_text,
)
from martlet.llm.expressions import let
from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join
from martlet.storage.scratch import delete_materialized

_DIGIT_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2**18
# Each round divides the reach by this factor.
_FAN_OUT = 6


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, runs_per_task: int = 4_096
) -> DataFrame:
    """Return each row's key, id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs
    at another position, in the same or a different document. All occurrences are removed, including
    overlapping ones, and none crosses a document boundary. Spans are maximal byte ranges from
    ``start`` to ``end`` (exclusive). They may split a character, so ``kept`` is binary. Runs are
    compared by a 128-bit hash; everything else is compared byte by byte.

    Null and empty texts have zero bytes, and long texts are not truncated. A duplicate row counts as
    another occurrence of its text. Null ids are treated like any other id. Extra columns are ignored.
    """
    repeats = find_repeated_windows(docs, window, runs_per_task).select(
        DOC_KEY, F.struct("start", "end")
    )
    spans_by_doc = (
        repeats.toDF(DOC_KEY, "span")
        .groupBy(DOC_KEY)
        .agg(F.collect_set("span").alias("spans"))
    )
    merged = staged(spans_by_doc.withColumn("spans", _merge_spans(F.col("spans"))))
    return (
        lookup_join(keyed(docs), merged, [DOC_KEY])
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("n_bytes", F.octet_length("text").cast("bigint"))
        .withColumn("kept", let(F.col("text").cast("binary"), _content_outside_spans))
        .drop("text")
    )


def find_repeated_windows(
    docs: DataFrame, window: int, runs_per_task: int
) -> DataFrame:
    """Return the byte ranges ``[start, end)`` covered by repeated windows for each ``doc_key``."""
    if window < 2 * _DIGIT_BYTES or runs_per_task < 2:
        raise ValueError(
            f"a window needs {2 * _DIGIT_BYTES} bytes and a task two runs at least"
        )
    text_chunks = _split_overlapping_chunks(docs, window)
    reach = window // 2
    span_dfs = []
    while True:
        runs = text_chunks.mapInArrow(
            partial(_extract_runs, window=window, reach=reach),
            f"{DOC_KEY} {DOC_KEY_TYPE}, start int, end int, anchor int, core bigint, digest binary",
        )
        all_runs = staged(runs)
        runs = staged(filter_duplicate_keys(all_runs, "core").drop("size"))
        delete_materialized(all_runs)
        distinct_runs = runs.groupBy("core", "digest").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(DOC_KEY, "start", "end", "anchor")).alias("run"),
        )
        distinct_runs = staged(
            distinct_runs.select("core", "digest", "copies", "run.*")
        )
        duplicate_keys = distinct_runs.filter("copies > 1").select("core", "digest")
        span_dfs.append(
            lookup_join(runs, duplicate_keys, ["core", "digest"], "left_semi").select(
                DOC_KEY, "start", "end"
            )
        )

        candidates = staged(
            filter_duplicate_keys(distinct_runs.drop("digest", "copies"), "core")
        )
        is_skewed = (F.col("size") > runs_per_task) & F.lit(reach > 1)
        span_dfs.append(
            _with_content(candidates.filter(~is_skewed), docs)
            .repartition("core")
            .sortWithinPartitions("core")
            .mapInArrow(
                partial(_find_repeats_in_runs, window=window),
                f"{DOC_KEY} {DOC_KEY_TYPE}, start int, end int",
            )
        )
        if candidates.filter(is_skewed).isEmpty():
            return union_all(span_dfs)
        text_chunks = _with_content(candidates.filter(is_skewed), docs)
        reach = max(1, reach // _FAN_OUT)


def _split_overlapping_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one chunk."""

    def split_content(content: Column) -> Column:
        def slice_chunk(start: Column) -> Column:
            return F.struct(
                start, F.substring(content, start + 1, _CHUNK_BYTES + window - 1)
            )

        last_start = F.octet_length(content) - window
        return F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_CHUNK_BYTES)), slice_chunk
        )

    eligible_docs = keyed(docs).filter(F.octet_length("text") >= window)
    text_chunks = F.inline(let(F.col("text").cast("binary"), split_content))
    return eligible_docs.select(DOC_KEY, text_chunks.alias("start", "content"))


def _with_content(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each run's bytes as ``content`` by re-reading its document."""

    def slice_runs(content: Column) -> Column:
        def attach_content(run: Column) -> Column:
            length = run["end"] - run["start"]
            return run.withField(
                "content", F.substring(content, run["start"] + 1, length)
            )

        return F.transform("runs", attach_content)

    run_list = F.collect_list(F.struct("start", "end", "anchor", "core")).alias("runs")
    texts = with_text(staged(runs.groupBy(DOC_KEY).agg(run_list)), docs)
    return texts.select(
        DOC_KEY, F.inline(let(F.col("text").cast("binary"), slice_runs))
    )


def _radix_digits(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - _DIGIT_BYTES + 1, "<u8", data, strides=(1,))


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's byte range ``[start, end)``, relative ``anchor`` offset and hashes."""
    core_bytes = window - reach + 1
    for batch in chunks(batches, "content", _CHUNK_BYTES):
        data, bounds = concat_binary(batch["content"])
        # Pack each position into the low 32 bits of its hash, so the minimum also gives the argmin.
        minimizers = (_radix_digits(data) * _HASH_MULTIPLIER).view(np.int64)
        minimizers.view(np.uint32)[::2] = np.arange(len(minimizers), dtype=np.uint32)
        width = 1
        while step := min(width, reach - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        suffixes = concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)
        run_bounds = run_offsets(minimizers[suffixes])
        starts, ends = suffixes[run_bounds[:-1]], suffixes[run_bounds[1:] - 1] + window
        digests = [
            xxh3_128_digest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        row_idx = np.searchsorted(bounds, starts, "right") - 1

        # Periodic text yields long sequences of identical runs. Keep the first and merge the rest.
        is_repeat = np.array([prev == curr for prev, curr in pairwise(digests)], bool)
        is_repeat &= row_idx[1:] == row_idx[:-1]
        keep_idx = np.delete(
            np.arange(len(starts)), 2 + np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
        )
        starts, ends, row_idx = (
            starts[keep_idx],
            np.maximum.reduceat(ends, keep_idx),
            row_idx[keep_idx],
        )

        anchors = minimizers[starts] & 0xFFFFFFFF
        core_hashes = [
            xxh3_64_intdigest(data[anchor : anchor + core_bytes])
            for anchor in anchors.tolist()
        ]
        shift = batch["start"].to_numpy()[row_idx] - bounds[row_idx]
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY].take(row_idx),
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
                "core": np.array(core_hashes, np.uint64).view(np.int64),
                "digest": pa.array(digests, pa.binary()).take(keep_idx),
            }
        )


def _find_repeats_in_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of windows repeated among runs that share a core."""
    for runs in rebatch_by_group(chunks(batches, "content", _CHUNK_BYTES), "core"):
        data, bounds = concat_binary(runs["content"])
        window_counts = np.diff(bounds) - window + 1
        run_idx = parent_indices(window_counts)
        offsets = concat_ranges(0, window_counts)
        core_ids = parent_indices(np.diff(run_offsets(runs["core"].to_numpy())))
        leading_digits = (core_ids * window + runs["anchor"].to_numpy())[
            run_idx
        ] - offsets

        repeated = np.sort(
            _find_matching_suffixes(
                data, bounds[run_idx] + offsets, leading_digits, window
            )
        )
        span_bounds = run_offsets(repeated - np.arange(len(repeated)))
        starts, ends = (
            repeated[span_bounds[:-1]],
            repeated[span_bounds[1:] - 1] + window,
        )
        run_idx = np.searchsorted(bounds, starts, "right") - 1
        shift = runs["start"].to_numpy()[run_idx] - bounds[run_idx]
        starts, ends = (
            (positions + shift).astype(np.int32) for positions in (starts, ends)
        )
        yield pa.record_batch(
            {DOC_KEY: runs[DOC_KEY].take(run_idx), "start": starts, "end": ends}
        )


def _find_matching_suffixes(
    data: bytes, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their leading digit and first ``depth`` bytes with another.

    Each pass sorts only the groups that differ on the current digit, then drops singleton groups.
    """
    digits = _radix_digits(data)
    order = np.argsort(leading_digits)
    suffixes, is_group_start = suffixes[order], np.zeros(len(suffixes), bool)
    is_group_start[run_offsets(leading_digits[order])[:-1]] = True
    for offset in [*range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES), depth - _DIGIT_BYTES]:
        digit = digits[offset:][suffixes]
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(len(suffixes) + 1, bool)
        is_split[group_ids[1:][(digit[1:] != digit[:-1]) & ~is_group_start[1:]]] = True
        split_idx = np.flatnonzero(is_split[group_ids])
        sorted_idx = split_idx[
            np.lexsort((digit[split_idx].byteswap(), group_ids[split_idx]))
        ]
        suffixes[split_idx], digit[split_idx] = suffixes[sorted_idx], digit[sorted_idx]

        is_group_start[1:] |= digit[1:] != digit[:-1]
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_match]
        is_group_start = is_group_start[has_match]
    return suffixes


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Sorting starts and ends separately preserves coverage."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            has_gap = (
                F.get(sorted_spans, index)["end"]
                < F.get(sorted_spans, index + 1)["start"]
            )
            return F.coalesce(has_gap, F.lit(True))

        starts = F.filter(
            sorted_spans["start"], lambda _, index: has_gap_after(index - 1)
        )
        return _zip_spans(
            starts, F.filter(sorted_spans["end"], lambda _, index: has_gap_after(index))
        )

    return let(
        _zip_spans(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted,
    )


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _content_outside_spans(content: Column) -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.octet_length(content))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )
    # Cast to strings so they can be concatenated in one pass; the cast leaves the bytes unchanged.
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def query_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal stats for repeated 400-byte substrings and a hash of the rest."""
    return remove_repeated_spans(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
