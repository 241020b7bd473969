"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# Number of linear probes from a hash's estimated index before falling back to binary search.
_PROBES = 2


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``n`` are ``terms[codes[bounds[n] : bounds[n + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class UniqueValues(NamedTuple):
    """The sorted unique ``values`` of an array.

    ``places`` holds the index of one occurrence of each, and ``values[codes]`` reconstructs the array.
    """

    values: np.ndarray
    places: np.ndarray
    codes: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize non-null texts. ``separators`` must include the space. Only A-Z is case-folded."""
    data, starts, ends, text_offsets = _word_spans(texts, separators)
    word_bytes = (data.lower() if fold_case else data).translate(None, separators)
    words = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_offsets)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-sensitive 64-bit hash of each full word, and the texts' offsets into the hashes."""
    data, starts, ends, text_offsets = _word_spans(texts, separators)
    byte_windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash each block of up to eight bytes, mixing in the number of bytes remaining in its word."""
        blocks = byte_windows[block_starts] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return _mix64(_mix64(blocks) + remaining_bytes.view(np.uint64))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes.view(np.int64), text_offsets


def _word_spans(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined, padded texts, word start and end byte offsets, and per-text word offsets."""
    rows = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *rows, b""])
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    return (
        data,
        starts,
        ends,
        np.searchsorted(starts, lengths_to_offsets([len(row) + 1 for row in rows])),
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, so distinct inputs never collide."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Concatenate binary values and return the buffer and its offsets."""
    rows = values.to_pylist()
    return b"".join(rows), lengths_to_offsets([len(row) for row in rows])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes in ascending order, along with their original indices.

    Packing the indices into the low bits and sorting is several times faster than ``argsort``.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return sorted_hashes, order


def distinct(hashes: np.ndarray) -> UniqueValues:
    """Deduplicate 64-bit hashes, as a faster alternative to ``np.unique``."""
    sorted_hashes, order = sort_hashes(hashes)
    run_starts = run_offsets(sorted_hashes)[:-1]
    codes = np.zeros_like(order)
    codes[run_starts[1:]] = 1
    codes[order] = np.cumsum(codes)
    return UniqueValues(sorted_hashes[run_starts], order[run_starts], codes)


def find_representatives(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pick one representative occurrence of each distinct value.

    Return the sorted indices of the representatives, and the representative's index for each
    element. The low bits select a hash table slot. Only values displaced by a collision are sorted.
    """
    n_slots = 2 << len(values).bit_length()
    indices = np.arange(len(values), dtype=np.int32)
    hash_table = np.zeros(n_slots, np.int32)
    slots = values & n_slots - 1
    np.maximum.at(hash_table, slots, indices)
    representative_idx = hash_table.take(slots).astype(np.int64)
    collision_idx = np.flatnonzero(values.take(representative_idx) != values)
    displaced = distinct(values.take(collision_idx))
    representative_idx[collision_idx] = collision_idx.take(displaced.places).take(
        displaced.codes
    )
    return np.flatnonzero(representative_idx == indices), representative_idx


def find_hashes(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in the ascending ``sorted_keys`` and return the matching indices in each.

    Hashes are uniformly distributed, so their high bits predict their index to within a probe or two.
    """
    shift = max(
        (int(sorted_keys[-1]) - int(sorted_keys[0])).bit_length()
        - len(sorted_keys).bit_length(),
        1,
    )
    key_buckets, hash_buckets = (
        (keys >> shift) - (sorted_keys[0] >> shift) for keys in (sorted_keys, hashes)
    )
    key_idx = lengths_to_offsets(np.bincount(key_buckets)).take(
        hash_buckets, mode="clip"
    )
    candidates = sorted_keys.take(key_idx, mode="clip")
    probe_idx = pending_idx = np.flatnonzero(candidates < hashes)
    for _ in range(_PROBES):
        key_idx[pending_idx] += 1
        pending_idx = pending_idx[
            sorted_keys.take(key_idx[pending_idx], mode="clip") < hashes[pending_idx]
        ]
    key_idx[pending_idx] = np.searchsorted(sorted_keys, hashes[pending_idx])
    candidates[probe_idx] = sorted_keys.take(key_idx[probe_idx], mode="clip")
    match_idx = np.flatnonzero(candidates == hashes)
    return match_idx, key_idx.take(match_idx)


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct integer row, in order of first appearance, and each row's code."""
    rows = np.column_stack(columns)
    offsets = np.arange(len(rows) + 1) * len(columns) * rows.itemsize
    encoded = binary_array(rows.ravel(), offsets).dictionary_encode()
    indices = np.empty(len(encoded.dictionary), np.int64)
    codes = encoded.indices.to_numpy()
    indices[codes] = np.arange(len(codes))
    return indices, codes


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``target_bytes`` of a string or binary column."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``column`` so that rows with the same key share a batch."""
    pending = None
    for batch in batches:
        rows = pa.concat_batches([pending, batch]) if pending else batch
        last_group_start = int(run_offsets(rows[column].to_numpy())[-2])
        pending = rows[last_group_start:]
        if last_group_start:
            yield rows[:last_group_start]
    if pending:
        yield pending
