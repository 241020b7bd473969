"""Group billions of narrow numeric rows by range-partitioning a hashed ``key``.

Spark's per-row overhead far exceeds the payload of such rows, so each task packs its rows for a
``shard`` into vectors and Spark groups those instead. Persisted vectors use array columns, which
Parquet encodes efficiently. Vectors that are only shuffled use binary columns, because Spark
converts arrays to and from Arrow one element at a time.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martlet.llm.arrays import binary_array, run_offsets
from martlet.storage.files import HIGH_COMPRESSION_CODEC

# Splits a flat numeric array at the given offsets into a column with one vector per row.
VectorEncoder = Callable[[np.ndarray, np.ndarray], pa.Array]

KEYS_PER_SHARD = 2**20

# Parquet v2 delta-encodes the sorted ``keys``. Rows are large and are read one row group at a
# time, so row groups are kept small.
SHARD_WRITE_OPTIONS = {
    "compression": HIGH_COMPRESSION_CODEC,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#keys.list.element": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def choose_num_shards(n_keys: int) -> int:
    """Return a shard count at which each shard fits comfortably in a task's memory."""
    return n_keys // KEYS_PER_SHARD + 1


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard id, preserving the order of the keys as signed 64-bit integers."""
    shard_ids = ((keys.view(np.int64) >> 32) + 2**31) * n_shards >> 32
    return shard_ids.astype(np.min_scalar_type(n_shards))


def array_vectors(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``numbers`` at the offsets in ``bounds`` into an array column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), numbers)


def binary_vectors(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``numbers`` at the offsets in ``bounds`` into a binary column."""
    return binary_array(numbers, bounds * numbers.itemsize).cast(pa.binary())


def concat_vectors(
    vectors: pa.ChunkedArray, row_indices: Iterable[int], dtype: type
) -> np.ndarray:
    """Decode and concatenate the selected rows of a ``binary_vectors`` column."""
    return np.frombuffer(b"".join(vectors[i].as_buffer() for i in row_indices), dtype)


def shard_rows(
    keys: np.ndarray,
    n_shards: int,
    columns: dict[str, np.ndarray],
    encoder: VectorEncoder,
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per ``shard`` of ``keys``, preserving order within a shard."""
    shard_ids = get_shard_ids(keys, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_offsets(shard_ids[order])
    vectors = {name: encoder(columns[name][order], bounds) for name in columns}
    return pa.record_batch(
        {"shard": shard_ids[order[bounds[:-1]]].astype(np.int32), **vectors}
    )


def flatten_group(group: pa.Table) -> dict[str, np.ndarray]:
    """Flatten each array column of one shard's group into a single NumPy array."""
    names = (name for name in group.column_names if name != "shard")
    return {name: pc.list_flatten(group[name]).to_numpy() for name in names}
