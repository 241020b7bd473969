"""Reshard a corpus while minimizing the number of bytes moved between shards.

A minimum-cost flow over the shard sizes determines how many bytes to transfer between shards. Each
old shard is split into small blocks by document hash, and whole blocks are assigned to match the
planned transfers. Only shards that send or receive a block are rewritten. Only shard ids and sizes
are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.corpus import DOC_KEY, join_materialized, pack_rows, read_table, staged
from martlet.llm.transfers import Transfer, plan_transfers
from martlet.operators.frames import from_records
from martlet.operators.ordered import with_running_totals, slice_by_range
from martlet.operators.sizing import get_split_size_bounds
from martlet.storage.scratch import create_scratch_folder

NO_SHARD = -1
BLOCKS_PER_SHARD = 1_024
_ID_BYTES = 8


@dataclass(frozen=True)
class ReshardResult:
    """The planned transfers, the rewritten or emptied shard ids, and all resharded rows."""

    transfers: list[Transfer]
    rewritten: list[int]
    rows: DataFrame


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return F.zeroifnull(F.octet_length(text_col)).cast("bigint") + _ID_BYTES


def assign_shards_by_file(docs: DataFrame) -> DataFrame:
    """Set each row's ``shard`` to the index of its source file, ordered by path.

    ``docs`` must be read directly from files.
    """
    rows = docs.select(
        F.col("_metadata.file_path").alias("file"), F.struct("*").alias("row")
    )
    files = slice_by_range(
        rows.select("file", F.lit(1).alias("files")).distinct(), "file"
    )
    ranks = staged(
        with_running_totals(files, [], ["file"], "files").select(
            "file", "running_files"
        )
    )
    shard = (F.col("running_files") - 1).cast("int")
    return _unpack_rows(join_materialized(rows, ranks, ["file"]), shard=shard)


def reshard(
    docs: DataFrame,
    capacities: int | Mapping[int, int],
    output_path: str,
    zones: Mapping[int, Hashable] | None = None,
    file_bytes: int | None = None,
) -> ReshardResult:
    """Redistribute ``docs`` from their current ``shard`` and write the shards that change.

    ``capacities`` is either the capacity in bytes of each new shard or a number of equal-sized
    shards. A shard deviates from its planned size by at most half a block at either end of each
    transfer. A block is about a thousandth of a shard, but a document is never split across blocks.

    Changed shards are written to ``output_path/shard=N``; ``output_path`` must not exist. The
    target file size is ``file_bytes``, which defaults to the session's maximum split size. Existing
    files are not modified. The output has ``old_shard``, the new ``shard`` and a contiguous
    ``slot`` index within that shard, overwriting any columns with those names.

    All rows are preserved. Null text counts as zero bytes, a null shard is treated as ``NO_SHARD``,
    and duplicate rows move together into adjacent slots. Empty input yields no transfers or rows.
    """
    rows = pack_rows(docs).withColumns(
        {
            "old_shard": F.coalesce(F.col("row.shard").cast("int"), F.lit(NO_SHARD)),
            "size": stored_size("row.text"),
        }
    )
    shard_sizes = dict(rows.groupBy("old_shard").sum("size").collect())
    total_bytes = sum(shard_sizes.values())
    if isinstance(capacities, int):
        capacities = {
            shard: (total_bytes + shard) // capacities for shard in range(capacities)
        }
    transfers = plan_transfers(shard_sizes, capacities, zones)

    file_bytes = file_bytes or get_split_size_bounds(docs.sparkSession)[1]
    block_bytes = max(
        1, min(total_bytes // (BLOCKS_PER_SHARD * len(capacities)), file_bytes // 4)
    )
    n_blocks = math.ceil(max(shard_sizes.values(), default=1) / block_bytes)
    rows = rows.withColumn(
        "block", F.pmod(F.xxhash64("old_shard", DOC_KEY), F.lit(n_blocks))
    )
    blocks = staged(_assign_blocks(rows, transfers, file_bytes))
    affected = blocks.filter("shard != old_shard").select(
        F.explode(F.array("old_shard", "shard"))
    )
    rewritten = sorted(shard for (shard,) in affected.distinct().collect())

    is_rewritten = F.col("old_shard").isin(rewritten)
    changed_df = _assign_rows(rows.filter(is_rewritten), blocks)
    changed_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    resharded_df = docs.sparkSession.read.schema(changed_df.schema).parquet(output_path)
    if shard_sizes.keys() - rewritten:
        resharded_df = resharded_df.unionByName(
            _assign_rows(rows.filter(~is_rewritten), blocks)
        )
    return ReshardResult(transfers, rewritten, resharded_df)


def _assign_blocks(
    rows: DataFrame, transfers: Sequence[Transfer], file_bytes: int
) -> DataFrame:
    """Assign each block a target ``shard``, an output ``file`` and its rows' ``first_slot``."""
    byte_ranges, assigned_bytes = [], Counter()
    for old_shard, shard, size in transfers:
        start = assigned_bytes[old_shard]
        end = assigned_bytes[old_shard] + size
        byte_ranges.append(
            {"old_shard": old_shard, "shard": shard, "start": start, "end": end}
        )
        assigned_bytes[old_shard] = end
    plan_df = from_records(
        rows.sparkSession,
        byte_ranges,
        "old_shard int, shard int, start bigint, end bigint",
    )

    def preceding_sum(column: str, window: Window) -> Column:
        return F.sum(column).over(window) - F.col(column)

    source_window = Window.partitionBy("old_shard").orderBy("block")
    target_window = Window.partitionBy("shard").orderBy(
        F.expr("shard != old_shard"), "old_shard", "block"
    )
    return (
        rows.groupBy("old_shard", "block")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
        .withColumn(
            "middle", preceding_sum("size", source_window) + F.expr("size DIV 2")
        )
        .join(plan_df, "old_shard")
        .filter("start <= middle AND middle < end")
        .select(
            *("old_shard", "block", "shard"),
            F.floor(preceding_sum("size", target_window) / file_bytes).alias("file"),
            preceding_sum("n_rows", target_window).alias("first_slot"),
        )
    )


def _assign_rows(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("shard", "file", "first_slot").orderBy(DOC_KEY)
    slot = F.col("first_slot") + F.row_number().over(block_window) - 1
    joined_df = join_materialized(rows, blocks, ["old_shard", "block"]).repartition(
        "shard", "file"
    )
    assignment_cols = {name: F.col(name) for name in ("old_shard", "slot", "shard")}
    return _unpack_rows(joined_df.withColumn("slot", slot), **assignment_cols)


def _unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def query_resharding(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the corpus files into 24 equal-sized shards and return each document's assignment."""
    docs = assign_shards_by_file(read_table(spark, folder))
    resharded_df = reshard(
        docs, 24, f"{create_scratch_folder(spark, 'shards')}/documents"
    ).rows
    return resharded_df.select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
