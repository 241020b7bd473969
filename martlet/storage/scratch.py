"""Shared scratch space for intermediate results."""

import tempfile
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from martlet.errors import MartletError
from martlet.storage.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class NoSharedFolderError(MartletError):
    """The session runs on a cluster, but no folder shared by all executors is configured."""


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that every executor can access and that is deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which only a local session may leave unset.
    """
    sc = spark.sparkContext
    shared_folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_folder:
        if sc.master.partition("[")[0] != "local":
            raise NoSharedFolderError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        shared_folder = tempfile.gettempdir()
    return FileSystem(spark, shared_folder).create_temporary_folder(
        shared_folder, f"martlet-{purpose}"
    )


def materialize(rows: DataFrame, codec: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and lets Spark plan later
    joins from the actual data size. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    FileSystem(spark, folder).write_folder(rows, folder, codec=codec, **options)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_buckets(
    dfs: Iterator[DataFrame], key: str, n_buckets: int, **options: str
) -> DataFrame:
    """Append one or more DataFrames to a bucketed table, so grouping by ``key`` needs no shuffle.

    Bucketing metadata requires the catalog, so the table is registered there while it is written.
    Its files remain until the application exits.
    """
    first_df = next(dfs)
    spark = first_df.sparkSession
    name = f"martlet_buckets_{uuid4().hex}"
    folder = f"{create_scratch_folder(spark, 'buckets')}/rows"
    path = FileSystem(spark, folder).qualified(folder)
    try:
        for rows in chain([first_df], dfs):
            writer = rows.write.bucketBy(n_buckets, key)
            writer.saveAsTable(name, "parquet", "append", path=path, **options)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read again."""
    for rows in dfs:
        folder = _MATERIALIZED_FOLDERS.pop(rows)
        FileSystem(rows.sparkSession, folder).remove_if_own(folder)
