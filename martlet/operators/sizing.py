"""Cheap size and skew estimates for choosing between execution plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column

# Expected sample count for a key at the limit, enough to reliably detect one at twice the limit.
_EXPECTED_SAMPLES_AT_LIMIT = 50
_MAX_HOT_KEYS = 1_000
_SEED = 1


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, without triggering a Spark job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def get_split_size_bounds(spark: SparkSession) -> tuple[int, int]:
    """Return the session's minimum and maximum split size for large files, in bytes."""
    conf = spark._jsparkSession.sessionState().conf()
    max_bytes = conf.filesMaxPartitionBytes()
    return max(1, min(max_bytes, conf.filesOpenCostInBytes())), max_bytes


def find_hot_keys(df: DataFrame, key: ColumnOrName, limit: int) -> list:
    """Return the non-null values of ``key`` estimated by sampling to have more than ``limit`` rows.

    The result is capped at the most frequent keys; any key beyond the cap has under 0.1% of rows.
    """
    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / limit)
    hot_keys = (
        df.sample(fraction, _SEED)
        .groupBy(as_column(key).alias("key"))
        .count()
        .filter(F.isnotnull("key") & (F.col("count") > fraction * limit))
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys]
