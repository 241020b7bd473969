"""Export of tables to a relational database, for BI tools that cannot read Parquet."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

ROWS_PER_STATEMENT = 5_000
DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """A JDBC database, accessed by at most ``connections`` concurrent tasks.

    ``options`` are Spark's JDBC options, including credentials.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def insert_absent(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows with new keys into an existing table. Existing rows are never updated.

        Each task commits independently, so a failure can leave a partial write, which a rerun
        completes. The table needs a primary key to prevent duplicates from a task that is retried
        after its commit.
        """
        options = {
            "batchsize": str(ROWS_PER_STATEMENT),
            "fetchsize": str(ROWS_PER_STATEMENT),
            **self.options,
        }
        existing_keys = df.sparkSession.read.jdbc(
            self.url, name, properties=options
        ).select(*key)
        new_df = df.join(existing_keys, list(key), "left_anti").repartition(
            self.connections, *key
        )
        new_df.write.jdbc(self.url, name, mode="append", properties=options)
