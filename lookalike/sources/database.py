"""Customer database access through the JDBC source in the session config, falling back to the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.lookalike.database."


@dataclass(frozen=True)
class Database:
    """Spark JDBC options for one database. They may contain credentials, so they are excluded from the repr."""

    spark: SparkSession = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create an instance with JDBC options from the session's ``spark.lookalike.database.<option>`` settings."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options)

    @property
    def is_jdbc(self) -> bool:
        return "url" in self.options

    def sql_scan(
        self, query_file: str | Traversable, split_by: str | None = None
    ) -> DataFrame:
        """Run the SQL query in ``query_file``. ``split_by`` is an integer result column to partition the read by."""
        query_path = Path(query_file) if isinstance(query_file, str) else query_file
        query = query_path.read_text(encoding="utf-8-sig").strip().rstrip(";")
        return (
            self._read(f"({query}\n) stored_query", split_by)
            if self.is_jdbc
            else self.spark.sql(query)
        )

    def table_scan(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table; Spark pushes subsequent filters and projections down to the database."""
        return self._read(table, split_by) if self.is_jdbc else self.spark.table(table)

    def _read(self, relation: str, split_by: str | None) -> DataFrame:
        """Read over JDBC with one connection per ``split_by`` range; null keys go to the first partition."""
        options = {"fetchsize": "10000", **self.options}
        if split_by:
            bounds_query = f"(SELECT MIN({split_by}) AS low_key, MAX({split_by}) AS high_key FROM {relation}) ends"
            lower_bound, upper_bound = self._read(bounds_query, None).first()
            if lower_bound is not None:
                options.update(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                )
                options.setdefault(
                    "numPartitions", str(self.spark.sparkContext.defaultParallelism)
                )
        return (
            self.spark.read.format("jdbc").options(**options, dbtable=relation).load()
        )
