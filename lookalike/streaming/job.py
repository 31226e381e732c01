"""Base classes for streaming jobs: file sources, checkpoint recovery and backfills."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lookalike.operators.ordering import dedupe_keep_first
from lookalike.session import session_settings
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.folders import (
    escape_glob,
    qualify_path,
    resolve_output_folder,
    read_json,
    write_json,
)
from lookalike.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from lookalike.sources.tables import read_table, get_table_path

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Maps each input name to its maxFilesPerTrigger.
RateLimits = Mapping[str, int]


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from files that arrive in one source folder per input.

    Spark's checkpoint replays a micro-batch with the same ID and rows, and the tables skip batch IDs
    they have already committed, so output is exactly-once across restarts. No watermark is set, because
    sales can arrive months late and must still be counted. State is therefore kept on disk, in RocksDB or in
    the tables themselves.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    @abstractmethod
    def watch(
        self, reader: DataStreamReader, input_name: str, input_path: str
    ) -> DataFrame:
        """Return the streaming DataFrame for one of the ``inputs``."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the output stream. Aggregations emit only their updated rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(
        self,
        *input_paths: str,
        every: str | None = None,
        pace: RateLimits | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. Without one, process the available files and stop."""
        streams = []
        for input_name, input_path in zip(self.inputs, input_paths, strict=True):
            # By default, Spark would skip a file whose timestamp is more than a week older than the newest file's.
            reader = self.spark.readStream.options(
                recursiveFileLookup=True, maxFileAge="36500d"
            )
            if pace and input_name in pace:
                reader = reader.option("maxFilesPerTrigger", pace[input_name])
            streams.append(self.watch(reader, input_name, str(input_path)))
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, *input_paths: str, pace: RateLimits | None = None) -> None:
        """Process every file that has arrived since the last run, then stop."""
        self.start(*input_paths, pace=pace).awaitTermination()


class TableStream(StreamJob):
    """A streaming job that reads input table rows from Parquet files using their declared schemas."""

    def watch(
        self, reader: DataStreamReader, input_name: str, input_path: str
    ) -> DataFrame:
        return reader.schema(to_ddl(TABLE_SCHEMAS[input_name])).parquet(input_path)

    def backfill(self, data_dir: str, max_batches: int = 3) -> DataFrame:
        """Stream the input tables in place, splitting their files across at most ``max_batches`` micro-batches.

        Later calls resume from the checkpoint and pick up newly added files. Files that were already processed
        must not be rewritten.
        """
        self._bind_to(qualify_path(self.spark, data_dir))
        file_counts = {
            name: len(read_table(self.spark, data_dir, name).inputFiles())
            for name in self.inputs
        }
        # A file stream source requires a folder or a glob, and this glob also matches single-file tables.
        table_globs = (
            get_table_path(escape_glob(str(data_dir)), f"{{{name}}}")
            for name in self.inputs
        )
        self.catch_up(
            *table_globs,
            pace={
                name: math.ceil(count / max_batches)
                for name, count in file_counts.items()
            },
        )
        return self.result()

    def _bind_to(self, data_dir: str) -> None:
        """Pin the checkpoint to one ``data_dir``; reusing it with another would double-count rows."""
        metadata_path = f"{self.folder}/backfill.json"
        saved_metadata = read_json(self.spark, metadata_path)
        if saved_metadata is None:
            write_json(self.spark, metadata_path, {"data_dir": data_dir})
        elif saved_metadata != {"data_dir": data_dir}:
            raise ValueError(
                f"{self.folder} was backfilled from other inputs: {saved_metadata}"
            )


class AggregateStream(TableStream):
    """A streaming aggregation whose updated rows are upserted into a table after every micro-batch.

    ``state_partitions`` cannot be changed after the first run, so size it for the expected key cardinality.
    It defaults to one partition per core.
    """

    name: ClassVar[str]
    schema: ClassVar[Schema]
    keys: ClassVar[Sequence[str]]

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        self.table = BatchTable(
            spark,
            f"{self.folder}/{self.name}",
            {**self.schema, "batch": "bigint"},
            self.keys,
            merge=lambda df: dedupe_keep_first(df, self.keys, [F.desc("batch")]),
        )

    def start(
        self,
        *input_paths: str,
        every: str | None = None,
        pace: RateLimits | None = None,
    ) -> StreamingQuery:
        settings = {
            "spark.sql.shuffle.partitions": str(self.state_partitions),
            f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        }
        with session_settings(self.spark, settings):
            return super().start(*input_paths, every=every, pace=pace)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_batch():
            self.table.write(batch_df.withColumn("batch", F.lit(batch_id)), batch_id)
        else:
            # This replayed batch is already committed, but it must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
