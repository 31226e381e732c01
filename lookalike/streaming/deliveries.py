"""Streaming ingestion of attribute files from a watched folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lookalike.operators.joins import skew_join
from lookalike.plans.loading import get_accepted_table, get_quarantine_table
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.deliveries import (
    ATTRIBUTE_DELIVERY_FORMAT,
    STATUS_MALFORMED,
    STATUS_OK,
    parse_lines,
)
from lookalike.sources.tables import materialize
from lookalike.streaming.job import StreamJob

STATUSES = (STATUS_OK, STATUS_MALFORMED, "bad_key", "bad_number")


class AttributeFileStream(StreamJob):
    """Ingests each new attribute file exactly once into ``accepted`` and ``quarantine``, and logs it in ``file_log``.

    Files are read as text, so large ones are split across tasks. They are identified by full path,
    because suppliers reuse file names in different folders.
    """

    inputs = ("attribute_files",)
    schema = {
        "file_name": "string",
        **{f"{status}_lines": "bigint" for status in STATUSES},
        "enterprises": "bigint",
        "accented_names": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        encoding: str = ATTRIBUTE_DELIVERY_FORMAT.encoding,
    ) -> None:
        super().__init__(spark, folder)
        self.line_format = replace(ATTRIBUTE_DELIVERY_FORMAT, encoding=encoding)
        self.accepted = get_accepted_table(spark, self.folder, self.line_format)
        self.quarantine = get_quarantine_table(spark, self.folder, "binary")
        self.log = BatchTable(spark, f"{self.folder}/file_log", self.schema)

    def watch(
        self, reader: DataStreamReader, input_name: str, input_path: str
    ) -> DataFrame:
        return reader.text(input_path, lineSep="\n")

    def prepare(self, files: DataFrame) -> DataFrame:
        # The text source preserves the raw bytes, so casting to binary recovers them for decoding.
        return files.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "binary(value) AS raw_line",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            parse_lines(add_line_numbers(batch_df), self.line_format)
        )
        self.accepted.write(parsed_df.filter(F.col("status") == STATUS_OK), batch_id)
        self.quarantine.write(parsed_df.filter(F.col("status") != STATUS_OK), batch_id)
        file_stats_df = parsed_df.groupBy("file_name").agg(
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_lines")
                for status in STATUSES
            ),
            F.count_distinct("enterprise_key").alias("enterprises"),
            F.count_if(F.col("be_company_name").rlike(r"[À-ÿ]")).alias(
                "accented_names"
            ),
        )
        self.log.write(file_stats_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. The input must come directly from a file scan and include ``block``.

    Lines are numbered within each file block, so the cumulative sum only runs over per-block row counts.
    """
    indexed_df = materialize(
        lines_df.withColumn("slot", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = (
        indexed_df.groupBy("file_name", "block")
        .agg(F.count(F.lit(1)).alias("size"), F.max("slot").alias("last_slot"))
        .select(
            "file_name",
            "block",
            (F.sum("size").over(cumulative_window) - F.col("last_slot")).alias("shift"),
        )
    )
    joined_df = skew_join(indexed_df, offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "slot + shift AS line_no", "raw_line")
