"""Parse formatted conversations into counts and digests to verify that formatting is lossless."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lookalike.llm.chat import parse_turns, extract_loss_text

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation in the output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline, and ``loss_sha256`` covers the
    text in the loss spans. Spark cannot hash incrementally, so the segments of a split conversation are parsed
    in parallel and then streamed through ``hashlib``. No row ever holds more than one segment.
    """
    unsplit_df = _parse_segments(formatted_df.where("NOT divided")).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    split_df = formatted_df.where("divided")
    if split_df.isEmpty():
        return unsplit_df
    sorted_df = (
        _parse_segments(split_df)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    digest_fn = partial(_digest_segments, schema=to_arrow_schema(unsplit_df.schema))
    return unsplit_df.unionByName(sorted_df.mapInArrow(digest_fn, unsplit_df.schema))


def _parse_segments(formatted_df: DataFrame) -> DataFrame:
    """Parse each segment into its ``transcript``, ``loss`` text, and turn and character counts."""
    parsed_columns = {
        "turns": parse_turns("formatted"),
        "loss": extract_loss_text("formatted", "loss_spans"),
    }
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    sizes = F.size("turns"), F.length("loss"), F.length("formatted")
    counts = (
        size.cast("bigint").alias(name)
        for name, size in zip(_COUNT_COLUMNS, sizes, strict=True)
    )
    transcript = F.array_join(lines, "").alias("transcript")
    return formatted_df.withColumns(parsed_columns).select(
        "conv_id", "segment", transcript, "loss", *counts
    )


def _digest_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hasher, loss_hasher, counts = (
            sha256(),
            sha256(),
            dict.fromkeys(_COUNT_COLUMNS, 0),
        )
        for segment in segments:
            turns_hasher.update(segment["transcript"].encode())
            loss_hasher.update(segment["loss"].encode())
            counts = {name: count + segment[name] for name, count in counts.items()}
        digests = {
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
