"""Write and read a tokenised corpus as a folder of seekable files sorted by ascending ``doc_id``.

Tasks write files directly to the folder, which must be accessible to PyArrow on every executor. The ``manifest``
Parquet table lists only the files from committed task attempts, so orphaned files from failed attempts are never
read.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.arrays import chunk_by_size, concat_ranges
from lookalike.llm.corpus import read_documents
from lookalike.llm.texts import CHUNK_BYTES, SMALL_ARROW_BATCHES, split_batches
from lookalike.llm.token_frames import FrameReader, FrameWriter
from lookalike.llm.tokenizing import TextEncoder, encoder_type
from lookalike.operators.ordering import with_running_total
from lookalike.session import session_settings
from lookalike.sources.folders import (
    exists,
    qualify_path,
    make_folder,
    resolve_output_folder,
)
from lookalike.sources.tables import collect_bounded, materialize

DEFAULT_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
_MAX_FILES = 2_000_000
_FILE_SCHEMA = "number int, file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = END_ID,
    text_per_file: int = 128 << 20,
) -> None:
    """Tokenise each text, append ``end_id``, and write a store with about ``text_per_file`` bytes of text per file.

    Null texts are treated as empty, and null ids sort first. Rows with duplicate ids are all stored, ordered by
    text hash. Other columns are ignored, and empty input produces an empty store. An existing store is never
    overwritten.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a token store already")
    make_folder(spark, folder)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    n_files = max(spark.sparkContext.defaultParallelism, round(n_bytes / text_per_file))
    sorted_df = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    new_encoder = partial(encoder_type(definition), definition)
    write_partition = partial(
        _write_file, folder=folder, new_encoder=new_encoder, end_id=end_id
    )
    with session_settings(spark, SMALL_ARROW_BATCHES):
        files = materialize(
            sorted_df.withColumn("number", F.spark_partition_id()).mapInArrow(
                write_partition, _FILE_SCHEMA
            )
        )
    with_running_total(files, [], ["number"], "n_tokens", "start").write.parquet(
        f"{folder}/manifest"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only the frames of those whose ``doc_id`` is in ``doc_ids_df``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if doc_ids_df is None:
        requests = manifest.select("file", "start").repartitionByRange(
            max(manifest.count(), 1), "start"
        )
    else:
        files = collect_bounded(
            manifest.dropna(subset="last_doc_id"), _MAX_FILES, "token files"
        ).sort_by("number")
        distinct_ids = (
            doc_ids_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        )
        lookups = distinct_ids.mapInArrow(
            partial(_map_ids_to_files, files=files),
            "file string, start bigint, doc_id bigint",
        )
        requests = lookups.hint("rebalance", "file").sortWithinPartitions("file")
    return requests.mapInArrow(partial(_read_files, folder=folder), _DOCUMENT_SCHEMA)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    new_encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = first_batch["number"][0].as_py()
    encoder = new_encoder()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.zst"
    filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        writer = FrameWriter(
            stream, max(end_id, *encoder.tokenizer.get_vocab().values())
        )
        for batch in chain([first_batch], batches):
            token_ids = encoder.encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                writer.add(doc_id, np.append(token_ids.at(row), end_id))
        writer.finish()
    id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64())).as_py()
    stats = {"first_doc_id": id_range["min"], "last_doc_id": id_range["max"]}
    stats |= {"n_documents": len(writer.doc_ids), "n_tokens": writer.n_tokens}
    columns = {column: pa.array([value], pa.int64()) for column, value in stats.items()}
    yield pa.record_batch(
        {"number": pa.array([partition_id], pa.int32()), "file": [file_name], **columns}
    )


def _map_ids_to_files(
    batches: Iterator[pa.RecordBatch], files: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Map each ``doc_id`` to the files whose id range contains it. A duplicate id may span several files."""
    for batch in batches:
        doc_ids = np.asarray(batch["doc_id"])
        first_file = np.searchsorted(files["last_doc_id"], doc_ids)
        file_counts = (
            np.searchsorted(files["first_doc_id"], doc_ids, side="right") - first_file
        )
        matched_files = files.select(["file", "start"]).take(
            concat_ranges(first_file, file_counts)
        )
        yield from matched_files.append_column(
            "doc_id", [np.repeat(doc_ids, file_counts)]
        ).to_batches()


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (file_name, start), requests in batch.to_pandas().groupby(
            ["file", "start"]
        ):
            filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
            with filesystem.open_input_file(path) as stream:
                yield from _read_frames(
                    FrameReader(stream), start, requests.get("doc_id")
                )


def _read_frames(
    reader: FrameReader, start: int, requested_ids: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(reader.doc_ids, pa.int64())
    indices = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids)))
    )
    for chunk in chunk_by_size(reader.sizes[indices], CHUNK_BYTES):
        token_ids = [reader.ids(index) for index in indices[chunk]]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(indices[chunk]),
                "start": start + reader.starts[indices[chunk]],
                "n_tokens": [len(ids) for ids in token_ids],
                "ids": [ids.astype("<u4").tobytes() for ids in token_ids],
            }
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def store_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token store and read it back, returning each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    The tokenizer defaults to the byte-level BPE in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    write_token_store(
        docs,
        folder,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
    )
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and return each one's token offset, token count and checksum."""
    return store_and_verify(read_documents(spark, data_dir), output_dir, tokenizer_file)
