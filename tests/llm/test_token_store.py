"""Tests for tokenization, the seekable file format and the token store. Texts and file corruption are synthetic."""

import io
import zlib
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate, product
from mmap import PAGESIZE
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lookalike.llm.token_frames import CorruptFileError, FrameReader, FrameWriter
from lookalike.llm.token_store import (
    DEFAULT_TOKENIZER,
    read_token_store,
    token_files,
    write_token_store,
)
from lookalike.llm.tokenizing import CachingEncoder, TextEncoder, encoder_type
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sta1.é漢😀",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "z" * 22,
    "<|endoftext|>",
    "<|",
]
edge_case_text_strategy = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text()
    | st.none()
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{DEFAULT_TOKENIZER}"


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> CachingEncoder:
    return CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), slots=200)


def make_small_token_file(highest_id: int) -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, highest_id)
    for doc_id, token_ids in ((None, [5, 6]), (7, []), (9, [highest_id, 2, 3])):
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


@given(st.lists(edge_case_text_strategy, max_size=5))
@settings(max_examples=1500, deadline=None)
def test_caching_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.at(i).tolist() for i in range(len(texts))] == [
        plain_ids(text) for text in texts
    ]


def resident_bytes_after_each_task(definition: str, tasks: int) -> list[int]:
    texts = pa.array([" ".join(map("".join, product("bdfgkqxzjv", repeat=4)))])
    rss_bytes = []
    for _ in range(tasks):
        CachingEncoder(definition, slots=200).encode(texts)
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE
        )
    return rss_bytes


@pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="memory is read from /proc"
)
def test_reused_worker_does_not_leak_memory(tokenizer_file):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        rss_bytes = executor.submit(
            resident_bytes_after_each_task, Path(tokenizer_file).read_text("utf-8"), 16
        ).result()
    assert np.median(np.diff(rss_bytes)) < 500_000


def test_other_tokenizer_types_fall_back_to_text_encoder(tokenizer_dir):
    definitions = (
        Path(tokenizer_dir, name).read_text("utf-8")
        for name in (DEFAULT_TOKENIZER, "word_bpe_49k.json")
    )
    assert list(map(encoder_type, definitions)) == [CachingEncoder, TextEncoder]


@pytest.mark.parametrize(("highest_id", "id_type"), [(65_535, "<u2"), (65_536, "<u4")])
def test_token_file_is_valid_zstandard_and_supports_random_access(highest_id, id_type):
    content = make_small_token_file(highest_id)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == [5, 6, highest_id, 2, 3]
    reader = FrameReader(io.BytesIO(content))
    assert (reader.doc_ids, reader.starts[2], reader.ids(2).tolist()) == (
        [None, 7, 9],
        2,
        [highest_id, 2, 3],
    )


def test_detects_frame_corruption_on_read_and_truncation_on_open():
    content = make_small_token_file(100)
    reader = FrameReader(
        io.BytesIO(content.replace(b"\x05\x00\x06\x00", b"\x05\x00\x07\x00"))
    )
    assert reader.ids(2).tolist() == [100, 2, 3]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.ids(0)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


def test_token_files_contain_all_documents_in_doc_id_order(
    spark, corpus_dir, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000, "east"),
        *(generate_text(seed, seed) for seed in range(200)),
    ]
    token_ids_per_doc = [[*plain_ids(text), 2] for text in texts]
    offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    expected = [
        (doc_id, next(offsets), len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in enumerate(token_ids_per_doc)
    ]
    assert (
        collect_sorted_tuples(
            token_files(
                spark,
                corpus_dir(documents=make_documents_df(spark, texts).repartition(3)),
            )
        )
        == expected
    )


def test_reads_requested_documents_and_ignores_unknown_ids_and_orphan_files(
    spark, tokenizer_file, tmp_path
):
    store_dir = tmp_path / "a store 100%"
    docs_df = make_documents_df(spark, [generate_text(seed, 30) for seed in range(100)])
    write_token_store(
        docs_df.filter("doc_id <> 50"),
        str(store_dir),
        tokenizer_file,
        text_per_file=3000,
    )
    files = sorted(store_dir.glob("*.zst"))
    assert len(files) > 4
    (store_dir / "tokens-000000-of-a-lost-attempt.zst").write_bytes(
        files[0].read_bytes()[:100]
    )
    all_rows = collect_sorted_tuples(read_token_store(spark, str(store_dir)))
    requested_ids_df = spark.createDataFrame(
        [(3,), (3,), (99,), (50,), (-1,), (500,), (None,)], "doc_id bigint"
    )
    assert collect_sorted_tuples(
        read_token_store(spark, str(store_dir), requested_ids_df)
    ) == [all_rows[3], all_rows[98]]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), tokenizer_file)


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tokenizer_file, plain_ids, tmp_path
):
    write_token_store(odd_docs, f"{tmp_path}/odd", tokenizer_file)
    stored_rows = read_token_store(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [None, None, *range(10), 50, 50, 50]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter(
        (row[0], *plain_ids(row[1]), 2) for row in make_edge_case_rows()
    )
    write_token_store(no_docs, f"{tmp_path}/empty", tokenizer_file)
    assert read_token_store(spark, f"{tmp_path}/empty").count() == 0
