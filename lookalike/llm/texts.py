"""Vectorised tokenisation and shingling, with helpers for processing a text column in Arrow batches."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_offsets,
    mix64,
    chunk_by_size,
    concat_ranges,
)

# Intermediate arrays are a few dozen times larger than the text, so tasks process it in chunks of this size.
CHUNK_BYTES = 1 << 20
# Spark config for memory-intensive steps: both the JVM and Python hold copies of each in-flight Arrow batch.
SMALL_ARROW_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * CHUNK_BYTES)
}

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a regex character class."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


def in_byte_class(data: np.ndarray, class_mask: np.ndarray) -> np.ndarray:
    """Test each byte for membership in a byte class. Equivalent to ``class_mask[data]``, but faster."""
    return np.frombuffer(data.tobytes().translate(class_mask.tobytes()), bool)


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` each, without splitting individual texts."""
    return chunk_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), CHUNK_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``CHUNK_BYTES`` of the ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to chunks of a text column and any additional columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[chunk] for column in columns))
                for chunk in chunk_texts(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Lists(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the UTF-8 bytes between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class Words:
    """A tokenised batch of texts, where each word is a maximal run of word bytes.

    ``text`` holds each text's bytes followed by a newline. Word ``i`` spans byte offsets ``starts[i]`` to
    ``ends[i]``, and text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, text: Lists, word_bytes: np.ndarray):
        boundaries = np.flatnonzero(
            np.diff(in_byte_class(text.values, word_bytes), prepend=False)
        )
        self.text = text
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, text.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on whitespace, preserving case and punctuation."""
        return cls(_to_newline_terminated_bytes(texts), NON_SPACE)

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A to Z."""
        return cls(_to_newline_terminated_bytes(pc.ascii_lower(texts)), ALPHANUMERIC)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric runs, ignoring whitespace and punctuation.

        Punctuation from the Latin-1, General Punctuation and CJK blocks also acts as a delimiter.
        Character offsets are preserved.
        """
        text = _to_newline_terminated_bytes(pc.utf8_lower(texts))
        data = text.values
        lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
        two_byte_idx = lead_idx[data[lead_idx] == 0xC2]
        three_byte_idx = lead_idx[
            (data[lead_idx] != 0xC2) & (data[lead_idx + 1] == 0x80)
        ]
        data[two_byte_idx] = data[three_byte_idx] = ord(" ")
        continuation_idx = np.sort(
            np.concatenate([two_byte_idx + 1, three_byte_idx + 1, three_byte_idx + 2])
        )
        normalised = (
            np.delete(data, continuation_idx) if len(continuation_idx) else data
        )
        return cls(
            Lists(
                normalised, text.bounds - np.searchsorted(continuation_idx, text.bounds)
            ),
            ALPHANUMERIC,
        )

    def count(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or only those selected by ``mask``."""
        return np.diff(self.bounds) if mask is None else Lists(mask, self.bounds).sums()

    def strings(self) -> pa.Array:
        """Return all words as a flat string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            split_at_offsets(self.text.values, offsets)
            .take(np.arange(1, len(offsets) - 1, 2))
            .cast(pa.string())
        )

    def lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.strings()
        )

    def places(self, text_idx: int) -> np.ndarray:
        """Return the start and end offsets, in code points, of each word in the given text."""
        char_offsets = sizes_to_offsets(UTF8_START_BYTES[self.text.at(text_idx)])
        word_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return char_offsets[
            np.column_stack([self.starts[word_slice], self.ends[word_slice]])
            - self.text.bounds[text_idx]
        ]

    def hashes(self) -> Lists:
        """Compute a 64-bit hash of each word in each text, processing 8-byte blocks."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - block_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(n_tail_blocks)[:-1],
        )
        return Lists(hashes, self.bounds)


def shingles(word_hashes: Lists, width: int) -> Lists:
    """Hash every window of ``width`` consecutive words in each text, in order. Shorter texts yield no shingles."""
    n_windows = max(len(word_hashes.values) - width + 1, 0)
    rolling_hashes = word_hashes.values[:n_windows]
    for offset in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + word_hashes.values[offset : offset + n_windows]
        )
    shingle_counts = np.maximum(word_hashes.sizes() - width + 1, 0)
    return Lists(
        mix64(rolling_hashes[concat_ranges(word_hashes.bounds[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )


def _to_newline_terminated_bytes(texts: pa.Array) -> Lists:
    """Copy the texts' bytes and append a newline to each, so that no word spans two texts."""
    raw_bytes = utf8_bytes(texts)
    return Lists(
        np.insert(raw_bytes.values, raw_bytes.bounds[1:], ord("\n")),
        sizes_to_offsets(raw_bytes.sizes() + 1),
    )
