"""Reader and writer for token id files in the Zstandard seekable format, with one independent frame per document.

    frame 0 ... frame n - 1 | catalogue | seek table

Each frame stores a document's token ids as little-endian unsigned integers. The catalogue records their dtype and
the document ids. The seek table stores each frame's compressed size, decompressed size and checksum, so a reader
only fetches the end of the file and the frames it needs. The catalogue and seek table are skippable frames, so
``zstd -d`` outputs the raw stream of token ids.
"""

import json
import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from lookalike.llm.arrays import sizes_to_offsets

# Magic numbers and struct layouts for skippable frames and the seekable format.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_SIZE, _ENTRY_SIZE, _FOOTER_SIZE = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)
_CHECKSUM_FLAG = 0x80


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, max_token_id: int, level: int = 3):
        self.stream = stream
        self.id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
        self.compressor = zstandard.ZstdCompressor(level)
        self.doc_ids = []
        self.entries = bytearray()
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self.id_type).tobytes()
        self._write(self.compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        catalogue = json.dumps(
            {"id_type": self.id_type, "doc_ids": self.doc_ids}
        ).encode()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(catalogue)
        self._write(
            struct.pack(_HEADER, _CATALOGUE_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = self.entries + struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self.stream.write(
            struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self.stream.write(frame)
        self.entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Random-access reader for a seekable stream. Document ``i`` has id ``doc_ids[i]`` and token offset ``starts[i]``."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        stream.seek(0, os.SEEK_END)
        footer_offset = stream.tell() - _FOOTER_SIZE
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_SIZE)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._read(
            footer_offset - n_frames * _ENTRY_SIZE, n_frames * _ENTRY_SIZE
        )
        compressed_sizes, self.sizes, self.checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self.offsets = sizes_to_offsets(compressed_sizes)
        self.decompressor = zstandard.ZstdDecompressor()
        if self.offsets[-1] + _HEADER_SIZE + len(seek_table) != footer_offset:
            raise CorruptFileError("the seek table does not fit the file")
        catalogue = json.loads(
            self._decompress(self._frame(n_frames - 1)[_HEADER_SIZE:])
        )
        self.id_type = np.dtype(catalogue["id_type"])
        self.doc_ids = catalogue["doc_ids"]
        self.starts = sizes_to_offsets(self.sizes) // self.id_type.itemsize

    def ids(self, index: int) -> np.ndarray:
        """Read, decompress and verify one document's frame, and return its token ids."""
        content = self._decompress(self._frame(index))
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self.checksums[index],
        ):
            raise CorruptFileError(
                f"the checksum of document {self.doc_ids[index]} is wrong"
            )
        return np.frombuffer(content, self.id_type)

    def _frame(self, index: int) -> bytes:
        return self._read(
            self.offsets[index], self.offsets[index + 1] - self.offsets[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut short")
        self.stream.seek(offset)
        return self.stream.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self.decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"a frame cannot be decompressed: {error}"
            ) from error
