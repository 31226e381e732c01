"""Batch text encoding with a ``tokenizers`` tokenizer, using a cache to avoid re-encoding repeated words."""

import json
import re
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lookalike.llm.arrays import Lists, sizes_to_offsets, mix64, concat_ranges
from lookalike.llm.texts import byte_class, split_at_offsets, in_byte_class, utf8_bytes

_LETTER = byte_class(rb"[A-Za-z]")
_OTHER_ASCII = byte_class(rb"[^A-Za-z\x80-\xFF]")
_WHITESPACE = byte_class(rb"[\x20\x09-\x0D]")
# UTF-8 leading bytes that never start a Unicode whitespace character.
_NON_WHITESPACE_START = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_PIECES_PER_CALL = 2_000
_SLOT_BYTES, _SLOT_IDS = 24, 10


class TextEncoder:
    """Encodes texts to token ids without adding special tokens. Null texts produce no tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, so a reused worker would leak one per task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> Lists:
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return Lists(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            sizes_to_offsets(list(map(len, ids))),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        """Encode a text, or a list of pieces independently. Only the batch API can skip computing offsets."""
        is_pretokenized = isinstance(text, list)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


class CachingEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` for a plain byte-level BPE, several times faster.

    The pre-tokenizer regex never lets a token span certain boundaries, regardless of context. Texts are split
    there, and only pieces missing from a fixed-size cache are sent to the tokenizer. Each slot stores the full
    bytes of the last short piece that hashed to it, so a collision causes a cache miss but never wrong ids.
    """

    def __init__(self, definition: str, slots: int = 1_500_000):
        super().__init__(definition)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        # The byte-level alphabet has one character per byte.
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self.slot_pieces = np.zeros((slots, _SLOT_BYTES // 8), np.uint64)
        self.slot_ids = np.zeros(
            (slots, _SLOT_IDS), np.min_scalar_type(len(self.token_bytes))
        )

    def encode(self, texts: pa.Array) -> Lists:
        """Encode texts. The rare ones with added tokens bypass the cache, as those are matched before the regex."""
        pattern = "|".join(map(re.escape, self.added))
        has_added = np.asarray(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ) & bool(self.added)
        if not has_added.any():
            return self._by_pieces(texts)
        return _interleave(
            has_added,
            super().encode(texts.filter(has_added)),
            self._by_pieces(texts.filter(~has_added)),
        )

    def _by_pieces(self, texts: pa.Array) -> Lists:
        text_bytes = utf8_bytes(texts)
        split_points = _find_safe_split_points(text_bytes)
        pieces = split_at_offsets(text_bytes.values, split_points).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(np.asarray(pieces.indices))
        return Lists(
            ids.values, ids.bounds[np.searchsorted(split_points, text_bytes.bounds)]
        )

    def _recall(self, pieces: pa.Array) -> Lists:
        """Look up the token ids of distinct pieces in the cache, encoding the misses and caching those that fit."""
        piece_bytes = utf8_bytes(pieces)
        cache_keys = _to_padded_rows(piece_bytes, _SLOT_BYTES).view(np.uint64)
        slots = (
            reduce(lambda acc, column: mix64(acc + column), cache_keys.T, 0)
            % len(self.slot_ids)
        ).view(np.int64)
        is_miss = (self.slot_pieces.take(slots, axis=0) != cache_keys).any(axis=1)
        cached = _from_padded_rows(self.slot_ids.take(slots[~is_miss], axis=0))
        encoded = self._encode_pieces(pieces.filter(is_miss))
        cacheable = np.flatnonzero(
            (piece_bytes.sizes()[is_miss] < _SLOT_BYTES) & (encoded.sizes() < _SLOT_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[is_miss][cacheable], return_index=True
        )
        self.slot_pieces[target_slots] = cache_keys[is_miss][cacheable[first_indices]]
        self.slot_ids[target_slots] = _to_padded_rows(encoded, _SLOT_IDS)[
            cacheable[first_indices]
        ]
        return _interleave(is_miss, encoded, cached)

    def _encode_pieces(self, pieces: pa.Array) -> Lists:
        chunks = (
            pieces[start : start + _PIECES_PER_CALL]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(np.asarray(chunk).tolist()) for chunk in chunks
            ),
            np.uint32,
        )
        return Lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids]), utf8_bytes(pieces).bounds
            ),
        )


def _to_padded_rows(lists: Lists, width: int) -> np.ndarray:
    """Convert lists to length-prefixed, zero-padded rows. An oversized list gets length ``width`` and no values."""
    sizes = np.minimum(lists.sizes(), width)
    rows = np.zeros((len(sizes), width), lists.values.dtype)
    rows[:, 0], n_stored = sizes, sizes % width
    rows.ravel()[concat_ranges(width * np.arange(len(sizes)) + 1, n_stored)] = (
        lists.values[concat_ranges(lists.bounds[:-1], n_stored)]
    )
    return rows


def _from_padded_rows(rows: np.ndarray) -> Lists:
    return Lists(
        rows[:, 1:][np.arange(rows.shape[1] - 1) < rows[:, :1]],
        sizes_to_offsets(rows[:, 0]),
    )


def _interleave(mask: np.ndarray, if_true: Lists, if_false: Lists) -> Lists:
    return if_true.followed_by(if_false).take(
        np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1
    )


def _find_safe_split_points(text_bytes: Lists) -> np.ndarray:
    """Return split offsets at text boundaries, after ASCII letter runs, and around the last whitespace of a run.

    Whitespace is only split off before a non-whitespace character, and a space stays attached to what follows it.
    """
    left = text_bytes.values[:-1]
    right = text_bytes.values[1:]
    is_split = np.zeros(len(text_bytes.values) + 1, bool)
    is_split[text_bytes.bounds] = True
    last_whitespace = (
        in_byte_class(left, _WHITESPACE)
        & in_byte_class(right, _NON_WHITESPACE_START)
        & ~is_split[1:-1]
    )
    last_letter = in_byte_class(left, _LETTER) & in_byte_class(right, _OTHER_ASCII)
    is_split[:-2] |= last_whitespace
    is_split[1:-1] |= (last_whitespace & (left != ord(" "))) | last_letter
    return np.flatnonzero(is_split)


def encoder_type(definition: str) -> type[TextEncoder]:
    """Return the fastest encoder class that gives exact results for a JSON tokenizer definition."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    bpe_options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    is_plain = not (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or any(bpe_options)
    )
    return CachingEncoder if is_byte_bpe and is_plain else TextEncoder
