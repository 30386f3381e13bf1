"""Batch tokenisation using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from array import array
from codecs import charmap_decode
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfsift.llm.arrays import as_binary, sizes_to_offsets, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_BYTES = 32 << 20
_EMPTY_PIECES = pa.table(
    {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
)

# Letters below this code point (Latin, Greek, Cyrillic) are classified as letters in every Unicode version in use.
_STABLE_LETTER_LIMIT = "Ԁ"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Leading bytes of characters that are neither whitespace nor the start of a special token such as <|end|>.
_STARTS_WORD = bytes(
    32 < byte < 127 and byte != ord("<") or 0xC3 <= byte <= 0xE0 or byte > 0xE3
    for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in ascii_letters for byte in range(256))
_ENDS_WORD = bytes(chr(byte) in ".,;!?\n" for byte in range(256))


def resolve_vocabulary_path(path: str | None = None) -> Path:
    """Return the tokenizer file path, defaulting to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of the tokenizer file located by ``resolve_vocabulary_path``."""
    return spark.sparkContext.broadcast(
        resolve_vocabulary_path(path).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's cached encoder for a JSON tokenizer definition."""
    return Encoder(definition)


def _splits_like_gpt2(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_simple_added_tokens = all(
        token["content"].startswith("<")
        and token["content"].strip("<|/>").isidentifier()
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and has_simple_added_tokens
    )


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets at which a byte-level tokenizer is guaranteed to start a new word."""
    values = np.frombuffer(data, np.uint8)
    starts_word, is_letter, ends_word = (
        np.frombuffer(data.translate(table), bool)
        for table in (_STARTS_WORD, _IS_LETTER, _ENDS_WORD)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (values[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ends_word[1:]
    # All characters from U+00C0 to U+00FF are letters, except U+00D7 and U+00F7.
    is_boundary[2:-1] |= (
        (values[:-2] == 0xC3) & (values[1:-1] | 0x20 != 0xB7) & ends_word[2:]
    )
    is_boundary[2:-1] |= (
        (starts_word[:-2] | is_boundary[1:-2])
        & (values[1:-1] == ord("\n"))
        & starts_word[2:]
    )
    return is_boundary


class Encoder:
    """Caching encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level BPE never merges across words, so texts are split at guaranteed word boundaries and each piece's packed
    ids are stored in a bounded cache. This avoids re-tokenising frequent words. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._cuts_words = _splits_like_gpt2(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._remembered = _EMPTY_PIECES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts produce no tokens."""
        utf8_texts = to_utf8_bytes(texts)
        if not self._cuts_words:
            packed = [self._pack_text(text.decode()) for text in utf8_texts]
            return np.frombuffer(b"".join(packed), np.uint32), sizes_to_offsets(
                [len(ids) // 4 for ids in packed]
            )
        data = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = as_binary(data, boundaries).dictionary_encode()
        _, offsets, ids = (
            self._pack_distinct(pieces.dictionary.cast(pa.binary()))
            .take(pieces.indices)
            .buffers()
        )
        id_offsets = (
            np.frombuffer(offsets, np.int64, len(boundaries))[
                np.searchsorted(boundaries, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(ids, np.uint32, id_offsets[-1]), id_offsets

    def _pack_distinct(self, pieces: pa.Array) -> pa.Array:
        if self._remembered.nbytes > _CACHE_BYTES:
            self._remembered = _EMPTY_PIECES
        piece_idx = pc.index_in(self._remembered["piece"], pieces)
        cached_ids = self._remembered["ids"].filter(piece_idx.is_valid())
        cache_hits = piece_idx.drop_null().to_numpy()
        source_idx = np.full(len(pieces), -1)
        source_idx[cache_hits] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(source_idx < 0)
        source_idx[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))
        new_ids = pa.array(
            list(map(self._pack_piece, to_utf8_bytes(pieces.take(cache_misses)))),
            pa.binary(),
        )
        if len(cache_misses):
            new_entries = pa.table({"piece": pieces.take(cache_misses), "ids": new_ids})
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(source_idx)
            .cast(pa.large_binary())
        )

    def _pack_piece(self, piece: bytes) -> bytes:
        """Encode a single word directly with the BPE model, falling back to the full tokenizer for anything else."""
        text = piece.decode()
        if text.removeprefix(" ").isalpha() and (
            text.isascii() or max(text) < _STABLE_LETTER_LIMIT
        ):
            byte_level_text, _ = charmap_decode(piece, "strict", _BYTE_TO_UNICODE)
            return array(
                "I", [token.id for token in self._merge(byte_level_text)]
            ).tobytes()
        return self._pack_text(text)

    def _pack_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
