"""Tokenization of full texts, encoding each distinct pre-token once per worker.

A byte-level BPE tokenizer first splits a text into pre-tokens, roughly words with their leading space, and encodes
each independently. Most pre-tokens recur, so most encodings can be served from a cache.
"""

from __future__ import annotations

import json
import re
import string
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from promptmeter.llm.batches import StringBuffer
from promptmeter.llm.workers import map_texts

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2 * 2**20

_MAX_VOCABULARY_BYTES = 64 * 2**20
_CACHE_ENTRIES = 340_000
_MAX_CACHED_LENGTH = 48

# Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")

# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

# Character class bit flags for an ASCII byte or a UTF-8 lead byte.
_BLANK = 1
_BREAK = 2
_VISIBLE = 4
_ALPHANUMERIC = 8
_MARK = 16

# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file: `.json` for the tokenizers library, or `.model` for SentencePiece."""

    suffix: str
    content: bytes

    @cached_property
    def encoder(self) -> Encoder:
        """The lazily built encoder. A worker retains it and its cache for as long as its tasks use the broadcast."""
        return Encoder(self)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Broadcast a tokenizer file of at most 64 MB, so executors do not need a local copy."""
    file = Path(path)
    if (
        file.suffix not in (".json", ".model")
        or file.stat().st_size > _MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"A tokenizer must be a .json or .model file of at most 64 MB: {path}"
        )
    return spark.sparkContext.broadcast(Vocabulary(file.suffix, file.read_bytes()))


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """Return the token ids of the full text, packed into one binary value as little-endian uint32.

    No special tokens, truncation or padding are applied. A null or empty text has no ids.
    """
    vocabulary = broadcast_vocabulary(SparkSession.active(), tokenizer_path)

    def encode_batch(texts: StringBuffer) -> pa.Array:
        encoder = vocabulary.value.encoder
        pretokens, text_offsets = encoder.split(texts)
        ids = encoder.encode(pretokens.arrow())
        return (
            StringBuffer(ids.data, ids.bounds[text_offsets]).arrow().cast(pa.binary())
        )

    return map_texts(text, encode_batch, "binary", CHUNK_BYTES)


class Encoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._cache: dict[bytes, bytes] = {}
        if vocabulary.suffix == ".model":
            self._tokenizer = SentencePieceProcessor(model_proto=vocabulary.content)
            self._byte_flags = None
        else:
            self._tokenizer = Tokenizer.from_buffer(vocabulary.content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._model = self._tokenizer.model
            self._byte_flags = _byte_flags(json.loads(vocabulary.content))

    def split(self, texts: StringBuffer) -> tuple[StringBuffer, np.ndarray]:
        """Pre-tokenize `texts`, returning the pre-tokens and each text's offsets into them.

        Splits only where two adjacent bytes guarantee that the tokenizer splits too. Ambiguous boundaries, such as
        around apostrophes, are left to the tokenizer. If its pre-tokenization rules are unknown, texts are not split.
        """
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._byte_flags is not None:
            flags = np.frombuffer(
                texts.data.tobytes().translate(self._byte_flags), np.uint8
            )

            def is_transition(left_flag: int, right_flag: int) -> np.ndarray:
                return (flags[:-1] & left_flag > 0) & (flags[1:] & right_flag > 0)

            is_boundary[:-2] = is_transition(_BLANK, _VISIBLE)
            is_boundary[1:-1] |= (
                is_transition(_BREAK, _VISIBLE)
                | is_transition(_ALPHANUMERIC, _MARK)
                | is_transition(_MARK, _ALPHANUMERIC)
            )
            # The first byte of a text must not trigger a split in the previous text's trailing whitespace.
            is_boundary[texts.bounds[texts.bounds > 0] - 1] = False
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return StringBuffer(texts.data, offsets), np.searchsorted(offsets, texts.bounds)

    def encode(self, pretokens: pa.Array) -> StringBuffer:
        """Return the token ids of each pre-token as packed `ID_TYPE` bytes."""
        dict_encoded = pretokens.dictionary_encode()
        unique_pretokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._cache.get, unique_pretokens)), pa.large_binary()
        )
        cache_misses = unique_pretokens[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ]
        new_ids = [
            struct.pack(f"<{len(ids)}I", *ids) for ids in map(self._ids, cache_misses)
        ]
        self._remember(
            [
                entry
                for entry in zip(cache_misses, new_ids)
                if len(entry[0]) <= _MAX_CACHED_LENGTH
            ]
        )
        all_ids = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.large_binary())
        )
        return StringBuffer.of(all_ids.take(dict_encoded.indices))

    def _remember(self, entries: list[tuple[bytes, bytes]]) -> None:
        """Cache `entries`, evicting the newest quarter when full because frequent pre-tokens tend to appear early."""
        eviction_size = _CACHE_ENTRIES // 4
        if len(self._cache) + len(entries) > _CACHE_ENTRIES:
            while len(self._cache) > _CACHE_ENTRIES - eviction_size:
                self._cache.popitem()
        self._cache.update(entries[:eviction_size])

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if isinstance(self._tokenizer, SentencePieceProcessor):
            return self._tokenizer.encode(text)
        # Fast path: a plain word is always a single pre-token, and calling the model directly takes half the time.
        if self._byte_flags is not None and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _byte_flags(config: dict) -> bytes | None:
    """Return flags for all 256 bytes, or None unless the tokenizer uses standard byte-level splitting on raw text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    special_bytes = set("".join(token["content"] for token in added_tokens).encode())
    whitespace = set(string.whitespace.encode())
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
        or special_bytes & whitespace
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    special_lead_bytes = {token["content"].encode()[0] for token in added_tokens}
    bytes_by_flag = {
        _BLANK: whitespace,
        _BREAK: whitespace - set(b" "),
        _VISIBLE: {*range(0x21, 0x7F), *range(0xC2, 0xF5)}
        - set(_WHITESPACE_LEAD_BYTES)
        - special_lead_bytes,
        _ALPHANUMERIC: set((string.ascii_letters + string.digits).encode()),
        _MARK: set(string.punctuation.encode()) - set(b"'") - special_bytes,
    }
    return bytes(
        sum(flag for flag, byte_set in bytes_by_flag.items() if byte in byte_set)
        for byte in range(256)
    )
