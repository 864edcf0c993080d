"""A byte-level BPE tokenizer that encodes each distinct word once.

Byte-level BPE splits text into pre-tokens and only merges within them. A pre-token always ends where
whitespace follows a visible character, or where closing punctuation follows a letter. Text can
therefore be split into words at these boundaries and encoded word by word, producing exactly the
same token ids as encoding the full text. A boundary depends only on its two adjacent characters.
"""

import json
import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareweather.llm.tasks import to_binary_array, to_byte_buffer

DEFAULT_FILE = "byte_bpe_50k.json"

# Each worker retains its cache between tasks, even while idle: about 60 MB at this size.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40
_SPACES, _CLOSING_MARKS = b" \n", b".,;:!?"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_token_text = "".join(token["content"] for token in config["added_tokens"])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
        or not set(added_token_text.encode()).isdisjoint(_SPACES + _CLOSING_MARKS)
    ):
        raise ValueError(
            "only plain byte-level tokenizers can encode a text word by word"
        )
    return spark.sparkContext.broadcast(definition)


def _is_in_byte_set(data: np.ndarray, byte_set: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    delimiter_idx = np.flatnonzero(_is_in_byte_set(data, _SPACES + _CLOSING_MARKS))
    prev_byte, second_prev_byte = (
        data.take(delimiter_idx - lag, mode="clip") for lag in (1, 2)
    )
    follows_visible_multibyte = (prev_byte >= 0x80) & ~_is_in_byte_set(
        second_prev_byte, _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx] = np.where(
        _is_in_byte_set(data[delimiter_idx], _SPACES),
        _is_in_byte_set(prev_byte, range(0x21, 0x7F)) | follows_visible_multibyte,
        _is_in_byte_set(prev_byte, ascii_letters.encode()),
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoded(NamedTuple):
    """The flattened ``words`` and token ``ids`` of a batch of texts.

    ``text_bounds`` holds each text's offset into ``words``, and ``word_bounds`` holds each word's
    offset into ``ids``. Both end with the total count.
    """

    words: pa.Array
    ids: np.ndarray
    text_bounds: np.ndarray
    word_bounds: np.ndarray


class WordEncoder(dict[str, bytes]):
    """A text encoder with a bounded cache that maps words to packed token ids."""

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._id_type = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"

    def _ids_of(self, word: str) -> list[int]:
        if word.removeprefix(" ").isalpha():
            # An alphabetic word is a single pre-token, so skip the expensive pre-tokenization.
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return [token.id for token in self._merge(byte_level_word)]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids

    def __missing__(self, word: str) -> bytes:
        packed_ids = array(self._id_type, self._ids_of(word)).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_MAX_CACHED_WORDS // 4):
                    self.popitem()
            self[word] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts. Larger batches need fewer cache lookups per byte."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).view(pa.string())
        dict_encoded = words.dictionary_encode()
        ids_per_word = [
            self[word]
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids, packed_offsets = to_byte_buffer(
            pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = packed_ids.view(self._id_type)
        return Encoded(
            words,
            ids,
            np.searchsorted(word_offsets, text_offsets),
            packed_offsets // ids.itemsize,
        )


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return the cached encoder shared by all tasks in this worker process."""
    return WordEncoder(definition)
