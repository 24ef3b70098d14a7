"""Tokenize text using a ``tokenizers`` file, caching token IDs per word when that cannot change the result."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from churnwell.errors import ConfigurationError
from churnwell.llm import frames

DEFAULT_FILE = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 64

_DELIMITERS = " \n.,!?;:"
_IS_DELIMITER = bytes(chr(byte) in _DELIMITERS for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Every character classified as whitespace in any Unicode version.
_WHITE_SPACE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
]


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE vocabulary, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file so executors need no local copy, and return an encoder factory for tasks to call."""
    if not 0 <= end_id < 2**31:
        raise ConfigurationError("end_id must be a token id")
    definition = spark.sparkContext.broadcast(
        Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
    )
    return lambda: _get_encoder(definition.value, end_id)


class Encoder:
    """Encodes texts as token IDs followed by ``end_id``, without adding the tokenizer's own special tokens."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        self._model, self._by_word = self.tokenizer.model, _splits_at_delimiters(
            self.tokenizer
        )
        self._cache: dict[bytes, bytes] = {}
        # Lookup table indexed by a character's last two bytes: true if the character may be whitespace.
        self._ends_space = np.zeros((256, 256), bool)
        for space in _WHITE_SPACE:
            self._ends_space[
                space[-2] if len(space) > 1 else slice(None), space[-1]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token IDs packed as ``dtype``. Invalid UTF-8 is decoded as U+FFFD."""
        for chunk in frames.iter_chunks(texts):
            for ids in (
                self._encode_words(chunk)
                if self._by_word
                else self._encode_whole(chunk)
            ):
                yield ids + self._end

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]

    def _encode_words(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        _, id_offsets, ids = (
            pa.array(self._look_up(distinct_words), pa.large_binary())
            .take(words.indices)
            .buffers()
        )
        bounds = np.frombuffer(id_offsets, np.int64)[
            word_offsets.searchsorted(text_offsets)
        ].tolist()
        return [ids[start:stop].to_pybytes() for start, stop in pairwise(bounds)]

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets where the tokenizer splits regardless of context: before whitespace that follows
        non-whitespace, before punctuation that follows a letter, and between a single newline and a letter.
        """
        padded = np.frombuffer(b"  " + data + b" ", np.uint8)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.translate(_IS_DELIMITER), bool)
        )
        prev2_byte, prev_byte, delimiter, next_byte = (
            padded[delimiter_offsets + offset] for offset in range(4)
        )
        can_split = np.where(
            delimiter <= ord(" "),
            ~self._ends_space[prev2_byte, prev_byte],
            _IS_LETTER[prev_byte],
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[delimiter_offsets[can_split]] = True
        is_boundary[
            delimiter_offsets[
                can_split & (delimiter == ord("\n")) & _IS_LETTER[next_byte]
            ]
            + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._cache) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newer half.
            self._cache = dict(islice(self._cache.items(), _WORD_CACHE_SIZE // 2))
        return [
            self._encode_new(word) if ids is None else ids
            for word, ids in zip(words, map(self._cache.get, words))
        ]

    def _encode_new(self, word: bytes) -> bytes:
        if _LATIN_WORD.fullmatch(word):
            # The pre-tokenizer would not split this word, so call the model directly.
            tokens = self._model.tokenize(
                word.decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            ids = array(self.dtype.char, [token.id for token in tokens]).tobytes()
        else:
            [ids] = self._encode_whole([word])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._cache[word] = ids
        return ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> Encoder:
    """Return the worker's shared encoder. It defaults to one thread, as Spark runs other tasks on the other cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)


def _splits_at_delimiters(tokenizer: Tokenizer) -> bool:
    """Return True if no token spans a word and the delimiter after it, or depends on the preceding text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.rstrip
            or token.single_word
            or any(delimiter in token.content for delimiter in _DELIMITERS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
