"""Tokenize documents and split their token IDs into pieces of bounded length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.functions.names import named
from tallyhouse.llm.workers import distribute_package, iter_text_chunks, texts_of

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64

# (pattern, replacement) pairs on UTF-8 bytes that insert a space between a lowercase Latin-1 letter and "." or ",".
_TRAILING_PUNCTUATION_RULES = [
    (
        re.compile(
            re.escape(mark) + rb"(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))"
        ),
        b" " + mark,
    )
    for mark in (b".", b",")
]

# Leading bytes of special tokens and combining marks. Case affects special token matching and Unicode composition.
_CASE_SENSITIVE_MARKERS = (b"<", b"[", b"\xcc", b"\xcd")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    piece_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: document ID, zero-based ``piece`` index, ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``piece_tokens`` are split. Each row is tokenized independently, and document IDs are passed through unchanged.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which is broadcast to the workers. Set ``by_word`` if the
    tokenizer lowercases, drops whitespace, and splits at whitespace and between a letter and trailing punctuation.
    Encodings of common words are then cached, which is several times faster.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Tokenizer.from_file(str(tokenizer_path)).to_str()
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_broadcast.value)
        for chunk in iter_text_chunks(batches):
            encoded = (encoder.by_word if by_word else encoder.whole)(texts_of(chunk))
            pieces = [
                (
                    row_index,
                    piece_index,
                    ids[offset : offset + piece_tokens * bytes_per_id],
                )
                for row_index, ids in enumerate(
                    text_ids + end_token for text_ids in encoded
                )
                for piece_index, offset in enumerate(
                    range(0, len(ids), piece_tokens * bytes_per_id)
                )
            ]
            row_indices, piece_indices, ids = zip(*pieces)
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(list(row_indices)),
                    "piece": np.array(piece_indices, np.int32),
                    "start": np.array(piece_indices, np.int64) * piece_tokens,
                    "length": [len(piece) // bytes_per_id for piece in ids],
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    texts_df = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return texts_df.mapInArrow(
        tokenize_batches, StructType([texts_df.schema["id"], *piece_schema])
    ).withColumnRenamed("id", id_column)


class _CachingEncoder:
    """A tokenizer with a bounded cache of token IDs per word that lasts for the lifetime of the worker."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def whole(self, texts: Sequence[str]) -> list[bytes]:
        return [
            np.array(
                self._tokenizer.encode(t, add_special_tokens=False).ids, ID_TYPE
            ).tobytes()
            for t in texts
        ]

    def by_word(self, texts: Sequence[str]) -> list[bytes]:
        cache = self._known
        words_per_text = [_split_normalized_words(text) for text in texts]
        cache_misses = list(
            dict.fromkeys(
                filterfalse(cache.__contains__, chain.from_iterable(words_per_text))
            )
        )
        for offset in range(0, len(cache_misses), 256):
            self._learn(cache_misses[offset : offset + 256])
        encoded = [b"".join(map(cache.__getitem__, words)) for words in words_per_text]
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_BYTES:
                del cache[word]
        # Evict the newest entries first (LIFO), since common words tend to be cached early.
        if len(cache) > _REMEMBERED_WORDS:
            while len(cache) > 0.8 * _REMEMBERED_WORDS:
                cache.popitem()
        return encoded

    def _learn(self, words: Sequence[bytes]) -> None:
        tokens = self._tokenizer.encode(
            [w.decode() for w in words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(tokens.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        self._known.update(
            zip(words, (ids[start:end] for start, end in pairwise(offsets.tolist())))
        )


def _split_normalized_words(text: str) -> list[bytes]:
    """Split text into words with the same token IDs, so ``Word``, ``word,`` and ``word.`` share one cache key."""
    text_bytes = text.encode()
    if not any(map(text_bytes.__contains__, _CASE_SENSITIVE_MARKERS)):
        text_bytes = text_bytes.lower()
    for pattern, replacement in _TRAILING_PUNCTUATION_RULES:
        text_bytes = pattern.sub(replacement, text_bytes)
    return text_bytes.split()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _CachingEncoder:
    return _CachingEncoder(tokenizer_json)
