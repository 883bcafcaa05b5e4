"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is assigned the language whose
dictionary compresses it to the fewest bytes, or left undetermined if the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from string import digits, punctuation

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    asc,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.names import named
from tallyhouse.llm.workers import map_texts
from tallyhouse.operators.ranking import top_k

UNDETERMINED = "und"

# Together these cap the model, which is broadcast to every worker, at 32 MB.
MAX_LANGUAGES = 512
DICTIONARY_BYTES = 2**16

# Compress in segments; otherwise a long text would mostly match its own earlier content instead of the dictionary.
_SEGMENT_BYTES = 2**11
_COMPRESSION_LEVEL = 5

_NON_LETTERS_TO_SPACES = bytes.maketrans(
    (digits + punctuation).encode(), b" " * len(digits + punctuation)
)


def train_dictionaries(
    labelled: DataFrame,
    texts_per_language: int = 2_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, bytes]:
    """Train one dictionary per language on a sample of about ``texts_per_language`` untruncated texts.

    Rows with a null label or no words contribute nothing, and duplicate texts are counted once.
    """
    rows = labelled.select(
        named(label_column).alias("lang"), named(text_column).alias("text")
    ).dropna()
    lang_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} different values"
        )
    if not lang_counts:
        return {}
    num_texts = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sample = rows.filter(
        (xxhash64("text") / 2.0**64 + 0.5) * num_texts <= texts_per_language
    ).distinct()

    tokenized = map_texts(
        sample,
        lambda chunk: {"words": [list(set(_split_words(t))) for t in chunk]},
        "words array<binary>",
    )
    doc_freqs = (
        tokenized.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_k(
        doc_freqs,
        [desc("count"), length("word"), asc("word")],
        DICTIONARY_BYTES // 4,
        ["lang"],
    )
    # Put the most frequent words last, where the compressor can reference them with the shortest offsets.
    ordered = sort_array(
        collect_list(struct("place", col("word").cast("string").alias("word"))),
        asc=False,
    )
    content = substring(
        array_join(ordered["word"], " ").cast("binary"),
        -DICTIONARY_BYTES,
        DICTIONARY_BYTES,
    )
    return {
        lang: bytes(words)
        for lang, words in sorted(top_words.groupBy("lang").agg(content).collect())
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the ``closest`` language, its ``margin`` and the predicted ``language``.

    ``margin`` is the relative reduction in compressed size over the runner-up, from 0 to 1, and is 1 if there is only
    one language. ``language`` is ``und`` if the margin is below ``min_margin``. Ties are broken by language sort order.

    If the text is null or has no letters, or ``dictionaries`` is empty, both language columns are ``und`` and the
    margin is 0. Each row is classified independently on its full text. Ids are passed through unchanged, other columns
    are ignored, and empty input produces empty output.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        tuple(sorted(dictionaries.items()))
    )

    def classify_chunk(chunk: list[str]) -> dict:
        compressors = _build_compressors(model.value)
        return dict(
            zip(
                ("closest", "margin"),
                zip(*(_find_closest_language(text, compressors) for text in chunk)),
            )
        )

    texts = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    predicted_lang = when(col("margin") >= min_margin, col("closest")).otherwise(
        UNDETERMINED
    )
    scored = map_texts(texts, classify_chunk, "closest string, margin double")
    return scored.select(
        col("id").alias(id_column),
        "closest",
        "margin",
        predicted_lang.alias("language"),
    )


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


def _find_closest_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalised = b" " + b" ".join(_split_words(text)) + b" "
    segments = [
        normalised[start : start + _SEGMENT_BYTES]
        for start in range(0, len(normalised), _SEGMENT_BYTES)
    ]
    sizes = sorted(
        (sum(map(len, map(compressor.compress, segments))), lang)
        for lang, compressor in compressors.items()
    )
    runner_up_size = sizes[1][0] if len(sizes) > 1 else np.inf
    return sizes[0][1], 1 - sizes[0][0] / runner_up_size


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[tuple[str, bytes], ...],
) -> dict[str, zstandard.ZstdCompressor]:
    compressors = {}
    for lang, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            (content + b" ").rjust(16), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        compressors[lang] = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        )
    return compressors
