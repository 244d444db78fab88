"""Identify languages by compression: a text compresses best with the dictionary of its own language.

Each language gets a zstandard raw-content dictionary built from its most frequent words. Spark counts the
words; classification is then a single pass over the texts without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlens.llm.rows import annotate
from orderlens.schemas import BINARY, DOUBLE, BOOLEAN, STRING, record

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64 * 1024 * 1024

PREDICTION_SCHEMA = record(lang_pred=STRING, margin=DOUBLE, rejected=BOOLEAN)

# Compress in independent chunks, or a long text would mostly match itself instead of the dictionary.
_CHUNK_BYTES = 1024
# Very short inputs would be stored uncompressed with every dictionary. Padding makes them worth compressing.
_PADDING = bytes(64)
_LONGEST_WORD_BYTES = 256
_TEXTS_PER_STRATUM = 8
_BYTES_PER_STRATUM = 1024
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def _extract_distinct_words(text: str) -> list[bytes]:
    """Return a text's distinct lowercase words. Repeats, ASCII digits and punctuation carry no language signal."""
    return list(
        dict.fromkeys(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
    )


def _extract_vocabulary(text: str) -> tuple[list[bytes]]:
    """Return a text's dictionary entries, splitting the long tokens produced by scripts without spaces."""
    size = _LONGEST_WORD_BYTES
    return (
        list(
            {
                word[start : start + size]
                for word in _extract_distinct_words(text)
                for start in range(0, len(word), size)
            }
        ),
    )


def fit_dictionaries(
    documents: DataFrame,
    *,
    texts_per_language: int = 1_000,
    dictionary_bytes: int = 64 * 1024,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` per language, choosing words by document frequency.

    Each is fitted on a hash-based sample of at most ``texts_per_language`` distinct, untruncated texts.
    Rows with a null language or no letters are ignored, and empty input gives no dictionaries.
    Raises ``ValueError`` if there are so many languages that the model could exceed ``MAX_MODEL_BYTES``.
    """
    projected = documents.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    )
    labelled = projected.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_BYTES // dictionary_bytes
    if projected.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(
            f"{lang_col} has over {max_languages} values; use smaller dictionaries"
        )

    sample = _sample_per_language(labelled, texts_per_language)
    vocabularies = annotate(
        sample, "text", record(words=ArrayType(BINARY)), lambda: _extract_vocabulary
    )
    word_counts = (
        vocabularies.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    # Hash words into strata that each fill a share of the dictionary, to spread a language across tasks.
    n_strata = math.ceil(dictionary_bytes / _BYTES_PER_STRATUM)
    stratum_window = Window.partitionBy(
        "lang", pmod(xxhash64("word"), lit(n_strata))
    ).orderBy(desc("count"), "word")
    within_budget = (
        F.sum(length("word") + 1).over(stratum_window) <= dictionary_bytes // n_strata
    )
    top_words = (
        word_counts.withColumn("fits", within_budget)
        .filter("fits")
        .select("lang", "count", "word")
        .toArrow()
    )

    # Put the most frequent words last, where back-references to them are cheapest.
    entries = defaultdict(list)
    for lang, _, word in sorted(zip(*top_words.to_pydict().values())):
        entries[lang].append(word + b" ")
    return {lang: b"".join(words) for lang, words in entries.items()}


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct texts per language, taking the lowest hashes in each stratum."""
    n_strata = math.ceil(sample_size / _TEXTS_PER_STRATUM)
    hashed = labelled.withColumn("draw", xxhash64("text"))
    rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(n_strata))).orderBy("draw")
    )
    sampled_keys = (
        hashed.select("lang", "draw")
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= sample_size // n_strata)
    )
    return (
        hashed.join(broadcast(sampled_keys), ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


class CompressionClassifier:
    """Classify texts by compressed size, using one compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._languages = sorted(dictionaries)
        self._compressors = [
            _compressor(dictionaries[language]) for language in self._languages
        ]
        self._overheads = [
            len(compressor.compress(_PADDING)) for compressor in self._compressors
        ]
        self._min_margin = min_margin

    def __call__(self, text: str) -> tuple[str, float, bool]:
        """Return the ``PREDICTION_SCHEMA`` values for one text."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        normalized = b" ".join([b"", *_extract_distinct_words(text), b""])
        chunks = [
            normalized[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(normalized), _CHUNK_BYTES)
        ]
        compressed_sizes = (
            max(sum(len(compressor.compress(chunk)) - overhead for chunk in chunks), 1)
            for compressor, overhead in zip(self._compressors, self._overheads)
        )
        (best_size, language), *runners_up = sorted(
            zip(compressed_sizes, self._languages)
        )
        margin = 1 - best_size / runners_up[0][0] if runners_up else 1.0
        return language, margin, margin < self._min_margin


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length leaves literals uncompressed, so only matches save bytes.
    # This keeps the similar letter frequencies of related languages from reducing the margin.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=16,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``margin`` and ``rejected``, based only on each row's full text.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size; ties are broken by name.
    ``margin``, from 0 to 1, is the fraction of bytes saved over the runner-up, or 1 if there is none. A
    row is ``rejected`` if its margin is below ``min_margin``, but still keeps its prediction.

    A text that is null or has no letters is rejected as ``und`` with margin 0, as is every text if there
    are no dictionaries. Every row gets a result, including duplicates, and empty input gives an empty
    result. Other columns pass through unless their names collide with the output columns.
    """
    dictionaries = dict(dictionaries)
    return annotate(
        documents,
        text_col,
        PREDICTION_SCHEMA,
        lambda: CompressionClassifier(dictionaries, min_margin),
    )
