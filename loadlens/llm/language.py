"""Compression-based language identification.

Each language is modelled as a zstandard dictionary of raw sample text. A text is compressed with every dictionary and
assigned the language with the smallest output. It is rejected if the margin over the second-best language is too low.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from loadlens.llm.corpus import prepare_texts, wrap_rows_in_struct
from loadlens.llm.workers import distribute_library

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress in independent blocks; otherwise a long text would mostly match itself rather than the dictionary.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6
# zstandard stores a block uncompressed unless compression saves several bytes. This padding guarantees that saving,
# so small gains show up in the output size.
_TAIL = bytes(40)
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_LETTER = r"\p{L}"
_SAMPLE_HASH_RANGE = 2**52


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, ordered from the most to the least common language."""

    dictionaries: Mapping[str, bytes]


def fit_languages(
    docs: DataFrame,
    excerpts: int = 1024,
    excerpt_chars: int = 80,
    max_languages: int = 1000,
) -> LanguageModel:
    """Build a dictionary for every ``lang`` from a sample of up to ``excerpts`` distinct excerpts.

    Sampling is hash-based, so it is independent of row order and partitioning. Rows with a null language or no letters
    are ignored, and excerpts are deduplicated. Raises ``ValueError`` if there are over ``max_languages`` languages.
    """
    excerpt_start = greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int")
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        "lang", substring("text", excerpt_start + 1, excerpt_chars).alias("excerpt")
    )
    hashed = labelled.withColumn(
        "draw", pmod(xxhash64("excerpt"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    excerpt_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("supply")
    )
    languages = excerpt_counts.limit(max_languages + 1).toArrow()
    if languages.num_rows > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    # Downsample each language to about twice the requested number of excerpts, regardless of its size.
    downsampled = hashed.join(
        broadcast(docs.sparkSession.createDataFrame(languages)), "lang"
    ).filter(col("draw") * col("supply") < 2 * excerpts + 32)
    sample = F.slice(sort_array(collect_set(struct("draw", "excerpt"))), 1, excerpts)[
        "excerpt"
    ]
    samples = (
        downsampled.groupBy("lang", "supply")
        .agg(array_join(sample, " ").alias("sample"))
        .collect()
    )
    samples.sort(key=lambda row: (-row.supply, row.lang))
    return LanguageModel({row.lang: _normalise_text(row.sample) for row in samples})


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row, based only on its full text.

    The score is the margin between compressed sizes: ``1 - best / second_best``. A text scoring below ``min_margin``
    is rejected but still gets a prediction; ties go to the more common language. A single-language model is compared
    with an empty dictionary. A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as
    is every text if the model is empty.
    """
    prediction = _predict_language(docs.sparkSession, model, min_margin, col("text"))
    return (
        prepare_texts(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects."""
    prediction = _predict_language(
        docs.sparkSession, model, min_margin, col("row.text")
    )
    return wrap_rows_in_struct(docs).filter(~prediction["rejected"]).select("row.*")


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float, text: Column
) -> Column:
    distribute_library(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(model.dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _CompressionClassifier(broadcast_dictionaries.value)
        for batch in batches:
            has_letters = pc.match_substring_regex(batch, _LETTER).to_pylist()
            predictions = [
                classifier.winner(value.as_py()) if is_valid else (UNDETERMINED, 0.0)
                for value, is_valid in zip(batch, has_letters)
            ]
            yield pa.array(
                [
                    (lang, margin, lang == UNDETERMINED or margin < min_margin)
                    for lang, margin in predictions
                ],
                pa.struct(
                    {
                        "lang_pred": pa.string(),
                        "score": pa.float64(),
                        "rejected": pa.bool_(),
                    }
                ),
            )

    return identify(text.cast("string"))


class _CompressionClassifier:
    """Per-task classifier that holds one compressor for each language."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._names = list(dictionaries)
        dictionary_contents = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
        self._compressors = [_compressor(content) for content in dictionary_contents]

    def winner(self, text: str) -> tuple[str, float]:
        if not self._names:
            return UNDETERMINED, 0.0
        content = _normalise_text(text)
        blocks = [
            content[start : start + _BLOCK_BYTES] + _TAIL
            for start in range(0, len(content), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        best_index = int(np.argmin(sizes[: len(self._names)]))
        best_size = sizes.pop(best_index)
        return self._names[best_index], max(1 - best_size / min(sizes), 0.0)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Minimise frame headers: they are the same for all languages and would only dilute the margins of short texts.
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalise_text(text: str) -> bytes:
    """Return lowercase words delimited by single spaces. Case, digits and punctuation carry no language signal."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )
