"""Predefined queries built on the corpus operators. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Tokenizers are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from loadlens.execution import ensure_shared_dir
from loadlens.llm.language import fit_languages, identify_languages
from loadlens.llm.mixing import cycling_weights, plan_mixes, compute_corpus_stats
from loadlens.llm.passages import remove_repeated_passages
from loadlens.llm.pieces import encode_pieces
from loadlens.llm.quality import fit_quality, score_quality
from loadlens.llm.secret_scan import BASE_RULES, DEFAULT_RULES, scan_secrets
from loadlens.llm.simhash import near_duplicate_groups
from loadlens.llm.token_files import read_token_files, write_token_files
from loadlens.llm.vector_search import build_approximation_file, find_nearest_neighbours
from loadlens.storage import files

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus. The rest is marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    corpus_stats = compute_corpus_stats(read_table(spark, data_dir, "documents"))
    [mix] = plan_mixes(
        corpus_stats, cycling_weights(corpus_stats), shares=[1.0], max_repeats=3
    )
    return mix.report(corpus_stats)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the labels. The rest are marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality as label")
    )
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) as predicted"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in the shared directory and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    folder = files.make_unique_path(ensure_shared_dir(spark), "tokens")
    write_token_files(docs, folder, tokenizer_path(BYTE_BPE, tokenizer_dir), end_id=2)
    return read_token_files(spark, folder, packed=True).selectExpr(
        "* except (ids)", "crc32(ids) as ids_crc32"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are exact or near duplicates of a passage in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds.

    Spans of base kinds cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th embedding, quantizing to steps of 1/64 so that scores are exact."""
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < double('infinity'), floor(64 * double(x)), null))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} as embedding"
    )
    return find_nearest_neighbours(
        build_approximation_file(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
