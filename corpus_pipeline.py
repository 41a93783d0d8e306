"""Five-stage pipeline that turns raw documents into sampled SentencePiece token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadlens.execution import ensure_shared_dir
from loadlens.llm.language import drop_unidentified, fit_languages
from loadlens.llm.mixing import cycling_weights, plan_mixes, compute_corpus_stats
from loadlens.llm.pieces import encode_pieces
from loadlens.llm.queries import PIECE_MODEL, read_table, tokenizer_path
from loadlens.llm.secret_scan import redact_secrets
from loadlens.llm.simhash import drop_near_duplicates
from loadlens.storage import files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows labeled with ``lang`` and drop documents it cannot confidently classify.

    Null texts and texts with no letters are dropped. A null ``lang`` alone does not drop a row, unless all are null.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest ID per group. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 1, 2, 3, with at most three copies per row. A null source sorts last."""
    corpus_stats = compute_corpus_stats(docs)
    [mix] = plan_mixes(
        corpus_stats, cycling_weights(corpus_stats), shares=[1.0], max_repeats=3
    )
    return mix.apply(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a tokenization per row, including duplicates, and check that it decodes. Null text yields no tokens."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_as_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet and reading it back."""
    output_dir = files.make_unique_path(ensure_shared_dir(spark), "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(files.join(output_dir, name))
        docs = spark.read.parquet(files.join(output_dir, name))
    return docs
