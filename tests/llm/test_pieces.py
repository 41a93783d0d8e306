import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadlens.llm import queries
from loadlens.llm.piece_lattice import Vocabulary
from loadlens.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def sample_segmentations(vocabulary, texts, alpha):
    seeds = np.random.default_rng(0).integers(0, 2**64, len(texts), np.uint64)
    ids, offsets = vocabulary.sample(pa.array(texts, pa.string()), seeds, alpha)
    assert vocabulary.decode(ids, offsets) == texts
    return [
        tuple(ids[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]


def enumerate_segmentations(processor, text):
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:size]), text[size:])
        for size in range(1, len(text) + 1)
    )
    return [
        (head, *tail)
        for head, rest in splits
        if head != processor.unk_id()
        for tail in enumerate_segmentations(processor, rest)
    ]


@pytest.mark.parametrize("alpha", [0, 0.15, 200])
def test_sampled_segmentation_frequencies_match_exact_probabilities(
    vocabulary, library, alpha
):
    segmentations = enumerate_segmentations(
        library, " the café".replace(" ", "\N{LOWER ONE EIGHTH BLOCK}")
    )
    log_weights = np.array(
        [alpha * vocabulary.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    num_samples = 40_000
    counts = Counter(
        sample_segmentations(vocabulary, ["the café"] * num_samples, alpha)
    )
    assert len(segmentations) > 20 and set(counts) <= set(segmentations)
    for ids, probability in zip(
        segmentations, np.exp(log_weights - np.logaddexp.reduce(log_weights))
    ):
        assert (
            abs(counts[ids] - num_samples * probability)
            <= 4.5 * math.sqrt(num_samples * probability) + 1
        )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text(" \n\rabé東\N{LOWER ONE EIGHTH BLOCK}"), max_size=5)
)
def test_arbitrary_text_round_trips_through_sentencepiece_decoder(
    vocabulary, library, texts
):
    assert [
        library.decode(list(ids)) if ids else ""
        for ids in sample_segmentations(vocabulary, texts, 0.2)
    ] == texts


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model_path
    )
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids)
        for row in encoded_df.collect()
    )
    assert sort_rows(decode_pieces(encoded_df, model_path).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    edge_case_ids_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 272, 2])], "doc_id long, piece_ids array<int>"
    )
    assert decode_pieces(edge_case_ids_df, model_path).collect() == [
        (1, ""),
        (2, "the"),
    ]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_sampling_depends_only_on_row_key_and_seed(spark, model_path):
    def encode_docs(doc_ids, seed=0):
        docs_df = documents(spark, [(n, generate_text(0, 200)) for n in doc_ids])
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in encode_pieces(docs_df, model_path, seed=seed).collect()
        }

    batch_encodings = encode_docs(range(40))
    assert len(set(batch_encodings.values())) == 40
    assert encode_docs([17])[17] == batch_encodings[17] != encode_docs([17], seed=1)[17]


def test_sample_documents_round_trip(spark, corpus_dir, corpus, library):
    results = queries.sampled_pieces(spark, corpus_dir).collect()
    assert {row.doc_id: library.decode(row.piece_ids) for row in results} == {
        doc_id: doc["text"] for doc_id, doc in corpus.items()
    }
