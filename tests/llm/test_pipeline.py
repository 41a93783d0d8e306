from collections import Counter

import corpus_pipeline
from loadlens.llm.pieces import decode_pieces
from loadlens.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 90, lang), lang, "a" if n % 4 else "b")
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    # This is a fake credential used only for testing.
    row_with_secret = (200, generate_text(200, 90) + " token = madeup123", None, "b")
    rows = [
        *clean_rows,
        row_with_secret,
        (201, *clean_rows[0][1:]),
        clean_rows[1],
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = []
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert {*range(120), 200, 201} <= set(identified) and not {
        1000,
        1001,
        1002,
        1005,
    } & set(identified)
    assert identified - deduplicated == Counter([1, 201, 1050])
    assert redacted == deduplicated and encoded == mixed
    assert [row.text[-18:] for row in results[2] if row.doc_id == 200] == [
        "token = [REDACTED]"
    ]
    assert all(
        row.n_chars == len(row.text) and row.size == "size" for row in results[2]
    )
    assert mixed[200] == 3 == max(mixed.values())
    assert sort_rows(
        decode_pieces(docs_df, tokenizer_path(PIECE_MODEL)).collect()
    ) == sort_rows(r[:2] for r in results[3])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
