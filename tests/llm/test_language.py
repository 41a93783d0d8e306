import pytest

from loadlens.llm import queries
from loadlens.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

LABELLED_DOCS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 80 + ["bb"] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(
            spark,
            [*LABELLED_DOCS, (900, None, "dd"), (901, "123", "dd"), (902, "abc", None)],
        )
    )


def test_identifies_language_of_held_out_sample_documents(spark, corpus_dir, corpus):
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"] and not row.rejected
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(spark, model):
    assert list(model.dictionaries)[0] == "bb" and set(model.dictionaries) == set(
        SYLLABLES
    )
    small_model = fit_languages(
        documents(spark, LABELLED_DOCS), excerpts=10, excerpt_chars=30
    )
    duplicated_df = with_conflicting_columns(
        documents(spark, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 500)
    ).repartition(5)
    assert fit_languages(duplicated_df, excerpts=10, excerpt_chars=30) == small_model
    assert all(
        200 < len(content.decode()) <= 10 * 31 + 1
        for content in small_model.dictionaries.values()
    )


def test_prediction_uses_full_text_and_rejects_low_margins(spark, model):
    rows = [
        (1, generate_text("a", 900, "aa") + " " + generate_text("c", 9000, "cc")),
        (2, "Язык, которого никто не учил"),
        (3, "12 !"),
    ]
    predictions = sorted(identify_languages(documents(spark, rows), model).collect())
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("cc", False),
        ("bb", True),
        ("und", True),
    ]


def test_classifies_edge_case_rows_and_drops_rejected_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        1000,
        1001,
        1002,
        1005,
    ]
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert sort_rows(identified_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in predictions if not row.rejected
    )


def test_handles_empty_input_and_models_with_zero_or_one_language(spark, model):
    docs_df = documents(spark, [(1, generate_text("x", 80))])
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(docs_df, fit_languages(empty_df)).collect() == [
        (1, "und", 0.0, True)
    ]
    assert (
        not identify_languages(docs_df, LanguageModel({"aa": model.dictionaries["aa"]}))
        .first()
        .rejected
    )
