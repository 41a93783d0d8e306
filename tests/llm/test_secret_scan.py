"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadlens.llm import queries
from loadlens.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from loadlens.llm.trigram_index import build_trigram_index, search_index
from loadlens.llm.trigram_query import MATCH_ALL, AllOf, trigram_query, extract_trigrams
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'é🙂 Token = "{HEX}" and API_KEY: madeup-1, apikey=short',
    "token=token=abc passwd='made.up' secret\t= ignored ſecret = notascii",
    f"AKIA{'X' * 16} AKIA{'X' * 15} {HEX[:23]} {HEX[:24]}",
    f"ghp_{'x' * 36} xoxb-{'x' * 12} sk_live_{'x' * 16} AIza{'x' * 35} eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9}",
    "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----",
    f"Authorization: Bearer {'x' * 20} https://user:madeup@example.org",
    f"{generate_text(1, 30_000)} password=at-the-very-end",
]
ROWS = [
    *enumerate(TEXTS_WITH_SECRETS),
    (1, TEXTS_WITH_SECRETS[1]),
    (1, "clean"),
    (None, TEXTS_WITH_SECRETS[0]),
    *make_edge_case_rows(),
]

REGEX_TEMPLATES = [
    "{}{}",
    "{}{}{}",
    "({}|{})",
    "({})?",
    "({})+",
    "({})*",
    "({}){{2,5}}",
    "(?i:{})",
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)"]),
    lambda inner: st.builds(
        str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner, inner
    ),
    max_leaves=12,
)


def matches_query(query, text):
    if isinstance(query, int):
        return query in extract_trigrams(text.encode())
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from([*"aAbBcé ", "abc", "cab"]), max_size=5).map("".join),
        min_size=20,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(
        matches_query(query, text)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )


@pytest.mark.parametrize(
    ("text", "admitted"),
    [("my APIKEY", True), ("api_key", True), ("pass word, api key", False)],
)
def test_trigram_query_requires_one_regex_alternative(text, admitted):
    assert matches_query(trigram_query(DEFAULT_RULES[0].pattern), text) == admitted


def test_only_rule_without_literal_requires_full_scan():
    assert [
        rule.kind for rule in DEFAULT_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_scan_matches_brute_force(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, ROWS))
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    stored_index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(
        search_index(stored_index, {"ids": trigram_query("AKIA|ghp_")}).collect()
    ) == [(2, ["ids"]), (3, ["ids"])]
    expected = [
        (
            doc_id,
            sorted(
                (r.kind, *span) for r in DEFAULT_RULES for span in r.spans(text or "")
            ),
        )
        for doc_id, text in ROWS
    ]
    assert {kind for _, secrets in expected for kind, _, _ in secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    for index in (None, stored_index):
        actual = scan_secrets(docs, index=index).collect()
        assert sort_rows(
            (row.doc_id, sorted(map(tuple, row.secrets))) for row in actual
        ) == sort_rows(expected)


def test_findings_match_known_values(spark, tmp_path):
    documents(spark, enumerate([*TEXTS_WITH_SECRETS[:3], None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [(*row[1:4], row.spans) for row in actual] == [
        (2, 0, 1, "assign:3:44,hex:12:44,assign:50:67"),
        (2, 0, 0, "assign:0:15,assign:16:31"),
        (0, 1, 1, "access:0:20,hex:65:89"),
        (0, 0, 0, ""),
    ]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in actual
    )


def test_counts_and_digests_use_full_matches_meeting_min_length(spark, tmp_path):
    base_rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    fragments = [
        "PassWord",
        "passwd=",
        "secret: ",
        "TOKEN",
        "apikey='",
        "Api_Key",
        "AKIA",
        "X" * 8,
        HEX[:12],
        HEX[:23],
    ]
    rng, expected = random.Random(0), []
    texts = [
        "".join(rng.choices([*fragments, *"=:'\" \n\0é🙂"], k=n % 60))
        for n in range(1000)
    ]
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), match.end(), kind)
            for kind, (pattern, group, min_length) in base_rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in matches)
        expected.append(
            (
                doc_id,
                *map(spans.count, base_rules),
                hashlib.sha256(spans.encode()).hexdigest(),
            )
        )
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        sorted(
            row[:5] for row in queries.secret_findings(spark, str(tmp_path)).collect()
        )
        == expected
    )


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    redacted = redact_secrets(docs)
    actual = sort_rows(redacted.select("doc_id", "text").collect())
    assert (
        redacted.columns == docs.columns
        and len(actual) == len(ROWS)
        and set(make_edge_case_rows()) <= set(actual)
    )
    assert (
        0,
        'é🙂 Token = "[REDACTED]" and API_KEY: [REDACTED], apikey=short',
    ) in actual
    assert not [
        span
        for _, text in actual
        for rule in DEFAULT_RULES
        for span in rule.spans(text or "")
    ]


def test_handles_empty_table_and_rules_without_trigrams(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
    assert scan_secrets(
        documents(spark, [(1, "a 1234")]), [SecretRule("pin", r"\d{4}")]
    ).collect() == [(1, [("pin", 2, 6)])]
