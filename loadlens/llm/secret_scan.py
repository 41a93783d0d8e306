"""Credential detection and redaction using a trigram index.

Each rule's pattern is compiled to a Boolean trigram query. The index returns candidate documents, and only those
are verified against the pattern. A rule with no required trigram is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, concat, lit
from pyspark.sql.pandas.types import from_arrow_type

from loadlens.llm.corpus import wrap_rows_in_struct
from loadlens.llm.trigram_index import build_trigram_index, posting_key, search_index
from loadlens.llm.trigram_query import MATCH_ALL, trigram_query, trigrams_in
from loadlens.llm.workers import distribute_library
from loadlens.operators.groups import join_summary

Secret = tuple[str, int, int]

PLACEHOLDER = "[REDACTED]"

_KEY_NAMES = "password|passwd|secret|token|api_?key"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports ``group`` of each leftmost non-overlapping match, unless shorter than ``min_length``.

    The span covers the group, or the entire match if ``whole_match`` is set. Patterns are matched with ``re.ASCII``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        rf"""(?i)({_KEY_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}KEY-----",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([A-Za-z0-9+/_.=~-]{16,})", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s:/@\[\]]++)@", 1),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: ``(kind, start, end)`` in code points, sorted by start, then rule.

    ``index`` is a stored ``build_trigram_index`` result for the same rows; if omitted, the trigrams the rules need are
    indexed on the fly. Null or empty texts have no secrets. Rows with duplicate or null ids are verified individually.
    """
    rows = _with_candidate_kinds(docs.select("doc_id", "text"), rules, index)
    secret_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    )
    return rows.select(
        "row.doc_id",
        _apply_rules(rules, lambda _, secrets: secrets, pa.list_(secret_type)).alias(
            "secrets"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``. Null texts stay null."""

    def redact_text(text: str, secrets: list[Secret]) -> str | None:
        return (
            placeholder.join(_split_around_secrets(text, secrets)) if secrets else None
        )

    rows = _with_candidate_kinds(docs, rules, index)
    redacted_row = col("row").withField(
        "text", coalesce(_apply_rules(rules, redact_text, pa.string()), "row.text")
    )
    return rows.select(redacted_row.alias("row")).select("row.*")


def _with_candidate_kinds(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each ``row`` with the ``kinds`` of the rules that may match it according to the index."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Every rule needs a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_trigram_index(
            docs, set().union(*map(trigrams_in, index_queries.values()))
        )
    distribute_library(docs.sparkSession)
    rows = wrap_rows_in_struct(docs).withColumn("key", posting_key(col("row.doc_id")))
    kinds = concat(
        coalesce("names", array()),
        lit([kind for kind in queries if kind not in index_queries]),
    )
    return join_summary(rows, search_index(index, index_queries), ["key"]).select(
        "row", kinds.alias("kinds")
    )


def _apply_rules(
    rules: Sequence[SecretRule],
    handler: Callable[[str, list[Secret]], object],
    return_type: pa.DataType,
) -> Column:
    """Build a column that evaluates ``handler(text, secrets)`` for each row from ``_with_candidate_kinds``."""

    def scan_text(text: str, kinds: Sequence[str]) -> object:
        secrets = [
            (rule.kind, *span)
            for rule in rules
            if rule.kind in kinds
            for span in rule.spans(text)
        ]
        return handler(text, sorted(secrets, key=lambda secret: secret[1]))

    @arrow_udf(from_arrow_type(return_type))
    def verify(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text.as_py() or "", row_kinds)
                for text, row_kinds in zip(texts, kinds.to_pylist())
            ],
            return_type,
        )

    return verify("row.text", "kinds")


def _split_around_secrets(text: str, secrets: list[Secret]) -> Iterator[str]:
    """Yield the substrings before, between and after the secrets in ``text``."""
    cursor = 0
    for _, start, end in secrets:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
