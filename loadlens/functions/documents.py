"""Parsers for CSV and JSON documents stored in a string column, where the schema can vary by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    contains,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    startswith,
    transform,
    try_variant_get,
    when,
)

from loadlens.functions.columns import ColumnLike, as_column, with_columns_no_pushdown

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?<![^\r\n])(?=[ \t]*+[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = (
    rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+[,\r\n])*+"{_QUOTED_TEXT}\z'
)
_QUOTED_FIELD = rf'^"({_QUOTED_TEXT})"?'
_BYTE_ORDER_MARK = r"^\x{FEFF}"

_END_SENTINEL = "end of the document"
# Accept only standard JSON, and lift the parser's default string length limit.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def csv_records(text: ColumnLike) -> Column:
    """Split CSV text into records, keeping the header and skipping blank lines. Quoted fields may span lines."""
    return regexp_extract_all(
        regexp_replace(text, _BYTE_ORDER_MARK, ""), lit(_RECORD), 0
    )


def csv_has_unclosed_quote(text: ColumnLike) -> Column:
    """Check whether CSV text ends inside a quoted field."""
    return as_column(text).rlike(_UNCLOSED_QUOTE)


def csv_fields(record: ColumnLike) -> Column:
    """Split a CSV record into fields and unquote them."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(contains(record, lit('"')), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
    return when(startswith(field, lit('"')), content).otherwise(field)


def csv_index(header: ColumnLike, name: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if not found."""
    return array_position(header, name).cast("int") - 1


def csv_cell(fields: ColumnLike, index: ColumnLike) -> Column:
    """Return the field at ``index``, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def with_json_object(rows: DataFrame, text: ColumnLike) -> DataFrame:
    """Add ``json_object(text)`` as the ``document`` column. For duplicate keys, the last value is kept.

    Spark has no parser option for this, so this function enables duplicate keys in the session config.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_no_pushdown(rows, document=json_object(text))


def json_object(text: ColumnLike) -> Column:
    """Parse ``text`` as a variant. Return null unless it is one complete JSON object with no trailing content.

    Spark stops parsing after the first value, so the text is wrapped in an array that ends with a sentinel.
    The only size limit is the 128 MiB variant limit.
    """
    wrapped = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<variant>",
        _STRICT_JSON,
    )

    def unwrap(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1).try_cast("string") == _END_SENTINEL),
            get(values, 0),
        )

    return when(
        as_column(text).rlike(r"^\s*\{"), get(transform(array(wrapped), unwrap), 0)
    )


def json_records(document: ColumnLike, path: str) -> Column:
    """Extract the array at ``path``, converting objects to string maps and all other elements to null."""
    return try_variant_get(document, path, "array<map<string,string>>")


def json_string(document: ColumnLike, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    value_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(value_type == "STRING", try_variant_get(document, path, "string"))
