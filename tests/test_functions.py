import csv
import io
import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import (
    col,
    concat,
    lit,
    repeat,
    to_json,
    transform,
    variant_get,
)

from loadlens.functions.calendar import calendar_columns
from loadlens.functions.documents import csv_fields, csv_records, json_object
from loadlens.functions.numbers import clip, parse_decimal
from loadlens.functions.times import (
    floor_hour,
    parse_timestamp,
    to_utc_or_now,
    utc_date,
)
from tests.support import at_hour, make_df, collect_rows


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(input_df.select(column_fn("value")))]


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7.0, "1.5E+3": 1500.0}
    invalid = [
        None,
        "",
        " ",
        "12d",
        "1f",
        "1,234.5",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "--",
        "1 2",
        ".",
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_timestamp_accepts_only_iso_8601_and_defaults_to_utc(spark):
    valid = {
        "2026-01-02": at_hour(24),
        "2026-01-01T05": at_hour(5),
        "2026-01-01 05:30": at_hour(5.5),
        "2026-01-01T05Z": at_hour(5),
        "20260101T020000Z": at_hour(2),
        "20260101T0530+0530": at_hour(0),
        "2026-01-01T01:00:00,5Z": at_hour(1).replace(microsecond=500_000),
        "2026-01-01T05:00:00-00:00": at_hour(5),
        "2026-01-01T05:30+0530": at_hour(0),
        "2025-12-31T16:00:00.000001-08": at_hour(0).replace(microsecond=1),
    }
    invalid = [None, "", "now", "epoch", "2026", "05:00:00", "2026-1-1"]
    invalid += [
        "2026-02-30T00",
        "2026-01-01T25",
        "2026-01-01Z",
        "2026-0101",
        "2026-01-01T01:0000",
        "2026-01-01\n",
    ]
    assert evaluate(spark, parse_timestamp, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_pre_epoch_timestamps_round_down_to_hour_and_date(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    assert evaluate(spark, floor_hour, [timestamp], "timestamp") == [
        timestamp.replace(minute=0, second=0, microsecond=0)
    ]
    assert evaluate(spark, utc_date, [timestamp], "timestamp") == [date(1969, 12, 31)]


def test_naive_datetime_is_treated_as_utc():
    assert to_utc_or_now(datetime(2026, 1, 1, 3)) == at_hour(3)


def test_clip_preserves_nulls(spark):
    clipped = evaluate(
        spark,
        lambda value: clip(value, lit(1.0), lit(9.0)),
        [None, 0.0, 5.0, 10.0],
        "double",
    )
    assert clipped == [None, 1.0, 5.0, 9.0]


def test_week_starts_on_monday_and_peak_hour_bounds_are_inclusive(spark):
    timestamps_df = make_df(
        spark, [(at_hour(hour),) for hour in (15, 16, 48 + 20, 96 + 21)], "t timestamp"
    )
    assert collect_rows(timestamps_df.select(*calendar_columns("t").values())) == [
        (15, 3, 1, 0, 0),
        (16, 3, 1, 0, 1),
        (20, 5, 1, 1, 1),
        (21, 0, 1, 0, 0),
    ]


def test_csv_round_trip(spark):
    rng = random.Random(7)
    tables = [
        [
            ["".join(rng.choices('ab ,"\n\rñ', k=rng.randrange(6))) for _ in range(3)]
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    tables.append([["x" * 200_000, '"' * 100_000, ",\n" * 100_000]])
    csv_texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(table)
        csv_texts.append(buffer.getvalue())
    assert (
        evaluate(
            spark, lambda text: transform(csv_records(text), csv_fields), csv_texts
        )
        == tables
    )


def test_csv_skips_blank_lines_and_treats_mid_field_quote_as_literal(spark):
    text = '\ufeffa,b\n\n \t\r\n5" pipe,x\n y,\n'
    assert evaluate(
        spark, lambda text: transform(csv_records(text), csv_fields), [text]
    ) == [[["a", "b"], ['5" pipe', "x"], [" y", ""]]]


def test_json_object_accepts_only_single_complete_object(spark):
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{'a': 1}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{"a":NaN}',
    ]
    documents = evaluate(
        spark, lambda text: to_json(json_object(text)), [' {"a": [1]}\n', *invalid]
    )
    assert documents == ['{"a":[1]}', *[None] * len(invalid)]


def test_json_object_parses_document_with_very_long_string(spark):
    text = concat(
        lit('{"note":"'), repeat(lit("x"), col("id").cast("int")), lit('","value":7}')
    )
    value = variant_get(json_object(text), "$.value", "int")
    assert (
        spark.range(21_000_000, 21_000_001, numPartitions=1).select(value).first()[0]
        == 7
    )
