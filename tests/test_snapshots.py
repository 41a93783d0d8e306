import random
from datetime import date

from loadlens.plans.snapshots import snapshot_table_path, store_snapshots
from loadlens.queries import ingest
from loadlens.sources.snapshots import (
    LOAD_COLUMN_TYPES,
    decode_snapshots,
    read_csv_folder,
    refused_snapshots,
    describe_snapshot_columns,
    parse_typed_records,
)
from tests.brute_force import (
    parse_csv,
    read_landing_table,
    parse_number,
    parse_timestamp,
)
from tests.support import (
    assert_same_rows,
    at_hour,
    make_df,
    collect_records,
    collect_rows,
)


def required_columns(feed):
    return (
        {"timestamp_utc", "region", f"{feed}_mw"}
        if feed in ("load", "demand")
        else {"timestamp_utc"}
    )


def expected_type(name):
    type_matches = {
        "timestamp": name in ("timestamp_utc", "run_ts_utc"),
        "date": name == "date",
        "int": name
        in (
            "horizon_hours",
            "is_peak_hour",
            "is_weekend",
            "hour",
            "day_of_week",
            "month",
        ),
        "double": name.endswith(("_mw", "_error"))
        or name.startswith(("lag_", "roll_")),
    }
    return next(
        (data_type for data_type, is_match in type_matches.items() if is_match),
        "string",
    )


def test_load_snapshots_match_brute_force(spark, sample_dir):
    expected = []
    for snapshot in read_landing_table(sample_dir, "csv_snapshots"):
        header, rows = parse_csv(snapshot["body"])
        if snapshot["feed"] == "load" and required_columns("load") <= set(header):
            expected += [
                (
                    snapshot["snapshot_id"],
                    record_no,
                    parse_timestamp(row["timestamp_utc"]),
                    row["region"],
                    parse_number(row["load_mw"]),
                )
                for record_no, row in enumerate(rows, 1)
            ]
    assert_same_rows(ingest.csv_snapshot_scan(spark, sample_dir), expected)


def test_snapshot_columns_match_brute_force(spark, sample_dir):
    expected = []
    for snapshot in read_landing_table(sample_dir, "csv_snapshots"):
        header = parse_csv(snapshot["body"])[0]
        required = required_columns(snapshot["feed"])
        for name in {*header, *required} - {""}:
            position = header.index(name) + 1 if name in header else None
            expected.append(
                (
                    snapshot["snapshot_id"],
                    name,
                    position,
                    expected_type(name),
                    name in required,
                    required <= set(header),
                )
            )
    assert_same_rows(ingest.conform_to_contract(spark, sample_dir), expected)


def test_stores_valid_snapshots_with_types_and_reports_rejections(spark, lake):
    snapshots = [
        (
            "weather",
            "pm2.5,timestamp_utc,hour,date,spare_mw\nhigh,2026-01-01T01:00:00Z,1,2026-01-01,n/a",
        ),
        ("weather", "timestamp_utc,hour,PM2.5\nnever,one,low"),
        ("load", "region\nR"),
    ]
    store_snapshots(
        make_df(
            spark,
            [(i, at_hour(0), *snapshot) for i, snapshot in enumerate(snapshots)],
            "csv_snapshots",
        ),
        lake,
    )

    weather_df = spark.read.parquet(snapshot_table_path(lake, "weather"))
    stored_df = weather_df.orderBy("snapshot_id").drop("snapshot_id", "record_no")
    null_record = dict.fromkeys(
        ["timestamp_utc", "PM2.5", "date", "hour", "pm2.5_", "spare_mw"]
    )
    assert collect_records(stored_df) == [
        {
            **null_record,
            "timestamp_utc": at_hour(1),
            "date": date(2026, 1, 1),
            "hour": 1,
            "pm2.5_": "high",
        },
        {**null_record, "PM2.5": "low"},
    ]
    assert dict(stored_df.dtypes)["spare_mw"] == "double"
    assert collect_rows(lake.read_report("refused_snapshots")) == [
        (2, "load", ["timestamp_utc", "load_mw"])
    ]


def test_reads_csv_folder_regardless_of_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "timestamp_utc,region,load_mw\n2026-01-01T00:00:00+00:00,A,1\n"
    )
    (tmp_path / "b.CSV").write_text(
        "load_mw,timestamp_utc,region\n2,2026-01-01 01:00:00,B\n"
    )
    (tmp_path / "c.csv").write_text("timestamp_utc,load_mw\n")
    decoded_df = decode_snapshots(read_csv_folder(spark, str(tmp_path), "load"))
    assert collect_rows(refused_snapshots(decoded_df), "path", "missing_columns") == [
        (f"file:{tmp_path}/c.csv", ["region"])
    ]
    records_df = parse_typed_records(decoded_df, LOAD_COLUMN_TYPES)
    assert_same_rows(
        records_df.drop("snapshot_id"),
        [(1, at_hour(0), "A", 1.0), (1, at_hour(1), "B", 2.0)],
    )


def test_chunked_read_of_large_files_matches_whole_file_read(spark, tmp_path):
    # Synthetic region names cover every quoting style, so chunk boundaries fall inside and outside quotes.
    regions = [
        "R",
        '"a,b"',
        '"two\nlines"',
        '"many\n\n,\r\n""x""\n\nlines\n"',
        '5" pipe',
        '",\n"',
        '""',
        "é",
    ]
    rng = random.Random(0)
    records = [
        f"{n},2026-01-01T00:00Z,{rng.choice(regions)}" + rng.choice(["\n", "\r\n\n"])
        for n in range(400)
    ]
    (tmp_path / "large.csv").write_text(
        "\ufeff" + "\n" * 9 + "load_mw,timestamp_utc,region\n" + "".join(records)
    )
    (tmp_path / "refused.csv").write_text("timestamp_utc,load_mw\n" + "never,1\n" * 50)
    (tmp_path / "blank.csv").write_text("\n" * 200)
    (tmp_path / "small.csv").write_text("timestamp_utc,region,load_mw\n,S,1")

    def read_snapshots(**limits):
        decoded_df = decode_snapshots(
            read_csv_folder(spark, str(tmp_path), "load", **limits)
        )
        results = (
            parse_typed_records(decoded_df, LOAD_COLUMN_TYPES),
            refused_snapshots(decoded_df),
            describe_snapshot_columns(decoded_df),
        )
        return decoded_df.count(), [collect_rows(result) for result in results]

    n_files, whole_file_results = read_snapshots()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        n_chunks, chunked_results = read_snapshots(
            max_whole_bytes=100, lines_per_part=3
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        n_files == 4
        and n_chunks > 100
        and [len(rows) for rows in whole_file_results] == [401, 2, 12]
    )
    for actual, expected in zip(chunked_results, whole_file_results):
        assert_same_rows(actual, expected)
