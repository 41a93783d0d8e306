"""Reference feed decoders that parse one record at a time with the standard library, used to verify Spark's results."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq


class PayloadRejectedError(Exception):
    pass


def read_landing_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_number(value: object) -> float | None:
    if isinstance(value, bool) or not re.fullmatch(r"[-+0-9.eE ]+", str(value)):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def parse_timestamp(text: object) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def parse_csv(text: str | None) -> tuple[list[str], list[dict]]:
    """Return the header and one dict per row. Empty cells become ``None``; duplicate names use the first column."""
    header, *rows = [
        row
        for row in csv.reader(io.StringIO((text or "").lstrip("\ufeff"), newline=""))
        if row
    ] or [[]]
    return header, [
        {
            name: (row + [""] * len(header))[header.index(name)] or None
            for name in header
        }
        for row in rows
    ]


def load_records(payload: dict) -> list[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload["body"]))
        csv_contents = [
            archive.read(name)
            for name in archive.namelist()
            if name[-4:].lower() == ".csv"
        ]
        if not csv_contents:
            raise PayloadRejectedError("no_csv")
        header, rows = parse_csv(csv_contents[0].decode(errors="replace"))
    except (zipfile.BadZipFile, zlib.error, ValueError, RuntimeError, EOFError):
        raise PayloadRejectedError("unreadable") from None
    if not {"INTERVALSTARTTIME_GMT", "MW"} <= set(header):
        raise PayloadRejectedError("missing_field")
    timestamps = _parse_timestamps([row["INTERVALSTARTTIME_GMT"] for row in rows])
    return [
        (
            ts,
            row.get("TAC_AREA_NAME", payload["default_region"]),
            parse_number(row["MW"]),
        )
        for ts, row in zip(timestamps, rows)
    ]


def demand_records(payload: dict) -> list[tuple]:
    rows = _parse_json_rows(payload["body"], "response", "data")
    time_key, region_key, value_key = (
        next((key for key in keys if any(key in row for row in rows)), None)
        for keys in (
            ("period", "timestamp"),
            ("respondent", "region"),
            ("value", "demand"),
        )
    )
    if rows and not (time_key and value_key):
        raise PayloadRejectedError("missing_field")
    regions = [
        row.get(region_key) if region_key else payload["default_region"] for row in rows
    ]
    return [
        (parse_timestamp(row.get(time_key)), region, parse_number(row.get(value_key)))
        for row, region in zip(rows, regions)
    ]


def weather_records(payload: dict) -> list[tuple]:
    rows = _parse_json_rows(payload["body"], "results")
    timestamps = _parse_timestamps([row.get("date") for row in rows])
    return [
        (ts, row.get("datatype"), parse_number(row.get("value")))
        for ts, row in zip(timestamps, rows)
    ]


def decode_payloads(
    data_dir: str, feed: str
) -> list[tuple[dict, str | None, list[tuple]]]:
    """Return each payload with either its rejection reason or its decoded ``(time, name, value)`` records."""
    decode = {
        "load": load_records,
        "demand": demand_records,
        "weather": weather_records,
    }[feed]
    results = []
    for payload in read_landing_table(data_dir, f"{feed}_payloads"):
        try:
            results.append((payload, None, decode(payload)))
        except PayloadRejectedError as error:
            results.append((payload, str(error), []))
    return results


def compute_bronze_values(data_dir: str) -> list[tuple]:
    pulls_by_key = defaultdict(lambda: defaultdict(list))
    for feed in ("load", "demand", "weather"):
        for payload, _, records in sorted(
            decode_payloads(data_dir, feed), key=lambda entry: entry[0]["payload_id"]
        ):
            for timestamp, name, value in (
                record for record in records if None not in record
            ):
                series, measure = (
                    (payload["station_id"], name.lower())
                    if feed == "weather"
                    else (name, f"{feed}_mw")
                )
                pulls_by_key[feed, series, timestamp, measure][
                    payload["pulled_at_utc"]
                ].append(value)
    latest = {key: by_pull[max(by_pull)] for key, by_pull in pulls_by_key.items()}
    return [
        (*key, statistics.fmean(values) if key[0] == "weather" else values[0])
        for key, values in latest.items()
    ]


def _parse_timestamps(texts: list) -> list[datetime | None]:
    if any(text is not None and parse_timestamp(text) is None for text in texts):
        raise PayloadRejectedError("bad_timestamp")
    return [parse_timestamp(text) for text in texts]


def _parse_json_rows(body: str | None, *path: str) -> list[dict]:
    try:
        node = json.loads(body)
    except (TypeError, ValueError):
        node = None
    if not isinstance(node, dict):
        raise PayloadRejectedError("unreadable")
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return [row if isinstance(row, dict) else {} for row in node or []]
