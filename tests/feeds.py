"""Factories for synthetic payloads, readings and forecasts."""

from __future__ import annotations

import io
import itertools
import json
import zipfile
from collections.abc import Iterable, Mapping

from tests.support import at_hour

# IDs start above those in the sample tables and increase in row creation order.
_ids = itertools.count(10**12)

LOAD_HEADER = "INTERVALSTARTTIME_GMT,TAC_AREA_NAME,MW"


def next_id() -> int:
    return next(_ids)


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_load_zip(records: Iterable[tuple[float, str, float]]) -> bytes:
    """Build a zipped CSV file from ``(hour, region, load)`` records."""
    lines = [
        f"{at_hour(hour).isoformat()},{region},{load}" for hour, region, load in records
    ]
    return make_zip({"load.csv": "\n".join([LOAD_HEADER, *lines])})


def make_load_payload(body: bytes | None, pulled: float = 1000) -> tuple:
    return next_id(), at_hour(pulled), "ASKED", at_hour(0), at_hour(pulled), body


def make_demand_payload(body: str | list | None, pulled: float = 1000) -> tuple:
    """Build a demand payload row. ``body`` is raw text or a list of records to wrap in the JSON envelope."""
    return (
        next_id(),
        at_hour(pulled),
        "ASKED",
        json.dumps({"response": {"data": body}}) if isinstance(body, list) else body,
    )


def make_weather_payload(
    body: str | list | None, pulled: float = 1000, station: str = "S"
) -> tuple:
    """Build a weather payload row. ``body`` is raw text or a list of records to wrap in the JSON envelope."""
    return (
        next_id(),
        at_hour(pulled),
        station,
        json.dumps({"results": body}) if isinstance(body, list) else body,
    )


def make_observation(hour: float, datatype: str | None, value: object) -> dict:
    return {"date": at_hour(hour).isoformat(), "datatype": datatype, "value": value}


def make_reading(
    region: str | None, hour: float | None, value: float | None, pulled: float = 1000
) -> tuple:
    return (
        next_id(),
        at_hour(pulled),
        region,
        None if hour is None else at_hour(hour),
        value,
    )


def make_series(
    region: str,
    values: Iterable[float | None],
    first_hour: int = 0,
    pulled: float = 1000,
) -> list[tuple]:
    return [
        make_reading(region, hour, value, pulled)
        for hour, value in enumerate(values, first_hour)
    ]


def make_forecast(
    region: str,
    hour: float,
    target: float | None,
    prediction: float | None,
    baseline: float | None = None,
    *,
    run: float = 1000,
    horizon: int = 24,
    peak: int | None = 0,
) -> tuple:
    """Build a forecast row whose version matches ``make_model_run`` for the same region, horizon and ``run`` hour."""
    version = f"{region}-{horizon}-{run}"
    return (
        next_id(),
        version,
        at_hour(run),
        region,
        at_hour(hour),
        horizon,
        target,
        prediction,
        baseline,
        peak,
    )


def make_model_run(
    region: str,
    run: float = 1000,
    horizon: int = 24,
    importances: list[tuple] | None = None,
) -> tuple:
    return (
        f"{region}-{horizon}-{run}",
        region,
        horizon,
        at_hour(run),
        "hist_gradient_boosting",
        None,
        importances,
        None,
    )
