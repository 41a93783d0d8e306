"""Command-line interface: ``python -m loadlens <job>``. Each job prints its report as JSON."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.modeling.boosting import Boosting
from loadlens.operators.backfill import DEFAULT_CHUNK_DAYS, DEFAULT_LOOKBACK_HOURS
from loadlens.operators.publishing import UNKNOWN
from loadlens.operators.supervised import DAY_AHEAD, DEFAULT_HORIZONS, TRAIN_SHARE
from loadlens.operators.weather import STANDARD_MEASURES
from loadlens.plans.audit import Report, import_audit_lines, write_audit_reports
from loadlens.plans.backfill import DEFAULT_STEP_DAYS, backfill_load
from loadlens.plans.catalog import register_lake
from loadlens.plans.end_to_end import run_end_to_end
from loadlens.plans.forecast import forecast_ahead
from loadlens.plans.health import check_freshness, check_lake
from loadlens.plans.ingest import DECODERS, ingest_feeds
from loadlens.plans.ledger import update_ledger
from loadlens.plans.marts import DEFAULT_DATABASE, build_marts
from loadlens.plans.publish import publish_forecasts
from loadlens.plans.silver import FeatureOptions, build_silver
from loadlens.plans.snapshots import store_snapshots
from loadlens.plans.track_record import rebuild_history, store_forecast_actuals
from loadlens.plans.train import train_and_evaluate
from loadlens.plans.upkeep import DEFAULT_RETENTION_DAYS, expire_and_compact
from loadlens.session import build_session
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    GOLD_FORECASTS,
    OPS_AUDIT,
    BUCKETABLE_TABLES,
)
from loadlens.storage.lake import Lake
from loadlens.streaming.bronze import start_ingest, start_load_upsert
from loadlens.streaming.features import start_scoring, start_silver_refresh
from loadlens.streaming.forecasts import (
    start_publishing,
    start_quality_mart,
    start_risk_alerts,
)
from loadlens.streaming.freshness import start_freshness_watch
from loadlens.streaming.runner import await_streams

Command = Callable[[Namespace], Report]


def _ingest(args: Namespace) -> Report:
    """Merge landed payloads into the bronze tables."""
    return ingest_feeds(
        args.landing,
        args.lake,
        clock=args.clock,
        lookback_hours=args.lookback_hours,
        chunk_days=args.chunk_days,
        strict=args.strict,
    )


def _backfill(args: Namespace) -> Report:
    """Run or resume a backfill of the requested history into bronze."""
    requests = args.landing.read("backfill_requests")
    readings = args.landing.read("load_readings")
    return backfill_load(requests, readings, args.lake, step_days=args.step_days)


def _ingest_snapshots(args: Namespace) -> Report:
    """Ingest the CSV snapshots that have all required columns."""
    return {"tables": store_snapshots(args.landing.read("csv_snapshots"), args.lake)}


def _build_silver(args: Namespace) -> Report:
    """Rebuild the hourly features."""
    areas = args.landing.read_if_any("grid_areas")
    return build_silver(
        getattr(args, args.source),
        args.lake,
        areas=areas,
        options=_feature_options(args),
    )


def _train(args: Namespace) -> Report:
    """Train, evaluate, explain and register a model per horizon."""
    return train_and_evaluate(
        args.lake, horizons=args.horizons, **_training_options(args)
    )


def _forecast(args: Namespace) -> Report:
    """Forecast the upcoming hours with each region's champion model."""
    return forecast_ahead(args.lake, horizon_hours=args.horizon)


def _publish(args: Namespace) -> Report:
    """Write the gold tables and serving documents."""
    source = (
        Landing(args.lake.spark, args.from_landing) if args.from_landing else args.lake
    )
    return publish_forecasts(
        source, args.lake, clock=args.clock, horizon_hours=args.horizon
    )


def _run(args: Namespace) -> Report:
    """Run the pipeline end to end: ingest, build silver, train and publish."""
    return run_end_to_end(
        args.landing,
        args.lake,
        clock=args.clock,
        lookback_hours=args.lookback_hours,
        horizon_hours=args.horizon,
        strict=args.strict,
        options=_feature_options(args),
        **_training_options(args),
    )


def _ingest_with_ledger(args: Namespace) -> Report:
    """Merge new payloads into bronze regardless of timestamp, and record their coverage and current contribution."""
    return update_ledger(args.landing, args.lake)


def _rebuild_history(args: Namespace) -> Report:
    """Rebuild the gold history from all logged runs."""
    runs = args.landing.read("model_runs")
    forecasts = args.landing.read("forecast_log")
    return rebuild_history(runs, forecasts, args.lake, horizon_hours=args.horizon)


def _reconcile_forecasts(args: Namespace) -> Report:
    """Join the logged forecasts to the actual load in bronze."""
    return store_forecast_actuals(
        args.landing.read("forecast_log"),
        args.lake.table(BRONZE_LOAD).read(),
        args.lake,
    )


def _maintain_tables(args: Namespace) -> Report:
    """Expire old partitions, deduplicate redelivered rows and compact small files."""
    return expire_and_compact(
        args.lake, clock=args.clock, retention_days=args.retention_days
    )


def _build_marts(args: Namespace) -> Report:
    """Rebuild and test the analytics view and data marts."""
    forecasts = args.lake.table(GOLD_FORECASTS).read()
    return _test_report(
        build_marts(args.lake, forecasts, clock=args.clock, database=args.database)
    )


def _check_contracts(args: Namespace) -> Report:
    """Validate the stored tables against their data contracts."""
    return _test_report(check_lake(args.lake))


def _check_freshness(args: Namespace) -> Report:
    """Count the bronze series by freshness status: current, late or stale."""
    return dict(
        check_freshness(args.lake, args.clock).groupBy("status").count().collect()
    )


def _summarize_runs(args: Namespace) -> Report:
    """Summarize the failures, warnings and schema changes in the audit table."""
    return write_audit_reports(args.lake)


def _register_tables(args: Namespace) -> Report:
    """Register the stored tables in the catalog."""
    return {"tables": register_lake(args.lake)}


def _import_audit(args: Namespace) -> Report:
    """Import a JSON Lines audit log into the audit table."""
    import_audit_lines(args.landing.read("audit_lines"), args.lake)
    return {"tables": [OPS_AUDIT.name]}


def _bucket_tables(args: Namespace) -> Report:
    """Enable bucketing for tables in which streams overwrite whole regions. Tables already written are skipped."""
    bucketed = [
        table.name
        for table in BUCKETABLE_TABLES
        if args.lake.split_by_region(table, args.region_buckets)
    ]
    return {"tables": bucketed}


def _stream_ingest(args: Namespace) -> Report:
    """Stream landed payloads into the bronze tables."""
    feeds = [feed for feed in DECODERS if args.landing.has(f"{feed}_payloads")]
    streams = {
        feed: args.landing.stream(f"{feed}_payloads", args.files_per_batch)
        for feed in feeds
    }
    await_streams(
        *(
            start_ingest(feed, payloads, args.lake, args.every)
            for feed, payloads in streams.items()
        )
    )
    return {"feeds": feeds}


def _stream_silver(args: Namespace) -> Report:
    """Update the bronze load table and silver features as readings arrive."""
    readings = args.landing.stream("load_readings", args.files_per_batch)
    await_streams(
        start_silver_refresh(
            readings, args.landing, args.lake, args.every, _feature_options(args)
        )
    )
    return {}


def _stream_scores(args: Namespace) -> Report:
    """Generate forecasts from a saved model as readings arrive."""
    readings = args.landing.stream("load_readings", args.files_per_batch)
    settings = {
        "horizon_hours": args.horizon,
        "every": args.every,
        "options": _feature_options(args),
    }
    await_streams(
        start_scoring(
            readings, args.landing, args.lake, args.model, args.since, **settings
        )
    )
    return {}


# Streaming jobs that require only a landing table and the lake.
_PLAIN_STREAMS = {
    "load": ("load_readings", start_load_upsert),
    "freshness": ("load_readings", start_freshness_watch),
    "publish": ("forecast_log", start_publishing),
    "quality": ("forecast_log", start_quality_mart),
    "alerts": ("forecast_log", start_risk_alerts),
}


def _stream(args: Namespace) -> Report:
    """Update a single table as readings or forecasts arrive."""
    table, start_stream = _PLAIN_STREAMS[args.name]
    await_streams(
        start_stream(
            args.landing.stream(table, args.files_per_batch),
            args.lake,
            every=args.every,
        )
    )
    return {}


_OPTIONS = {
    "--lake": {"required": True, "help": "the output root"},
    "--landing": {"required": True, "help": "the folder of landed tables"},
    "--source": {
        "choices": ["lake", "landing"],
        "default": "lake",
        "help": "where the readings are taken from",
    },
    "--from-landing": {
        "help": "publish the runs logged in this landing folder instead of the lake's registry"
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "what counts as now, in ISO 8601",
    },
    "--lookback-hours": {"type": int, "default": DEFAULT_LOOKBACK_HOURS},
    "--chunk-days": {"type": int, "default": DEFAULT_CHUNK_DAYS},
    "--step-days": {
        "type": int,
        "default": DEFAULT_STEP_DAYS,
        "help": "how much history is loaded between records",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail when the demand or weather feed does",
    },
    "--measures": {
        "nargs": "*",
        "default": STANDARD_MEASURES,
        "help": "the weather measures that become features",
    },
    "--all-measures": {
        "action": "store_true",
        "help": "make a feature of every measure that the feed reports",
    },
    "--align-weather": {
        "action": "store_true",
        "help": "also use weather that is reported off the hour",
    },
    "--local-time": {
        "action": "store_true",
        "help": "take the calendar from each region's zone and peak hours",
    },
    "--horizons": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_HORIZONS,
        "help": "in hours",
    },
    "--horizon": {"type": int, "default": DAY_AHEAD, "help": "in hours"},
    "--commit": {
        "default": UNKNOWN,
        "help": "the code version to record with the models",
    },
    "--train-share": {
        "type": float,
        "default": TRAIN_SHARE,
        "help": "how much of each region's history trains",
    },
    "--trees": {
        "type": int,
        "default": Boosting.trees,
        "help": "the most rounds; validation error may end sooner",
    },
    "--depth": {"type": int, "default": Boosting.depth},
    "--learning-rate": {"type": float, "default": Boosting.learning_rate},
    "--retention-days": {
        "type": int,
        "default": DEFAULT_RETENTION_DAYS,
        "help": "0 keeps every date",
    },
    "--database": {"default": DEFAULT_DATABASE},
    "--region-buckets": {
        "required": True,
        "type": int,
        "help": "folders per date; a batch rewrites those it touches",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 hour', instead of ending when caught up"
    },
    "--files-per-batch": {"type": int},
    "--model": {"required": True, "help": "a version in the lake's registry"},
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first hour to forecast from",
    },
    "name": {"choices": list(_PLAIN_STREAMS)},
}
_FEATURES = ("--measures", "--all-measures", "--align-weather", "--local-time")
_TRAINING = ("--commit", "--train-share", "--trees", "--depth", "--learning-rate")
_STREAMING = ("--landing", "--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "ingest": (
        _ingest,
        ["--landing", "--clock", "--lookback-hours", "--chunk-days", "--strict"],
    ),
    "backfill": (_backfill, ["--landing", "--step-days"]),
    "snapshots": (_ingest_snapshots, ["--landing"]),
    "silver": (_build_silver, ["--landing", "--source", *_FEATURES]),
    "train": (_train, ["--horizons", *_TRAINING]),
    "forecast": (_forecast, ["--horizon"]),
    "publish": (_publish, ["--from-landing", "--clock", "--horizon"]),
    "run": (
        _run,
        [
            "--landing",
            "--clock",
            "--lookback-hours",
            "--horizon",
            "--strict",
            *_FEATURES,
            *_TRAINING,
        ],
    ),
    "ledger": (_ingest_with_ledger, ["--landing"]),
    "rebuild-history": (_rebuild_history, ["--landing", "--horizon"]),
    "settle": (_reconcile_forecasts, ["--landing"]),
    "upkeep": (_maintain_tables, ["--clock", "--retention-days"]),
    "marts": (_build_marts, ["--clock", "--database"]),
    "check": (_check_contracts, []),
    "freshness": (_check_freshness, ["--clock"]),
    "review-runs": (_summarize_runs, []),
    "register": (_register_tables, []),
    "import-audit": (_import_audit, ["--landing"]),
    "split": (_bucket_tables, ["--region-buckets"]),
    "stream-ingest": (_stream_ingest, _STREAMING),
    "stream-silver": (_stream_silver, [*_STREAMING, *_FEATURES]),
    "stream-scores": (
        _stream_scores,
        [*_STREAMING, *_FEATURES, "--model", "--since", "--horizon"],
    ),
    "stream": (_stream, ["name", *_STREAMING]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loadlens", description="Hourly electricity-load forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ("--lake", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code: 1 if any data quality test failed, otherwise 0."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"loadlens {args.job}")
    args.lake = Lake(spark, args.lake)
    if "landing" in args:
        args.landing = Landing(spark, args.landing)
    report = args.command(args)
    print(json.dumps(report, indent=2))
    return 1 if report.get("failed_tests") else 0


def _feature_options(args: Namespace) -> FeatureOptions:
    return FeatureOptions(
        None if args.all_measures else args.measures,
        args.align_weather,
        args.local_time,
    )


def _training_options(args: Namespace) -> dict:
    boosting = Boosting(
        trees=args.trees, depth=args.depth, learning_rate=args.learning_rate
    )
    return {
        "train_share": args.train_share,
        "commit_hash": args.commit,
        "boosting": boosting,
    }


def _test_report(results: DataFrame) -> Report:
    tests = results.collect()
    return {
        "n_tests": len(tests),
        "failed_tests": [test.asDict() for test in tests if not test.passed],
    }
