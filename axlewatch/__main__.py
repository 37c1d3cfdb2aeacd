"""Command-line interface. Run ``python -m axlewatch --help`` to list the commands."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from axlewatch.functions.time_formats import ISO
from axlewatch.operators.repeats import DEDUP_KEY
from axlewatch.operators.rules import RULES, load_custom_rules
from axlewatch.plans import given_tables
from axlewatch.plans.dashboard import dashboard_tables
from axlewatch.plans.resolve import write_deduplicated_samples
from axlewatch.plans.stages import STAGES, FleetJob, StageError
from axlewatch.plans.warehouse import Warehouse
from axlewatch.session import build_session
from axlewatch.settings import (
    DEFAULT_DETECTOR,
    DetectorSettings,
    FeatureSettings,
    ForestSettings,
    MadSettings,
    CustomRule,
    RuleLimits,
)
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.plain_tables import read_plain_table, require_disjoint_paths
from axlewatch.sources.sample_store import TARGET_FILE_BYTES
from axlewatch.sources.tables import MissingTableError
from axlewatch.streaming.alerts import RuleAlertStream
from axlewatch.streaming.buckets import FaultWindowStream, FeatureStream, MadScoreStream
from axlewatch.streaming.job import read_sample_stream
from axlewatch.streaming.log_watch import LogIngestStream
from axlewatch.streaming.overheating import OverheatFaultStream
from axlewatch.streaming.positions import PositionStream
from axlewatch.streaming.routing import LateSampleRouter
from axlewatch.streaming.sessions import SessionStream

logger = logging.getLogger("axlewatch")

STREAM_CLASSES = {
    "features": FeatureStream,
    "alerts": RuleAlertStream,
    "outliers": MadScoreStream,
    "positions": PositionStream,
    "sessions": SessionStream,
    "fault-windows": FaultWindowStream,
    "overheating": OverheatFaultStream,
    "lateness": LateSampleRouter,
}


def _load_custom_rules(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[CustomRule, ...]:
    file_rules = ()
    if options.rules and options.rules.endswith(".csv"):
        file_rules = load_custom_rules(
            spark.read.csv(escape_glob_path(options.rules), header=True)
        )
    elif options.rules:
        file_rules = load_custom_rules(read_plain_table(spark, options.rules))
    return (
        *file_rules,
        *(CustomRule(*args, float(limit)) for *args, limit in options.rule),
    )


def _detector(spark: SparkSession, options: argparse.Namespace) -> DetectorSettings:
    return DetectorSettings(
        RuleLimits(
            **{field.name: getattr(options, field.name) for field in fields(RuleLimits)}
        ),
        MadSettings(tuple(options.mad_features), options.mad_threshold),
        ForestSettings(
            tuple(options.forest_features), contamination=options.contamination
        ),
        own_rules=_load_custom_rules(spark, options),
        without_rules=tuple(options.without_rule),
    )


def _build_fleet_job(warehouse: Warehouse, options: argparse.Namespace) -> FleetJob:
    return FleetJob(
        warehouse.spark,
        options.input,
        warehouse.path,
        FeatureSettings(options.width_minutes, unit_buckets=options.unit_buckets),
        _detector(warehouse.spark, options),
        options.time_format or [ISO],
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    job = _build_fleet_job(warehouse, options)
    for stage in options.stage or STAGES:
        job.run_stage(stage)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    changes_df = _build_fleet_job(warehouse, options).refresh(options.name)
    logger.info(
        "changed alarms: %s", dict(changes_df.groupBy("change").count().collect())
    )


def _score(warehouse: Warehouse, options: argparse.Namespace) -> None:
    spark = warehouse.spark
    if options.reports:
        require_disjoint_paths(spark, options.features, options.reports)
    given_tables.score_feature_table(
        spark,
        options.features,
        options.output,
        _detector(spark, options),
        options.isolation_scores,
    )
    if options.reports:
        given_tables.write_table_reports(spark, options.features, options.reports)
        return
    for name, report_df in given_tables.table_reports(spark, options.features).items():
        print(name)
        report_df.show(truncate=False)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    given_tables.write_table_reports(warehouse.spark, options.features, options.output)


def _resolve(warehouse: Warehouse, options: argparse.Namespace) -> None:
    spark = warehouse.spark
    raw_df = read_plain_table(
        spark, options.samples, [*DEDUP_KEY, "source_file", "received_at"]
    )
    require_disjoint_paths(spark, options.samples, warehouse.path)
    deduped_df, dropped_df = write_deduplicated_samples(raw_df, warehouse)
    logger.info(
        "kept %d samples and set %d aside", deduped_df.count(), dropped_df.count()
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.samples().compact(options.target_mib << 20)


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    log_folder = LogFolder(warehouse.spark, options.input, options.time_format or [ISO])
    LogIngestStream(log_folder, warehouse).watch(options.every).awaitTermination()


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    job = STREAM_CLASSES[options.job](
        warehouse.spark, f"{warehouse.path}/streams/{options.job}"
    )
    if isinstance(job, MadScoreStream) and not job.has_baselines():
        job.learn(warehouse.features().read())
    job.start(
        read_sample_stream(warehouse.spark, options.input), options.every
    ).awaitTermination()


def _dashboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.scored:
        scored_df = given_tables.read_scored_table(warehouse.spark, options.scored)
        require_disjoint_paths(
            warehouse.spark, options.scored, f"{warehouse.path}/dashboard"
        )
    else:
        scored_df = warehouse.scored().read()
    tables = dashboard_tables(
        scored_df, options.start, options.end, options.units, options.threshold
    )
    warehouse.publish("dashboard", tables)


def _views(warehouse: Warehouse, options: argparse.Namespace) -> None:
    spark = warehouse.spark
    required_columns = ["request_id", "start_date", "end_date", "score_threshold"]
    requests_df = read_plain_table(spark, options.requests, required_columns)
    units_df = read_plain_table(spark, options.request_units, ["request_id", "locoid"])
    for path in (options.requests, options.request_units):
        require_disjoint_paths(spark, path, options.output)
    given_tables.write_request_pages(
        options.scored, requests_df, units_df, options.output
    )


def _add_detector_options(parser: argparse.ArgumentParser) -> None:
    defaults = {field.name: field.default for field in fields(RuleLimits)}
    defaults["mad_threshold"] = DEFAULT_DETECTOR.mad.threshold
    defaults["contamination"] = DEFAULT_DETECTOR.forest.contamination
    for name, value in defaults.items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(option, type=float, default=value, help=f"default: {value}")
    for name, settings in {
        "mad": DEFAULT_DETECTOR.mad,
        "forest": DEFAULT_DETECTOR.forest,
    }.items():
        parser.add_argument(
            f"--{name}-features",
            nargs="*",
            default=settings.features,
            metavar="COLUMN",
            help="those that the table lacks are skipped; none turns the layer off",
        )
    parser.add_argument(
        "--rule",
        action="append",
        nargs=4,
        default=[],
        metavar=("TAG", "COLUMN", "SIDE", "LIMIT"),
        help="one more rule; the side is 'above' or 'below'",
    )
    parser.add_argument(
        "--rules", help="CSV or Parquet table of tag, column, side and limit"
    )
    builtin_tags = [rule.tag for rule in RULES]
    parser.add_argument(
        "--without-rule", action="append", default=[], choices=builtin_tags
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="axlewatch", description="Locomotive sensor analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser("run", help="take CSV logs through to scores and reports")
    run.add_argument(
        "--stage", action="append", type=str.lower, choices=STAGES, help="only this"
    )
    run.add_argument(
        "--unit-buckets", type=int, help="bucket the feature files by unit"
    )
    run.set_defaults(action=_run)

    refresh = commands.add_parser(
        "refresh", help="apply late and corrected logs to a finished run"
    )
    refresh.add_argument(
        "--name", required=True, help="names the list of changed alarms"
    )
    refresh.set_defaults(action=_refresh, unit_buckets=None)

    score = commands.add_parser(
        "score", help="score and report on any Parquet feature table"
    )
    score.add_argument(
        "--features", required=True, help="Parquet file or folder to read"
    )
    score.add_argument(
        "--output", required=True, help="folder to replace by the scored table"
    )
    score.add_argument(
        "--reports", help="folder for the six reports; by default they are shown"
    )
    score.add_argument(
        "--isolation-scores", action="store_true", help="also store these"
    )
    score.set_defaults(action=_score)

    report = commands.add_parser(
        "report", help="write the six reports on any Parquet table"
    )
    report.add_argument(
        "--features", required=True, help="feature or scored table to read"
    )
    report.set_defaults(action=_report)

    resolve = commands.add_parser(
        "resolve", help="store one sample for each unit and instant"
    )
    resolve.add_argument(
        "--samples", required=True, help="Parquet table of raw samples"
    )
    resolve.set_defaults(action=_resolve)

    compact = commands.add_parser(
        "compact", help="merge the small files of the sample store"
    )
    compact.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    compact.set_defaults(action=_compact)

    watch = commands.add_parser("watch", help="ingest CSV logs as they arrive")
    watch.set_defaults(action=_watch)

    stream = commands.add_parser(
        "stream", help="keep a table current from arriving samples"
    )
    stream.add_argument("job", choices=STREAM_CLASSES)
    stream.add_argument(
        "--input", required=True, help="folder of Parquet files with raw samples"
    )
    stream.set_defaults(action=_stream)

    dashboard = commands.add_parser(
        "dashboard", help="write the tables behind the dashboard"
    )
    dashboard.add_argument("--start", type=date.fromisoformat, help="first date")
    dashboard.add_argument("--end", type=date.fromisoformat, help="last date")
    dashboard.add_argument(
        "--units", type=int, nargs="*", help="default: the five lowest"
    )
    dashboard.add_argument(
        "--threshold", type=int, default=DEFAULT_DETECTOR.alarm_score
    )
    dashboard.add_argument(
        "--scored", help="any Parquet scored table; default: the output's own"
    )
    dashboard.set_defaults(action=_dashboard)

    views = commands.add_parser(
        "views", help="write the dashboard for a whole table of requests"
    )
    views.add_argument("--scored", required=True, help="any Parquet scored table")
    views.add_argument(
        "--requests", required=True, help="Parquet table of dates and thresholds"
    )
    views.add_argument(
        "--request-units", required=True, help="Parquet table of ticked units"
    )
    views.set_defaults(action=_views)

    for command in (run, refresh, watch):
        command.add_argument(
            "--input", required=command is not run, help="folder of CSV logs"
        )
        command.add_argument(
            "--time-format",
            action="append",
            help=f"{ISO} (the default) or e.g. 'dd.MM.yyyy HH:mm:ss'; repeat it to allow several",
        )
    for command in (run, refresh, score):
        _add_detector_options(command)
    for command in (run, refresh):
        command.add_argument(
            "--width-minutes", type=int, default=1, help="width of a bucket"
        )
    for command in (watch, stream):
        command.add_argument(
            "--every", help="e.g. '1 minute'; by default, stop when caught up"
        )
    for command in (
        run,
        refresh,
        report,
        resolve,
        watch,
        compact,
        stream,
        dashboard,
        views,
    ):
        command.add_argument(
            "--output", required=True, help="folder that holds the tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.action(Warehouse(build_session(), options.output), options)
    except (StageError, MissingTableError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
