"""Command-line interface: run ``python -m spokewise <job> ...``, or pass the same arguments via ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise import schemas
from spokewise.functions.times import as_utc
from spokewise.jobs import dashboard, raw_files, refresh, repair, snapshot_run, upkeep
from spokewise.jobs.fleet_dashboard import run_fleet_dashboard
from spokewise.jobs.history_sync import sync_if_enabled
from spokewise.jobs.packing import BundleStore
from spokewise.operators.flatten import (
    PRETTY_PRINTED_STATUSES,
    READABLE_STATUSES,
    flatten_snapshots,
)
from spokewise.operators.serving import (
    DEFAULT_FLEET,
    DEMAND_GRIDS,
    SERVING_TABLES,
    FleetProfile,
)
from spokewise.plans.catalog import QUERIES, get_default_time_params
from spokewise.rules import low_range_limit
from spokewise.session import build_session
from spokewise.sources import raw_zone
from spokewise.sources.history import History, as_telemetry
from spokewise.sources.serving_store import ServingStore
from spokewise.streaming import aggregates, ingest, per_bike, watermarked
from spokewise.streaming.capacity import CapacityAlerts
from spokewise.streaming.control import stream_parquet
from spokewise.streaming.serving import ServingStream

_log = logging.getLogger(__name__)

# Runs a job and returns its exit status; None means success.
Command = Callable[[argparse.Namespace], int | None]
_MAX_DISPLAY_ROWS = 20
_MONITORS = {
    "reports": watermarked.ReportDeduplicator,
    "hourly_activity": watermarked.HourlyActivity,
    "late_rows": per_bike.LateRows,
    "hourly_decay": per_bike.HourlyDecay,
    "low_range": per_bike.LowRangeAlerts,
    "latest": aggregates.LatestObservations,
    "sliding_churn": aggregates.SlidingChurn,
}
_LOW_RANGE_MONITORS = ("hourly_activity", "low_range")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokewise").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    return args.command(args) or 0


def _cmd_snapshot_run(args: argparse.Namespace) -> int:
    """Analyse each new snapshot file on its own; the exit status is 1 if one is unreadable."""
    runs = snapshot_run.run_snapshots(
        _get_spark(args),
        args.raw,
        args.output,
        _build_fleet_profile(args),
        since=args.since,
    )
    return _report_failures(
        runs.filter(~col("ok")).select("object_key"), "could not be read"
    )


def _cmd_watch(args: argparse.Namespace) -> None:
    """Do a snapshot run for each file that arrives in the raw zone."""
    snapshot_run.watch_snapshots(
        _get_spark(args),
        args.raw,
        args.output,
        _build_fleet_profile(args),
        args.every,
        args.since,
    )


def _cmd_dashboard(args: argparse.Namespace) -> None:
    """Fill the serving tables from the newest readable file of every feed, pooled."""
    run_fleet_dashboard(
        _get_spark(args),
        args.raw,
        args.output,
        args.as_of,
        _build_fleet_profile(args),
        args.since,
    )


def _cmd_full_run(args: argparse.Namespace) -> None:
    """Load new raw files into history and rebuild the serving tables from all of it."""
    refresh.run_full_history(
        _get_spark(args),
        args.raw,
        args.output,
        args.as_of,
        _build_fleet_profile(args),
        _build_ingest_options(args),
    )


def _cmd_stream(args: argparse.Namespace) -> None:
    """Load new snapshots into history and update the serving tables without rebuilding them."""
    job = ServingStream(
        _get_spark(args), args.output, args.as_of, _build_fleet_profile(args)
    )
    if args.decoded:
        job.start(
            stream_parquet(job.spark, args.source, schemas.SNAPSHOTS), args.every
        ).awaitTermination()
    else:
        ingest.FileManifest(
            job.spark, args.source, job.folder, _build_ingest_options(args)
        ).follow(job.start, args.every)


def _cmd_monitor(args: argparse.Namespace) -> None:
    """Follow the raw zone with one streaming analysis, which keeps its tables in OUTPUT/ANALYSIS."""
    spark = _get_spark(args)
    output_dir = f"{args.output}/{args.analysis}"
    thresholds = (
        {"low_range_m": low_range_limit(args.full_range)}
        if args.analysis in _LOW_RANGE_MONITORS
        else {}
    )
    job = _MONITORS[args.analysis](spark, output_dir, **thresholds)
    manifest = ingest.FileManifest(
        spark, args.raw, output_dir, _build_ingest_options(args)
    )
    manifest.follow(
        lambda snapshots, interval: job.start(
            as_telemetry(flatten_snapshots(snapshots)), interval
        ),
        args.every,
    )


def _cmd_capacity(args: argparse.Namespace) -> None:
    """Follow the raw zone and add an alert to OUTPUT/capacity_alerts for each full station of a poll."""
    output_dir = f"{args.output}/capacity_alerts"
    job = CapacityAlerts(_read_stations(args), output_dir)
    ingest.FileManifest(
        _get_spark(args), args.raw, output_dir, _build_ingest_options(args)
    ).follow(job.start, args.every)


def _cmd_ingest(args: argparse.Namespace) -> None:
    """Load newly arrived raw files into history."""
    ingest.ingest_new_files(
        args.raw, _open_history(args), _build_ingest_options(args), args.every
    )


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Reload the polls of a time range into history."""
    raw_files.backfill(
        args.raw, _open_history(args), args.start, args.end, args.statuses
    )


def _cmd_reconcile(args: argparse.Namespace) -> int:
    """Check history against the raw files of a time range; the exit status is 1 if they differ."""
    files = raw_zone.read_range(_get_spark(args), args.raw, args.start, args.end)
    report = repair.reconcile(
        files, _open_history(args).read_polled(args.start, args.end), args.statuses
    )
    return _report_failures(
        report.filter(col("status") == "differs"), "differ from history"
    )


def _cmd_repair(args: argparse.Namespace) -> int:
    """Make history agree with every readable raw file; the exit status is 1 if a file is absent or unreadable."""
    report = repair.repair_history(args.raw, _open_history(args), args.statuses)
    _show_status_counts(report)
    return _report_failures(
        report.filter(col("status").isin(*repair.UNVERIFIED_STATUSES)),
        "could not be checked",
    )


def _cmd_expire(args: argparse.Namespace) -> None:
    """Replace the history's rows from before a cutoff by their counts per date and station."""
    upkeep.expire_history(_open_history(args), args.cutoff)


def _cmd_merge_files(args: argparse.Namespace) -> None:
    """Merge the small files that frequent loads leave in the history."""
    print(
        f"merged the files of {len(upkeep.merge_small_files(_open_history(args)))} dates"
    )


def _cmd_sync(args: argparse.Namespace) -> None:
    """Append the rows of history that the serving store lacks to its table telemetry."""
    history = _open_history(args)
    store = ServingStore.configured(_get_spark(args), args.output)
    sync_if_enabled(history.read(), history, replace(store, holds_history=True))


def _cmd_pack(args: argparse.Namespace) -> None:
    """Pack new raw files into daily bundles, and copy damaged ones to a quarantine."""
    _show_status_counts(
        BundleStore(_get_spark(args), args.bundles).pack(args.raw, args.since)
    )


def _cmd_restore(args: argparse.Namespace) -> None:
    """Print the unzipped body of a packed file."""
    try:
        sys.stdout.buffer.write(
            BundleStore(_get_spark(args), args.bundles).restore(args.key)
        )
    except KeyError as exc:
        raise SystemExit(exc.args[0]) from None


def _cmd_land(args: argparse.Namespace) -> None:
    """Store a Parquet table of decoded snapshots in the raw zone."""
    raw_files.land_snapshots(
        _get_spark(args).read.schema(schemas.SNAPSHOTS).parquet(args.snapshots),
        args.raw,
    )


def _cmd_validate(args: argparse.Namespace) -> None:
    """Count raw files by status and copy the unreadable ones to OUTPUT/file_quarantine."""
    report = raw_files.validate_files(
        raw_zone.read_files(_get_spark(args), args.raw),
        f"{args.output}/file_quarantine",
    )
    _show_status_counts(report)


def _cmd_compact(args: argparse.Namespace) -> None:
    """Write the history with identical observations folded to OUTPUT/compacted."""
    upkeep.compact_history(_open_history(args).read(), f"{args.output}/compacted")


def _cmd_tab(args: argparse.Namespace) -> None:
    """Print the top of a dashboard tab."""
    store = ServingStore.configured(_get_spark(args), args.output)
    dashboard.read_tab(store, args.table, args.feed).show(args.rows, truncate=False)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a ready-made query; print its first rows or save all of them."""
    defaults = get_default_time_params(args.name)
    overrides = dict(args.times)
    if unknown_params := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{args.name} takes no time called {min(unknown_params)}; it takes: {', '.join(defaults) or 'none'}"
        )
    for name in defaults.keys() - overrides.keys():
        _log.warning("%s is not given, so it is %s", name, defaults[name])
    result = QUERIES[args.name](_get_spark(args), args.data, **overrides)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _cmd_list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries, with the times that each takes."""
    for name, query in sorted(QUERIES.items()):
        print(
            " ".join(
                [name, *(f"[{param}=TIME]" for param in get_default_time_params(name))]
            ),
            query.__doc__,
            sep=": ",
        )


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def _open_history(args: argparse.Namespace) -> History:
    return History.inside(_get_spark(args), args.output)


def _build_fleet_profile(args: argparse.Namespace) -> FleetProfile:
    return FleetProfile(args.full_range, args.grid, _read_stations(args))


def _read_stations(args: argparse.Namespace) -> DataFrame | None:
    return (
        _get_spark(args).read.schema(schemas.STATIONS).parquet(args.stations)
        if args.stations
        else None
    )


def _build_ingest_options(args: argparse.Namespace) -> ingest.IngestOptions:
    return ingest.IngestOptions(args.statuses, args.since, args.max_files)


def _show_status_counts(files: DataFrame) -> None:
    files.groupBy("status").count().orderBy("status").show()


def _report_failures(failed_files: DataFrame, reason: str) -> int:
    if count := failed_files.count():
        print(f"{count} files {reason}")
        failed_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 1 if count else 0


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_named_timestamp(text: str) -> tuple[str, datetime]:
    name, value = _parse_key_value(text)
    return name, _parse_timestamp(value)


_ARGUMENTS = {
    "raw": {"help": "the raw zone"},
    "output": {"help": "the folder of history, state and serving tables"},
    "source": {"help": "the raw zone, or with --decoded a folder of Parquet files"},
    "snapshots": {"help": "a Parquet table of decoded polls"},
    "stations": {"help": "the station list, as a Parquet table"},
    "analysis": {"choices": _MONITORS},
    "start": {
        "type": _parse_timestamp,
        "help": "first poll time, in UTC unless it has an offset",
    },
    "end": {"type": _parse_timestamp, "help": "end of the range, excluded"},
    "cutoff": {
        "type": _parse_timestamp,
        "help": "the first poll time to keep, in UTC unless it has an offset",
    },
    "bundles": {"help": "the folder of bundles and their quarantine"},
    "key": {"help": "a file's key, FEED/raw/YYYY/MM/DD/HH/MM.json.gz"},
    "table": {"choices": SERVING_TABLES},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a query that list-queries names",
    },
    "data": {
        "help": "a folder with the input tables, or the output folder of the jobs"
    },
    "times": {
        "type": _parse_named_timestamp,
        "nargs": "*",
        "metavar": "NAME=TIME",
        "help": "such as as_of=2025-08-09T01:00",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "the time to judge ghosts and churn by (default: now)",
    },
    "--full-range": {
        "type": float,
        "default": DEFAULT_FLEET.full_range_m,
        "help": "metres on a full battery",
    },
    "--grid": {
        "choices": DEMAND_GRIDS,
        "default": DEFAULT_FLEET.grid,
        "help": "cells of the demand map",
    },
    "--stations": {
        "help": "the station list as a Parquet table, to rank stations by how full they are"
    },
    "--feed": {
        "help": "after snapshot runs, show this feed instead of the whole fleet"
    },
    "--every": {
        "type": _parse_seconds,
        "help": "keep running, with a batch every so many seconds",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "look only for polls of this UTC date or later",
    },
    "--max-files": {"type": int, "help": "most files per batch"},
    "--decoded": {
        "action": "store_true",
        "help": "the source holds decoded polls rather than raw files",
    },
    "--multi-line": {
        "dest": "statuses",
        "action": "store_const",
        "const": READABLE_STATUSES + PRETTY_PRINTED_STATUSES,
        "default": READABLE_STATUSES,
        "help": "load pretty-printed files too",
    },
    "--rows": {"type": int, "default": _MAX_DISPLAY_ROWS, "help": "rows to print"},
    "--save": {"help": "a new folder for the result as Parquet"},
}
_FLEET_ARGS = ["--full-range", "--grid", "--stations"]
_INGEST_ARGS = ["--since", "--max-files", "--multi-line"]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "snapshot-run": (_cmd_snapshot_run, ["raw", "output", "--since", *_FLEET_ARGS]),
    "watch": (_cmd_watch, ["raw", "output", "--every", "--since", *_FLEET_ARGS]),
    "dashboard": (
        _cmd_dashboard,
        ["raw", "output", "--as-of", "--since", *_FLEET_ARGS],
    ),
    "full-run": (
        _cmd_full_run,
        ["raw", "output", "--as-of", *_INGEST_ARGS, *_FLEET_ARGS],
    ),
    "stream": (
        _cmd_stream,
        [
            "source",
            "output",
            "--decoded",
            "--every",
            "--as-of",
            *_INGEST_ARGS,
            *_FLEET_ARGS,
        ],
    ),
    "monitor": (
        _cmd_monitor,
        ["analysis", "raw", "output", "--every", "--full-range", *_INGEST_ARGS],
    ),
    "capacity": (
        _cmd_capacity,
        ["raw", "stations", "output", "--every", *_INGEST_ARGS],
    ),
    "ingest": (_cmd_ingest, ["raw", "output", "--every", *_INGEST_ARGS]),
    "backfill": (_cmd_backfill, ["raw", "output", "start", "end", "--multi-line"]),
    "reconcile": (_cmd_reconcile, ["raw", "output", "start", "end", "--multi-line"]),
    "repair": (_cmd_repair, ["raw", "output", "--multi-line"]),
    "expire": (_cmd_expire, ["output", "cutoff"]),
    "merge-files": (_cmd_merge_files, ["output"]),
    "sync": (_cmd_sync, ["output"]),
    "pack": (_cmd_pack, ["raw", "bundles", "--since"]),
    "restore": (_cmd_restore, ["bundles", "key"]),
    "land": (_cmd_land, ["snapshots", "raw"]),
    "validate": (_cmd_validate, ["raw", "output"]),
    "compact": (_cmd_compact, ["output"]),
    "tab": (_cmd_tab, ["output", "table", "--feed", "--rows"]),
    "query": (_cmd_query, ["name", "data", "times", "--rows", "--save"]),
    "list-queries": (_cmd_list_queries, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokewise", description="Fleet telemetry jobs on Apache Spark."
    )
    parser.add_argument("--master", help="the Spark master (default: as configured)")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
