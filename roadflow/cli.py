"""Command-line interface: `python -m roadflow <job> --option ...`.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.plans.history import consolidation, derived, merges, retention
from roadflow.plans.ingest import incremental, landing, staging, traffic
from roadflow.plans.models import forecast
from roadflow.plans.network import matching
from roadflow.plans.reports import speeds
from roadflow.queries import named_queries
from roadflow.rules import Rules
from roadflow.session import build_session
from roadflow.sinks.catalog import DEFAULT_DATABASE
from roadflow.sinks.upkeep import keep_up, superseded_folders
from roadflow.sources.files import read_files, read_lines
from roadflow.sources.messages import (
    StreamReadOptions,
    read_messages,
    read_readings,
    read_register,
)
from roadflow.streaming import alerts, ingest, metrics, panes, takeover, tracking
from roadflow.streaming.runtime import AVAILABLE_NOW, Trigger


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query over a data folder; write its result as Parquet or show its first rows."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; there are {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "stream-ingest": ingest.start_stream_ingest,
    "folder-ingest": ingest.start_folder_ingest,
    "take-over": takeover.start_takeover,
    "create-dated-table": traffic.create_dated_table,
    "batch-ingest": traffic.run_batch_ingest,
    "text-backfill": traffic.run_text_backfill,
    "load-readings": traffic.load_readings,
    "incremental-ingest": incremental.run_incremental_ingest,
    "comment-export": traffic.run_comment_export,
    "publish-snapshots": landing.run_snapshot_publisher,
    "labelled-scan": landing.run_labelled_scan,
    "header-mapped-load": landing.run_header_mapped_load,
    "stage-readings": staging.run_staging,
    "recover-rejects": staging.recover_rejects,
    "load-register": merges.load_register,
    "upsert-register": merges.upsert_register,
    "load-history": merges.load_history,
    "merge-archive": merges.merge_archive,
    "load-daily-speeds": merges.load_daily_speeds,
    "reload-day": merges.reload_day,
    "compact-history": derived.compact_history,
    "consolidate": consolidation.consolidate,
    "rescue-unset-ids": matching.rescue_unset_ids,
    "store-readings": retention.store_readings,
    "attribute-versions": derived.write_attribute_versions,
    "reclassify": derived.reclassify,
    "hourly-summary": speeds.write_hourly_summary,
    "train-outlook": forecast.train_outlook,
    "write-outlook": forecast.write_outlook,
    "keep-up": keep_up,
    "superseded-folders": superseded_folders,
    "acceptance-log": ingest.start_acceptance_log,
    "live-panes": panes.start_live_panes,
    "finish-live-panes": panes.finish_live_panes,
    "class-counts": metrics.start_class_counts,
    "sliding-speed": metrics.start_sliding_speed,
    "reject-rate": metrics.start_reject_rate,
    "latest-state": tracking.start_latest_state,
    "new-readings": tracking.start_new_readings,
    "register-check": tracking.start_register_check,
    "congestion-alerts": alerts.start_congestion_alerts,
    "silence-alerts": alerts.start_silence_alerts,
}

# DataFrame parameters are passed as paths; the parameter name selects the reader.
_READERS = {
    "messages": read_messages,
    "files": read_files,
    "archive": read_lines,
    "readings": read_readings,
    "register": read_register,
}
# These dataclass parameters are exposed as one option per field.
_CONFIG_GROUPS = {"rules": Rules, "intake": StreamReadOptions}
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 5m, 2h or 3d."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def trigger(text: str) -> Trigger:
    """A span between micro-batches, or "available-now"."""
    return text if text == AVAILABLE_NOW else duration(text)


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, text, option_string=None) -> None:
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


_OPTION_KWARGS_BY_TYPE = {
    Mapping[str, str]: {"action": _KeyValueAction, "metavar": "KEY=VALUE"},
    Trigger: {"type": trigger, "metavar": f"SPAN|{AVAILABLE_NOW}"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    timedelta: {"type": duration, "metavar": "SPAN"},
    DataFrame: {"metavar": "PATH"},
    Sequence[str]: {"nargs": "+", "metavar": "COLUMN"},
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    if type(None) in get_args(type_hint):
        type_hint = get_args(type_hint)[0]
        default = None if default is inspect.Parameter.empty else default
    if name == "database":
        default = DEFAULT_DATABASE
    if get_origin(type_hint) is Literal:
        type_kwargs = {"choices": get_args(type_hint)}
    else:
        type_kwargs = _OPTION_KWARGS_BY_TYPE.get(type_hint, {"type": type_hint})
    if default is inspect.Parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": default, "help": f"default: {default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per parameter or config field."""
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-traffic jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=docstring.splitlines()[0], description=docstring
        )
        type_hints = get_type_hints(job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _CONFIG_GROUPS:
                for field in dataclasses.fields(_CONFIG_GROUPS[name]):
                    _add_option(subparser, field.name, field.type, field.default)
            elif name != "spark":
                _add_option(subparser, name, type_hints[name], parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. For streaming jobs, block until the query terminates."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("job")
    parameters = inspect.signature(JOBS[command]).parameters
    for name in _CONFIG_GROUPS.keys() & parameters.keys():
        config = {
            field.name: arguments.pop(field.name)
            for field in dataclasses.fields(_CONFIG_GROUPS[name])
        }
        arguments[name] = _CONFIG_GROUPS[name](**config)

    spark = build_session(arguments.get("job_name", f"roadflow-{command}"))
    for name in _READERS.keys() & arguments.keys():
        arguments[name] = _READERS[name](spark, arguments[name])
    if "spark" in parameters:
        arguments["spark"] = spark

    result = JOBS[command](**arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, dict):
        print("\n".join(f"{key} {value}" for key, value in result.items()))
    elif isinstance(result, str | list):
        print("\n".join(result) if isinstance(result, list) else result)
