"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from refillbook.catalog import all_queries
from refillbook.plans.claims import landing, profiles
from refillbook.plans.lists import exchange, items, legacy
from refillbook.plans.master import editions, history
from refillbook.plans.models import demand, matching, no_show, return_gap, segments
from refillbook.plans.schedule import (
    daily,
    delta,
    flatten,
    increment,
    publish,
    refresh,
    store_checks,
)
from refillbook.plans.schedule.rows import RepeatedDrugCodeError
from refillbook.plans.stock import column_types, lots, outbound
from refillbook.plans.store import (
    audits,
    documents,
    dumps,
    exports,
    index,
    load,
    lookups,
    maintenance,
    paging,
    repair,
)
from refillbook.session import build_session
from refillbook.sources.catalog_tables import TableNameConflictError
from refillbook.sources.runs import JobResult, format_report
from refillbook.sources.store import NotPublishedError
from refillbook.sources.versioned import MissingTableError
from refillbook.streaming.aggregates import IntakeStream, OverdueStream
from refillbook.streaming.completion import CompletionStream
from refillbook.streaming.event_time import END_OF_STREAM, EventTimeStream
from refillbook.streaming.followup import FollowupStream
from refillbook.streaming.inbox import InboxStream
from refillbook.streaming.job import StreamJob
from refillbook.streaming.payers import PayerStream
from refillbook.streaming.rewrites import RewriteStream
from refillbook.streaming.schedule import DeltaStream, FlattenStream
from refillbook.streaming.sessions import SessionStream
from refillbook.streaming.store import StoreStream
from refillbook.streaming.usage import UsageStream


def run_query(spark: SparkSession, name: str, tables: str) -> JobResult:
    """Run a named query against a directory of tables stored as ``<table>.parquet``."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query {name!r}; there are: {', '.join(sorted(queries))}")
    return JobResult(queries[name](spark, tables), {"query": name})


JOBS: dict[str, Callable[..., JobResult]] = {
    "daily": daily.run_daily,
    "publish": publish.run_publish,
    "flatten": flatten.run_flatten,
    "delta": delta.run_person_day_delta,
    "delta-by-day": delta.run_day_delta,
    "refresh": refresh.run_refresh,
    "spot-check": store_checks.run_spot_check,
    "claims-decode": landing.run_decode,
    "claims-segment": landing.run_segment,
    "claims-rejects": landing.run_line_rejects,
    "field-values": profiles.run_field_values,
    "column-types": column_types.run_column_types,
    "list-increment": increment.run_list_increment,
    "list-export": exchange.run_list_export,
    "list-import": exchange.run_list_import,
    "list-rejects": items.run_list_rejects,
    "list-migrate": legacy.run_migrate,
    "list-reconcile": legacy.run_reconcile,
    "store-create": maintenance.run_create,
    "store-publish": index.run_store_publish,
    "store-load": load.run_load,
    "store-load-strict": load.run_strict_load,
    "store-count": audits.run_count,
    "store-find": lookups.run_find,
    "store-requests": lookups.run_requests,
    "store-person-days": index.run_person_day_check,
    "store-sql": index.run_store_sql,
    "store-page": paging.run_page,
    "store-export": exports.run_json_export,
    "store-restore": dumps.run_restore,
    "store-purge": maintenance.run_purge,
    "store-reroll": maintenance.run_reroll,
    "store-repair": repair.run_repair,
    "store-truncate": maintenance.run_truncate,
    "store-drop": maintenance.run_drop,
    "scan-export": exports.run_scan_export,
    "dump-import": dumps.run_dump_import,
    "documents-load": documents.run_documents_load,
    "documents-read": documents.run_path_read,
    "master-load": editions.run_master_load,
    "master-update": editions.run_master_update,
    "master-history": history.run_master_history,
    "stock-snapshot": outbound.run_snapshot,
    "lot-trace": lots.run_lot_trace,
    "lot-recall": lots.run_recall,
    "model-no-show": no_show.run_no_show_model,
    "model-return-gap": return_gap.run_return_gap_model,
    "model-demand": demand.run_demand_forecast,
    "model-segments": segments.run_patient_segments,
    "model-matching": matching.run_patient_matching,
    "query": run_query,
}

STREAMS: dict[str, type[StreamJob]] = {
    "stream-inbox": InboxStream,
    "stream-rewrites": RewriteStream,
    "stream-flatten": FlattenStream,
    "stream-delta": DeltaStream,
    "stream-store": StoreStream,
    "stream-intake": IntakeStream,
    "stream-completion": CompletionStream,
    "stream-overdue": OverdueStream,
    "stream-usage": UsageStream,
    "stream-sessions": SessionStream,
    "stream-followup": FollowupStream,
    "stream-payers": PayerStream,
}

_EXPECTED_ERRORS = (
    MissingTableError,
    TableNameConflictError,
    NotPublishedError,
    RepeatedDrugCodeError,
)
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}


def run_stream(
    job_type: type[StreamJob],
    spark: SparkSession,
    inbox: str,
    every: str | None,
    batch_bytes: int | None,
    until: datetime | None = None,
    **options: Any,
) -> JobResult:
    """Process new inbox data and stop, or run until interrupted if a trigger interval is set."""
    job = job_type(spark, **options)
    if every:
        job.start(inbox, batch_bytes, processingTime=every).awaitTermination()
    elif until:
        job.catch_up(inbox, batch_bytes, until)
    else:
        job.catch_up(inbox, batch_bytes)
    try:
        return JobResult(job.result(), {"has_result": True} | job.figures(), job.state)
    except MissingTableError:
        return JobResult(spark.range(0), {"has_result": False}, job.state)


def _parse_timestamp(text: str) -> datetime:
    return END_OF_STREAM if text == "end" else datetime.fromisoformat(text)


def _add_command(
    subparsers: Any, name: str, target: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(target).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=doc.partition("\n")[0], description=doc
    )
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_OPTION_TYPES.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    subparser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    subparser.add_argument(
        "--rows-to", metavar="LOCATION", help="write the result rows as Parquet"
    )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="refillbook", description="Pharmacy schedule jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job).set_defaults(job=job)
    for name, job_type in STREAMS.items():
        subparser = _add_command(subparsers, name, job_type)
        subparser.add_argument(
            "--inbox", required=True, help=f"folder of {job_type.input_table}"
        )
        run_mode = subparser.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
        )
        if issubclass(job_type, EventTimeStream):
            until_help = "no earlier row is still to come; a time, or 'end'"
            run_mode.add_argument("--until", type=_parse_timestamp, help=until_help)
        subparser.add_argument(
            "--batch-bytes", type=int, help="take in about this much at a time"
        )
        subparser.set_defaults(job=partial(run_stream, job_type))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    job, show_limit, output_path = (
        options.pop(name) for name in ("job", "show", "rows_to")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("refillbook").setLevel(logging.INFO)

    try:
        result = job(build_session(), **options)
    except _EXPECTED_ERRORS as exc:
        raise SystemExit(f"refillbook: {exc}") from None
    if output_path:
        result.rows.write.parquet(output_path)
    if show_limit:
        result.rows.show(show_limit, truncate=False)
    output_info = {"folder": result.folder} if result.folder else {}
    print(format_report(output_info | result.report))
