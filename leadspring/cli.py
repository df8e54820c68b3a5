"""Command-line interface for scheduled and manual runs. See ``leadspring --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadspring.jobs import JOBS, JOBS_BY_CATEGORY, get_job_description
from leadspring.plans.outreach.forward import forward_outbox
from leadspring.plans.outreach.run import run_on_demand
from leadspring.rules import OutreachRules, parse_threshold
from leadspring.session import build_session
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger
from leadspring.sources.literals import create_empty_df
from leadspring.sources.receivers import Outbox, Webhook
from leadspring.sources.schemas import SENT_LEADS
from leadspring.sources.tables import read_stored
from leadspring.sources.warehouse import Warehouse, read_table
from leadspring.streaming.batches import Pace

# A webhook's URL is often its only credential, and command-line arguments are visible to other users.
WEBHOOK_ENV_VAR = "LEADSPRING_WEBHOOK"
_OPTIONAL_RULES = (
    "until",
    "lookback_days",
    "plan",
    "created_since",
    "excluded_email_parts",
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadspring").setLevel(logging.INFO)
    return arguments.command(arguments)


def _open_ledger(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session(arguments)
    if arguments.empty:
        initial_df = create_empty_df(spark, SENT_LEADS)
    else:
        initial_df = read_table(spark, _build_warehouse(arguments), "sent_leads")
    print(
        json.dumps({"created": Ledger(spark, arguments.ledger).start_from(initial_df)})
    )
    return 0


def _run(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session(arguments)
    receiver = (
        Outbox(spark, arguments.outbox) if arguments.outbox else _get_webhook(arguments)
    )
    result = run_on_demand(
        spark,
        _build_warehouse(arguments),
        _rules(arguments),
        Ledger(spark, arguments.ledger),
        receiver,
        arguments.threshold,
        timedelta(seconds=arguments.retry_pause),
    )
    print(json.dumps(result))
    return 0 if result["success"] else 1


def _forward(arguments: argparse.Namespace) -> int:
    webhook = _require_webhook(arguments)
    spark = _get_spark_session(arguments)
    retry_delay = timedelta(seconds=arguments.retry_pause)
    outbox = Outbox(spark, arguments.outbox)
    ledger = Ledger(spark, arguments.ledger)
    batches = forward_outbox(outbox, ledger, webhook, webhook.page_size, retry_delay)
    state_counts = dict(batches.groupBy("state").count().collect())
    print(json.dumps(state_counts))
    return 1 if "waiting" in state_counts else 0


def _job(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.name]
    job_params = inspect.signature(job).parameters
    common_options = {
        "rules": _rules(arguments, threshold=parse_threshold(arguments.threshold)),
        "pace": Pace(arguments.files_per_batch, arguments.every),
    }
    options = {
        name: value for name, value in common_options.items() if name in job_params
    }
    options |= {name: json.loads(value) for name, value in arguments.set}
    if arguments.output:
        options["output"] = arguments.output
    if arguments.webhook is not None:
        options["receiver"] = _require_webhook(arguments)
    if unknown := sorted(options.keys() - job_params.keys()):
        raise SystemExit(f"{arguments.name} takes no {', '.join(unknown)}")

    spark = _get_spark_session(arguments)
    overrides = (
        {"sent_leads": Ledger(spark, arguments.ledger).read()}
        if arguments.ledger
        else {}
    )
    return _output_result(
        job(spark, _build_warehouse(arguments, **overrides), **options), arguments
    )


def _show(arguments: argparse.Namespace) -> int:
    return _output_result(
        read_stored(_get_spark_session(arguments), arguments.path), arguments
    )


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.save:
        Folder(df.sparkSession, arguments.save).save(df)
    else:
        df.show(arguments.rows, truncate=40)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:32}{get_job_description(job)}")
    return 0


def _get_webhook(arguments: argparse.Namespace) -> Webhook | None:
    url = arguments.webhook or os.environ.get(WEBHOOK_ENV_VAR)
    return (
        Webhook(url, arguments.page_size, name=arguments.webhook_name) if url else None
    )


def _require_webhook(arguments: argparse.Namespace) -> Webhook:
    if not (webhook := _get_webhook(arguments)):
        raise SystemExit(f"give --webhook a URL, or set {WEBHOOK_ENV_VAR}")
    return webhook


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf)
    )


def _build_warehouse(arguments: argparse.Namespace, **tables: object) -> Warehouse:
    return Warehouse(arguments.source, dict(arguments.table) | tables)


def _rules(arguments: argparse.Namespace, **extra_rules: float) -> OutreachRules:
    overrides = {name: getattr(arguments, name) for name in _OPTIONAL_RULES}
    overrides = {name: value for name, value in overrides.items() if value is not None}
    return OutreachRules(
        as_of=arguments.as_of or datetime.now(UTC), **overrides, **extra_rules
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _key_value_option_kwargs(metavar: str, help_text: str) -> dict:
    """Return the ``add_argument`` kwargs for a repeatable ``NAME=VALUE`` option."""
    help_kwargs = {"metavar": metavar, "help": f"{help_text}; may be repeated"}
    return {"type": _assignment, "action": "append", "default": [], **help_kwargs}


def _comma_separated(text: str) -> tuple[str, ...]:
    return tuple(part for part in text.split(",") if part)


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_spark_options()])
    add = parser.add_argument_group("tables").add_argument
    add("--source", help="folder that holds <table>.parquet")
    add(
        "--table",
        **_key_value_option_kwargs(
            "NAME=CATALOG_TABLE", "read this table from the catalog instead"
        ),
    )
    return parser


def _result_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("result").add_argument
    add("--save", help="write the result to this new folder instead of showing it")
    add("--rows", type=int, default=20, help="rows to show")
    return parser


def _spark_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("Spark").add_argument
    add("--master", help="the cluster; default: that of Spark's own configuration")
    add("--conf", **_key_value_option_kwargs("KEY=VALUE", "a Spark setting"))
    return parser


def _rule_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("rules").add_argument
    add("--as-of", type=_instant, help="time of the run, ISO-8601; default: now")
    add("--threshold", help="credits that a workspace must exceed; default: 60")
    add("--lookback-days", type=int, help="default: 7")
    add(
        "--until",
        type=_instant,
        help="ignore usage from this time on, to replay a past run",
    )
    add("--plan", help="the free plan; default: basic")
    add(
        "--created-since",
        type=date.fromisoformat,
        help="skip workspaces from before this day",
    )
    add(
        "--excluded-email-parts",
        type=_comma_separated,
        help="comma-separated fragments",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadspring", description="Turn metered product usage into outreach leads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    source = _source_options()
    rules = _rule_options()
    result = _result_options()

    ledger_parser = subparsers.add_parser(
        "open-ledger", parents=[source], help="create the ledger, once"
    )
    ledger_parser.add_argument("--ledger", required=True, help="folder for the ledger")
    ledger_parser.add_argument(
        "--empty", action="store_true", help="do not start from sent_leads"
    )
    ledger_parser.set_defaults(command=_open_ledger)

    run_parser = subparsers.add_parser(
        "run", parents=[source, rules], help="send and record new leads"
    )
    run_parser.add_argument("--ledger", required=True, help="folder of the ledger")
    destination_group = run_parser.add_mutually_exclusive_group()
    destination_group.add_argument(
        "--outbox", help="folder that gets one JSON batch per run"
    )
    run_parser.set_defaults(command=_run)

    forward_parser = subparsers.add_parser(
        "forward", parents=[_spark_options()], help="post an outbox"
    )
    forward_parser.add_argument(
        "--outbox", required=True, help="folder whose waiting batches are posted"
    )
    forward_parser.add_argument("--ledger", required=True, help="folder of the ledger")
    forward_parser.set_defaults(command=_forward)
    for subparser in (run_parser, forward_parser):
        subparser.add_argument(
            "--retry-pause", type=float, default=300, help="seconds between tries"
        )

    job_parser = subparsers.add_parser(
        "job", parents=[source, rules, result], help="run any job by name"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command jobs"
    )
    job_parser.add_argument("--ledger", help="read sent_leads from this ledger")
    job_parser.add_argument("--output", help="folder for the tables that the job keeps")
    job_parser.add_argument(
        "--files-per-batch", type=int, help="for streams; default: all that arrived"
    )
    job_parser.add_argument(
        "--every", help="for streams: keep running, e.g. '10 minutes'"
    )
    job_parser.add_argument(
        "--set", **_key_value_option_kwargs("NAME=JSON", "another argument of the job")
    )
    job_parser.set_defaults(command=_job)

    for container in (destination_group, forward_parser, job_parser):
        help_text = f"post the leads to this URL; default: ${WEBHOOK_ENV_VAR}"
        container.add_argument(
            "--webhook", nargs="?", const="", metavar="URL", help=help_text
        )
    for add in (
        subparser.add_argument for subparser in (run_parser, forward_parser, job_parser)
    ):
        add("--webhook-name", help="a lasting name for a webhook whose URL may change")
        add(
            "--page-size", type=int, default=Webhook.page_size, help="leads per request"
        )

    show_parser = subparsers.add_parser(
        "show", parents=[_spark_options(), result], help="read a kept table"
    )
    show_parser.add_argument("path", help="a table within the output folder of a job")
    show_parser.set_defaults(command=_show)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
