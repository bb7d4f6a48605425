"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from waitwatch import schemas
from waitwatch.jobs import (
    catalog,
    collect,
    cycle,
    exports,
    flatten,
    imports,
    journal,
    orders,
    repair,
    takeover,
)
from waitwatch.plans import capture, dashboard, impact
from waitwatch.plans.order_requests import READ, filter_by_kind
from waitwatch.queries import get_all_queries
from waitwatch.session import get_session
from waitwatch.sources import charts, stores
from waitwatch.sources.datasets import read_parquet
from waitwatch.sources.pacing import RetryPolicy
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.sql import run_sql
from waitwatch.streaming import alerts, fetches
from waitwatch.streaming.collect import collect_incrementally
from waitwatch.streaming.orders import watch_order_requests

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

TABLES = {
    "catalog": stores.catalog_table,
    "history": stores.history_table,
    "orders": stores.order_table,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _location_arg(help_text: str) -> dict:
    return {"metavar": "LOCATION", "help": help_text}


def _repeatable_arg(metavar: str, help_text: str, parse: Callable = str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": parse,
        "metavar": metavar,
        "help": f"{help_text}; may be repeated",
    }


ARGUMENTS = {
    "--capture": _location_arg("log of requests captured from a browser"),
    "--catalog": _location_arg("catalog table"),
    "--catalog-dump": _location_arg("JSON documents of a catalog, one per line"),
    "--charts": _location_arg("folder of chart JSON"),
    "--data": _location_arg("folder that holds the datasets as <name>.parquet"),
    "--documents": _location_arg(
        "JSON documents, one per line; with --column, Parquet that holds them"
    ),
    "--dump": _location_arg("JSON documents of a history, one per line"),
    "--events": _location_arg("monthly event totals"),
    "--flat": _location_arg("new folder for the flat table"),
    "--history": _location_arg("history table"),
    "--journal": _location_arg(
        "folder for the requests' outcomes and the snapshots that they are replayed from"
    ),
    "--observations": _location_arg("folder in which observations land"),
    "--option-pages": _location_arg("log of stored dropdown pages"),
    "--orders": _location_arg("order documents"),
    "--output": _location_arg(
        "write all rows as Parquet to this new folder instead of printing the first"
    ),
    "--pages": _location_arg("log of stored pages"),
    "--payloads": _location_arg("log of landed JSON responses"),
    "--quarantine": _location_arg(
        "new folder for the documents that are not JSON objects"
    ),
    "--rejects": _location_arg("table that lists the rejects"),
    "--requests": _location_arg("log of order requests"),
    "--responses": _location_arg("table of raw responses"),
    "--saved": _location_arg(
        "folder of responses saved as <run date>_<option id>_<seq>.json"
    ),
    "--source": _location_arg("Parquet to load"),
    "--state": _location_arg("folder for the stream's checkpoint and tables"),
    "--table": _location_arg("table to load into"),
    "--unreadable": _location_arg("table for the lines that cannot be imported"),
    "--actor": _repeatable_arg("TYPE", "an actor type"),
    "--collection": _repeatable_arg(
        "NAME=LOCATION", "Parquet that the statement may name", _parse_key_value
    ),
    "--parameter": _repeatable_arg(
        "NAME=VALUE", "the value of a :name marker", _parse_key_value
    ),
    "--attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "tries for each request",
    },
    "--buckets": {
        "type": int,
        "help": "partitions of a new table; a stored one keeps its own",
    },
    "--clock": {
        "type": datetime.datetime.fromisoformat,
        "help": "the time, without a zone, that counts as now",
    },
    "--column": {"help": "the column that holds the JSON; the others are kept"},
    "--connections": {
        "type": int,
        "help": "requests in flight at once; default: one per core",
    },
    "--date": {"type": datetime.date.fromisoformat, "help": "run date, as YYYY-MM-DD"},
    "--expiring": {
        "action": "store_true",
        "help": "remove an order whose time has run out before each request",
    },
    "--form": {"help": "a whole form label"},
    "--horizon": {
        "type": datetime.datetime.fromisoformat,
        "help": "the time, without a zone, up to which to fold",
    },
    "--id": {"help": "an order's id"},
    "--keep-ids": {
        "action": "store_true",
        "help": "only add new options instead of renumbering all",
    },
    "--log": {
        "metavar": "NAME",
        "help": "the log in which the rows' seq counts; default: their location",
    },
    "--offline": {
        "action": "store_true",
        "help": "answer from the capture instead of the network",
    },
    "--rate": {
        "type": float,
        "help": "the most requests a second to any one host; default: no limit",
    },
    "--referer": {"help": "the page that the service expects requests to come from"},
    "--refetch": {
        "action": "store_true",
        "help": "start a new run of the day instead of resuming its last",
    },
    "--shards": {
        "type": int,
        "default": charts.DEFAULT_NUM_SHARDS,
        "help": "folders over which the forms are spread",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "how many rows to print",
    },
    "account": {"help": "the account whose orders are read"},
    "kind": {"choices": TABLES},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "state_name": {"help": "a state, in any case"},
    "statement": {"help": "Spark SQL"},
}
OUTPUT_ARGS = "[--output] [--show]"
SERVICE_ARGS = "--referer [--connections] [--rate] [--attempts]"

COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. ``usage`` lists its name, then its ``ARGUMENTS`` keys, bracketed if optional."""
    name, *arguments = usage.split()

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _build_service(
    spark: SparkSession, args: Namespace, offline: bool
) -> ServiceConfig:
    if not offline:
        return ServiceConfig(
            args.referer,
            connections=args.connections,
            retry=RetryPolicy(args.attempts),
            rate=args.rate,
        )
    replay_responses = capture.get_replay_responses(
        read_parquet(spark, args.capture, schemas.CAPTURED_REQUESTS_SCHEMA)
    )
    return ServiceConfig.recorded(args.referer, replay_responses, args.connections)


@command("load kind --source --table [--buckets]")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert Parquet data with one row per key into a table."""
    bucket_kwargs = {"buckets": args.buckets} if args.kind != "history" else {}
    table = TABLES[args.kind](spark, args.table, **bucket_kwargs)
    table.upsert(read_parquet(spark, args.source, table.schema))


@command("compact kind --table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that inserts have left in a table."""
    compacted_partitions = TABLES[args.kind](spark, args.table).compact()
    logging.getLogger(__name__).info(
        "Compacted %d partitions", len(compacted_partitions)
    )


@command("build-catalog --pages --catalog [--keep-ids] [--buckets]")
def _build_catalog(spark: SparkSession, args: Namespace) -> None:
    """Build the catalog from stored dropdown pages."""
    job = catalog.refresh_catalog if args.keep_ids else catalog.build_catalog
    job(spark, args.pages, args.catalog, args.buckets)


@command("enrich-urls --capture --catalog")
def _enrich_urls(spark: SparkSession, args: Namespace) -> None:
    """Enrich each catalog option with the URL of its latest captured request."""
    catalog.enrich_urls(spark, args.capture, args.catalog)


@command(
    f"daily-run {SERVICE_ARGS} --catalog --responses --history [--rejects] [--date] [--capture] [--refetch]"
)
def _daily_run(spark: SparkSession, args: Namespace) -> None:
    """Fetch and store every option's processing time for a date (default: today). With --capture, run offline."""
    service = _build_service(spark, args, offline=bool(args.capture))
    run_date = args.date or datetime.date.today()
    collect.daily_run(
        spark,
        run_date,
        service,
        args.catalog,
        args.responses,
        args.history,
        args.rejects,
        args.refetch,
    )


@command(
    "collect --catalog --history [--payloads] [--pages] [--rejects] [--date] [--log]"
)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed responses, result pages or both. With --date, reprocess only that day."""
    log_locations = args.payloads, args.pages
    collect.collect_landed(
        spark,
        args.catalog,
        args.history,
        *log_locations,
        args.rejects,
        args.date,
        args.log,
    )


@command("repair-day --date --catalog --history [--payloads] [--saved] [--rejects]")
def _repair_day(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one day's data using responses from a landed log or saved files."""
    if bool(args.payloads) == bool(args.saved):
        raise SystemExit("repair-day needs either --payloads or --saved")
    job = repair.repair_from_log if args.payloads else repair.repair_from_files
    job(
        spark,
        args.date,
        args.payloads or args.saved,
        args.catalog,
        args.history,
        args.rejects,
    )


@command("collect-stream --catalog --payloads --history --state [--rejects] [--log]")
def _collect_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest the responses that have landed since the last run."""
    collect_incrementally(
        spark,
        args.catalog,
        args.payloads,
        args.history,
        args.state,
        args.rejects,
        log=args.log,
    )


@command(
    f"collect-saved --saved --catalog --payloads --history [--rejects] {OUTPUT_ARGS}"
)
def _collect_saved(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land and ingest a directory of saved responses, and show the status of each file."""
    report_df = imports.collect_saved(
        spark, args.saved, args.catalog, args.payloads, args.history, args.rejects
    )
    return report_df.drop("body")


@command("import-dump --dump --history --unreadable")
def _import_dump(spark: SparkSession, args: Namespace) -> None:
    """Import history from a JSON Lines dump."""
    imports.import_history_dump(spark, args.dump, args.history, args.unreadable)


@command("import-catalog --catalog-dump --catalog --unreadable [--buckets]")
def _import_catalog(spark: SparkSession, args: Namespace) -> None:
    """Import a catalog from a JSON Lines dump, preserving its ids and URLs."""
    imports.import_catalog_dump(
        spark, args.catalog_dump, args.catalog, args.unreadable, args.buckets
    )


@command(
    f"take-over {SERVICE_ARGS} --catalog-dump --dump --unreadable --catalog --responses --history [--date] [--capture] "
    f"{OUTPUT_ARGS}"
)
def _take_over(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a tracker's catalog and history dumps, collect a date (default: today), and show which series continue."""
    service = _build_service(spark, args, offline=bool(args.capture))
    run_date = args.date or datetime.date.today()
    dump_locations = takeover.DumpLocations(
        args.catalog_dump, args.dump, args.unreadable
    )
    return takeover.take_over(
        spark,
        run_date,
        service,
        dump_locations,
        args.catalog,
        args.responses,
        args.history,
    ).series


@command(
    f"cycle {SERVICE_ARGS} --option-pages --capture --payloads --pages --catalog --responses --history --charts "
    "[--rejects] [--date] [--offline]"
)
def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Refresh the catalog, ingest pending log records, collect a date (default: today), and export the charts."""
    landing = cycle.LandingLocations(
        args.option_pages, args.capture, args.payloads, args.pages
    )
    tracker = cycle.TrackerLocations(
        args.catalog, args.responses, args.history, args.charts, args.rejects
    )
    cycle.run_cycle(
        spark,
        args.date or datetime.date.today(),
        _build_service(spark, args, args.offline),
        landing,
        tracker,
    )


@command(f"chart --form --charts [--history] [--shards] {OUTPUT_ARGS}")
def _show_chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one form's exported chart. With --history, rebuild that chart first."""
    if args.history:
        observations_df = read_parquet(spark, args.history, schemas.OBSERVATIONS_SCHEMA)
        exports.export_form_chart(observations_df, args.form, args.charts, args.shards)
    return charts.read_chart(spark, args.charts, "form_key", args.form, args.shards)


@command("export-charts --history --charts [--shards]")
def _export_charts(spark: SparkSession, args: Namespace) -> None:
    """Export every form's chart as JSON."""
    exports.export_history_charts(
        read_parquet(spark, args.history, schemas.OBSERVATIONS_SCHEMA),
        args.charts,
        args.shards,
    )


@command("refresh-charts --history --charts [--shards]")
def _refresh_charts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the exported charts from the date partitions that have changed."""
    exports.refresh_history_charts(
        stores.history_table(spark, args.history), args.charts, args.shards
    )


@command(f"flatten --documents --flat --quarantine [--column] {OUTPUT_ARGS}")
def _flatten(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten arbitrary JSON documents into a table with one column per leaf field, and show it."""
    documents_df = (
        spark.read.parquet(args.documents)
        if args.column
        else spark.read.text(args.documents)
    )
    return flatten.flatten_collection(
        documents_df, args.column or "value", args.flat, args.quarantine
    ).table


@command("compact-journal --journal --horizon")
def _compact_journal(spark: SparkSession, args: Namespace) -> None:
    """Compact each order's requests up to --horizon into a single snapshot."""
    journal.compact_journal(spark, args.journal, args.horizon)


@command("apply-orders --orders --requests --journal [--buckets] [--expiring]")
def _apply_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply a request log to the order table."""
    requests_df = read_parquet(spark, args.requests, schemas.ORDER_REQUESTS_SCHEMA)
    orders.apply_requests(
        stores.order_table(spark, args.orders, args.buckets),
        requests_df,
        args.journal,
        args.expiring,
    )


@command(f"orders account --orders [--id] {OUTPUT_ARGS}")
def _show_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show an account's orders, or a single order with --id."""
    return orders.read_orders(
        stores.order_table(spark, args.orders), args.account, args.id
    )


@command(f"look-up --orders --requests {OUTPUT_ARGS}")
def _look_up_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the read requests from a request log in the current order table."""
    read_requests_df = filter_by_kind(
        read_parquet(spark, args.requests, schemas.ORDER_REQUESTS_SCHEMA), READ
    )
    keys_df = read_requests_df.select("seq", *schemas.ORDER_KEY).distinct()
    return orders.look_up_orders(stores.order_table(spark, args.orders), keys_df)


@command("expire-orders --orders --clock [--buckets]")
def _expire_orders(spark: SparkSession, args: Namespace) -> None:
    """Delete orders whose TTL has expired."""
    orders.expire_orders(
        stores.order_table(spark, args.orders, args.buckets), args.clock
    )


@command(f"history --history [--form] {OUTPUT_ARGS}")
def _show_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the forms, or show one form's history."""
    observations_df = read_parquet(spark, args.history, schemas.OBSERVATIONS_SCHEMA)
    if args.form is None:
        return dashboard.get_distinct_forms(observations_df)
    return dashboard.form_history(observations_df, args.form)


@command(f"impact state_name --events [--actor] {OUTPUT_ARGS}")
def _show_impact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show scores and verdicts for the given actors in a state. Without --actor, show all the state's recent rows."""
    build_report = impact.report if args.actor else impact.whole_state_rows
    monthly_events_df = read_parquet(spark, args.events, schemas.MONTHLY_EVENTS_SCHEMA)
    return build_report(
        impact.single_request(spark, args.state_name, args.actor), monthly_events_df
    ).drop("request_id")


@command(f"sql statement [--collection] [--parameter] {OUTPUT_ARGS}")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL with named parameters."""
    collections = {
        name: spark.read.parquet(location) for name, location in args.collection
    }
    return run_sql(spark, args.statement, dict(args.parameter), collections).rows


@command(f"watch-health --payloads --state {OUTPUT_ARGS}")
def _watch_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update and show hourly counts of responses, failures and replays."""
    return fetches.watch_fetch_health(spark, args.payloads, args.state)


@command(f"watch-bursts --payloads --state {OUTPUT_ARGS}")
def _watch_bursts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update and show retry bursts per option."""
    return fetches.watch_retry_bursts(spark, args.payloads, args.state)


@command(f"watch-fallbacks --payloads --pages --state {OUTPUT_ARGS}")
def _watch_fallbacks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update and show failed fetches with their fallback pages."""
    return fetches.watch_fallbacks(spark, args.payloads, args.pages, args.state)


@command(f"watch-changes --observations --state [--buckets] {OUTPUT_ARGS}")
def _watch_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update and show alerts for large changes in published processing times."""
    return alerts.watch_changes(
        spark, args.observations, args.state, buckets=args.buckets
    )


@command(f"watch-orders --orders --requests --state [--buckets] {OUTPUT_ARGS}")
def _watch_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update and show the outcome of every order request."""
    return watch_order_requests(
        spark, args.orders, args.requests, args.state, buckets=args.buckets
    )


@command(f"query name --data {OUTPUT_ARGS}")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    return get_all_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waitwatch", description="Track published processing times with Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this many cores of this machine",
    )
    parser.add_argument(
        "--input-gb",
        type=float,
        metavar="GB",
        help="size of the largest input, to size shuffles by",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            flag = argument.strip("[]")
            required_kwargs = {"required": True} if argument.startswith("--") else {}
            subparser.add_argument(flag, **ARGUMENTS[flag], **required_kwargs)
    query_help_lines = (
        f"  {name}: {query.__doc__}" for name, query in get_all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help_lines])
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print or write its result, if any. Jobs log their own activity."""
    result_df = args.handler(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waitwatch").setLevel(logging.INFO)
    run(get_session(args.local, input_gb=args.input_gb), args)
