"""Command-line interface, run as `python -m ordermart <command>` or through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from ordermart import star
from ordermart.functions.money import USD_RATES, Rates
from ordermart.jobs import (
    bootstrap,
    daily_load,
    dashboard,
    dimensions,
    fact_history,
    load,
    merges,
    publish,
    refresh,
    sync,
)
from ordermart.jobs.audit import audit_warehouse
from ordermart.jobs.dimensions import StaleModelError
from ordermart.jobs.model_updates import update_model
from ordermart.plans.catalog import named_queries
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import build_session
from ordermart.sources.csv_files import ReportFormatError
from ordermart.sources.files import HadoopFileSystem
from ordermart.sources.tables import SourceTables, read_feed
from ordermart.sources.warehouse import Table, IncompleteOverwriteError, Warehouse
from ordermart.streaming import customers, exports, orders, quality
from ordermart.streaming.runner import MicroBatchConfig

Command = Callable[[SparkSession, argparse.Namespace], int | None]

FEED_STREAMS = {
    "order-states": orders.track_order_states,
    "monthly-revenue": orders.track_monthly_revenue,
    "status-windows": orders.count_status_windows,
    "quality": quality.monitor_quality,
    "segment-history": customers.track_segment_history,
    "segment-checks": customers.check_segments,
}

# Merge targets, which accumulate revisions until they are compacted.
MERGE_ON_READ_TABLES = (
    *star.QUERYABLE,
    orders.ORDER_STATES,
    orders.ORDER_REVENUE,
    orders.STATUS_WINDOWS,
    quality.FEED_QUALITY,
    customers.SEGMENT_HISTORY,
)

_PATH_ARG_HELP = {
    "warehouse": "folder of the warehouse tables",
    "exports": "JSON export file, or folder of them",
    "reports": "folder of the published CSV reports",
    "tables": "folder of the source tables",
    "feed": "Parquet file or folder of the order feed",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        return (
            args.run(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
            or 0
        )
    except (
        FileNotFoundError,
        ReportFormatError,
        StaleModelError,
        IncompleteOverwriteError,
    ) as exc:
        print(f"ordermart: {exc}", file=sys.stderr)
        return 1


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the star-schema tables that are missing."""
    bootstrap.create_tables(Warehouse(spark, args.warehouse))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON exports into the order and fact tables."""
    load.load_exports(
        Warehouse(spark, args.warehouse), args.exports, _build_load_rules(args)
    )


def _build_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dimensions and the enriched facts."""
    dimensions.build_dimensions(
        _open_existing_warehouse(spark, args, recover=True), args.geography
    )


def _update_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the dimensions and the enriched facts with newly loaded changes."""
    update_model(_open_existing_warehouse(spark, args, recover=True))


def _add_geography(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add region, city and country to the customer history and re-key the enriched facts."""
    dimensions.add_geography(_open_existing_warehouse(spark, args, recover=True))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the revisions appended to merge-on-read tables."""
    warehouse = Warehouse(spark, HadoopFileSystem(spark).require(args.warehouse))
    for table in MERGE_ON_READ_TABLES:
        warehouse.compact(table)


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four revenue reports as CSV."""
    publish.publish_reports(_open_existing_warehouse(spark, args), args.reports)


def _publish_history_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish revenue by segment at time of sale, a customer snapshot and the drill-down."""
    publish.publish_history_reports(
        _open_existing_warehouse(spark, args), args.as_of, args.reports
    )


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard data from the published reports."""
    cast_decimals_to_double(dashboard.refresh_dashboard(spark, args.reports)).show(
        truncate=False
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run init, load, model and report in sequence."""
    refresh.refresh_all(
        Warehouse(spark, args.warehouse),
        args.exports,
        args.reports,
        _build_load_rules(args),
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the initial load from flat order tables and set the sync checkpoint."""
    source = SourceTables(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    sync.start_from(
        warehouse, source.headers, source.lines, args.as_of, _resolve_rates(args)
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the orders changed since the checkpoint and republish the reports."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_records = read_feed(spark, args.feed)
    sync.sync(warehouse, feed_records, args.reports, _resolve_rates(args))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill late-arriving orders that predate the checkpoint and orders with no update time."""
    _write_or_show(
        sync.backfill(
            *_open_warehouse_and_feed(spark, args), args.reports, _resolve_rates(args)
        ),
        args,
    )


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new daily feed batches, skip stale records and log each batch in the ledger."""
    daily_load.load_daily_batches(
        *_open_warehouse_and_feed(spark, args), _resolve_rates(args)
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert line-level facts, version customers and update products."""
    merges.merge_batch(
        *_open_warehouse_and_feed(spark, args),
        args.only or merges.STAR_MERGES,
        _resolve_rates(args),
    )


def _upsert_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert order headers only, using the latest record for each order."""
    merges.upsert_orders(*_open_warehouse_and_feed(spark, args))


def _reload_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the facts of resent orders, migrating the fact table schema if needed."""
    merges.reload_facts(*_open_warehouse_and_feed(spark, args), _resolve_rates(args))


def _repair_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert order headers and rebuild the version history of the affected customers."""
    _write_or_show(
        merges.repair_customers(*_open_warehouse_and_feed(spark, args)), args
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the facts, republish the monthly report and show how each month changed."""
    _write_or_show(
        merges.restate_monthly_report(
            *_open_warehouse_and_feed(spark, args), args.reports, _resolve_rates(args)
        ),
        args,
    )


def _record_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append feed records to the fact history; --tables initializes the history if it is missing."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_records = read_feed(spark, args.feed)
    if args.tables and not warehouse.exists(star.ORDER_VERSIONS):
        source = SourceTables(spark, args.tables)
        fact_history.start_history(
            warehouse, source.headers, source.lines, _resolve_rates(args)
        )
    fact_history.append_versions(warehouse, feed_records, _resolve_rates(args))


def _query_facts_as_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the facts as of the given batch date, inclusive."""
    warehouse = _open_existing_warehouse(spark, args, table=star.ORDER_VERSIONS)
    _write_or_show(fact_history.facts_after(warehouse, args.day), args)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert new orders from the feed without updating existing ones."""
    feed_records = read_feed(spark, args.feed)
    sync.append_new_orders(
        Warehouse(spark, args.warehouse), feed_records, _resolve_rates(args)
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the star schema's key constraints; exit with status 2 on any violation."""
    violations = audit_warehouse(_open_existing_warehouse(spark, args))
    _write_or_show(violations, args)
    return 0 if violations.isEmpty() else 2


def _watch_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON exports as they land in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    batch_config = MicroBatchConfig(args.every, args.max_files)
    rules = load.LoadRules(_resolve_rates(args), numbering=args.numbering)
    exports.load_exports(
        warehouse, args.exports, batch_config, rules
    ).awaitTermination()


def _watch_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a streaming view of the order feed."""
    warehouse = Warehouse(spark, args.warehouse)
    batch_config = MicroBatchConfig(args.every, args.max_files)
    FEED_STREAMS[args.view](warehouse, args.feed, batch_config).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the source tables."""
    _write_or_show(named_queries()[args.name](spark, args.tables), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse tables."""
    _open_existing_warehouse(spark, args).register_views(star.QUERYABLE)
    _write_or_show(spark.sql(args.statement), args)


def _open_existing_warehouse(
    spark: SparkSession,
    args: argparse.Namespace,
    recover: bool = False,
    table: Table = star.FACT_SALES,
) -> Warehouse:
    """Open the warehouse, failing if `table` is missing so a mistyped path cannot empty the reports."""
    warehouse = Warehouse(spark, args.warehouse, recover)
    if not warehouse.exists(table):
        raise FileNotFoundError(
            f"No warehouse with {table.name} at {warehouse.location}"
        )
    return warehouse


def _open_warehouse_and_feed(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, DataFrame]:
    return Warehouse(spark, HadoopFileSystem(spark).require(args.warehouse)), read_feed(
        spark, args.feed
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_load_rules(args: argparse.Namespace) -> load.LoadRules:
    return load.LoadRules(
        _resolve_rates(args), args.drop_duplicate_lines, args.numbering
    )


def _resolve_rates(args: argparse.Namespace) -> Rates:
    return {**USD_RATES, **dict(args.rate)}


def _parse_rate(text: str) -> tuple[str, Decimal]:
    currency, _, rate = text.partition("=")
    try:
        return currency.upper(), Decimal(rate)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(
            f"expected a rate like GBP=1.27, not {text}"
        ) from None


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="A sales warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    rate_opts, dedup_opts, numbering_opts, stream_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    numbering_opts.add_argument(
        "--numbering",
        default=load.DEFAULT_LOAD_RULES.numbering,
        help="regular expression that matches the delivery number in a file's name",
    )
    rate_opts.add_argument(
        "--rate",
        type=_parse_rate,
        action="append",
        default=[],
        help="dollars per unit, as in GBP=1.27",
    )
    dedup_opts.add_argument(
        "--drop-duplicate-lines",
        action="store_true",
        help="load an order's repeated lines once",
    )
    stream_opts.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_opts.add_argument("--max-files", type=int, help="most files per micro-batch")
    output_opts.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    def add_command(
        name: str, handler: Command, path_args: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    add_command("init", _init, "warehouse")
    add_command(
        "load", _load, "exports warehouse", rate_opts, dedup_opts, numbering_opts
    )
    add_command("model", _build_model, "warehouse").add_argument(
        "--geography",
        action="store_true",
        help="let region, city and country open versions too",
    )
    add_command("update-model", _update_model, "warehouse")
    add_command("add-geography", _add_geography, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("report", _publish_reports, "warehouse reports")
    add_command(
        "history-report", _publish_history_reports, "warehouse reports"
    ).add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day of the customer snapshot",
    )
    add_command("dashboard", _refresh_dashboard, "reports")
    add_command(
        "refresh",
        _refresh,
        "exports warehouse reports",
        rate_opts,
        dedup_opts,
        numbering_opts,
    )
    add_command("import", _import, "tables warehouse", rate_opts).add_argument(
        "--as-of",
        type=_parse_timestamp,
        required=True,
        help="when the tables were taken, in ISO 8601",
    )
    add_command("sync", _sync, "feed warehouse reports", rate_opts)
    add_command("backfill", _backfill, "feed warehouse reports", rate_opts, output_opts)
    add_command("load-feed", _load_feed, "feed warehouse", rate_opts)
    add_command("merge", _merge, "feed warehouse", rate_opts).add_argument(
        "--only",
        choices=merges.STAR_MERGES,
        action="append",
        help="merge into this table only",
    )
    add_command("upsert-orders", _upsert_orders, "feed warehouse")
    add_command("reload-facts", _reload_facts, "feed warehouse", rate_opts)
    add_command("repair-customers", _repair_customers, "feed warehouse", output_opts)
    add_command("restate", _restate, "feed warehouse reports", rate_opts, output_opts)
    add_command(
        "record-history", _record_history, "feed warehouse", rate_opts
    ).add_argument("--tables", help=_PATH_ARG_HELP["tables"])
    add_command(
        "facts-after", _query_facts_as_of, "warehouse", output_opts
    ).add_argument("day", type=date.fromisoformat)
    add_command("append", _append, "feed warehouse", rate_opts)
    add_command("audit", _audit, "warehouse", output_opts)
    add_command(
        "watch-exports",
        _watch_exports,
        "exports warehouse",
        rate_opts,
        stream_opts,
        numbering_opts,
    )
    add_command("watch-feed", _watch_feed, "feed warehouse", stream_opts).add_argument(
        "view", choices=FEED_STREAMS
    )
    add_command("query", _run_query, "tables", output_opts).add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_command("sql", _sql, "warehouse", output_opts).add_argument("statement")
    return parser
