"""Command-line interface. Run `python -m starcart COMMAND`, or pass the same arguments through spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starcart.functions.times import parse_day
from starcart.insights import baskets, prices, recommendations
from starcart.model import StarSchema
from starcart.plans.accounting import classify_rejects
from starcart.plans.inputs import read_inputs, read_products, read_users
from starcart.plans.load import run_load
from starcart.plans.monitoring import read_phase_history, read_run_history
from starcart.plans.repair import repair_dates
from starcart.plans.settings import DIMENSION_MODES, LoadSettings
from starcart.plans.tasks import TASK_NAMES, StagedRun
from starcart.quality import constraints, profiles
from starcart.quality.heavy_keys import find_heavy_hitters
from starcart.reports import charts, customers, products, sales
from starcart.session import build_session
from starcart.sinks.compaction import compact
from starcart.sinks.inventory import inspect_output
from starcart.sinks.output import OutputFolder
from starcart.sinks.warehouse import Warehouse
from starcart.sources.database import Database
from starcart.star.history import PRODUCT_HISTORY, USER_HISTORY
from starcart.streaming.history import maintain_history
from starcart.streaming.reject_alerts import watch_reject_rate
from starcart.streaming.star_load import load_feed_stream

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "sales-by-day": lambda star: sales.sales_by_day(star.fact_order),
    "purchases-by-month": lambda star: sales.order_count_per_month(star.fact_order),
    "order-totals": lambda star: sales.totals_per_order(star.fact_order),
    "last-updates": lambda star: sales.last_updates(star.fact_order),
    "products-by-category": lambda star: products.products_by_category(
        star.fact_order, star.dim_product
    ),
    "top-products": lambda star: products.top_products(
        star.fact_order, star.dim_product
    ),
    "top-skus": lambda star: products.top_skus(star.fact_order),
    "users-by-country": lambda star: customers.users_by_country(
        star.dim_user, star.fact_order
    ),
    "cohorts": lambda star: customers.cohort_retention(star.fact_order),
    "repeated-keys": constraints.primary_key_violations,
    "orphan-keys": constraints.orphan_keys,
    "column-limits": constraints.column_limits,
    "amount-mismatches": lambda star: constraints.find_amount_mismatches(
        star.fact_order
    ),
    "columns": profiles.column_profiles,
    "dates": lambda star: profiles.date_coverage(star.fact_order),
    "heavy-keys": lambda star: find_heavy_hitters(star.fact_order, ["user_id", "sku"]),
    "baskets": lambda star: baskets.find_frequent_product_sets(star.fact_order),
    "centrality": lambda star: baskets.compute_product_centrality(star.fact_order),
    "price-estimates": lambda star: prices.estimate_prices(star.fact_order),
    "recommendations": lambda star: recommendations.recommend(star.fact_order),
}

Command = Callable[[OutputFolder, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the calling process sees a non-zero exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("starcart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.command(OutputFolder(spark, args.output_dir), args)


def _load(output: OutputFolder, args: argparse.Namespace) -> None:
    """Load purchases, users and products into the star schema."""
    run_record = run_load(output.spark, _settings(args), budgets=dict(args.budget))
    print(json.dumps(asdict(run_record), default=str))


def _run_task_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Run a single task of a scheduler-orchestrated load."""
    print(
        json.dumps(
            StagedRun(output.spark, _settings(args), args.run_time).run_task(args.name)
        )
    )


def _run_stream_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Process the files that have arrived since the last call, then stop."""
    spark = output.spark
    feed_dir = f"{args.input_dir}/order_feed"
    if args.job == "star":
        settings = LoadSettings(
            args.input_dir, args.output_dir, database=_database_from_args(args)
        )
        sources = read_users(spark, settings), read_products(spark, settings)
        load_feed_stream(spark, feed_dir, *sources, output.path, args.files_per_batch)
    elif args.job == "reject-rate":
        watch_reject_rate(spark, feed_dir, output.path, args.files_per_batch)
    elif args.job == "user-history":
        maintain_history(
            spark,
            USER_HISTORY,
            f"{args.input_dir}/user_extracts",
            output.path,
            args.files_per_batch,
        )
    else:
        extracts_dir = f"{args.input_dir}/product_extracts"
        maintain_history(
            spark, PRODUCT_HISTORY, extracts_dir, output.path, args.files_per_batch
        )


def _run_report_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Show or save a report or check of the curated tables."""
    _show_or_save(REPORTS[args.name](output.curated.read()), args)


def _run_sql_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Run a SQL query over dim_user, dim_product and fact_order."""
    for spec, df in output.curated.read().with_specs():
        df.createOrReplaceTempView(spec.name)
    _show_or_save(output.spark.sql(args.query), args)


def _run_runs_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Show or save the outcome, counts and alerts of past loads, or the time and output of their phases."""
    history, sort_columns = (
        (read_phase_history(output), ["phase_no"])
        if args.phases
        else (read_run_history(output), [])
    )
    _show_or_save(history.orderBy(history.run_name.desc(), *sort_columns), args)


def _run_rejects_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Show or save the stored rejects, and whether each leaves its order missing or outdated."""
    _show_or_save(classify_rejects(output), args)


def _run_repair_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Reconcile the fact table against the full source and rewrite the date partitions that differ."""
    settings = LoadSettings(
        args.input_dir, args.output_dir, database=_database_from_args(args)
    )
    repair_dates(read_inputs(output.spark, settings), output).orderBy(
        "order_date"
    ).show(args.rows)


def _run_charts_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Export the data behind the dashboard's charts."""
    charts.export_charts(
        output.spark, output.curated.path, args.save_dir or output.path
    )


def _run_inspect_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Show the contents of the output folder."""
    inventory = inspect_output(output)
    state = inventory.state
    print(
        f"Loaded up to {state.last_processed_date}, last run {state.last_run}"
        if state
        else "No saved state"
    )
    print("Raw copies:")
    inventory.raw_copies.orderBy("snapshot", ascending=False).show(
        args.rows, truncate=False
    )
    print("Curated folders:")
    inventory.tables.orderBy("table_name", "order_date", ascending=[True, False]).show(
        args.rows, truncate=False
    )
    for name, table in output.curated.tables.items():
        print(f"First rows of {name}:")
        profiles.preview(table.spec, table.read()).show(truncate=False)


def _run_compact_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Compact small files in the fact table's date partitions."""
    compact(output.curated.fact_order, _get_dates_in_range(output, args)).orderBy(
        "order_date"
    ).show(args.rows)


def _run_warehouse_command(output: OutputFolder, args: argparse.Namespace) -> None:
    """Load the curated tables into catalog tables, and reconcile counts and checksums."""
    facts = output.curated.fact_order.read_dates(_get_dates_in_range(output, args))
    warehouse = Warehouse(output.spark, args.database, args.location)
    warehouse.load(output.curated.read()._replace(fact_order=facts)).orderBy(
        "order_date"
    ).show(args.rows)
    if args.analyze:
        warehouse.analyze()


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _get_dates_in_range(
    output: OutputFolder, args: argparse.Namespace
) -> list[dt.date]:
    return [
        day
        for day in output.curated.fact_order.dates()
        if args.first_date <= day <= args.last_date
    ]


def _settings(args: argparse.Namespace) -> LoadSettings:
    return LoadSettings(
        input_dir=args.input_dir,
        output_dir=args.output_dir,
        since=args.since,
        last_processed=args.last_processed,
        dimensions=args.dimensions,
        merge=args.merge,
        strict=args.strict,
        database=_database_from_args(args),
        raw_copies=args.raw_copies,
    )


def _database_from_args(args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    return Database(
        args.jdbc_url,
        args.jdbc_schema,
        args.jdbc_split_column,
        options=args.jdbc_options,
    )


def _parse_date_arg(text: str) -> str:
    return parse_day(text).isoformat()


def _parse_timestamp_arg(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _parse_phase_budget(text: str) -> tuple[str, float]:
    phase, seconds = text.split("=")
    return phase, float(seconds)


def _read_json_file(path: str) -> dict[str, str]:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _build_parser() -> argparse.ArgumentParser:
    common_opts, source_opts, load_opts, show_opts, save_opts, date_opts = [
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    ]
    common_opts.add_argument(
        "--output-dir",
        default="output",
        help="the folder that loads write to (default: output)",
    )
    common_opts.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_opts.add_argument("--log-file", help="also write the log to this file")
    source_opts.add_argument(
        "--input-dir",
        required=True,
        help="the folder with the purchases, users.csv and products.csv",
    )
    source_opts.add_argument(
        "--jdbc-url",
        help="the database to read users and products from if they have no CSV",
    )
    source_opts.add_argument(
        "--jdbc-schema", help="the schema that holds the two tables"
    )
    source_opts.add_argument(
        "--jdbc-split-column",
        help="the column by which to divide the reads (default: the key)",
    )
    source_opts.add_argument(
        "--jdbc-options",
        type=_read_json_file,
        default={},
        metavar="FILE",
        help="JSON, e.g. credentials",
    )
    start_group = load_opts.add_mutually_exclusive_group()
    start_group.add_argument(
        "--since",
        type=_parse_date_arg,
        metavar="YYYY-MM-DD",
        help="load purchases from this UTC day on",
    )
    start_group.add_argument(
        "--last-processed",
        action="store_true",
        help="load purchases from the saved day on",
    )
    load_opts.add_argument(
        "--dimensions",
        choices=DIMENSION_MODES,
        help="default: upsert if --last-processed or --merge",
    )
    load_opts.add_argument(
        "--merge",
        action="store_true",
        help="merge order by order instead of replacing dates",
    )
    load_opts.add_argument(
        "--strict", action="store_true", help="fail on an unreadable order file"
    )
    load_opts.add_argument(
        "--raw-copies",
        metavar="FOLDER",
        help="take the documents from a raw copy or raw folder",
    )
    show_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )
    save_opts.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to this new folder as Parquet instead",
    )
    date_opts.add_argument(
        "--first-date", type=parse_day, default=dt.date.min, metavar="YYYY-MM-DD"
    )
    date_opts.add_argument(
        "--last-date", type=parse_day, default=dt.date.max, metavar="YYYY-MM-DD"
    )

    parser = argparse.ArgumentParser(
        prog="starcart",
        description="Order documents in, a star schema and reports out.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_opts, *parents], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load_parser = add_command("load", _load, source_opts, load_opts)
    load_parser.add_argument(
        "--budget",
        type=_parse_phase_budget,
        action="append",
        default=[],
        metavar="PHASE=SECONDS",
    )
    task_parser = add_command("task", _run_task_command, source_opts, load_opts)
    task_parser.add_argument("name", choices=TASK_NAMES)
    task_parser.add_argument(
        "--run-time",
        type=_parse_timestamp_arg,
        required=True,
        help="ISO 8601; the same for all tasks of a run",
    )
    stream_parser = add_command("stream", _run_stream_command, source_opts)
    stream_parser.add_argument(
        "job", choices=("star", "reject-rate", "user-history", "product-history")
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("report", _run_report_command, show_opts, save_opts).add_argument(
        "name", choices=REPORTS
    )
    add_command("sql", _run_sql_command, show_opts, save_opts).add_argument("query")
    add_command("runs", _run_runs_command, show_opts, save_opts).add_argument(
        "--phases", action="store_true", help="one row per run and phase"
    )
    add_command("rejects", _run_rejects_command, show_opts, save_opts)
    add_command("repair", _run_repair_command, source_opts, show_opts)
    add_command("charts", _run_charts_command).add_argument(
        "--save-dir", help="gets the folder charts (default: the output folder)"
    )
    add_command("inspect", _run_inspect_command, show_opts)
    add_command("compact", _run_compact_command, date_opts, show_opts)
    warehouse_parser = add_command(
        "warehouse", _run_warehouse_command, date_opts, show_opts
    )
    warehouse_parser.add_argument("--database", required=True)
    warehouse_parser.add_argument(
        "--location", required=True, help="where the database keeps its files"
    )
    warehouse_parser.add_argument(
        "--analyze",
        action="store_true",
        help="refresh the tables' statistics afterwards",
    )
    return parser
