"""Run a job from the command line. All jobs are safe to rerun after an interruption."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tillscope.operators import reports
from tillscope.plans import (
    analytics,
    audit,
    history,
    ingest,
    profile,
    quarantine,
    repair,
    reporting,
)
from tillscope.plans.saving import opened_sales
from tillscope.queries import catalog
from tillscope.schema import DELIVERY_SCHEMA, STANDARD_SCHEMA
from tillscope.session import build_session, local_conf
from tillscope.settings import Settings
from tillscope.sources.exports import scan_folders
from tillscope.sources.sales import load_sales
from tillscope.sources.tables import save_table
from tillscope.streaming.base import read_file_stream
from tillscope.streaming.daily_sales import DailySales
from tillscope.streaming.export_ingest import DropFolderIngest
from tillscope.streaming.issue_rates import IssueRates
from tillscope.streaming.price_index import PriceIndex
from tillscope.streaming.promo_status import PromoStatus
from tillscope.streaming.store_health import StoreHealth

logger = logging.getLogger("tillscope")

_SALES_INPUT_HELP = "a .csv, .txt, .parquet, .pq or .xlsx file, glob or folder of parts"
_STREAMS = (
    "exports",
    "daily-sales",
    "issue-rates",
    "store-health",
    "promo-status",
    "price-index",
)

_SETTING_OPTIONS = {
    "focal_pattern": {
        "help": "regular expression for the names of the supplier under study"
    },
    "discount_threshold": {
        "type": float,
        "help": "smallest discount that is a promotion",
    },
    "promo_min_days": {
        "type": int,
        "help": "promotion days that put an item on promo in a store",
    },
    "extreme_price_factor": {
        "type": float,
        "help": "how many times off its RRP a price is an error",
    },
    "date_spellings": {
        "nargs": "+",
        "help": "how dates are written, best first, such as d/m/y 'd mon y'",
    },
    "save_parquet": {"action": "store_true", "help": "save Parquet as well as CSV"},
}
_STAGE_SETTINGS = {
    "data-quality": ("extreme_price_factor",),
    "promos": ("discount_threshold", "promo_min_days"),
    "pricing": ("focal_pattern",),
}
_LOAD_SETTINGS = ("date_spellings",)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(Settings)
        }
    )


def _run_analysis(spark: SparkSession, args: Namespace) -> None:
    stages = analytics.ALL_STAGES if args.command == "run-all" else [args.command]
    analytics.run(spark, args.input, args.output, _build_settings(args), stages)


def _run_export_analysis(spark: SparkSession, args: Namespace) -> None:
    ingest.analyse_exports(
        spark, [scan_folders(spark, *args.input)], args.output, _build_settings(args)
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    ingest.ingest_exports(
        spark, [scan_folders(spark, *args.input)], args.output, args.date_spellings
    )


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    audit.run(spark, args.input, args.output, _build_settings(args), args.stages).show(
        truncate=False
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    repair.run(spark, args.input, args.output, _build_settings(args))


def _run_profile(spark: SparkSession, args: Namespace) -> None:
    profile.run(spark, args.input, args.output, args.date_spellings)


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    with opened_sales(spark, args.input, args.date_spellings) as sales_df:
        quarantine.quarantine_bad_lines(
            sales_df, args.output, _build_settings(args).extreme_price_factor
        )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    reporting.build_dashboard(
        spark, args.input, args.output, args.min_score, args.columns, args.store
    )


def _run_analyst_report(spark: SparkSession, args: Namespace) -> None:
    reporting.build_analyst_report(spark, args.input, args.output)


def _run_merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    merged_history, _ = history.merge_deliveries(
        spark.read.schema(DELIVERY_SCHEMA).parquet(args.input),
        args.output,
        first_lines=load_sales(spark, args.first_lines) if args.first_lines else None,
        batches=args.batches,
        keep_uplift=args.keep_uplift,
        discount_threshold=_build_settings(args).discount_threshold,
    )
    if args.compact:
        merged_history.compact()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    settings = _build_settings(args)
    output_dir = args.output
    price_factor = settings.extreme_price_factor
    threshold = settings.discount_threshold
    if args.table == "exports":
        DropFolderIngest(spark, output_dir, settings.date_spellings).watch(
            args.input, args.every
        )
        return
    schema, make_job = {
        "daily-sales": (
            DELIVERY_SCHEMA,
            lambda: DailySales(spark, output_dir, threshold),
        ),
        "issue-rates": (
            DELIVERY_SCHEMA,
            lambda: IssueRates(spark, output_dir, price_factor),
        ),
        "store-health": (
            STANDARD_SCHEMA,
            lambda: StoreHealth(spark, output_dir, price_factor),
        ),
        "promo-status": (
            STANDARD_SCHEMA,
            lambda: PromoStatus(spark, output_dir, threshold, settings.promo_min_days),
        ),
        "price-index": (
            STANDARD_SCHEMA,
            lambda: PriceIndex(spark, output_dir, settings.required_focal_pattern()),
        ),
    }[args.table]
    make_job().start(
        read_file_stream(spark, args.input, schema), args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    save_table(
        catalog.QUERIES[args.name](spark, args.input),
        args.output,
        args.name,
        args.save_parquet,
    )


class _HelpFormatter(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows argument defaults and preserves line breaks in the query list."""


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, each taking `--input` and `--output`."""
    parser = ArgumentParser(prog="tillscope", description=__doc__)
    parser.add_argument(
        "-v",
        "--verbose",
        action="store_true",
        help="also log where a refused job stopped",
    )
    parser.add_argument(
        "--local", metavar="HEAP", help="tune for this machine, with a heap such as 8g"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        description: str,
        input_help: str,
        settings: Sequence[str] = (),
        multi_input: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=_HelpFormatter,
        )
        subparser.add_argument(
            "--input",
            required=True,
            nargs="+" if multi_input else None,
            help=input_help,
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        for setting in settings:
            flag = "--" + setting.replace("_", "-")
            subparser.add_argument(
                flag, default=getattr(Settings, setting), **_SETTING_OPTIONS[setting]
            )
        subparser.set_defaults(job=job)
        return subparser

    all_settings = tuple(_SETTING_OPTIONS)
    for stage, description in {
        "data-quality": "score the data health of stores and suppliers",
        "promos": "detect promotions and measure their effect",
        "pricing": "compare the focal supplier's prices with its peers'",
    }.items():
        add_command(
            stage,
            _run_analysis,
            description,
            _SALES_INPUT_HELP,
            [*_STAGE_SETTINGS[stage], *_LOAD_SETTINGS, "save_parquet"],
        )
    add_command(
        "run-all",
        _run_analysis,
        "run the three stages above",
        _SALES_INPUT_HELP,
        all_settings,
    )
    audit_parser = add_command(
        "audit",
        _run_audit,
        "run stages and account for the lines left out",
        _SALES_INPUT_HELP,
        all_settings,
    )
    audit_parser.add_argument(
        "--stages",
        nargs="+",
        choices=analytics.ALL_STAGES,
        default=analytics.ALL_STAGES,
    )
    add_command(
        "repair",
        _run_repair,
        "fill missing values from other lines",
        _SALES_INPUT_HELP,
        _LOAD_SETTINGS,
    )
    add_command(
        "profile",
        _run_profile,
        "describe every column",
        _SALES_INPUT_HELP,
        _LOAD_SETTINGS,
    )
    add_command(
        "quarantine",
        _run_quarantine,
        "set flagged lines apart",
        _SALES_INPUT_HELP,
        ["extreme_price_factor", *_LOAD_SETTINGS],
    )

    exports_help = "folders of store exports in mixed formats"
    add_command(
        "ingest",
        _run_ingest,
        "load exports into one sales table",
        exports_help,
        _LOAD_SETTINGS,
        multi_input=True,
    )
    add_command(
        "run-all-exports",
        _run_export_analysis,
        "run all stages on exports",
        exports_help,
        all_settings,
        True,
    )

    results_help = "a folder of saved results"
    add_command(
        "analyst-report", _run_analyst_report, "save the analyst's report", results_help
    )
    dashboard_parser = add_command(
        "dashboard", _run_dashboard, "save the dashboard's views", results_help
    )
    dashboard_parser.add_argument(
        "--min-score",
        type=float,
        default=reports.RELIABLE_MIN_SCORE,
        help="lowest reliable score",
    )
    dashboard_parser.add_argument(
        "--columns",
        nargs="+",
        default=reports.LEADERBOARD_COLUMNS,
        help="of the leaderboard",
    )
    dashboard_parser.add_argument(
        "--store", help="show the price index of this store only"
    )

    deliveries_help = "Parquet deliveries"
    merge_parser = add_command(
        "merge-deliveries",
        _run_merge_deliveries,
        "update the history",
        deliveries_help,
        ["discount_threshold"],
    )
    merge_parser.add_argument(
        "--first-lines", help=f"what a new history starts from: {_SALES_INPUT_HELP}"
    )
    merge_parser.add_argument(
        "--batches", type=int, default=1, help="commit the feed in this many steps"
    )
    merge_parser.add_argument(
        "--keep-uplift", action="store_true", help="also keep the uplift table current"
    )
    merge_parser.add_argument(
        "--compact", action="store_true", help="fold recent days into the settled table"
    )

    stream_input_help = (
        "the folder to watch: exports, Parquet deliveries or Parquet sales lines"
    )
    stream_parser = add_command(
        "stream",
        _run_stream,
        "keep a table current as files arrive",
        stream_input_help,
        all_settings[:-1],
    )
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when caught up",
    )

    query_parser = add_command(
        "query",
        _run_query,
        "save the result of one query",
        "a data folder",
        ["save_parquet"],
    )
    query_parser.add_argument(
        "name", choices=catalog.QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.epilog = catalog.describe_queries()
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.DEBUG if args.verbose else logging.INFO)
    conf = local_conf(memory=args.local) if args.local else {}
    spark = SparkSession.getActiveSession() or build_session(
        f"tillscope {args.command}", conf
    )
    try:
        args.job(spark, args)
    except (FileNotFoundError, ValueError) as error:
        logger.debug("Where the job stopped:", exc_info=True)
        raise SystemExit(f"tillscope {args.command}: {error}") from error
