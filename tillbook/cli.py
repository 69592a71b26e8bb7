"""Command-line interface for the jobs that compare period-to-date retail sales with the prior year."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import discover_queries
from tillbook.functions.periods import LEAP_RULES, ONE_DAY, Period, until_yesterday
from tillbook.plans import (
    daily,
    daily_totals,
    exports,
    loading,
    mirror,
    monthly,
    restating,
    retention,
)
from tillbook.plans.corrections import CorrectedSalesTable
from tillbook.schema import RAW_SALES_SCHEMA
from tillbook.session import session_builder
from tillbook.sources.archive import parse_archived_snapshots
from tillbook.sources.sales_csv import CsvLayout, register_sales_files
from tillbook.sources.stores import snapshot_store
from tillbook.streaming import ingest, store_totals, to_date
from tillbook.streaming.feed import FILES_PER_BATCH, SalesFileFeed

log = logging.getLogger(__name__)

_STREAMS = {
    "ingest": ingest.ingest_sales,
    "daily-totals": ingest.follow_daily_totals,
    "to-date": to_date.follow_to_date,
    "store-totals": store_totals.follow_store_totals,
}


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Write the YTD and MTD snapshots for each day from the start date (default: five days ago) to yesterday."""
    start_date = args.start_date or daily.get_lookback_period(args.run_date).first
    job = monthly.run_daily_and_close if args.close else daily.run_daily
    job(
        spark,
        args.input,
        args.store,
        start_date,
        args.run_date,
        args.leap_rule,
        _layout(args),
        _now(spark),
    )
    _publish_if_requested(spark, args)


def run_incremental(spark: SparkSession, args: Namespace) -> None:
    """Like daily, but read only new sales files, add them to the daily totals and build the snapshots from those."""
    period = until_yesterday(
        args.start_date or daily.get_lookback_period(args.run_date).first, args.run_date
    )
    ingest.follow_daily_totals(
        spark, SalesFileFeed(args.input, layout=_layout(args)), args.store
    ).awaitTermination()
    daily_totals.store_snapshots_from_totals(spark, args.store, period, args.leap_rule)
    if args.close:
        monthly.run_month_close(spark, args.store, period.first, args.run_date)
    _publish_if_requested(spark, args)


def run_close(spark: SparkSession, args: Namespace) -> None:
    """Close each month from the start date's month onward, using its latest month-to-date snapshot."""
    monthly.run_month_close(
        spark,
        args.store,
        args.start_date or args.run_date.replace(month=1, day=1),
        args.run_date,
    )


def run_resume(spark: SparkSession, args: Namespace) -> None:
    """Backfill only the missing snapshots from the start date (default: January 1) to yesterday."""
    period = _get_backfill_period(args)
    sales = daily.read_sales_for_snapshots(spark, args.input, period, _layout(args))
    stored = daily.resume_backfill(
        sales, snapshot_store(spark, args.store), period, args.leap_rule, _now(spark)
    )
    log.info("stored %d missing snapshots", len(stored))


def run_month_ends(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the closed months from the start date (default: January 1), writing only month-end snapshots."""
    period = _get_backfill_period(args)
    sales = daily.read_sales_for_snapshots(spark, args.input, period, _layout(args))
    monthly.backfill_month_ends(sales, args.store, period, args.leap_rule, _now(spark))


def run_roll_forward(spark: SparkSession, args: Namespace) -> None:
    """Roll the last completed snapshots forward to yesterday, adding only the sales since then."""
    store = snapshot_store(spark, args.store)
    period = until_yesterday(daily.get_last_completed_date(store), args.run_date)
    sales = daily.read_sales_for_snapshots(spark, args.input, period, _layout(args))
    log.info(
        "stored %d snapshots",
        len(
            daily.roll_forward(sales, store, period.first, period.last, args.leap_rule)
        ),
    )


def run_add_late(spark: SparkSession, args: Namespace) -> None:
    """Add late-arriving sales files to the snapshots computed before they landed, and re-close changed months."""
    if snapshots := snapshot_store(spark, args.store).partitions():
        sales = daily.read_sales_for_snapshots(
            spark, args.input, daily.get_snapshot_period(snapshots), _layout(args)
        )
        changed = restating.add_late_sales(
            sales, args.store, args.leap_rule, args.assume_landed_by
        )
        log.info("changed %d snapshots", len(changed))


def run_restate(spark: SparkSession, args: Namespace) -> None:
    """Apply resent store-days to the daily totals, and restate the affected snapshots and closed months."""
    restated = restating.restate_resent_days(
        _read_raw_sales(spark, args.rows), args.store, args.leap_rule
    )
    log.info("restated %d snapshots", len(restated))


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every snapshot and closed month as plain Parquet at a stable path, copying only those that changed."""
    log.info(
        "published %d tables",
        len(mirror.publish_store(spark, args.store, args.publish)),
    )


def run_import(spark: SparkSession, args: Namespace) -> None:
    """Import the completed snapshots from an archive into the store."""
    snapshots = parse_archived_snapshots(spark.read.parquet(args.archive), args.year)
    daily.import_snapshots(snapshots, snapshot_store(spark, args.store))


def run_thin(spark: SparkSession, args: Namespace) -> None:
    """Drop all snapshots except recent ones and the last of each month, and print the directories no longer in use."""
    store = snapshot_store(spark, args.store)
    retention.drop_expired(store, args.run_date, args.keep_days)
    print(*store.retired_folders(), sep="\n")


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export one year's snapshots as plain Parquet, sorted by key and with the years in the column names."""
    period = Period(date(args.year, 1, 1), date(args.year, 12, 31))
    exports.export_snapshots(
        snapshot_store(spark, args.store).read(daily.list_snapshots_in_period(period)),
        args.year,
        args.to,
    )


def run_month(spark: SparkSession, args: Namespace) -> None:
    """Show or write one closed month, sorted by key."""
    _write_or_show(monthly.read_closed_month(spark, args.store, args.month), args.to)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the typed sales table and its quarantine table with a full load of the sales files."""
    loading.load_typed_sales(
        register_sales_files(spark, args.input, _layout(args)), args.store
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in the typed sales table, and show each month's totals and files."""
    loading.compact_sales(spark, args.store, args.target_mib << 20).orderBy(
        "month"
    ).show(1000)


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge resent store-days into the stored sales, replacing their existing rows."""
    sales_table = CorrectedSalesTable(spark, args.store)
    if args.start_from:
        sales_table.load(_read_raw_sales(spark, args.start_from))
    sales_table.merge(_read_raw_sales(spark, args.rows))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the sales files as they land. Without an interval, process the available files and stop."""
    feed = SalesFileFeed(args.input, args.max_files, args.interval, _layout(args))
    _STREAMS[args.job](spark, feed, args.store).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a predefined query over a directory of Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.to)


def _option(flag: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return flag, {"help": help_text, **kwargs}


_STORE_OPTION = _option("--store", "folder of the stored tables", required=True)
_FILE_OPTIONS = (
    _option("--input", "folder of the sales_article_<yy>*.csv files", required=True),
    _option(
        "--same-header", "all files have one header; saves a pass", action="store_true"
    ),
    _option("--multi-line", "quoted values may hold line breaks", action="store_true"),
    _option(
        "--lf-only",
        "only a line feed ends a line",
        action="store_const",
        const="\n",
        dest="line_end",
    ),
)
_ROWS_OPTION = _option(
    "--rows", "Parquet table of sales rows as delivered", required=True
)
_START_DATE_OPTION = _option("--start-date", "yyyy-MM-dd", type=date.fromisoformat)
_RUN_DATE_OPTION = _option(
    "--run-date", "by default today", type=date.fromisoformat, default=date.today()
)
_LEAP_RULE_OPTION = _option(
    "--leap-rule",
    "what February 29 is compared with",
    choices=LEAP_RULES,
    default="empty",
)
_CLOSE_OPTION = _option(
    "--close", "then close the months that the run touched", action="store_true"
)
_PUBLISH_OPTION = _option(
    "--publish", "then bring this folder of fixed places up to date"
)
_YEAR_OPTION = _option(
    "--year", "the later of the two compared years", type=int, required=True
)
_OUTPUT_OPTION = _option(
    "--to", "new folder to write Parquet into, instead of showing the first rows"
)

_COMMANDS = {
    "daily": (
        run_daily,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _START_DATE_OPTION,
        _RUN_DATE_OPTION,
        _LEAP_RULE_OPTION,
        _CLOSE_OPTION,
        _PUBLISH_OPTION,
    ),
    "incremental": (
        run_incremental,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _START_DATE_OPTION,
        _RUN_DATE_OPTION,
        _LEAP_RULE_OPTION,
        _CLOSE_OPTION,
        _PUBLISH_OPTION,
    ),
    "publish": (
        run_publish,
        _STORE_OPTION,
        _option("--to", "folder of the fixed places", required=True, dest="publish"),
    ),
    "close": (run_close, _STORE_OPTION, _START_DATE_OPTION, _RUN_DATE_OPTION),
    "resume": (
        run_resume,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _START_DATE_OPTION,
        _RUN_DATE_OPTION,
        _LEAP_RULE_OPTION,
    ),
    "month-ends": (
        run_month_ends,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _START_DATE_OPTION,
        _RUN_DATE_OPTION,
        _LEAP_RULE_OPTION,
    ),
    "roll-forward": (
        run_roll_forward,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _RUN_DATE_OPTION,
        _LEAP_RULE_OPTION,
    ),
    "add-late": (
        run_add_late,
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _LEAP_RULE_OPTION,
        _option(
            "--assume-landed-by",
            "the cut-off of imported snapshots",
            type=datetime.fromisoformat,
        ),
    ),
    "restate": (run_restate, _ROWS_OPTION, _STORE_OPTION, _LEAP_RULE_OPTION),
    "import": (
        run_import,
        _option("--archive", "Parquet table of snapshot rows", required=True),
        _YEAR_OPTION,
        _STORE_OPTION,
    ),
    "thin": (
        run_thin,
        _STORE_OPTION,
        _RUN_DATE_OPTION,
        _option("--keep-days", "by default 5", type=int, default=5),
    ),
    "export": (
        run_export,
        _STORE_OPTION,
        _YEAR_OPTION,
        _option("--to", "new folder to write into", required=True),
    ),
    "month": (
        run_month,
        _option("month", "yyyy-MM", type=lambda text: date.fromisoformat(f"{text}-01")),
        _STORE_OPTION,
        _OUTPUT_OPTION,
    ),
    "load": (run_load, *_FILE_OPTIONS, _STORE_OPTION),
    "compact": (
        run_compact,
        _STORE_OPTION,
        _option("--target-mib", "by default 128", type=int, default=128),
    ),
    "merge": (
        run_merge,
        _ROWS_OPTION,
        _STORE_OPTION,
        _option("--start-from", "first replace the stored rows with this table"),
    ),
    "stream": (
        run_stream,
        _option("job", "what to keep current", choices=_STREAMS),
        *_FILE_OPTIONS,
        _STORE_OPTION,
        _option("--interval", 'how often to look for files, such as "5 minutes"'),
        _option(
            "--max-files",
            "the most files in one batch",
            type=int,
            default=FILES_PER_BATCH,
        ),
    ),
    "query": (
        run_query,
        _option(
            "name", "one of: %(choices)s", choices=discover_queries(), metavar="NAME"
        ),
        _option("--data", "folder of the input tables", required=True),
        _OUTPUT_OPTION,
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with each subcommand and its options."""
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)


def _now(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone, which file landing times also use."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def _publish_if_requested(spark: SparkSession, args: Namespace) -> None:
    if args.publish:
        run_publish(spark, args)


def _read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SALES_SCHEMA).parquet(path)


def _get_backfill_period(args: Namespace) -> Period:
    return until_yesterday(
        args.start_date or (args.run_date - ONE_DAY).replace(month=1, day=1),
        args.run_date,
    )


def _layout(args: Namespace) -> CsvLayout:
    return CsvLayout(args.same_header, args.multi_line, args.line_end)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show()
