"""Command-line interface with one subcommand per job. Paths may use any Spark file system."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import get_builtin_queries
from tillbook.operators.profiling import column_info
from tillbook.operators.reports import row_counts
from tillbook.plans.listings.cleanup import clean_export
from tillbook.plans.sales import deliveries
from tillbook.plans.sales.analysis import analyse_export
from tillbook.plans.sales.export import read_loaded
from tillbook.plans.sales.refresh import SalesStore
from tillbook.plans.sales.repeat_purchase import write_predictions
from tillbook.plans.sales.tables import lines_of, load_files
from tillbook.plans.shop.loading import append_inserts, build_database
from tillbook.plans.shop.order_book import OrderBook, place_pending_orders
from tillbook.plans.shop.report import write_report
from tillbook.plans.shop.tables import SPECS, read_shop, read_pending
from tillbook.session import session_builder
from tillbook.sources.csv import load_csv, read_csv
from tillbook.sources.sql import query_folder, run_sql
from tillbook.sources.tables import TableFolder
from tillbook.streaming.listings import start_cleaning
from tillbook.streaming.orders import start_order_placement
from tillbook.streaming.runner import StreamOptions, await_termination
from tillbook.streaming.sales import start_customer_totals, start_daily_sales

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_SPECS = {spec.name: spec for spec in SPECS}
_STREAMS = {
    "listings": start_cleaning,
    "customer-totals": start_customer_totals,
    "daily-sales": start_daily_sales,
}

# `add_argument` options for arguments that need more than the argparse defaults.
_ARGUMENTS = {
    "cutoff": {"type": date.fromisoformat, "help": "the last day to learn from"},
    "job": {"choices": _STREAMS},
    "name": {"choices": get_builtin_queries(), "metavar": "name"},
    "table": {"choices": _SPECS},
    "tables": {
        "nargs": "*",
        "help": "the tables that the query may read (default: all)",
    },
    "text": {"help": "the query, in Spark SQL"},
    "--batches-dir": {"help": "where the batches wait (default: in shop_dir)"},
    "--book-dir": {"help": "an order book whose placed orders are to be included"},
    "--encoding": {
        "default": "utf-8",
        "help": "UTF-8 (default) or a single-byte encoding",
    },
    "--interval": {
        "help": 'such as "1 minute" (default: process what has arrived, then stop)'
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "about the most input for one micro-batch",
    },
    "--quarantine-dir": {
        "help": "a table for the records set aside (default: count them)"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "for undated orders (default: today)",
    },
    "--save": {
        "help": "a new folder for the whole result as Parquet (default: show 20 rows)"
    },
    "--start-from": {
        "help": "a data folder whose sales export fills a new table_dir first"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result, or write it to the `--save` path."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result_df = args.command(session_builder().getOrCreate(), args)
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _read_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read CSV files with a header row, inferring the schema."""
    scan = read_csv(spark, args.csv_dir, encoding=args.encoding)
    logger.info("Columns: %s", scan.rows.schema.simpleString())
    if args.quarantine_dir:
        return scan.quarantine(args.quarantine_dir)
    logger.info("Records set aside: %d", scan.rejected.count())
    return scan.rows


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files with a header row into a typed table that `sql` can query."""
    folder = TableFolder(spark, args.data_dir)
    return column_info(
        load_csv(folder, args.table_name, args.csv_dir, encoding=args.encoding)
    )


def _clean_listings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile and clean a listing CSV export, and write the cleaned CSV."""
    return clean_export(spark, args.csv_dir, args.output_dir)


def _build_shop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the shop tables from scratch, rejecting rows that violate a constraint."""
    return build_database(spark, args.shop_dir, args.target_dir, args.run_date)


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append pending inserts from `inserts_dir` to a table in `shop_dir`."""
    spec = _SPECS[args.table]
    inserts_df = read_pending(spark, args.inserts_dir, spec)
    outcomes_df = append_inserts(
        TableFolder(spark, args.shop_dir), spec, inserts_df, args.run_date
    )
    return (
        outcomes_df.fillna({"reason": "inserted"})
        .groupBy("reason")
        .count()
        .toDF("outcome", "n_rows")
    )


def _place_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Place pending orders, applying each batch atomically."""
    book = place_pending_orders(
        spark, args.shop_dir, args.book_dir, args.run_date, args.batches_dir
    )
    return book.outcomes().groupBy("outcome").count().toDF("outcome", "n_batches")


def _shop_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the standard shop report."""
    shop = read_shop(spark, args.shop_dir)
    if args.book_dir:
        shop = OrderBook.open(shop, args.book_dir).shop()
    return write_report(shop, args.output_dir)


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage sales CSV exports with any column layout and split them into tables."""
    return row_counts(
        load_files(TableFolder(spark, args.tables_dir), args.csv_dir)._asdict()
    )


def _analyse_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a sales CSV export into tables and write the customer analyses."""
    return analyse_export(spark, args.csv_dir, args.output_dir).orderBy("rank")


def _merge_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a sales CSV delivery into the stored order lines."""
    table = deliveries.open_lines_table(spark, args.table_dir)
    if args.start_from:
        table.create_if_absent(lines_of(read_loaded(spark, args.start_from)))
    merged_df = deliveries.merge_delivery(table, args.csv_dir, args.quarantine_dir)
    return merged_df.groupBy("merge_action").count().toDF("merge_action", "n_lines")


def _refresh_ranking(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the stored sales tables and the customer ranking from a CSV delivery."""
    store = SalesStore(spark, args.table_dir)
    if args.start_from:
        store.create_if_absent(read_loaded(spark, args.start_from))
    return store.refresh(args.csv_dir, args.quarantine_dir).orderBy(
        "new_rank", "customer_id"
    )


def _predict_repeats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each customer's probability of reordering within a year, plus evaluation metrics."""
    output = TableFolder(spark, args.output_dir)
    return write_predictions(
        read_loaded(spark, args.data_dir), args.cutoff, output
    ).quality


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean listings or update sales totals as Parquet files arrive in `source_dir`."""
    options = StreamOptions(args.interval, args.max_batch_bytes)
    await_termination(
        *_STREAMS[args.job](spark, args.source_dir, args.output_dir, options)
    )


def _stream_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Place order batches as their delivery folders arrive in `inbox_dir`."""
    shop = read_shop(spark, args.shop_dir)
    options = StreamOptions(args.interval, args.max_batch_bytes)
    await_termination(
        *start_order_placement(
            shop, f"{args.inbox_dir}/*", args.book_dir, args.run_date, options
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query over the tables in `data_dir`."""
    return get_builtin_queries()[args.name](spark, args.data_dir)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over named tables in `data_dir`."""
    folder = TableFolder(spark, args.data_dir)
    if not args.tables:
        return query_folder(folder, args.text)
    return run_sql(spark, args.text, {name: folder.read(name) for name in args.tables})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, save=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
        return subparser

    stream_args = "--interval --max-batch-bytes"
    add_command("read-csv", _read_csv, "csv_dir --encoding --quarantine-dir --save")
    add_command("load-csv", _load_csv, "csv_dir data_dir table_name --encoding")
    add_command("clean-listings", _clean_listings, "csv_dir output_dir")
    add_command("build-shop", _build_shop, "shop_dir target_dir --run-date")
    add_command("append", _append, "table inserts_dir shop_dir --run-date")
    add_command(
        "place-orders", _place_orders, "shop_dir book_dir --batches-dir --run-date"
    )
    add_command("shop-report", _shop_report, "shop_dir output_dir --book-dir")
    add_command("load-sales", _load_sales, "csv_dir tables_dir")
    add_command("analyse-sales", _analyse_sales, "csv_dir output_dir")
    add_command(
        "merge-delivery",
        _merge_delivery,
        "csv_dir table_dir quarantine_dir --start-from",
    )
    add_command(
        "refresh-ranking",
        _refresh_ranking,
        "csv_dir table_dir quarantine_dir --start-from --save",
    )
    add_command("predict-repeats", _predict_repeats, "data_dir cutoff output_dir")
    add_command("stream", _stream, f"job source_dir output_dir {stream_args}")
    add_command(
        "stream-orders",
        _stream_orders,
        f"shop_dir inbox_dir book_dir {stream_args} --run-date",
    )
    add_command("sql", _sql, "data_dir text tables --save")
    query_parser = add_command("query", _query, "name data_dir --save")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{inspect.getdoc(query_fn)}"
        for name, query_fn in get_builtin_queries().items()
    )
    return parser
