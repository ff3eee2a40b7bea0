"""Run one warehouse job: ``python -m ledgerspark WAREHOUSE COMMAND ...``. Scheduling is left to the caller."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from ledgerspark.periods import Period
from ledgerspark.plans import audit, calculate, close, exchange, load, restate, setup
from ledgerspark.runtime import session_builder
from ledgerspark.sources.csv_files import CsvDialect
from ledgerspark.sources.database import Database
from ledgerspark.sources.extracts import CsvFolder, ExtractSource, LineTables
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import temporary_stages

_DATE = {"type": date.fromisoformat}
_ARGUMENTS = {
    "extracts": {"help": "folder with the extract files"},
    "exports": {"help": "folder for the CSV exports"},
    "first": {**_DATE, "help": "first day"},
    "last": {**_DATE, "nargs": "?", "help": "last day; the first one if left out"},
    "run_date": {**_DATE, "help": "any day of the month after the reported one"},
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "when the marts were last computed",
    },
    "table": {"help": "a table such as dm.dm_f101_round_f"},
    "csv": {"help": "a CSV file, or a folder of them"},
    "url": {"help": "JDBC URL"},
    "patterns": {"nargs": "+", "help": "SQL LIKE patterns"},
    "statement": {"help": "a query over ds, dm and logs"},
    "--source": {"help": "table folder from which new tables take their rows"},
    "--run-id": {"help": "reuse it to restart a stopped run"},
    "--line-tables": {
        "action": "store_true",
        "help": "the extracts are Parquet tables of lines",
    },
    "--name": {"help": "the table's name in the database, if it differs"},
    "--unit": {"type": int, "default": 1000},
    "--encoding": {
        "help": "UTF-8, or for an extract its table's usual one, if left out"
    },
    "--delimiter": {
        "help": "a comma, or for an extract its table's usual one, if left out"
    },
    "--fallback-encoding": {
        "help": "for files that are not wholly valid in the encoding"
    },
    "--day-first": {
        "action": BooleanOptionalAction,
        "help": "dates are like 31.01.2018 instead of 2018-01-31",
    },
    "--files": {
        "help": "a glob pattern for the files' names, if they are not named after the table"
    },
    "--lenient": {
        "action": "store_true",
        "help": "set bad lines aside instead of refusing their files",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace the table's rows instead of adding to them",
    },
    "--like": {"help": "the table whose columns a new table gets"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
}
_COMMANDS = {
    "setup": ("create the tables that are absent", "--source"),
    "load": ("load all extracts", "extracts", "--run-id", "--line-tables"),
    "load-table": (
        "load one detail table, in any dialect",
        *("table", "extracts", "--files", "--line-tables", "--lenient"),
        *("--delimiter", "--encoding", "--fallback-encoding", "--day-first"),
    ),
    "seed": ("start the balance mart from the snapshots",),
    "turnover": ("compute days of the turnover mart", "first", "last"),
    "balances": ("compute days of the balance mart", "first", "last"),
    "backfill": ("fill both marts from the first incomplete day", "first", "last"),
    "restate": ("bring late postings into both marts", "cut_off", "first", "last"),
    "resync": (
        "recompute the days whose turnover no longer follows from the detail tables",
        "first",
        "last",
    ),
    "form101": ("compute a month of Form 101", "run_date"),
    "round-form101": ("fill a month's rounded figures", "run_date", "--unit"),
    "close": (
        "load, compute and export a month",
        "extracts",
        "run_date",
        "exports",
        "--run-id",
        "--line-tables",
    ),
    "reclose": (
        "close whole months again from the detail tables as they are now",
        "first",
        "last",
    ),
    "clone": ("create an empty _v2 table with a table's columns", "table"),
    "export": ("export a table as CSV", "table", "exports"),
    "fill-nulls": (
        "copy an export with 0 in its missing fields",
        "csv",
        "--encoding",
        "--delimiter",
    ),
    "import": (
        "append a CSV to a table",
        "csv",
        "table",
        "--encoding",
        "--delimiter",
        "--overwrite",
        "--like",
    ),
    "exchange": (
        "export Form 101, fill its nulls and import it into its copy",
        "exports",
        "--overwrite",
    ),
    "publish": ("copy a table to a database", "table", "url", "--name"),
    "fetch": ("replace a table with its copy in a database", "table", "url", "--name"),
    "export-database": ("export a database's table as CSV", "table", "url", "exports"),
    "purge": ("delete audit rows by message", "patterns"),
    "sql": ("print the result of a query", "statement", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    prefix = (
        ""
        if args.command == "sql" and args.catalog_prefix is None
        else args.catalog_prefix
    )
    spark = session_builder().getOrCreate()
    with temporary_stages(spark):
        _run_command(Warehouse(spark, args.warehouse, catalog_prefix=prefix), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerspark", description=__doc__)
    parser.add_argument("warehouse", help="root folder of the warehouse")
    parser.add_argument(
        "--catalog-prefix",
        help="keep the tables registered as <prefix>ds, <prefix>dm, <prefix>logs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _run_command(warehouse: Warehouse, args: Namespace) -> None:
    spark = warehouse.spark

    def get_period() -> Period:
        return Period(args.first, args.last or args.first)

    def get_source(names: str | None = None) -> ExtractSource:
        return (
            LineTables(spark, args.extracts)
            if args.line_tables
            else CsvFolder(spark, args.extracts, names=names)
        )

    def get_options(*names: str) -> dict:
        return {
            name: value for name in names if (value := getattr(args, name)) is not None
        }

    def get_dialect() -> CsvDialect:
        return CsvDialect(**get_options("encoding", "delimiter"))

    match args.command:
        case "setup":
            setup.create_warehouse(
                warehouse, TableFolder(spark, args.source) if args.source else None
            )
        case "load":
            print(
                *load.load_detail_layer(warehouse, get_source(), args.run_id), sep="\n"
            )
        case "load-table":
            overrides = get_options(
                "delimiter", "encoding", "fallback_encoding", "day_first"
            )
            print(
                load.load_named_table(
                    warehouse,
                    args.table,
                    get_source(args.files),
                    args.lenient,
                    **overrides,
                )
            )
        case "seed":
            calculate.seed_balance_mart(warehouse)
        case "turnover":
            calculate.fill_turnover(warehouse, get_period())
        case "balances":
            calculate.fill_balances(warehouse, get_period())
        case "backfill":
            calculate.backfill(warehouse, get_period())
        case "restate":
            print(
                restate.restate_late_postings(
                    warehouse, get_period(), args.cut_off
                ).count(),
                "balances changed",
            )
        case "resync":
            restate.restate_stale_days(warehouse, get_period()).orderBy("on_date").show(
                len(get_period())
            )
        case "form101":
            calculate.fill_form101(warehouse, args.run_date)
        case "round-form101":
            calculate.fill_rounded_figures(warehouse, args.run_date, args.unit)
        case "close":
            print(
                close.close_month(
                    warehouse, get_source(), args.run_date, args.exports, args.run_id
                )
            )
        case "reclose":
            close.close_months(warehouse, get_period().first, get_period().last)
        case "clone":
            print(exchange.clone_structure(warehouse, args.table).qualified_name)
        case "export":
            print(exchange.export_table(warehouse, args.table, args.exports))
        case "fill-nulls":
            print(exchange.fill_nulls(spark, args.csv, get_dialect()))
        case "import":
            exchange.import_csv(
                warehouse,
                args.csv,
                args.table,
                get_dialect(),
                args.overwrite,
                args.like,
            )
        case "exchange":
            exchange.round_trip(warehouse, args.exports, overwrite=args.overwrite)
        case "publish":
            exchange.publish_table(
                warehouse, args.table, Database(spark, args.url), args.name
            )
        case "fetch":
            exchange.fetch_table(
                warehouse, args.table, Database(spark, args.url), args.name
            )
        case "export-database":
            print(
                exchange.export_from_database(
                    warehouse, Database(spark, args.url), args.table, args.exports
                )
            )
        case "purge":
            audit.purge_log(warehouse, args.patterns)
        case "sql":
            for table in filter(warehouse.exists, warehouse.tables()):
                warehouse.register(table)
            spark.sql(args.statement).show(args.rows, truncate=False)
