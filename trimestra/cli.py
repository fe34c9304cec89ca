"""The command line: every named query is a subcommand, and its parameters are its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from trimestra import storage
from trimestra.functions.numbers import NUMBER_FORMATS
from trimestra.plans import (
    analytics,
    deliveries,
    enrichment,
    exports,
    ingestion,
    learning,
    ledger,
    registry,
    serving,
    streams,
    warehouse,
)
from trimestra.session import build_session
from trimestra.sinks.tables import replace_table
from trimestra.sinks.text_files import write_csv, write_json_lines

_PLAN_MODULES = (
    *(ingestion, ledger, registry, enrichment, warehouse, deliveries),
    *(analytics, serving, exports, streams, learning),
)

# Results that a reader expects in order. They are sorted only here, where they are shown or saved.
_DISPLAY_SORT_COLUMNS = {
    analytics.above_mean_ranking: ["ranking", "registro_ans"],
    analytics.growth_common_endpoints: ["ranking", "registro_ans"],
    warehouse.stats_with_registry: ["registro_ans"],
    serving.paginate_mart: ["row_no"],
    exports.lookups_from_exports: ["registro_ans", "entry_no"],
}

_WRITERS = {
    "parquet": replace_table,
    "csv": write_csv,
    "json": lambda rows, folder: write_json_lines(
        rows, {c: c for c in rows.columns}, folder
    ),
}

_OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "out_dir": "folder to write to; by default a new one under spark.checkpoint.dir",
    "files_dir": "folder of files to read instead of those of the data folder",
    "tokenizer_dir": "folder of the tokenizer files; by default the one in TOKENIZER_DIR",
    "snapshot": "serve the stored reporting table instead of the current tables",
    "load_bytes": "archive bytes per restartable load",
    "every": "keep running at this interval, such as '5 minutes'",
    "count": "archives per site",
    "number_format": f"one of {', '.join(NUMBER_FORMATS)}",
    "hand_off_csv": "consolidated CSV to read instead of the staged expenses",
    "registry_dir": "folder of registry files to read instead of the raw registry",
    "one_in": "smallest share of the lines to report",
    "k": "length of the list, or number of groups",
    "min_quarters": "fewest quarters above the mean",
    "deviations": "standard deviations that still count as normal",
    "q": "regular expression to look for in name, id and tax id",
    "literal": "take the search as plain text",
    "page": "page number, from 1",
    "page_size": "rows per page",
    "company": "company id",
}


def discover_queries(
    plans: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the ``plans`` modules, by name."""
    return {
        name: function
        for module in plans
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_options(
    command: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    _session, *parameters = inspect.signature(query).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        purpose = _OPTION_HELP[parameter.name]
        if parameter.annotation is bool:
            command.add_argument(option, action="store_true", help=purpose)
            continue
        required = parameter.default is parameter.empty
        if not required and parameter.default is not None:
            purpose += " (default: %(default)r)"
        command.add_argument(
            option,
            type=int if parameter.annotation in (int, int | None) else str,
            required=required,
            default=parameter.default,
            help=purpose,
        )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    command.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the whole result"
    )
    command.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="format of --save"
    )


def _build_parser(plans: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trimestra", description=__doc__)
    commands = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in discover_queries(plans).items():
        purpose = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=purpose.splitlines()[0], description=purpose
        )
        command.set_defaults(query=query)
        _add_options(command, query)
    return parser


def main(
    arguments: Sequence[str] | None = None, plans: Sequence[ModuleType] = _PLAN_MODULES
) -> None:
    """Run one query, print the start of its result, and save all of it if asked to."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser(plans)
    options = vars(parser.parse_args(arguments))
    query, shown, folder, file_format = map(
        options.pop, ["query", "show", "save", "format"]
    )
    spark = build_session(f"trimestra {query.__name__}")
    if folder and storage.exists(spark, folder):
        parser.error(f"{folder} already exists")
    result = query(spark, **options)
    order = _DISPLAY_SORT_COLUMNS.get(query)

    def presented(rows: DataFrame) -> DataFrame:
        return rows.orderBy(order) if order else rows

    if folder:
        result = _WRITERS[file_format](presented(result), folder).select(result.columns)
    presented(result).show(shown, truncate=40)


def ingest() -> None:
    """The ingest job as a program of its own."""
    main([ingestion.ingest_latest_quarters.__name__, *sys.argv[1:]])


def enrich() -> None:
    """The enrichment job as a program of its own."""
    main([enrichment.enrich_and_aggregate.__name__, *sys.argv[1:]])


def refresh() -> None:
    """The whole chain from published files to the reporting table as a program of its own."""
    main([ingestion.refresh_mart_from_archives.__name__, *sys.argv[1:]])
