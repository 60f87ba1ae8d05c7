"""Command-line interface: each query is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from aftercast.functions.times import PERIODS
from aftercast.plans.runs.warehouse import Warehouse
from aftercast.plans.scores.quality import METRICS
from aftercast.queries import QUERIES
from aftercast.session import build_session
from aftercast.sources.kma import BAD_ITEM_POLICIES

Queries = Mapping[str, Callable[..., DataFrame]]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_CONVERTERS = {
    int: int,
    float: float,
    datetime: _parse_timestamp,
    datetime | None: _parse_timestamp,
}
_CHOICES = {
    "period": PERIODS,
    "metric": tuple(METRICS),
    "on_bad_item": BAD_ITEM_POLICIES,
}
_HELP = {
    "landing": "root folder of the landed files; without it, the landing_files table stands in",
    "warehouse": "folder in which the job keeps its tables between runs; without it, nothing is kept",
    "reuse_pairs": "score the pairs that forecast_obs_pairs stored in the warehouse instead of matching again",
    "every": 'keep running and look for new data this often, such as "10 minutes"',
}


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            if parameter.annotation is bool:
                kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                kwargs = {
                    "type": _CONVERTERS.get(parameter.annotation, str),
                    "choices": _CHOICES.get(name),
                }
            help_text = _HELP.get(name, "default: %(default)s")
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=help_text,
                **kwargs,
            )


def build_parser(queries: Queries = QUERIES) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query plus ``sql``."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if there is no --output",
    )

    parser = argparse.ArgumentParser(
        prog="aftercast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in queries.items():
        doc = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common], help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument(
            "--data", dest="data_dir", help="folder of the input tables"
        )
        _add_options(subparser, query)

    sql = subparsers.add_parser(
        "sql",
        parents=[common],
        help="Run a Spark SQL statement over a warehouse's tables.",
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument(
        "--metric",
        default="mae",
        choices=METRICS,
        help="the metric whose quality tables to read",
    )
    return parser


def query_warehouse(
    spark: SparkSession, statement: str, warehouse: str, metric: str = "mae"
) -> DataFrame:
    """Register the warehouse tables as temporary views and run a SQL statement against them."""
    for name, df in Warehouse(spark, warehouse, metric).views().items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None, queries: Queries = QUERIES) -> None:
    """Run one command in the active Spark session, or in a new one with the recommended settings."""
    options = vars(build_parser(queries).parse_args(argv))
    command, output_path, num_rows = (
        options.pop(name) for name in ("command", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aftercast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = {**queries, "sql": query_warehouse}[command](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=40)
