"""Command-line interface: `python -m tickerloom COMMAND ...`, with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tickerloom
from tickerloom.analytics.archive import record_company_history, record_macro_vintages
from tickerloom.jobs.batches import load_batches
from tickerloom.jobs.build import build_models, open_models
from tickerloom.jobs.bulk import bulk_load, load_staged_prices, read_staged_lines
from tickerloom.jobs.catalog import publish_bucketed_prices, publish_to_catalog
from tickerloom.jobs.companies import load_companies, resolve_filers
from tickerloom.jobs.export import export_reports
from tickerloom.jobs.filings import load_filings
from tickerloom.jobs.macro import load_macros
from tickerloom.jobs.maintenance import maintain
from tickerloom.jobs.news import load_news
from tickerloom.jobs.nightly import StagePolicy, run_nightly
from tickerloom.jobs.performance import extend_performance, repair_performance
from tickerloom.jobs.prices import load_daily_prices, reprocess_prices
from tickerloom.jobs.refresh import refresh
from tickerloom.jobs.screening import screen_landing
from tickerloom.jobs.setup import set_up
from tickerloom.operators.polarity import with_polarity
from tickerloom.operators.polarity_rules import with_rule_polarity
from tickerloom.plans.models import MODELS
from tickerloom.quality.suite import run_checks
from tickerloom.session import build_session
from tickerloom.sources.landing import NEWS, QUOTES, stream_feed
from tickerloom.sources.modifiers import read_modifiers
from tickerloom.sources.tables import WAREHOUSE_TABLES, read_table, stream_table
from tickerloom.streaming.feed_health import follow_feed_health, stream_monitored_feeds
from tickerloom.streaming.indicators import follow_indicators
from tickerloom.streaming.late_bars import follow_staged_bars
from tickerloom.streaming.news_prices import follow_news_and_prices
from tickerloom.streaming.price_files import follow_price_files
from tickerloom.streaming.sector_volume import follow_sector_volume
from tickerloom.streaming.sentiment import follow_sentiment
from tickerloom.warehouse.merge import MergeMode
from tickerloom.warehouse.schema import (
    CORE_TABLES,
    HISTORY_TABLES,
    STOCK_PRICES,
    TableSpec,
)
from tickerloom.warehouse.store import Warehouse

Query = Callable[[SparkSession, str], DataFrame]
QUERY_PACKAGES = ("analytics", "jobs", "learning", "plans", "quality", "streaming")

# Maps each stream name to its job and the sources it reads from the landing area.
STREAMS = {
    "price-files": (follow_price_files, ["quotes"]),
    "late-bars": (follow_staged_bars, ["lines"]),
    "indicators": (follow_indicators, ["lines"]),
    "sector-volume": (follow_sector_volume, ["lines"]),
    "sentiment": (follow_sentiment, ["headlines"]),
    "news-prices": (follow_news_and_prices, ["news", "lines"]),
    "feed-health": (follow_feed_health, ["feeds"]),
}

# argparse settings, keyed by command parameter name. An omitted option falls back to the function's default.
OPTIONS = {
    "warehouse": dict(help="the folder of the warehouse"),
    "landing": dict(help="the folder in which input arrives"),
    "history_dir": dict(help="a folder of Parquet tables to import"),
    "data_dir": dict(help="a folder of Parquet tables, or a warehouse"),
    "output_dir": dict(help="the folder to write to"),
    "path": dict(help="the file or folder to read"),
    "symbols": dict(nargs="+", help="only these symbols"),
    "series": dict(nargs="+", help="only these macro series"),
    "mode": dict(
        type=MergeMode,
        choices=list(MergeMode),
        help="which row survives when a key is already stored",
    ),
    "strict": dict(
        action="store_true", help="fail on rejected input instead of setting it aside"
    ),
    "rules": dict(
        action="store_true",
        help="score with negation, intensifiers, capitals, contrast and punctuation",
    ),
    "full_refresh": dict(
        action="store_true", help="write every model whole, not just what changed"
    ),
    "retry_seconds": dict(
        type=float, help="the pause before a failed stage is retried"
    ),
    "table": dict(choices=list(WAREHOUSE_TABLES)),
    "database": dict(help="the catalog database"),
    "buckets": dict(type=int, help="the number of files, and of tasks that read them"),
    "stream": dict(choices=list(STREAMS)),
    "every": dict(help='keep running at this interval, such as "5 minutes"'),
    "files_per_batch": dict(
        type=int, help="work off a backlog in batches of at most this many files"
    ),
    "name": dict(help="a name that the command `queries` lists"),
}


def find_queries() -> dict[str, Query]:
    """Discover all functions in `QUERY_PACKAGES` whose parameters are exactly `(spark, data_dir)`."""
    packages = [
        importlib.import_module(f"tickerloom.{name}") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def list_queries() -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:31}{_get_docstring_summary(function)}"
            for name, function in sorted(find_queries().items())
        )
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a named query; write its result as Parquet or show its first rows."""
    queries = find_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}; the command `queries` lists them."
        )
    _write_or_show(queries[name](spark, data_dir), output_dir)


def run_sql(warehouse: Warehouse, path: str, output_dir: str | None = None) -> None:
    """Run a SQL file against the tables and models; write its result as Parquet or show its first rows."""
    _require_tables(warehouse, *HISTORY_TABLES)
    warehouse.register()
    open_models(warehouse)
    _write_or_show(
        warehouse.spark.sql(Path(path).read_text(encoding="utf-8")), output_dir
    )


def nightly(
    warehouse: Warehouse,
    landing: str,
    symbols: Sequence[str] | None = None,
    series: Sequence[str] | None = None,
    strict: bool = False,
    retry_seconds: float = 600,
) -> None:
    """Load prices, filings and macro series, build the models and report the failed checks."""
    _print_failures(
        run_nightly(
            warehouse,
            landing,
            symbols,
            series,
            strict,
            StagePolicy(retry_seconds=retry_seconds),
        )
    )


def check(warehouse: Warehouse) -> None:
    """Run data quality checks on the built models and exit with an error if there are violations."""
    _require_tables(
        warehouse, *[model.table for model in MODELS.values() if model.table]
    )
    if failure_count := _print_failures(
        run_checks(warehouse, open_models(warehouse).get)
    ):
        raise SystemExit(f"{failure_count} checks failed.")


def news(
    warehouse: Warehouse,
    landing: str,
    symbols: Sequence[str] | None = None,
    mode: MergeMode = MergeMode.STORED_WINS,
    strict: bool = False,
    rules: bool = False,
) -> None:
    """Load news articles, scored with the landing area's `sentiment_lexicon` table."""
    lexicon = read_table(warehouse.spark, landing, "sentiment_lexicon")
    scorer = (
        partial(with_rule_polarity, modifiers=read_modifiers(warehouse.spark, landing))
        if rules
        else with_polarity
    )
    load_news(warehouse, landing, lexicon, symbols, mode, strict, scorer)


def staged_prices(
    warehouse: Warehouse, path: str, mode: MergeMode = MergeMode.INCOMING_WINS
) -> None:
    """Merge staged price records from JSON Lines files into the price table."""
    load_staged_prices(warehouse, read_staged_lines(warehouse.spark, path), mode)


def bulk(
    warehouse: Warehouse,
    table: str,
    path: str,
    mode: MergeMode = MergeMode.INCOMING_WINS,
) -> None:
    """Merge JSON Lines files into a table."""
    bulk_load(warehouse, WAREHOUSE_TABLES[table], path, mode)


def batches(warehouse: Warehouse, table: str, path: str, strict: bool = False) -> None:
    """Merge JSON Lines files into a table, rejecting and reporting symbols or series that violate its constraints."""
    load_batches(warehouse, WAREHOUSE_TABLES[table], path, strict).where(
        "loaded_rows = 0"
    ).show(truncate=False)


def follow(
    warehouse: Warehouse,
    stream: str,
    landing: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job until all available input is processed, or keep it running on a trigger interval."""
    spark = warehouse.spark
    readers = {
        "feeds": lambda: stream_monitored_feeds(spark, landing, files_per_batch),
        "quotes": lambda: stream_feed(spark, landing, QUOTES, files_per_batch),
        "news": lambda: stream_feed(spark, landing, NEWS, files_per_batch),
        "lines": lambda: stream_table(
            spark, landing, "staging_stock_prices", files_per_batch
        ),
        "headlines": lambda: stream_table(
            spark, landing, "news_sentiment", files_per_batch
        ),
    }
    start_stream, sources = STREAMS[stream]
    start_stream(
        warehouse, *[readers[source]() for source in sources], every
    ).awaitTermination()


def export(warehouse: Warehouse, output_dir: str) -> None:
    """Export the four price reports as CSV, each to a directory named after the report."""
    _require_tables(warehouse, STOCK_PRICES)
    export_reports(warehouse.read(STOCK_PRICES), output_dir)


def maintain_all(warehouse: Warehouse) -> None:
    """Compact the six core tables and refresh their statistics."""
    maintain(warehouse, CORE_TABLES)


def list_superseded(warehouse: Warehouse) -> None:
    """List data directories no longer referenced by any table, for a retention job to remove."""
    for path in warehouse.superseded():
        print(path)


COMMANDS: dict[str, Callable[..., object]] = {
    "setup": set_up,
    "nightly": nightly,
    "prices": load_daily_prices,
    "reprocess": reprocess_prices,
    "companies": load_companies,
    "filers": resolve_filers,
    "filings": load_filings,
    "macro": load_macros,
    "news": news,
    "staged-prices": staged_prices,
    "bulk": bulk,
    "batches": batches,
    "screen": screen_landing,
    "company-history": record_company_history,
    "macro-vintages": record_macro_vintages,
    "build": build_models,
    "refresh": refresh,
    "extend": extend_performance,
    "repair": repair_performance,
    "check": check,
    "export": export,
    "maintain": maintain_all,
    "publish": publish_to_catalog,
    "publish-bucketed": publish_bucketed_prices,
    "superseded": list_superseded,
    "follow": follow,
    "sql": run_sql,
    "query": run_query,
    "queries": list_queries,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The Spark master and configuration come from spark-submit or spark-defaults.conf."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(build_session(), arguments["warehouse"])
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session()
    command(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=tickerloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    **OPTIONS[parameter.name],
                )
    return parser


def _require_tables(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Exit with an error if any of the given tables is missing.

    A missing table reads as empty, so a mistyped path would otherwise look like a healthy warehouse.
    """
    if missing := [spec.name for spec in specs if not warehouse.table(spec).exists()]:
        raise SystemExit(
            f"{warehouse.location} lacks {', '.join(missing)}. Have `setup` and `build` been run?"
        )


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _print_failures(report: DataFrame) -> int:
    failures = sorted(report.where("violations > 0").collect())
    for failure in failures:
        print(
            f"{failure.model}: {failure.rule}({failure.column_name}) has {failure.violations} violations"
        )
    return len(failures)
