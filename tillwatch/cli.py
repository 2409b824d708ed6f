"""Command-line interface with one subcommand per job. Each prints the first rows of its result.

A command's arguments are derived from its function signature and configured in ``_ARGUMENTS``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import feeds
from tillwatch.operators.cleaning import MissingColumnsError
from tillwatch.operators.date_layouts import AmbiguousDatesError
from tillwatch.operators.forest import ForestSettings
from tillwatch.operators.thresholds import Tuning, build_threshold_report
from tillwatch.plans import detection, loading, nightly, refresh, reporting
from tillwatch.plans.audit import audit_files
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.plans.models import Detector
from tillwatch.plans.refresh import Derived
from tillwatch.schema import FEED
from tillwatch.session import get_session
from tillwatch.sources.csv_export import write_export
from tillwatch.sources.tables import Table, create_views, read_table, stream_parquet
from tillwatch.streaming.accounts import raise_alerts
from tillwatch.streaming.loading import upsert_feed
from tillwatch.streaming.runner import Run
from tillwatch.streaming.store import start_store_ingestion
from tillwatch.streaming.totals import maintain_daily_kpis

_ARGUMENTS = {
    "source": {"help": "a CSV file or a folder of them"},
    "table": {"help": "the transactions table"},
    "feed": {"help": "Parquet files of typed transactions"},
    "scores": {"help": "a table with anomaly_score and is_anomaly"},
    "store": {"help": "a folder of tables"},
    "model": {"help": "the output folder of an earlier 'detect'"},
    "output": {"help": "where the result is stored"},
    "run_id": {"help": "names the run, so that it can be resumed; the date will do"},
    "statement": {"help": "a Spark SQL query"},
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "treat each group alone",
    },
    "--strict": {"action": "store_true", "help": "fail if any file lacks a column"},
    "--multiline": {"action": "store_true", "help": "allow line breaks inside quotes"},
    "--date-format": {"help": "a Spark datetime pattern to use in place of ISO 8601"},
    "--detect-dates": {"action": "store_true", "help": "find each file's date layout"},
    "--kpi-table": {
        "help": "the daily KPIs to keep in step, if not 'daily_kpis' beside the table"
    },
    "--feature-table": {
        "help": "the features to keep in step, if not 'features' beside the table"
    },
    "--save-to": {"help": "where the whole result is stored"},
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "the size of the forest",
    },
    "--seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "fixes all random draws",
    },
    "--precision": {
        "type": float,
        "default": Tuning.target_precision,
        "help": "the one to aim at",
    },
    "--fill-gaps": {
        "action": "store_true",
        "help": "count dates without transactions as 0",
    },
    "--refine": {
        "action": "store_true",
        "help": "fit each group beyond the grid of parameters",
    },
    "--days": {
        "type": int,
        "default": reporting.FORECAST_DAYS,
        "help": "how far to look ahead",
    },
    "--every": {
        "help": "keep running, and look for input this often, such as '1 minute'"
    },
}

_COMMANDS: list[Callable[..., DataFrame | None]] = []


def _command(job: Callable) -> Callable:
    _COMMANDS.append(job)
    return job


@_command
def create_table(spark: SparkSession, table: str) -> None:
    """Create the transactions table if it does not exist."""
    loading.create_transactions_table(spark, table)


@_command
def audit(
    spark: SparkSession,
    source: str,
    output: str,
    multiline: bool,
    date_format: str | None,
) -> DataFrame:
    """Save a report of which CSV records a load would drop and why, without loading them."""
    options = CsvOptions(multiline=multiline, date_format=date_format)
    return audit_files(spark, source, output, options)["file_counts"]


@_command
def load(
    spark: SparkSession,
    source: str,
    table: str,
    strict: bool,
    multiline: bool,
    date_format: str | None,
    detect_dates: bool,
) -> DataFrame:
    """Overwrite the table with cleaned records from CSV files."""
    options = CsvOptions(strict, multiline, date_format, detect_dates)
    report = loading.run_etl(
        spark, source, table, options, Derived.beside(Table(spark, table))
    )
    return report.counts().selectExpr(
        "*", f"{report.refused_files.count()} AS refused_files"
    )


@_command
def reconcile(spark: SparkSession, feed: str, table: str, output: str) -> DataFrame:
    """Save each feed transaction's status (new, unchanged or changed) and count by status."""
    reconciled_df = feeds.reconcile(read_table(spark, feed), read_table(spark, table))
    return Table(spark, output).replace(reconciled_df).groupBy("status").count()


@_command
def merge(
    spark: SparkSession,
    feed: str,
    table: str,
    kpi_table: str | None,
    feature_table: str | None,
) -> DataFrame:
    """Insert a feed's new transactions into the table."""
    target_table = Table(spark, table)
    derived_tables = Derived.beside(target_table, kpi_table, feature_table)
    return loading.insert_new_transactions(
        target_table, read_table(spark, feed), derived_tables
    )


@_command
def correct(
    spark: SparkSession,
    feed: str,
    table: str,
    kpi_table: str | None,
    feature_table: str | None,
) -> DataFrame:
    """Upsert the latest version of each feed transaction into the table."""
    target_table = Table(spark, table)
    derived_tables = Derived.beside(target_table, kpi_table, feature_table)
    return loading.apply_corrections(
        target_table, read_table(spark, feed), derived_tables
    )


@_command
def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's small files."""
    Table(spark, table).compact()


@_command
def export(spark: SparkSession, table: str, output: str) -> None:
    """Export the table to CSV, overwriting any previous export, and print the output directory."""
    print(write_export(read_table(spark, table), output))


@_command
def restore(spark: SparkSession, source: str, table: str) -> None:
    """Overwrite the table with the unmodified rows of an export."""
    target_table = Table(spark, table)
    loading.restore_export(target_table, source, Derived.beside(target_table))


@_command
def profile(spark: SparkSession, store: str) -> None:
    """List every table with its columns, types and row count."""
    for row in reporting.profile_store(spark, store).collect():
        print(*row, sep="\t")


@_command
def sql(
    spark: SparkSession, store: str, statement: str, save_to: str | None
) -> DataFrame:
    """Run a SQL query against the tables in a directory, referenced by name."""
    create_views(spark, store)
    result_df = spark.sql(statement)
    return Table(spark, save_to).replace(result_df) if save_to else result_df


@_command
def kpis(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Save the daily KPIs, and report the totals and the first days."""
    return reporting.run_kpi_report(spark, table, output)


@_command
def features(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Compute and save the eleven model features for every transaction."""
    return refresh.build_features(Table(spark, output), read_table(spark, table))


@_command
def detect(
    spark: SparkSession,
    table: str,
    output: str,
    by: list,
    trees: int,
    seed: int,
    precision: float,
) -> DataFrame:
    """Fit and tune a detector, and save it with every transaction's score and flag."""
    settings = ForestSettings(trees=trees, seed=seed)
    tuning = Tuning(target_precision=precision)
    return detection.run_detection(spark, table, output, by, settings, tuning).report


@_command
def holdout(
    spark: SparkSession,
    table: str,
    output: str,
    trees: int,
    seed: int,
    precision: float,
) -> DataFrame:
    """Fit and tune a detector on earlier dates, and evaluate it on the held-out later dates."""
    settings = ForestSettings(trees=trees, seed=seed)
    tuning = Tuning(target_precision=precision)
    transactions_df = read_table(spark, table)
    return detection.detect_with_holdout(
        transactions_df, output, settings=settings, tuning=tuning
    ).report


@_command
def score(
    spark: SparkSession, feed: str, table: str, model: str, output: str
) -> DataFrame:
    """Score and flag a feed's new transactions with a saved detector."""
    flagged_df = detection.score_feed(
        read_table(spark, feed), read_table(spark, table), model
    )
    return Table(spark, output).replace(flagged_df)


@_command
def queue(spark: SparkSession, table: str, model: str, output: str) -> DataFrame:
    """Save each day's ten most anomalous transactions, with the main reasons for their scores."""
    alerts_df = detection.build_explained_review_queue(
        read_table(spark, table), Detector.load(spark, model).model
    )
    return Table(spark, output).replace(alerts_df)


@_command
def evaluate(
    spark: SparkSession, scores: str, output: str, by: list, precision: float
) -> DataFrame:
    """Select a threshold for any detector's labelled scores, and save its evaluation metrics."""
    report_df = build_threshold_report(
        read_table(spark, scores), by, Tuning(target_precision=precision)
    )
    return Table(spark, output).replace(report_df)


@_command
def backtest(
    spark: SparkSession,
    table: str,
    output: str,
    by: list,
    fill_gaps: bool,
    refine: bool,
) -> DataFrame:
    """Compare Holt-Winters with the naive forecast on the last fifth of the days."""
    return Table(spark, output).replace(
        reporting.run_backtest(spark, table, by, fill_gaps, refine)
    )


@_command
def forecast(
    spark: SparkSession, table: str, output: str, by: list, days: int, refine: bool
) -> DataFrame:
    """Forecast revenue, expense and net cash flow for the days after the table's last date."""
    forecasts_df = reporting.forecast_kpis(read_table(spark, table), by, days, refine)
    return Table(spark, output).replace(forecasts_df)


@_command
def run_nightly(
    spark: SparkSession,
    source: str,
    store: str,
    run_id: str,
    strict: bool,
    multiline: bool,
    date_format: str | None,
    detect_dates: bool,
) -> DataFrame:
    """Run load, KPIs, detection and backtest, skipping stages already completed for this run ID."""
    options = CsvOptions(strict, multiline, date_format, detect_dates)
    return nightly.run_nightly(spark, source, store, run_id, options)


@_command
def watch_folder(
    spark: SparkSession,
    source: str,
    store: str,
    every: str | None,
    multiline: bool,
    date_format: str | None,
    detect_dates: bool,
) -> None:
    """Ingest each new CSV file in a directory into the store's transactions table exactly once."""
    options = CsvOptions(
        multiline=multiline, date_format=date_format, detect_dates=detect_dates
    )
    start_store_ingestion(spark, source, store, options, every).awaitTermination()


@_command
def watch_corrections(
    spark: SparkSession, feed: str, store: str, every: str | None
) -> None:
    """Upsert a feed into the store's transactions table as new files arrive."""
    table = Table(spark, f"{store}/transactions")
    run = Run(f"{store}/_progress/corrections", every)
    stream_df = stream_parquet(spark, feed, FEED)
    upsert_feed(stream_df, table, run, Derived.beside(table)).awaitTermination()


@_command
def watch_kpis(spark: SparkSession, feed: str, store: str, every: str | None) -> None:
    """Update a feed's daily KPIs as new files arrive."""
    table = Table(spark, f"{store}/feed_kpis")
    run = Run(f"{store}/_progress/kpis", every)
    maintain_daily_kpis(
        stream_parquet(spark, feed, FEED), table, run
    ).awaitTermination()


@_command
def watch_feed(
    spark: SparkSession,
    feed: str,
    table: str,
    model: str,
    store: str,
    every: str | None,
) -> None:
    """Score transactions as they arrive in a feed directory, and save the alerts."""
    stream_df = stream_parquet(spark, feed, FEED)
    transactions_df = read_table(spark, table)
    output_tables = (
        Table(spark, f"{store}/{name}") for name in ("history", "scores", "alerts")
    )
    run = Run(f"{store}/_progress/feed", every)
    raise_alerts(
        stream_df, transactions_df, Detector.load(spark, model), *output_tables, run
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or get_session(), **options)
    except (
        MissingColumnsError,
        AmbiguousDatesError,
        FileNotFoundError,
        BlockingIOError,
    ) as error:
        raise SystemExit(f"tillwatch: {error}") from error
    if result_df is not None:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Transaction analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            argument = (
                parameter
                if parameter in _ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
