"""The command line: one subcommand for each job that a scheduler or a person would run."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martlet.analytics import (
    baskets,
    buyers,
    delivery,
    payments,
    revenue,
    sellers,
    sketches,
)
from martlet.errors import MartletError
from martlet.models import forecast, predictions, recommendations, scoring, segments
from martlet.plans import audit, datasets, history, incremental, load, surrogate_keys
from martlet.plans.star import Star
from martlet.quality import consistency, integrity, profile, quarantine, uploads
from martlet.reports import dashboards, evaluation, questions
from martlet.session import session_builder
from martlet.sources.csv_folder import read_csv_folder
from martlet.sources.extracts import Extracts
from martlet.sources.uploads import read_uploads
from martlet.storage.compaction import compact_warehouse
from martlet.storage.database import DEFAULT_CONNECTIONS, Database
from martlet.storage.warehouse import Warehouse
from martlet.streaming import alerts, loads, monitors
from martlet.streaming.backfill import backfill
from martlet.streaming.job import Landing

Arguments = argparse.Namespace

# Jobs that take extracts and maintain tables of their own in the warehouse.
EXTRACT_JOBS = {
    "surrogate_keys": surrogate_keys.extend_key_maps,
    "address_history": history.publish_address_history,
    "bad_values": quarantine.quarantine_bad_values,
    "dropped_rows": quarantine.quarantine_dropped_rows,
}
MERGES = {
    "star": incremental.merge_star_increment,
    "fact": incremental.merge_fact_increment,
    "order_state": incremental.merge_order_exports,
}
# Reports that need the extracts, because the star no longer holds what they look at.
EXTRACT_REPORTS = {
    "column_profile": profile.profile_columns,
    "spelling_variants": consistency.spelling_variants,
    "repeated_payments": consistency.repeated_payments,
    "arrival_delays": consistency.arrival_delays,
    "untranslated_categories": integrity.untranslated_categories,
    "payment_reconciliation": payments.reconcile_payments,
    "buyer_identities": buyers.resolve_identities,
}
UPLOAD_JOBS = {
    "validate": uploads.validate_uploads,
    "reviews": uploads.ingest_review_uploads,
}
ANALYSES = {
    "star_references": integrity.check_references,
    "order_timeline_faults": consistency.order_timeline_faults,
    "revenue_per_order": revenue.revenue_per_order,
    "revenue_growth": revenue.monthly_revenue_growth,
    "rolling_daily_kpis": revenue.rolling_daily_kpis,
    "payment_allocation": payments.allocate_payments,
    "allocated_seller_revenue": payments.allocated_revenue_by_seller,
    "top_sellers_per_category": sellers.top_sellers_per_category,
    "seller_concentration": sellers.revenue_concentration,
    "seller_scorecard": sellers.scorecard,
    "cohort_retention": buyers.cohort_retention,
    "rfm_scores": buyers.rfm_scores,
    "delivery_times": delivery.times_by_route,
    "score_by_delay": delivery.score_by_delay,
    "fulfilment_funnel": delivery.fulfilment_funnel,
    "daily_backlog": delivery.daily_backlog,
    "bought_together": baskets.bought_together,
    "copurchase_groups": baskets.copurchase_groups,
    "copurchase_rank": baskets.copurchase_rank,
    "category_sets": baskets.frequent_category_sets,
    "order_value_quantiles": sketches.order_value_quantiles,
    "best_selling_products": sketches.best_selling_products,
}
DATASETS = {
    "items": datasets.publish_item_dataset,
    "orders": datasets.publish_order_dataset,
    "revenue_cube": revenue.publish_revenue_cube,
    "distinct_counts": sketches.publish_distinct_counts,
    "buyer_segments": segments.cluster_buyers,
}
MODELS = {
    "low_review": predictions.predict_low_review,
    "delivery_days": predictions.predict_delivery_days,
    "item_freight": predictions.predict_item_freight,
    "daily_orders": forecast.forecast_daily_orders,
    "recommendations": recommendations.recommend_products,
}
STREAMS = {
    job.name: job
    for job in (
        loads.LOAD_ORDERS,
        loads.MAINTAIN_FACT,
        loads.INGEST_ITEM_UPLOADS,
        monitors.MONITOR_REVENUE,
        monitors.MONITOR_ORDERS,
        monitors.MONITOR_REVIEWS,
        alerts.ALERT_OVERDUE,
    )
}


def _read_extracts(spark: SparkSession, args: Arguments) -> Extracts:
    if args.format == "csv":
        return read_csv_folder(spark, args.input)
    return Extracts.from_parquet(spark, args.input)


def _output_warehouse(warehouse: Warehouse, args: Arguments) -> Warehouse:
    return Warehouse(warehouse.spark, args.output)


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Insert what is new in the extracts into the five star tables, and publish them together."""
    spark = warehouse.spark
    strict = args.mode == "strict"
    if args.format == "csv":
        return load.load_csv_folder(
            spark, args.input, warehouse.location, strict=strict
        )
    load.load_star(Extracts.from_parquet(spark, args.input), warehouse, strict=strict)
    return audit.build_last_load_report(warehouse)


def _update(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Apply the extracts to the key maps, the address history or a quarantine."""
    return EXTRACT_JOBS[args.name](_read_extracts(warehouse.spark, args), warehouse)


def _merge(warehouse: Warehouse, args: Arguments) -> None:
    """Merge an increment: Parquet extracts whose row_pos continues, or for the star CSV files."""
    if args.format == "parquet":
        MERGES[args.name](Extracts.from_parquet(warehouse.spark, args.input), warehouse)
    elif args.name == "star":
        incremental.merge_csv_increment(args.input, warehouse)
    else:
        raise MartletError("only the whole star can be merged from CSV files")


def _rekey(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace the copy of the fact that carries the surrogate keys."""
    return surrogate_keys.publish_keyed_fact(Star.stored(warehouse), warehouse)


def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Insert what a relational database lacks of the star into its five tables."""
    options = json.loads(args.options.read_text()) if args.options else {}
    load.load_database(
        Star.stored(warehouse), Database(args.url, options, args.connections)
    )


def _inspect(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store a report on the extracts themselves."""
    report = EXTRACT_REPORTS[args.name](_read_extracts(warehouse.spark, args))
    return warehouse.publish(args.name, report)


def _uploads(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Validate the uploaded CSV files, or ingest the reviews among them."""
    return UPLOAD_JOBS[args.name](read_uploads(warehouse.spark, args.input), warehouse)


def _questions(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Answer the eleven business questions and store the answers."""
    answers = questions.answer_questions(warehouse, _output_warehouse(warehouse, args))
    return answers.orderBy("question_no", "position")


def _dashboard(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Refresh the datasets of a dashboard."""
    dashboard = dashboards.DASHBOARDS[args.name]
    return dashboards.refresh_dashboard(
        dashboard, warehouse, _output_warehouse(warehouse, args)
    )


def _analyze(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store an analysis of the star."""
    return _output_warehouse(warehouse, args).publish(
        args.name, ANALYSES[args.name](Star.stored(warehouse))
    )


def _publish(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace a dataset that is derived from the star."""
    return DATASETS[args.name](
        Star.stored(warehouse), _output_warehouse(warehouse, args)
    )


def _model(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Learn from the purchases before a cutoff day, and predict from that day on."""
    return MODELS[args.name](
        Star.stored(warehouse), _output_warehouse(warehouse, args), args.cutoff
    )


def _score(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Predict the orders that have no prediction yet, with the models stored in the output."""
    return scoring.score_new_orders(
        Star.stored(warehouse), _output_warehouse(warehouse, args), args.since
    )


def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a Spark SQL query over the star tables."""
    return evaluation.run_sql(warehouse.spark, Star.stored(warehouse), args.query)


def _evaluate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Mark candidate queries against the answers to the business questions."""
    candidates = evaluation.read_candidates(warehouse.spark, args.candidates)
    return evaluation.evaluate_candidates(
        warehouse.spark, Star.stored(warehouse), candidates
    )


def _stream(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Let a streaming job catch up with a landing folder, or keep following it."""
    job = STREAMS[args.name]
    landing = Landing(warehouse.spark, args.landing)
    if args.history:
        backfill(job, args.history, landing, warehouse)
    if args.every:
        job.follow(landing, warehouse, args.every)
    else:
        job.catch_up(landing, warehouse)
    return job.report(warehouse.snapshot())


def _show(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Print a published table, or list all tables with the Parquet folders that hold them."""
    if args.table:
        return warehouse.read(args.table)
    for name, table in warehouse.snapshot().tables.items():
        print(name, *table.all_folders, sep="\n  ")
    return None


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite the tables that have grown by additions, and list the folders no longer needed."""
    for folder in compact_warehouse(warehouse.spark, warehouse.location):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martlet", description="A marketplace data mart on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, names: Sequence[str] = ()) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if names:
            sub.add_argument("name", choices=list(names))
        sub.add_argument(
            "--warehouse", required=True, help="the location of the warehouse"
        )
        sub.add_argument(
            "--show", type=int, default=200, metavar="N", help="result rows to print"
        )
        return sub

    load_command = command(_load)
    load_command.add_argument("--mode", choices=["strict", "lenient"], default="strict")
    for sub in (
        load_command,
        command(_update, EXTRACT_JOBS),
        command(_inspect, EXTRACT_REPORTS),
    ):
        sub.add_argument("--input", required=True, help="the folder of the extracts")
        sub.add_argument("--format", choices=["csv", "parquet"], default="csv")
    merge_command = command(_merge, MERGES)
    merge_command.add_argument("--input", required=True, help="the increment's folder")
    merge_command.add_argument(
        "--format", choices=["csv", "parquet"], default="parquet"
    )
    command(_uploads, UPLOAD_JOBS).add_argument(
        "--input", required=True, help="the folder of raw_csv_files.parquet"
    )

    reporting = [
        command(_questions),
        command(_dashboard, dashboards.DASHBOARDS),
        command(_analyze, ANALYSES),
        command(_publish, DATASETS),
        model_command := command(_model, MODELS),
        score_command := command(_score),
    ]
    for sub in reporting:
        sub.add_argument(
            "--output", required=True, help="the location to publish the results in"
        )
    model_command.add_argument("--cutoff", required=True, type=date.fromisoformat)
    score_command.add_argument("--since", required=True, type=date.fromisoformat)

    command(_sql).add_argument("query")
    command(_evaluate).add_argument(
        "candidates", help="a Parquet table or a .json list of them"
    )
    stream_command = command(_stream, STREAMS)
    stream_command.add_argument(
        "--landing", required=True, help="the folder that files arrive in"
    )
    stream_command.add_argument(
        "--every", metavar="INTERVAL", help="such as '5 minutes'"
    )
    stream_command.add_argument(
        "--history", help="Parquet extracts to start a new landing with"
    )

    export_command = command(_export)
    export_command.add_argument(
        "--url", required=True, help="the JDBC URL of the database"
    )
    export_command.add_argument(
        "--options", type=Path, help="a JSON file of Spark JDBC options"
    )
    export_command.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    command(_rekey)
    command(_show).add_argument("table", nargs="?")
    command(_compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 after saying why the job could not be done."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("martlet").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        result = args.run(Warehouse(spark, args.warehouse), args)
    except MartletError as error:
        print(f"martlet: {error}", file=sys.stderr)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=60)
    return 0
