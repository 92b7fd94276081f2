"""Clickstream analytics for online shops: load events, build the warehouse, fit models, read reports."""

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators import clusters, forest, kmeans
from shoptrail.operators.als import AlsSettings
from shoptrail.operators.slicing import CUSTOMER_FILTERS, PRODUCT_FILTERS, Selection
from shoptrail.plans import build, ingest, models, refresh
from shoptrail.plans.dashboard import Dashboard
from shoptrail.plans.followers import DOWNSTREAM_TABLES
from shoptrail.plans.incremental import IncrementalSilver
from shoptrail.plans.inferred_load import InferredTable
from shoptrail.plans.questions import run_query
from shoptrail.queries.catalog import ANALYSES
from shoptrail.session import build_session
from shoptrail.settings import MAX_EVENTS_PER_USER, SEED, Settings
from shoptrail.sources import csv_exports, schemas
from shoptrail.sources.warehouse import TABLES, Warehouse
from shoptrail.streaming import bots, carts, feed, loading
from shoptrail.streaming.runner import read_parquet_stream

Args = argparse.Namespace
Result = DataFrame | Mapping[str, DataFrame] | str

_FILTERS = PRODUCT_FILTERS + CUSTOMER_FILTERS

# The jobs on the live feed, by the table that each keeps.
_STREAMING_JOBS: dict[
    str, Callable[[DataFrame, Warehouse, str | None], StreamingQuery]
] = {
    "live_events": feed.clean_feed,
    "hourly_funnel": feed.hourly_funnel,
    "feed_quality": feed.quality_monitor,
    "cart_outcomes": carts.cart_conversion,
    "cluster_revenue": lambda deliveries, warehouse, interval: feed.cluster_revenue(
        deliveries, warehouse.read("customer_segmentation"), warehouse, interval
    ),
    "bot_alerts": lambda deliveries, warehouse, interval: bots.bot_alerts(
        deliveries, ingest.bronze_events(warehouse), warehouse, interval
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    args.spark = spark or build_session(f"shoptrail {args.command}")
    try:
        result = args.run(args)
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    _print_result(result, args.rows)
    return 0


def _load(args: Args) -> Result:
    """Append CSV exports to the bronze table."""
    return f"bronze holds {ingest.load_files(_warehouse(args), args.files)} rows"


def _load_new(args: Args) -> Result:
    """Load the exports of a folder that have not been loaded yet."""
    return (
        f"loaded {len(ingest.load_new_files(_warehouse(args), args.folder))} new files"
    )


def _load_inferred(args: Args) -> Result:
    """Append CSV files to a table whose columns and types the first file fixes."""
    return f"{args.table} holds {InferredTable(_warehouse(args), args.table).load(args.files)} rows"


def _check_csv(args: Args) -> Result:
    """List the columns of CSV exports whose values do not fit the declared type."""
    return csv_exports.infer_schemas(
        csv_exports.read_lines(args.spark, args.files)
    ).filter("NOT fits")


def _build(args: Args) -> Result:
    """Rebuild and test the silver and gold tables."""
    warehouse = _warehouse(args)
    bronze = (
        _events(args, args.bronze) if args.bronze else warehouse.read(ingest.BRONZE)
    )
    return build.build_warehouse(warehouse, bronze, _settings(args))


def _from_csv(args: Args) -> Result:
    """Load a folder's new exports, rebuild the warehouse and report daily activity."""
    return refresh.csv_to_warehouse(_warehouse(args), args.folder, _settings(args))


def _segment(args: Args) -> Result:
    """Score and cluster the buyers."""
    warehouse = _warehouse(args)
    features = warehouse.read("customer_features")
    return models.segment_customers(
        warehouse, features, k=args.clusters, starts=args.starts, seed=args.seed
    ).rows


def _study(args: Args) -> Result:
    """Try several numbers of clusters, then publish and explain the best."""
    warehouse = _warehouse(args)
    options = {
        "ks": args.clusters,
        "starts": args.starts,
        "trees": args.trees,
        "seed": args.seed,
    }
    models.tune_segmentation(warehouse, warehouse.read("customer_features"), **options)
    return {
        name: warehouse.read(name)
        for name in ("cluster_count_sweep", "segment_explanation")
    }


def _explain(args: Args) -> Result:
    """Measure how much each feature matters to each cluster."""
    warehouse = _warehouse(args)
    labels = models.to_cluster_labels(warehouse.read("customer_segmentation"))
    features = warehouse.read("customer_features")
    return models.explain_segments(
        warehouse, features, labels, trees=args.trees, seed=args.seed
    ).rows


def _recommend(args: Args) -> Result:
    """Train the recommender and publish ten unseen products per user."""
    warehouse = _warehouse(args)
    events = warehouse.read("silver_events")
    products = warehouse.read("dim_product")
    samples = {"users": args.users, "evaluated_users": args.evaluate}
    return models.recommend_products(
        warehouse, events, products, _als_settings(args), **samples
    ).rows


def _tune(args: Args) -> Result:
    """Test every combination of the given recommender settings on the last days, and publish the best."""
    warehouse = _warehouse(args)
    events = warehouse.read("silver_events")
    products = warehouse.read("dim_product")
    grid = [
        AlsSettings(*values, args.seed)
        for values in product(args.factors, args.regularization, args.iterations)
    ]
    return models.tune_recommender(
        warehouse, events, products, args.first_test_day, grid
    ).rows.orderBy("setting_no")


def _refresh(args: Args) -> Result:
    """Append new events, rebuild and test all tables, and refit segments and recommendations."""
    loads = {name: _events(args, path) for name, path in args.events}
    return refresh.refresh(
        _warehouse(args),
        _settings(args),
        loads,
        k=args.clusters,
        als=_als_settings(args),
    )


def _compact(args: Args) -> Result:
    """Rewrite the partitions of a table that merges have changed, and list the folders that are still in use."""
    table = _warehouse(args).table(args.table)
    table.compact()
    return "\n".join(table.folders())


def _merge(args: Args) -> Result:
    """Merge one batch of events into an incrementally kept warehouse, and report the restated days."""
    silver = IncrementalSilver(_warehouse(args), _settings(args), args.follow)
    return (
        silver.backfill(args.name, _events(args, args.events))
        .filter("rewritten")
        .orderBy("event_date")
    )


def _watch_csv(args: Args) -> Result:
    """Stream the CSV exports that land in a folder into the bronze table."""
    return _await_query(
        loading.ingest_csv(
            args.folder, _warehouse(args), args.interval, args.files_per_batch
        )
    )


def _watch_events(args: Args) -> Result:
    """Stream Parquet files of raw events into an incrementally kept warehouse."""
    events = read_parquet_stream(
        args.spark, args.folder, schemas.EVENT, args.files_per_batch
    )
    return _await_query(
        loading.maintain_tables(
            events, _warehouse(args), _settings(args), args.follow, args.interval
        )
    )


def _watch_feed(args: Args) -> Result:
    """Keep a table current from Parquet files of the live feed."""
    deliveries = read_parquet_stream(
        args.spark, args.folder, schemas.DELIVERY, args.files_per_batch
    )
    return _await_query(
        _STREAMING_JOBS[args.table](deliveries, _warehouse(args), args.interval)
    )


def _page(args: Args) -> Result:
    """Show a page of the dashboard. Filters apply to choices, overview and segments."""
    show = getattr(Dashboard(_warehouse(args)), args.name)
    selection = Selection(**{name: getattr(args, name) for name in _FILTERS})
    return (
        show(selection) if args.name in ("choices", "overview", "segments") else show()
    )


def _user(args: Args) -> Result:
    """Show one user's recommendations and segment."""
    return Dashboard(_warehouse(args)).recommendations(args.user_id)


def _sql(args: Args) -> Result:
    """Answer a Spark SQL question on the stored tables."""
    return run_query(_warehouse(args), args.question, dict(args.set))


def _analyse(args: Args) -> Result:
    """Run a ready-made analysis on a folder of input tables."""
    result = ANALYSES[args.name](args.spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return f"written to {args.output}"


def _warehouse(args: Args) -> Warehouse:
    return Warehouse(args.spark, args.warehouse)


def _settings(args: Args) -> Settings:
    return Settings(args.first_day, args.last_day, args.max_events)


def _als_settings(args: Args) -> AlsSettings:
    return AlsSettings(args.factors, args.regularization, args.iterations, args.seed)


def _await_query(query: StreamingQuery) -> Result:
    query.awaitTermination()
    return "caught up"


def _events(args: Args, path: str) -> DataFrame:
    return args.spark.read.schema(schemas.to_ddl(schemas.EVENT)).parquet(path)


def _print_result(result: Result, rows: int) -> None:
    if isinstance(result, str):
        print(result)
    elif isinstance(result, DataFrame):
        result.show(rows, truncate=60)
    else:
        for title, panel in result.items():
            print(title)
            _print_result(panel, rows)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_als_options(
    command: argparse.ArgumentParser, *, several: bool = False
) -> None:
    defaults = AlsSettings()
    for name, default, meaning in (
        ("--factors", defaults.rank, "length of the taste vectors"),
        ("--regularization", defaults.regularization, "weight of their squared length"),
        ("--iterations", defaults.iterations, "of alternating least squares"),
    ):
        values = (
            {"nargs": "+", "default": [default]} if several else {"default": default}
        )
        command.add_argument(name, type=type(default), help=meaning, **values)


def _build_parser() -> argparse.ArgumentParser:
    stored, period, following, watching, seeded = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument("warehouse", help="location of the warehouse")
    period.add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="start of the calendar",
    )
    period.add_argument(
        "--last-day",
        type=date.fromisoformat,
        required=True,
        help="its end; recency is measured to it",
    )
    period.add_argument(
        "--max-events", type=int, default=MAX_EVENTS_PER_USER, help="the bot limit"
    )
    seeded.add_argument("--seed", type=int, default=SEED)
    following.add_argument(
        "--follow",
        nargs="+",
        choices=DOWNSTREAM_TABLES,
        default=[],
        help="gold tables to keep in step",
    )
    watching.add_argument("folder", help="folder in which files arrive")
    watching.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    watching.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[Args], Result], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--rows", type=int, default=40, help="most rows to print per table"
        )
        added.set_defaults(run=run)
        return added

    command(_load, stored).add_argument("files", nargs="+")
    command(_load_new, stored).add_argument("folder")
    command(_check_csv).add_argument("files", nargs="+", help="files or folders")
    command(_build, stored, period).add_argument(
        "--bronze", help="Parquet events to use instead of the bronze table"
    )
    command(_from_csv, stored, period).add_argument("folder")
    command(_compact, stored).add_argument("table", choices=TABLES, metavar="table")

    inferred = command(_load_inferred, stored)
    inferred.add_argument("table", help="name of the table, which is created if absent")
    inferred.add_argument("files", nargs="+", help="files or folders")

    segment, study, explain = (
        command(run, stored, seeded) for run in (_segment, _study, _explain)
    )
    full_refresh = command(_refresh, stored, period, seeded)
    for clustering in (segment, full_refresh):
        clustering.add_argument(
            "--clusters", type=int, default=len(clusters.CLUSTER_NAMES)
        )
    study.add_argument(
        "--clusters",
        type=int,
        nargs="+",
        default=clusters.SWEPT_COUNTS,
        help="the numbers to try",
    )
    for clustering in (segment, study):
        clustering.add_argument(
            "--starts",
            type=int,
            default=kmeans.STARTS,
            help="of k-means; the best is kept",
        )
    for explaining in (explain, study):
        explaining.add_argument(
            "--trees",
            type=int,
            default=forest.NUM_TREES,
            help="in the explaining forest",
        )

    tune = command(_tune, stored, seeded)
    tune.add_argument(
        "--first-test-day",
        type=date.fromisoformat,
        required=True,
        help="earlier days are trained on",
    )
    _add_als_options(tune, several=True)

    recommend = command(_recommend, stored, seeded)
    _add_als_options(recommend)
    recommend.add_argument(
        "--users", type=int, help="publish for a random sample of this size only"
    )
    recommend.add_argument(
        "--evaluate",
        type=int,
        help="measure the fit on a random sample of this size only",
    )

    _add_als_options(full_refresh)
    full_refresh.add_argument(
        "--events",
        nargs="+",
        type=_assignment,
        default=[],
        metavar="NAME=PATH",
        help="Parquet events to append once",
    )

    merge = command(_merge, stored, period, following)
    merge.add_argument("name", help="name of the batch; a name is merged only once")
    merge.add_argument("events", help="Parquet file or folder of raw events")

    command(_watch_csv, stored, watching)
    command(_watch_events, stored, watching, period, following)
    command(_watch_feed, stored, watching).add_argument(
        "table", choices=_STREAMING_JOBS
    )

    page = command(_page, stored)
    page.add_argument(
        "name", choices=["home", "choices", "overview", "segments", "users", "summary"]
    )
    for name in _FILTERS:
        page.add_argument(f"--{name.replace('_', '-')}")

    command(_user, stored).add_argument("user_id", type=int)

    sql = command(_sql, stored)
    sql.add_argument("question")
    sql.add_argument(
        "--set",
        nargs="+",
        type=_assignment,
        default=[],
        metavar="NAME=VALUE",
        help="values for :NAME",
    )

    analyse = command(_analyse)
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of %(choices)s"
    )
    analyse.add_argument("data_dir")
    analyse.add_argument("--output", help="new Parquet folder to write the result to")
    return parser
