"""The command line: one subcommand for each job that is run by hand or by a scheduler."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.functions.dates import resolve_run_date
from riskvane.operators.decisions import get_latest_decisions, sort_by_month_desc
from riskvane.plans import build, config, ingest, layers, quality, watchlists
from riskvane.queries.catalog import get_all_queries
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.session import build_session
from riskvane.sources.config_files import INDICATOR_FORMAT, TICKER_FORMAT, read_lines
from riskvane.sources.provider import HttpProvider
from riskvane.sources.tables import read_feeds
from riskvane.storage import relations
from riskvane.storage.store import Store
from riskvane.streaming.jobs import JOB_INPUTS, start_job
from riskvane.streaming.runner import await_all

API_KEY_VARIABLE = "RISKVANE_API_KEY"
_MAX_DISPLAY_ROWS = 100
_RULES_HELP = 'changes to the standard method as JSON, such as {"band": 5}'


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store, prefix=args.prefix)
    if args.observations:
        store.adopt(relations.OBSERVATIONS, args.observations)
    if args.prices:
        store.adopt(relations.MARKET_PRICES, args.prices)
    return store


def _read_responses(store: Store, args: argparse.Namespace) -> DataFrame:
    if args.replies:
        return read_feeds(store.spark, "provider_responses", *args.replies)
    return store.read(relations.PROVIDER_RESPONSES)


def _load_config(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the indicator and ticker lists from CSV files."""
    store = _open_store(spark, args)
    config.load_indicator_config(
        store, read_lines(spark, args.indicators, INDICATOR_FORMAT)
    )
    config.load_ticker_config(store, read_lines(spark, args.tickers, TICKER_FORMAT))
    _show(
        store.read(relations.REJECTED_INDICATOR_LINES).union(
            store.read(relations.REJECTED_TICKER_LINES)
        )
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the provider for every active series that has not landed yet, and store its replies."""
    provider = HttpProvider(args.url, os.environ.get(API_KEY_VARIABLE, ""))
    store = _open_store(spark, args)
    replies = ingest.land_responses(
        store,
        provider,
        args.as_of,
        connections=args.connections,
        retry_failed=args.retry_failed,
        rules=args.rules,
    )
    _show(replies.groupBy("http_status").count())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the raw observations with those in the provider's replies."""
    store = _open_store(spark, args)
    ingest.run_full_refresh(
        store, _read_responses(store, args), args.as_of, rules=args.rules
    )
    _show(store.read(relations.LOAD_AUDIT).groupBy("status").count())


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish all layers from the raw tables."""
    _show(
        get_latest_decisions(
            layers.publish_layers(
                _open_store(spark, args), args.as_of, rules=args.rules
            )
        )
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the standing data checks on what was last published; the exit status is 1 if one fails."""
    report, passed = quality.check_layers(
        layers.register_published_models(_open_store(spark, args)).store
    )
    _show(report)
    return 0 if passed else 1


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the published models and the meaning of their columns, without changing anything."""
    publication = layers.register_published_models(_open_store(spark, args))
    _show(quality.audit_publication(publication))
    _show(quality.data_dictionary(publication.store).drop("relation_description"))


def _latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest stored decisions."""
    _show(
        get_latest_decisions(
            _open_store(spark, args).read(relations.MONTHLY_DECISIONS), args.count
        )
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the lists, ingest replies, publish and check; the exit status is 1 if a check fails."""
    store = _open_store(spark, args)
    indicators = read_lines(spark, args.indicators, INDICATOR_FORMAT)
    lines = indicators.union(read_lines(spark, args.tickers, TICKER_FORMAT))
    result = build.initial_build(
        store, lines, _read_responses(store, args), args.as_of, rules=args.rules
    )
    _show(get_latest_decisions(result.decisions))
    return 0 if result.quality.passed else 1


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest replies, publish again and show how the decisions moved."""
    store = _open_store(spark, args)
    _show(
        sort_by_month_desc(
            build.monthly_update(
                store, _read_responses(store, args), args.as_of, rules=args.rules
            )
        )
    )


def _watchlists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the decisions of all watchlists and show the new regime alerts."""
    store = _open_store(spark, args)
    members = read_feeds(spark, "watchlist_members", *args.members)
    watchlists.publish_watchlist_decisions(store, members, args.as_of, rules=args.rules)
    _show(sort_by_month_desc(watchlists.raise_regime_alerts(store)))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    await_all(
        start_job(
            args.job,
            args.input,
            _open_store(spark, args),
            args.as_of,
            every=args.every,
            rules=args.rules,
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    query = get_all_queries()[args.name]
    store = args.store and Store(spark, args.store, prefix=args.prefix)
    given = {"as_of": args.as_of, "store": store, "rules": args.rules}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    rows = query(spark, args.data, **options)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _rules(text: str) -> Rules:
    return Rules(**json.loads(text))


def _build_store_parser(as_of: date | None) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--store", required=True, help="shared folder that holds the tables"
    )
    options.add_argument(
        "--prefix", default="", help="put before each layer's name in the catalog"
    )
    options.add_argument(
        "--observations",
        help="Parquet files to use as raw observations until the first ingest",
    )
    options.add_argument("--prices", help="Parquet files to use as raw prices")
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=as_of,
        help="run date; today by default",
    )
    options.add_argument(
        "--rules", type=_rules, default=DEFAULT_RULES, help=_RULES_HELP
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskvane", description="Monthly risk regimes from economic series."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    store = _build_store_parser(resolve_run_date())
    lists = argparse.ArgumentParser(add_help=False)
    lists.add_argument(
        "--indicators",
        required=True,
        help="CSV file, folder or glob of the indicator list",
    )
    lists.add_argument(
        "--tickers", required=True, help="CSV file, folder or glob of the ticker list"
    )
    replies = argparse.ArgumentParser(add_help=False)
    replies.add_argument(
        "--replies",
        nargs="+",
        help="Parquet files of replies; by default those last fetched",
    )

    command(_load_config, store, lists)
    fetch = command(_fetch, store)
    fetch.add_argument(
        "--url",
        required=True,
        help="with {series}, {start}, {end} and, if needed, {api_key}",
    )
    fetch.add_argument(
        "--connections", type=int, default=8, help="most requests open at a time"
    )
    fetch.add_argument(
        "--retry-failed",
        action="store_true",
        help="ask again for series that only met outages",
    )
    command(_ingest, store, replies)
    command(_publish, store)
    command(_check, store)
    command(_describe, store)
    command(_latest, store).add_argument("--count", type=int, default=3)
    command(_build, store, lists, replies)
    command(_update, store, replies)
    command(_watchlists, store).add_argument(
        "--members", nargs="+", required=True, help="Parquet files"
    )
    stream = command(_stream, _build_store_parser(as_of=None))
    stream.add_argument("job", choices=JOB_INPUTS)
    stream.add_argument(
        "--input", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="run date, if not the query's default"
    )
    query.add_argument("--rules", type=_rules, help=_RULES_HELP)
    query.add_argument(
        "--store",
        help="shared folder in which to keep the tables that the query writes",
    )
    query.add_argument(
        "--prefix", default="", help="put before each layer's name in the catalog"
    )
    query.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskvane").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
