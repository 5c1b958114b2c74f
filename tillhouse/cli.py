"""The command line: run the pipeline, serve from it, look after its tables, or run one job on a dataset."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.events import FEEDS, TRANSACTIONS
from tillhouse.jobs import BRONZE_STREAMS, BUS_STREAMS, REPORTS, discover_dataset_jobs
from tillhouse.plans import erasure, history, layers, publishing, serving
from tillhouse.plans.archive import archive_dates
from tillhouse.plans.corrections import CORRECTED_TRANSACTIONS, initialize_merge_target
from tillhouse.plans.gold import ENRICHED
from tillhouse.session import build_session
from tillhouse.sources import bus
from tillhouse.sources.datasets import read_history, read_table, stream_table
from tillhouse.storage import catalog, compaction
from tillhouse.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from tillhouse.streaming import corrections, metrics, pipeline
from tillhouse.streaming.repair import replay_quarantine
from tillhouse.streaming.runner import Schedule, await_streams

Command = Callable[[argparse.Namespace], DataFrame | None]

_FEEDS = {feed.name: feed for feed in FEEDS}
_RECORD_PROGRESS_SECONDS = 60


def load(args: argparse.Namespace) -> None:
    """Start a lakehouse from the history in a dataset. The run command then adds the bus to it."""
    lake = _get_lakehouse(args)
    layers.set_up_lakehouse(lake, read_history(lake.spark, args.data_dir))
    layers.publish_views(lake)


def run(args: argparse.Namespace) -> None:
    """Take the bus through bronze, silver and gold: what is waiting now, or all the time with --every."""
    lake = _get_lakehouse(args)
    messages = _read_messages(args)
    with metrics.ProgressRecorder(lake) as recorder:
        if args.every is None:
            pipeline.process_backlog(lake, messages, after_batch=recorder.after_batch)
            return
        queries = pipeline.start(
            lake, messages, args.every, after_batch=recorder.after_batch
        )
        try:
            while not lake.spark.streams.awaitAnyTermination(_RECORD_PROGRESS_SECONDS):
                recorder.save()
        finally:
            for query in queries:
                query.stop()


def follow(args: argparse.Namespace) -> DataFrame:
    """Run one more stream on the bronze tables, from their first rows on."""
    lake = _get_lakehouse(args)
    stream = BRONZE_STREAMS[args.name]
    sources = {feed: lake.table(BRONZE, feed.name) for feed in FEEDS}
    target = lake.table(*stream.table)
    if not target.is_written() and not all(
        source.has_all_versions() for source in sources.values()
    ):
        raise ValueError(
            "Old versions of bronze have been cleared away, so a new stream would miss their rows"
        )
    bronze = {
        feed: source.stream(with_rewrites=True) for feed, source in sources.items()
    }
    await_streams(stream.start(lake, bronze, schedule=Schedule(args.every)))
    return stream.view(target.read())


def watch(args: argparse.Namespace) -> DataFrame:
    """Run one more stream on the bus. The source must give envelopes, which JSON lines lack."""
    lake = _get_lakehouse(args)
    stream = BUS_STREAMS[args.name]
    await_streams(
        stream.start(lake, _read_messages(args), schedule=Schedule(args.every))
    )
    return stream.view(lake.table(*stream.table).read())


def correct(args: argparse.Namespace) -> None:
    """Merge a dataset's corrections into a copy of bronze transactions, which the first run takes."""
    lake = _get_lakehouse(args)
    updates = stream_table(lake.spark, args.data_dir, "transaction_updates")
    transactions = lake.table(BRONZE, TRANSACTIONS.name).read().to(updates.schema)
    initialize_merge_target(
        lake.table(*CORRECTED_TRANSACTIONS), transactions, args.buckets
    )
    await_streams(corrections.start(lake, updates, Schedule(args.every)))


def publish(args: argparse.Namespace) -> None:
    """Send a dataset's outbox to a landing folder or a topic, one JSON message per record."""
    outbox = read_table(_get_session(args), args.data_dir, "outbox_records")
    publishing.SINKS[args.sink](outbox, args.target, **dict(args.option))


def status(args: argparse.Namespace) -> DataFrame:
    """Throughput, batch duration, backlog and state size of each stream, as last recorded."""
    return metrics.build_stream_report(_get_lakehouse(args))


def show(args: argparse.Namespace) -> DataFrame:
    """The rows of any table."""
    return _get_lakehouse(args).table(args.layer, args.table).read()


def rollup(args: argparse.Namespace) -> DataFrame:
    """One summary row per customer from the gold table."""
    return serving.aggregate_by_customer(_read_gold(args))


def customer(args: argparse.Namespace) -> DataFrame:
    """All gold rows of one customer."""
    return serving.filter_by_customer(_read_gold(args), args.customer_id)


def dates(args: argparse.Namespace) -> DataFrame:
    """The bronze rows of a feed in a range of business dates."""
    return (
        _get_lakehouse(args).table(BRONZE, args.feed).read_days(args.first, args.last)
    )


def export(args: argparse.Namespace) -> None:
    """Write the gold table to a new folder as JSON lines."""
    serving.export_documents(_read_gold(args), args.folder)


def report(args: argparse.Namespace) -> DataFrame:
    """Compute one report from the bronze tables."""
    return REPORTS[args.name](layers.read_bronze(_get_lakehouse(args)))


def verify(args: argparse.Namespace) -> DataFrame:
    """The days on which a silver table differs from bronze. Let the streams catch up first."""
    lake = _get_lakehouse(args)
    stored, source = (lake.table(layer, args.feed).read() for layer in (SILVER, BRONZE))
    return history.find_stale_days(stored, _FEEDS[args.feed], source)


def backfill(args: argparse.Namespace) -> None:
    """Rebuild a range of days of a silver table, and of gold, from bronze. Stop the streams first."""
    pipeline.backfill(_get_lakehouse(args), _FEEDS[args.feed], args.first, args.last)


def compact(args: argparse.Namespace) -> None:
    """Rewrite a table's small files into fewer. Stop the stream that writes it first."""
    table = _get_lakehouse(args).table(args.layer, args.table)
    compaction.compact(table)
    catalog.register(table)


def repair(args: argparse.Namespace) -> None:
    """Move the quarantined messages that can be repaired to the accepted events. Stop that stream first."""
    replay_quarantine(_get_lakehouse(args))


def archive(args: argparse.Namespace) -> None:
    """Move a range of business dates from a bronze table to its archive. Stop the streams first."""
    archive_dates(_get_lakehouse(args), _FEEDS[args.feed], args.first, args.last)


def erase(args: argparse.Namespace) -> DataFrame:
    """Erase customers from the seven tables and print the old folders that must still be expired. Stop the streams."""
    lake = _get_lakehouse(args)
    tables = {name: lake.table(*name) for name in layers.MEDALLION_TABLES}
    counts = erasure.erase(tables, args.customer_ids)
    for table in tables.values():
        for path in table.superseded(before=datetime.now(UTC)):
            print(path)
    return counts


def profile(args: argparse.Namespace) -> DataFrame:
    """The rows, nulls and distinct values of each column of any table."""
    return layers.profile_columns(show(args))


def superseded(args: argparse.Namespace) -> None:
    """Print the folders that a table no longer uses, one per line. Nothing is removed."""
    table = _get_lakehouse(args).table(args.layer, args.table)
    for path in table.superseded(
        before=datetime.now(UTC) - timedelta(hours=args.hours)
    ):
        print(path)


def find_table(args: argparse.Namespace) -> DataFrame:
    """The schemas in the catalog that hold a table of this name."""
    spark = _get_session(args)
    return layers.list_catalog_entries(spark, catalog.find_tables(spark, args.table))


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a dataset."""
    for name, function in discover_dataset_jobs().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def job(args: argparse.Namespace) -> DataFrame:
    """Run one job on a dataset, in a scratch lakehouse."""
    return discover_dataset_jobs()[args.name](_get_session(args), args.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.command(args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    def argument(name: str, **details: object) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(name, **details)
        return holder

    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "KEY=VALUE"}
    settings = argument("--conf", help="a Spark setting", **pairs)
    lake = (
        argument("--root", required=True, help="the lakehouse's folder"),
        argument(
            "--schema-prefix",
            default="",
            help="put before the layers' names in the catalog",
        ),
    )
    options = argument("--option", help="an option of Spark's source or sink", **pairs)
    source = (
        argument("source", choices=bus.SOURCES),
        argument("input", help="a folder or topic"),
        options,
    )
    sink = (
        argument("sink", choices=publishing.SINKS),
        argument("target", help="a folder or topic"),
        options,
    )
    every = argument(
        "--every",
        help='keep running, with a micro-batch this often, such as "5 minutes"',
    )
    output = argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    dataset = argument("data_dir", help="the dataset's folder")
    feed = argument("feed", choices=_FEEDS)
    days = argument("first", type=date.fromisoformat), argument(
        "last", type=date.fromisoformat
    )
    table = argument("layer"), argument("table")

    arguments: dict[Command, Sequence[argparse.ArgumentParser]] = {
        load: (*lake, dataset),
        run: (*lake, *source, every),
        follow: (*lake, argument("name", choices=BRONZE_STREAMS), every, output),
        watch: (*lake, argument("name", choices=BUS_STREAMS), *source, every, output),
        correct: (
            *lake,
            dataset,
            every,
            argument("--buckets", type=int, help="partitions of a new copy"),
        ),
        publish: (dataset, *sink),
        status: (*lake, output),
        show: (*lake, *table, output),
        rollup: (*lake, output),
        customer: (*lake, argument("customer_id", type=int), output),
        dates: (*lake, feed, *days, output),
        export: (*lake, argument("folder")),
        report: (*lake, argument("name", choices=REPORTS), output),
        verify: (*lake, feed, output),
        backfill: (*lake, feed, *days),
        compact: (*lake, *table),
        repair: lake,
        archive: (*lake, feed, *days),
        erase: (*lake, argument("customer_ids", type=int, nargs="+"), output),
        profile: (*lake, *table, output),
        superseded: (
            *lake,
            *table,
            argument("--hours", type=float, default=168, help="unused for this long"),
        ),
        find_table: (argument("table"), output),
        jobs: (),
        job: (
            argument("name", choices=discover_dataset_jobs(), metavar="name"),
            dataset,
            output,
        ),
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, own in arguments.items():
        name, text = command.__name__.replace("_", "-"), command.__doc__
        commands.add_parser(
            name, help=text, description=text, parents=[settings, *own]
        ).set_defaults(command=command)
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(args.conf))


def _get_lakehouse(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(_get_session(args), args.root, args.schema_prefix)


def _read_messages(args: argparse.Namespace) -> DataFrame:
    return bus.SOURCES[args.source](_get_session(args), args.input, **dict(args.option))


def _read_gold(args: argparse.Namespace) -> DataFrame:
    return _get_lakehouse(args).table(GOLD, ENRICHED).read()
