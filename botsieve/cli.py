"""Command-line interface. Cluster settings, such as master and packages, come from spark-submit."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve import schemas
from botsieve.jobs import logs as log_jobs
from botsieve.operators.hashes import ORIGINS
from botsieve.plans.catalog import all_queries
from botsieve.rules import PRESETS, Rule
from botsieve.session import build_session
from botsieve.sources import external, topic
from botsieve.sources.change_log import get_registry_change_log
from botsieve.sources.logs import read_logs
from botsieve.sources.replay import TableReplay
from botsieve.sources.stored import Sink, SnapshotTable
from botsieve.streaming.base import TRIGGER_SECONDS
from botsieve.streaming.concurrent import ConcurrentDetector
from botsieve.streaming.detector import BotDetector, TopicDetector
from botsieve.streaming.ingest import LogForwarder, LogIngest, LogPublisher
from botsieve.streaming.live import LiveDetector

_RULE_OPTIONS = ("window_seconds", "threshold", "lateness_seconds", "ttl_seconds")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("botsieve").setLevel(logging.INFO)
    args.run(args)


def serve(args: argparse.Namespace) -> None:
    """Run a live detector on the topic, using wall-clock time."""
    spark = build_session()
    job = _build_detector(LiveDetector, spark, args)
    _run_until_stopped(job.start(_subscribe(spark, args), args.every_seconds))


def concurrent(args: argparse.Namespace) -> None:
    """Run detection and tagging as two queries sharing only the registry, using arrival times."""
    spark = build_session()
    settings = (_rule(args), args.registry, _build_mirror_sink(spark, args))
    job = ConcurrentDetector(spark, args.output, args.work, *settings).holding(
        args.held_batches
    )
    _seed_registry(job.registry, args)
    if args.every_seconds is None:
        job.drain(_subscribe(spark, args))
    else:
        with job.running(_subscribe(spark, args), args.every_seconds) as streams:
            _run_until_stopped(*streams)
    if args.flush:
        job.flush()


def put(args: argparse.Namespace) -> None:
    """Add an IP to the registry. The detector applies the change in its next batch."""
    get_registry_change_log(build_session(), args.registry).put(
        args.ip, args.requests, args.at
    )


def delete(args: argparse.Namespace) -> None:
    """Remove an IP from the registry. The detector applies the change in its next batch."""
    get_registry_change_log(build_session(), args.registry).delete(args.ip)


def replay(args: argparse.Namespace) -> None:
    """Run a detector over a captured topic, using the records' arrival times."""
    spark = build_session()
    job = _build_detector(TopicDetector, spark, args)
    records = spark.read.schema(schemas.TOPIC_RECORD).parquet(args.records)
    job.play(TableReplay(records, batch_seconds=job.rule.batch_seconds))


def backfill(args: argparse.Namespace) -> None:
    """Detect the bots in a folder of logs, as one batch."""
    log_jobs.backfill(
        build_session(), args.logs, args.registry, args.output, _rule(args)
    )


def forward(args: argparse.Namespace) -> None:
    """Watch a folder of logs and publish every raw line to the topic."""
    spark = build_session()
    if args.servers:
        sink = topic.kafka_sink(args.servers, dict(args.kafka_option))
        job = LogPublisher(spark, sink, args.work, args.topic)
    else:
        job = LogForwarder(spark, args.output, args.work, args.topic)
    _run_until_stopped(
        job.start(read_logs(spark, args.logs, streaming=True), args.every_seconds)
    )


def ingest(args: argparse.Namespace) -> None:
    """Watch a folder of logs and parse them into a table of events."""
    spark = build_session()
    lines = read_logs(spark, args.logs, streaming=True)
    _run_until_stopped(
        LogIngest(spark, args.output, args.work).start(lines, args.every_seconds)
    )


def export(args: argparse.Namespace) -> None:
    """Write a table of events as a log of JSON lines."""
    events = build_session().read.schema(schemas.EVENT).parquet(args.events)
    print(log_jobs.export_log(events, args.output).current_path())


def query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of captured tables."""
    result = all_queries()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")


def _rule(args: argparse.Namespace) -> Rule:
    overrides = {
        name: getattr(args, name)
        for name in _RULE_OPTIONS
        if getattr(args, name) is not None
    }
    return replace(PRESETS[args.rule], **overrides)


def _subscribe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.servers:
        offsets = args.starting_offsets
        options = dict(args.kafka_option)
        return topic.topic_scan(
            spark, topic.Subscription(args.servers, args.topic, offsets, options)
        )
    bookmark_path = (
        f"{args.work}/bookmark" if args.starting_offsets == "latest" else None
    )
    return topic.read_topic_folder(spark, args.records, bookmark_path)


def _build_detector(
    detector_cls: type[BotDetector], spark: SparkSession, args: argparse.Namespace
) -> BotDetector:
    output = external.cassandra_sink(*args.cassandra) if args.cassandra else args.output
    settings = (
        _rule(args),
        args.registry,
        _build_mirror_sink(spark, args),
        args.record_keys,
    )
    job = detector_cls(spark, output, args.work, *settings)
    _seed_registry(job.registry, args)
    return job


def _build_mirror_sink(spark: SparkSession, args: argparse.Namespace) -> Sink | None:
    if args.redis:
        return external.redis_sink(args.redis, ORIGINS[args.rule])
    if args.mirror_folder:
        return external.recording_sink(spark, args.mirror_folder, ORIGINS[args.rule])
    return None


def _seed_registry(registry: SnapshotTable, args: argparse.Namespace) -> None:
    if args.seed:
        registry.seed(registry.spark.read.schema(schemas.REGISTRY).parquet(args.seed))


def _run_until_stopped(*streams: StreamingQuery) -> None:
    """Block until any query ends or fails, or SIGINT or SIGTERM arrives, then stop all queries."""
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set()) for signum in signals
    }
    try:
        while not (
            stop.is_set() or any(stream.awaitTermination(0.5) for stream in streams)
        ):
            continue
    finally:
        for stream in streams:
            stream.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="botsieve", description="Find bots in ad click streams."
    )
    commands = parser.add_subparsers(title="commands", dest="command", required=True)

    def add_command(
        func: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        return subparser

    command = add_command(serve)
    _add_subscription_options(command)
    _add_detector_options(command)
    _add_trigger_options(command)

    command = add_command(concurrent)
    _add_subscription_options(command)
    command.add_argument("--output", required=True, help="folder of the tagged events")
    command.add_argument(
        "--held-batches",
        type=int,
        default=1,
        help="how many of the newest slots may still grow",
    )
    command.add_argument(
        "--flush", action="store_true", help="the input ends; finish those too"
    )
    _add_registry_options(command)
    _add_trigger_options(command)

    command = add_command(put)
    _add_entry_options(command)
    command.add_argument("--requests", type=int, help="the count to store with it")
    command.add_argument(
        "--at", type=int, help="epoch second from which it ages; by default now"
    )

    _add_entry_options(add_command(delete))

    command = add_command(replay)
    command.add_argument("records", help="Parquet table of topic records")
    _add_detector_options(command)

    command = add_command(backfill)
    command.add_argument("logs", help="folder of log files")
    command.add_argument("--output", required=True, help="folder of the tagged events")
    command.add_argument("--registry", required=True, help="folder of the registry")
    _add_rule_options(command)

    command = add_command(forward)
    command.add_argument("logs", help="folder in which log files appear")
    target = command.add_mutually_exclusive_group(required=True)
    target.add_argument("--servers", help="Kafka bootstrap servers")
    target.add_argument(
        "--output", help="folder for the messages, in place of a broker"
    )
    _add_topic_options(command)
    _add_work_option(command)
    _add_trigger_options(command)

    command = add_command(ingest)
    command.add_argument("logs", help="folder in which log files appear")
    command.add_argument("--output", required=True, help="folder of the event table")
    _add_work_option(command)
    _add_trigger_options(command)

    command = add_command(export)
    command.add_argument("events", help="Parquet table of events")
    command.add_argument("--output", required=True, help="folder of the export")

    command = add_command(query)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'queries'"
    )
    command.add_argument("tables", help="folder of captured tables")
    command.add_argument(
        "--output", help="new folder for the result, in place of a preview"
    )

    add_command(queries)
    return parser


def _add_detector_options(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="folder of the tagged events")
    target.add_argument(
        "--cassandra", nargs=2, metavar=("KEYSPACE", "TABLE"), help="or this table"
    )
    parser.add_argument(
        "--record-keys",
        action="store_true",
        help="store partition_id and record_offset too, as a primary key that makes retries exact",
    )
    _add_registry_options(parser)


def _add_subscription_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument(
        "--records", help="folder of Parquet topic records, in place of a broker"
    )
    parser.add_argument(
        "--starting-offsets", choices=["latest", "earliest"], default="latest"
    )
    _add_topic_options(parser)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", default=topic.DEFAULT_TOPIC)
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="any option of Spark's Kafka connector, such as kafka.group.id; may be repeated",
    )


def _add_entry_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("registry", help="folder of the registry")
    parser.add_argument("ip")


def _add_registry_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--registry", help="folder of the registry; by default under --work"
    )
    parser.add_argument(
        "--seed", help="Parquet table of entries for a new registry to start with"
    )
    mirror = parser.add_mutually_exclusive_group()
    mirror.add_argument(
        "--redis", metavar="URL", help="server to mirror the registry to"
    )
    mirror.add_argument(
        "--mirror-folder", help="or a folder that records what it would be sent"
    )
    _add_work_option(parser)
    _add_rule_options(parser)


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rule", choices=PRESETS, default="windowed")
    for name in _RULE_OPTIONS:
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, help="overrides the rule"
        )


def _add_work_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--work", required=True, help="folder of the checkpoint; reuse to resume"
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument("--every-seconds", type=int, default=TRIGGER_SECONDS)
    trigger.add_argument(
        "--drain",
        dest="every_seconds",
        action="store_const",
        const=None,
        help="process what is there and stop",
    )
