"""Usage analytics for a mobile network. Database credentials are read from CELLMETER_DB_USER and
CELLMETER_DB_PASSWORD."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter import schemas
from cellmeter.analytics import dashboards
from cellmeter.functions.times import parse_hour
from cellmeter.jobs import (
    backfill,
    catch_up,
    compaction,
    correction,
    customer_export,
    erasure,
    export,
    hourly,
    nightly,
    partner_release,
    provision,
    refiling,
    repair,
    retention,
    takeover,
)
from cellmeter.jobs.user_merge import UserStore
from cellmeter.operators.parsing import recover_misspelt_times
from cellmeter.operators.users import get_deleted_devices
from cellmeter.plans.catalog import parse_parameters, discover_plans
from cellmeter.session import get_or_create_session
from cellmeter.sources import topic
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.jdbc import CONNECTIONS, Database
from cellmeter.sources.scratch import tidy_afterwards
from cellmeter.sources.serving import ServingTables
from cellmeter.sources.tables import ParquetTable
from cellmeter.sources.upsert import BUCKETS
from cellmeter.streaming import monitors, speed_layer
from cellmeter.streaming.dedup import Deduplication
from cellmeter.streaming.last_seen import LastSeen
from cellmeter.streaming.live_enrichment import LiveEnrichment
from cellmeter.streaming.live_totals import LiveTotals
from cellmeter.streaming.quarantine import Quarantine
from cellmeter.streaming.quota_alerts import QuotaAlerts
from cellmeter.streaming.runner import DELAY, WINDOW, await_queries
from cellmeter.streaming.silence import SilenceAlerts

# Streaming job name -> (job class, inputs required in addition to the topic).
_SERVICES = {
    "quarantine": (Quarantine, []),
    "dedup": (Deduplication, []),
    "last-seen": (LastSeen, []),
    "silence": (SilenceAlerts, []),
    "live-totals": (LiveTotals, ["users"]),
    "quota-alerts": (QuotaAlerts, ["users"]),
    "enrichment": (LiveEnrichment, ["users", "changes"]),
    "antenna-load": (partial(monitors.Monitor, view=monitors.sliding_antenna_load), []),
    "antenna-hogs": (partial(monitors.Monitor, view=monitors.antenna_hogs), []),
    "sessions": (partial(monitors.Monitor, view=monitors.device_sessions), []),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    spark = get_or_create_session(f"cellmeter {args.command}")
    with tidy_afterwards(spark):
        args.action(spark, args)


def _provision(spark: SparkSession, args: Namespace) -> None:
    """Create the serving tables and load the users."""
    users = (
        spark.read.parquet(args.users) if args.users else provision.trial_users(spark)
    )
    tables = _open_serving_tables(spark, args)
    provision.run(tables, users)
    provision.describe(tables).show(truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the speed layer: store windowed totals and archive every message."""
    totals = _open_serving_tables(spark, args).bytes
    archive = Archive(spark, args.archive)
    config = speed_layer.WindowConfig(args.window, args.delay, args.max_ahead)
    quarantine = args.quarantine and ParquetTable(
        spark, args.quarantine, speed_layer.QUARANTINED_MESSAGE
    )
    records = _read_topic_stream(spark, args)
    speed_layer.run(
        records, totals, archive, args.checkpoints, config, args.every, quarantine
    )


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Run the batch layer: store an hour's totals and quota breaches, and copy its messages."""
    archive = Archive(spark, args.archive)
    historical = Archive(spark, args.historical)
    hourly.run(
        args.moments,
        archive,
        _open_serving_tables(spark, args),
        historical,
        not args.skip_history,
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the batch layer for every hour that is new or has received late messages."""
    archive = Archive(spark, args.archive)
    historical = Archive(spark, args.historical)
    catch_up.run(
        archive, _open_serving_tables(spark, args), historical, args.start, args.end
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the top apps by traffic and the largest quota breaches in the serving tables."""
    tables = _open_serving_tables(spark, args)
    totals = tables.bytes_hourly.read()
    dashboards.compute_app_totals(totals).orderBy("total_bytes", ascending=False).show(
        truncate=False
    )
    dashboards.get_top_breaches(totals, tables.user_metadata.read()).show(
        truncate=False
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill hourly totals for a time range, resuming where the last run stopped."""
    tables = _open_serving_tables(spark, args)
    archive = Archive(spark, args.archive)
    users = tables.user_metadata.read()
    progress = ParquetTable(spark, args.progress, backfill.COMPLETED_HOUR_SCHEMA)
    backfill.run(
        archive, users, tables.bytes_hourly, progress, args.start, args.end, args.redo
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Append late records to an archive and recompute the affected hourly totals."""
    tables = _open_serving_tables(spark, args)
    archive = Archive(spark, args.archive)
    users = tables.user_metadata.read()
    late_records = spark.read.parquet(args.late)
    changed_rows = correction.run(
        late_records, args.delivery, archive, users, tables.bytes_hourly
    )
    changed_rows.groupBy("action").count().show()


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Recover messages with a misspelt timestamp key and archive them for catch-up to process."""
    recovered = recover_misspelt_times(spark.read.parquet(args.records))
    Archive(spark, args.archive).append_once(
        with_hour_partition(recovered), args.delivery
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Append a batch of hourly totals to the serving tables and recompute quota breaches."""
    export.run(
        [(args.delivery, spark.read.parquet(args.metrics))],
        _open_serving_tables(spark, args),
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate hourly totals by key and write conflicting rows to a separate table."""
    repaired = ParquetTable(spark, f"{args.output}/bytes_hourly", schemas.METRIC)
    conflicts = ParquetTable(spark, f"{args.output}/conflicts", schemas.METRIC)
    repair.run(spark.read.parquet(args.metrics), repaired, conflicts)


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of user changes into the user metadata."""
    users = _open_serving_tables(spark, args).user_metadata
    store = UserStore(spark, args.output, args.buckets)
    store.seed(users.read())
    store.apply(spark.read.parquet(args.changes), args.delivery)
    users.replace_all(store.read())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each hourly archive partition."""
    compaction.run(Archive(spark, args.archive))


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Replace messages older than the retention cutoff with daily rollups per device."""
    rollups = retention.RollupStore(spark, args.output)
    retention.run(Archive(spark, args.archive), rollups, args.keep_from)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the archived messages of devices whose registration was deleted."""
    deleted_devices = get_deleted_devices(spark.read.parquet(args.changes))
    erasure.run(Archive(spark, args.archive), deleted_devices).groupBy().sum(
        "rows_erased"
    ).show()


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Erase data for deleted devices, process new and late messages, and apply retention."""
    archive = Archive(spark, args.archive)
    historical = Archive(spark, args.historical)
    rollups = retention.RollupStore(spark, args.output)
    lake = nightly.Lake(archive, _open_serving_tables(spark, args), historical, rollups)
    nightly.run(lake, spark.read.parquet(args.changes), args.keep_from)


def _refile(spark: SparkSession, args: Namespace) -> None:
    """Move misplaced archived messages to the correct hourly partition."""
    refiling.run(Archive(spark, args.archive)).groupBy().sum("moved_in").show()


def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Import another installation's users and hourly totals, and continue from its archive."""
    archive = Archive(spark, args.archive)
    historical = Archive(spark, args.historical)
    totals = spark.read.parquet(args.metrics)
    users = spark.read.parquet(args.users)
    takeover.run(totals, users, archive, _open_serving_tables(spark, args), historical)


def _export_customers(spark: SparkSession, args: Namespace) -> None:
    """Write one JSON document of itemised usage per customer."""
    users = spark.read.parquet(args.users)
    changes = spark.read.parquet(args.changes)
    customer_export.run(
        Archive(spark, args.archive).read(), users, changes, args.output
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish usage aggregates for partners, with at least five devices per group."""
    partner_release.run(Archive(spark, args.archive).read(), args.output)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the auxiliary streaming jobs."""
    job_factory, required_inputs = _SERVICES[args.service]
    if job_factory is LastSeen:
        job_factory = partial(LastSeen, buckets=args.buckets)
    inputs = {"records": _read_topic_stream(spark, args)}
    if "users" in required_inputs:
        if not args.tables:
            raise SystemExit(f"{args.service} needs --tables")
        inputs["users"] = _open_serving_tables(spark, args).user_metadata.read()
    if "changes" in required_inputs:
        if not args.feed:
            raise SystemExit(f"{args.service} needs --feed")
        inputs["changes"] = topic.read_parquet_stream(
            spark, args.feed, schemas.USER_CHANGE
        )
    await_queries(job_factory(spark, args.output).start(**inputs, every=args.every))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job or report on a data directory."""
    plan = discover_plans()[args.plan]
    result = plan(spark, args.data_dir, **parse_parameters(plan, dict(args.set)))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _open_serving_tables(spark: SparkSession, args: Namespace) -> ServingTables:
    location = args.tables
    if location.startswith("jdbc:"):
        location = Database.from_environment(
            location, args.connections, **dict(args.jdbc_option)
        )
    return ServingTables.at(spark, location, **dict(args.table_name))


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return topic.read_kafka_stream(
            spark, args.kafka, args.topic, **dict(args.kafka_option)
        )
    return topic.read_parquet_stream(spark, args.topic)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cellmeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *shared_options: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for add_options in shared_options:
            add_options(command)
        return command

    command = add_command("provision", _provision, _add_table_options)
    command.add_argument(
        "--users", help="Parquet of users (default: twenty trial users)"
    )

    command = add_command(
        "stream", _stream, _add_topic_options, _add_table_options, _add_archive_option
    )
    command.add_argument(
        "--checkpoints", required=True, help="folder for positions and state"
    )
    command.add_argument(
        "--window", default=WINDOW, help="window length (default: %(default)s)"
    )
    command.add_argument(
        "--delay", default=DELAY, help="allowed lateness (default: %(default)s)"
    )
    command.add_argument(
        "--max-ahead",
        type=int,
        metavar="SECONDS",
        help="leave messages dated further in the future out of the totals",
    )
    command.add_argument(
        "--quarantine", help="folder for the messages that --max-ahead leaves out"
    )

    command = add_command(
        "hourly",
        _hourly,
        _add_table_options,
        _add_archive_option,
        _add_historical_option,
    )
    command.add_argument(
        "moments", nargs="+", help="ISO date-times with offset, one per hour"
    )
    command.add_argument(
        "--skip-history", action="store_true", help="check quotas only for these hours"
    )

    add_command(
        "catch-up",
        _catch_up,
        _add_table_options,
        _add_archive_option,
        _add_historical_option,
        _add_range_options,
    )
    add_command("dashboard", _dashboard, _add_table_options)

    command = add_command(
        "backfill",
        _backfill,
        _add_table_options,
        _add_archive_option,
        _add_range_options,
    )
    command.add_argument(
        "--progress", required=True, help="folder to note finished hours in"
    )
    command.add_argument("--redo", action="store_true", help="also redo finished hours")

    command = add_command(
        "correct",
        _correct,
        _add_table_options,
        _add_archive_option,
        _add_delivery_option,
    )
    command.add_argument("--late", required=True, help="Parquet of topic records")

    command = add_command(
        "recover", _recover, _add_archive_option, _add_delivery_option
    )
    command.add_argument("--records", required=True, help="Parquet of topic records")

    feed_options = _add_changes_option, _add_delivery_option
    add_command(
        "merge-users",
        _merge_users,
        _add_table_options,
        *feed_options,
        _add_output_option,
        _add_buckets_option,
    )
    add_command(
        "export", _export, _add_table_options, _add_metrics_option, _add_delivery_option
    )
    add_command("repair", _repair, _add_metrics_option, _add_output_option)
    add_command("compact", _compact, _add_archive_option)
    add_command("erase", _erase, _add_archive_option, _add_changes_option)

    lake_options = _add_table_options, _add_archive_option, _add_historical_option
    add_command(
        "expire",
        _expire,
        _add_archive_option,
        _add_output_option,
        _add_keep_from_option,
    )
    add_command(
        "nightly",
        _nightly,
        *lake_options,
        _add_changes_option,
        _add_output_option,
        _add_keep_from_option,
    )
    add_command("refile", _refile, _add_archive_option)
    add_command(
        "take-over", _take_over, *lake_options, _add_metrics_option, _add_users_option
    )
    user_options = _add_users_option, _add_changes_option
    add_command(
        "export-customers",
        _export_customers,
        _add_archive_option,
        *user_options,
        _add_output_option,
    )
    add_command("release", _release, _add_archive_option, _add_output_option)

    command = add_command(
        "watch", _watch, _add_topic_options, _add_output_option, _add_buckets_option
    )
    command.add_argument("service", choices=_SERVICES, help="the job to run")
    command.add_argument(
        "--feed", help="folder in which user changes arrive, for enrichment"
    )
    _add_table_options(command, required=False)

    command = add_command("run", _run)
    command.add_argument(
        "plan", choices=discover_plans(), metavar="plan", help="a name from the list"
    )
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument(
        "--save", help="new folder for the result (default: show its first rows)"
    )
    _add_key_value_option(
        command, "--set", "a parameter of the plan, e.g. day=2025-02-01T00:00Z"
    )

    subparsers.add_parser("list", help="List the ready-made jobs and reports.")
    return parser


def _add_table_options(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--tables", required=required, help="JDBC URL or folder of the tables"
    )
    _add_key_value_option(
        command, "--table-name", "another name for a table, e.g. bytes=bytes_5min"
    )
    _add_key_value_option(
        command, "--jdbc-option", "a JDBC option, e.g. driver=org.postgresql.Driver"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="tasks that use the database at once",
    )


def _add_topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="Kafka topic, or folder of Parquet records"
    )
    command.add_argument(
        "--kafka", help="bootstrap servers; without them the topic is a folder"
    )
    _add_key_value_option(
        command, "--kafka-option", "a source option, e.g. startingOffsets=earliest"
    )
    command.add_argument(
        "--every", help="pause between micro-batches (default: drain and stop)"
    )


def _add_range_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--start", type=parse_hour, help="first hour (default: the earliest)"
    )
    command.add_argument(
        "--end", type=parse_hour, help="hour to stop before (default: none)"
    )


def _add_keep_from_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="first UTC date to keep raw",
    )


def _add_buckets_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="slices of a table that is kept by device",
    )


def _add_key_value_option(command: ArgumentParser, flag: str, text: str) -> None:
    command.add_argument(
        flag,
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help=text,
    )


def _make_required_option(flag: str, text: str) -> Callable[[ArgumentParser], object]:
    return lambda command: command.add_argument(flag, required=True, help=text)


_add_archive_option = _make_required_option("--archive", "folder of the archive")
_add_historical_option = _make_required_option(
    "--historical", "folder of the historical copy, outside the archive"
)
_add_metrics_option = _make_required_option("--metrics", "Parquet of hourly totals")
_add_users_option = _make_required_option(
    "--users", "Parquet of the users, before any change"
)
_add_changes_option = _make_required_option("--changes", "Parquet of user changes")
_add_delivery_option = _make_required_option(
    "--delivery", "name of this delivery; sent again, it adds nothing"
)
_add_output_option = _make_required_option(
    "--output", "folder in which the job keeps its tables from run to run"
)
