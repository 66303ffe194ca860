"""The command line: scheduled jobs against a lasting store, and any ready-made query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kerbstone import flow, plans, teams
from kerbstone.archives.export import export_files
from kerbstone.archives.pack import list_archive_entries, pack_folders
from kerbstone.archives.unpack import ArchiveStore
from kerbstone.devices.grid import Grid
from kerbstone.devices.routing import TOPIC_PATTERN
from kerbstone.features import diagnostics, online, retrieval, risk, serving, training
from kerbstone.features.build import Build, build_report, build_views
from kerbstone.features.model_store import ModelStore, train_risk_model
from kerbstone.features.offline import OfflineStore
from kerbstone.features.registry import ENTITY_KEY
from kerbstone.functions.strings import parse_list
from kerbstone.functions.times import parse_instant
from kerbstone.monitoring import rules
from kerbstone.monitoring.notifications import messages, notifications
from kerbstone.monitoring.states import episodes
from kerbstone.session import get_session
from kerbstone.sources.exports import read_dataset, write_dataset
from kerbstone.sources.external import JdbcSource, read_media_objects, read_zip_uploads
from kerbstone.sources.files import exists, qualify_output_path
from kerbstone.sources.inputs import read_table
from kerbstone.sources.topics import (
    FolderTopic,
    KafkaTopic,
    as_device_records,
    as_vehicle_messages,
)
from kerbstone.streaming.alerts import AlertStateStream, NotificationStream
from kerbstone.streaming.changelog import ClockedJob
from kerbstone.streaming.devices import DeviceRouter, LiveDeliveries
from kerbstone.streaming.features import OnlineStream, SensorFeatureStream
from kerbstone.streaming.ingest import EventDedup, MediaIngest, SensorIngest
from kerbstone.streaming.replay import stream_table
from kerbstone.vehicles.backfill import Backfill, publish_backfill
from kerbstone.vehicles.media import (
    get_distinct_vehicles,
    select_current_documents,
    recover_documents,
)
from kerbstone.vehicles.readings import filter_vehicles, pivot_readings

log = logging.getLogger("kerbstone")

# The long-running consumers, by the folder they keep in the store, and the tables each one reads.
CONSUMERS = {
    "sensors": (SensorIngest, "vehicle_messages"),
    "media": (MediaIngest, "vehicle_messages"),
    "events": (EventDedup, "vehicle_messages"),
    "routing": (DeviceRouter, "device_records"),
    "deliveries": (LiveDeliveries, "device_records", "subscription_log"),
    "features": (SensorFeatureStream, "sensor_points"),
    "latest-features": (OnlineStream, "sensor_points", "media_objects"),
    "alerts": (AlertStateStream, "metric_samples"),
    "notifications": (NotificationStream, "metric_samples"),
}
PARAMETER_TYPES = {int: int, datetime: parse_instant}


def _get_offline_store(spark: SparkSession, args: Namespace) -> OfflineStore:
    return OfflineStore(spark, f"{args.store}/offline")


def _get_online_store(spark: SparkSession, args: Namespace) -> online.OnlineStore:
    return online.OnlineStore(spark, f"{args.store}/online")


def _get_model_store(spark: SparkSession, args: Namespace) -> ModelStore:
    return ModelStore(spark, f"{args.store}/models")


def _read_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    if args.data:
        return stream_table(spark, args.data, table, args.files_per_batch)
    if table == "vehicle_messages":
        return as_vehicle_messages(KafkaTopic(args.kafka, args.topic).records(spark))
    if table == "device_records":
        return as_device_records(
            KafkaTopic(args.kafka, TOPIC_PATTERN, True).records(spark)
        )
    raise ValueError(f"the {args.consumer} consumer reads files, not Kafka")


def consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming consumer from where it last stopped."""
    job_type, *tables = CONSUMERS[args.consumer]
    streams = [_read_stream(spark, args, table) for table in tables]
    options = {}
    if issubclass(job_type, ClockedJob):
        chosen = rules.load_rules(spark, args.rules) if args.rules else rules.RULES
        options = {"now": None if args.every else args.now, "rules": chosen}
    elif job_type is LiveDeliveries and not exists(
        spark, f"{args.store}/{args.consumer}"
    ):
        options = {
            "grid": Grid.fitted(
                *(read_table(spark, args.data, name) for name in tables)
            )
        }
    job = job_type(spark, f"{args.store}/{args.consumer}", **options)
    if args.every:
        job.start(job.combine(*streams), args.every).awaitTermination()
    elif args.input_ends:
        job.run(job.combine(*streams))
    else:
        job.catch_up(job.combine(*streams))
    if job_type is OnlineStream:
        job.publish(_get_online_store(spark, args))
    return job.result()


def build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build all feature views from the raw tables, or else from what the consumers stored."""
    build = Build.from_text(
        args.now, args.vehicle_ids, args.start, args.end, args.fallback_rows
    )
    if not args.data:
        if args.media_folder or args.older_locations:
            raise ValueError("media locations apply only to a build from --data")
        consumed = flow.FleetStore(spark, args.store)
        consumed.build(build)
        return build_report(consumed.offline, consumed.vehicles(), build)
    points = read_table(spark, args.data, "sensor_points")
    if args.media_folder:
        objects = read_media_objects(spark, args.media_folder)
    else:
        objects = read_table(spark, args.data, "media_objects", spread=True)
    documents = (
        recover_documents(objects)
        if args.older_locations
        else select_current_documents(objects)
    )
    store = _get_offline_store(spark, args)
    build_views(store, pivot_readings(points), documents, build)
    return build_report(store, get_distinct_vehicles(points, documents), build)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve stored features over a window, by default each vehicle's last day with data."""
    start, end = (
        parse_instant(text) if text else None for text in (args.start, args.end)
    )
    views = parse_list(args.views)
    vehicles = parse_list(args.vehicle_ids)
    window = start, end, args.interval_minutes
    return retrieval.load_historical_features(
        _get_offline_store(spark, args),
        args.now,
        views,
        *window,
        vehicles,
        args.thin_above,
    )


def training_set(spark: SparkSession, args: Namespace) -> None:
    """Write a labelled training set from the offline store."""
    window = args.now, args.hours, args.interval_minutes
    training.write_training_set(
        _get_offline_store(spark, args),
        args.output,
        *window,
        parse_list(args.vehicle_ids),
        args.thin_above,
    )


def train_model(spark: SparkSession, args: Namespace) -> None:
    """Learn risk from a written training set, and store the model as a new version."""
    model = train_risk_model(read_dataset(spark, args.training_set, training.SCHEMA))
    version = _get_model_store(spark, args).save(model)
    log.info("stored version %d, learnt from %d rows", version, model.training_rows)


def materialize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the online table up to an end date."""
    store = _get_online_store(spark, args)
    online.materialize(_get_offline_store(spark, args), store, args.end or args.now)
    return store.read()


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve the online features of the given vehicles, or of all in the online table."""
    vehicles = parse_list(args.vehicle_ids)
    served = filter_vehicles(_get_online_store(spark, args).read(), vehicles)
    asked = (
        spark.createDataFrame(zip(vehicles), f"{ENTITY_KEY} string")
        if vehicles
        else served
    )
    return serving.get_online_features(asked, served, parse_list(args.features))


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the given vehicles, or all in the online table, by the rules or by a stored model."""
    scorer = risk.score_by_rules
    if args.model:
        scorer = _get_model_store(spark, args).load(
            None if args.model == "newest" else int(args.model)
        )
    vehicles = parse_list(args.vehicle_ids)
    served = filter_vehicles(_get_online_store(spark, args).read(), vehicles)
    if vehicles is None:
        return risk.predict(served, ENTITY_KEY, scorer=scorer)
    asked = spark.createDataFrame(zip(vehicles), f"{ENTITY_KEY} string")
    return serving.predict_vehicles(served, asked, scorer)


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report how fresh each vehicle's features are."""
    return diagnostics.get_store_status(
        _get_offline_store(spark, args).views(),
        _get_online_store(spark, args),
        args.now,
    )


def events_to_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the event messages, then build, materialize and predict."""
    stream = stream_table(spark, args.data, "vehicle_messages", spread=True)
    return flow.events_to_risk(stream, args.store, args.now)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a day of scenario events and report per vehicle; it fails if any didn't arrive."""
    plan = Backfill.from_text(
        args.now, args.vehicle_ids, args.interval_minutes, args.end
    )
    topic = (
        KafkaTopic(args.kafka, args.topic)
        if args.kafka
        else FolderTopic(args.topic_folder)
    )
    outcome = publish_backfill(
        read_table(spark, args.data, "vehicle_messages"), topic, plan
    )
    args.exit_code = int(not outcome.totals.succeeded)
    return outcome.vehicles


def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay alert rules over the scraped metrics, and list the episodes or their notifications."""
    chosen = rules.load_rules(spark, args.rules) if args.rules else rules.RULES
    evaluations = rules.evaluate(read_table(spark, args.data, "metric_samples"), chosen)
    if args.alert_on_silence:
        evaluations = rules.silence_as_breach(evaluations, args.now, chosen)
    fired = episodes(evaluations, chosen)
    if args.messages:
        return messages(fired, args.now, chosen)
    return notifications(fired, args.now) if args.notifications else fired


def unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Unpack zip uploads into the store, and list its files."""
    store = ArchiveStore(spark, f"{args.store}/archives")
    if args.zip_folder:
        store.unpack(read_zip_uploads(spark, args.zip_folder))
    else:
        store.unpack(read_table(spark, args.data, "zip_uploads", spread=True))
    if args.keep_duplicates:
        return store.keep_duplicates()
    return store.files("upload_id", "size_bytes", "sha256")


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the unpacked files out as a folder tree, and list those that had to be left out."""
    contents = ArchiveStore(spark, f"{args.store}/archives").contents()
    return export_files(contents, args.file_folder)


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack each unpacked folder into a zip archive, and list the archives' entries."""
    contents = ArchiveStore(spark, f"{args.store}/archives").contents()
    return list_archive_entries(pack_folders(contents, args.archive_folder))


def import_teams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot the team tables and reconcile the copy."""
    if args.jdbc_url:
        sources = {
            name: JdbcSource(args.jdbc_url).read(spark, name) for name in teams.TABLES
        }
    else:
        sources = {name: read_table(spark, args.data, name) for name in teams.TABLES}
    return teams.reconcile(teams.import_snapshot(sources, f"{args.store}/teams"))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    function = discover_queries()[args.name]
    parameters = inspect.signature(function).parameters
    given = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        parse = (
            PARAMETER_TYPES.get(type(parameters[name].default))
            if name in parameters
            else None
        )
        if parse is None:
            raise ValueError(f"{args.name} has no number or time parameter {name!r}")
        given[name] = parse(text)
    return function(spark, args.data, **given)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of `kerbstone.plans` that takes a session and a data folder."""
    found = {}
    for _, module_name, _ in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        ):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and function.__module__ == module_name
                and not name.startswith("_")
            ):
                found[name] = function
    return found


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("kerbstone", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *, data: bool = False, instead: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run, exit_code=0)
        if data:
            source = sub.add_mutually_exclusive_group(required=True)
            source.add_argument("--data", help="folder of the input tables")
            if instead:
                source.add_argument(instead, help="read from here instead")
        if run not in (query, alerts, backfill):
            sub.add_argument(
                "--store", required=True, help="folder that holds the jobs' data"
            )
        if run is not query:
            sub.add_argument(
                "--now", type=parse_instant, default=datetime.now(UTC), metavar="TIME"
            )
        sub.add_argument(
            "--output",
            required=run is training_set,
            help="new folder for the result: CSV if it ends in .csv, else Parquet",
        )
        return sub

    def scope(sub: argparse.ArgumentParser, *bounds: str) -> None:
        sub.add_argument("--vehicle-ids", help="comma-separated; default: all")
        for bound in bounds:
            sub.add_argument(bound, metavar="TIME")

    sub = command(consume, data=True, instead="--kafka")
    sub.add_argument("consumer", choices=CONSUMERS)
    sub.add_argument("--topic", default="vehicle-events")
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--rules", help="JSON file of alert rules; default: the built-in host alerts"
    )
    ending = sub.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="such as '30 seconds'; default: stop when caught up"
    )
    ending.add_argument(
        "--input-ends", action="store_true", help="let what waits fall due"
    )

    sub = command(backfill, data=True)
    scope(sub, "--end")
    sub.add_argument("--interval-minutes", type=int, default=10)
    sub.add_argument("--topic", default="vehicle-events")
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka", help="the brokers to publish to")
    target.add_argument("--topic-folder", help="publish into this folder instead")

    sub = command(build_features)
    sub.add_argument(
        "--data", help="folder of the input tables; default: the consumers' output"
    )
    scope(sub, "--start", "--end")
    sub.add_argument(
        "--media-folder", help="read the metadata documents from this object store"
    )
    sub.add_argument(
        "--older-locations", action="store_true", help="recover unreadable metadata"
    )
    sub.add_argument(
        "--fallback-rows", action="store_true", help="invent rows for absent media"
    )

    thinning = "keep one row per interval of a vehicle that has more; default: keep all"
    sub = command(history)
    scope(sub, "--start", "--end")
    sub.add_argument("--views", help="comma-separated; default: all")
    sub.add_argument("--thin-above", type=int, metavar="ROWS", help=thinning)
    sub.add_argument("--interval-minutes", type=int, default=10)

    sub = command(training_set)
    scope(sub)
    sub.add_argument("--thin-above", type=int, metavar="ROWS", help=thinning)
    sub.add_argument("--hours", type=int, default=training.DEFAULT_HOURS)
    sub.add_argument(
        "--interval-minutes", type=int, default=training.DEFAULT_INTERVAL_MINUTES
    )

    command(materialize).add_argument("--end", metavar="TIME")
    sub = command(lookup)
    scope(sub)
    sub.add_argument(
        "--features", help="comma-separated, short or as view:feature; default: all"
    )
    sub = command(predict)
    scope(sub)
    sub.add_argument(
        "--model", metavar="VERSION", help="a number or 'newest'; default: the rules"
    )
    command(train_model).add_argument(
        "--training-set", required=True, help="its folder"
    )
    command(status)
    command(events_to_risk, data=True)

    sub = command(alerts, data=True)
    sub.add_argument(
        "--rules", help="JSON file of rules; default: the built-in host alerts"
    )
    sub.add_argument(
        "--alert-on-silence", action="store_true", help="missing data is a breach"
    )
    listing = sub.add_mutually_exclusive_group()
    listing.add_argument(
        "--notifications", action="store_true", help="when each group is notified"
    )
    listing.add_argument(
        "--messages", action="store_true", help="what those notifications say"
    )

    sub = command(unpack, data=True, instead="--zip-folder")
    sub.add_argument(
        "--keep-duplicates", action="store_true", help="rename instead of overwriting"
    )

    command(export).add_argument(
        "--file-folder", required=True, help="new folder to write into"
    )
    command(pack).add_argument(
        "--archive-folder", required=True, help="new folder to pack into"
    )
    command(import_teams, data=True, instead="--jdbc-url")

    sub = command(query, data=True)
    known = discover_queries()
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in known.items()
    )
    sub.add_argument(
        "name", choices=known, metavar="name", help="one of the queries below"
    )
    sub.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Its result is written to `--output`, or else previewed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        if args.output:
            args.output = qualify_output_path(spark, args.output)
        result = args.run(spark, args)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        training.NoTrainingRows,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        write_dataset(result, args.output)
    elif result is not None:
        result.show(truncate=False)
    return args.exit_code
