"""Command-line interface. Every command exits non-zero if its job fails."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metamart.analytics.report import dataset_report
from metamart.plans.build import (
    ALL_MARTS,
    InvalidInputError,
    build_catalog,
    build_from_raw,
)
from metamart.plans.intake import prepare_descriptors, store_raw_layer
from metamart.plans.merge import (
    IncrementalLinksMart,
    IncrementalNodesMart,
    IncrementalSearchEntriesMart,
)
from metamart.plans.publish import dry_run, publish, publish_changes
from metamart.plans.refresh import refresh_catalog
from metamart.queries import discover_queries
from metamart.session import create_session
from metamart.sources.descriptors import (
    DEFAULT_TARGET,
    DeploymentTarget,
    read_descriptor_records,
)
from metamart.sources.documents import DESCRIPTOR, Documents
from metamart.sources.folders import DEFAULT_LAYOUT, read_folders
from metamart.sources.raw import IncompleteRawLayerError, RawLayer
from metamart.sources.registry import (
    InvalidRegistryError,
    read_registry,
    require_non_empty_registry,
)
from metamart.sources.uploads import UploadLog
from metamart.storage.jdbc import JdbcServingStore
from metamart.storage.marts import MartStore, MissingMartError, IncompleteBuildError
from metamart.storage.serving import BATCH_SIZE, FileServingStore, ServingStore
from metamart.storage.table import StoredTable
from metamart.streaming.activity import UploadActivityStream
from metamart.streaming.bursts import UploadBurstStream
from metamart.streaming.job import read_upload_stream
from metamart.streaming.marts import NodesStream, SearchEntriesStream
from metamart.streaming.pairing import RunPairingStream

log = logging.getLogger("metamart")

# Serving database credentials are read from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {
    "user": "METAMART_JDBC_USER",
    "password": "METAMART_JDBC_PASSWORD",
}

_EXPECTED_ERRORS = (
    InvalidInputError,
    InvalidRegistryError,
    IncompleteRawLayerError,
    MissingMartError,
    IncompleteBuildError,
    FileNotFoundError,
)
_MERGED_MARTS = {
    "nodes": IncrementalNodesMart,
    "links": IncrementalLinksMart,
    "search": IncrementalSearchEntriesMart,
}
_MART_STREAMS = {"nodes": NodesStream, "search": SearchEntriesStream}
_TRAFFIC_STREAMS = {
    "activity": UploadActivityStream,
    "bursts": UploadBurstStream,
    "pairing": RunPairingStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "storage", None) and not options.registry:
        parser.error("--storage needs --registry")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or create_session(), options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Normalise the descriptors into JSON records."""
    prepare_descriptors(_documents(spark, options), options.output)


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse the live documents once and keep them as raw tables."""
    records = (
        read_descriptor_records(spark, options.descriptor_records)
        if options.descriptor_records
        else None
    )
    store_raw_layer(
        _documents(spark, options), RawLayer(spark, options.output), records
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build, check and store the marts."""
    store = MartStore(spark, options.marts)
    if options.raw:
        build_from_raw(
            RawLayer(spark, options.raw),
            store,
            strict=options.strict,
            marts=options.only,
        )
    else:
        build_catalog(
            _documents(spark, options), store, strict=options.strict, marts=options.only
        )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the serving tables from the stored marts."""
    marts = MartStore(spark, options.marts)
    if options.dry_run:
        statements = dry_run(marts, options.dry_run, options.batch_size)
        log.info("%d statements written to %s", statements.count(), options.dry_run)
    elif options.changes_only:
        publish_changes(
            marts, _serving_store(spark, options.serving), options.batch_size
        )
    else:
        publish(marts, _serving_store(spark, options.serving), options.batch_size)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare, build and publish in one go."""
    marts = MartStore(spark, options.marts)
    serving = _serving_store(spark, options.serving)
    refresh_catalog(_documents(spark, options), marts, serving, options.strict)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring one mart up to date by redoing only the changed datasets."""
    uploads = UploadLog(spark, options.tables)
    mart = _MERGED_MARTS[options.mart](spark, options.output)
    registry = require_non_empty_registry(uploads.registry)
    log.info(
        "%d datasets redone",
        mart.merge(uploads.labelled_uploads(*mart.artifacts), registry).count(),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the uploads as their files arrive."""
    if options.job in _MART_STREAMS:
        job = _MART_STREAMS[options.job](
            spark, options.output, UploadLog(spark, options.tables).registry
        )
    else:
        job = _TRAFFIC_STREAMS[options.job](spark, options.output)
    streams = {
        artifact: read_upload_stream(spark, options.tables, artifact)
        for artifact in job.artifacts
    }
    job.start(streams, options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(
        discover_queries()[options.name](spark, options.tables), options.output
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on every dataset from the stored marts."""
    _write_or_show(dataset_report(MartStore(spark, options.marts)), options.output)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that stored tables no longer use, one per line, for a retention job to remove."""
    for path in options.table:
        for folder in StoredTable(spark, path, StructType()).superseded_folders():
            print(folder)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _documents(spark: SparkSession, options: argparse.Namespace) -> Documents:
    target = DeploymentTarget(options.target, options.fallback_url)
    if options.tables:
        documents = UploadLog(spark, options.tables).documents(target)
    else:
        layout = DEFAULT_LAYOUT | {DESCRIPTOR: options.descriptor_file}
        registry = read_registry(spark, options.registry)
        documents = read_folders(
            options.storage, registry, target, layout, options.by_name
        )
    require_non_empty_registry(documents.registry)
    return documents


def _serving_store(spark: SparkSession, location: str) -> ServingStore:
    if not location.startswith("jdbc:"):
        return FileServingStore(spark, location)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcServingStore(spark, location, credentials)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metamart", description="Build, serve and analyse a metadata catalog."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    tables_arg = {
        "metavar": "FOLDER",
        "help": "folder of the registry and upload tables",
    }
    marts_arg = {"metavar": "FOLDER", "required": True, "help": "the mart store"}
    serving_arg = {
        "metavar": "FOLDER_OR_URL",
        "help": "the serving store: a folder or a jdbc: URL",
    }
    output_arg = {
        "metavar": "FOLDER",
        "required": True,
        "help": "where the result is kept",
    }
    optional_output_arg = {
        "metavar": "FOLDER",
        "help": "a new folder for the result; without it, show a few rows",
    }
    strict_arg = {
        "action": "store_true",
        "help": "fail on missing documents and unreadable values",
    }

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_source_args(
        command: argparse.ArgumentParser, allow_raw: bool = False
    ) -> argparse.ArgumentParser:
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", **tables_arg)
        source.add_argument(
            "--storage",
            metavar="FOLDER",
            help="folder that holds one folder per dataset",
        )
        if allow_raw:
            source.add_argument(
                "--raw",
                metavar="FOLDER",
                help="raw tables, as the command store wrote them",
            )
        command.add_argument(
            "--by-name",
            action="store_true",
            help="with --storage: open the files without listing it",
        )
        command.add_argument(
            "--registry",
            metavar="PATH",
            help="with --storage: the datasets, as Parquet or YAML",
        )
        command.add_argument(
            "--descriptor-file",
            default=DEFAULT_LAYOUT[DESCRIPTOR],
            help="with --storage: its name",
        )
        command.add_argument(
            "--target",
            default=DEFAULT_TARGET.name,
            help="the target whose public URL is published",
        )
        command.add_argument(
            "--fallback-url",
            default=DEFAULT_TARGET.fallback_url,
            help="for targets without a URL",
        )
        return command

    add_source_args(add_command("prepare", _prepare)).add_argument(
        "--output", **output_arg
    )

    store = add_source_args(add_command("store", _store))
    store.add_argument("--output", **output_arg)
    store.add_argument(
        "--descriptor-records",
        metavar="FOLDER",
        help="normalised descriptors to use, as *_meta.json",
    )

    build = add_source_args(add_command("build", _build), allow_raw=True)
    build.add_argument("--marts", **marts_arg)
    build.add_argument("--strict", **strict_arg)
    build.add_argument(
        "--only",
        nargs="+",
        choices=ALL_MARTS,
        default=ALL_MARTS,
        metavar="MART",
        help="just these",
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--marts", **marts_arg)
    destination = publish_parser.add_mutually_exclusive_group(required=True)
    destination.add_argument("--serving", **serving_arg)
    destination.add_argument(
        "--dry-run",
        metavar="FOLDER",
        help="write the statements here and publish nothing",
    )
    publish_parser.add_argument(
        "--changes-only",
        action="store_true",
        help="send only inserts, updates and deletes",
    )
    publish_parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per batch"
    )

    refresh = add_source_args(add_command("refresh", _refresh))
    refresh.add_argument("--marts", **marts_arg)
    refresh.add_argument("--serving", required=True, **serving_arg)
    refresh.add_argument("--strict", **strict_arg)

    merge = add_command("merge", _merge)
    merge.add_argument("mart", choices=_MERGED_MARTS)
    merge.add_argument("--tables", required=True, **tables_arg)
    merge.add_argument("--output", **output_arg)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=[*_MART_STREAMS, *_TRAFFIC_STREAMS])
    stream.add_argument("--tables", required=True, **tables_arg)
    stream.add_argument("--output", **output_arg)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and stop",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="folder of upload tables or of raw tables",
    )
    query.add_argument("--output", **optional_output_arg)

    report = add_command("report", _report)
    report.add_argument("--marts", **marts_arg)
    report.add_argument("--output", **optional_output_arg)

    add_command("superseded", _superseded).add_argument(
        "table", nargs="+", metavar="FOLDER", help="a stored table"
    )
    return parser
