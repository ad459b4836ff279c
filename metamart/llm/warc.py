"""Read and write web pages as WARC archives, with payload deduplication.

Tasks stream archives through Arrow file systems, so memory use does not depend on archive size. Each task attempt
writes uniquely named files, and the manifest, a Parquet table committed by Spark, is the source of truth for which
files are valid. A lost executor therefore leaves at most orphaned files behind.

Null html defaults to an empty payload, a null url to ``about:blank`` and a null timestamp to the epoch. Every row
produces a record, including duplicate rows. A page with a null id is always written as a response and is never
referenced by a revisit. Other columns are ignored.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from metamart.distributed.joins import lookup_join
from metamart.llm.characters import text_chunks
from metamart.llm.frames import broadcast_if_small
from metamart.llm.warc_records import pack_record, split_message, unpack_records
from metamart.storage.filesystem import HadoopFolder
from metamart.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 1 << 30

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder and return the manifest.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest id is written as the response
    and the others as revisit records, which keep only the HTTP headers.
    """
    spark = pages.sparkSession
    text = make_valid_utf8(coalesce(col("html"), lit("")))
    seconds = lit(None) if captured_at is None else unix_seconds(captured_at)
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce(seconds, lit(0)).cast("long").alias("seconds"),
        text.alias("text"),
        sha2(text, 256).alias("digest"),
    )
    with_originals = captures.join(
        broadcast_if_small(_find_revisits(captures)), ["page_id", "digest"], "left"
    )
    uri = HadoopFolder(spark, f"{folder}/archives").arrow_uri()
    manifest = with_originals.mapInArrow(
        lambda batches: _write(batches, uri, max_archive_bytes), _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, n_records, n_bytes)`` for each file that ``write_archives`` wrote to ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the responses and revisits of every ``archive`` as ``RECORD_SCHEMA`` rows. Revisits have a null payload."""

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(
            map(archive_records, iter_archive_names(batches))
        ):
            buffer.append(record)
            buffered_bytes += record["length"] + len(record["payload"] or b"")
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return repartition_archives(manifest).mapInArrow(
        read_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def repartition_archives(manifest: DataFrame) -> DataFrame:
    """Repartition to about one archive per task, even though the manifest rows themselves are tiny."""
    return manifest.select("archive").repartitionByRange(
        max(manifest.count(), 1), "archive"
    )


def iter_archive_names(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return chain.from_iterable(
        batch["archive"].drop_null().to_pylist() for batch in batches
    )


def archive_records(archive: str) -> Iterator[dict]:
    """Stream one archive's records. Response sizes and digests are recomputed, and a SHA-256 mismatch fails the job."""
    filesystem, path = FileSystem.from_uri(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        try:
            for offset, length, fields, block in unpack_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield {
                        **_parse_record(fields, block),
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }
        except ValueError as error:
            raise ValueError(f"{archive}: {error}") from error


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    def get_int(headers: dict[str, str], name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_fields, payload = split_message(block)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = declared_digest if algorithm == "sha256" else None
    if fields["warc-type"] == "revisit":
        payload = None
        size = get_int(http_fields, "content-length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not have its digest"
            )
    return {
        "page_id": get_int(fields, "page-id"),
        "url": fields.get("warc-target-uri", ""),
        "captured_at": fields.get("warc-date", ""),
        "record_type": fields["warc-type"],
        "refers_to": get_int(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return ``(page_id, digest, original)`` for pages that duplicate another's payload, without shuffling payloads."""
    is_eligible = col("page_id").isNotNull() & (
        octet_length("text") >= MIN_REVISIT_BYTES
    )
    digests = materialize(captures.where(is_eligible).drop("text"))
    original = F.min(struct("page_id", "url", "seconds")).alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = lookup_join(digests, originals, "digest").where(
        "page_id != original.page_id"
    )
    return materialize(duplicates.select("page_id", "digest", "original").distinct())


def _write(
    batches: Iterable[pa.RecordBatch], folder_uri: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    records = (
        _record(**page) for chunk in text_chunks(batches) for page in chunk.to_pylist()
    )
    for first_record in records:
        filename, count = f"{uuid.uuid4().hex}.warc.gz", 0
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            size = stream.write(_build_warcinfo_record(filename))
            for record in chain([first_record], records):
                count, size = count + 1, size + stream.write(record)
                if size >= max_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [f"{folder_uri}/{filename}"],
                "n_records": [count],
                "n_bytes": [size],
            }
        )


def _record(
    page_id: int | None,
    url: str,
    seconds: int,
    text: str,
    digest: str,
    original: dict | None,
) -> bytes:
    payload = text.encode()
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_id, target_uri, date = _build_capture_identifiers(
        page_id, url, seconds, digest
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": target_uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return pack_record(fields, headers.encode() + payload)
    refers_to_keys = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    fields |= dict(
        zip(refers_to_keys, _build_capture_identifiers(**original, digest=digest))
    )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return pack_record(fields, headers.encode())


def _build_capture_identifiers(
    page_id: int | None, url: str, seconds: int, digest: str
) -> tuple[str, str, str]:
    """Return a capture's record id, percent-encoded URI and date. The id is deterministic, so any task can derive it."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {seconds} {page_id} {digest}")
    return (
        f"<{record_id.urn}>",
        quote(url, _URI_SAFE_CHARS),
        _format_warc_date(_EPOCH + timedelta(seconds=seconds)),
    )


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        fields, b"software: metamart\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")
