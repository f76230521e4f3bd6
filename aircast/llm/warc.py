"""Write, normalise and read WARC web archives.

An archive gzipped as a single stream is not splittable, so one task must read it sequentially. `normalise_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets.
`read_archives` can then read any archive's records in parallel.

Tasks stream files through Arrow filesystems, so folders must be accessible from every executor. File names depend only
on a task's input, so a retried task overwrites its own output.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aircast.errors import InvalidDataError
from aircast.llm.batches import SLICE_BYTES, slice_by_size, slice_texts
from aircast.llm.bloom import BloomFilter
from aircast.llm.groups import with_group_aggregates, with_row_ids
from aircast.llm.warc_files import (
    WarcRecord,
    create_file,
    open_file,
    read_records,
    serialize_record,
)
from aircast.sources import files
from aircast.sources.scratch import materialize

DEFAULT_CAPTURE_TIME = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".index.jsonl"
TASK_BYTES = 2**26

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_WRITE_REPORT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALISE_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = DEFAULT_CAPTURE_TIME,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to single-stream gzip archives in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the
    `response` and the rest become `revisit` records, with null ids sorting lowest. Only candidate duplicates are
    shuffled. Null html is written as empty, a null url as `about:blank`, and payloads are never truncated. Duplicate
    rows each get a record, empty input writes no files, and other columns are ignored. Returns each archive's `path`
    and record count (`records`).
    """
    write = partial(
        _write_partition,
        folder=_create_output_folder(pages.sparkSession, folder),
        date=captured_at,
        level=level,
    )
    return materialize(
        _with_original_captures(pages, min_revisit_bytes).mapInArrow(
            write, from_arrow_schema(_WRITE_REPORT_SCHEMA)
        )
    )


def normalise_archives(
    archives: DataFrame, folder: str, strict: bool = True, level: int = 6
) -> DataFrame:
    """Rewrite the gzip archive at each `path` into a new `folder`, with one gzip member per record and a sidecar index.

    Records are streamed one at a time and preserved byte for byte. A corrupt archive raises an error if `strict`;
    otherwise the records before the corruption are kept. Null paths are skipped and duplicate paths are read once.
    Returns each archive's `source`, new `path`, record count (`records`) and error message, if any (`damage`).
    """
    spark = archives.sparkSession
    sources = materialize(archives.select("path").dropna().distinct())
    normalise = partial(
        _normalise_batches,
        folder=_create_output_folder(spark, folder),
        strict=strict,
        level=level,
    )
    repartitioned = sources.repartition(max(sources.count(), 1))
    return materialize(
        repartitioned.mapInArrow(normalise, from_arrow_schema(_NORMALISE_REPORT_SCHEMA))
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` archive under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes: `archive`, `offset`, `length`, `record_id`, `record_type` and `url`."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_archives(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read records from a normalised folder by offset, optionally filtering the index with `predicate` first.

    Returns `record_id`, `record_type`, `url`, `page_id`, `refers_to_record`, the stored `payload`, and its base32
    SHA-1 as `payload_digest`.
    """
    index = read_index(spark, folder).where(
        lit(True) if predicate is None else predicate
    )
    compressed_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        compressed_bytes // TASK_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    members = index.select("archive", "offset", "length").repartitionByRange(
        n_partitions, "archive", "offset"
    )
    fetch = partial(_fetch_members, folder=files.qualify_path(spark, folder))
    return members.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    A revisit takes the payload size and digest of the response it references, and that response's page id as
    `refers_to`. All three are null if the response is missing from `records`.
    """
    is_revisit = col("record_type") == "revisit"
    payload_info = struct(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    captures = records.where(col("record_type").isin("response", "revisit")).select(
        "page_id",
        "record_type",
        struct(
            when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
        ).alias("response_id"),
        when(~is_revisit, payload_info).alias("stored"),
    )
    resolved = with_group_aggregates(
        with_row_ids(captures), "response_id", "row_id", response=(F.max, "stored")
    )
    return resolved.withColumn("response", coalesce("stored", "response")).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if files.list_names(spark, folder):
        raise InvalidDataError(
            f"Archives go to a new or empty folder, but {folder} holds files."
        )
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `capture` and `payload`, plus the `original` capture if the page is a revisit."""
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    payload_hash = xxhash64("payload")

    def build_capture(*extra_keys: Column) -> Column:
        identity = md5(to_json(struct("page_id", "url", payload_hash, *extra_keys)))
        return struct("page_id", "url", identity.alias("identity"))

    candidates, unique = BloomFilter.of(rows, payload_hash, times=2).split(
        rows, payload_hash
    )
    with_ids = with_row_ids(candidates.withColumn("digest", sha2("payload", 256)))
    captures = with_ids.withColumn("capture", build_capture(col("row_id")))
    grouped = with_group_aggregates(
        captures, "digest", "row_id", last=(F.max, "capture")
    )
    is_revisit = (length("payload") >= min_revisit_bytes) & (
        col("capture.identity") != col("last.identity")
    )
    resolved = grouped.select(
        "capture", "payload", when(is_revisit, col("last")).alias("original")
    )
    return resolved.unionByName(
        unique.select(build_capture().alias("capture"), "payload"),
        allowMissingColumns=True,
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in slice_texts(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    with create_file(path) as stream, gzip.GzipFile(
        "", "wb", level, stream, mtime=0
    ) as gzip_file:
        for page in chain([first_page], pages):
            gzip_file.write(_serialize_page_record(**page, date=date))
            n_records += 1
    yield pa.record_batch([[path], [n_records]], schema=_WRITE_REPORT_SCHEMA)


def _serialize_page_record(
    capture: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not original:
        return serialize_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header.encode())


def _format_record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['identity'], version=3).urn}>"


def _sha1_base32(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], folder: str, strict: bool, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            _normalise(source, folder, strict, level)
            for source in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _NORMALISE_REPORT_SCHEMA)


def _normalise(source: str, folder: str, strict: bool, level: int) -> dict:
    name = f"{_sha1_base32(source.encode())[:16].lower()}-{posixpath.basename(source)}"
    path = f"{folder}/{name}"
    n_records = 0
    offset = 0
    error_message = None
    with open_file(source) as stream, create_file(
        path + INDEX_SUFFIX
    ) as index, create_file(path) as archive:
        try:
            for record in read_records(gzip.GzipFile("", "rb", fileobj=stream)):
                member = gzip.compress(record.to_bytes(), level, mtime=0)
                archive.write(member)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    **_extract_index_fields(record),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (InvalidDataError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if strict:
                raise InvalidDataError(
                    f"{source} is damaged after {n_records} records: {error}"
                ) from error
            error_message = str(error)
    return {
        "source": source,
        "path": path,
        "records": n_records,
        "damage": error_message,
    }


def _extract_index_fields(record: WarcRecord) -> dict:
    column_to_field = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {
        column: record.fields.get(field) for column, field in column_to_field.items()
    }


def _fetch_members(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            for archive, entries in groupby(
                batch[rows].to_pylist(), itemgetter("archive")
            ):
                with open_file(f"{folder}/{archive}") as stream:
                    records = [
                        _parse_member(stream.read_at(entry["length"], entry["offset"]))
                        for entry in entries
                    ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_member(member: bytes) -> dict:
    (record,) = read_records(io.BytesIO(gzip.decompress(member)))
    page_id = record.fields.get("page-id")
    payload = record.payload()
    return {
        **_extract_index_fields(record),
        "page_id": int(page_id) if page_id else None,
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": _sha1_base32(payload),
    }
