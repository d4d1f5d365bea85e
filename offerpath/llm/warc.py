"""Write pages to Zstandard-compressed WARC archives and read them, one file at a time per task."""

import posixpath
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from offerpath.checks import InputError
from offerpath.llm import warc_format
from offerpath.llm.arrays import slice_by_text_bytes
from offerpath.llm.frames import store
from offerpath.llm.tasks import Batches, map_batches
from offerpath.operators.joins import lookup
from offerpath.storage import Storage, literal_path

EXTENSION = ".warc.zst"

# Custom WARC header that stores the page ID.
PAGE_ID_FIELD = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_BATCH_BYTES = 4 * 2**20


def _batch_by_size(
    items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _format_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_format.payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    return warc_format.format_record(headers, block)


def _build_archives(date: str, archive_bytes: int, batches: Batches) -> Iterator[dict]:
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_by_text_bytes(batch["payload"])
    )
    records = (
        _format_page(page, date) for chunk in chunks for page in chunk.to_pylist()
    )
    # Spark's text writer appends a newline to each value, which completes this skippable frame.
    trailer = warc_format.skippable_frame(b"\n")[:-1]
    for group in _batch_by_size(
        ((record, len(record)) for record in records), archive_bytes
    ):
        yield {"archive": [warc_format.compress_archive(group) + trailer]}


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``payload`` and, for duplicates, the ``original`` page it revisits."""
    payload = coalesce("html", lit("")).cast("binary")
    payload_hash = unhex(sha2(payload, 256))
    hashed = pages.select(col("page_id").cast("long"), "url", payload, payload_hash)
    hashed = hashed.toDF("page_id", "url", "payload", "payload_hash")
    page_key = struct("page_id", "url")
    originals = store(
        hashed.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_hash")
        .agg(F.max(page_key).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(page_key != col("original"), col("original")).alias("original")
    return lookup(hashed, originals, ["payload_hash"]).select(
        "page_id", "url", "payload", original
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one WARC record per row to a new or empty ``folder``.

    Each file targets ``archive_bytes`` of uncompressed records. Files are written through Spark's
    commit protocol, so a failed task leaves no partial or duplicate files.

    Pages with identical ``html`` of at least ``min_revisit_bytes`` are deduplicated: the one with
    the largest (``page_id``, ``url``) becomes a response, and the rest become revisit records
    without a payload.

    Null ``html`` becomes an empty payload, a null ``url`` becomes "about:blank", and null IDs sort
    lowest. Duplicate rows are written as identical records. Other columns are ignored.
    """
    storage = Storage(pages.sparkSession)
    if storage.names(folder):
        raise InputError(f"The folder {folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build = partial(_build_archives, date, archive_bytes)
    archives = map_batches(
        _with_originals(pages, min_revisit_bytes), build, "archive binary"
    )
    staging = storage.temporary_folder(f"{folder}/_staging")
    try:
        writer = archives.select(col("archive").cast("string")).write
        writer.options(maxRecordsPerFile=1, compression="none").text(
            f"{staging.path}/files"
        )
        paths = storage.matching(f"{literal_path(staging.path)}/files/part-*")
        names = (f"pages-{index:06d}{EXTENSION}" for index in range(len(paths)))
        storage.move_all(
            {path: posixpath.join(folder, name) for path, name in zip(paths, names)}
        )
    finally:
        staging.remove()


def _read_files(
    strict: bool, max_record_bytes: int, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = warc_format.read_archive(content.as_py(), max_record_bytes)
            sized_records = (
                (record, 512 + len(record.payload or b"")) for record in records
            )
            for group in _batch_by_size(sized_records, _BATCH_BYTES):
                if strict and (
                    corrupt := next((record for record in group if record.error), None)
                ):
                    raise warc_format.CorruptRecordError(
                        f"{path} at byte {corrupt.offset}: {corrupt.error}"
                    )
                columns = dict(zip(warc_format.Record._fields, zip(*group)))
                yield {"file": pa.repeat(path, len(group)), **columns}


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``file``, the frame's ``offset``, ``headers`` (keyed by lowercase name),
    ``payload`` and ``error``. Each task holds one compressed file in memory. An empty file or
    folder produces no rows.

    A valid record has a known version, all mandatory fields, a block of the declared length, and a
    payload that matches its SHA-1 digest, if present. An invalid record fails the read in
    ``strict`` mode; otherwise it becomes a row with only ``file``, ``offset`` and ``error`` set.
    """
    files = spark.read.load(
        literal_path(path), "binaryFile", pathGlobFilter=f"*{EXTENSION}"
    )
    return map_batches(
        files.select("path", "content"),
        partial(_read_files, strict, max_record_bytes),
        "file string, offset long, headers map<string, string>, payload binary, error string",
    )
