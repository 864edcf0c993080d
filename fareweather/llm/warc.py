"""Write web pages to WARC archives, and read archives of any size in parallel.

Tasks access the files through PyArrow, so the folder may be on a shared disk, HDFS, S3 or GCS.
"""

import io
import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    explode,
    least,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    sequence,
    sha1,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from fareweather.llm import warc_format
from fareweather.llm.tasks import Batches, Columns, split_by_bytes, map_batches
from fareweather.operators.joins import lookup_join, skew_join
from fareweather.sources.files import Folder
from fareweather.sources.scratch import materialize, scratch_scope

# The standard WARC profile URI for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BUFFER_BYTES = 1 << 20
_LEAST_SPLIT, _GREATEST_SPLIT = 1 << 16, 1 << 27

_RECORD_SCHEMA = (
    "file string, offset bigint, headers map<string, string>, http_headers map<string, string>, "
    "payload binary"
)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def payload_digest(payload: Column) -> Column:
    """Compute the WARC digest: SHA-1 in upper-case Base32, eight characters per ten hex digits."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["refers_to"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest, date)
        headers["Refers-To-Page-ID"] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", http_headers, payload if original_id is None else b""
    )
    return warc_format.compress_record(headers, block)


def _write_temp_file(batches: Batches, folder: str, date: str) -> Iterator[Columns]:
    """Write a partition to a hidden temporary file that is unique to this task attempt."""
    slices = split_by_bytes(batches, "payload")
    if (first := next(slices, None)) is None:
        return
    fs, path = _resolve_path(folder)
    temp_name, count = f".draft-{uuid.uuid4().hex}", 0
    with fs.open_output_stream(f"{path}/{temp_name}", compression=None) as out:
        for batch in chain([first], slices):
            out.write(
                b"".join(_build_page_record(page, date) for page in batch.to_pylist())
            )
            count += batch.num_rows
    yield [temp_name], [f"part-{TaskContext.get().partitionId():06}.warc.gz"], [count]


def _publish(batches: Batches, folder: str) -> Iterator[Columns]:
    """Rename temporary files to their final names. Idempotent across task attempts."""
    fs, path = _resolve_path(folder)
    for batch in batches:
        for row in batch.to_pylist():
            try:
                fs.move(f"{path}/{row['draft']}", f"{path}/{row['name']}")
            except OSError:
                if not fs.get_file_info(f"{path}/{row['name']}").is_file:
                    raise
        yield [batch["records"]]


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new folder; return the record count.

    The payload is the HTML in UTF-8. Among duplicate payloads of at least ``min_revisit_bytes``,
    the highest ``page_id`` is a response and the others are revisits of it. Files are committed
    only after all write tasks succeed, so failed or retried attempts leave no visible records.

    Null HTML becomes an empty payload, and long pages are not truncated. URLs are percent-encoded
    and default to ``about:blank``. A null id sorts lowest, and rows that tie for the highest id
    are all responses. Other columns are ignored, and empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if any(not name.startswith(".") for name in target.names()):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = _resolve_path(target.path)
    fs.create_dir(path)

    page_id = col("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        page_id.cast("bigint"),
        col("url").cast("binary"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    duplicate_digests = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_id).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    page_records = lookup_join(
        hashed_pages, duplicate_digests, ["digest"], "left"
    ).select(*hashed_pages.columns, nullif("original", page_id).alias("refers_to"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_temp_file, folder=target.path, date=date)
    temp_files = materialize(
        map_batches(page_records, write, "draft string, name string, records bigint")
    )
    # A rename is a copy on object stores, so distribute the renames across tasks too.
    published = map_batches(
        temp_files, partial(_publish, folder=target.path), "records bigint"
    )
    record_count = published.agg(zeroifnull(F.sum("records"))).first()[0]
    target.create("_SUCCESS", b"")
    return record_count


def _read_range(path: str, size: int, start: int, end: int) -> Iterator[Columns]:
    fs, fs_path = _resolve_path(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        for record in warc_format.iter_records_in_range(file, size, start, end):
            http_headers, payload = None, record.block
            if record.headers.get("content-type", "").startswith("application/http"):
                http_headers, payload = warc_format.parse_message(record.block)
            rows.append((path, record.offset, record.headers, http_headers, payload))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= _BUFFER_BYTES:
                yield list(zip(*rows, strict=True))
                rows, buffered_bytes = [], 0
    yield list(zip(*rows, strict=True))


def _read_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            try:
                yield from _read_range(**byte_range)
            except warc_format.CorruptArchiveError as error:
                error.add_note(f"in {byte_range['path']}")
                raise


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the folder's ``*.warc.gz`` files into one row per record.

    Returns ``file``, ``offset``, ``headers``, ``http_headers`` (null for non-HTTP records) and
    ``payload``. Files are divided into splits of ``split_bytes``, by default sized to use all
    cores. Each task finds the first top-level gzip member in its split and reads the records that
    start within the split, so the result does not depend on split boundaries. A corrupt file fails
    the read with its path and byte offset; a folder without archives returns no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    files = listing.select("path", col("length").alias("size")).filter("size > 0")
    total_bytes = files.agg(F.sum("size")).first()[0] or 1
    if split_bytes is None:
        bytes_per_task = total_bytes // (4 * spark.sparkContext.defaultParallelism)
        split_bytes = min(max(bytes_per_task, _LEAST_SPLIT), _GREATEST_SPLIT)
    starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    ranges = files.withColumn("start", explode(starts)).withColumn(
        "end", least(col("start") + split_bytes, "size")
    )
    n_partitions = math.ceil(total_bytes / max(split_bytes, _LEAST_SPLIT))
    return map_batches(
        ranges.repartitionByRange(n_partitions, "path", "start"),
        _read_ranges,
        _RECORD_SCHEMA,
    )


def summarize_page_records(records: DataFrame) -> DataFrame:
    """Summarise the response and revisit records returned by ``read_archives``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed from the
    payload bytes for a response, and taken from the headers for a revisit.
    """
    headers = col("headers")
    payload = col("payload")
    record_type = headers["warc-type"]
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    is_revisit = record_type == "revisit"
    return records.filter(record_type.isin("response", "revisit")).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(payload_digest(payload))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(~is_revisit, payload).alias("payload"),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``(page_id, url, html)``. A revisit whose response is missing has null HTML."""
    pages = materialize(summarize_page_records(records))
    responses = pages.filter("record_type = 'response'")
    revisits = pages.filter("record_type = 'revisit'").drop("payload")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    restored = responses.unionByName(
        skew_join(revisits, payloads, ["payload_digest"], "left")
    )
    return restored.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )
