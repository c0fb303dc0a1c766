"""Write web pages to WARC 1.1 archives (ISO 28500) and read captures back through their index.

Each record is a separate gzip member, so it can be read by offset. Tasks write directly to the shared folder, which
may be on any file system that PyArrow supports. Each task attempt uses unique file names, and only archives listed in
the manifest are considered committed, so failed or retried tasks never drop or duplicate a record.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    left,
    lit,
    nullif,
    octet_length,
    replace,
    sha2,
    struct,
    unhex,
    when,
)

from dunlake.llm.batches import split_batches_by_bytes, to_utf8_bytes
from dunlake.llm.capture_index import (
    MAX_BOUND_LENGTH,
    format_index_line,
    url_key,
    percent_encode_url,
)
from dunlake.operators.skew import LookupTable
from dunlake.sources.files import Folder

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_GZIP, _GZIP_LEVEL = 31, 1
_RECORDS_PER_ARCHIVE = 200_000
_LINES_PER_FENCE_POINTER = 64
_READ_RANGE_BYTES = 4 << 20
_RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "part": pa.int32(),
        "place": pa.int64(),
    }
)
_RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary, part int, place long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new folder, with a sorted index run per archive.

    ``captured_at`` is the capture time in UTC. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id becomes the response record, and the others become revisit records with no payload.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null time becomes the Unix
    epoch. Pages may be of any length. Duplicate rows each get a record, and a row without an id is always a response.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    date = coalesce(
        captured_at.cast("timestamp_ntz"), lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    normalized = pages.select(
        col("page_id").cast("long"),
        to_utf8_bytes(coalesce(nullif("url", lit("")), lit(_NO_URL))).alias("url"),
        concat(replace(left(date, lit(19)), lit(" "), lit("T")), lit("Z")).alias(
            "date"
        ),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    originals = (
        normalized.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url", "date")).alias("original"),
            F.min("page_id").alias("first"),
        )
        .filter(col("first") < col("original.page_id"))
    )
    joined = (
        LookupTable(originals.drop("first"), ["content"])
        .join(normalized, "left")
        .drop("content")
    )
    captures = joined.withColumn(
        "original", when(col("page_id") < col("original.page_id"), col("original"))
    )
    folder_uri = Folder(pages.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        page_iter = (
            page
            for batch in split_batches_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            yield _write_archive(
                chain([first_page], page_iter), fs, root, archive_bytes
            )

    manifest = captures.mapInArrow(
        write_partition,
        "archive string, run string, n_records long, fences array<string>",
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows of the merged index, keeping each row's ``part`` and ``place``.

    A revisit has a null ``payload``, the original payload's digest and size, and the response's id in ``refers_to``.
    A digest mismatch in a response fails the job. Nearby records are coalesced into a single range read.
    """
    spark = index.sparkSession
    folder_uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for capture, compressed in _fetch_records(
            (row for batch in batches for row in batch.to_pylist()), folder_uri
        ):
            record = zlib.decompress(compressed, _GZIP)
            records.append(
                parse_record(record)
                | {"part": capture["part"], "place": capture["place"]}
            )
            if (n_bytes := n_bytes + len(record)) >= _READ_RANGE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD)

    range_id = floor(col("offset") / _READ_RANGE_BYTES).alias("stretch")
    locations = index.select("archive", range_id, "offset", "length", "part", "place")
    # Set the partition count explicitly: index rows are far smaller than their records, so Spark would missize tasks.
    partitioned = locations.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "archive", "stretch"
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse an uncompressed response or revisit record into its fields."""
    headers, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(headers["content-length"])])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == RESPONSE
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload": payload if is_response else None,
    }


def _write_archive(
    pages: Iterator[dict], fs: FileSystem, root: str, archive_bytes: int
) -> pa.RecordBatch:
    """Consume pages until the archive is full, write its sorted index run, and return its manifest row."""
    stem = uuid.uuid4().hex
    archive = f"{stem}.warc.gz"
    run_file = f"{stem}.cdx"
    lines = []
    with fs.open_output_stream(
        f"{root}/{archive}", compression=None, buffer_size=_READ_RANGE_BYTES
    ) as stream:
        offset = 0
        for page in pages:
            digest = _digest(page["payload"])
            length = stream.write(
                zlib.compress(_format_record(page, digest), _GZIP_LEVEL, _GZIP)
            )
            timestamp, warc_type = "".join(filter(str.isdigit, page["date"])), (
                REVISIT if page["original"] else RESPONSE
            )
            key = url_key(page["url"])
            lines.append(
                format_index_line(
                    key,
                    timestamp,
                    page["page_id"],
                    warc_type,
                    digest,
                    archive,
                    offset,
                    length,
                )
            )
            offset += length
            if offset >= archive_bytes or len(lines) == _RECORDS_PER_ARCHIVE:
                break
    lines.sort()
    with fs.open_output_stream(f"{root}/{run_file}") as stream:
        stream.write(b"".join(lines))
    fences = [
        line[:MAX_BOUND_LENGTH].decode()
        for line in lines
        if zlib.crc32(line) % _LINES_PER_FENCE_POINTER == 0
    ]
    fence_array = pa.array([fences], pa.list_(pa.string()))
    return pa.record_batch(
        {
            "archive": [archive],
            "run": [run_file],
            "n_records": [len(lines)],
            "fences": fence_array,
        }
    )


def _format_record(page: Mapping[str, Any], digest: str) -> bytes:
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": percent_encode_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _header("WARC/1.1", headers) + block + b"\r\n\r\n"


def _fetch_records(
    captures: Iterator[dict], folder_uri: str
) -> Iterator[tuple[dict, memoryview]]:
    """Yield each capture with its compressed record. Captures must be sorted by archive and offset."""
    fs, root = FileSystem.from_uri(folder_uri)
    for (archive, _), group in groupby(
        captures, lambda capture: (capture["archive"], capture["stretch"])
    ):
        range_captures = list(group)
        start = range_captures[0]["offset"]
        end = range_captures[-1]["offset"] + range_captures[-1]["length"]
        with fs.open_input_file(f"{root}/{archive}") as file:
            data = memoryview(file.read_at(end - start, start))
        for capture in range_captures:
            yield capture, data[capture["offset"] - start :][: capture["length"]]


def _record_id(page: Mapping[str, Any], digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without reading it."""
    name = (
        f"{percent_encode_url(page['url'])} {page['date']} {page['page_id']} {digest}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
