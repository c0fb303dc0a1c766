"""A globally sorted capture index, built by merging the sorted runs stored alongside the archives.

A run is a text file with one line per record: URL key, timestamp, page id, record type, payload digest, archive, offset
and length. Runs are never re-sorted. They are range-partitioned on shared bounds, and each task merges the segments in
its range with a loser tree. Bounds are whole lines, so even a single URL's captures can span many tasks.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from io import BytesIO
from itertools import groupby, islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, zeroifnull

from dunlake.llm.ranges import compute_range_bounds
from dunlake.sources.files import Folder

# Range bounds are sent to every task. These two limits cap them at 32 MB and only affect partition balance.
MAX_BOUND_LENGTH = 1 << 10
_MAX_PARTITIONS = 1 << 15

_FIELDS = {
    "url_key": pa.string(),
    "timestamp": pa.string(),
    "page_id": pa.int64(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
}
_SCHEMA = (
    "url_key string, timestamp string, page_id long, record_type string, payload_digest string, archive string, "
    "offset long, length long, part int, place long"
)
_MISSING = "-"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?:80|443)|(?P<port>:\d+))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_MAX_LINE_SENTINEL = b"\xff"
_LINES_PER_BATCH = 10_000


def percent_encode_url(url: str | bytes) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=_VISIBLE_ASCII)


def url_key(url: str | bytes) -> str:
    """A key that the spellings of one address share, and that sorts a site together: ``org,example)/a?x=1&y=2``."""
    host, port, path, query = _URL.fullmatch(percent_encode_url(url).lower()).groups("")
    labels = reversed(host.removeprefix("www.").rstrip(".").split("."))
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{','.join(labels)}{port}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def format_index_line(*fields: object) -> bytes:
    """Serialize fields as a space-delimited index line, writing ``-`` for ``None``."""
    return (
        " ".join(_MISSING if field is None else str(field) for field in fields) + "\n"
    ).encode()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per completed archive: archive and run file names, ``n_records`` and sampled lines (``fences``)."""
    schema = "archive string, run string, n_records long, fences array<string>"
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def merge_index(
    spark: SparkSession, folder: str, captures_per_part: int = 250_000
) -> DataFrame:
    """Return all captures in an archive folder, sorted by ``url_key``, ``timestamp`` and ``page_id`` as a string.

    The order is global: ``part`` is the partition id and ``place`` the position within it. Each task holds about
    ``captures_per_part`` lines. Duplicate captures are kept, and a folder without archives yields an empty result.
    """
    manifest = read_manifest(spark, folder)
    folder_uri = Folder(spark, folder).uri()
    n_runs, n_captures = manifest.agg(
        count("*"), zeroifnull(F.sum("n_records"))
    ).first()
    n_partitions = min(
        _MAX_PARTITIONS,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_captures / captures_per_part),
        ),
    )
    range_starts = compute_range_bounds(
        manifest.select(explode("fences").alias("fence")), col("fence"), n_partitions
    )
    bounds = [start.encode() for start in range_starts.values()][1:]

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder_uri)
        for name in (name for batch in batches for name in batch["run"].to_pylist()):
            with filesystem.open_input_stream(f"{root}/{name}") as stream:
                ranges = groupby(
                    BytesIO(stream.read()), lambda line: bisect_right(bounds, line)
                )
            partition_ids, segments = zip(
                *((partition_id, b"".join(lines)) for partition_id, lines in ranges)
            )
            yield pa.record_batch(
                {
                    "part": pa.array(partition_ids, pa.int32()),
                    "lines": pa.array(segments, pa.binary()),
                }
            )

    segments_df = (
        manifest.select("run")
        .repartition(max(1, min(n_runs, n_partitions)))
        .mapInArrow(split_runs, "part int, lines binary")
    )
    return segments_df.repartitionById(len(bounds) + 1, "part").mapInArrow(
        _merge_partition, _SCHEMA
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures with a URL's canonical key, oldest first. On a stored index, the filter is pushed down."""
    return index.filter(col("url_key") == url_key(url)).orderBy("part", "place")


def merge_runs(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs of ASCII lines with a loser tree, using one comparison per line per tree level.

    Each internal node stores the run that lost there, so advancing the winner replays only its own path to the root.
    """
    heads = [next(run, _MAX_LINE_SENTINEL) for run in runs]
    n_runs = len(runs)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )

    winner = winners[1] if runs else None
    while runs and heads[winner] is not _MAX_LINE_SENTINEL:
        yield heads[winner]
        heads[winner] = next(runs[winner], _MAX_LINE_SENTINEL)
        node = winner + n_runs
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = [segment for batch in batches for segment in batch.to_pylist()]
    merged = merge_runs([BytesIO(segment["lines"]) for segment in segments])
    n_emitted = 0
    while lines := list(islice(merged, _LINES_PER_BATCH)):
        fields = pc.ascii_split_whitespace(pa.array(lines, pa.string()))
        columns = {}
        for i, (name, dtype) in enumerate(_FIELDS.items()):
            raw_values = pc.list_element(fields, i)
            columns[name] = pc.if_else(
                pc.equal(raw_values, _MISSING), None, raw_values
            ).cast(dtype)
        partition_ids = np.full(len(lines), segments[0]["part"], np.int32)
        yield pa.record_batch(
            columns
            | {"part": partition_ids, "place": n_emitted + np.arange(len(lines))}
        )
        n_emitted += len(lines)
