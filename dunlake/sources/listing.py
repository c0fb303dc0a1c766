"""Discover input files and prepare them so that Spark reads all of them.

Spark's readers skip names that start with ``_`` or ``.``, infer compression from the extension alone and strip byte
order marks. The application therefore lists the files itself, inspects their first bytes and passes explicit paths.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, format_string, raise_error, timestamp_millis

from dunlake.operators.records import BYTE_ORDER_MARK
from dunlake.operators.skew import LookupTable
from dunlake.sources.files import SourceFile, Folder
from dunlake.sources.scratch import create_scratch_folder

# A path, or files that have been listed already.
FileSource = str | Sequence[SourceFile]

SOURCE = "_source"

# Extensions that Spark decompresses, mapped to the format's first three bytes (None if they are not fixed).
_COMPRESSION_MAGIC_BYTES = {
    "gz": b"\x1f\x8b\x08",
    "gzip": b"\x1f\x8b\x08",
    "bz2": b"BZh",
    "zst": b"\x28\xb5\x2f",
    "zstd": b"\x28\xb5\x2f",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}
_TEMP_OR_CHECKSUM_PATTERN = re.compile(
    r"(^|/)_temporary/|\._COPYING_$|(^|/)\.[^/]*\.crc$"
)


def list_files(
    spark: SparkSession, source: FileSource, extensions: Sequence[str] = ("",)
) -> list[SourceFile]:
    """List a file, or all files in a folder tree with a matching extension, sorted by path.

    Empty, partially written and checksum files are skipped.
    """
    if not isinstance(source, str):
        return list(source)
    folder = Folder(spark, source)
    suffixes = tuple(extensions) if folder.exists() else ""
    candidates = (
        file for file in folder.walk() if file.n_bytes and file.path.endswith(suffixes)
    )
    return sorted(
        file for file in candidates if not _TEMP_OR_CHECKSUM_PATTERN.search(file.path)
    )


def files_to_dataframe(
    spark: SparkSession, files: Sequence[SourceFile], **extra_columns: pa.Array
) -> DataFrame:
    """Create a DataFrame with one row of metadata per file, plus any extra columns."""
    schema = pa.schema(
        {
            "path": pa.string(),
            "address": pa.string(),
            "n_bytes": pa.int64(),
            "modified": pa.int64(),
        }
    )
    columns = {
        field.name: pa.array([getattr(file, field.name) for file in files], field.type)
        for field in schema
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


class FileScan:
    """Input files prepared for reading. Pass ``paths`` to a Spark reader.

    Hidden files and files with an incorrect compression extension are first copied to shared scratch storage under
    a name that Spark handles correctly.
    """

    def __init__(self, spark: SparkSession, files: Sequence[SourceFile]) -> None:
        self._spark = spark
        self.files: dict[str, SourceFile] = {}
        self.paths: list[str] = []
        self._marked: list[bool] = []
        for file in files:
            location = Folder(spark, file.address)
            head, name = (
                location.first_bytes(len(BYTE_ORDER_MARK)),
                file.address.rpartition("/")[2],
            )
            if (
                name.startswith(("_", "."))
                or _COMPRESSION_MAGIC_BYTES.get(name.rpartition(".")[2].lower(), head)
                != head
            ):
                extension = next(
                    (
                        ext
                        for ext, magic in _COMPRESSION_MAGIC_BYTES.items()
                        if magic == head
                    ),
                    "txt",
                )
                location = location.copy_to(
                    f"{create_scratch_folder(spark, 'renamed')}/file.{extension}"
                )
            self.files[location.spark_name()] = file
            self.paths.append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location.path))
            self._marked.append(head == BYTE_ORDER_MARK)

    def identify(self, df: DataFrame) -> DataFrame:
        """Replace ``SOURCE``, Spark's ``_metadata.file_path``, with ``file_path``, ``received_at`` and ``has_mark``."""
        extra_columns = {
            SOURCE: pa.array(list(self.files), pa.string()),
            "has_mark": pa.array(self._marked, pa.bool_()),
        }
        files = files_to_dataframe(
            self._spark, list(self.files.values()), **extra_columns
        ).drop("address", "n_bytes")
        metadata = {
            "file_path": coalesce(
                "path", raise_error(format_string("%s was read but not listed", SOURCE))
            ),
            "received_at": timestamp_millis("modified").cast("timestamp_ntz"),
        }
        return (
            LookupTable(files, [SOURCE])
            .join(df, "left")
            .withColumns(metadata)
            .drop(SOURCE, "path", "modified")
        )
