"""Ingest delivered files, each exactly once, into the input tables that queries and streaming jobs read.

Log tables are append-only, and a registry next to the tables tracks their files. A load stages its rows, commits its
files to the registry, and only then moves the rows into the table. A load interrupted before the commit has no effect;
if it is interrupted after the commit, the next load completes the move.

The other tables hold a single delivery and are never overwritten here, so remove the old one before landing the next.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    desc,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.records import surplus_lines
from dunlake.operators.skew import LookupTable
from dunlake.plans.payments.feeds import SEPARATORS, parse_payment_records
from dunlake.schemas import TABLE_SCHEMAS
from dunlake.sources.delimited import (
    DELIMITED_ENDINGS,
    describe_extra_fields,
    read_delivery,
)
from dunlake.sources.files import SourceFile, Folder
from dunlake.sources.lines import read_lines
from dunlake.sources.listing import files_to_dataframe, list_files
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore
from dunlake.sources.tables import has_table, read_table, table_path


class LogTableSpec(NamedTuple):
    """Settings for an append-only table: its source name in the registry, source file column and field separator.

    If ``correctable``, downstream jobs deduplicate redelivered rows, so a modified file can land as a new delivery.
    """

    source: str
    file_column: str
    separator: str = ","
    correctable: bool = False


LOG_TABLE_SPECS = {
    "assignment_snapshots": LogTableSpec(
        "snapshots", "file_name", ";", correctable=True
    ),
    "payment_feeds": LogTableSpec("payments", "file_path", correctable=True),
    "archive_lines": LogTableSpec("archive", "file_path"),
    "call_results": LogTableSpec("calls", "file_name"),
    "agent_logins": LogTableSpec("time_clock", "file_name"),
    "message_sends": LogTableSpec("sends", "file_name", correctable=True),
    "delivery_receipts": LogTableSpec("receipts", "file_name", correctable=True),
}
LANDED_TABLES = (
    "portfolio",
    "raw_assignment",
    "retail_credits",
    "sms_templates",
    *LOG_TABLE_SPECS,
)

SURPLUS_LINES_TABLE = "surplus_lines"
_FILES_TABLE = "files"
_FILES_SCHEMA = "source string, path string, n_rows long, content string, address string, n_bytes long, modified long"

# These columns are required to deduplicate records and to order them by event time.
_NON_NULLABLE_COLUMNS = ("call_id", "call_time", "send_id", "sent_at", "event_time")
# Ingestion metadata: these columns record a row's source and arrival, not its content.
_LINEAGE_COLUMNS = ("file_path", "file_name", "row_id", "line_no", "received_at")

_log = logging.getLogger(__name__)


class FileRegistry:
    """Registry of the files landed in the log tables of ``data_dir``. Not safe for concurrent loads."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self.store = TableStore(spark, f"{data_dir}/register")

    def files(self) -> DataFrame:
        """Return each file's ``source``, ``path``, ``n_rows`` and, for duplicates, ``copy_of`` (the lowest path)."""
        entries = self._entries()
        dedup_keys = ["source", "n_rows", "content"]
        canonical_paths = LookupTable(
            entries.groupBy(*dedup_keys).agg(F.min("path").alias("first")), dedup_keys
        )
        return canonical_paths.join(entries).select(
            "source", "path", "n_rows", nullif("first", "path").alias("copy_of")
        )

    def land_rows(self, table: str, rows: DataFrame) -> int:
        """Land whole files already parsed into log rows, skipping registered paths. Return the number of rows added."""
        spec = LOG_TABLE_SPECS[table]
        self._move_entered_rows(table)
        registered_paths = LookupTable(
            self._entries(spec).select(col("path").alias(spec.file_column)),
            [spec.file_column],
        )
        new_rows = registered_paths.join(rows, "left_anti")
        return self._enter(table, new_rows, _compute_file_fingerprints(new_rows, spec))

    def land_files(self, table: str, path: str, encoding: str | None = None) -> int:
        """Land the files at or below ``path`` in a log table, and return the number of rows added.

        A file is identified by its full address and skipped while its size and modification time are unchanged. If its
        rows have changed, it lands as a new delivery in a ``correctable`` table. Otherwise it is rejected with an error
        naming it, after the other files have landed. Colliding file names get a numeric suffix, as in ``RR~2.csv``.
        Lines with extra fields are quarantined in the store's ``SURPLUS_LINES_TABLE``, with a warning.
        """
        spec = LOG_TABLE_SPECS[table]
        self._move_entered_rows(table)
        latest_entries = first_row_per_key(
            self._entries(spec).dropna(subset="address"), ["address"], [desc("load_no")]
        )
        extensions = {"payment_feeds": tuple(SEPARATORS), "archive_lines": ("",)}.get(
            table, DELIMITED_ENDINGS
        )
        listed_files = files_to_dataframe(
            self._spark, list_files(self._spark, path, extensions)
        )
        candidate_files = listed_files.join(
            latest_entries, ["address", "n_bytes", "modified"], "left_anti"
        )
        files = self._with_free_paths(spec, candidate_files)
        if not files:
            return 0

        surplus_dfs: list[DataFrame] = []
        rows = _cast_to_schema(
            self._read(table, files, encoding, surplus_dfs.append),
            table,
            spec.file_column,
        )
        if "row_id" in rows.columns and has_table(self._spark, self._data_dir, table):
            # Offset row_id so that rows landed later rank as delivered later.
            max_row_id = (
                read_table(self._spark, self._data_dir, table)
                .agg(zeroifnull(F.max("row_id")))
                .first()[0]
            )
            rows = rows.withColumn("row_id", col("row_id") + max_row_id)
        previous_fingerprints = latest_entries.select(
            "address", col("content").alias("before")
        )
        scanned_files = (
            _compute_file_fingerprints(rows, spec)
            .join(files_to_dataframe(self._spark, files), "path")
            .join(previous_fingerprints, "address", "left")
        )
        changed_files = truncate_lineage(
            scanned_files.filter(~col("content").eqNullSafe(col("before")))
        )
        is_rejected = col("before").isNotNull() & (not spec.correctable)
        accepted_files = changed_files.filter(~is_rejected).drop("before")
        for lines in surplus_dfs:
            self._set_aside(
                lines,
                passed_over=scanned_files.join(accepted_files, "path", "left_anti"),
            )
        accepted_paths = LookupTable(
            accepted_files.select(col("path").alias(spec.file_column)),
            [spec.file_column],
        )
        n_rows = self._enter(
            table, accepted_paths.join(rows, "left_semi"), accepted_files
        )
        if rejected := sorted(
            row.address for row in changed_files.filter(is_rejected).collect()
        ):
            raise ValueError(
                f"Refused, since they changed after they were landed: {', '.join(rejected)}"
            )
        return n_rows

    def _entries(self, spec: LogTableSpec | None = None) -> DataFrame:
        entries = (
            self.store.read(_FILES_TABLE)
            if self.store.has(_FILES_TABLE)
            else self._no_entries()
        )
        return entries if spec is None else entries.filter(col("source") == spec.source)

    def _no_entries(self) -> DataFrame:
        schema = StructType.fromDDL(f"{_FILES_SCHEMA}, load string, load_no int")
        return self._spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    def _with_free_paths(
        self, spec: LogTableSpec, candidate_files: DataFrame
    ) -> list[SourceFile]:
        """Return the candidate files with unique paths. Collecting them is safe, as the driver listed them itself."""
        stem = regexp_replace("path", "~[0-9]+", "").alias("stem")
        colliding_entries = (
            self._entries(spec)
            .select("path", stem)
            .join(candidate_files.select(stem), "stem", "left_semi")
        )
        files = sorted(SourceFile(**row.asDict()) for row in candidate_files.collect())
        return list(
            _resolve_path_collisions(
                files, {row.path for row in colliding_entries.collect()}
            )
        )

    def _read(
        self,
        table: str,
        files: Sequence[SourceFile],
        encoding: str | None,
        quarantine: Callable[[DataFrame], None],
    ) -> DataFrame:
        if table == "archive_lines":
            return read_lines(self._spark, files)
        if table == "payment_feeds":
            lines = read_lines(self._spark, files, per_file=False)
            for extension, separator in SEPARATORS.items():
                quarantine(
                    surplus_lines(
                        lines.filter(col("file_path").endswith(extension)), separator
                    )
                )
            return parse_payment_records(lines)
        columns = [*StructType.fromDDL(TABLE_SCHEMAS[table]).names, "file_name"]
        separator = LOG_TABLE_SPECS[table].separator
        return read_delivery(
            self._spark,
            files,
            columns,
            separator,
            encoding=encoding,
            set_aside=quarantine,
        )

    def _set_aside(self, lines: DataFrame, passed_over: DataFrame) -> None:
        quarantined_lines = LookupTable(
            passed_over.select(col("path").alias("file_path")), ["file_path"]
        ).join(lines, "left_anti")
        if description := describe_extra_fields(quarantined_lines):
            self.store.append(SURPLUS_LINES_TABLE, quarantined_lines)
            _log.warning("Set aside in %s: %s", self.store.path, description)

    def _enter(self, table: str, rows: DataFrame, files: DataFrame) -> int:
        load_id = uuid.uuid4().hex
        observation = Observation()
        staged_rows = rows.select(*StructType.fromDDL(TABLE_SCHEMAS[table]).names)
        staged_rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            f"{self._waiting(table).path}/{load_id}"
        )
        load_metadata = {
            "source": lit(LOG_TABLE_SPECS[table].source),
            "load": lit(load_id),
            "load_no": lit(self.store.version),
        }
        self.store.append(
            _FILES_TABLE,
            self._no_entries().unionByName(
                files.withColumns(load_metadata), allowMissingColumns=True
            ),
        )
        self.store.commit()
        self._move(table, load_id)
        return observation.get["n_rows"]

    def _move_entered_rows(self, table: str) -> None:
        if staged_load_ids := self._waiting(table).parents("*/part-*"):
            for entry in (
                self._entries()
                .filter(col("load").isin(staged_load_ids))
                .select("load")
                .distinct()
                .collect()
            ):
                self._move(table, entry.load)

    def _move(self, table: str, load_id: str) -> None:
        Folder(self._spark, f"{self._waiting(table).path}/{load_id}").move(
            "part-*", table_path(self._data_dir, table)
        )

    def _waiting(self, table: str) -> Folder:
        return Folder(self._spark, f"{self.store.path}/waiting/{table}")


def land(
    spark: SparkSession,
    table: str,
    path: str,
    data_dir: str,
    encoding: str | None = None,
) -> int:
    """Ingest the files at ``path`` into a table in ``data_dir``, and return the number of rows added."""
    if table in LOG_TABLE_SPECS:
        return FileRegistry(spark, data_dir).land_files(table, path, encoding)
    if table not in LANDED_TABLES:
        raise ValueError(f"{table!r} is not delivered as files")
    if has_table(spark, data_dir, table):
        raise FileExistsError(f"{table_path(data_dir, table)} already holds a delivery")
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).names
    observation = Observation()
    rows = read_delivery(spark, path, columns, encoding=encoding).select(*columns)
    rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(
        table_path(data_dir, table)
    )
    return observation.get["n_rows"]


def _cast_to_schema(df: DataFrame, table: str, file_column: str) -> DataFrame:
    def cast_column(name: str, data_type: DataType) -> Column:
        value = col(name).try_cast(data_type)
        if name in _NON_NULLABLE_COLUMNS and (table, name) != (
            "delivery_receipts",
            "send_id",
        ):
            error_message = format_string(
                f"Unreadable {name} in record %d, in %s", "row_id", file_column
            )
            return coalesce(value, raise_error(error_message))
        return value

    columns = {
        field.name: cast_column(field.name, field.dataType)
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
    }
    return df.withColumns(columns).select(*dict.fromkeys([*columns, file_column]))


def _compute_file_fingerprints(df: DataFrame, spec: LogTableSpec) -> DataFrame:
    """Return each file's ``n_rows`` and ``content``, an order-independent checksum made of two sums of row hashes."""
    payload = to_json(
        struct(*(name for name in df.columns if name not in _LINEAGE_COLUMNS))
    )
    hashed = df.select(
        col(spec.file_column).alias("path"), sha2(payload, 256).alias("hash")
    )
    hash_sums = (
        F.sum(conv(substring("hash", start, 15), 16, 10).cast("decimal(20,0)"))
        for start in (1, 16)
    )
    return hashed.groupBy("path").agg(
        F.count("*").alias("n_rows"), concat_ws("-", *hash_sums).alias("content")
    )


def _resolve_path_collisions(
    files: Iterable[SourceFile], used_paths: set[str]
) -> Iterable[SourceFile]:
    for file in files:
        stem, extension = posixpath.splitext(file.path)
        path = next(
            path
            for path in chain([file.path], (f"{stem}~{n}{extension}" for n in count(2)))
            if path not in used_paths
        )
        used_paths.add(path)
        yield file._replace(path=path)
