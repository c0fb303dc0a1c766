"""Helpers for building test inputs and reading and comparing results."""

import csv
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import combinations, groupby
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlake.schemas import TABLE_SCHEMAS, file_header

RUN_TIME = datetime(2024, 2, 1, 9, 30)
STAMP = "20240201_0930"
ANSWERED = "Llamada contestada"

_DEFAULT_CREDITOR_ROW = {
    "c1": "1",
    "c2": "10",
    "c3": "BSCS",
    "c5": "N",
    "c6": "N",
    "c7": "N",
    "c9": "1000",
    "c13": "30",
}

# Default rows that pass every filter, so tests only specify the fields they override.
_DEFAULT_ROWS = {
    "portfolio": {
        "identificacion": "1",
        "cuenta": "10",
        "marca": "30",
        "origen": "BSCS",
        "mod_init_cta": "1000",
        "referencia": "9000",
    },
    "raw_assignment": _DEFAULT_CREDITOR_ROW,
    "assignment_snapshots": _DEFAULT_CREDITOR_ROW | {"file_name": "a.csv"},
    "retail_credits": {
        "identificacion": "1",
        "credito": "ROTATIVO",
        "honorario_real": "100",
        "pago_real": "No ha pagado",
        "estado_intermedio_bot": "SIN CONTACTO",
        "ultimo_perfil_mes": "Promesa",
    },
    "payment_feeds": {
        "file_path": "RR_1.csv",
        "received_at": datetime(2024, 1, 20),
        "cuenta": "10",
        "pago": "100",
        "fecha": "2024-01-10",
    },
    "call_results": {
        "vendor_lead_code": "1",
        "source_id": "10",
        "phone_number": "3000000010",
        "title": "Hogar",
        "call_status": "Ocupado",
    },
    "message_sends": {
        "sent_at": datetime(2024, 1, 1),
        "channel": "SMS",
        "identificacion": "1",
        "cuenta": "10",
        "dato_contacto": "3000000010",
        "cost": "10",
    },
}


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(struct.names, row)) for row in rows)), struct
    )


def make_rows(table_name: str, *overrides: Mapping) -> list[dict]:
    """Build one row per override mapping, using the table's defaults and sequential IDs."""
    defaults = _DEFAULT_ROWS.get(table_name, {})
    return [
        {"row_id": n, "call_id": n, "send_id": n, **defaults, **override}
        for n, override in enumerate(overrides, 1)
    ]


def table(spark: SparkSession, table_name: str, *overrides: Mapping) -> DataFrame:
    """Build a DataFrame for an input table using :func:`make_rows`."""
    schema = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(
        make_arrow_table(schema, make_rows(table_name, *overrides)),
        StructType.fromDDL(schema),
    )


def add_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows), table_dir / "_draft"
    )
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], n_files: int = 1
) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for file_index in range(n_files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::n_files]
            )
    return str(data_dir)


def count_stored_rows(store_dir: Path) -> int:
    """Count the rows in all of a store's Parquet files, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in store_dir.rglob("part-*.parquet")
    )


class ShuffleStats(NamedTuple):
    """Partition keys, output columns and write metrics of a shuffle."""

    keys: list[str]
    columns: list[str]
    n_rows: int
    n_bytes: int


def collect_shuffle_stats(rows: DataFrame) -> list[ShuffleStats]:
    """Execute the DataFrame and return stats for each shuffle, excluding those upstream of a checkpoint."""

    def walk_plan(node) -> Iterator[ShuffleStats]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            keys = re.findall(r"(\w+)#", node.outputPartitioning().toString())
            metrics = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "shuffleBytesWritten")
            )
            yield ShuffleStats(keys, list(node.schema().fieldNames()), *metrics)
        for n in range(node.children().size()):
            yield from walk_plan(node.children().apply(n))

    rows.collect()
    return list(walk_plan(rows._jdf.queryExecution().executedPlan()))


def collect_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    selected = rows.select(list(columns)) if columns else rows
    arrow_table = selected if isinstance(selected, pa.Table) else selected.toArrow()
    records = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        records,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def values(rows: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls last."""
    return [value for value, in collect_sorted_tuples(rows, column)]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                conn.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert row == expected_row or all(
            map(_nearly_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"


def brute_force_similar_pairs(
    texts: Iterable[str | None], threshold: float
) -> set[tuple[str, str, float]]:
    """Compare all text pairs and return those with a trigram Jaccard similarity of at least ``threshold``."""
    ngrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if text and len(text) >= 3
    }
    scored = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in combinations(sorted(ngrams), 2)
    )
    return {pair for pair in scored if pair[2] >= threshold}


def write_source_file(
    path: Path, rows: pa.Table, separator: str = ";", encoding: str = "utf-8"
) -> str:
    """Write rows as a delimited source file, using source headers and omitting ingestion metadata."""
    columns = [
        name
        for name in rows.column_names
        if name not in ("row_id", "file_name", "file_path", "received_at")
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, delimiter=separator)
        writer.writerow(map(file_header, columns))
        writer.writerows(row.values() for row in rows.select(columns).to_pylist())
    return str(path)


def write_source_files(data_dir: str, out_dir: Path) -> Path:
    """Recreate raw source files from the input tables in ``data_dir``."""
    for name in ("portfolio", "raw_assignment", "retail_credits", "sms_templates"):
        write_source_file(
            out_dir / f"{name}.csv", run_sql(data_dir, f"FROM {name} ORDER BY 1")
        )
    for name in ("call_results", "agent_logins"):
        write_source_file(
            out_dir / f"{name}.csv", run_sql(data_dir, f"FROM {name}"), ","
        )
    write_source_file(
        out_dir / "portfolio_by_commas.csv",
        run_sql(data_dir, "FROM portfolio ORDER BY row_id"),
        ",",
    )

    snapshots = run_sql(data_dir, "FROM assignment_snapshots ORDER BY row_id")
    for name in snapshots["file_name"].unique().to_pylist():
        write_source_file(
            out_dir / "snapshots" / name,
            snapshots.filter(pc.field("file_name") == name),
        )

    feeds = run_sql(data_dir, "FROM payment_feeds ORDER BY row_id")
    for path in feeds["file_path"].unique().to_pylist():
        rows = feeds.filter(pc.field("file_path") == path)
        populated_cols = [
            name for name in rows.column_names if rows[name].null_count < rows.num_rows
        ]
        write_source_file(
            out_dir / "payments" / path,
            rows.select(populated_cols),
            "\t" if path.endswith(".txt") else ",",
        )

    for path, lines in groupby(
        collect_sorted_tuples(run_sql(data_dir, "FROM archive_lines")),
        key=lambda line: line[0],
    ):
        (out_dir / "archive" / path).parent.mkdir(parents=True, exist_ok=True)
        (out_dir / "archive" / path).write_bytes(
            b"".join(raw_line + b"\n" for _, _, raw_line in lines)
        )
    return out_dir


def list_export_files(export_dir: str | Path) -> list[Path]:
    """List an export's CSV part files, sorted by path."""
    return sorted(Path(export_dir).rglob("part-*.csv"))


def read_export(export_dir: str | Path, separator: str = ",") -> list[dict[str, str]]:
    """Read an export's records in file order."""
    records = []
    for path in list_export_files(export_dir):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=separator)
    return records


def _nearly_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, abs_tol=1e-10)
    return one == other
