"""Edge-case documents, sample table helpers and a brute-force reference for connected components."""

from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

# Synthetic texts covering tokenization, encoding and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "a",
    " a",
    "a ",
    "  two  spaces   ",
    "one two three",
    "One TWO three four",
    "one two three four",
    "tab\tand\x0bother\x0cblanks\r\nhere too",
    "line\nbreak\n next\n\nparagraph",
    " " * 70 + "x",
    "▁mark▁ ▁▁inside",
    "<s>x</s> <unk> <|endoftext|>",
    "it's we'll I'D 12345 3.14",
    "nul\x00byte \x1c\x85\xa0  gap",
    "ÉCOLE école İ ß ﬁ ①",
    "日本語のテキスト、空白なし。",
    "😀👩‍👩‍👧 emoji",
    "=" * 300,
    "a" * 5_000,
    "ab " * 700,
    " ".join(f"word{n % 977}" for n in range(170_000)),
]

# Intermediate and output column names that may collide with unrelated input columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "draw",
    "size",
    "count",
    "position",
    "shard",
    "slot",
    "copies",
    "target",
    "fingerprint",
    "score",
    "component_id",
    "statistics",
    "content",
    "cell",
    "axis0",
    "_rank",
    "_range",
    "_sequence",
    "_salt",
    "odd.name",
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that is not already present."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one corpus table and return the result."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(query).to_arrow_table()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its component, using label propagation until convergence."""
    labels = {node: node for node in nodes}
    edge_list = list(edges)
    while mismatched_edges := [(a, b) for a, b in edge_list if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return str(df._jdf.queryExecution().executedPlan())
