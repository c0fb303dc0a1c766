"""Check that jobs process changes incrementally, avoid recomputation and distribute work across tasks."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from dunlake.operators.skew import BROADCAST_BYTES_SETTING, LookupTable, grid_join
from dunlake.plans.history import master
from dunlake.sources.exports import Destination, write_partitioned_exports
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from dunlake.streaming import queries, sql
from tests.support import (
    RUN_TIME,
    add_file,
    assert_same_table,
    list_export_files,
    frame,
    read_export,
    run_sql,
    make_rows,
    count_stored_rows,
    table,
    collect_sorted_tuples,
    values,
)


def make_rows_with_counter(spark, n_rows):
    """Return a DataFrame of sequential IDs and an accumulator that counts row evaluations."""
    counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return (
        spark.range(n_rows, numPartitions=2).mapInArrow(count_rows, "id long"),
        counter,
    )


def test_history_writes_only_affected_account_for_new_or_late_row(
    spark, sample_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    master.load_history(store, read_table(spark, sample_dir, "assignment_snapshots"))
    n_versions, account = max(
        collect_sorted_tuples(master.read_history(store), "version_no", "account")
    )
    for day, max_rows_written in [("5/2/2024", 3), ("1/10/2023", 2 * n_versions + 5)]:
        n_rows_before = count_stored_rows(tmp_path)
        master.load_history(
            store,
            table(
                spark, "assignment_snapshots", {"c2": account, "c57": day, "c9": "1.23"}
            ),
        )
        assert (
            count_stored_rows(tmp_path) - n_rows_before
            <= max_rows_written
            < n_rows_before / 100
        )
    history = master.read_history(store).filter(col("account") == account)
    assert values(history, "version_no") == list(range(1, n_versions + 3))


@pytest.mark.parametrize(
    "name, log, change",
    [
        (
            "stream_dial_sessions",
            "call_results",
            {"call_id": -1, "call_time": datetime(2024, 1, 10, 12)},
        ),
        ("stream_settled_accounts", "payment_feeds", {"row_id": -1}),
    ],
)
def test_stream_write_amplification_is_bounded_for_one_new_row(
    spark, sample_dir, tmp_path, name, log, change
):
    for table_name in ("portfolio", log):
        add_file(
            tmp_path,
            table_name,
            pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist(),
        )
    getattr(queries, name)(spark, str(tmp_path), f"{tmp_path}/store")
    n_rows_before = count_stored_rows(tmp_path / "store")
    add_file(tmp_path, log, make_rows(log, change))
    actual_df = getattr(queries, name)(spark, str(tmp_path), f"{tmp_path}/store")
    assert (
        count_stored_rows(tmp_path / "store") - n_rows_before <= 4 < n_rows_before / 100
    )
    assert_same_table(
        actual_df.toArrow(), run_sql(str(tmp_path), getattr(sql, name.upper()))
    )


def test_versioned_table_returns_latest_revision_per_key_before_and_after_compaction(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    versioned_table = VersionedTable(store, "a", ["key"])

    def upsert_and_read(updates_df, delete_keys_df=None):
        versioned_table.revise(updates_df, delete_keys_df)
        store.commit()
        return collect_sorted_tuples(
            versioned_table.read().filter("key < 3")
        ), store.is_empty("a_changes")

    def make_df(*pairs):
        return frame(spark, "key long, n long", pairs).coalesce(1)

    upsert_and_read(spark.range(5_000).selectExpr("id AS key", "id AS n"))
    assert upsert_and_read(make_df((0, 7), (0, 8)), make_df((1, 0))) == (
        [(0, 7), (0, 8), (2, 2)],
        False,
    )
    assert upsert_and_read(make_df((0, 9), (1, 9)), make_df((1, 0), (2, 0))) == (
        [(0, 9), (1, 9)],
        False,
    )
    assert upsert_and_read(
        spark.range(3, 20_000).selectExpr("id AS key", "id AS n")
    ) == ([(0, 9), (1, 9)], True)


def test_compaction_does_not_rewrite_large_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dunlake.sources.store._MOST_FOLDERS_PER_PARTITION", 3)
    store = TableStore(spark, str(tmp_path))
    for n_rows in (50_000, 1, 1, 1):
        store.append("a", spark.range(n_rows, numPartitions=1))
    store.commit()
    assert store.read("a").count() == 50_003 and count_stored_rows(tmp_path) == 50_006


def test_partitioned_exports_are_written_in_one_pass_and_overwrite_their_folders(
    spark, tmp_path
):
    prefixes = {"0": "EVEN_", "1": "ODD_", "2": "NONE_"}
    destination = Destination(str(tmp_path), RUN_TIME, 2)
    for n_rows, n_routes in ((9, 3), (100, 2)):
        df, counter = make_rows_with_counter(spark, n_rows)
        routed_df = df.withColumn("route", (col("id") % n_routes).cast("string"))
        even, odd, empty = write_partitioned_exports(
            routed_df, "route", prefixes, destination, {"N": "id"}
        )
    assert (counter.value, even.n_rows, odd.n_rows, empty.n_rows) == (100, 50, 50, 0)
    assert sorted(int(record["N"]) for record in read_export(odd.path)) == list(
        range(1, 100, 2)
    )
    assert len(list_export_files(even.path)) == 2 and [
        path.read_text() for path in list_export_files(empty.path)
    ] == ["N\n"]
    assert sorted(tmp_path.glob("*/_SUCCESS")) == sorted(
        Path(export.path, "_SUCCESS") for export in (even, odd, empty)
    )


def test_large_lookup_join_evaluates_left_side_once(spread_spark):
    df, counter = make_rows_with_counter(spread_spark, 100)
    assert (
        LookupTable(spread_spark.range(10), ["id"]).join(df).count() == 10
        and counter.value == 100
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 1_320)
    lookup_dfs = (
        session.range(10).withColumn("text", lit("x" * length)) for length in (100, 101)
    )
    assert [LookupTable(df, ["id"]).is_small for df in lookup_dfs] == [True, False]


@pytest.mark.parametrize("n_left, n_right", [(200, 2), (2, 200), (60, 60)])
def test_grid_join_distributes_skewed_key_on_either_side_and_preserves_all_pairs(
    spread_spark, n_left, n_right
):
    left = spread_spark.range(-1, n_left).selectExpr("id < 0 AS key", "id AS a")
    right = spread_spark.range(-1, n_right).selectExpr("id < 0 AS key", "id AS b")
    actual = collect_sorted_tuples(
        grid_join(left, right, ["key"]).withColumn("task", spark_partition_id()),
        "a",
        "b",
        "task",
    )
    assert [row[:2] for row in actual] == [
        (-1, -1),
        *((a, b) for a in range(n_left) for b in range(n_right)),
    ]
    assert max(Counter(row[2] for row in actual).values()) < 0.7 * len(actual)
