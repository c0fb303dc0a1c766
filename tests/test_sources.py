"""Tests for file readers, export writers and the table store."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from dunlake.operators.columns import MissingColumnsError
from dunlake.sources.delimited import get_source_layout, read_delivery, scan_delimited
from dunlake.sources.exports import Destination, write_export
from dunlake.sources.lines import read_lines
from dunlake.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from dunlake.sources.store import TableStore
from dunlake.sources.tables import validate_table_schemas
from tests.support import (
    RUN_TIME,
    STAMP,
    list_export_files,
    frame,
    read_export,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def splitting_spark(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_read_delivery_returns_strings_with_normalized_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CUENTA;Min;12_\n007;"a;""b""";\n')
    df = read_delivery(spark, str(tmp_path / "a.csv"))
    assert (df.columns, collect_sorted_tuples(df)) == (
        ["row_id", "cuenta", "linea_min", "c12"],
        [(1, "007", 'a;"b"', None)],
    )


def test_read_delivery_reports_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cuenta\n1\n")
    with pytest.raises(MissingColumnsError, match="marca, origen"):
        read_delivery(spark, str(tmp_path), ["row_id", "cuenta", "marca", "origen"])


def test_read_delivery_keeps_extra_columns_only_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cuenta;nota\n7;x\n")
    assert collect_sorted_tuples(
        read_delivery(spark, str(tmp_path), ["cuenta", "file_name"])
    ) == [(1, "7", "a.csv")]
    assert collect_sorted_tuples(
        read_delivery(spark, str(tmp_path), ["cuenta"], keep_others=True)
    ) == [(1, "7", "x")]


def test_rows_are_numbered_in_file_order_across_splits(splitting_spark, tmp_path):
    for name, numbers in {
        "a.csv": range(1, 301),
        "b.csv": range(301, 1001),
        "notes.txt": [0],
    }.items():
        (tmp_path / name).write_text("\n".join(["n", *map(str, numbers)]))
    assert collect_sorted_tuples(read_delivery(splitting_spark, str(tmp_path))) == [
        (n, str(n)) for n in range(1, 1001)
    ]


def test_folder_with_mismatched_headers_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cuenta;marca\n1;30\n")
    (tmp_path / "b.csv").write_text("marca;cuenta\n30;1\n")
    with pytest.raises(ValueError, match="header: .*a.csv and .*b.csv"):
        read_delivery(spark, str(tmp_path))


def test_mixed_encodings_fail_but_ascii_is_compatible(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"NOMBRE"\nGil\n')
    (tmp_path / "b.CSV").write_text("nombre\nMuñoz\n", encoding="latin-1")
    assert values(read_delivery(spark, str(tmp_path)), "nombre") == ["Gil", "Muñoz"]
    (tmp_path / "c.csv").write_text("nombre\nPeña\n", encoding="utf-8")
    with pytest.raises(ValueError, match="encoding: .*b.CSV and .*c.csv"):
        read_delivery(spark, str(tmp_path))


def test_read_delivery_accepts_unnamed_columns_and_preserves_source_header(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b"Cuenta;No.Movil;;\r\n7;2;;\r\n")
    df = read_delivery(spark, str(tmp_path))
    assert collect_sorted_tuples(df) == [(1, "7", "2", None, None)]
    assert list(get_source_layout(df))[:2] == ["Cuenta", "No.Movil"]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
def test_encoding_is_detected(spark, tmp_path, encoding):
    (tmp_path / "a.csv").write_text("nombre\nMuñoz\n", encoding=encoding)
    assert values(read_delivery(spark, str(tmp_path)), "nombre") == ["Muñoz"]


def test_types_are_inferred_only_on_request(spark, tmp_path):
    (tmp_path / "a.txt").write_text("cuenta\tpago\n007\t1.5\n")
    assert collect_sorted_tuples(
        scan_delimited(spark, str(tmp_path / "a.txt"), "\t", infer_types=True)
    ) == [(7, 1.5)]


def test_read_delivery_casts_parquet_columns_to_strings(spark, tmp_path):
    frame(spark, "Cuenta bigint, MIN double", [(7, 3100000001.0)]).write.parquet(
        str(tmp_path / "x.parquet")
    )
    df = read_delivery(spark, str(tmp_path / "x.parquet"), ["cuenta", "linea_min"])
    assert collect_sorted_tuples(df) == [(1, "7", "3100000001")]


def test_read_lines_preserves_bytes_paths_and_line_numbers(splitting_spark, tmp_path):
    files = {
        "a b/año+1%.csv": [b"h", b"", b"\xf1\xff"],
        "large.txt": [b"line %d" % n for n in range(400)],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"\r\n".join(lines))
    actual = collect_sorted_tuples(
        read_lines(splitting_spark, str(tmp_path)), "file_path", "line_no", "raw_line"
    )
    assert actual == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def test_schema_validation_reports_missing_columns(spark, tmp_path):
    frame(spark, "template_name string", []).write.parquet(
        str(tmp_path / "sms_templates.parquet")
    )
    with pytest.raises(MissingColumnsError, match="service_text, device_text"):
        validate_table_schemas(spark, str(tmp_path))


@pytest.mark.parametrize("n_files", [None, 1, 9])
def test_export_preserves_whitespace_and_special_characters(spark, tmp_path, n_files):
    texts = [" padded ", 'di "sí", ya', "a\\b", "two\nlines\n", "#1", ""]
    df = frame(
        spark,
        "first string, `No., last` string",
        [(text, text) for text in [*texts, None]],
    )
    export = write_export(df, Destination(str(tmp_path), RUN_TIME, n_files), "X_")
    assert export == (f"{tmp_path}/X_{STAMP}", 7)
    for header in df.columns:
        assert sorted(record[header] for record in read_export(export.path)) == sorted(
            [*texts, ""]
        )


def test_export_distributes_duplicate_rows_evenly_across_files(spark, tmp_path):
    duplicates_df = spark.range(400, numPartitions=2).select(lit("x").alias("text"))
    export = write_export(duplicates_df, Destination(str(tmp_path), RUN_TIME, 4), "X_")
    assert [path.read_text() for path in list_export_files(export.path)] == [
        "text\n" + "x\n" * 100
    ] * 4


def test_export_is_sorted_across_files_and_overwrites_only_its_own_folder(
    spark, tmp_path
):
    (tmp_path / "keep.txt").write_text("not an export")
    write_export(spark.range(500), Destination(str(tmp_path), RUN_TIME, 7), "X_")
    export = write_export(
        spark.range(100),
        Destination(str(tmp_path), RUN_TIME, 3),
        "X_",
        order=[desc("id")],
    )
    assert [int(record["id"]) for record in read_export(export.path)] == list(
        range(99, -1, -1)
    )
    assert len(list_export_files(export.path)) == 3 and (tmp_path / "keep.txt").exists()


@pytest.mark.parametrize("n_files", [None, 3])
def test_empty_export_includes_header(spark, tmp_path, n_files):
    export = write_export(
        spark.range(5).filter("id > 9"),
        Destination(str(tmp_path), RUN_TIME, n_files),
        "X_",
    )
    assert export.n_rows == 0 and [
        path.read_text() for path in list_export_files(export.path)
    ] == ["id\n"]


def test_destination_rejects_path_traversal_and_too_many_files():
    with pytest.raises(ValueError, match="slash"):
        Destination("out", RUN_TIME).folder("../X_")
    with pytest.raises(ValueError, match="1..50"):
        Destination("out", RUN_TIME, 51)


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(get_shared_folder(spark))
    assert spark.conf.get(CHECKPOINT_SETTING, "") in get_shared_folder(spark)


def test_checkpoint_setting_overrides_existing_checkpoint_dir():
    checkpoint_dirs = ["file:/tmp/local"]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        get_shared_folder(session) == get_shared_folder(session) == "hdfs:///shared"
        and len(checkpoint_dirs) == 2
    )


@pytest.mark.parametrize("chosen", [None, "file:/tmp/local"])
def test_cluster_requires_shared_checkpoint_dir(chosen):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: chosen, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestStore:
    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: TableStore(spark, str(tmp_path))

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: frame(spark, "month int, key string, n int", rows)

    def test_changes_are_invisible_until_committed(self, reopen, rows):
        store = reopen()
        store.replace("a", rows((1, "x", 1)))
        store.commit()
        store.replace("a", rows((1, "x", 2)))
        store.replace("b", rows())
        assert collect_sorted_tuples(reopen().read("a")) == [
            (1, "x", 1)
        ] and not reopen().has("b")
        store.commit()
        assert collect_sorted_tuples(reopen().read("a")) == [
            (1, "x", 2)
        ] and reopen().has("b")

    def test_pruning_old_commits_does_not_roll_the_store_back(
        self, reopen, rows, tmp_path
    ):
        for _ in range(11):
            reopen().commit()
        store = reopen()
        store.replace("a", rows((1, "x", 1)))
        store.commit()
        min((tmp_path / "commits").glob("*.json")).unlink()
        reopen().commit()
        assert values(reopen().read("a"), "key") == ["x"]

    def test_unused_folders_raises_if_path_is_not_a_store(self, reopen, tmp_path):
        (tmp_path / "tables/portfolio.parquet/part-0").mkdir(parents=True)
        with pytest.raises(FileNotFoundError, match="no store"):
            reopen().unused_folders()

    def test_second_concurrent_commit_fails(self, reopen):
        first, second = reopen(), reopen()
        first.commit()
        with pytest.raises(FileExistsError):
            second.commit()

    def test_merge_rewrites_only_affected_partitions(self, reopen, rows):
        def aggregate_max(df):
            return df.groupBy("month", "key").agg(F.max("n").alias("n"))

        store = reopen()
        store.fold_in(
            "a",
            rows((1, "x", 1), (2, "y", 1), (2, "z", 1)),
            aggregate_max,
            col("month"),
        )
        january_files = store.read("a", ["1"]).inputFiles()
        assert store.fold_in(
            "a", rows((2, "y", 5), (3, "w", 1)), aggregate_max, col("month")
        ) == ["2", "3"]
        assert collect_sorted_tuples(store.read("a")) == [
            (1, "x", 1),
            (2, "y", 5),
            (2, "z", 1),
            (3, "w", 1),
        ]
        assert store.read("a", ["1"]).inputFiles() == january_files
        assert [Path(folder).name for folder in store.unused_folders()] == ["part=2"]

    def test_replace_with_empty_dataframe_drops_partition(self, reopen, rows):
        store = reopen()
        store.append("a", rows((1, "x", 1), (2, "y", 1)), col("month"))
        store.replace("a", rows(), col("month"), covering=["2"])
        assert values(store.read("a"), "key") == ["x"]

    def test_only_unseen_rows_are_appended(self, either_spark, tmp_path):
        store = TableStore(either_spark, str(tmp_path))
        make_df = partial(frame, either_spark, "month int, key string")
        store.append_unseen("a", make_df([(1, "x"), (1, "x")]), ["key"], col("month"))
        appended = store.append_unseen(
            "a", make_df([(1, "x"), (2, "y")]), ["key"], col("month")
        )
        assert (collect_sorted_tuples(appended.rows), appended.partitions) == (
            [(2, "y")],
            ["2"],
        )
        assert values(store.read("a"), "key") == ["x", "y"]

    def test_many_small_appends_are_compacted(self, reopen, rows):
        store = reopen()
        for n in range(34):
            store.append("a", rows((1, "x", n)), col("month"))
            store.commit()
        stored_df = reopen().read("a", ["1"])
        assert values(stored_df, "n") == list(range(34))
        assert len({Path(file).parent for file in stored_df.inputFiles()}) == 2
        assert not [
            file
            for file in stored_df.inputFiles()
            for folder in store.unused_folders()
            if folder in file
        ]
