"""Tests that source files are ingested exactly once, without silent data loss. All test files are synthetic."""

import gzip
import os
from datetime import datetime
from unittest.mock import patch

import pytest

from dunlake.operators.columns import MissingColumnsError
from dunlake.plans.archive.counts import count_records
from dunlake.plans.assignment.repair import export_repaired_rows
from dunlake.plans.history.states import get_daily_states
from dunlake.plans.landing import SURPLUS_LINES_TABLE, FileRegistry, land
from dunlake.plans.payments.feeds import consolidate_feeds, read_payment_files
from dunlake.sources import delimited
from dunlake.sources.exports import Destination
from dunlake.sources.files import Folder
from dunlake.sources.lines import read_lines
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from tests.support import (
    RUN_TIME,
    table,
    collect_sorted_tuples,
    values,
    write_source_file,
)

AGENT_LOGINS_HEADER = "agent_id,sede,fecha,usuhoraentrada,usuhorasalida\n"


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


def payments(*amounts):
    return "cuenta,pago,fecha\n" + "".join(
        f"10,{amount},2024-01-10\n" for amount in amounts
    )


def test_same_name_files_are_both_ingested_and_not_reread_from_parent_folder(
    spark, tmp_path
):
    data_dir = str(tmp_path / "tables")
    write_file(tmp_path / "in/jan/RR.csv", payments(1, 2))
    write_file(tmp_path / "in/feb/RR.csv", payments(2, 1))
    assert [
        land(spark, "payment_feeds", f"{tmp_path}/in/{month}", data_dir)
        for month in ("jan", "feb")
    ] == [2, 2]
    with patch.object(
        FileRegistry, "_read", side_effect=AssertionError("a known file was read")
    ):
        assert land(spark, "payment_feeds", f"{tmp_path}/in", data_dir) == 0
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            read_table(spark, data_dir, "payment_feeds"), "row_id", "file_path", "pago"
        )
    ] == [
        ("RR.csv", "1"),
        ("RR.csv", "2"),
        ("RR~2.csv", "2"),
        ("RR~2.csv", "1"),
    ]
    assert collect_sorted_tuples(
        FileRegistry(spark, data_dir).files(), "path", "copy_of"
    ) == [("RR.csv", None), ("RR~2.csv", "RR.csv")]


def test_corrected_snapshot_with_same_file_name_supersedes_original(spark, tmp_path):
    for debt in ("1000", "7"):
        snapshots_df = table(
            spark, "assignment_snapshots", {"c57": "2/1/2024", "c9": debt}
        )
        path = write_source_file(tmp_path / "in/a.csv", snapshots_df.toArrow())
        assert land(spark, "assignment_snapshots", path, str(tmp_path)) == 1
    assert values(
        get_daily_states(read_table(spark, str(tmp_path), "assignment_snapshots")),
        "debt",
    ) == [7]


def test_agent_logins_file_is_never_ingested_twice(spark, tmp_path):
    source_dir = str(tmp_path / "in")
    data_dir = str(tmp_path / "tables")
    path = write_file(
        tmp_path / "in/a.csv", f"{AGENT_LOGINS_HEADER}1,Norte,,,\n9,Nor,te,,,\n"
    )
    assert [land(spark, "agent_logins", source_dir, data_dir) for _ in range(2)] == [
        1,
        0,
    ]
    os.utime(path, (0, 0))
    assert land(spark, "agent_logins", source_dir, data_dir) == 0
    assert collect_sorted_tuples(
        FileRegistry(spark, data_dir).store.read(SURPLUS_LINES_TABLE)
    ) == [("a.csv", 3, "9,Nor,te,,,")]

    write_file(tmp_path / "in/a.csv", f"{AGENT_LOGINS_HEADER}1,Norte,,,\n2,Sur,,,\n")
    write_file(tmp_path / "in/b.csv", f"{AGENT_LOGINS_HEADER}3,Sur,,,\n")
    with pytest.raises(ValueError, match="changed after they were landed: .*in/a.csv$"):
        land(spark, "agent_logins", source_dir, data_dir)
    assert values(read_table(spark, data_dir, "agent_logins"), "agent_id") == [1, 3]


@pytest.mark.parametrize(
    "step",
    [(TableStore, "commit"), (Folder, "move")],
    ids=["before entry", "after entry"],
)
def test_interrupted_ingestion_can_be_retried(spark, tmp_path, step):
    calls_df = table(spark, "call_results", {"call_time": datetime(2024, 1, 1)})
    path = write_source_file(tmp_path / "in/calls.csv", calls_df.toArrow(), ",")
    with patch.object(
        *step, side_effect=RuntimeError("stopped for the test")
    ), pytest.raises(RuntimeError):
        land(spark, "call_results", path, str(tmp_path))
    land(spark, "call_results", path, str(tmp_path))
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "call_results")
    ) == collect_sorted_tuples(calls_df)


def test_record_and_byte_counts_cover_all_files_regardless_of_name_or_compression(
    spark, tmp_path
):
    files = {
        "_x/a.csv": b"h\n1\n",
        "_a.csv": b"h\n1\n2\n",
        ".hidden": b"h\n",
        "b.gz": b"h\n\xf1\n",
        "c.csv": b"\xef\xbb\xbfh\n1\n",
        "d[1],{2}*.csv": b"h\n",
        "_e.gz": gzip.compress(b"h\n1\n"),
        "f.csv.gz": gzip.compress(b"h\n1\n2\n"),
    }
    for name, content in files.items():
        write_file(tmp_path / name, content)
    assert collect_sorted_tuples(
        count_records(read_lines(spark, str(tmp_path))),
        "file_path",
        "n_records",
        "n_bytes",
    ) == [
        (".hidden", 0, 1),
        ("_a.csv", 2, 3),
        ("_e.gz", 1, 2),
        ("_x/a.csv", 1, 2),
        ("b.gz", 1, 2),
        ("c.csv", 1, 5),
        ("d[1],{2}*.csv", 0, 1),
        ("f.csv.gz", 2, 3),
    ]


def test_read_lines_returns_no_rows_for_empty_folder(spark, tmp_path):
    assert collect_sorted_tuples(read_lines(spark, str(tmp_path))) == []


def test_underscore_prefixed_payment_files_and_folders_are_read(spark, tmp_path):
    for amount, name in enumerate(["_tarde/RR_1.csv", "_RR_2.csv", "RR_3.csv"], 1):
        write_file(tmp_path / name, payments(amount))
    assert values(
        consolidate_feeds(read_payment_files(spark, str(tmp_path))), "pago"
    ) == [1, 2, 3]


def test_missing_column_is_detected_without_scanning_data(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "cuenta\n1\n")
    with patch.object(
        delimited, "_agreed_encoding", side_effect=AssertionError("the data was read")
    ):
        with pytest.raises(MissingColumnsError, match=r"marca \(in .*a.csv\)"):
            delimited.read_delivery(spark, path, ["cuenta", "marca"])


def test_lines_with_extra_fields_raise_with_line_numbers_or_are_quarantined(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "a.csv",
        'cuenta;nombre;saldo\n1;"A;B";5\n\n2;LUIS;7;900\n3;CORTA\n4;A;B;\n',
    )
    for reader in (delimited.scan_delimited, delimited.read_delivery):
        with pytest.raises(ValueError, match="2 lines .* a.csv:4, a.csv:6"):
            reader(spark, path)
    quarantined_dfs = []
    assert values(
        delimited.read_delivery(
            spark, path, ["cuenta"], set_aside=quarantined_dfs.append
        ),
        "cuenta",
    ) == ["1", "3"]
    assert collect_sorted_tuples(quarantined_dfs[0]) == [
        ("a.csv", 4, "2;LUIS;7;900"),
        ("a.csv", 6, "4;A;B;"),
    ]


def test_repaired_row_with_line_break_reads_back_as_single_record(spark, tmp_path):
    raw_df = table(
        spark, "raw_assignment", {"c17": "Calle 1\r\n99;Apto 2", "c18": "Centro"}
    )
    export_result = export_repaired_rows(raw_df, Destination(str(tmp_path), RUN_TIME))
    assert collect_sorted_tuples(
        delimited.read_delivery(spark, export_result.path), "c2", "c17"
    ) == [("10", "Calle 1 99;Apto 2")]
