"""Delimited exports for downstream messaging, dialer and account-loading systems."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import array_position, col, count, count_if, lit

from dunlake.operators.columns import Layout, apply_layout
from dunlake.rules import MAX_FILES
from dunlake.sources.files import Folder

_ROUTE = "route_no"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Destination:
    """Output settings for a run's exports.

    Each export has its own folder under ``out_dir``, timestamped with ``run_time``, and overwrites only that folder.
    ``n_files`` is the number of files that the downstream system expects. Each file is written by one task, so leave
    it unset for large exports to let Spark scale the file count with the data.
    """

    out_dir: str
    run_time: datetime
    n_files: int | None = None

    def __post_init__(self) -> None:
        if self.n_files is not None:
            validate_file_count(self.n_files)

    def folder(self, prefix: str) -> str:
        """Return the timestamped output folder for the export with the given ``prefix``."""
        if "/" in prefix:
            raise ValueError(f"An export's name cannot hold a slash: {prefix!r}")
        return f"{self.out_dir}/{prefix}{self.run_time:%Y%m%d_%H%M}"


class ExportResult(NamedTuple):
    """The output path and data row count of a completed export."""

    path: str
    n_rows: int


def validate_file_count(n_files: int) -> None:
    """Raise ``ValueError`` unless the requested file count is between 1 and ``MAX_FILES``."""
    if not 1 <= n_files <= MAX_FILES:
        raise ValueError(
            f"The number of files must lie in 1..{MAX_FILES}, not {n_files}"
        )


def write_export(
    df: DataFrame,
    destination: Destination,
    prefix: str,
    layout: Layout | None = None,
    *,
    separator: str = ",",
    order: Sequence[Column | str] = (),
) -> ExportResult:
    """Overwrite the export's folder with UTF-8 files that each have a header.

    ``order`` sorts rows globally across the files, in file name order; end it with a key so that ties can be split
    across files. The layout is applied after the shuffle, so columns that it adds are never shuffled.
    """
    df = _repartition_for_export(df, destination.n_files, order)
    if layout is not None:
        df = apply_layout(df, layout)
    path = destination.folder(prefix)
    observation = Observation()
    csv_writer(df.observe(observation, count("*").alias("n_rows")), separator).save(
        path
    )
    return ExportResult(path, observation.get["n_rows"])


def write_partitioned_exports(
    df: DataFrame,
    route_column: str,
    prefixes: Mapping[str, str],
    destination: Destination,
    layout: Layout,
    *,
    separator: str = ",",
) -> list[ExportResult]:
    """Write one export for each ``route_column`` value in ``prefixes``, using that value's prefix.

    The rows are computed once and staged in a partitioned write, then each partition's files are moved to its
    export folder.
    """
    spark = df.sparkSession
    observation = Observation()
    paths = [destination.folder(prefix) for prefix in prefixes.values()]
    routed = _repartition_for_export(
        df.filter(col(route_column).isin(*prefixes)), destination.n_files, ()
    )
    observed = routed.observe(
        observation,
        *(count_if(col(route_column) == value).alias(value) for value in prefixes),
    )
    route_layout = {
        **layout,
        _ROUTE: array_position(lit(list(prefixes)), col(route_column)),
    }
    empty_df = apply_layout(df.limit(0), route_layout)

    with Folder(
        spark, f"{destination.out_dir}/_routes-{uuid.uuid4().hex}"
    ).made_for_now() as staging:
        csv_writer(apply_layout(observed, route_layout), separator).partitionBy(
            _ROUTE
        ).save(staging.path)
        exports = [
            ExportResult(path, observation.get[value])
            for value, path in zip(prefixes, paths)
        ]
        for route_no, (path, n_rows) in enumerate(exports, start=1):
            if n_rows:
                # Clear the folder with an empty partitioned write; an unpartitioned one would leave a header file.
                csv_writer(empty_df, separator).option(
                    _SUCCESS_MARKER_OPTION, False
                ).partitionBy(_ROUTE).save(path)
                Folder(spark, f"{staging.path}/{_ROUTE}={route_no}").move(
                    "part-*", path
                )
                Folder(spark, path).mark_finished()
            else:
                csv_writer(empty_df.drop(_ROUTE), separator).save(path)
    return exports


def csv_writer(df: DataFrame, separator: str) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace, doubles embedded quotes and leaves empty strings unquoted."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            header=True,
            sep=separator,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def _repartition_for_export(
    df: DataFrame, n_files: int | None, order: Sequence[Column | str]
) -> DataFrame:
    if n_files is None:
        return df.orderBy(*order) if order else df
    if order:
        return df.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    return df.repartition(n_files)
