"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from dunlake.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``. Only local sessions have a default."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, "")
    current_dir = sc.getCheckpointDir()
    # If none is configured, reuse a checkpoint directory set by other code, unless it is node-local on a cluster.
    is_node_local = (
        not configured_dir
        and not sc.master.startswith("local")
        and urlparse(current_dir or "").scheme == "file"
    )
    if (
        current_dir is None
        or is_node_local
        or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits, and return its path."""
    folder = Folder(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_for_this_run()
    return folder.path


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Truncate the DataFrame's lineage with an eager, reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`truncate_lineage`, but stage as Parquet so later steps can prune the columns of a wide DataFrame."""
    path = f"{create_scratch_folder(df.sparkSession, 'staged')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="dunlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
