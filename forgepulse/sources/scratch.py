"""Scratch space in the shared checkpoint directory, for results that must survive executor loss.

Each application creates its own subdirectory, which is deleted when the application exits.
"""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources.folders import Folder

_application_folders: dict[tuple[str, str], Folder] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path that is accessible to all executors."""
    shared_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        location = Folder(spark, shared_dir).make_temporary("forgepulse-")
        _application_folders[key] = Folder(spark, location)
    folder = _application_folders[key]
    return folder.uri(folder.claim(f"{prefix}-"))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer size statistics
    for choosing downstream join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to the shared directory.

    Unlike a scratch table, a checkpoint can be cleaned up by Spark once it is unreferenced, so a
    long-running job can create one per batch.
    """
    sc = df.sparkSession.sparkContext
    shared_dir = _shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgepulse-"))
    return sc.getCheckpointDir()
