"""Runtime helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs reliable storage for an intermediate result but
    the session names no ``spark.checkpoint.dir``."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise CheckpointDirMissing(
            "Set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs store reused intermediate results there."
        )
    return d


def has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        checkpoint_dir(spark)
    except CheckpointDirMissing:
        return False
    return True


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder that jobs append to; None before the first append."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and reuse it.

    Used where one expensive narrow result (such as the calls parsed from
    every model file) feeds several branches of a plan: without it each
    branch would parse all files again. With a checkpoint folder the result
    is stored there as a table, which also cuts the lineage so that losing an
    executor later does not re-run the parsing. Later joins then know its size,
    read only the columns they need, and do not rely on how the rows were
    partitioned when they were computed. Without a folder it is cached on the
    executors (lost blocks are recomputed from the lineage).
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
