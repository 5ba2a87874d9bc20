"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# A task may buffer one row group per output partition, so use a quarter of Parquet's default row group size.
PARTITIONED_ROW_GROUP_BYTES = 32 << 20


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only a local-mode session may
    leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="starmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/starmill-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the scratch directory, freezing its partitioning and row order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    Use this for a join input whose size cannot be estimated. Spark then knows its actual size, and
    broadcasts it only if that is below ``spark.sql.autoBroadcastJoinThreshold``.

    The ``partition_by`` columns come last in the result, and filters on them use partition pruning.
    """
    path = make_scratch_path(df.sparkSession, "stash")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "parquet.block.size", PARTITIONED_ROW_GROUP_BYTES
        )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
