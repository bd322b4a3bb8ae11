"""Session helpers: the shared checkpoint folder and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints, resumable mining state and the output of jobs that
    write files all live below it, so that they survive the loss of an
    executor.  The setting must name storage every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage that every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/basketmine/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used between the levels of iterative mining and wherever a table with
    non-deterministic columns is read twice.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only when a count proves it small.

    Returns the (possibly hinted) frame and whether it was hinted.  Callers
    pass frames that are already materialized, so the count is cheap.
    """
    from pyspark.sql import functions as F

    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small
