"""Small helpers over the Hadoop file system of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first dataset below ``folder`` whose write job committed, if any.

    Each attempt writes to a folder of its own, so one that stopped part way
    is passed over and never in the way.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = sorted(s.getPath().toString() for s in fs.listStatus(root)) if fs.exists(root) else []
    return next((p for p in paths if committed(spark, p)), None)


def new_attempt(folder: str) -> str:
    """A fresh folder below ``folder`` for one attempt at writing it."""
    return f"{folder}/attempt-{uuid.uuid4().hex}"


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write job committed (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)
