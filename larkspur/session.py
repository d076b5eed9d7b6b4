"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so their output survives the loss of any executor.  Only a local session
(``local[...]`` master, as in tests) without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, setting a checkpoint dir if unset."""
    sc = spark.sparkContext
    key = sc.applicationId
    root = (sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(key)
            or sc.getCheckpointDir())
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every "
                "executor can reach (HDFS, S3, ...) before running jobs that write"
            )
        root = _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="larkspur-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"
