"""Session settings and the shared work folder used for run outputs and checkpoints.

Output of demonstration runs and streaming checkpoints goes under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
(HDFS, S3, ...) that every executor can reach. Only a local-mode session with
no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only for local sessions that lack one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    root = tempfile.mkdtemp(prefix="cartsift-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's outputs under the shared work folder."""
    return f"{checkpoint_root(spark)}/cartsift/{label}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists; a store that can't tell raises."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()).exists(own)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def new_run_id() -> str:
    """Unique run id: UTC time to the second plus a random suffix, safe in directory names."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"


def utc_now_iso() -> str:
    """ISO-8601 UTC time with '+00:00', microseconds only when non-zero."""
    return datetime.now(timezone.utc).isoformat()


# Spark's default limit is the JVM's hard maximum; HotSpot stops compiling methods above 8,000 bytes.
_SPARK_DEFAULT_HUGE_METHOD = "65535"
HOTSPOT_HUGE_METHOD = "8000"


def tune_codegen(spark: SparkSession) -> None:
    """Keep generated code JIT-compilable on HotSpot, as Spark's documentation advises.

    The typing stage fuses many parsers into one generated method, which can
    exceed the size HotSpot compiles; such a method would run interpreted. With
    the limit at 8,000 bytes Spark falls back to per-operator code with small
    methods for that part of the plan only. A value the user set is left alone.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", _SPARK_DEFAULT_HUGE_METHOD) == _SPARK_DEFAULT_HUGE_METHOD:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", HOTSPOT_HUGE_METHOD)
