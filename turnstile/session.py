"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs assume.  The session zone is pinned to UTC so that
# instants read from parquet, literals built from ``as_of`` and the local-time
# conversions in ``turnstile.functions.timecols`` agree on every executor.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a path every executor
    can reach).  Only a local-mode session without the setting gets a fresh
    temporary folder, which is what tests use.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="turnstile-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used output folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/turnstile-runs/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, root: str) -> str:
    """The folder of tables that daily jobs over the export at ``root`` add to, the same in every run."""
    return f"{checkpoint_root(spark)}/turnstile-tables/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def pin(df):
    """Materialise ``df`` once as a parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once
    (an RDD checkpoint recomputes it to write) and stores it columnar, so every
    later use reads only the columns it needs.  A lost executor cannot lose it.
    """
    return pin_for_now(df)[0]


def pin_for_now(df) -> tuple[DataFrame, Callable[[], None]]:
    """``pin`` and a function that removes the table, to be called once nothing reads it any more."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/turnstile-pinned/{uuid.uuid4().hex}"
    df.write.parquet(path)

    def remove() -> None:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)

    return spark.read.parquet(path), remove
