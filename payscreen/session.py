"""Spark session settings and the shared working folder.

Jobs that write intermediate tables, lakes or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``: it must be
shared storage (HDFS, S3, ...) that every executor and the driver can reach.
Only a ``local[...]`` master may fall back to a fresh folder on this machine.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "payscreen",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a new folder is made on this machine and registered as the session's
    checkpoint folder; on a cluster an unset setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a unique subfolder to the folder it was given.
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="payscreen-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in a new folder on shared storage, for work that reads it more than once.

    Unlike a persisted frame it survives the loss of executors, and what went into it is not computed again.
    """
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def table_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python-side state functions refer to this package; executors that do
    not have it installed get it as a zip through ``addPyFile``.  The zip is
    built on the driver; when the checkpoint root is shared storage it is
    copied there first, so executors fetch it from that storage.
    """
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        # Without a local SparkContext (Spark Connect) the package must be installed on the cluster.
        return
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="payscreen-zip-")
    archive = shutil.make_archive(os.path.join(staging, "payscreen"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{root}/pyfiles-{uuid.uuid4().hex[:12]}/payscreen.zip")
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(archive), target)
        archive = target.toString()
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
