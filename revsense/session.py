"""Session settings and the shared work folder.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to every executor.  Only a local-mode session, where
the one machine is the whole cluster, falls back to a temporary folder when
the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on; a cluster session should set them too.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "revsense",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``master`` of None leaves the choice to spark-submit.  ``checkpoint_dir`` takes the place of a folder
    that the cluster's settings name; a session that runs already keeps the one it has.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root of the shared folder for intermediate tables, models and checkpoints.

    This is the session's ``spark.checkpoint.dir``.  Only a local-mode session,
    whose one machine is the whole cluster, may run without it: it then gets a
    fresh folder of its own as checkpoint folder.
    """
    root = configured_checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage "
                "(for example an object-store or HDFS path) before running this job")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revsense-work-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', also for URIs such as s3a:// or hdfs://."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as that system knows it.

    A path without a scheme lies on the session's default file system, as it does for
    Spark's readers and writers.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists, on any Hadoop-supported file system."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))
