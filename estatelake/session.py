"""Session helpers: where shared tables live and how a local session is built."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="estatelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def table_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the layer tables built from one input folder.

    Each input folder gets its own namespace so that jobs over different inputs
    never overwrite each other's tables, while reruns over the same input
    replace their own.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    conf_root = spark.conf.get("spark.estatelake.warehouse", None)
    base = conf_root.rstrip("/") if conf_root else shared_dir(spark) + "/estatelake"
    return f"{base}/{key}"


def ship_code() -> None:
    """Serialise this package's functions by value when they run inside Python
    workers, so executors need no installed copy of the package."""
    import estatelake
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(estatelake)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "estatelake") -> SparkSession:
    """A local session configured like the cluster one (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
