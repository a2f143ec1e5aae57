"""Session helpers: a tuned local session for tests and the shared work folder.

Jobs that cut lineage or keep stores write below the folder the cluster names
in ``spark.checkpoint.dir``. That setting is read from the session; only a
local-mode session without it gets a folder of its own on the local machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for. AQE re-plans joins and coalesces
# shuffle partitions at run time; skew join splits a hot key's partition.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # One BLAS thread per Python task: executors already run a task per core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


# Bumped whenever a stored table's layout or meaning changes.
STORE_VERSION = 3


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tickforge") -> SparkSession:
    """A local session with the settings above, for tests and single-node runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stores.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local-mode session
    without it gets a new folder of its own; any other session must set it,
    because a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
        if path:
            # getCheckpointDir returns a per-application subfolder; use its parent.
            path = os.path.dirname(path.rstrip("/"))
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        # Local mode only: one folder per machine and user, so stores
        # outlive a single session on the same input.
        path = os.path.join(tempfile.gettempdir(), f"tickforge-work-{os.getuid()}")
        os.makedirs(path, exist_ok=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Store folder for one input dataset: stable across reruns on the same input path.

    ``spark.tickforge.storeDir`` names a lasting shared folder for stores; without
    it they lie in the work folder.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    work = work_dir(spark)
    root = spark.conf.get("spark.tickforge.storeDir", None) or work
    return f"{root.rstrip('/')}/tickforge-stores/v{STORE_VERSION}/{tag}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Jobs that run Python on the executors (the grouped model jobs) call this;
    the zipped sources travel with Spark's own file distribution.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tickforge-pkg-"), "tickforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
