"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on. ANSI mode stays on (Spark 4's default); every
# division and array access in the library uses the try_/get forms.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "linealign", **conf: str) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only when that is
    unset (a local run or a test) does the library make a private folder and register
    it as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="linealign-")
    sc.setCheckpointDir(configured)
    found = sc.getCheckpointDir() or configured
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code in tasks can open the path.

    Any other scheme is an error: an ordinary file call would write to a folder of that
    name on each machine's own disk.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", path):
        raise ValueError(f"files can only be written to a folder that every machine mounts, not to {path}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where later stages must see exactly the same partitions and row order as an
    earlier pass (numbering). The checkpoint survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Workers then need not be able to import this package (for example when the
    application is started from another directory or the package is not installed
    on the executors).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer partitions than the cluster has cores.

    Heavy per-row work (XML parsing, per-character array work) on a handful of large
    files would otherwise run on a few cores. A large input already arrives in many
    splits and is left alone, so this adds no shuffle at scale.
    """
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        # Already shuffled: the shuffle sets the parallelism. Asking an adaptive plan
        # for its partitions would run its shuffle stages early.
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
