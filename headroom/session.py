"""Session helpers: a local session, the shared folder and tables in it, shipping the package."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "headroom") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side only when
    its measured size is under the threshold) and splits skewed join partitions.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_OWN_DIRS: dict[str, str] = {}  # Spark doesn't let a running session change the setting


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must survive lost executors write intermediate tables and
    streaming checkpoints below it.  On a single machine it may be unset; then
    a temporary folder is made, the same one for the whole application.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        app = spark.sparkContext.applicationId
        path = _OWN_DIRS.get(app) or _OWN_DIRS.setdefault(app, tempfile.mkdtemp(prefix="headroom-shared-"))
    return path.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return it as read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    steps that use the table several times compute it once.  Each call makes a
    new folder; the folders can be removed once the job's results are written.
    """
    path = f"{shared_dir(df.sparkSession)}/headroom-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared folder that doesn't exist yet, for the outputs of one run of a job."""
    return f"{shared_dir(spark)}/headroom-outputs/{name}-{uuid.uuid4().hex}"


def task_parallelism(spark: SparkSession, per_core: int = 2) -> int:
    """Partitions for CPU-heavy per-series steps: a few per core of the cluster.

    ``spark.headroom.modelPartitions`` overrides it, for example under dynamic
    allocation, where few executors may be up when the plan is made.
    """
    fixed = spark.conf.get("spark.headroom.modelPartitions", None)
    if fixed:
        return max(1, int(fixed))
    return max(1, spark.sparkContext.defaultParallelism * per_core)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``headroom`` importable in Python workers, once per Spark context.

    Steps that run Python in tasks (model fitting, key normalisation, stateful
    streams) call this.  The package's source is zipped on the driver and
    distributed by Spark with ``addPyFile``; the zip holds code only.  Where
    the package is deployed with the job (``--py-files`` or installed on the
    executors), set ``spark.headroom.shipPackage`` to ``false`` to skip this.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("spark.headroom.shipPackage", "true").lower() == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="headroom-pkg-"), "headroom.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)


def cluster_settings(total_cores: int, state_store: str = "rocksdb") -> dict[str, str]:
    """Settings the jobs are planned around, for a cluster with ``total_cores`` task slots.

    * Adaptive execution coalesces small shuffle partitions to about 128 MB,
      broadcasts join sides measured under 64 MB and splits skewed join
      partitions, so ``spark.sql.shuffle.partitions`` can be generous (four per
      core) without tiny tasks.
    * Scans read 256 MB splits; per-series model work uses two partitions per
      core (``spark.headroom.modelPartitions``) so fitting is spread evenly.
    * Arrow batches of 2,000 rows keep a batch of per-series arrays small.
    * Streaming state lives in RocksDB, since de-duplication keeps every
      sample id it has seen.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 4 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.headroom.modelPartitions": str(max(1, 2 * total_cores)),
    }
    if state_store == "rocksdb":
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return conf
