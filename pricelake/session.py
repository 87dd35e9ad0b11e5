"""Session helpers: a local session for development and the shared folders.

On a cluster the session is built by the platform; the library only reads
settings from it.  Two locations matter:

* the lake root, where run snapshots are written: under the session
  setting ``spark.pricelake.lake.root``, or when it is unset under the
  session's warehouse directory (a shared location on a cluster), one
  folder per landed-data folder so that different inputs never share
  snapshots;
* the checkpoint folder used to cut lineage: ``spark.checkpoint.dir`` as the
  cluster names it.  Only when that is unset (local runs, tests) do we set
  one under the warehouse directory.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.pricelake.lake.root"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "pricelake") -> SparkSession:
    """A local[cores] session configured like the cluster defaults we rely on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse(spark: SparkSession) -> str:
    wh = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    if wh.startswith("file:"):
        wh = wh[len("file:"):]
    return wh.rstrip("/")


def lake_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Folder of run snapshots for the landed data at ``source_root``.

    The base is the session setting ``spark.pricelake.lake.root``, else a
    folder under the warehouse directory; each landed-data folder gets its
    own sub-folder so different inputs never share snapshots.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None) or f"{_warehouse(spark)}/pricelake_lake"
    key = "default"
    if source_root:
        norm = os.path.normpath(str(source_root))
        key = os.path.basename(norm) + "_" + hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{key}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    ``spark.checkpoint.dir`` (or a folder set on the context) is used as it
    is; only a local session without one gets a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = f"{_warehouse(spark)}/pricelake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Folders this process has made for intermediate data, with their sessions.
_SCRATCH: dict[str, SparkSession] = {}


def scratch_folder(spark: SparkSession, kind: str = "tables") -> str:
    """Name a new folder for intermediate data in the shared checkpoint folder.

    It is removed by ``release`` or, at the latest, when this process ends,
    so results that are evaluated lazily can read it for as long as they live.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"
    _SCRATCH[folder] = spark
    return folder


def release(*folders: str) -> None:
    """Remove intermediate folders that ``scratch_folder`` named in this process."""
    for folder in folders:
        spark = _SCRATCH.pop(folder, None)
        if spark is not None:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _release_all() -> None:
    for folder in list(_SCRATCH):
        try:
            release(folder)
        except Exception:  # the session may already be gone; nothing is left to do then
            return


def write_scratch(df: DataFrame) -> tuple[DataFrame, str]:
    """``cut_lineage`` that also returns the folder, for callers that ``release`` it."""
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    return a frame reading it back: later plans start from a short lineage,
    and a lost executor does not recompute the upstream work.  (Unlike an
    uncached ``checkpoint()``, this computes the input once.)  The table goes
    when the process ends."""
    return write_scratch(df)[0]


def small_copy(df):
    """Re-create a small table (a bounded number of rows, such as one row per
    run and fold) on the driver, dropping its lineage."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
