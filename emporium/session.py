"""Session helpers.

Library code never creates its own session; jobs receive one. ``local_session``
builds a session for scripts and tests with the settings the jobs are tuned for,
and ``checkpoint_dir`` finds the shared folder used to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# from measured sizes (broadcast only when the built side is small, split skewed
# partitions of left/inner joins) and coalesces small shuffle partitions. The
# streaming jobs keep their state (one entry per distinct review row, per
# month) in RocksDB on local disk rather than in executor memory, so state
# can grow past the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app_name: str = "emporium", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for scripts and tests; the UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FOLDERS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, shared by all executors.

    It is the one named by ``spark.checkpoint.dir``. A local session without
    that setting gets one fresh folder on this machine, kept for as long as
    the session lives; on a cluster a missing setting is an error, since no
    machine's own disk can be read by the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    key = context.applicationId
    if key not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[key] = "file://" + tempfile.mkdtemp(prefix="emporium-")
    return _LOCAL_FOLDERS[key]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new sub-folder name under the checkpoint folder, for one run's own files."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files: they neither compute ``df`` again nor
    lose it with an executor. Ids and texts take about half the room with zstd.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
