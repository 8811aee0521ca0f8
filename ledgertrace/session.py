"""Session settings and the shared work folder.

Everything here reads its settings from the running ``SparkSession`` so a
cluster deployment configures the library through ordinary Spark
configuration (``spark-submit --conf``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied to sessions built by ``build_session``; a cluster sets the
# same through its own configuration.
RECOMMENDED_CONF = {
    # Frames are stored as compressed Parquet before they join ledger tables, so their bytes are known.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


# Stored frames with more rows than this are never sent whole to every executor.
# Their rows hold a few addresses, hashes or names, some 100 bytes each in memory.
MOST_BROADCAST_ROWS = 100_000


def build_session(app_name: str = "ledgertrace", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    local folder is created and registered; on a cluster the setting must be
    given, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ledgertrace-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system ``path`` names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never forces the inputs to be
    scanned again.  The stored frame has its real size, from which Spark picks
    the join of whatever reads it.

    That size is the compressed one, and rows that repeat each other can take
    40 times as much in memory.  So a frame of more than
    ``MOST_BROADCAST_ROWS`` rows, which are counted from the file footers,
    asks for joins that shuffle it.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.hint("merge") if stored.count() > MOST_BROADCAST_ROWS else stored
