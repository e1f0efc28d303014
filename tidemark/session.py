"""Session helpers: building a session and finding shared scratch space.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers
read it from the session and only fall back to a private temporary folder for a
local session (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether a query's shuffle files go as soon as it has run, not when the driver next collects its garbage.
RELEASE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: How tables are compressed: ids and numbers take about a quarter less room than by Spark's default.
COMPRESSION = "zstd"


def local_session(app: str = "tidemark", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without the setting gets a fresh temporary folder of its own, which
    lasts as long as the session's context.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="tidemark-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidemark-jobs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    For results that several later steps read: they are computed once, and a
    lost executor does not cost them again. The shuffle files behind them are
    released once they are written, so that they don't add up with those of
    later steps.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(RELEASE_CONF, "false")
    spark.conf.set(RELEASE_CONF, "true")
    try:
        df.write.parquet(path, compression=COMPRESSION)
    finally:
        spark.conf.set(RELEASE_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
