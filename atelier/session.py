"""Session settings and the shared scratch location of the jobs."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution (runtime broadcast of
# small sides, skew-join splitting, partition coalescing to about 128 MB), UTC
# dates, ANSI arithmetic so that overflowing decimals fail instead of turning
# NULL, and RocksDB state for streaming de-duplication, whose state grows with
# the feed and must not live on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master=None, app_name="atelier", conf=None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied; ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Taken from the session (``spark.checkpoint.dir`` or the context's folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would be lost with its executor, so a missing
    setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="atelier-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/atelier-{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))



def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder in the shared scratch space and read back.

    Several jobs can then read it without computing it again, also after executors are lost.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
