"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, because a temporary directory is not shared on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but round-trip through Parquet to give the optimizer accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is squared by each successive self-join.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _owned_folders[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the directories that :func:`write_through` created for these DataFrames; call after their last read.

    Other DataFrames are ignored, so only directories created by this process are ever deleted.
    """
    for df in dfs:
        if path := _owned_folders.pop(df, None):
            hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                df.sparkSession._jsc.hadoopConfiguration()
            ).delete(hadoop_path, True)
