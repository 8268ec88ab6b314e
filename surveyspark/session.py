"""Session settings and shared folders for survey jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every survey job relies on: UTC wall clock for dates, adaptive
# execution for runtime join selection (small sides are broadcast only when their
# measured size is under the threshold), skew splitting, and coalescing of shuffle
# partitions toward an advisory size that fits executor memory at any scale.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(master: str | None = None, app_name: str = "surveyspark",
                   shuffle_partitions: int | None = None,
                   extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the survey defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: every date in the survey data is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local
    session without the setting gets a fresh folder of its own (the setting itself is
    fixed at start-up, so the folder is given to the SparkContext directly).
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local_dir = tempfile.mkdtemp(prefix="surveyspark-ckpt-")
    sc.setCheckpointDir(local_dir)
    return local_dir


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run.

    It keeps the scheme of ``spark.checkpoint.dir`` (``hdfs:``, ``s3a:``, ``file:``).
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` dealt by ``cols``, or else in turn, over as many tasks as the session has shuffle partitions.

    For rows that each make much work or many rows, such as long id lists: adaptive execution
    would merge them into few tasks, as it goes by their bytes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``df`` computed once, written to ``path`` (else to the shared folder) and read back.

    This cuts the lineage: a lost executor costs a read of the stored table, not
    the work behind it.
    """
    path = path or fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
