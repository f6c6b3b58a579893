"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC instants, adaptive execution with skew
# splitting, and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs need to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back, cutting
    its lineage, so a plan that reads it along several branches computes it
    once and a lost executor does not force a recomputation from the raw
    tables. A session without a configured folder is an error."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder named by spark.checkpoint.dir, or None when unset."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return path or spark.sparkContext.getCheckpointDir()


def gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with equal values in `columns` brought together and large groups
    split again, so that each partition of a written table has a few files of good size."""
    names = ", ".join(f"`{c}`" for c in columns)
    return df.sparkSession.sql(f"select /*+ rebalance({names}) */ * from {{rows}}", rows=df)


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result as a new table in the shared folder and return the
    table as it was written."""
    if partition_by:
        df = gathered(df, partition_by)
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs cut long lineages by writing there; a session without the setting
    is a configuration error, because a machine-local folder does not
    survive the loss of an executor.
    """
    path = shared_checkpoint_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(path)
    return path
