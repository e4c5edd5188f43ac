"""Where jobs write, and how.

Reports (check results, profiles, scorecards, releases) are written as Parquet
partitioned by their subject and run date with dynamic partition overwrite, so a rerun
on the same date replaces exactly the partitions it writes and leaves the others.

Output and checkpoint locations come from the caller or the session:

* ``spark.trustframe.output.dir``: root for job outputs;
* ``spark.checkpoint.dir``: the shared folder the cluster names for checkpoints.

Only when neither is set and Spark runs in local mode does a job fall back to a fresh
temporary folder of its own; on a cluster a missing setting is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.trustframe.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_fallback(spark: SparkSession, what: str) -> str:
    if not _is_local(spark):
        raise ValueError(f"no {what} configured; set {OUTPUT_CONF} or {CHECKPOINT_CONF} to a shared folder")
    return tempfile.mkdtemp(prefix=f"trustframe-{what}-")


def output_root(spark: SparkSession, given: str | None = None) -> str:
    """Root folder for job outputs."""
    if given:
        return given.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    ck = spark.conf.get(CHECKPOINT_CONF, None)
    if ck:
        return f"{ck.rstrip('/')}/trustframe-output"
    return _local_fallback(spark, "output")


def checkpoint_root(spark: SparkSession, given: str | None = None) -> str:
    """Root folder for streaming checkpoints and lineage cuts."""
    if given:
        return given.rstrip("/")
    ck = spark.conf.get(CHECKPOINT_CONF, None)
    if ck:
        return ck.rstrip("/")
    return _local_fallback(spark, "checkpoint")


def fresh_folder(root: str, name: str) -> str:
    """A new, unique sub-folder name under ``root`` for one run."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``partition_by``; overwrite replaces only the written partitions."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV output with a header. ``single_file`` coalesces to one task, which
    is only sensible for small outputs such as a data dictionary."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage: row ids and sampled range borders are fixed once written, and a
    lost executor costs a reread instead of a recomputation.
    """
    spark = df.sparkSession
    path = fresh_folder(checkpoint_root(spark), name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rewrite(spark: SparkSession, path: str, change, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` by ``change`` of it.

    The new rows are written in full to a folder beside it first, so that they don't depend on files that
    are being replaced. If replacing them fails, the folder stays and holds the whole new table.
    """
    stage = fresh_folder(path.rstrip("/").rpartition("/")[0], "rewriting")
    change(spark.read.parquet(path)).write.partitionBy(*partition_by).parquet(stage)
    new = spark.read.parquet(stage)
    new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(stage)  # made above
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern such as ``/data/releases/user=*``, in order; none if there are none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().toString() for f in found if f.isDirectory())
