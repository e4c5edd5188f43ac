"""Changing the key of releases that were already written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions import crypto
from trustframe.functions.columns import col, resolve
from trustframe.operators.column_metrics import union_all
from trustframe.plans.access import audit_frame, policy_frame
from trustframe.plans.release import DEFAULT_RUN, release_path
from trustframe.sources import sinks
from trustframe.sources.warehouse import read_catalog, read_grants, read_policy, read_tags

OLD, NEW = "__old_key", "__new_key"
KEY_MAP = "user_name string, table_name string, column_name string, old_value string, new_value string, rows_rotated bigint"


def reencrypt(cipher_hex):
    """The same clear text under the new key. A value that the old key doesn't fit stops the job."""
    clear = F.aes_decrypt(F.unhex(cipher_hex), F.col(OLD), F.lit("ECB"), F.lit("PKCS"))
    return F.lower(F.hex(F.aes_encrypt(clear, F.col(NEW), F.lit("ECB"), F.lit("PKCS"))))


def rotate_release_keys(
    spark: SparkSession,
    warehouse_dir: str,
    old_key: bytes,
    new_key: bytes,
    new_key_id: str,
    output_dir: str | None = None,
    run_ts: dt.datetime = DEFAULT_RUN,
) -> DataFrame:
    """Re-encrypt the deterministically encrypted columns of all releases below ``output_dir``.

    Each release is written in full, with all its run dates, below ``rotated/<new_key_id>``; the old ones stay
    until their owner retires them, so a run that broke off is simply repeated. One audit record for each
    column names the new key. Returns (and writes beside the releases) the table that joins old values to
    new ones: one row per user, table, column and old value, with the number of rows that hold it.
    """
    root = sinks.output_root(spark, output_dir)
    target = f"{root}/rotated/{new_key_id}"
    policy = policy_frame(read_catalog(spark, warehouse_dir), read_tags(spark, warehouse_dir), read_grants(spark, warehouse_dir), read_policy(spark, warehouse_dir))
    joinable = (F.lower(F.trim("method")) == "encrypt") & (F.lower(F.trim("argument")) == crypto.DETERMINISTIC.lower())
    encrypted = policy.filter(joinable)
    columns = {}
    for r in encrypted.collect():  # one row per user, table and column
        columns.setdefault((r.user_name, r.table_name), []).append(r.column_name)
    maps = []
    for (user, table), names in sorted(columns.items()):
        for path in sinks.folders(spark, release_path(root, user, table)):
            stored = spark.read.parquet(path)
            present = sorted(c for c in (resolve(stored, n) for n in names) if c)
            keyed = crypto.with_keys(stored, {OLD: old_key, NEW: new_key})
            rotated = keyed.select(*[reencrypt(col(c)).alias(c) if c in present else col(c) for c in stored.columns])
            rotated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_date").parquet(release_path(target, user, table))
            values = stored.select(F.inline(F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), col(c).alias("old_value")) for c in present])))
            maps.append(values.filter("old_value IS NOT NULL").groupBy("column_name", "old_value").agg(F.count("*").alias("rows_rotated")).select(
                F.lit(user).alias("user_name"), F.lit(table).alias("table_name"), "column_name", "old_value", "rows_rotated"
            ))
    if not maps:
        return spark.createDataFrame([], KEY_MAP)
    ids = {crypto.DETERMINISTIC: new_key_id, crypto.RANDOMIZED: new_key_id}
    audit_frame(encrypted, "warehouse", run_ts, ids).write.mode("append").parquet(f"{root}/encryption_audit")
    both = crypto.with_keys(union_all(maps), {OLD: old_key, NEW: new_key})
    mapped = both.select("user_name", "table_name", "column_name", "old_value", reencrypt(F.col("old_value")).alias("new_value"), "rows_rotated")
    sinks.write_table(mapped, f"{target}/key_map")
    return spark.read.parquet(f"{target}/key_map")
