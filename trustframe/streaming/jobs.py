"""Structured Streaming jobs over arriving fact rows.

Every job reads the fact table as a file stream under its declared schema, keeps its
progress in a checkpoint folder under ``spark.checkpoint.dir`` and writes through a
sink that survives restarts without losing or repeating rows:

* row-level jobs (quarantine, release, exact de-duplication) append to the file sink,
  whose own log makes each micro-batch commit exactly once;
* aggregating jobs keep their state in the state store. Small results are rewritten in
  full by ``foreachBatch``; of large ones each batch writes what it changed into a folder
  of its own. Both are idempotent when a batch is replayed.

Calling a job again with the same ``checkpoint_dir`` and ``output_dir`` resumes where
it stopped. Each job returns its final output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions import crypto
from trustframe.functions.columns import col, resolve, row_hash
from trustframe.functions.predicates import non_negative, not_null, pattern_consistent
from trustframe.plans.access import access_frame, policy_frame
from trustframe.plans.release import release_frame
from trustframe.plans.table_reports import LATE_HOURS, delay_hours
from trustframe.sources import sinks
from trustframe.sources.warehouse import (
    read_catalog,
    read_grants,
    read_policy,
    read_table,
    read_tags,
    table_path,
)

FACT = "FACT_RESELLER_SALES"
TRACKING_PATTERN = r"^[0-9A-F]{4}-[0-9A-F]{4}-[0-9]{2}$"
ROW_RULES = ["price_present", "qty_non_negative", "product_known", "tracking_consistent"]


def fact_stream(spark: SparkSession, warehouse_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The fact table's files as a stream under the table's schema.

    The table may be one file or a folder of part files. A stream can't start on the path of a
    single file, but on a pattern, so the last letter is written as one. ``files_per_batch``
    bounds a micro-batch; by default one takes all files that have arrived.
    """
    reader = spark.readStream.schema(read_table(spark, warehouse_dir, FACT).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(warehouse_dir, FACT)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _folders(spark, name: str, checkpoint_dir: str | None, output_dir: str | None) -> tuple[str, str]:
    ck = checkpoint_dir or sinks.fresh_folder(sinks.checkpoint_root(spark), name)
    out = output_dir or sinks.fresh_folder(sinks.output_root(spark, None), name)
    return ck, out


def _append_to_files(df: DataFrame, ck: str, out: str, partition_by: list[str] | None = None) -> None:
    w = df.writeStream.format("parquet").option("checkpointLocation", ck).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.trigger(availableNow=True).start(out).awaitTermination()


def _rewrite_complete(df: DataFrame, ck: str, out: str) -> None:
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", ck)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _write_changes(df: DataFrame, ck: str, out: str, keep: str) -> None:
    """Write the groups that a batch changed, if they pass ``keep``, to ``<out>/batch=<number>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(keep).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", ck)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def streaming_row_quarantine(
    spark: SparkSession, warehouse_dir: str, checkpoint_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Route each arriving fact row to the good output (``row_ok=true``) or the
    quarantine (``row_ok=false``) by row rules; unknown products come from a
    stream-static join with the product keys."""
    ck, out = _folders(spark, "stream_quarantine", checkpoint_dir, output_dir)
    stream = fact_stream(spark, warehouse_dir)
    product = read_table(spark, warehouse_dir, "DIM_PRODUCT")
    pk = resolve(product, "PRODUCTKEY")
    keys = product.select(col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct().withColumn("__known", F.lit(True))
    joined = stream.join(keys, stream[resolve(stream, "PRODUCTKEY")] == keys["__pk"], "left")
    flags = [
        not_null(col(resolve(stream, "UNITPRICE"))),
        non_negative(col(resolve(stream, "ORDERQUANTITY"))),
        F.coalesce(F.col("__known"), F.lit(False)),
        F.when(col(resolve(stream, "CARRIERTRACKINGNUMBER")).isNull(), F.lit(True)).otherwise(
            pattern_consistent(col(resolve(stream, "CARRIERTRACKINGNUMBER")), TRACKING_PATTERN)
        ),
    ]
    ok = flags[0] & flags[1] & flags[2] & flags[3]
    failed = F.array_compact(F.array(*[F.when(~f, F.lit(n)) for n, f in zip(ROW_RULES, flags)]))
    routed = joined.select(*[col(c) for c in stream.columns], ok.alias("row_ok"), failed.alias("failed_rules"))
    _append_to_files(routed, ck, out, ["row_ok"])
    return spark.read.parquet(out).select(*stream.columns, F.col("row_ok").cast("boolean").alias("row_ok"), "failed_rules")


def streaming_release(
    spark: SparkSession,
    warehouse_dir: str,
    user: str = "analyst",
    table: str = FACT,
    deterministic_key: bytes | None = None,
    randomized_key: bytes | None = None,
    salt: str | None = None,
    checkpoint_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Release arriving fact rows to a user, applying the user's column policy to each
    row. Access is checked once before the stream starts; a denial releases nothing."""
    name = table.strip().upper()
    catalog, tags, grants, policy = (
        read_catalog(spark, warehouse_dir),
        read_tags(spark, warehouse_dir),
        read_grants(spark, warehouse_dir),
        read_policy(spark, warehouse_dir),
    )
    decision = access_frame(grants, policy).where((F.col("user_name") == user) & (F.col("table_name") == name)).collect()
    stream = fact_stream(spark, warehouse_dir)
    rows = policy_frame(catalog, tags, grants, policy).where(
        (F.col("user_name") == user) & (F.col("table_name") == name)
    ).collect()
    rules = {r.column_name: (r.method, r.argument, r.tag) for r in rows}
    released = release_frame(stream, rules, crypto.release_keys(spark, deterministic_key, randomized_key), crypto.resolve_salt(spark, salt))
    if not decision or not decision[0].allowed:
        return spark.createDataFrame([], released.schema)
    ck, out = _folders(spark, f"stream_release_{user}_{name}", checkpoint_dir, output_dir)
    _append_to_files(released, ck, out)
    return spark.read.parquet(out).select(*released.columns)


def streaming_ingestion_monitor(
    spark: SparkSession, warehouse_dir: str, checkpoint_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Per load day: rows, mean hours from order to load, lines over a week late and the
    latest order time, updated as rows arrive; late rows always count."""
    ck, out = _folders(spark, "stream_ingestion", checkpoint_dir, output_dir)
    s = fact_stream(spark, warehouse_dir)
    loaded, ordered = col(resolve(s, "LOADED_AT")), col(resolve(s, "ORDERDATE"))
    d = delay_hours(loaded, ordered)
    agg = (
        s.where(loaded.isNotNull())
        .groupBy(F.to_date(loaded).alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(d).alias("mean_delay_hours"),
            F.count_if(d > LATE_HOURS).alias("late_rows"),
            F.max(ordered).alias("max_order_date"),
        )
    )
    _rewrite_complete(agg, ck, out)
    return spark.read.parquet(out).select(
        "load_day", F.col("rows").cast("long"), "mean_delay_hours", F.col("late_rows").cast("long"), "max_order_date"
    )


def streaming_exact_dedup(
    spark: SparkSession, warehouse_dir: str, checkpoint_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Drop reloaded exact copies as they arrive (every column equal, NULL equal to
    NULL), keeping one of each; revised lines differ and all stay. Hashes of the seen rows live
    in the state store, so a copy arriving in a later batch or after a restart is still dropped."""
    ck, out = _folders(spark, "stream_dedup", checkpoint_dir, output_dir)
    s = fact_stream(spark, warehouse_dir)
    _append_to_files(s.withColumn("__row", row_hash(s)).dropDuplicates(["__row"]).drop("__row"), ck, out)
    return spark.read.parquet(out).select(*s.columns)


def streaming_duplicate_lines(
    spark: SparkSession, warehouse_dir: str, checkpoint_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Order lines delivered more than once: deliveries, exact copies, revision numbers
    seen and first and last load times, kept per line in the state store.

    Distinct deliveries of a line are counted through a SHA-256 of the whole row, so the
    per-line state holds one short hash per distinct version, not the rows. A batch writes only the
    repeated lines that it brought; the latest state of a line is the one with most deliveries."""
    ck, out = _folders(spark, "stream_dup_lines", checkpoint_dir, output_dir)
    s = fact_stream(spark, warehouse_dir)
    son, sln = resolve(s, "SALESORDERNUMBER"), resolve(s, "SALESORDERLINENUMBER")
    agg = s.groupBy(col(son).alias("salesordernumber"), col(sln).alias("salesorderlinenumber")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.collect_set(row_hash(s)).alias("versions"),
        F.collect_set(col(resolve(s, "REVISIONNUMBER"))).alias("revisions"),
        F.min(col(resolve(s, "LOADED_AT"))).alias("first_loaded_at"),
        F.max(col(resolve(s, "LOADED_AT"))).alias("last_loaded_at"),
    )
    agg = agg.select(
        "salesordernumber",
        "salesorderlinenumber",
        "deliveries",
        (F.col("deliveries") - F.size("versions")).cast("long").alias("exact_copies"),
        F.array_sort("revisions").alias("revisions"),
        "first_loaded_at",
        "last_loaded_at",
    )
    _write_changes(agg, ck, out, "deliveries > 1")
    lines = ["salesordernumber", "salesorderlinenumber"]
    state = F.struct("deliveries", "exact_copies", "revisions", "first_loaded_at", "last_loaded_at")
    return spark.read.parquet(out).groupBy(*lines).agg(F.max_by(state, "deliveries").alias("latest")).select(*lines, "latest.*")


def streaming_null_totals(
    spark: SparkSession, warehouse_dir: str, checkpoint_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Running row and NULL counts per fact column, for completeness alerts."""
    ck, out = _folders(spark, "stream_nulls", checkpoint_dir, output_dir)
    s = fact_stream(spark, warehouse_dir)
    agg = s.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(s.columns)],
    )
    _rewrite_complete(agg, ck, out)
    res = spark.read.parquet(out)
    structs = [F.struct(F.lit(c.upper()).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(s.columns)]
    long = res.select(F.col("__rows").cast("long").alias("rows"), F.inline(F.array(*structs)))
    return long.select(
        "column_name",
        "rows",
        F.col("null_rows").cast("long"),
        F.when(F.col("rows") > 0, F.lit(100.0) * (F.col("rows") - F.col("null_rows")) / F.col("rows")).alias(
            "completeness_pct"
        ),
    )


# Reference SQL (DuckDB) for streaming_ingestion_monitor over the whole fact table.
INGESTION_MONITOR_SQL = """
WITH d AS (
  SELECT loaded_at::DATE AS load_day, orderdate,
         (epoch_us(loaded_at) - epoch_us(orderdate)) / 3600000000.0 AS h
  FROM fact_reseller_sales WHERE loaded_at IS NOT NULL
)
SELECT load_day, count(*)::BIGINT AS rows, avg(h) AS mean_delay_hours,
       count(*) FILTER (WHERE h > 168)::BIGINT AS late_rows, max(orderdate) AS max_order_date
FROM d GROUP BY load_day
"""

# Reference SQL (DuckDB) for streaming_exact_dedup: the distinct rows of the fact.
EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM fact_reseller_sales"
