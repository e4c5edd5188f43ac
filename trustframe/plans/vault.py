"""PII vault: copy personal columns, with their primary and foreign keys, into vault tables.

A table's vault columns are its catalog columns that are primary or foreign keys or
labelled pii Yes, in catalog order; tables without a pii Yes column are skipped. Vault
tables are written parents first (by load level), each by one parallel append; a
failed write is reported in the status rows and the other tables still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, resolve
from trustframe.plans.catalog import classified_frame, load_levels
from trustframe.sources import sinks
from trustframe.sources.warehouse import read_catalog, read_tags, try_read_table

STATUS_SCHEMA = "table_name string, vault_table string, vault_columns array<string>, rows_copied bigint, status string"


def vault_plan(catalog: DataFrame, tags: DataFrame) -> dict[str, list[str]]:
    """Vault columns per upper-case table name, in catalog order (control data)."""
    ordered = catalog.withColumn("__ord", F.monotonically_increasing_id())
    labelled = classified_frame(ordered.drop("__ord"), tags)
    key = F.concat_ws(".", F.upper(F.trim("table_name")), F.upper(F.trim("column_name")))
    rows = (
        labelled.select(
            F.upper(F.trim("table_name")).alias("t"),
            F.upper(F.trim("column_name")).alias("c"),
            F.upper(F.trim("key_type")).alias("k"),
            F.col("pii"),
            key.alias("full"),
        )
        .join(ordered.select(key.alias("full"), "__ord").groupBy("full").agg(F.min("__ord").alias("__ord")), "full")
        .orderBy("__ord")
        .collect()
    )
    plan: dict[str, list[tuple[str, bool]]] = {}
    for r in rows:
        if r.k in ("PK", "FK") or r.pii == "Yes":
            plan.setdefault(r.t, []).append((r.c, r.pii == "Yes"))
        else:
            plan.setdefault(r.t, [])
    return {t: [c for c, _ in cols] if any(p for _, p in cols) else [] for t, cols in plan.items()}


def pii_vault(spark: SparkSession, warehouse_dir: str, vault_dir: str | None = None) -> DataFrame:
    """Copy each table's personal, primary-key and foreign-key columns into
    ``PII_<TABLE>`` (created if absent, appended), parents before children."""
    catalog = read_catalog(spark, warehouse_dir)
    plan = vault_plan(catalog, read_tags(spark, warehouse_dir))
    levels = {r.table_name: r.load_level for r in load_levels(spark, catalog).collect()}
    root = vault_dir or sinks.fresh_folder(sinks.output_root(spark, None), "pii_vault")
    order = sorted(plan, key=lambda t: (levels.get(t) is None, levels.get(t) or 0, t))
    status = []
    for t in order:
        cols = plan[t]
        if not cols:
            status.append((t, None, [], 0, "skipped"))
            continue
        vault = f"PII_{t}"
        try:
            df = try_read_table(spark, warehouse_dir, t)
            if df is None:
                raise ValueError(f"table {t} not found")
            names = [resolve(df, c) for c in cols]
            if any(n is None for n in names):
                raise ValueError(f"columns missing in {t}")
            projected = df.select(*[col(n).alias(c) for n, c in zip(names, cols)])
            projected.write.mode("append").parquet(f"{root}/{vault}")
            status.append((t, vault, cols, projected.count(), "written"))
        except Exception:  # a failed table load is reported and the others go on
            status.append((t, vault, cols, 0, "failed"))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def row_changes(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Each distinct row (as ``row``) that ``stored`` and ``source`` hold unequally often, with ``surplus``: by how
    many times ``source`` has it more often. Both have the same columns; NULLs are equal."""
    sides = [df.select(F.struct(*[col(c) for c in source.columns]).alias("row"), F.lit(n).alias("n")) for df, n in ((source, 1), (stored, -1))]
    return sides[0].unionAll(sides[1]).groupBy("row").agg(F.sum("n").alias("surplus")).filter("surplus <> 0")


def refresh_vault(spark: SparkSession, warehouse_dir: str, vault_dir: str) -> DataFrame:
    """Make each table of the vault below ``vault_dir`` hold exactly what its source table holds now.

    Missing rows are appended, parents before children. After that, tables with rows that their source
    no longer has are written anew, children before parents. Changes are found by comparing the data, so a stopped run can
    be repeated, and a second run changes nothing. Returns the rows kept, added and removed of each vault table; a row that
    occurs several times counts each time.
    """
    catalog = read_catalog(spark, warehouse_dir)
    levels = {r.table_name: r.load_level for r in load_levels(spark, catalog).collect()}
    plan = {t: columns for t, columns in vault_plan(catalog, read_tags(spark, warehouse_dir)).items() if columns}
    counts, outdated = [], []
    for table in sorted(plan, key=lambda t: (levels.get(t) is None, levels.get(t) or 0, t)):
        df = try_read_table(spark, warehouse_dir, table)
        if df is None:
            continue
        source = df.select(*[col(resolve(df, c)).alias(c) for c in plan[table]])
        path = f"{vault_dir.rstrip('/')}/PII_{table}"
        stored = spark.read.schema(source.schema).parquet(path) if sinks.folders(spark, path) else source.limit(0)
        changes = sinks.written(row_changes(stored, source), "vault-changes")
        sums = [F.coalesce(F.sum(F.greatest(F.lit(sign) * F.col("surplus"), F.lit(0))), F.lit(0)) for sign in (1, -1)]
        added, removed = changes.agg(*sums).first()
        counts.append((f"PII_{table}", source.count() - added, added, removed))
        if added:
            new = changes.filter("surplus > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "surplus")))
            new.select("row.*").write.mode("append").parquet(path)
        if removed:
            outdated.append((path, source))
    for path, source in reversed(outdated):
        sinks.rewrite(spark, path, lambda _, s=source: s)
    return spark.createDataFrame(counts, "vault_table string, rows_kept long, rows_added long, rows_removed long")
