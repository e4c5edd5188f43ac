"""Table-level quality reports: schema, entities, completeness, uniqueness, timeliness,
custom conditions and fact-quality breakdowns by month, territory and product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, resolve
from trustframe.functions.scores import as_date_literal, pct
from trustframe.operators.column_metrics import count_where, union_all
from trustframe.operators.flags import flag_known, flag_repeated, key_counts, with_group_size
from trustframe.operators.table_metrics import completeness, entity_counts, row_uniqueness, schema_facts
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_table, read_warehouse

DEFAULT_AS_OF = "2025-02-01"
FACT = "FACT_RESELLER_SALES"
ORDER_LINE = ["SALESORDERNUMBER", "SALESORDERLINENUMBER"]
LATE_HOURS = 168.0  # a line is late when it reaches the warehouse over a week after its order

# Natural keys checked for repeated entities: (table, key columns).
NATURAL_KEYS = [
    ("DIM_CUSTOMER", ["CUSTOMERKEY"]),
    ("DIM_CUSTOMER", ["FIRSTNAME", "LASTNAME", "BIRTHDATE"]),
    ("FACT_RESELLER_SALES", ["SALESORDERNUMBER", "SALESORDERLINENUMBER"]),
    ("DIM_PRODUCT", ["PRODUCTALTERNATEKEY"]),
]

# Business conditions counted per table: (name, table, SQL predicate).
BUSINESS_CONDITIONS = [
    ("kids_consistent", "DIM_CUSTOMER", "numberchildrenathome <= totalchildren"),
    ("adult", "DIM_CUSTOMER", "birthdate <= DATE '2006-12-31' AND birthdate >= DATE '1910-01-01'"),
    ("amount_consistent", "FACT_RESELLER_SALES", "salesamount <= extendedamount"),
    ("shipped_after_order", "FACT_RESELLER_SALES", "shipdate >= orderdate"),
]

# Scalar SQL metrics over a table bound as ``t``: (name, table, query).
SQL_METRICS = [
    ("late_lines", "FACT_RESELLER_SALES", "SELECT count(*) FROM t WHERE loaded_at > orderdate + INTERVAL 7 DAYS"),
    (
        "hot_product_share",
        "FACT_RESELLER_SALES",
        "SELECT max(c) * 100.0 / sum(c) FROM (SELECT productkey, count(*) c FROM t GROUP BY productkey)",
    ),
    ("missing_contact", "DIM_CUSTOMER", "SELECT count(*) FROM t WHERE emailaddress IS NULL AND phone IS NULL"),
]

# Event-time columns whose latest value tells how fresh a table is: (table, column).
EVENT_COLUMNS = [("FACT_RESELLER_SALES", "ORDERDATE"), ("DIM_CUSTOMER", "LASTMODIFIEDDATE")]


def _cols(df: DataFrame, names: list[str]) -> list[str]:
    out = []
    for n in names:
        r = resolve(df, n)
        if r is None:
            raise ValueError(f"column {n} not found")
        out.append(r)
    return out


def schema_fingerprint(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Column count, ordered and unordered SHA-256 of the column names, and names holding a space."""
    rows = []
    for name, df in read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES).items():
        facts = schema_facts(df)
        rows.append((name, df.columns, facts["whitespace_columns"]))
    base = spark.createDataFrame(rows, "table_name string, names array<string>, ws array<string>")
    return base.select(
        "table_name",
        F.size("names").alias("column_count"),
        F.sha2(F.array_join("names", ""), 256).alias("hash_ordered"),
        F.sha2(F.array_join(F.array_sort(F.array_distinct("names")), ""), 256).alias("hash_unordered"),
        F.size("ws").alias("whitespace_count"),
        F.col("ws").alias("whitespace_columns"),
    )


def duplicate_entities(spark: SparkSession, warehouse_dir: str, keys: list | None = None) -> DataFrame:
    """Repeated and single entities over natural keys, with their shares of all entities."""
    parts = []
    for table, cols in keys or NATURAL_KEYS:
        df = read_table(spark, warehouse_dir, table)
        parts.append(
            entity_counts(df, _cols(df, cols)).select(
                F.lit(table).alias("table_name"), F.array(*[F.lit(c) for c in cols]).alias("key_columns"), "*"
            )
        )
    return union_all(parts)


def duplicate_entity_rows(spark: SparkSession, warehouse_dir: str, table: str = FACT, keys: list | None = None) -> DataFrame:
    """Every row whose entity (order number and line) occurs in more than one row, with its group size."""
    df = read_table(spark, warehouse_dir, table)
    return with_group_size(df, _cols(df, keys or ORDER_LINE), "group_size", only_repeated=True)


def table_completeness(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cells, NULL cells and the share of non-NULL cells of each warehouse table."""
    parts = [completeness(df, name) for name, df in read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES).items()]
    return union_all(parts).select(
        "table_name", "cells", "null_cells", pct(F.col("cells") - F.col("null_cells"), F.col("cells")).alias("completeness_pct")
    )


def table_uniqueness(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Distinct rows and surplus repeated rows of each warehouse table."""
    parts = [row_uniqueness(df, name) for name, df in read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES).items()]
    return union_all(parts).select(
        "table_name",
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
        pct(F.col("distinct_rows"), F.col("total_rows")).alias("uniqueness_pct"),
    )


def custom_condition_count(spark: SparkSession, warehouse_dir: str, conditions: list | None = None) -> DataFrame:
    """Rows of a table passing a caller's SQL predicate (NULL counts as not passed)."""
    conditions = conditions or BUSINESS_CONDITIONS
    by_table: dict[str, list] = {}
    for name, table, pred in conditions:
        by_table.setdefault(table.upper(), []).append((name, pred))
    parts = []
    for table, items in by_table.items():
        df = read_table(spark, warehouse_dir, table)
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [count_where(F.expr(p)).alias(f"p{i}") for i, (_, p) in enumerate(items)]
        structs = [F.struct(F.lit(n).alias("condition_name"), F.col(f"p{i}").alias("passed")) for i, (n, _) in enumerate(items)]
        parts.append(
            df.agg(*aggs).select(F.lit(table).alias("table_name"), "total_rows", F.inline(F.array(*structs)))
        )
    return union_all(parts).select(
        "condition_name",
        "table_name",
        "total_rows",
        F.col("passed").cast("long").alias("passed"),
        pct(F.col("passed"), F.col("total_rows")).alias("passed_pct"),
    )


def custom_sql_metric(spark: SparkSession, warehouse_dir: str, metrics: list | None = None) -> DataFrame:
    """Caller-supplied SQL queries over a table bound as ``t``, each returning one scalar.

    The table is bound through a common table expression and the caller's text, which may have
    such expressions of its own, runs unchanged inside it; a result that is not exactly one row and one column is an error.
    """
    rows = []
    for name, table, query in metrics or SQL_METRICS:
        df = read_table(spark, warehouse_dir, table)
        value, status = None, "ok"
        try:
            text = query.replace("{", "{{").replace("}", "}}")
            res = spark.sql("WITH t AS (SELECT * FROM {src}) SELECT * FROM (" + text + "\n)", src=df)
            got = res.limit(2).collect()
            if len(got) != 1 or len(res.columns) != 1:
                status = "error"
            else:
                v = got[0][0]
                value = float(v) if v is not None else None
        except Exception:  # a caller's query may fail in any way; it is reported, not raised
            status = "error"
        rows.append((name, table.upper(), value if status == "ok" else None, status))
    return spark.createDataFrame(rows, "metric_name string, table_name string, metric_value double, status string")


def data_freshness(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF, events: list | None = None) -> DataFrame:
    """Days from the latest business event of each time-stamped table to ``as_of``."""
    parts = []
    for table, column in events or EVENT_COLUMNS:
        df = read_table(spark, warehouse_dir, table)
        c = col(resolve(df, column))
        parts.append(
            df.agg(F.max(c).cast("timestamp_ntz").alias("latest_event")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "latest_event"
            )
        )
    return union_all(parts).select(
        "table_name",
        "column_name",
        "latest_event",
        F.datediff(as_date_literal(as_of), F.to_date("latest_event")).cast("int").alias("days_since_latest"),
    )


def delay_hours(loaded, ordered):
    """Hours from the order time to the load time, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", ordered, loaded).cast("double") / F.lit(3_600_000_000.0)


def ingestion_delay(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Mean and maximum hours from order to load, and lines loaded over a week late."""
    df = read_table(spark, warehouse_dir, FACT)
    d = delay_hours(col(resolve(df, "LOADED_AT")), col(resolve(df, "ORDERDATE")))
    m = df.select(d.alias("d")).where(F.col("d").isNotNull())
    agg = m.agg(
        F.count(F.lit(1)).alias("measured_rows"),
        F.avg("d").alias("mean_delay_hours"),
        F.max("d").alias("max_delay_hours"),
        F.count_if(F.col("d") > LATE_HOURS).alias("late_rows"),
    )
    return agg.select(
        F.col("measured_rows").cast("long"),
        "mean_delay_hours",
        "max_delay_hours",
        F.col("late_rows").cast("long"),
        pct(F.col("late_rows"), F.col("measured_rows")).alias("late_pct"),
    )


def data_staleness(spark: SparkSession, warehouse_dir: str, as_of="2025-06-01") -> DataFrame:
    """Days since the warehouse last received fact rows, and loads in the last 7 days."""
    df = read_table(spark, warehouse_dir, FACT)
    loaded = col(resolve(df, "LOADED_AT"))
    asof = as_date_literal(as_of)
    day = F.to_date(loaded)
    agg = df.agg(
        F.max(loaded).alias("latest_load"),
        count_where((day >= F.date_sub(asof, 6)) & (day <= asof)).alias("loads_last_7_days"),
    )
    return agg.select(
        "latest_load",
        F.datediff(asof, F.to_date("latest_load")).cast("int").alias("days_since_load"),
        F.col("loads_last_7_days").cast("long"),
    )


def _nonnull_cells(df: DataFrame):
    total = None
    for c in df.columns:
        t = F.when(col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = t if total is None else total + t
    return total


def monthly_fact_quality(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fact quality by order month: volume, missing prices, negative quantities, repeated
    order lines, unknown products, load delay and completeness."""
    fact = read_table(spark, warehouse_dir, FACT)
    product = read_table(spark, warehouse_dir, "DIM_PRODUCT")
    k = len(fact.columns)
    cells = _nonnull_cells(fact)
    base = fact.withColumn("__cells", cells)
    base = flag_repeated(base, _cols(fact, ORDER_LINE), "__repeated")
    base = flag_known(base, resolve(fact, "PRODUCTKEY"), product, resolve(product, "PRODUCTKEY"), "__known")
    month = F.trunc(F.to_date(col(resolve(fact, "ORDERDATE"))), "month")
    agg = base.groupBy(month.alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(col(resolve(fact, "UNITPRICE")).isNull()).alias("null_price_rows"),
        count_where(col(resolve(fact, "ORDERQUANTITY")) < 0).alias("negative_qty_rows"),
        F.count_if(F.col("__repeated")).alias("repeated_line_rows"),
        F.count_if(~F.col("__known") & col(resolve(fact, "PRODUCTKEY")).isNotNull()).alias("unknown_product_rows"),
        F.avg(delay_hours(col(resolve(fact, "LOADED_AT")), col(resolve(fact, "ORDERDATE")))).alias("mean_delay_hours"),
        F.sum("__cells").alias("__nonnull"),
    )
    return agg.select(
        "order_month",
        F.col("rows").cast("long"),
        F.col("null_price_rows").cast("long"),
        F.col("negative_qty_rows").cast("long"),
        F.col("repeated_line_rows").cast("long"),
        F.col("unknown_product_rows").cast("long"),
        "mean_delay_hours",
        pct(F.col("__nonnull"), F.col("rows") * F.lit(k)).alias("completeness_pct"),
    )


def territory_quality(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fact quality per sales territory: volume, surplus copies, orphan employee and
    product keys, price completeness and an integrity score."""
    fact = read_table(spark, warehouse_dir, FACT)
    terr = read_table(spark, warehouse_dir, "DIM_SALES_TERRITORY")
    emp = read_table(spark, warehouse_dir, "DIM_EMPLOYEE")
    prod = read_table(spark, warehouse_dir, "DIM_PRODUCT")
    tk = resolve(fact, "SALESTERRITORYKEY")
    # Surplus copies: identical rows collapse in a grouping by every column.
    copies = fact.groupBy(*[col(c) for c in fact.columns]).agg(F.count(F.lit(1)).alias("k"))
    distinct_per = copies.groupBy(col(tk).alias("salesterritorykey")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    flagged = flag_known(fact, resolve(fact, "EMPLOYEEKEY"), emp, resolve(emp, "EMPLOYEEKEY"), "__emp")
    flagged = flag_known(flagged, resolve(fact, "PRODUCTKEY"), prod, resolve(prod, "PRODUCTKEY"), "__prod")
    ek, pk = col(resolve(fact, "EMPLOYEEKEY")), col(resolve(fact, "PRODUCTKEY"))
    per = flagged.groupBy(col(tk).alias("salesterritorykey")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(col(resolve(fact, "UNITPRICE"))).alias("priced"),
        F.count_if(ek.isNotNull() & ~F.col("__emp")).alias("orphan_employee_rows"),
        F.count_if(pk.isNotNull() & ~F.col("__prod")).alias("orphan_product_rows"),
    )
    dims = terr.select(
        col(resolve(terr, "SALESTERRITORYKEY")).alias("salesterritorykey"),
        col(resolve(terr, "SALESTERRITORYGROUP")).alias("territory_group"),
        F.lit(True).alias("territory_known"),
    ).dropDuplicates(["salesterritorykey"])
    j = per.join(distinct_per, "salesterritorykey", "left").join(dims, "salesterritorykey", "left")
    rows = F.col("rows")
    return j.select(
        "salesterritorykey",
        F.coalesce("territory_known", F.lit(False)).alias("territory_known"),
        "territory_group",
        rows.cast("long").alias("rows"),
        (rows - F.col("distinct_rows")).cast("long").alias("surplus_rows"),
        pct(F.col("priced"), rows).alias("price_completeness_pct"),
        F.col("orphan_employee_rows").cast("long"),
        F.col("orphan_product_rows").cast("long"),
        (
            (pct(rows - F.col("orphan_employee_rows"), rows) + pct(rows - F.col("orphan_product_rows"), rows)) / F.lit(2.0)
        ).alias("integrity_score"),
    )


def hot_key_integrity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per product: rows, share of all rows, parent existence, repeated order lines and
    distinct orders, robust to one product holding a large share of all rows.

    Distinct orders are counted in two stages, per (product, order) and then per
    product, so the hot product's rows are spread over many (product, order) groups
    before any shuffle by product alone; every stage is partially aggregated.
    """
    fact = read_table(spark, warehouse_dir, FACT)
    prod = read_table(spark, warehouse_dir, "DIM_PRODUCT")
    pk = resolve(fact, "PRODUCTKEY")
    on = resolve(fact, "SALESORDERNUMBER")
    flagged = flag_repeated(fact.select(pk, on, resolve(fact, "SALESORDERLINENUMBER")), _cols(fact, ORDER_LINE), "__rep")
    per_order = flagged.groupBy(col(pk).alias("productkey"), col(on).alias("__order")).agg(
        F.count(F.lit(1)).alias("r"), F.count_if("__rep").alias("rep")
    )
    per_product = per_order.groupBy("productkey").agg(
        F.sum("r").alias("rows"), F.sum("rep").alias("repeated_line_rows"), F.count("__order").alias("distinct_orders")
    )
    total = fact.count()
    known = flag_known(per_product, "productkey", prod, resolve(prod, "PRODUCTKEY"), "known")
    return known.select(
        "productkey",
        F.col("rows").cast("long"),
        (F.lit(100.0) * F.col("rows") / F.lit(float(total) if total else None)).alias("share_pct"),
        F.when(F.col("productkey").isNull(), F.lit(False)).otherwise(F.col("known")).alias("known"),
        F.col("repeated_line_rows").cast("long"),
        F.col("distinct_orders").cast("long"),
    )


__all__ = [
    "schema_fingerprint",
    "duplicate_entities",
    "duplicate_entity_rows",
    "table_completeness",
    "table_uniqueness",
    "custom_condition_count",
    "custom_sql_metric",
    "data_freshness",
    "ingestion_delay",
    "data_staleness",
    "monthly_fact_quality",
    "territory_quality",
    "hot_key_integrity",
]


# Reference SQL (DuckDB) for data_freshness with as_of 2025-02-01.
DATA_FRESHNESS_SQL = """
SELECT 'FACT_RESELLER_SALES' AS table_name, 'ORDERDATE' AS column_name, max(orderdate) AS latest_event,
       date_diff('day', max(orderdate)::DATE, DATE '2025-02-01')::INT AS days_since_latest
FROM fact_reseller_sales
UNION ALL
SELECT 'DIM_CUSTOMER', 'LASTMODIFIEDDATE', max(lastmodifieddate),
       date_diff('day', max(lastmodifieddate)::DATE, DATE '2025-02-01')::INT
FROM dim_customer
"""

# Reference SQL (DuckDB) for ingestion_delay: hours from order to load.
INGESTION_DELAY_SQL = """
WITH d AS (
  SELECT (epoch_us(loaded_at) - epoch_us(orderdate)) / 3600000000.0 AS h
  FROM fact_reseller_sales WHERE loaded_at IS NOT NULL AND orderdate IS NOT NULL
)
SELECT count(*)::BIGINT AS measured_rows, avg(h) AS mean_delay_hours, max(h) AS max_delay_hours,
       count(*) FILTER (WHERE h > 168)::BIGINT AS late_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE h > 168) / count(*) END AS late_pct
FROM d
"""

# Reference SQL (DuckDB) for data_staleness with as_of 2025-06-01.
DATA_STALENESS_SQL = """
SELECT max(loaded_at) AS latest_load,
       date_diff('day', max(loaded_at)::DATE, DATE '2025-06-01')::INT AS days_since_load,
       count(*) FILTER (WHERE loaded_at::DATE BETWEEN DATE '2025-05-26' AND DATE '2025-06-01')::BIGINT
         AS loads_last_7_days
FROM fact_reseller_sales
"""

# Reference SQL (DuckDB) for custom_condition_count over the four business conditions.
CUSTOM_CONDITION_COUNT_SQL = """
SELECT 'kids_consistent' AS condition_name, 'DIM_CUSTOMER' AS table_name, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE numberchildrenathome <= totalchildren)::BIGINT AS passed,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE numberchildrenathome <= totalchildren) / count(*) END
         AS passed_pct
FROM dim_customer
UNION ALL
SELECT 'adult', 'DIM_CUSTOMER', count(*),
       count(*) FILTER (WHERE birthdate <= DATE '2006-12-31' AND birthdate >= DATE '1910-01-01'),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE birthdate <= DATE '2006-12-31'
         AND birthdate >= DATE '1910-01-01') / count(*) END
FROM dim_customer
UNION ALL
SELECT 'amount_consistent', 'FACT_RESELLER_SALES', count(*),
       count(*) FILTER (WHERE salesamount <= extendedamount),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE salesamount <= extendedamount) / count(*) END
FROM fact_reseller_sales
UNION ALL
SELECT 'shipped_after_order', 'FACT_RESELLER_SALES', count(*),
       count(*) FILTER (WHERE shipdate >= orderdate),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE shipdate >= orderdate) / count(*) END
FROM fact_reseller_sales
"""

# Reference SQL (DuckDB) for duplicate_entity_rows: rows of repeated (order, line) entities.
DUPLICATE_ENTITY_ROWS_SQL = """
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY salesordernumber, salesorderlinenumber) AS group_size
  FROM fact_reseller_sales
) WHERE group_size > 1
"""

# Reference SQL (DuckDB) for hot_key_integrity: per-product volume, parent existence,
# repeated order lines and distinct orders.
HOT_KEY_INTEGRITY_SQL = """
WITH f AS (
  SELECT productkey, salesordernumber,
         count(*) OVER (PARTITION BY salesordernumber, salesorderlinenumber) AS g
  FROM fact_reseller_sales
), p AS (SELECT DISTINCT productkey AS pk FROM dim_product WHERE productkey IS NOT NULL)
SELECT f.productkey, count(*)::BIGINT AS rows,
       100.0 * count(*) / (SELECT count(*) FROM fact_reseller_sales) AS share_pct,
       bool_or(p.pk IS NOT NULL) AS known,
       count(*) FILTER (WHERE g > 1)::BIGINT AS repeated_line_rows,
       count(DISTINCT salesordernumber)::BIGINT AS distinct_orders
FROM f LEFT JOIN p ON p.pk = f.productkey
GROUP BY f.productkey
"""
