"""Per-column quality reports over every warehouse table.

Every report handles all tables in one plan. Numeric columns are unpivoted into
(table, column, value) rows so one small set of aggregate expressions, grouped by column
and partially aggregated, serves any number of columns; value-level work (duplicates,
exact quantiles) shares one shuffle across tables. Metrics needing statistics first
(sigma bands, box-plot fences) join the per-column statistics back by broadcast: one row
per numeric column, a size bounded by the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, numeric_columns, resolve, text_columns
from trustframe.functions.predicates import pattern_consistent
from trustframe.functions.scores import pct, pct_or_zero
from trustframe.operators.column_metrics import count_where, longest_value, per_column_agg, shortest_value, union_all
from trustframe.operators.quantiles import exact_quantiles, quantile_field
from trustframe.operators.value_counts import distinct_and_duplicates, numbered_values
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_table, read_warehouse

QUARTILES = (0.25, 0.5, 0.75)

# Allowed codes per coded customer column.
CUSTOMER_ALLOWED_VALUES = {
    "ENGLISHEDUCATION": ["Bachelors", "Graduate Degree", "High School", "Partial College", "Partial High School"],
    "MARITALSTATUS": ["M", "S"],
    "GENDER": ["M", "F"],
    "HOUSEOWNERFLAG": ["0", "1"],
    "COMMUTEDISTANCE": ["0-1 Miles", "1-2 Miles", "2-5 Miles", "5-10 Miles", "10+ Miles"],
}

# Consistency patterns for contact and tracking columns: (table, column, pattern).
CONSISTENCY_PATTERNS = [
    ("DIM_CUSTOMER", "EMAILADDRESS", r"^[^@ ]+@[^@ ]+\.[a-z]+$"),
    ("DIM_EMPLOYEE", "EMAILADDRESS", r"^[^@ ]+@[^@ ]+\.[a-z]+$"),
    ("DIM_CUSTOMER", "PHONE", r"[0-9]{3}-555-[0-9]{4}"),
    ("FACT_RESELLER_SALES", "CARRIERTRACKINGNUMBER", r"^[0-9A-F]{4}-[0-9A-F]{4}-[0-9]{2}$"),
    ("DIM_GEOGRAPHY", "POSTALCODE", r"^[0-9]{5}$"),
]


def _non_binary(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() != "binary"]


def duplicate_values_frame(tables: dict[str, DataFrame]) -> DataFrame:
    dd = distinct_and_duplicates([(n, df, _non_binary(df)) for n, df in tables.items()])
    return dd.select(
        "table_name",
        "column_name",
        "duplicate_rows",
        pct_or_zero(F.col("duplicate_rows"), F.col("non_null_rows")).alias("duplicate_pct"),
    )


def duplicate_values(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows whose value occurs more than once, per column of every warehouse table."""
    return duplicate_values_frame(read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))


def numeric_long(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, x): every cell of every numeric column as a double.

    Unpivoting lets one small set of aggregate expressions, grouped by column, serve
    any number of columns; the grouping is partially aggregated before its shuffle.
    """
    parts = []
    for name, df in tables.items():
        structs = [
            F.struct(F.lit(c.upper()).alias("column_name"), col(c).cast("double").alias("x")) for c in numeric_columns(df)
        ]
        if structs:
            parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    return union_all(parts)


def numeric_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, numeric column): n, nn, mean, stddev, min, max and sign counts."""
    x = F.col("x")
    return numeric_long(tables).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(x).alias("nn"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        F.count_if(x < 0).alias("negatives"),
        F.count_if(x >= 0).alias("non_negatives"),
    )


def numeric_summary_frame(spark, tables: dict[str, DataFrame]) -> DataFrame:
    stats = numeric_stats(tables)
    qs = exact_quantiles(spark, [(n, df, numeric_columns(df)) for n, df in tables.items()], QUARTILES)
    # One row per numeric column on the quantile side: a proven small broadcast.
    joined = stats.join(F.broadcast(qs.drop("nn")), ["table_name", "column_name"], "left")
    return joined.select(
        "table_name",
        "column_name",
        "nn",
        F.when(F.col("nn") > 0, F.col("mean")).otherwise(F.lit(0.0)).alias("mean"),
        "stddev",
        F.col(quantile_field(0.25)).alias("q1"),
        F.col(quantile_field(0.5)).alias("median"),
        F.col(quantile_field(0.75)).alias("q3"),
        "min_value",
        "max_value",
    )


def numeric_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count, mean, exact quartiles, sample standard deviation, min and max of every numeric column."""
    return numeric_summary_frame(spark, read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))


def sigma_bands_frame(spark, tables: dict[str, DataFrame]) -> DataFrame:
    long = numeric_long(tables)
    x = F.col("x")
    stats = long.groupBy("table_name", "column_name").agg(F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))
    # Statistics hold one row per numeric column: broadcast is bounded by the schema.
    j = long.join(F.broadcast(stats), ["table_name", "column_name"])
    has_z = F.col("sd").isNotNull() & (F.col("sd") != 0)
    z = F.abs((x - F.col("mean")) / F.col("sd"))
    bands = j.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(has_z & (z <= 1)).alias("within_1"),
        count_where(has_z & (z <= 2)).alias("within_2"),
        count_where(has_z & (z <= 3)).alias("within_3"),
        count_where(has_z & (z > 3)).alias("outside_3"),
    )
    n = F.col("n")
    return bands.select(
        "table_name",
        "column_name",
        "within_1",
        "within_2",
        "within_3",
        "outside_3",
        pct(F.col("within_1"), n).alias("within_1_pct"),
        pct(F.col("within_2"), n).alias("within_2_pct"),
        pct(F.col("within_3"), n).alias("within_3_pct"),
        pct(F.col("outside_3"), n).alias("outside_3_pct"),
    )


def sigma_bands(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Values within 1, 2 and 3 standard deviations of the mean, and beyond 3, per numeric column."""
    return sigma_bands_frame(spark, read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))


def fence_counts(spark, tables: dict[str, DataFrame], fences: DataFrame) -> DataFrame:
    """Per numeric column: n, nn, and exact inliers and strict outliers for the fences
    (table_name, column_name, lower_fence, upper_fence); NULL fences give NULL counts."""
    x = F.col("x")
    # Fences hold one row per numeric column: broadcast is bounded by the schema.
    j = numeric_long(tables).join(F.broadcast(fences), ["table_name", "column_name"], "left")
    inside = (x >= F.col("lower_fence")) & (x <= F.col("upper_fence"))
    return j.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(x).alias("nn"),
        F.first("lower_fence", ignorenulls=True).alias("lower_fence"),
        F.first("upper_fence", ignorenulls=True).alias("upper_fence"),
        count_where(inside).alias("inliers"),
        count_where(x.isNotNull() & ~inside).alias("outliers"),
    )


def _fences_from(qs: DataFrame, q1: str, q3: str) -> DataFrame:
    iqr = F.col(q3) - F.col(q1)
    return qs.select(
        "table_name",
        "column_name",
        (F.col(q1) - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col(q3) + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def iqr_outliers_frame(spark, tables: dict[str, DataFrame]) -> DataFrame:
    qs = exact_quantiles(spark, [(n, df, numeric_columns(df)) for n, df in tables.items()], (0.25, 0.75))
    fences = _fences_from(qs, quantile_field(0.25), quantile_field(0.75))
    j = fence_counts(spark, tables, fences)
    has = F.col("lower_fence").isNotNull()
    return j.select(
        "table_name",
        "column_name",
        "lower_fence",
        "upper_fence",
        F.when(has, F.col("inliers")).alias("inliers"),
        F.when(has, pct(F.col("inliers"), F.col("n"))).alias("inlier_pct"),
        F.when(has, F.col("outliers")).alias("outliers"),
        F.when(has, pct(F.col("outliers"), F.col("nn"))).alias("outlier_pct"),
    )


def iqr_outliers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Box-plot fences from exact quartiles, with inliers and strict outliers, per numeric column."""
    return iqr_outliers_frame(spark, read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))


def sign_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Negative and non-negative values of every numeric column, with shares of non-NULL values."""
    stats = numeric_stats(read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))
    return stats.select(
        "table_name",
        "column_name",
        "negatives",
        pct_or_zero(F.col("negatives"), F.col("nn")).alias("negative_pct"),
        "non_negatives",
        pct_or_zero(F.col("non_negatives"), F.col("nn")).alias("non_negative_pct"),
    )


def _text_metrics(name, dt_):
    c = col(name)
    return {
        "min_length": F.min(F.length(c)),
        "max_length": F.max(F.length(c)),
        "shortest_value": shortest_value(c),
        "longest_value": longest_value(c),
    }


def text_lengths(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Shortest and longest lengths and values of every text column (ties to the smallest value)."""
    tables = read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES)
    fields = [("min_length", "int"), ("max_length", "int"), ("shortest_value", "string"), ("longest_value", "string")]
    out = union_all([per_column_agg(df, n, text_columns(df), _text_metrics, fields) for n, df in tables.items()])
    return out.select("table_name", "column_name", *[f for f, _ in fields])


def allowed_value_share(spark: SparkSession, warehouse_dir: str, allowed: dict | None = None) -> DataFrame:
    """Values found in an allowed list, per coded customer column, with their share of non-NULL values."""
    allowed = allowed or CUSTOMER_ALLOWED_VALUES
    df = read_table(spark, warehouse_dir, "DIM_CUSTOMER")
    cols = [resolve(df, c) for c in allowed]

    def metrics(name, dt_):
        c = col(name)
        listed = [v for v in allowed[name.upper()] if v is not None]
        return {"valid": count_where(c.isNotNull() & c.isin(listed)), "nn": F.count(c)}

    out = per_column_agg(df, "DIM_CUSTOMER", [c for c in cols if c], metrics, [("valid", "bigint"), ("nn", "bigint")])
    return out.select(
        "column_name",
        "valid",
        pct_or_zero(F.col("valid"), F.col("nn")).alias("valid_pct"),
        (F.col("nn") - F.col("valid")).alias("invalid"),
    )


def pattern_match_share(spark: SparkSession, warehouse_dir: str, patterns: list | None = None) -> DataFrame:
    """Values whose leftmost pattern match is non-empty, per listed contact or tracking column."""
    patterns = patterns or CONSISTENCY_PATTERNS
    by_table: dict[str, dict[str, str]] = {}
    for t, c, p in patterns:
        by_table.setdefault(t, {})[c] = p
    parts = []
    for t, cols in by_table.items():
        df = read_table(spark, warehouse_dir, t)
        present = {resolve(df, c): p for c, p in cols.items() if resolve(df, c)}

        def metrics(name, dt_, present=present):
            c = col(name)
            return {"matches": count_where(pattern_consistent(c, present[name])), "nn": F.count(c)}

        parts.append(per_column_agg(df, t, list(present), metrics, [("matches", "bigint"), ("nn", "bigint")]))
    out = union_all(parts)
    return out.select(
        "table_name",
        "column_name",
        "matches",
        pct_or_zero(F.col("matches"), F.col("nn")).alias("match_pct"),
        (F.col("nn") - F.col("matches")).alias("non_matches"),
    )


# Values that a distinct-count sketch keeps, as a power of two: counts up to 16,384 are exact, and
# larger ones have a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_BITS = 14


def approx_distinct_frame(sources: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Distinct non-NULL values per column by theta sketches: each task keeps one small sketch
    per column, and only sketches are shuffled. The sketch skips empty text, so every value
    gets a character in front."""
    values, names = numbered_values(sources)
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "v"), SKETCH_BITS)
    counts = values.groupBy("c").agg(F.theta_sketch_estimate(sketch).alias("approx_distinct"))
    return names.join(counts, "c", "left").select(
        "table_name", "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")
    )


def approx_distinct_profile(spark: SparkSession, warehouse_dir: str, tables_=("FACT_RESELLER_SALES", "DIM_CUSTOMER")) -> DataFrame:
    """Estimated distinct non-NULL values per column, in one scan of each table."""
    tables = read_warehouse(spark, warehouse_dir, tables_)
    return approx_distinct_frame([(n, df, _non_binary(df)) for n, df in tables.items()])


# percentile_approx accuracy: rank error at most 1/1000 of the non-NULL count.
APPROX_ACCURACY = 1000


def approx_quartiles_frame(df: DataFrame, table: str) -> DataFrame:
    """Per numeric column: exact nn and approximate quartiles from a mergeable sketch."""
    x = F.col("x")
    out = numeric_long({table: df}).groupBy("column_name").agg(
        F.count(x).alias("nn"), F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY).alias("qs")
    )
    has = F.col("nn") > 0
    return out.select(
        "column_name",
        "nn",
        F.when(has, F.col("qs")[0]).alias("q1"),
        F.when(has, F.col("qs")[1]).alias("median"),
        F.when(has, F.col("qs")[2]).alias("q3"),
    )


def approx_quartiles(spark: SparkSession, warehouse_dir: str, table: str = "FACT_RESELLER_SALES") -> DataFrame:
    """Approximate quartiles and median (rank error within 0.1% of nn) of every numeric column."""
    return approx_quartiles_frame(read_table(spark, warehouse_dir, table), table.upper())


def approx_iqr_outliers(spark: SparkSession, warehouse_dir: str, table: str = "FACT_RESELLER_SALES") -> DataFrame:
    """Box-plot outliers against fences from approximate quartiles, counted exactly."""
    name = table.upper()
    df = read_table(spark, warehouse_dir, table)
    qs = approx_quartiles_frame(df, name).withColumn("table_name", F.lit(name))
    j = fence_counts(spark, {name: df}, _fences_from(qs, "q1", "q3"))
    has = F.col("lower_fence").isNotNull()
    return j.select(
        "column_name",
        "lower_fence",
        "upper_fence",
        F.when(has, F.col("outliers")).alias("outliers"),
        F.when(has, pct(F.col("outliers"), F.col("nn"))).alias("outlier_pct"),
    )


__all__ = [
    "duplicate_values",
    "numeric_summary",
    "sigma_bands",
    "iqr_outliers",
    "sign_counts",
    "text_lengths",
    "allowed_value_share",
    "pattern_match_share",
    "approx_distinct_profile",
    "approx_quartiles",
    "approx_iqr_outliers",
]
