"""Reading the warehouse tables and the control tables that drive the jobs.

Warehouse tables are stored one Parquet dataset per table, named after the table in
lower case (``DIM_CUSTOMER`` lives in ``<dir>/dim_customer.parquet``). Control tables
name tables in upper case, so every lookup here is case-insensitive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The six tables of the reseller-sales warehouse, as the control tables name them.
WAREHOUSE_TABLES = (
    "DIM_CUSTOMER",
    "FACT_RESELLER_SALES",
    "DIM_PRODUCT",
    "DIM_EMPLOYEE",
    "DIM_GEOGRAPHY",
    "DIM_SALES_TERRITORY",
)

CATALOG = "column_catalog"
TAGS = "column_tags"
GRANTS = "table_grants"
POLICY = "release_policy"
SUITE = "check_suite"


def table_path(base_dir: str, name: str) -> str:
    """Location of a table's Parquet dataset under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name.strip().lower()}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name (any case)."""
    return spark.read.parquet(table_path(base_dir, name))


def try_read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Read one table, or return None when it does not exist."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException:
        return None


def read_warehouse(spark: SparkSession, base_dir: str, names=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Read the named tables that exist, keyed by upper-case name; absent tables are skipped."""
    tables = {}
    for name in names:
        df = try_read_table(spark, base_dir, name)
        if df is not None:
            tables[name.strip().upper()] = df
    return tables


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column catalog (data dictionary as extracted from the source database)."""
    return read_table(spark, base_dir, CATALOG)


def read_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier labels, one row per ``TABLE.COLUMN``."""
    return read_table(spark, base_dir, TAGS)


def read_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access list: table name and a text list of user names."""
    return read_table(spark, base_dir, GRANTS)


def read_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user release rules."""
    return read_table(spark, base_dir, POLICY)


def read_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declarative check suite."""
    return read_table(spark, base_dir, SUITE)


def catalog_tables(catalog: DataFrame) -> list[str]:
    """Distinct upper-case table names of the catalog, sorted.

    The catalog is a control table (one row per column of the source database), so its
    distinct table names are a small, bounded list that is safe to bring to the driver.
    """
    rows = catalog.select(F.upper(F.trim("table_name")).alias("t")).distinct().collect()
    return sorted(r.t for r in rows if r.t)


def catalog_warehouse_tables(spark: SparkSession, base_dir: str, catalog: DataFrame | None = None) -> dict[str, DataFrame]:
    """Tables named in the catalog that exist in the warehouse, keyed by upper-case name."""
    catalog = catalog if catalog is not None else read_catalog(spark, base_dir)
    return read_warehouse(spark, base_dir, catalog_tables(catalog))
