"""One trusted record per customer, from all rows a person is stored in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import col, is_text, resolve
from trustframe.operators.flags import join_groups
from trustframe.plans.people import CUSTOMER, CUSTOMER_KEY, DEFAULT_AS_OF, PLACEHOLDER_BIRTH, resolve_customers
from trustframe.sources import sinks
from trustframe.sources.warehouse import read_table

MODIFIED = "LASTMODIFIEDDATE"
ADDRESS = ("ADDRESSLINE1", "ADDRESSLINE2", "GEOGRAPHYKEY")  # parts of one address are never mixed
NO_TEXT = ("", "NaN")


def usable(name: str, dtype: T.DataType, as_of: dt.date) -> Column:
    """The column's value, or NULL where it only stands for a missing one or can't be right."""
    value = col(name)
    if name.upper() == "BIRTHDATE":
        return F.when((value > F.lit(PLACEHOLDER_BIRTH)) & (value <= F.lit(as_of)), value)
    if not is_text(dtype):
        return value
    right = ~value.isin(*NO_TEXT)
    if name.upper() == "EMAILADDRESS":
        right &= F.regexp_count(value, F.lit("@")) == 1
    return F.when(right, value)


def newest_values(rows: DataFrame, by: list[str], as_of: dt.date) -> DataFrame:
    """Merge the ``rows`` of each group ``by``: every column takes its usable value from the row changed last.

    Rows without a date of change are the oldest; of values changed at the same time the largest counts. The
    address columns come together from the latest row with a usable first line, or from the latest row
    if there is none. Adds ``source_rows``. All values are plain maxima, so hot groups are merged before the shuffle.
    """
    modified = col(resolve(rows, MODIFIED))
    value = {f.name: usable(f.name, f.dataType, as_of) for f in rows.schema.fields if f.name not in by}
    place = [resolve(rows, c) for c in ADDRESS]
    latest = {
        name: F.max(F.when(v.isNotNull(), F.struct(modified.alias("at"), v.alias("value")))).alias(f"__{i}")
        for i, (name, v) in enumerate(value.items()) if name not in place
    }
    address = F.struct(value[place[0]].isNotNull().alias("known"), modified.alias("at"), *[value[c].alias(c) for c in place])
    merged = rows.groupBy(*by).agg(F.count("*").alias("source_rows"), F.max(address).alias("__address"), *latest.values())
    numbers = {name: i for i, name in enumerate(value)}
    return merged.select(*by, "source_rows", *[(F.col("__address")[c] if c in place else F.col(f"__{numbers[c]}.value")).alias(c) for c in value])


def master_customers(spark: SparkSession, warehouse_dir: str, as_of: dt.date = DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Publish one record per person, with the latest usable value of every customer column.

    Persons are those of ``resolve_customers``; a record has the smallest of their keys, the number of keys and the
    number of rows it was made from. Texts '' and 'NaN', addresses without exactly one @ and impossible
    birth dates are never taken over. The table is also written below ``output_dir`` under ``master``.
    """
    df = read_table(spark, warehouse_dir, CUSTOMER)
    key = resolve(df, CUSTOMER_KEY)
    persons = sinks.written(resolve_customers(spark, warehouse_dir, as_of), "persons")
    rows = join_groups(df, persons.withColumnRenamed("customerkey", key), key, "inner").drop(key)
    merged = newest_values(rows, ["person_key", "linked_keys"], as_of)
    target = f"{sinks.output_root(spark, output_dir)}/master/{CUSTOMER}"
    out = merged.select(F.col("person_key").alias(key), "linked_keys", "source_rows", *[col(c) for c in df.columns if c != key])
    sinks.write_table(out, target)
    return spark.read.schema(out.schema).parquet(target)
