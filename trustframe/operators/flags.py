"""Per-row flags that depend on other rows: repeated values, repeated entities, parent keys.

A window ``count(*) OVER (PARTITION BY key)`` puts every row of a key in one task, and
adaptive execution does not split a skewed window. Instead the key counts are computed
with partial aggregation (a hot key becomes one row per partition before the shuffle),
only the keys that matter are kept, and they are joined back by ``join_groups``. Spark broadcasts
them if their measured size allows it; otherwise it splits the partitions in which a hot key lies.

Keys are wrapped in a struct, so NULL key parts group and match like any other value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.functions.columns import col

KEY = "__key"


def entity_key(columns: list[str]):
    """A struct of the key columns; NULL parts compare equal to NULL in grouping and joins."""
    return F.struct(*[col(c).alias(f"k{i}") for i, c in enumerate(columns)])


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` with ``groups`` that were aggregated by the same ``key`` column or columns.

    Groups lie where their key's hash put them, and a join on the key alone would use that order. Spark can't
    split a hot key then. With a hash of the key as a second join column both sides are shuffled for
    this join, the rows of a hot key spread over several tasks, and only the few groups are moved once more.
    """
    keys, spread = [key] if isinstance(key, str) else key, "__spread"
    rows, groups = (side.withColumn(spread, F.xxhash64(*keys)) for side in (rows, groups))
    return rows.join(groups, [*keys, spread], how).drop(spread)


def key_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(__key, k): rows per distinct key."""
    return df.groupBy(entity_key(columns).alias(KEY)).agg(F.count(F.lit(1)).alias("k"))


def with_group_size(df: DataFrame, columns: list[str], name: str = "group_size", only_repeated: bool = False) -> DataFrame:
    """Add the number of rows sharing each row's key; with ``only_repeated`` keep only
    rows whose key occurs more than once (an inner join to the repeated keys)."""
    counts = key_counts(df, columns)
    if only_repeated:
        counts = counts.where(F.col("k") > 1)
    keyed = df.withColumn(KEY, entity_key(columns))
    joined = join_groups(keyed, counts.withColumnRenamed("k", name), KEY, "inner" if only_repeated else "left")
    return joined.drop(KEY)


def flag_repeated(df: DataFrame, columns: list[str], name: str, null_passes: bool = False) -> DataFrame:
    """Add Boolean ``name``: true when the row's key occurs in more than one row.

    With ``null_passes`` a row whose (single) key value is NULL is never flagged.
    """
    repeated = key_counts(df, columns).where(F.col("k") > 1).select(KEY, F.lit(True).alias(name))
    keyed = df.withColumn(KEY, entity_key(columns))
    joined = join_groups(keyed, repeated, KEY)
    flag = F.coalesce(F.col(name), F.lit(False))
    if null_passes:
        nulls = None
        for c in columns:
            t = col(c).isNull()
            nulls = t if nulls is None else nulls | t
        flag = F.when(nulls, F.lit(False)).otherwise(flag)
    return joined.drop(KEY).withColumn(name, flag)


def flag_known(df: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """Add Boolean ``name``: true when the row's non-NULL key exists in ``parent``."""
    keys = parent.select(col(parent_column).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    keys = keys.withColumn(name, F.lit(True))
    keyed = df.withColumn(KEY, col(column).cast(parent.schema[parent_column].dataType))
    joined = join_groups(keyed, keys, KEY)
    return joined.drop(KEY).withColumn(name, F.coalesce(F.col(name), F.lit(False)))
