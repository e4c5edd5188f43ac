"""Releases in which no combination of clear quasi-identifying values points to few people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, resolve
from trustframe.operators.flags import KEY, entity_key, join_groups
from trustframe.plans.release import governed_release

LEAST_PEOPLE = 5


def suppress_small_groups(df: DataFrame, columns: list[str], person: str, k: int) -> DataFrame:
    """Make each combination of ``columns`` in ``df`` belong to at least ``k`` different values of ``person``.

    In rows of smaller groups all of ``columns`` become NULL. If the rows without any of these values are then
    fewer than ``k`` people's, they are left out. NULL counts as a value like any other. Without columns
    nothing changes.
    """
    if not columns:
        return df
    keyed = df.withColumn(KEY, entity_key(columns))
    small = keyed.groupBy(KEY).agg(F.count_distinct(col(person)).alias("__people")).filter(F.col("__people") < k)
    marked = join_groups(keyed, small, KEY)
    cleared = marked.select(*[F.when(F.col("__people").isNull(), col(c)).alias(c) if c in columns else col(c) for c in df.columns])
    unknown = reduce(lambda a, b: a & b, [col(c).isNull() for c in columns])
    if cleared.filter(unknown).select(col(person)).distinct().limit(k).count() < k:
        cleared = cleared.filter(~unknown)
    return cleared


def k_anonymous_release(
    spark: SparkSession,
    warehouse_dir: str,
    user: str = "analyst_eu",
    table: str = "DIM_CUSTOMER",
    person: str = "CUSTOMERKEY",
    k: int = LEAST_PEOPLE,
    **release,
) -> DataFrame:
    """Release a table to a user so that its clear quasi-identifying values never single out fewer than ``k`` people.

    Those are the columns labelled personal or quasi-identifying that the user's policy leaves in clear. People
    are told apart by ``person``, as stored, however the release treats that column. Access, treatment, records and
    the written release are those of ``governed_release``, which also takes the ``release`` arguments.
    """
    def prepare(source: DataFrame, policy: list) -> DataFrame:
        clear = {r.column_name for r in policy if r.pii in ("Yes", "Quasi") and not r.treated}
        return suppress_small_groups(source, [c for c in source.columns if c.upper() in clear], resolve(source, person), k)

    return governed_release(spark, warehouse_dir, user, table, prepare=prepare, **release)
